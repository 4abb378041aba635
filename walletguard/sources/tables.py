"""Readers for the transfer tables with declared schemas.

`read_table` checks the file's columns against the declared schema before any
job runs: a missing or mistyped column raises `SchemaMismatch`.  NaN in a
double column is read as NULL, because Spark orders NaN above every number
and the features treat a missing value as unknown, not as infinity.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from walletguard.sources import schema as S


class SchemaMismatch(ValueError):
    """A table does not carry the declared columns with the declared types."""


def table_path(folder: str, name: str) -> str:
    """Path of table `name` stored as `<folder>/<name>.parquet`."""
    return os.path.join(folder, f"{name}.parquet")


def check_schema(actual: T.StructType, declared: T.StructType, name: str = "table") -> None:
    """Raise SchemaMismatch unless every declared column exists with its declared type."""
    have = {f.name: f.dataType for f in actual.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing column {field.name}")
            continue
        got = have[field.name]
        want = field.dataType
        same = type(got) is type(want) or (
            isinstance(want, T.TimestampType) and isinstance(got, (T.TimestampType, T.TimestampNTZType))
        )
        if not same:
            problems.append(f"column {field.name} is {got.simpleString()}, expected {want.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{name}: " + "; ".join(problems))


def nan_to_null(df: DataFrame) -> DataFrame:
    """Replace NaN by NULL in every floating-point column."""
    doubles = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.DoubleType, T.FloatType))]
    if not doubles:
        return df
    return df.withColumns({c: F.when(F.isnan(c), F.lit(None)).otherwise(F.col(c)) for c in doubles})


def read_table(spark: SparkSession, path: str, declared: T.StructType, name: str = "table",
               fmt: str = "parquet") -> DataFrame:
    """Read `path` (Parquet, or headered CSV with fmt='csv') and project the declared columns.

    Parquet files are checked against `declared` from their footer, which costs no scan.
    CSV files are read with the declared schema and their header is checked by name.
    """
    if fmt == "csv":
        header = spark.read.option("header", True).csv(path).columns
        missing = [f.name for f in declared.fields if f.name not in header]
        if missing:
            raise SchemaMismatch(f"{name}: missing column(s) {', '.join(missing)}")
        df = spark.read.option("header", True).option("enforceSchema", False).schema(declared).csv(path)
    else:
        df = spark.read.parquet(path)
        check_schema(df.schema, declared, name)
        df = df.select(*[F.col(f.name) for f in declared.fields])
    return nan_to_null(df)


def read_named(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the known transfer tables from `<folder>/<name>.parquet` with its schema."""
    return read_table(spark, table_path(folder, name), S.SCHEMAS[name], name)


def read_train(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "train_transfers")


def read_test(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "test_transfers")


def read_template(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "score_template")


def read_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "model_scores")


def read_feed(spark: SparkSession, folder: str) -> DataFrame:
    return read_named(spark, folder, "transfer_feed")
