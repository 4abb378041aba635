"""Shared pieces of the jobs: reading the named tables of a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from walletguard.sources import tables


def train_test(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    return tables.read_train(spark, folder), tables.read_test(spark, folder)


def keyed(df: DataFrame, features: dict, key: str = "id") -> DataFrame:
    """`key` plus the given feature columns, in their order."""
    return df.select(key, *[features[c].alias(c) for c in features])
