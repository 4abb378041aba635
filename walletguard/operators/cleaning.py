"""Cleaning steps: negative balances, zero-filling, score clipping, stacking train and test."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletguard.functions import ledger as L
from walletguard.operators.encoders import label_encode
from walletguard.sources import schema as S


def clean_negative_balances(df: DataFrame) -> DataFrame:
    """Add <balance>_is_negative for the four balances, then clip negatives to 0 (NULL stays NULL)."""
    return df.withColumns(L.negative_balance_flags()).withColumns(L.cleaned_balances())


def fill_missing(df: DataFrame, cols: Sequence[str] | None = None, value: float = 0.0) -> DataFrame:
    """Replace NULL by `value` in `cols` (all numeric columns when None)."""
    if cols is None:
        cols = [f.name for f in df.schema.fields if f.dataType.typeName() in
                ("double", "float", "integer", "long", "short", "decimal")]
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(value).cast(df.schema[c].dataType)) for c in cols})


def clip_scores(df: DataFrame, col: str = S.TARGET, low: float = 0.0, high: float = 1.0) -> DataFrame:
    """Clamp `col` to [low, high], keeping NULL."""
    c = F.col(col)
    return df.withColumn(col, F.when(c < low, F.lit(low)).when(c > high, F.lit(high)).otherwise(c))


def union_splits(train: DataFrame, test: DataFrame, split_col: str = "split") -> DataFrame:
    """Stack labelled and unlabelled rows (UNION ALL) with a split column; test gets a NULL label."""
    return (train.withColumn(split_col, F.lit("train"))
            .unionByName(test.withColumn(split_col, F.lit("test")), allowMissingColumns=True))


def stage_clean_transfers(train: DataFrame, test: DataFrame, max_levels: int = 10) -> DataFrame:
    """Both tables stacked, negative balances flagged and clipped, the operation coded.

    operation_code is the 0-based position of the operation text among the
    distinct texts of both tables together in code-point order (NULL reads
    as 'nan'); more than `max_levels` texts fail the job.
    """
    stacked = union_splits(train, test)
    coded = label_encode(stacked, S.OPERATION, max_levels, out="operation_code")
    cleaned = clean_negative_balances(coded)
    return cleaned.select(
        S.ID, "split", S.PERIOD, "operation_code", S.AMOUNT, S.ORIGIN, S.OB, S.OA, S.DESTINATION, S.DB, S.DA,
        *[f"{b}_is_negative" for b in S.BALANCES], F.col(S.LABEL).cast("int").alias(S.LABEL),
    )


NON_FEATURES = (S.ID, S.LABEL, S.ORIGIN, S.DESTINATION)


def drop_non_features(df: DataFrame, cols: Sequence[str] = NON_FEATURES) -> DataFrame:
    """Separate the model inputs from the id, the label and the raw account keys."""
    return df.drop(*cols)


def columns_by_type(df: DataFrame) -> tuple[list[str], list[str]]:
    """(categorical, numeric) column names from the schema."""
    categorical = [f.name for f in df.schema.fields if f.dataType.typeName() == "string"]
    numeric = [f.name for f in df.schema.fields if f.dataType.typeName() in
               ("double", "float", "integer", "long", "short", "decimal")]
    return categorical, numeric


def filter_segment(df: DataFrame, predicate) -> DataFrame:
    """Keep one class, operation or flagged subset."""
    return df.where(predicate)
