"""Fitted encoders: learn statistics on a source table, apply them to a target table.

Keeping source and target apart is the leakage control: validation rows are
encoded with statistics of earlier periods only.  Every statistic is a
grouped aggregate (partial aggregation before the shuffle) joined back by
key; NULL keys are never a group and never match.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletguard.operators.joins import attach_scalar
from walletguard.operators.ordering import exact_quantiles
from walletguard.sources import schema as S


def global_rate(source: DataFrame, label: str = S.LABEL, name: str = "_g") -> DataFrame:
    """One-row table with the mean label of `source`."""
    return source.agg(F.avg(F.col(label).cast("double")).alias(name))


def key_counts(source: DataFrame, key: str) -> DataFrame:
    """(key, n) over non-null keys."""
    return source.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("_n"))


def frequency_encode(target: DataFrame, source: DataFrame, cols: Sequence[str] = S.ACCOUNTS,
                     suffix: str = "_freq") -> DataFrame:
    """<col>_freq: the key's share of the source rows with a non-null key; unseen or NULL -> 0."""
    out = target
    for c in cols:
        counts = key_counts(source, c)
        total = source.agg(F.count(F.col(c)).alias("_total"))
        share = counts.crossJoin(F.broadcast(total)).select(
            c, F.try_divide(F.col("_n"), F.col("_total")).alias(f"{c}{suffix}"))
        out = out.join(share, c, "left").withColumn(
            f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.lit(0.0)))
    return out


def smoothed_target_encode(target: DataFrame, source: DataFrame,
                           cols: Sequence[str] = (S.ORIGIN, S.DESTINATION, S.OPERATION),
                           k: float = 100.0, label: str = S.LABEL, suffix: str = "_te") -> DataFrame:
    """<col>_te = (frauds + k * g) / (rows + k) per source key, g the source fraud rate; unseen -> g.

    With k = 0 this is the plain per-key mean (`mean_target_encode`).
    """
    g = global_rate(source, label)
    out = attach_scalar(target, g)
    for c in cols:
        stats = (source.where(F.col(c).isNotNull()).groupBy(c)
                 .agg(F.sum(F.col(label).cast("double")).alias("_s"), F.count(F.col(label)).alias("_n"))
                 .crossJoin(F.broadcast(g))
                 .select(c, F.try_divide(F.col("_s") + F.lit(k) * F.col("_g"),
                                         F.col("_n") + F.lit(k)).alias(f"{c}{suffix}")))
        out = out.join(stats, c, "left").withColumn(
            f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.col("_g")))
    return out.drop("_g")


def mean_target_encode(target: DataFrame, source: DataFrame,
                       cols: Sequence[str] = (S.ORIGIN, S.DESTINATION, S.OPERATION),
                       label: str = S.LABEL, suffix: str = "_te") -> DataFrame:
    """Plain fraud rate per source key; unseen or NULL keys get the source fraud rate."""
    return smoothed_target_encode(target, source, cols, 0.0, label, suffix)


def oof_target_encode(df: DataFrame, cols: Sequence[str] = (S.ORIGIN, S.DESTINATION, S.OPERATION),
                      fold_col: str = "fold", label: str = S.LABEL, suffix: str = "_te") -> DataFrame:
    """Out-of-fold mean label: each row gets its key's mean over the *other* folds.

    One aggregate per (key, fold); the key total comes from a window over that
    small aggregate, and the other-fold mean is (key total - fold total) /
    (key rows - fold rows).  A key absent from the other folds, or NULL, gets
    the whole-table mean.  No row's own label enters its encoding.
    """
    g = global_rate(df, label)
    out = attach_scalar(df, g)
    for c in cols:
        per_fold = (df.where(F.col(c).isNotNull()).groupBy(c, fold_col)
                    .agg(F.sum(F.col(label).cast("double")).alias("_sf"), F.count(F.col(label)).alias("_nf")))
        by_key = Window.partitionBy(c)
        stats = per_fold.select(
            c, fold_col,
            F.try_divide(F.sum("_sf").over(by_key) - F.col("_sf"),
                         F.sum("_nf").over(by_key) - F.col("_nf")).alias(f"{c}{suffix}"))
        out = out.join(stats, [c, fold_col], "left").withColumn(
            f"{c}{suffix}", F.coalesce(F.col(f"{c}{suffix}"), F.col("_g")))
    return out.drop("_g")


def one_hot_encode(target: DataFrame, source: DataFrame, col: str = S.OPERATION,
                   levels: Sequence[str] = S.OPERATION_LEVELS) -> DataFrame:
    """<col>_<level> = 1 when the row's value is `level` and `level` occurs in `source`.

    The candidate levels are a fixed list (the operation codes), so the output
    schema does not depend on the data; the source decides which are live.
    Unseen, NULL or unknown values give all zeros.
    """
    seen = (source.where(F.col(col).isin(list(levels))).groupBy().agg(
        *[F.max((F.col(col) == F.lit(l)).cast("int")).alias(f"_seen_{l}") for l in levels]))
    out = attach_scalar(target, seen)
    out = out.withColumns({
        f"{col}_{l}": F.coalesce((F.col(col) == F.lit(l)).cast("int") * F.coalesce(F.col(f"_seen_{l}"), F.lit(0)),
                                 F.lit(0))
        for l in levels
    })
    return out.drop(*[f"_seen_{l}" for l in levels])


def column_medians(source: DataFrame, cols: Sequence[str], prefix: str = "_med_") -> DataFrame:
    """One-row table with the exact, interpolated median of the non-null values of each column; NULL if it has none."""
    cells = source.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("_column"), F.col(c).cast("double").alias("_value")) for c in cols])))
    medians = exact_quantiles(cells, ["_column"], "_value", [0.5], "_median")
    return medians.agg(*[F.max(F.when(F.col("_column") == c, F.col("_median"))).alias(f"{prefix}{c}") for c in cols])


def median_impute(target: DataFrame, source: DataFrame, cols: Sequence[str] = S.NUMERIC_INPUTS) -> DataFrame:
    """Fill NULLs of `cols` with the interpolated median of the non-null source values."""
    out = attach_scalar(target, column_medians(source, cols))
    out = out.withColumns({c: F.coalesce(F.col(c), F.col(f"_med_{c}")) for c in cols})
    return out.drop(*[f"_med_{c}" for c in cols])


def quantile_threshold(source: DataFrame, col: str = S.AMOUNT, q: float = 0.95, name: str = "_q") -> DataFrame:
    """One-row table with the exact, linearly interpolated `q` quantile of the non-null `col`."""
    return exact_quantiles(source, [], col, [q], name).select(name)


def quantile_flag(target: DataFrame, source: DataFrame, col: str = S.AMOUNT, q: float = 0.95,
                  name: str = "is_big_amount") -> DataFrame:
    """`name` = 1 when `col` exceeds the source's `q` quantile strictly; NULL gives 0."""
    out = attach_scalar(target, quantile_threshold(source, col, q))
    return out.withColumn(name, F.coalesce(F.col(col) > F.col("_q"), F.lit(False)).cast("int")).drop("_q")


def label_encode(df: DataFrame, col: str = S.OPERATION, max_levels: int = 10, null_text: str = "nan",
                 out: str | None = None) -> DataFrame:
    """0-based code of each value in ascending code-point order of the distinct values of `df`.

    NULL counts as the text `null_text`.  Fails when there are more than
    `max_levels` distinct texts, since a code is meant for a low-cardinality
    category.  The level table is bounded by `max_levels` rows, which makes
    its broadcast safe.
    """
    out = out or f"{col}_code"
    text = F.coalesce(F.col(col), F.lit(null_text))
    levels = df.select(text.alias("_level")).distinct()
    n_levels = levels.limit(max_levels + 1).count()
    if n_levels > max_levels:
        raise ValueError(f"{col} has more than {max_levels} distinct values")
    coded = levels.select("_level", (F.row_number().over(Window.orderBy(F.col("_level").cast("binary"))) - 1)
                          .cast("int").alias(out))
    return df.withColumn("_level", text).join(F.broadcast(coded), "_level", "left").drop("_level")
