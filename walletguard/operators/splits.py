"""Train/validation splits: by time, by class-stratified seeded hash, and per-class samples.

Random splits order rows by a seeded hash of the id inside each class, so
they are reproducible on every run and layout, and exact in size (unlike
`sampleBy` or `randomSplit`).  Positions come from the distributed ranking
helper, never from a window over a whole class.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletguard.operators.ordering import seeded_positions, seeded_sample
from walletguard.sources import schema as S

VALIDATION_START = 90


def temporal_split(df: DataFrame, cutoff: int = VALIDATION_START) -> tuple[DataFrame, DataFrame]:
    """(fit, valid): rows with period < cutoff and period >= cutoff.  NULL periods go to neither."""
    return df.where(F.col(S.PERIOD) < cutoff), df.where(F.col(S.PERIOD) >= cutoff)


def temporal_split_report(df: DataFrame, cutoff: int = VALIDATION_START, label: str = S.LABEL) -> DataFrame:
    """Per split ('fit', 'valid'): n_rows, period range, n_fraud and fraud_rate."""
    split = F.when(F.col(S.PERIOD) < cutoff, "fit").when(F.col(S.PERIOD) >= cutoff, "valid")
    return (df.withColumn("split", split).where(F.col("split").isNotNull()).groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min(S.PERIOD).alias("period_min"),
        F.max(S.PERIOD).alias("period_max"),
        F.count_if(F.col(label) == 1).alias("n_fraud"),
    ).withColumn("fraud_rate", F.col("n_fraud") / F.col("n_rows")))


def stratified_folds(df: DataFrame, k: int = 5, seed: int = 42, label: str = S.LABEL,
                     key: str = S.ID, out: str = "fold") -> DataFrame:
    """Add `out` in 0..k-1: within each class, fold sizes differ by at most one."""
    pos = seeded_positions(df, [label], key, seed, "_pos")
    return pos.withColumn(out, F.pmod(F.col("_pos"), F.lit(k)).cast("int")).drop("_pos")


def holdout_counts(class_sizes: dict, share: float) -> dict:
    """Holdout size per class: floor(share * n_c) plus one for the largest remainders,
    so the total is ceil(share * all rows) and each class is within 1 of its share."""
    total = sum(class_sizes.values())
    wanted = math.ceil(share * total - 1e-9)
    base = {c: math.floor(share * n + 1e-9) for c, n in class_sizes.items()}
    rest = wanted - sum(base.values())
    order = sorted(class_sizes, key=lambda c: (-(share * class_sizes[c] - base[c]), str(c)))
    for c in order[:rest]:
        base[c] += 1
    return base


def stratified_holdout(df: DataFrame, share: float = 0.2, seed: int = 42, label: str = S.LABEL,
                       key: str = S.ID, out: str = "holdout") -> DataFrame:
    """Add boolean `out`: a seeded random `share` of the rows, stratified by class.

    Class sizes (one number per class) are the only values brought to the driver.
    """
    sizes = {r[0]: r[1] for r in df.groupBy(label).count().collect()}
    counts = holdout_counts(sizes, share)
    quota = df.sparkSession.createDataFrame(
        [(c, int(n)) for c, n in counts.items()], f"{label} {df.schema[label].dataType.simpleString()}, _quota long")
    pos = seeded_positions(df, [label], key, seed, "_pos")
    return (pos.join(F.broadcast(quota), label, "left")
            .withColumn(out, F.col("_pos") < F.col("_quota")).drop("_pos", "_quota"))


def sample_per_class(df: DataFrame, n: int = 5000, seed: int = 42, label: str = S.LABEL,
                     key: str = S.ID) -> DataFrame:
    """min(n, class rows) rows per class, uniformly at random without replacement (seeded)."""
    return seeded_sample(df, [label], key, seed, n)
