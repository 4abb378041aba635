"""Booster families of the recipes, and their fits for a fixed number of rounds on MLlib.

The families of leaf-wise boosters are stated by depth (31, 63 and 127 leaves as
depth 5, 6 and 7).  Fits that stop early are in `walletguard.plans.resumable`.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, replace
from collections.abc import Callable, Sequence

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from walletguard.sources import schema as S


@dataclass(frozen=True)
class Preset:
    """Hyper-parameters of one booster family."""

    name: str
    step_size: float
    max_depth: int
    max_rounds: int
    patience: int
    min_leaf: int = 1
    row_share: float = 1.0
    column_share: float = 1.0
    stop_metric: str = "ap"
    weighted: bool = True

    def classifier(self, rounds: int, seed: int, features_col: str = "features", label: str = "label",
                   weight_col: str | None = "weight") -> GBTClassifier:
        subset = "all" if self.column_share >= 1.0 else str(self.column_share)
        params = dict(featuresCol=features_col, labelCol=label, maxIter=int(rounds), stepSize=self.step_size,
                      maxDepth=self.max_depth, minInstancesPerNode=self.min_leaf,
                      subsamplingRate=self.row_share, featureSubsetStrategy=subset, seed=int(seed),
                      lossType="logistic", maxBins=32)
        if self.weighted and weight_col:
            params["weightCol"] = weight_col
        return GBTClassifier(**params)


# Booster families of the recipes.
PRESETS = {
    "leafwise_fold": Preset("leafwise_fold", 0.05, 7, 2000, 100, min_leaf=50, row_share=0.8, column_share=0.8),
    "leafwise_regularised": Preset("leafwise_regularised", 0.03, 6, 3000, 200, min_leaf=100, row_share=0.7,
                                   column_share=0.7),
    "leafwise_seeded": Preset("leafwise_seeded", 0.03, 6, 3000, 150, min_leaf=100, row_share=0.7,
                              column_share=0.7),
    "leafwise_wide": Preset("leafwise_wide", 0.05, 7, 5000, 150, min_leaf=50, row_share=0.8, column_share=0.8),
    "depth6": Preset("depth6", 0.03, 6, 3000, 200),
    "depth6_sampled": Preset("depth6_sampled", 0.03, 6, 3000, 150, row_share=0.7, column_share=0.7),
    "depth6_sampled_logloss": Preset("depth6_sampled_logloss", 0.03, 6, 3000, 200, row_share=0.7,
                                     column_share=0.7, stop_metric="logloss"),
    "starter": Preset("starter", 0.06, 5, 150, 0, weighted=False),
}


def preset(name: str, **overrides) -> Preset:
    """A named preset, optionally with some fields replaced."""
    return replace(PRESETS[name], **overrides) if overrides else PRESETS[name]


# ------------------------------------------------------------------ inputs

def positive_weight(df: DataFrame, label: str = S.LABEL) -> float:
    """negatives / positives of `df` (1.0 without positives); a scalar for the weight column."""
    row = df.agg(F.count_if(F.col(label) == 0).alias("neg"), F.count_if(F.col(label) == 1).alias("pos")).first()
    return float(row["neg"]) / row["pos"] if row["pos"] else 1.0


def training_frame(df: DataFrame, features: Sequence[str], label: str = S.LABEL,
                   pos_weight: float | None = None, keep: Sequence[str] = (S.ID,)) -> DataFrame:
    """Assemble `features` into a vector with label and weight columns (features must be non-null)."""
    cols = [F.col(c).cast("double").alias(c) for c in features]
    base = df.select(*keep, F.col(label).cast("double").alias("label"), *cols)
    w = F.lit(1.0) if pos_weight is None else F.when(F.col("label") == 1, F.lit(float(pos_weight))).otherwise(1.0)
    base = base.withColumn("weight", w)
    return VectorAssembler(inputCols=list(features), outputCol="features").transform(base)


# Training rows per partition: boosting runs several small jobs per round, so
# partitions are sized by row count rather than by the scan's file splits.
ROWS_PER_PARTITION = 100_000


def sized_for_training(frame: DataFrame) -> DataFrame:
    """The rows in partitions of about ROWS_PER_PARTITION, so that every core of a cluster gets some."""
    rows, now = frame.count(), frame.rdd.getNumPartitions()
    wanted = max(1, -(-rows // ROWS_PER_PARTITION))
    return frame.coalesce(wanted) if wanted < now else frame.repartition(wanted) if wanted > now else frame


def fit_booster(train: DataFrame, features: Sequence[str], family: Preset, seed: int, rounds: int | None = None,
                pos_weight: float | None = None, label: str = S.LABEL) -> GBTClassificationModel:
    """Fit one class-weighted booster on `train` for `rounds` (default: the preset's maximum)."""
    frame = sized_for_training(training_frame(train, features, label, pos_weight if family.weighted else None))
    return family.classifier(rounds or family.max_rounds, seed).fit(frame)


def score(model: GBTClassificationModel, df: DataFrame, features: Sequence[str], out: str = "score",
          keep: Sequence[str] = (S.ID,)) -> DataFrame:
    """Probability of class 1 for every row of `df`."""
    frame = VectorAssembler(inputCols=list(features), outputCol="features").transform(
        df.select(*keep, *[F.col(c).cast("double").alias(c) for c in features]))
    return model.transform(frame).select(*keep, vector_to_array("probability")[1].alias(out))


# --------------------------------------------------- stopping and refitting

def stop_point(values: list[tuple[int, float | None]], patience: int, higher_better: bool,
                max_rounds: int) -> tuple[int, int | None]:
    """(best round so far, round where patience ran out or None)."""
    best_r, best_v = None, None
    for r, v in values:
        if v is not None and (best_v is None or (v > best_v if higher_better else v < best_v)):
            best_r, best_v = r, v
        anchor = best_r if best_r is not None else 0
        if r - anchor >= patience or r >= max_rounds:
            return best_r or 1, r
    return best_r or 1, None


def refit_rounds(best: int, scale: float = 1.0, floor: int = 1) -> int:
    """Rounds of the final fit: floor(best · scale), at least `floor`."""
    return max(int(math.floor(best * scale + 1e-9)), floor)


def run_parallel(tasks: Sequence[Callable[[], object]], parallelism: int = 4) -> list:
    """Run independent fits from driver threads; Spark schedules their jobs side by side."""
    if parallelism <= 1 or len(tasks) <= 1:
        return [t() for t in tasks]
    with ThreadPoolExecutor(max_workers=parallelism) as pool:
        return list(pool.map(lambda t: t(), tasks))
