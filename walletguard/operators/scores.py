"""Score tools: ranks, precision-recall, average precision, blends, summaries, submission checks.

A *model* is one (model_family, model_run) pair.  Every per-model ordering
(ranks, running precision and recall) goes through the distributed
`running_totals` helper, so a model with billions of scores is never sorted
in one task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from walletguard.operators.cleaning import clip_scores
from walletguard.operators.joins import attach_group_values
from walletguard.operators.ordering import average_ranks, exact_quantiles, running_totals
from walletguard.sources import schema as S

MODEL = ["model_family", "model_run"]
# Blend weights of the two model families: leaf-wise primary, depth-6 secondary.
RANK_BLEND_WEIGHTS = {"primary": 0.6, "secondary": 0.4}
# Cut-offs of the score summary.
SUMMARY_CUTOFFS = (0.5, 0.3, 0.1)


def clean_scores(scores: DataFrame) -> DataFrame:
    """Exact repeats counted once, NULL scores dropped."""
    return scores.distinct().where(F.col("score").isNotNull())


def labelled_validation(scores: DataFrame, train: DataFrame, split: str = "valid",
                        label: str = S.LABEL) -> DataFrame:
    """Validation scores paired with the label of the train row with the same id (unmatched ids dropped)."""
    labels = train.select(S.ID, F.col(label).cast("int").alias("label"))
    return scores.where(F.col("split") == split).join(labels, S.ID, "inner")


def rank_normalise(scores: DataFrame, by: Sequence[str] = ("split", *MODEL), score: str = "score",
                   out: str = "rank_score") -> DataFrame:
    """Average rank / n of `score` within each `by` group; ties share their mean rank."""
    return average_ranks(scores, list(by), score, out)


def precision_recall_curve(labelled: DataFrame, by: Sequence[str] = MODEL, score: str = "score",
                           label: str = "label") -> DataFrame:
    """Precision and recall at every distinct score, descending, plus the end point 0.

    Point 0: threshold NULL, recall 0, precision 1, tp 0, predicted 0.  Point
    i > 0 is the i-th largest distinct score t: predicted = scores >= t, tp =
    positives among them, recall = tp / all positives (NULL when none).
    """
    by = list(by)
    tot = running_totals(labelled, by, score, {"_p": F.col(label).cast("long"), "_c": F.lit(1).cast("long")},
                         descending=True)
    positives = labelled.groupBy(*by).agg(F.sum(F.col(label).cast("long")).alias("_npos"))
    joined = attach_group_values(tot, positives, by, score)
    curve = joined.select(
        *by,
        (F.col("distinct_before") + 1).cast("int").alias("point"),
        F.col(score).alias("threshold"),
        (F.col("_c_before") + F.col("_c")).alias("predicted"),
        (F.col("_p_before") + F.col("_p")).alias("tp"),
        F.col("_npos"),
    ).withColumns({
        "precision": F.col("tp") / F.col("predicted"),
        "recall": F.try_divide(F.col("tp").cast("double"), F.col("_npos")),
    }).drop("_npos")
    ends = positives.select(*by, F.lit(0).alias("point"), F.lit(None).cast("double").alias("threshold"),
                            F.lit(0).cast("long").alias("predicted"), F.lit(0).cast("long").alias("tp"),
                            F.lit(1.0).alias("precision"), F.lit(0.0).alias("recall"))
    return ends.unionByName(curve)


def average_precision(labelled: DataFrame, by: Sequence[str] = MODEL, score: str = "score",
                      label: str = "label", rows: str | None = None) -> DataFrame:
    """AP = Σ (recall_t − recall_prev) · precision_t over distinct thresholds t, descending.

    One row per group: n_scored, n_positive, average_precision (NULL without
    positives).  Ties are one threshold, so any strictly increasing change of
    the scores leaves AP unchanged.  With `rows`, each row stands for that many
    scored rows and `label` holds the number of positives among them.
    """
    by = list(by)
    count = F.col(rows) if rows else F.lit(1)
    tot = running_totals(labelled, by, score, {"_p": F.col(label).cast("long"), "_c": count.cast("long")},
                         descending=True)
    ap = tot.groupBy(*by).agg(
        F.sum(F.col("_p") * (F.col("_p_before") + F.col("_p")) / (F.col("_c_before") + F.col("_c"))).alias("_num"),
        F.sum("_c").alias("n_scored"),
        F.sum("_p").alias("n_positive"),
    )
    return ap.select(*by, F.col("n_scored").cast("long"), F.col("n_positive").cast("long"),
                     F.try_divide(F.col("_num"), F.col("n_positive")).alias("average_precision"))


def mean_blend(scores: DataFrame, keys: Sequence[str] = ("split", S.ID)) -> DataFrame:
    """Equal mean of the models' scores per key, clipped to [0, 1]."""
    blended = scores.groupBy(*keys).agg(
        F.count_distinct(*[F.col(c) for c in MODEL]).cast("int").alias("n_models"),
        F.avg("score").alias(S.TARGET),
    )
    return clip_scores(blended, S.TARGET)


def rank_blend(scores: DataFrame, weights: Mapping[str, float] = RANK_BLEND_WEIGHTS,
               keys: Sequence[str] = ("split", S.ID)) -> DataFrame:
    """Weighted normalised-rank blend: rank each model within its split, average per family, weight families.

    Returns the keys, `<family>_rank` (mean rank over the family's models that
    scored the row, NULL if none did) for each weighted family, and target =
    Σ_f w_f · rank_f / Σ_f w_f over the families that scored the row: a ranking
    in (0, 1], not a probability.  Families without a weight are ignored.  Any
    strictly increasing change of one model's scores leaves the blend unchanged.
    """
    keys = list(keys)
    weighted = scores.where(F.col("model_family").isin(list(weights)))
    ranked = rank_normalise(weighted, by=["split", *MODEL])
    means = ranked.groupBy(*keys).agg(*[
        F.avg(F.when(F.col("model_family") == f, F.col("rank_score"))).alias(f"{f}_rank") for f in weights])
    total = sum((F.coalesce(F.lit(float(w)) * F.col(f"{f}_rank"), F.lit(0.0)) for f, w in weights.items()), F.lit(0.0))
    given = sum((F.when(F.col(f"{f}_rank").isNotNull(), F.lit(float(w))).otherwise(0.0) for f, w in weights.items()),
                F.lit(0.0))
    return means.withColumn(S.TARGET, total / given)


def compare_models(scores: DataFrame, train: DataFrame, persist=None) -> DataFrame:
    """Validation AP of every model, of the mean blend and of the rank blend, with the best flagged.

    The labelled validation scores feed five aggregates; `persist` (for
    example a checkpoint) may materialise them once so the label join is not
    repeated per branch.
    """
    lab = labelled_validation(scores.where(F.col("split") == "valid"), train)
    if persist is not None:
        lab = persist(lab)
    per_model = average_precision(lab).select(
        F.concat_ws("_", "model_family", F.col("model_run").cast("string")).alias("model"),
        "n_scored", "n_positive", "average_precision")
    labels = lab.select(S.ID, "label").distinct()
    unlabelled = lab.drop("label")
    blends = []
    for name, blended in (("mean_blend", mean_blend(unlabelled)), ("rank_blend", rank_blend(unlabelled))):
        scored = blended.select(S.ID, F.col(S.TARGET).alias("score")).join(labels, S.ID, "inner")
        blends.append(average_precision(scored.withColumn("model", F.lit(name)), by=["model"]))
    allm = per_model.unionByName(blends[0]).unionByName(blends[1])
    best = allm.agg(F.max("average_precision").alias("_best"))
    return allm.crossJoin(F.broadcast(best)).withColumn(
        "is_best", F.coalesce(F.col("average_precision") == F.col("_best"), F.lit(False))).drop("_best")


def score_summary(scores: DataFrame, by: Sequence[str] = ("split", *MODEL),
                  cutoffs: Sequence[float] = SUMMARY_CUTOFFS) -> DataFrame:
    """n, min, max, mean, interpolated median and the share (in %) strictly above each cut-off."""
    by = list(by)
    base = scores.groupBy(*by).agg(
        F.count("score").alias("n"), F.min("score").alias("min"), F.max("score").alias("max"),
        F.avg("score").alias("mean"),
        *[(100.0 * F.count_if(F.col("score") > c) / F.count("score")).alias(
            "pct_above_" + str(c).replace(".", "_")) for c in cutoffs],
    )
    med = exact_quantiles(scores, by, "score", [0.5], "median").drop("quantile", "n")
    out = base.join(med, by, "left")
    return out.select(*by, "n", "min", "max", "mean", "median",
                      *["pct_above_" + str(c).replace(".", "_") for c in cutoffs])


def validate_submission(candidate: DataFrame, test: DataFrame, template: DataFrame) -> DataFrame:
    """The five submission checks as (check, passed, offending) rows.

    row_count: candidate rows vs test rows; columns: exactly (id, target);
    unique_ids: rows minus distinct ids; target_range: NULL or outside [0, 1];
    same_ids: distinct ids in exactly one of candidate and template.
    """
    columns_ok = candidate.columns == [S.ID, S.TARGET]
    if columns_ok:
        cand = candidate
        target_bad = F.count_if(F.col(S.TARGET).isNull() | (F.col(S.TARGET) < 0) | (F.col(S.TARGET) > 1))
    else:
        cand = candidate.select(S.ID) if S.ID in candidate.columns else candidate.select(F.lit(None).alias(S.ID))
        target_bad = F.count(F.lit(1)) if S.TARGET not in candidate.columns else F.count_if(
            F.col(S.TARGET).isNull() | (F.col(S.TARGET) < 0) | (F.col(S.TARGET) > 1))
        if S.TARGET in candidate.columns:
            cand = candidate.select(S.ID, S.TARGET)
    stats = cand.agg(F.count(F.lit(1)).alias("_rows"), F.count_distinct(S.ID).alias("_ids"),
                     target_bad.alias("_bad"))
    n_test = test.agg(F.count(F.lit(1)).alias("_test_rows"))
    c_ids = cand.select(S.ID).where(F.col(S.ID).isNotNull()).distinct()
    t_ids = template.select(S.ID).where(F.col(S.ID).isNotNull()).distinct()
    only_one = (c_ids.withColumn("_c", F.lit(1)).join(t_ids.withColumn("_t", F.lit(1)), S.ID, "full_outer")
                .agg(F.count_if(F.col("_c").isNull() | F.col("_t").isNull()).alias("_diff")))
    row = stats.crossJoin(n_test).crossJoin(only_one)
    checks = row.select(F.explode(F.array(
        F.struct(F.lit("row_count").alias("check"), F.abs(F.col("_rows") - F.col("_test_rows")).alias("offending")),
        F.struct(F.lit("columns").alias("check"), F.lit(0 if columns_ok else 1).cast("long").alias("offending")),
        F.struct(F.lit("unique_ids").alias("check"), (F.col("_rows") - F.col("_ids")).alias("offending")),
        F.struct(F.lit("target_range").alias("check"), F.col("_bad").cast("long").alias("offending")),
        F.struct(F.lit("same_ids").alias("check"), F.col("_diff").cast("long").alias("offending")),
    )).alias("c")).select("c.check", (F.col("c.offending") == 0).alias("passed"),
                          F.col("c.offending").cast("long").alias("offending"))
    return checks


class SubmissionRejected(ValueError):
    """A score file failed at least one submission check."""


def assert_valid_submission(candidate: DataFrame, test: DataFrame, template: DataFrame) -> list:
    """Run the five checks; raise SubmissionRejected listing the failures. Returns the check rows."""
    rows = validate_submission(candidate, test, template).collect()
    failed = [f"{r['check']} ({r['offending']})" for r in rows if not r["passed"]]
    if failed:
        raise SubmissionRejected("submission fails: " + ", ".join(failed))
    return rows
