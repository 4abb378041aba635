"""Jobs over stored model scores: ranks, precision-recall, average precision, blends and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pyspark.sql import Window

from walletguard.operators import scores as SC
from walletguard.session import materialise
from walletguard.session import scratch_path
from walletguard.sources import schema as S
from walletguard.sources import tables
from walletguard.sources.sinks import write_submission

_CLEAN_SCORES_SQL = "WITH ms AS (SELECT DISTINCT * FROM model_scores WHERE score IS NOT NULL)"
_LABELLED_SQL = _CLEAN_SCORES_SQL + """
, lab AS (SELECT ms.model_family, ms.model_run, ms.score, t.fraud_flag AS label
          FROM ms JOIN train_transfers t ON ms.id = t.id WHERE ms.split = 'valid')
"""


def _scores(spark: SparkSession, folder: str) -> DataFrame:
    return SC.clean_scores(tables.read_model_scores(spark, folder))


def rank_normalise_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's scores as normalised average ranks within a split."""
    ranked = SC.rank_normalise(_scores(spark, folder))
    return ranked.select("split", "model_family", "model_run", S.ID, "score", "rank_score")


RANK_NORMALISE_SCORES_SQL = _CLEAN_SCORES_SQL + """
SELECT split, model_family, model_run, id, score,
  ((rank() OVER w - 1) + (COUNT(*) OVER (PARTITION BY split, model_family, model_run, score) + 1) / 2.0)
    / COUNT(*) OVER (PARTITION BY split, model_family, model_run) AS rank_score
FROM ms WINDOW w AS (PARTITION BY split, model_family, model_run ORDER BY score)
"""


def precision_recall_curve(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's precision and recall on validation transfers at every distinct threshold."""
    lab = SC.labelled_validation(_scores(spark, folder), tables.read_train(spark, folder))
    return SC.precision_recall_curve(lab).select(
        "model_family", "model_run", "point", "threshold", "predicted", "tp", "precision", "recall")


PRECISION_RECALL_CURVE_SQL = _LABELLED_SQL + """
, d AS (SELECT model_family, model_run, score, COUNT(*) AS c, SUM(label) AS p FROM lab
        GROUP BY model_family, model_run, score),
pos AS (SELECT model_family, model_run, SUM(label) AS tot FROM lab GROUP BY model_family, model_run),
cur AS (SELECT model_family, model_run, score,
          CAST(row_number() OVER (PARTITION BY model_family, model_run ORDER BY score DESC) AS INT) AS point,
          SUM(c) OVER (PARTITION BY model_family, model_run ORDER BY score DESC) AS predicted,
          SUM(p) OVER (PARTITION BY model_family, model_run ORDER BY score DESC) AS tp FROM d)
SELECT cur.model_family, cur.model_run, cur.point, cur.score AS threshold, CAST(cur.predicted AS BIGINT) AS predicted,
  CAST(cur.tp AS BIGINT) AS tp, cur.tp * 1.0 / cur.predicted AS precision, cur.tp * 1.0 / NULLIF(pos.tot, 0) AS recall
FROM cur JOIN pos USING (model_family, model_run)
UNION ALL
SELECT model_family, model_run, 0, CAST(NULL AS DOUBLE), CAST(0 AS BIGINT), CAST(0 AS BIGINT), 1.0, 0.0 FROM pos
"""


def average_precision_by_model(spark: SparkSession, folder: str) -> DataFrame:
    """Each model's average precision on the validation transfers."""
    lab = SC.labelled_validation(_scores(spark, folder), tables.read_train(spark, folder))
    return SC.average_precision(lab)


AVERAGE_PRECISION_BY_MODEL_SQL = _LABELLED_SQL + """
, d AS (SELECT model_family, model_run, score, COUNT(*) AS c, SUM(label) AS p FROM lab
        GROUP BY model_family, model_run, score),
cur AS (SELECT model_family, model_run, c, p,
          SUM(c) OVER (PARTITION BY model_family, model_run ORDER BY score DESC) AS predicted,
          SUM(p) OVER (PARTITION BY model_family, model_run ORDER BY score DESC) AS tp FROM d)
SELECT model_family, model_run, CAST(SUM(c) AS BIGINT) AS n_scored, CAST(SUM(p) AS BIGINT) AS n_positive,
  SUM(p * tp * 1.0 / predicted) / NULLIF(SUM(p), 0) AS average_precision
FROM cur GROUP BY model_family, model_run
"""


def mean_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Plain mean of the models' probabilities per transfer, clipped to [0, 1]."""
    return SC.mean_blend(_scores(spark, folder)).select("split", S.ID, "n_models", S.TARGET)


MEAN_BLEND_SQL = _CLEAN_SCORES_SQL + """
SELECT split, id, CAST(COUNT(DISTINCT (model_family, model_run)) AS INT) AS n_models,
  least(greatest(AVG(score), 0.0), 1.0) AS target
FROM ms GROUP BY split, id
"""


def rank_blend(spark: SparkSession, folder: str) -> DataFrame:
    """Weighted normalised-rank blend: rank per model, mean per family, 0.6 primary + 0.4 secondary."""
    return SC.rank_blend(_scores(spark, folder)).select("split", S.ID, "primary_rank", "secondary_rank", S.TARGET)


def compare_models(spark: SparkSession, folder: str) -> DataFrame:
    """Validation AP of every model, of the mean blend and of the rank blend."""
    return SC.compare_models(_scores(spark, folder), tables.read_train(spark, folder), persist=materialise)


def score_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Score distribution of each model and split with shares above 0.5, 0.3 and 0.1."""
    return SC.score_summary(_scores(spark, folder))


SCORE_SUMMARY_SQL = _CLEAN_SCORES_SQL + """
SELECT split, model_family, model_run, COUNT(*) AS n, MIN(score) AS min, MAX(score) AS max, AVG(score) AS mean,
  quantile_cont(score, 0.5) AS median,
  100.0 * COUNT(*) FILTER (WHERE score > 0.5) / COUNT(*) AS pct_above_0_5,
  100.0 * COUNT(*) FILTER (WHERE score > 0.3) / COUNT(*) AS pct_above_0_3,
  100.0 * COUNT(*) FILTER (WHERE score > 0.1) / COUNT(*) AS pct_above_0_1
FROM ms GROUP BY split, model_family, model_run
"""


def _candidate(spark: SparkSession, folder: str) -> DataFrame:
    ms = tables.read_model_scores(spark, folder)
    return ms.where((F.col("split") == "test") & (F.col("model_family") == "primary") & (F.col("model_run") == 42)
                    ).select(S.ID, F.col("score").alias(S.TARGET))


def validate_submission(spark: SparkSession, folder: str) -> DataFrame:
    """The five submission checks on the stored scores of model primary_42 for the test split."""
    return SC.validate_submission(_candidate(spark, folder), tables.read_test(spark, folder),
                                  tables.read_template(spark, folder))


VALIDATE_SUBMISSION_SQL = """
WITH c AS (SELECT id, score AS target FROM model_scores WHERE split = 'test' AND model_family = 'primary'
           AND model_run = 42),
s AS (SELECT COUNT(*) AS rows, COUNT(DISTINCT id) AS ids,
        COUNT(*) FILTER (WHERE target IS NULL OR target < 0 OR target > 1) AS bad FROM c),
x AS (SELECT (SELECT COUNT(*) FROM (SELECT DISTINCT id FROM c EXCEPT SELECT DISTINCT id FROM score_template) a)
           + (SELECT COUNT(*) FROM (SELECT DISTINCT id FROM score_template EXCEPT SELECT DISTINCT id FROM c) b) AS d)
SELECT 'row_count' AS "check", abs(s.rows - (SELECT COUNT(*) FROM test_transfers)) = 0 AS passed,
  CAST(abs(s.rows - (SELECT COUNT(*) FROM test_transfers)) AS BIGINT) AS offending FROM s
UNION ALL SELECT 'columns', true, CAST(0 AS BIGINT)
UNION ALL SELECT 'unique_ids', s.rows - s.ids = 0, CAST(s.rows - s.ids AS BIGINT) FROM s
UNION ALL SELECT 'target_range', s.bad = 0, CAST(s.bad AS BIGINT) FROM s
UNION ALL SELECT 'same_ids', x.d = 0, CAST(x.d AS BIGINT) FROM x
"""


def blended_submission(spark: SparkSession, folder: str) -> DataFrame:
    """Rank blend of every model's test scores as an (id, target) table."""
    blended = SC.rank_blend(_scores(spark, folder).where(F.col("split") == "test"))
    return blended.select(S.ID, S.TARGET)


def write_blended_submission(spark: SparkSession, folder: str, out_path: str | None = None) -> DataFrame:
    """Rank-blend all models' test scores, validate the five rules, then write one id,target CSV.

    A failed check raises before anything is written.  Without `out_path`
    the file goes to a fresh folder under the shared checkpoint folder.
    """
    sub = blended_submission(spark, folder)
    SC.assert_valid_submission(sub, tables.read_test(spark, folder), tables.read_template(spark, folder))
    path = out_path or scratch_path(spark, "submission") + "/submission.csv"
    write_submission(sub, path)
    return sub


def mean_fold_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Per-fold feature importances of each stored model averaged over its folds."""
    fi = tables.read_named(spark, folder, "fold_importances")
    return fi.groupBy("model_family", "model_run", "feature").agg(
        F.count_distinct("fold").cast("int").alias("n_folds"), F.avg("importance").alias("mean_importance"),
        F.min("importance").alias("min_importance"), F.max("importance").alias("max_importance"))


MEAN_FOLD_IMPORTANCE_SQL = """
SELECT model_family, model_run, feature, CAST(COUNT(DISTINCT fold) AS INT) AS n_folds,
  AVG(importance) AS mean_importance, MIN(importance) AS min_importance, MAX(importance) AS max_importance
FROM fold_importances GROUP BY model_family, model_run, feature
"""


def top_features(spark: SparkSession, folder: str, k: int = 10) -> DataFrame:
    """Each stored model's ten most important features by mean fold importance (a top-k report)."""
    mean = mean_fold_importance(spark, folder)
    by_model = Window.partitionBy("model_family", "model_run")
    ranked = mean.withColumns({
        "rank": F.row_number().over(by_model.orderBy(F.col("mean_importance").desc(), F.col("feature"))),
        "_total": F.sum("mean_importance").over(by_model)})
    return ranked.where(F.col("rank") <= k).select(
        "model_family", "model_run", F.col("rank").cast("int"), "feature", "mean_importance",
        F.try_divide(F.col("mean_importance"), F.col("_total")).alias("share"))


TOP_FEATURES_SQL = """
WITH m AS (SELECT model_family, model_run, feature, AVG(importance) AS mean_importance FROM fold_importances
           GROUP BY 1, 2, 3),
r AS (SELECT *, row_number() OVER (PARTITION BY model_family, model_run ORDER BY mean_importance DESC, feature) AS rk,
        SUM(mean_importance) OVER (PARTITION BY model_family, model_run) AS tot FROM m)
SELECT model_family, model_run, CAST(rk AS INT) AS rank, feature, mean_importance,
  mean_importance / NULLIF(tot, 0) AS share FROM r WHERE rk <= 10
"""
