"""Declared-schema reads fail on bad columns; score files and staged tables round-trip."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from walletguard.sources import schema as S
from walletguard.sources import tables
from walletguard.sources.sinks import write_stage, write_submission


def test_missing_or_mistyped_columns_fail(spark, data_root):
    work = tempfile.mkdtemp(prefix="wg-schema-", dir="/tmp")
    train = tables.read_train(spark, os.path.join(data_root, "sf0.001"))
    train.drop("amount").write.parquet(os.path.join(work, "missing.parquet"))
    train.withColumn("period", F.col("period").cast("string")).write.parquet(os.path.join(work, "typed.parquet"))
    with pytest.raises(tables.SchemaMismatch, match="missing column amount"):
        tables.read_table(spark, os.path.join(work, "missing.parquet"), S.TRAIN_SCHEMA)
    with pytest.raises(tables.SchemaMismatch, match="period is string"):
        tables.read_table(spark, os.path.join(work, "typed.parquet"), S.TRAIN_SCHEMA)


def test_nan_reads_as_null(spark):
    work = tempfile.mkdtemp(prefix="wg-nan-", dir="/tmp")
    spark.createDataFrame([("a", float("nan"))], "id string, target double").write.parquet(
        os.path.join(work, "t.parquet"))
    row = tables.read_table(spark, os.path.join(work, "t.parquet"), S.SUBMISSION_SCHEMA).first()
    assert row["target"] is None


def test_submission_csv_round_trip(spark, data_root):
    work = tempfile.mkdtemp(prefix="wg-sub-", dir="/tmp")
    template = tables.read_template(spark, os.path.join(data_root, "sf0.01"))
    scores = template.withColumn("target", F.lit(0.25))
    path = write_submission(scores, os.path.join(work, "out", "submission.csv"))
    with open(path) as fh:
        assert fh.readline().strip() == "id,target"
    back = tables.read_table(spark, path, S.SUBMISSION_SCHEMA, fmt="csv")
    assert sorted(back.collect()) == sorted(scores.collect())
    assert not [n for n in os.listdir(os.path.join(work, "out")) if n != "submission.csv"]


def test_stage_round_trip(spark, data_root):
    work = tempfile.mkdtemp(prefix="wg-stage-", dir="/tmp")
    train = tables.read_train(spark, os.path.join(data_root, "sf0.001"))
    write_stage(train, os.path.join(work, "train"), partition_by="period")
    back = spark.read.parquet(os.path.join(work, "train")).select(*train.columns)
    assert back.exceptAll(train).count() == 0 and train.exceptAll(back).count() == 0


def test_blended_submission_is_not_written_when_a_check_fails(spark, data_root):
    from walletguard.operators.scores import SubmissionRejected
    from walletguard.plans import score_jobs as SJ
    src = os.path.join(data_root, "sf0.01")
    work = tempfile.mkdtemp(prefix="wg-badsub-", dir="/tmp")
    # Made-up broken input: the stored test scores lose every id starting with 'tx_0'.
    ms = tables.read_model_scores(spark, src).where(~F.col("id").startswith("tx_0"))
    ms.write.parquet(os.path.join(work, "model_scores.parquet"))
    for name in ("test_transfers", "score_template", "train_transfers"):
        spark.read.parquet(os.path.join(src, f"{name}.parquet")).write.parquet(os.path.join(work, f"{name}.parquet"))
    out = os.path.join(work, "out", "submission.csv")
    with pytest.raises(SubmissionRejected):
        SJ.write_blended_submission(spark, work, out)
    assert not os.path.exists(out)
    good = os.path.join(work, "good.csv")
    SJ.write_blended_submission(spark, src, good)
    assert os.path.exists(good)


def test_score_file_at_a_uri(spark, tmp_path):
    from walletguard.sources.sinks import write_submission

    path = write_submission(spark.createDataFrame([("a", 0.5)], "id string, target double"), f"file:{tmp_path}/new/scores.csv")
    assert (tmp_path / "new/scores.csv").read_text().splitlines() == ["id,target", "a,0.5"]
    assert spark.read.option("header", True).csv(path).count() == 1
