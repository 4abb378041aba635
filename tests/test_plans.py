"""Physical-plan properties: no Python UDFs, pushed-down filters, no single-partition shuffles for ranks."""

import os
import re

import pytest

from walletguard.operators import ordering
from walletguard.plans import feature_jobs as FJ
from walletguard.plans import matrices as M
from walletguard.plans import report_jobs as RJ
from walletguard.plans import score_jobs as SJ
from walletguard.plans.common import train_test


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.mark.parametrize("job", [FJ.ledger_feature_matrix, FJ.wide_feature_tables, FJ.oof_target_encode,
                                 RJ.describe_numeric, RJ.box_stats_by_operation_class, SJ.rank_normalise_scores,
                                 SJ.precision_recall_curve, SJ.compare_models])
def test_no_python_udf(spark, folder, job):
    text = plan(job(spark, folder))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


@pytest.mark.parametrize("job", [SJ.rank_normalise_scores, SJ.precision_recall_curve, SJ.average_precision_by_model,
                                 RJ.stratified_folds, RJ.describe_numeric, RJ.sample_per_class])
def test_ranks_do_not_gather_into_one_partition(spark, folder, job):
    assert "SinglePartition" not in plan(job(spark, folder))


@pytest.mark.parametrize("job", [FJ.median_impute, FJ.big_amount_flag, RJ.amount_quantiles_by_class])
def test_quantiles_do_not_buffer_a_group(spark, folder, job):
    text = plan(job(spark, folder)).lower()
    assert "percentile(" not in text and "median(" not in text


def test_period_filter_reaches_the_scan(spark, folder):
    text = plan(FJ.amount_vs_sender_max(spark, folder))
    assert "PushedFilters: [IsNotNull(period), LessThan(period,90)" in text or "LessThan(period,90)" in text


def test_projection_prunes_scan_columns(spark, folder):
    text = plan(FJ.no_move_flags_loose(spark, folder))
    scan = [line for line in text.splitlines() if "FileScan parquet" in line][0]
    assert "fraud_flag" not in scan and "operation" not in scan


@pytest.mark.parametrize("job", [RJ.amount_log_histogram, SJ.rank_normalise_scores, SJ.precision_recall_curve])
def test_rows_do_not_meet_by_class_or_model_alone(spark, folder, job, monkeypatch):
    # Small ranges give these few rows the plan of a table with many millions of distinct values.
    monkeypatch.setattr(ordering, "VALUES_PER_BUCKET", 100)
    setting = "spark.sql.autoBroadcastJoinThreshold"
    limit = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        joins = re.findall(r"SortMergeJoin \[(.*?)\], \[", plan(job(spark, folder)))
    finally:
        spark.conf.set(setting, limit)
    keys = [set(re.findall(r"(\w+)#", j)) for j in joins]
    assert keys and not [k for k in keys if k <= {"fraud_flag", "split", "model_family", "model_run"}]


def join_keys(spark, df_of) -> list[set[str]]:
    """Key columns of each shuffled join when no table counts as small."""
    setting = "spark.sql.autoBroadcastJoinThreshold"
    limit = spark.conf.get(setting)
    spark.conf.set(setting, "-1")
    try:
        joins = re.findall(r"SortMergeJoin \[(.*?)\], \[", plan(df_of()))
    finally:
        spark.conf.set(setting, limit)
    return [set(re.findall(r"(\w+)#", j)) for j in joins]


def test_rows_do_not_meet_by_period(spark, folder):
    keys = join_keys(spark, lambda: M.wide_feature_tables(*train_test(spark, folder)))
    assert keys and {"period"} not in keys


def test_rows_do_not_meet_by_operation(spark, folder):
    keys = join_keys(spark, lambda: M.ledger_feature_matrix(*train_test(spark, folder)))
    # Per key one join puts the statistics of both sources side by side; the rows are joined by account only.
    assert sorted(map(sorted, keys)) == 2 * [["destination_account"]] + [["operation"]] + 2 * [["origin_account"]]
