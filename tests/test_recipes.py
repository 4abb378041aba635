"""The scoring recipes end to end, with few boosting rounds so the machinery runs quickly.

The registered jobs use the recipes' own round limits and patience; here
`overrides` shrinks them to exercise stopping, refitting, blending, checks
and writing on real tables.
"""

import os

import pytest
from pyspark.sql import functions as F

from walletguard.plans import model_jobs as MJ
from walletguard.sources import tables

QUICK = {"max_rounds": 12, "patience": 4}


@pytest.fixture(scope="module")
def folder(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def valid_rate(spark, folder):
    train = tables.read_train(spark, folder)
    return train.where("period >= 90").agg(F.avg("fraud_flag")).first()[0]


def check_submission(spark, folder, scores):
    test = tables.read_test(spark, folder)
    assert scores.columns == ["id", "target"]
    assert scores.count() == test.count()
    assert scores.where("target is null or target < 0 or target > 1").count() == 0
    assert scores.join(test, "id", "left_anti").count() == 0


def test_early_stopping_round_rows(spark, folder):
    rows = MJ.early_stopping_round(spark, folder, overrides=QUICK).orderBy("round").collect()
    best = [r["round"] for r in rows if r["is_best"]]
    assert len(best) == 1
    assert rows[-1]["round"] == min(best[0] + QUICK["patience"], QUICK["max_rounds"])
    assert [r["round"] for r in rows] == list(range(1, len(rows) + 1))
    top = max(r["ap"] for r in rows)
    assert min(r["round"] for r in rows if r["ap"] == top) == best[0]


def test_refit_full_and_score(spark, folder):
    out = MJ.refit_full_and_score(spark, folder, overrides=QUICK)
    assert out.select("refit_rounds").distinct().count() == 1
    assert out.where("target is null or target < 0 or target > 1").count() == 0


def test_seed_rank_recipe(spark, folder, valid_rate):
    res = MJ.seed_rank_recipe(spark, folder, seeds=(42, 7), overrides=QUICK)
    check_submission(spark, folder, res.scores)
    assert len(res.metrics["models"]) == 4
    assert res.metrics["blend_valid_ap"] > valid_rate


def test_signal_recipe(spark, folder, valid_rate):
    res = MJ.signal_recipe(spark, folder, seeds=(42,), overrides=QUICK)
    check_submission(spark, folder, res.scores)
    assert all(m["refit"] >= 100 for m in res.metrics["models"])


def test_two_model_recipes(spark, folder, valid_rate):
    for job in (MJ.ledger_feature_scoring, MJ.selected_feature_blend):
        check_submission(spark, folder, job(spark, folder, overrides=QUICK))


def test_temporal_recipe(spark, folder, valid_rate):
    res = MJ.temporal_recipe(spark, folder, overrides=QUICK)
    check_submission(spark, folder, res.scores)
    assert res.metrics["valid_ap"] > valid_rate


def test_cross_validation(spark, folder):
    train = tables.read_train(spark, folder)
    oof = MJ.cross_validate_booster(spark, folder, overrides=QUICK)
    assert oof.count() == train.count() and oof.select("id").distinct().count() == train.count()
    from walletguard.operators.scores import average_precision
    lab = oof.join(train.select("id", F.col("fraud_flag").alias("label")), "id").withColumnRenamed("oof_score", "score")
    rate = train.agg(F.avg("fraud_flag")).first()[0]
    assert average_precision(lab, by=[]).first()["average_precision"] > rate


def test_starter_and_wide(spark, folder, valid_rate):
    res = MJ.starter_recipe(spark, folder, overrides={"max_rounds": 12})
    check_submission(spark, folder, res.scores)
    assert res.metrics["valid_ap"] > valid_rate
    wide = MJ.wide_recipe(spark, folder, overrides=QUICK)
    check_submission(spark, folder, wide.scores)


def test_permutation_selection(spark, folder):
    out = MJ.permutation_feature_selection(spark, folder, rounds=8).collect()
    assert len(out) == 20 and all(r["kept"] == (r["importance"] > 0) for r in out)
