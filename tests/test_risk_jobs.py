"""Fraud probabilities and money loops on hand-made rows."""

import os

import pytest

from walletguard.plans import risk_jobs as KJ
from walletguard.sources import tables

TRANSFER = "id string, period int, origin_account string, destination_account string, amount double, fraud_flag int"


def test_probabilities_never_fall_and_run_straight_between_scores(spark):
    learning = spark.createDataFrame([(0.1, 0.0), (0.2, 1.0), (0.3, 0.0), (0.4, 1.0), (None, 1.0)], "score double, label double")
    scored = spark.createDataFrame([("a", 0.0), ("b", 0.2), ("c", 0.25), ("d", 0.35), ("e", 0.9), ("f", None)], "id string, score double")
    got = {r["id"]: r["probability"] for r in KJ.calibrate(scored, learning).collect()}
    assert got == {"a": 0.0, "b": 0.5, "c": 0.5, "d": pytest.approx(0.75), "e": 1.0, "f": None}


def test_nothing_learned_gives_no_probability(spark):
    empty = spark.createDataFrame([], "score double, label double")
    scored = spark.createDataFrame([("a", 0.5)], "id string, score double")
    assert [r["probability"] for r in KJ.calibrate(scored, empty).collect()] == [None]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_every_unlabelled_transfer_has_its_probability(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    rows = KJ.calibrated_fraud_probability(spark, folder).collect()
    assert len(rows) == tables.read_test(spark, folder).count()
    known = sorted((r["score"], r["probability"]) for r in rows if r["score"] is not None)
    assert known and all(0 <= p <= 1 for _, p in known)
    assert all(a[1] <= b[1] + 1e-12 for a, b in zip(known, known[1:]))


def test_loops_of_two_and_three_accounts(spark):
    rows = [("t1", 1, "a", "b", 100.0, 1), ("t2", 3, "b", "a", 50.0, None),
            ("t3", 4, "b", "c", 80.0, 1), ("t4", 29, "c", "a", None, 0),
            ("late", 30, "c", "a", 5.0, 0), ("same", 1, "b", "a", 5.0, 0),
            ("self", 2, "a", "a", 5.0, 0), ("lost", 2, "a", None, 5.0, 0)]
    got = {(r["account"], r["first_id"], r["second_id"], r["third_id"]): r for r in KJ.find_loops(spark.createDataFrame(rows, TRANSFER)).collect()}
    assert set(got) == {("a", "t1", "t2", None), ("a", "t1", "t3", "t4")}
    two, three = got["a", "t1", "t2", None], got["a", "t1", "t3", "t4"]
    assert (two["returned_amount"], two["returned_share"], two["n_frauds"], two["last_period"]) == (50.0, 0.5, 1, 3)
    assert (three["returned_amount"], three["returned_share"], three["n_frauds"]) == (None, None, 2)


def test_a_ring_starts_at_each_of_its_accounts(spark):
    pairs = spark.createDataFrame([("a", "b"), ("b", "c"), ("c", "a"), ("a", "c"), ("b", "d")], "payer string, payee string")
    assert {tuple(r) for r in KJ.account_cycles(pairs).select("a", "b", "c").collect()} == {("a", "b", "c"), ("b", "c", "a"), ("c", "a", "b")}
