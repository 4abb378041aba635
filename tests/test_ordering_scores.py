"""Exact ranks, quantiles, average precision and the submission checks."""

import random

import pytest

from walletguard.operators import ordering as O
from walletguard.operators import scores as SC


def test_average_ranks_share_ties(spark):
    df = spark.createDataFrame([(0.1,), (0.4,), (0.4,), (0.9,)], "score double")
    assert sorted(r["rank_score"] for r in O.average_ranks(df, [], "score").collect()) == [0.25, 0.625, 0.625, 1.0]


@pytest.mark.parametrize("buckets", [None, 1, 3])
def test_quantiles_interpolate(spark, buckets):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "v double")
    out = {r["quantile"]: r["quantile_value"]
           for r in O.exact_quantiles(df, [], "v", [0.25, 0.5, 0.95], buckets=buckets).collect()}
    assert out == pytest.approx({0.25: 1.75, 0.5: 3.0, 0.95: 9.1})


def test_distributed_and_buffered_quantiles_agree(spark):
    rng = random.Random(11)
    rows = [(rng.choice("abc"), float(rng.randint(0, 300))) for _ in range(2000)]
    df = spark.createDataFrame(rows, "g string, v double")
    qs = [0.0, 0.05, 0.33, 0.5, 0.9, 1.0]
    a = {(r["g"], r["quantile"]): r["quantile_value"] for r in O.exact_quantiles(df, ["g"], "v", qs).collect()}
    b = {(r["g"], r["quantile"]): r["quantile_value"]
         for r in O.exact_quantiles(df, ["g"], "v", qs, buckets=5).collect()}
    assert a.keys() == b.keys() and all(a[k] == pytest.approx(b[k]) for k in a)


@pytest.mark.parametrize("buckets", [None, 7, 300])
def test_running_totals_match_brute_force_with_many_buckets(spark, buckets):
    rng = random.Random(7)
    rows = [(rng.choice("xy"), float(rng.randint(0, 500)), rng.randint(0, 1)) for _ in range(1500)]
    df = spark.createDataFrame(rows, "g string, v double, y int").repartition(5)
    tot = O.running_totals(df, ["g"], "v", {"y": df["y"]}, descending=True, buckets=buckets).collect()
    for r in tot:
        want = sum(y for g, v, y in rows if g == r["g"] and v > r["v"])
        assert r["y_before"] == want
        assert r["distinct_before"] == len({v for g, v, _ in rows if g == r["g"] and v > r["v"]})


def test_average_precision_known_value(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1)], "score double, label int")
    assert SC.average_precision(df, by=[]).first()["average_precision"] == pytest.approx(5 / 6)


def test_average_precision_ignores_monotone_rescaling(spark):
    rng = random.Random(3)
    rows = [(rng.random(), rng.randint(0, 1)) for _ in range(300)]
    a = spark.createDataFrame(rows, "score double, label int")
    b = spark.createDataFrame([(s ** 3 * 10, y) for s, y in rows], "score double, label int")
    assert SC.average_precision(a, by=[]).first()[2] == pytest.approx(SC.average_precision(b, by=[]).first()[2])


def test_precision_recall_curve_end_point_and_monotone_recall(spark):
    df = spark.createDataFrame([(0.1, 0), (0.4, 0), (0.35, 1), (0.8, 1), (0.8, 0)], "score double, label int")
    pts = sorted(SC.precision_recall_curve(df, by=[]).collect(), key=lambda r: r["point"])
    assert pts[0]["threshold"] is None and pts[0]["precision"] == 1.0 and pts[0]["recall"] == 0.0
    assert pts[1]["threshold"] == 0.8 and pts[1]["predicted"] == 2 and pts[1]["tp"] == 1
    assert [p["recall"] for p in pts] == sorted(p["recall"] for p in pts)


def test_submission_checks_catch_each_fault(spark):
    test = spark.createDataFrame([("a",), ("b",), ("c",)], "id string")
    template = test
    # Made-up candidate: a repeated id, a target above 1, a NULL target and a missing id.
    bad = spark.createDataFrame([("a", 0.5), ("a", 1.01), ("b", None)], "id string, target double")
    checks = {r["check"]: r for r in SC.validate_submission(bad, test, template).collect()}
    assert not checks["unique_ids"]["passed"] and not checks["target_range"]["passed"]
    assert checks["target_range"]["offending"] == 2 and not checks["same_ids"]["passed"]
    assert checks["row_count"]["passed"] and checks["columns"]["passed"]
    good = spark.createDataFrame([("a", 0.0), ("b", 1.0), ("c", 0.3)], "id string, target double")
    assert all(r["passed"] for r in SC.validate_submission(good, test, template).collect())


def test_rank_blend_weights_families(spark):
    rows = [("test", "primary", 1, "a", 0.1), ("test", "primary", 1, "b", 0.9),
            ("test", "secondary", 1, "a", 0.8), ("test", "secondary", 1, "b", 0.2)]
    df = spark.createDataFrame(rows, "split string, model_family string, model_run int, id string, score double")
    out = {r["id"]: r["target"] for r in SC.rank_blend(df).collect()}
    assert out["a"] == pytest.approx(0.6 * 0.5 + 0.4 * 1.0)
    assert out["b"] == pytest.approx(0.6 * 1.0 + 0.4 * 0.5)


@pytest.mark.parametrize("buckets", [None, 1, 100])
def test_seeded_positions_are_a_permutation(spark, buckets):
    df = spark.createDataFrame([(f"k{i}", i % 3) for i in range(900)], "id string, g int").repartition(4)
    pos = O.seeded_positions(df, ["g"], "id", 42, buckets=buckets).collect()
    for g in range(3):
        assert sorted(r["position"] for r in pos if r["g"] == g) == list(range(300))
    again = {r["id"]: r["position"] for r in O.seeded_positions(df.coalesce(1), ["g"], "id", 42, buckets=buckets).collect()}
    assert again == {r["id"]: r["position"] for r in pos}


def test_rank_blend_ignores_other_families_and_keeps_single_ones(spark):
    rows = [("valid", "a", "primary", 1, 0.1), ("valid", "b", "primary", 1, 0.9), ("valid", "b", "secondary", 1, 0.5),
            ("valid", "a", "third", 1, 0.7), ("valid", "c", "third", 1, 0.2)]
    df = spark.createDataFrame(rows, "split string, id string, model_family string, model_run int, score double")
    out = {r["id"]: (r["primary_rank"], r["secondary_rank"], round(r["target"], 9)) for r in SC.rank_blend(df).collect()}
    assert out == {"a": (0.5, None, 0.5), "b": (1.0, 1.0, 1.0)}
