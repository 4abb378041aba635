"""Case list, feature shift, encoding leakage and backtest jobs against hand-worked or brute-force results."""

import os

import pytest
from pyspark.sql import functions as F

from tests.compare import duck
from tests.rows import transfers
from walletguard.operators import profiling as R
from walletguard.operators.ordering import global_positions
from walletguard.plans import history_jobs as HJ
from walletguard.plans import score_jobs as SJ
from walletguard.sources import schema as S


def test_largest_gap_between_two_samples(spark):
    rows = [("a", 1.0, 5.0), ("a", 2.0, 0.0), ("a", 2.0 + 1e-15, 0.0), ("a", 3.0, 5.0), ("b", 2.0, 5.0), ("b", 3.0, 5.0)]
    df = spark.createDataFrame(rows, "side string, x double, y double")
    found = {r["feature"]: r for r in R.distribution_shift(df, ["x", "y"], F.col("side") == "a", F.col("side") == "b",
                                                           ("old", "new")).collect()}
    assert found["x"]["max_gap"] == pytest.approx(0.25)
    assert (found["x"]["old_mean"], found["x"]["new_mean"]) == pytest.approx((2.0, 2.5))
    assert found["y"]["max_gap"] == pytest.approx(0.5)
    assert (found["y"]["old_zero_share"], found["y"]["new_zero_share"]) == (0.5, 0.0)


def test_change_ratios_are_clipped_and_binned(spark):
    df = transfers(spark, [
        {S.AMOUNT: 1.0, S.OB: 100.0, S.OA: 0.0, S.DB: 0.0, S.DA: 1.0},
        {S.AMOUNT: 1.0, S.OB: 0.0, S.OA: 100.0, S.DB: 0.0, S.DA: None},
        {S.AMOUNT: None, S.OB: 0.0, S.OA: 100.0}])
    rows = R.change_ratio_histogram(df, bins=10).collect()
    origin = {r["bin"]: r for r in rows if r["side"] == "origin"}
    assert len(origin) == 10 and (origin[0]["bin_low"], origin[9]["bin_high"]) == (-5.0, 5.0)
    assert [origin[i]["n"] for i in range(10)] == [1] + [0] * 8 + [1]
    assert origin[0]["density"] == pytest.approx(0.5)
    single = [r for r in rows if r["side"] == "destination"]
    assert sum(r["n"] for r in single) == 1 and all(r["density"] is None for r in single)


def test_global_positions_number_every_row_once(spark):
    df = spark.range(1000).select((F.col("id") % 3).alias("g"), "id")
    got = global_positions(df, [F.col("g").desc(), F.col("id")]).collect()
    expected = sorted(((i % 3, i) for i in range(1000)), key=lambda r: (-r[0], r[1]))
    assert [(r["g"], r["id"]) for r in sorted(got, key=lambda r: r["position"])] == expected
    assert sorted(r["position"] for r in got) == list(range(1, 1001))


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_investigation_queue_follows_the_blend(spark, data_root, scale):
    folder = os.path.join(data_root, scale)
    got = sorted(HJ.investigation_queue(spark, folder).collect(), key=lambda r: r["priority"])
    blend = {r["id"]: r["target"] for r in SJ.rank_blend(spark, folder).where("split = 'test'").collect()}
    _, test = duck(folder, "SELECT id, destination_account FROM test_transfers")
    _, seen = duck(folder, "SELECT destination_account AS a, COUNT(*) AS n, SUM(fraud_flag) AS s FROM train_transfers GROUP BY 1")
    record = {r["a"]: (r["n"], r["s"]) for r in seen if r["a"] is not None}
    order = sorted((r["id"] for r in test), key=lambda i: (i not in blend, -round(blend.get(i, 0), 9), i))
    assert [r["id"] for r in got] == order and [r["priority"] for r in got] == list(range(1, len(order) + 1))
    for r in got:
        assert r["target"] == (pytest.approx(blend[r["id"]]) if r["id"] in blend else None)
        assert (r["receiver_transfers"], r["receiver_frauds"]) == record.get(r["destination_account"], (0, 0))


def brute_force_precision(scored):
    """Average precision of (score, label) pairs, threshold by threshold."""
    positives = sum(y for _, y in scored)
    total, before = 0.0, 0.0
    for t in sorted({s for s, _ in scored}, reverse=True):
        above = [y for s, y in scored if s >= t]
        total += (sum(above) / positives - before) * sum(above) / len(above)
        before = sum(above) / positives
    return total
