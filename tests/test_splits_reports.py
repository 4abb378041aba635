"""Splits, samples and histogram-style reports against brute-force answers."""

import math
import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from walletguard.operators import profiling as R
from walletguard.operators import splits as SP
from walletguard.plans import report_jobs as RJ
from walletguard.sources import tables


@pytest.fixture(scope="module")
def train(spark, data_root):
    return tables.read_train(spark, os.path.join(data_root, "sf0.01")).cache()


def test_fold_sizes_within_one_per_class(train):
    folds = SP.stratified_folds(train, 5, 42)
    counts = folds.groupBy("fraud_flag", "fold").count().collect()
    for cls in {r[0] for r in counts}:
        sizes = [r["count"] for r in counts if r[0] == cls]
        assert len(sizes) == 5 and max(sizes) - min(sizes) <= 1
    assert folds.count() == train.count()


def test_folds_do_not_depend_on_layout(train):
    a = {r["id"]: r["fold"] for r in SP.stratified_folds(train, 5, 42).collect()}
    b = {r["id"]: r["fold"] for r in SP.stratified_folds(train.repartition(7, "period"), 5, 42).collect()}
    assert a == b


def test_holdout_sizes(train):
    out = SP.stratified_holdout(train, 0.2, 42)
    n = train.count()
    assert out.where("holdout").count() == math.ceil(0.2 * n)
    for r in out.groupBy("fraud_flag").agg(F.count_if(F.col("holdout")).alias("h"), F.count("*").alias("n")).collect():
        assert abs(r["h"] - 0.2 * r["n"]) < 1


def test_sample_per_class_counts(train):
    out = SP.sample_per_class(train, 500, 42)
    sizes = {r[0]: r[1] for r in train.groupBy("fraud_flag").count().collect()}
    got = {r[0]: r[1] for r in out.groupBy("fraud_flag").count().collect()}
    assert got == {k: min(500, v) for k, v in sizes.items()}
    assert out.select("id").distinct().count() == out.count()


def test_histogram_matches_numpy(spark, train):
    pdf = train.select("fraud_flag", "amount").where("amount > -1").toPandas()
    out = R.amount_log_histogram(train, 80).collect()
    for cls in (0, 1):
        x = np.log1p(pdf[pdf.fraud_flag == cls].amount.to_numpy())
        counts, edges = np.histogram(x, bins=80)
        got = sorted((r for r in out if r["fraud_flag"] == cls), key=lambda r: r["bin"])
        assert [r["n"] for r in got] == counts.tolist()
        assert got[0]["bin_low"] == pytest.approx(edges[0]) and got[-1]["bin_high"] == pytest.approx(edges[-1])
        dens, _ = np.histogram(x, bins=80, density=True)
        assert [r["density"] for r in got] == pytest.approx(dens.tolist())


def test_density_curve_matches_direct_sum(spark, train):
    vals = np.array([r[0] for r in train.select("amount").where("amount is not null").collect()])
    out = sorted((r for r in R.density_curves(train, ["amount"]).collect()), key=lambda r: r["point"])
    h = vals.std(ddof=1) * len(vals) ** (-0.2)
    for r in out:
        want = np.exp(-0.5 * ((r["x"] - vals) / h) ** 2).sum() / (len(vals) * h * math.sqrt(2 * math.pi))
        assert r["density"] == pytest.approx(want, rel=1e-9)


def test_correlation_matches_numpy(train):
    pdf = train.select(*R.CORRELATION_COLUMNS).toPandas()
    for r in R.correlation_matrix(train).collect():
        sub = pdf[[r["column_a"], r["column_b"]]].dropna()
        assert r["n_pairs"] == len(sub)
        assert r["correlation"] == pytest.approx(np.corrcoef(sub.iloc[:, 0], sub.iloc[:, 1])[0, 1], rel=1e-9)


def test_quantile_bins_are_right_closed(spark):
    df = spark.createDataFrame([(float(v), 0) for v in (1, 2, 2, 2, 3, 4, 5, 6)], "amount double, fraud_flag int")
    out = {r["bin"]: r["n_rows"] for r in R.rate_by_amount_quantile(df, 2).collect()}
    assert out == {0: 4, 1: 4}


def test_repeated_quantile_edges_fail(spark):
    df = spark.createDataFrame([(1.0, 0)] * 10 + [(2.0, 1)], "amount double, fraud_flag int")
    with pytest.raises(R.RepeatedEdges):
        R.rate_by_amount_quantile(df, 20)


def test_activity_bands_always_six(spark, data_root):
    out = RJ.rate_by_activity_band(spark, os.path.join(data_root, "sf0.01")).collect()
    assert sorted(r["band"] for r in out) == sorted(b[0] for b in R.ACTIVITY_BANDS)


def test_approximate_cardinalities_within_five_percent(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    approx = RJ.approx_account_cardinalities(spark, folder).collect()
    train, test = tables.read_train(spark, folder), tables.read_test(spark, folder)
    exact = {}
    for name, df in (("train_transfers", train), ("test_transfers", test)):
        for role, key in (("origin", "origin_account"), ("destination", "destination_account")):
            for r in df.groupBy("period").agg(F.count_distinct(key)).collect():
                exact[(name, r[0], role)] = r[1]
    for r in approx:
        e = exact[(r["table_name"], r["period"], r["role"])]
        assert abs(r["approx_distinct"] - e) <= 0.05 * e


def test_approximate_quantiles_within_rank_error(spark, data_root, train):
    out = RJ.approx_amount_quantiles(spark, os.path.join(data_root, "sf0.01")).collect()
    pdf = train.select("operation", "fraud_flag", "amount").where("amount is not null").toPandas()
    for r in out:
        v = pdf[(pdf.operation == r["operation"]) & (pdf.fraud_flag == r["fraud_flag"])].amount.to_numpy()
        n, q = len(v), r["quantile"]
        assert (v < r["amount"]).sum() <= q * n + 0.01 * n
        assert (v <= r["amount"]).sum() >= q * n - 0.01 * n


def test_correlation_of_constant_or_short_columns_is_null(spark):
    df = spark.createDataFrame([(1.0, 5.0, 1.0), (2.0, 5.0, None), (3.0, 5.0, 2.0)],
                               "amount double, origin_balance_before double, fraud_flag double")
    out = {(r["column_a"], r["column_b"]): r for r in
           R.correlation_matrix(df, ["amount", "origin_balance_before", "fraud_flag"]).collect()}
    assert out[("origin_balance_before", "amount")]["correlation"] is None
    assert out[("fraud_flag", "amount")]["correlation"] == pytest.approx(1.0)
    assert out[("fraud_flag", "amount")]["n_pairs"] == 2


def test_histogram_of_a_constant_series_puts_everything_in_bin_zero(spark):
    df = spark.createDataFrame([(7.0,)] * 5, "v double")
    out = sorted(R.histogram(df, "v", 4, density=True).collect(), key=lambda r: r["bin"])
    assert [r["n"] for r in out] == [5, 0, 0, 0]
    assert out[0]["bin_low"] == 7.0 and out[0]["bin_high"] == 7.0 and out[0]["density"] is None


def test_eda_report_saves_every_table(spark, data_root, tmp_path):
    index = {r.table_name: r for r in RJ.save_eda_report(spark, os.path.join(data_root, "sf0.001"), f"{tmp_path}/report").collect()}
    assert set(index) == {job.__name__ for job in RJ.EDA_REPORTS}
    for r in index.values():
        saved = spark.read.parquet(r.path)
        assert saved.count() == r.n_rows > 0 and ",".join(saved.columns) == r["columns"]


def test_groups_without_amounts_keep_their_rows(spark):
    from walletguard.operators import profiling

    df = spark.createDataFrame([(1.0, None, 0), (3.0, None, 0), (None, None, 1)], "amount double, other double, fraud_flag int")
    told = {r["column_name"]: (r["n"], r["q50"]) for r in profiling.describe_numeric(df, ["amount", "other"]).collect()}
    assert told == {"amount": (2, 2.0), "other": (0, None)}
    by_class = {r["fraud_flag"]: (r["n"], r["q50"]) for r in profiling.amount_quantiles_by_class(df).collect()}
    assert by_class == {0: (2, 2.0), 1: (0, None)}
    curves = profiling.density_curves(df, ["amount", "other"], points=5).where("column_name = 'other'").collect()
    assert len(curves) == 5 and all(r["density"] is None for r in curves)


def test_box_stats_keep_groups_without_values(spark):
    from walletguard.operators import profiling

    df = spark.createDataFrame([("a", 1, 1.0), ("a", 1, 2.0), ("a", 1, 3.0), ("a", 1, None), ("a", 0, None)], "operation string, fraud_flag int, amount double")
    got = {(r[0], r[1]): tuple(r[2:]) for r in profiling.box_stats(df, F.col("amount"), ["operation", "fraud_flag"]).collect()}
    assert got == {("a", 1): (3, 1.5, 2.0, 2.5, 1.0, 3.0, 0), ("a", 0): (0, None, None, None, None, None, 0)}


def test_seeded_sample_is_the_start_of_the_seeded_order(spark):
    from walletguard.operators.ordering import seeded_positions, seeded_sample

    df = spark.range(3000).selectExpr("concat('t', id) as id", "cast(id % 7 = 0 as int) as label").repartition(7)
    order = seeded_positions(df, ["label"], "id", 5, "pos")
    assert order.groupBy("label").agg(F.count_distinct("pos"), F.min("pos"), F.max("pos")).where("`count(DISTINCT pos)` - 1 != `max(pos)` or `min(pos)` != 0").count() == 0
    for n in (1, 100, 10 ** 6):
        want = {r.id for r in order.where(F.col("pos") < n).collect()}
        assert {r.id for r in seeded_sample(df, ["label"], "id", 5, n).collect()} == want
    assert seeded_positions(df, ["label"], "id", 5, "pos", buckets=1).exceptAll(order).count() == 0


def test_sample_leaves_rows_of_a_class_where_they_are_read(spark, capsys):
    df = spark.range(100).selectExpr("cast(id as string) id", "int(id % 2) fraud_flag")
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")    # no table counts as small
    try:
        SP.sample_per_class(df, 5).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin [fraud_flag" in capsys.readouterr().out
