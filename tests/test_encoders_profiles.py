"""Fitted encoders and profiles on small tables with known answers."""

import pytest

from walletguard.operators import encoders as E
from walletguard.sources import schema as S
from tests.rows import transfers


@pytest.fixture
def source(spark):
    rows = [{S.ORIGIN: "a", S.LABEL: 1}, {S.ORIGIN: "a", S.LABEL: 1},
            {S.ORIGIN: "b", S.LABEL: 0}, {S.ORIGIN: "b", S.LABEL: 0}, {S.ORIGIN: "b", S.LABEL: 1}]
    return transfers(spark, rows)


@pytest.fixture
def target(spark):
    return transfers(spark, [{S.ORIGIN: "a"}, {S.ORIGIN: "b"}, {S.ORIGIN: "z"}, {S.ORIGIN: None}], labelled=False)


def by_key(df, col):
    return {r[S.ORIGIN]: r[col] for r in df.collect()}


def test_smoothed_target_encoding(source, target):
    out = by_key(E.smoothed_target_encode(target, source, [S.ORIGIN], 100.0), "origin_account_te")
    assert out["a"] == pytest.approx(62 / 102)
    assert out["b"] == pytest.approx(61 / 103)
    assert out["z"] == pytest.approx(0.6) and out[None] == pytest.approx(0.6)


def test_frequency_encoding(source, target):
    out = by_key(E.frequency_encode(target, source, [S.ORIGIN]), "origin_account_freq")
    assert out == pytest.approx({"a": 0.4, "b": 0.6, "z": 0.0, None: 0.0})


def test_oof_encoding_uses_other_folds_only(spark):
    df = spark.createDataFrame([("r1", "a", 0, 1), ("r2", "a", 1, 0), ("r3", "a", 1, 1), ("r4", "b", 0, 0)],
                               "id string, origin_account string, fold int, fraud_flag int")
    out = {r["id"]: r["origin_account_te"] for r in E.oof_target_encode(df, [S.ORIGIN]).collect()}
    assert out == pytest.approx({"r1": 0.5, "r2": 1.0, "r3": 1.0, "r4": 0.5})


def test_median_impute_interpolates(spark):
    src = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "amount double")
    tgt = spark.createDataFrame([(None,), (7.0,)], "amount double")
    assert sorted(r[0] for r in E.median_impute(tgt, src, [S.AMOUNT]).collect()) == [3.0, 7.0]


def test_medians_of_columns_without_values_are_null(spark):
    src = spark.createDataFrame([(1.0, None), (2.0, None)], "amount double, gap double")
    assert E.column_medians(src, ["amount", "gap"]).collect() == [(1.5, None)]
    assert E.column_medians(src.limit(0), ["amount", "gap"]).collect() == [(None, None)]
    assert E.quantile_threshold(src.limit(0), "amount").collect() == [(None,)]


def test_label_encode_code_point_order_with_null_as_nan(spark):
    df = spark.createDataFrame([("op_02",), ("OP_03",), (None,), ("op_02",)], "operation string")
    out = {r[0]: r[1] for r in E.label_encode(df, S.OPERATION).collect()}
    assert out == {"OP_03": 0, None: 1, "op_02": 2}


def test_label_encode_fails_on_many_levels(spark):
    df = spark.createDataFrame([(f"v{i}",) for i in range(12)], "operation string")
    with pytest.raises(ValueError):
        E.label_encode(df, S.OPERATION, max_levels=10)
