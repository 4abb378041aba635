"""Every light job runs on the odd tables (NULLs, repeated rows, repeated keys) and keeps its promised shape."""

import os

import pytest

from walletguard.plans import feature_jobs as FJ


def test_ledger_matrix_has_no_nulls_but_test_labels(spark, data_root):
    df = FJ.ledger_feature_matrix(spark, os.path.join(data_root, "odd"))
    from pyspark.sql import functions as F
    nulls = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns if c != "fraud_flag"]).first()
    assert all(v == 0 for v in nulls.asDict().values())
    assert df.where("split = 'test' and fraud_flag is not null").count() == 0
