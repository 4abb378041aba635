"""Leakage properties of the feature matrices: validation features ignore validation labels."""

import os

import pytest
from pyspark.sql import functions as F

from walletguard.plans import matrices as M
from walletguard.sources import tables


@pytest.fixture(scope="module")
def frames(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    train, test = tables.read_train(spark, folder), tables.read_test(spark, folder)
    flipped = train.withColumn("fraud_flag", F.when(F.col("period") >= 90, 1 - F.col("fraud_flag"))
                               .otherwise(F.col("fraud_flag")))
    return train, flipped, test


@pytest.mark.parametrize("build", [M.ledger_feature_matrix, M.temporal_feature_matrix,
                                   lambda tr, te: M.feature_matrix(tr, te, M.SIGNAL_FEATURES, refresh=False)])
def test_flipping_validation_labels_changes_no_validation_feature(frames, build):
    train, flipped, test = frames
    a = build(train, test).where("split in ('fit', 'valid')").drop("fraud_flag")
    b = build(flipped, test).where("split in ('fit', 'valid')").drop("fraud_flag")
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_refresh_uses_all_labelled_rows_for_test(frames):
    train, flipped, test = frames
    a = M.ledger_feature_matrix(train, test).where("split = 'test'").select("id", "origin_account_te")
    b = M.ledger_feature_matrix(flipped, test).where("split = 'test'").select("id", "origin_account_te")
    assert a.exceptAll(b).count() > 0
