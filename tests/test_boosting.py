"""Stopping and refit arithmetic, and the starter recipe as one pipeline."""

import os

import pytest

from walletguard.plans import boosting as B
from walletguard.sources import tables


def test_stop_point_uses_earliest_best_and_patience():
    values = [(1, 0.1), (2, 0.3), (3, 0.3), (4, 0.2), (5, 0.25), (6, 0.1)]
    assert B.stop_point(values, 3, True, 100) == (2, 5)
    assert B.stop_point(values[:3], 3, True, 100) == (2, None)
    assert B.stop_point([(1, 0.5), (2, 0.4)], 5, False, 2) == (2, 2)


def test_refit_rounds():
    assert B.refit_rounds(22) == 22
    assert B.refit_rounds(22, 105 / 90) == 25
    assert B.refit_rounds(22, 105 / 90, 100) == 100
    assert B.refit_rounds(0) == 1


def test_rows_for_training_are_spread_over_enough_partitions(spark, monkeypatch):
    monkeypatch.setattr(B, "ROWS_PER_PARTITION", 100)
    for rows, before, after in ((250, 1, 3), (250, 8, 3), (20, 1, 1)):
        sized = B.sized_for_training(spark.range(0, rows, 1, before))
        assert (sized.rdd.getNumPartitions(), sized.count()) == (after, rows)
