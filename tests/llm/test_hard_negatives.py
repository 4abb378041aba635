"""Hard negatives against scoring every pair."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from walletguard.llm import hard_negatives


def by_all_pairs(rows):
    held = [(i, label, [int(np.floor(256 * x)) for x in v]) for i, label, v in rows]
    found = []
    for i, label, v in held:
        if i % 10:
            continue
        scores = [(-sum(a * b for a, b in zip(v, w)), k, other) for k, other, w in held if len(w) == len(v)]
        for p, positive, _ in sorted(s for s in scores if s[2] == label and s[1] != i)[:5]:
            fits = sorted(s for s in scores if s[2] != label and 80 * -p <= 100 * -s[0] <= 100 * -p)[:5]
            found += [(i, positive, rank, k, -p, -s) for rank, (s, k, _) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("dims", [3, 64, 70])
def test_equals_scoring_all_pairs(spark, dims):
    draw = np.random.default_rng(dims)
    centres = draw.normal(size=(6, dims))
    vectors = (centres[draw.integers(0, 6, 400)] + 0.4 * draw.normal(size=(400, dims))).round(1)
    rows = [(i, int(draw.integers(0, 4)), v.tolist()) for i, v in enumerate([*vectors, *[vectors[0]] * 40])]
    odd = [(1000, None, [1.0] * dims), (1010, 1, None), (1020, 1, [float("nan")] * dims), (1030, 1, [None] * dims), (1040, 1, [float("inf")] * dims), (None, 1, [1.0] * dims)]
    whole = [(1050, 1, [1.0, 2.0]), (1051, 1, [1.0, 1.5]), (1052, 2, [1.0, 1.4]), (1060, 1, []), (1061, 1, []), (1062, 2, [])]
    table = spark.createDataFrame(rows + odd + whole, "vec_id long, label int, embedding array<double>")
    got = hard_negatives.mine_hard_negatives(table, F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, got.collect())) == by_all_pairs(rows + whole)


def test_intervals_hold_the_true_products():
    draw = np.random.default_rng(1)
    x, y = draw.integers(-900, 900, (200, 48)).astype(float), draw.integers(-9, 9, (100, 48)).astype(float)
    low, high = hard_negatives.intervals((*hard_negatives.encode(x), x), (*hard_negatives.encode(y), y))
    assert (low <= x @ y.T).all() and (x @ y.T <= high).all()


def test_empty_table(spark):
    table = spark.createDataFrame([], "vec_id long, label int, embedding array<float>")
    assert hard_negatives.mine_hard_negatives(table, F.lit(True)).count() == 0
