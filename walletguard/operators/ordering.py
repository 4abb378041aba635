"""Exact ranks, running totals and seeded positions without a single-task window.

A window with no PARTITION BY (or one partitioned by a handful of classes or
models) sorts everything in one task.  These helpers keep the work
distributed and the answer exact:

1. reduce rows to distinct (group, value) pairs with partial aggregation;
2. cut each group's values into about `buckets` ranges with
   `percentile_approx` (equal values always share a range);
3. total each range and prefix-sum those few totals per group;
4. finish with a window partitioned by (group, range), offset by step 3.

Only per-group range boundaries and per-range totals are small; nothing is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from walletguard.operators.joins import attach_group_values
from walletguard.session import materialise

DEFAULT_BUCKETS = None
# Range boundaries are searched in blocks of this many.
BLOCK = 64
# Distinct values per range when the number of ranges is chosen from the data.
VALUES_PER_BUCKET = 1_000_000
MAX_BUCKETS = BLOCK * BLOCK
# Typical ratio of in-memory to on-disk size of columnar files.
COMPRESSION = 4


def estimated_rows(df: DataFrame) -> int:
    """Rows of `df` estimated from the optimizer's size statistics (no job runs).

    Catalyst's size estimate bounds filters and aggregates by their input,
    but a file scan reports compressed bytes, so the estimate is scaled by
    COMPRESSION to err towards more rows.
    """
    size = int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
    widths = {"string": 20, "integer": 4, "boolean": 1, "short": 2, "byte": 1}
    width = max(8, sum(widths.get(f.dataType.typeName(), 8) for f in df.schema.fields))
    return COMPRESSION * size // width


def row_bound(df: DataFrame, threshold: int) -> int:
    """The optimizer's row estimate when it is at most `threshold`, else the exact count.

    Estimates of joins and checkpointed tables can be far too large, so a
    large estimate is replaced by one counting job; small inputs cost nothing.
    """
    est = estimated_rows(df)
    return est if est <= threshold else df.count()


def choose_buckets(distinct: DataFrame, group_cols: Sequence[str]) -> int:
    """Ranges per group so that even a group holding every row has about VALUES_PER_BUCKET values per range."""
    return int(min(MAX_BUCKETS, max(1, -(-row_bound(distinct, VALUES_PER_BUCKET) // VALUES_PER_BUCKET))))


def _bucketed(distinct: DataFrame, group_cols: Sequence[str], order_col: str, buckets: int | None) -> DataFrame:
    """Tag each distinct (group, value) row with `_bucket`, monotone in the value within its group."""
    if buckets is None:
        buckets = choose_buckets(distinct, group_cols)
    if buckets <= 1:
        return distinct.withColumn("_bucket", F.lit(0))
    fractions = [i / buckets for i in range(1, buckets)]
    bounds = distinct.groupBy(*group_cols).agg(
        F.percentile_approx(F.col(order_col).cast("double"), fractions, max(10000, 10 * buckets)).alias("_bounds")
    )
    bounds = bounds.withColumn("_coarse", F.filter(F.col("_bounds"), lambda b, i: (i + 1) % BLOCK == 0))
    value = F.col(order_col).cast("double")
    bucket = _count_below(value)
    tagged = attach_group_values(distinct, bounds, group_cols, order_col)
    tagged = tagged.withColumn("_bucket", bucket).drop("_bounds", "_coarse")
    # Sampled boundaries may differ if a lost stage is recomputed; pin one assignment for every branch.
    return materialise(tagged)


def _count_below(value: Column) -> Column:
    """Number of elements of the sorted array `_bounds` strictly below `value`.

    Two-level search: whole blocks of BLOCK boundaries whose last element is
    below the value (`_coarse` holds those last elements), then the one block
    that straddles it; at most about 2·BLOCK comparisons per row.
    """
    blocks = F.size(F.filter(F.col("_coarse"), lambda b: b < value))
    inside = F.slice(F.col("_bounds"), blocks * BLOCK + 1, BLOCK)
    return blocks * BLOCK + F.size(F.filter(inside, lambda b: b < value))


def running_totals(df: DataFrame, group_cols: Sequence[str], order_col: str,
                   sums: dict[str, Column], descending: bool = False,
                   buckets: int | None = DEFAULT_BUCKETS, bucket_of: Column | None = None) -> DataFrame:
    """Totals per distinct (group, value) and running totals before it.

    Returns one row per distinct non-null `order_col` value of each group with
    columns: group columns, `order_col`, each `name` of `sums` (total at that
    value) and `<name>_before` (total over all values strictly earlier in the
    requested direction within the group).
    """
    group_cols = list(group_cols)
    names = list(sums)
    distinct = (df.where(F.col(order_col).isNotNull())
                .groupBy(*group_cols, order_col)
                .agg(*[F.sum(e).alias(n) for n, e in sums.items()]))
    if bucket_of is not None:
        tagged = distinct.withColumn("_bucket", bucket_of)
    else:
        tagged = _bucketed(distinct, group_cols, order_col, buckets)

    bucket_order = F.col("_bucket").desc() if descending else F.col("_bucket").asc()
    value_order = F.col(order_col).desc() if descending else F.col(order_col).asc()

    per_bucket = tagged.groupBy(*group_cols, "_bucket").agg(
        F.count(F.lit(1)).alias("_b__distinct"), *[F.sum(n).alias(f"_b_{n}") for n in names])
    earlier_buckets = Window.partitionBy(*group_cols).orderBy(bucket_order).rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *group_cols, "_bucket",
        *[F.coalesce(F.sum(f"_b_{n}").over(earlier_buckets), F.lit(0)).alias(f"_off_{n}")
          for n in ["_distinct", *names]],
    )
    earlier_in_bucket = Window.partitionBy(*group_cols, "_bucket").orderBy(value_order).rowsBetween(
        Window.unboundedPreceding, -1)
    within = tagged.select(
        *group_cols, order_col, "_bucket", *names,
        (F.row_number().over(earlier_in_bucket.rowsBetween(Window.unboundedPreceding, Window.currentRow)) - 1)
        .alias("_in__distinct"),
        *[F.coalesce(F.sum(n).over(earlier_in_bucket), F.lit(0)).alias(f"_in_{n}") for n in names],
    )
    out = within.join(offsets, [*group_cols, "_bucket"], "inner")
    return out.select(
        *group_cols, order_col, *names,
        *[(F.col(f"_off_{n}") + F.col(f"_in_{n}")).alias(f"{n}_before") for n in names],
        (F.col("_off__distinct") + F.col("_in__distinct")).cast("long").alias("distinct_before"),
    )


def seeded_hash(seed: int, key: str) -> Column:
    """A 64-bit pseudo-random number per key, the same on every run and data layout."""
    return F.xxhash64(F.lit(seed), F.col(key))


def seeded_positions(df: DataFrame, group_cols: Sequence[str], key: str, seed: int,
                     out: str = "position", buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Add `out`: the 0-based position of each row within its group in a seeded random order.

    The order is by a seeded hash of `key`, ties broken by `key`, so positions
    depend only on the seed and the key values, never on partitioning.
    """
    group_cols = list(group_cols)
    # Hashes are uniform, so their top bits cut the order into equal ranges without sampling.
    bits = 0 if buckets == 1 else max(0, min(16, (buckets or -(-row_bound(df, VALUES_PER_BUCKET)
                                                          // VALUES_PER_BUCKET)).bit_length()))
    hashed = df.withColumn("_h", seeded_hash(seed, key)).withColumn("_range", hash_range("_h", bits))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = hashed.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_n")).select(
        *group_cols, "_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy(*group_cols, "_range").orderBy("_h", key))
    return hashed.withColumn("_place", place).join(offsets, [*group_cols, "_range"]).withColumn(
        out, (F.col("_before") + F.col("_place") - 1).cast("long")).drop("_h", "_range", "_place", "_before")


def hash_range(hashed: str, bits: int) -> Column:
    """The range of a 64-bit hash among 2^bits equal ones, in the order of the hashes."""
    return F.shiftright(F.col(hashed), 64 - bits) if bits else F.lit(0).cast("long")


def seeded_sample(df: DataFrame, group_cols: Sequence[str], key: str, seed: int, n: int) -> DataFrame:
    """The first `n` rows of each group in the order of `seeded_positions`.

    Hashes are first counted in 2^16 ranges.  Only rows in the ranges that the first `n` rows
    reach are ranked; all others are dropped where they are read.
    """
    group_cols = list(group_cols)
    hashed = df.withColumn("_range", F.shiftright(seeded_hash(seed, key), 48))
    earlier = Window.partitionBy(*group_cols).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    reached = hashed.groupBy(*group_cols, "_range").agg(F.count(F.lit(1)).alias("_n")).withColumn(
        "_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).where(F.col("_before") < n)
    # The last range that the sample reaches: one row per group.  Broadcast, it leaves the rows where they are read;
    # a shuffle by group would bring a whole class to one task.
    last = reached.groupBy(*group_cols).agg(F.max("_range").alias("_last"))
    few = hashed.join(F.broadcast(last), group_cols).where("_range <= _last").drop("_range", "_last")
    return seeded_positions(few, group_cols, key, seed, "_pos", buckets=1).where(F.col("_pos") < n).drop("_pos")


def global_positions(df: DataFrame, order: Sequence[Column], out: str = "position") -> DataFrame:
    """Add `out`: the 1-based place of each row of the whole table in `order`.

    Rows are cut into ranges of the order, so many equal leading values are no
    hot spot as long as later columns of `order` tell the rows apart.  Ranges are
    numbered by partition and written once: a repeated task can't move a row.
    """
    ranged = materialise(df.repartitionByRange(*order).withColumn("_range", F.spark_partition_id()))
    sizes = ranged.groupBy("_range").agg(F.count(F.lit(1)).alias("_size"))
    # One row per range, of which there are as many as shuffle partitions.
    earlier = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_range", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    place = F.row_number().over(Window.partitionBy("_range").orderBy(*order))
    return ranged.join(F.broadcast(offsets), "_range").withColumn(
        out, (F.col("_before") + place).cast("long")).drop("_range", "_before")


def average_ranks(df: DataFrame, group_cols: Sequence[str], score: str, out: str = "rank_score",
                  buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Normalised average rank of `score` within each group: (below + (equal + 1) / 2) / n.

    Rows with a NULL score are dropped.  Ties share their mean rank, so
    0.1, 0.4, 0.4, 0.9 give 0.25, 0.625, 0.625, 1.
    """
    group_cols = list(group_cols)
    scored = df.where(F.col(score).isNotNull())
    totals = running_totals(scored, group_cols, score, {"_c": F.lit(1)}, buckets=buckets)
    sizes = totals.groupBy(*group_cols).agg(F.sum("_c").alias("_n"))
    stats = attach_group_values(totals, sizes, group_cols, score)
    stats = stats.select(*group_cols, score,
                         ((F.col("_c_before") + (F.col("_c") + 1) / 2.0) / F.col("_n")).alias(out))
    return scored.join(stats, [*group_cols, score], "inner")


def exact_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, qs: Sequence[float],
                    out: str = "quantile_value", buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """Linearly interpolated quantiles of the non-null `value` per group, computed exactly.

    The q quantile of n sorted values sits at position q·(n − 1), counted from
    0; between two order statistics it interpolates linearly (1, 2, 4, 10 give
    1.75, 3 and 9.1 for 0.25, 0.5 and 0.95).  Values are counted per distinct
    value, positioned by `running_totals`, and only the 2·len(qs) order
    statistics per group are looked up.  Returns group columns, `quantile`,
    `out` and `n`.
    """
    group_cols = list(group_cols)
    vals = df.where(F.col(value).isNotNull()).select(*group_cols, F.col(value).cast("double").alias("_v"))
    totals = running_totals(vals, group_cols, "_v", {"_c": F.lit(1)}, buckets=buckets)
    sizes = totals.groupBy(*group_cols).agg(F.sum("_c").alias("n"))
    qarr = F.array(*[F.lit(float(q)) for q in qs])
    wanted = (sizes.select(*group_cols, "n", F.explode(qarr).alias("quantile"))
              .withColumn("_pos", F.col("quantile") * (F.col("n") - 1))
              .withColumn("_lo", F.floor("_pos").cast("long"))
              .withColumn("_hi", F.ceil("_pos").cast("long")))
    need = wanted.select(*[F.col(g).alias(f"_k_{g}") for g in group_cols],
                         F.explode(F.array("_lo", "_hi")).alias("_p")).distinct()
    cond = [F.col(f"_k_{g}").eqNullSafe(F.col(g)) for g in group_cols] + [
        F.col("_c_before") <= F.col("_p"), F.col("_p") < F.col("_c_before") + F.col("_c")]
    at = (totals.join(F.broadcast(need), cond, "inner")
          .select(*[F.col(g) for g in group_cols], "_p", F.col("_v").alias("_at")))
    lo = at.withColumnRenamed("_p", "_lo").withColumnRenamed("_at", "_v_lo")
    hi = at.withColumnRenamed("_p", "_hi").withColumnRenamed("_at", "_v_hi")
    res = wanted.join(lo, [*group_cols, "_lo"], "left").join(hi, [*group_cols, "_hi"], "left")
    return res.select(
        *group_cols, "quantile",
        (F.col("_v_lo") + (F.col("_pos") - F.col("_lo")) * (F.col("_v_hi") - F.col("_v_lo"))).alias(out),
        "n",
    )


def wide_quantiles(df: DataFrame, group_cols: Sequence[str], value: str, qs: dict[str, float],
                   buckets: int | None = DEFAULT_BUCKETS) -> DataFrame:
    """`exact_quantiles` pivoted to one row per group with one column per name in `qs`, plus n."""
    group_cols = list(group_cols)
    long = exact_quantiles(df, group_cols, value, list(qs.values()), "_qv", buckets)
    aggs = [F.max(F.when(F.col("quantile") == F.lit(float(q)), F.col("_qv"))).alias(name) for name, q in qs.items()]
    return long.groupBy(*group_cols).agg(F.max("n").alias("n"), *aggs)
