"""Exploratory profiling tables: the numbers behind the data-quality and risk figures.

Every table is a grouped aggregate or a small composition of them.  Exact
quantiles use the distributed `exact_quantiles` helper; histograms bin with
arithmetic on per-series minimum and maximum; nothing is collected except
where a job must decide to fail (repeated quantile edges).
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pyspark.sql import Window

from walletguard.functions import ledger as L
from walletguard.operators.joins import attach_group_values
from walletguard.operators.ordering import exact_quantiles, running_totals, wide_quantiles
from walletguard.sources import schema as S

DESCRIBE_COLUMNS = [S.PERIOD, S.AMOUNT, S.OB, S.OA, S.DB, S.DA, S.LABEL]
CORRELATION_COLUMNS = [S.AMOUNT, S.OB, S.OA, S.DB, S.DA, S.LABEL]
# Activity bands of senders by transfer count: (label, lowest count, highest count).
ACTIVITY_BANDS = [("1", 1, 1), ("2-5", 2, 5), ("6-10", 6, 10), ("11-50", 11, 50), ("51-200", 51, 200),
                  ("200+", 201, None)]


def _long_form(df: DataFrame, cols: Sequence[str], name: str = "column_name", value: str = "value") -> DataFrame:
    """Unpivot numeric columns into (name, value) rows, values as double."""
    return df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias(name), F.col(c).cast("double").alias(value)) for c in cols])).alias("_kv")
    ).select(f"_kv.{name}", f"_kv.{value}")


# ------------------------------------------------------------------ overview

def table_overview(train: DataFrame, test: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Per table: n_rows, n_columns, period range and fraud rate (NULL for the unlabelled table)."""
    parts = []
    for name, df in (("train_transfers", train), ("test_transfers", test)):
        rate = F.avg(F.col(label).cast("double")) if label in df.columns else F.lit(None).cast("double")
        parts.append(df.agg(
            F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("n_rows"),
            F.lit(len(df.columns)).cast("int").alias("n_columns"),
            F.min(S.PERIOD).cast("int").alias("period_min"), F.max(S.PERIOD).cast("int").alias("period_max"),
            rate.alias("fraud_rate")))
    return parts[0].unionByName(parts[1])


def describe_numeric(df: DataFrame, cols: Sequence[str] = DESCRIBE_COLUMNS) -> DataFrame:
    """Per column: n, mean, sample std, min, interpolated quartiles and max over non-null values."""
    long = _long_form(df, cols)
    moments = long.groupBy("column_name").agg(
        F.count("value").alias("n"), F.avg("value").alias("mean"), F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"), F.max("value").alias("max"))
    qs = wide_quantiles(long, ["column_name"], "value", {"q25": 0.25, "q50": 0.5, "q75": 0.75}).drop("n")
    return moments.join(qs, "column_name", "left").select(
        "column_name", "n", "mean", "std", "min", "q25", "q50", "q75", "max")


def column_cardinalities(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per (table, column): exact distinct non-null values and NULL cells."""
    parts = []
    for name, df in tables:
        row = df.agg(*[F.struct(F.count_distinct(F.col(c)).alias("d"), F.count_if(F.col(c).isNull()).alias("z"))
                       .alias(c) for c in df.columns])
        parts.append(row.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(c).alias("column_name"),
                     F.col(f"`{c}`.d").cast("long").alias("n_distinct"),
                     F.col(f"`{c}`.z").cast("long").alias("n_null")) for c in df.columns])).alias("r")).select("r.*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def operation_levels(tables: Sequence[tuple[str, DataFrame]], col: str = S.OPERATION) -> DataFrame:
    """Per (table, operation text, NULL included): n_rows and share of the table's rows."""
    parts = []
    for name, df in tables:
        counts = df.groupBy(col).agg(F.count(F.lit(1)).alias("n_rows"))
        total = df.agg(F.count(F.lit(1)).alias("_t"))
        parts.append(counts.crossJoin(F.broadcast(total)).select(
            F.lit(name).alias("table_name"), F.col(col).alias("operation"), "n_rows",
            (F.col("n_rows") / F.col("_t")).alias("share")))
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


def null_counts(tables: Sequence[tuple[str, DataFrame]]) -> DataFrame:
    """Per (table, column) NULL cells plus an 'all_columns' row per table; n_rows repeated."""
    parts = []
    for name, df in tables:
        row = df.agg(F.count(F.lit(1)).alias("_rows"),
                     *[F.count_if(F.col(c).isNull()).alias(c) for c in df.columns])
        items = [F.struct(F.lit(c).alias("column_name"), F.col(f"`{c}`").cast("long").alias("n_null"))
                 for c in df.columns]
        total = sum((F.col(f"`{c}`") for c in df.columns), F.lit(0))
        items.append(F.struct(F.lit("all_columns").alias("column_name"), total.cast("long").alias("n_null")))
        parts.append(row.select(F.lit(name).alias("table_name"), F.col("_rows").alias("n_rows"),
                                F.explode(F.array(*items)).alias("r"))
                     .select("table_name", "r.column_name", "r.n_null", "n_rows"))
    return parts[0].unionByName(parts[1]) if len(parts) > 1 else parts[0]


def duplicate_count(tables: Sequence[tuple[str, DataFrame]], key: str = S.ID) -> DataFrame:
    """Rows minus distinct rows, over all columns and over all columns but the id (NULLs equal)."""
    parts = []
    for name, df in tables:
        for used, cols in (("all", df.columns), ("all_but_id", [c for c in df.columns if c != key])):
            parts.append(df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_c"))
                         .agg(F.coalesce(F.sum(F.col("_c") - 1), F.lit(0)).cast("long").alias("n_duplicates"))
                         .select(F.lit(name).alias("table_name"), F.lit(used).alias("columns_used"), "n_duplicates"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def class_balance(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Per class: n_rows and pct = 100 · n / all rows, rounded half-even to 2 decimals."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("n_rows"))
    total = df.agg(F.count(F.lit(1)).alias("_t"))
    return counts.crossJoin(F.broadcast(total)).select(
        F.col(label).cast("int").alias(label), "n_rows",
        F.bround(100.0 * F.col("n_rows") / F.col("_t"), 2).alias("pct"))


def negative_balance_report(train: DataFrame, test: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Per balance: negative rows in train and test and the fraud rate of the negative train rows."""
    tr = train.agg(*[F.struct(F.count_if(F.col(b) < 0).alias("n"),
                              F.avg(F.when(F.col(b) < 0, F.col(label).cast("double"))).alias("r")).alias(b)
                     for b in S.BALANCES])
    te = test.agg(*[F.count_if(F.col(b) < 0).alias(f"t_{b}") for b in S.BALANCES])
    row = tr.crossJoin(te)
    return row.select(F.explode(F.array(*[
        F.struct(F.lit(b).alias("column_name"), F.col(f"{b}.n").cast("long").alias("n_negative_train"),
                 F.col(f"t_{b}").cast("long").alias("n_negative_test"),
                 F.col(f"{b}.r").alias("fraud_rate_negative")) for b in S.BALANCES])).alias("r")).select("r.*")


# ------------------------------------------------------------ fraud rates

def rate_by_operation(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Per operation: n_rows, fraud_rate, n_fraud, is_fraud_operation and rate_rank (1 = highest)."""
    agg = df.groupBy(S.OPERATION).agg(
        F.count(F.lit(1)).alias("n_rows"), F.avg(F.col(label).cast("double")).alias("fraud_rate"),
        F.count_if(F.col(label) == 1).alias("n_fraud"))
    # One row per operation code: the window sorts a handful of aggregated rows.
    return agg.withColumns({
        "is_fraud_operation": F.coalesce(F.col("fraud_rate") > 0, F.lit(False)),
        "rate_rank": F.rank().over(Window.orderBy(F.col("fraud_rate").desc_nulls_last())).cast("int"),
    })


def rate_by_period(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Per non-null period: n_tx, n_fraud and fraud_rate."""
    return (df.where(F.col(S.PERIOD).isNotNull()).groupBy(S.PERIOD)
            .agg(F.count(F.lit(1)).alias("n_tx"), F.count_if(F.col(label) == 1).alias("n_fraud"))
            .withColumn("fraud_rate", F.col("n_fraud") / F.col("n_tx")))


def rate_by_flag(df: DataFrame, segments: dict[str, Column], label: str = S.LABEL) -> DataFrame:
    """All rows plus each (overlapping) segment: n_rows, share of all rows and fraud rate, in one scan."""
    y = F.col(label).cast("double")
    row = df.agg(F.count(F.lit(1)).alias("_all"), F.avg(y).alias("_all_rate"),
                 *[F.count_if(F.coalesce(c, F.lit(False))).alias(f"_n_{k}") for k, c in segments.items()],
                 *[F.avg(F.when(F.coalesce(c, F.lit(False)), y)).alias(f"_r_{k}") for k, c in segments.items()])
    items = [F.struct(F.lit("all").alias("segment"), F.col("_all").alias("n_rows"),
                      F.col("_all_rate").alias("fraud_rate"))]
    items += [F.struct(F.lit(k).alias("segment"), F.col(f"_n_{k}").alias("n_rows"),
                       F.col(f"_r_{k}").alias("fraud_rate")) for k in segments]
    return row.select(F.col("_all"), F.explode(F.array(*items)).alias("r")).select(
        "r.segment", F.col("r.n_rows").cast("long").alias("n_rows"),
        F.try_divide(F.col("r.n_rows").cast("double"), F.col("_all")).alias("share"), "r.fraud_rate")


def anomaly_segments() -> dict[str, Column]:
    """Ledger-anomaly segments: mismatched and unchanged balances on either side."""
    amt, ob, oa, db, da = (F.col(c) for c in S.NUMERIC_INPUTS)
    return {
        "weird_orig": F.abs((oa - ob) + amt) > 0.5,
        "weird_dest": F.abs((da - db) - amt) > 0.5,
        "orig_no_move": (F.abs(oa - ob) < 0.01) & (amt > 0),
        "dest_no_move": (F.abs(da - db) < 0.01) & (amt > 0),
    }


def amount_quantiles_by_class(df: DataFrame, label: str = S.LABEL,
                              qs: dict[str, float] | None = None) -> DataFrame:
    """Per class: n, min, interpolated quantiles and max of the non-null amounts."""
    qs = qs or {"q05": 0.05, "q25": 0.25, "q50": 0.5, "q75": 0.75, "q95": 0.95}
    ext = df.groupBy(label).agg(F.min(S.AMOUNT).alias("min"), F.max(S.AMOUNT).alias("max"), F.count(S.AMOUNT).alias("n"))
    q = wide_quantiles(df, [label], S.AMOUNT, qs).drop("n")
    return ext.join(q, label, "left").select(
        F.col(label).cast("int").alias(label), "n", "min", *qs.keys(), "max")


def histogram(df: DataFrame, value: str, bins: int, by: Sequence[str] = (), density: bool = False,
              count_name: str = "n") -> DataFrame:
    """Equal-width histogram over each series' own [min, max]; bin i covers [low, high), the last closed.

    Empty bins are included with count 0.  When min equals max every value is
    in bin 0 of width 0 (density NULL).  density = n / (series values · width).
    """
    by = list(by)
    vals = df.where(F.col(value).isNotNull()).select(*by, F.col(value).cast("double").alias("_v"))
    rng = vals.groupBy(*by).agg(F.min("_v").alias("_lo"), F.max("_v").alias("_hi"), F.count("_v").alias("_nv"))
    width = (F.col("_hi") - F.col("_lo")) / F.lit(float(bins))

    def edge(i: Column) -> Column:
        return F.col("_lo") + i.cast("double") * F.col("_w")

    est = F.floor((F.col("_v") - F.col("_lo")) / F.col("_w")).cast("int")
    distinct = vals.groupBy(*by, "_v").agg(F.count(F.lit(1)).alias("_m"))
    tagged = attach_group_values(distinct, rng, by, "_v").withColumn("_w", width)
    tagged = tagged.withColumn("_b", F.when(F.col("_w") == 0, F.lit(0)).otherwise(
        F.least(F.greatest(est, F.lit(0)), F.lit(bins - 1))))
    # Correct floating-point rounding against the reported edges.
    tagged = tagged.withColumn("_b", F.when((F.col("_w") > 0) & (F.col("_b") > 0) & (F.col("_v") < edge(F.col("_b"))),
                                            F.col("_b") - 1).otherwise(F.col("_b")))
    tagged = tagged.withColumn("_b", F.when((F.col("_w") > 0) & (F.col("_b") < bins - 1)
                                            & (F.col("_v") >= edge(F.col("_b") + 1)), F.col("_b") + 1)
                               .otherwise(F.col("_b")))
    counts = tagged.groupBy(*by, "_b").agg(F.sum("_m").alias(count_name))
    grid = rng.withColumn("_w", width).select(*by, "_lo", "_hi", "_w", "_nv",
                                               F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("_b"))
    out = grid.join(counts, [*by, "_b"], "left").select(
        *by, F.col("_b").cast("int").alias("bin"),
        edge(F.col("_b")).alias("bin_low"),
        F.when(F.col("_b") == bins - 1, F.col("_hi")).otherwise(edge(F.col("_b") + 1)).alias("bin_high"),
        F.coalesce(F.col(count_name), F.lit(0)).cast("long").alias(count_name), "_nv", "_w")
    if density:
        out = out.withColumn("density", F.try_divide(F.col(count_name).cast("double"), F.col("_nv") * F.col("_w")))
    return out.drop("_nv", "_w")


def amount_log_histogram(df: DataFrame, bins: int = 80, label: str = S.LABEL) -> DataFrame:
    """Per class, densities of ln(1 + amount) over that class's own range."""
    series = df.where(F.col(S.AMOUNT) > -1).select(F.col(label).cast("int").alias(label),
                                                   F.log1p(S.AMOUNT).alias("_x"))
    return histogram(series, "_x", bins, [label], density=True, count_name="n")


def change_ratio_histogram(df: DataFrame, bins: int = 100, limit: float = 5.0, label: str = S.LABEL) -> DataFrame:
    """Per side and class, densities of balance change / amount, clipped to ±`limit`, over the series' own range."""
    ratios = []
    for side, before, after in (("origin", S.OB, S.OA), ("destination", S.DB, S.DA)):
        ratio = L.ratio(F.col(after) - F.col(before), F.col(S.AMOUNT) + L.EPS)
        ratios.append(F.struct(F.lit(side).alias("side"), ratio.alias("_r")))
    series = df.select(F.col(label).cast("int").alias(label), F.explode(F.array(*ratios)).alias("_s")).select(
        "_s.side", label, "_s._r").where(F.col("_r").isNotNull())
    clipped = series.withColumn("_r", F.least(F.greatest(F.col("_r"), F.lit(-limit)), F.lit(limit)))
    return histogram(clipped, "_r", bins, ["side", label], density=True)


def density_curves(df: DataFrame, cols: Sequence[str] = S.NUMERIC_INPUTS, points: int = 200) -> DataFrame:
    """Gaussian kernel density per column on `points` evenly spaced x from min to max (Scott bandwidth).

    Values are summed up in cells an eighth of a bandwidth wide.  With t and u the distances of x and of a value from
    the middle of a cell, in bandwidths, the kernel is exp(-t²/2) · exp(-u²/2) · exp(t·u), and the last factor is a
    power series.  So a cell needs only the sums of exp(-u²/2) · u^k / k! to give its part at every x.  As |u| is at most
    1/16, and the kernel is zero in double precision for |t| above 39, 24 terms leave a relative error below 1e-12.
    """
    long = _long_form(df, cols)
    stats = long.groupBy("column_name").agg(
        F.count("value").alias("_n"), F.stddev_samp("value").alias("_s"),
        F.min("value").alias("_lo"), F.max("value").alias("_hi"))
    stats = stats.withColumn("_h", F.col("_s") * F.pow(F.col("_n").cast("double"), F.lit(-0.2)))
    curved = (F.col("_h") > 0) & (F.col("_n") >= 2)
    placed = long.where(F.col("value").isNotNull()).join(
        F.broadcast(stats.where(curved).select("column_name", "_lo", "_h")), "column_name")
    placed = placed.withColumn("_cell", F.floor((F.col("value") - F.col("_lo")) / F.col("_h") * 8))
    middle = F.col("_lo") + (F.col("_cell") + 0.5) * F.col("_h") / 8
    placed = placed.withColumn("_u", (F.col("value") - middle) / F.col("_h"))
    weight = F.exp(-0.5 * F.col("_u") * F.col("_u"))
    terms = [f"_m{k}" for k in range(24)]
    cells = placed.groupBy("column_name", "_cell").agg(
        *[F.sum(weight * F.pow("_u", F.lit(float(k))) / F.lit(float(math.factorial(k)))).alias(m) for k, m in enumerate(terms)])
    grid = stats.select("column_name", "_n", "_h", "_lo", "_hi", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    grid = grid.withColumn("x", F.col("_lo") + (F.col("_hi") - F.col("_lo")) * F.col("point") / F.lit(points - 1))
    near = cells.join(F.broadcast(grid.where(curved)), "column_name").withColumn("_t", (F.col("x") - middle) / F.col("_h")).where("abs(_t) < 39")
    series = F.col(terms[-1])
    for m in reversed(terms[:-1]):
        series = series * F.col("_t") + F.col(m)
    sums = near.groupBy("column_name", "point").agg(
        F.sum(F.exp(-0.5 * F.col("_t") * F.col("_t")) * series / F.lit(math.sqrt(2 * math.pi))).alias("_sum"))
    return grid.join(sums, ["column_name", "point"], "left").select(
        "column_name", F.col("point").cast("int").alias("point"), "x",
        F.when(curved, F.coalesce(F.col("_sum"), F.lit(0.0)) / (F.col("_n") * F.col("_h"))).alias("density"))


def box_stats(df: DataFrame, value: Column, by: Sequence[str]) -> DataFrame:
    """Box-plot statistics per group: quartiles, whiskers at the last values within 1.5 IQR, outliers."""
    by = list(by)
    series = df.select(*by, value.alias("_x")).where(F.col("_x").isNotNull())
    q = wide_quantiles(series, by, "_x", {"q1": 0.25, "median": 0.5, "q3": 0.75})
    q = q.withColumn("iqr", F.col("q3") - F.col("q1")).withColumns({
        "_lo_f": F.col("q1") - 1.5 * F.col("iqr"), "_hi_f": F.col("q3") + 1.5 * F.col("iqr")})
    fences = q.select(*by, "_lo_f", "_hi_f")
    distinct = series.groupBy(*by, "_x").agg(F.count(F.lit(1)).alias("_m"))
    tagged = attach_group_values(distinct, fences, by, "_x")
    w = tagged.groupBy(*by).agg(
        F.min(F.when(F.col("_x") >= F.col("_lo_f"), F.col("_x"))).alias("whisker_low"),
        F.max(F.when(F.col("_x") <= F.col("_hi_f"), F.col("_x"))).alias("whisker_high"),
        F.sum(F.when((F.col("_x") < F.col("_lo_f")) | (F.col("_x") > F.col("_hi_f")), F.col("_m")).otherwise(0))
        .alias("n_outliers"))
    # A group whose values are all missing has a row without figures.
    groups = df.select(*by).distinct()
    return groups.join(q.join(w, by), by, "left").select(
        *by, F.coalesce("n", F.lit(0)).cast("long").alias("n"), "q1", "median", "q3", "whisker_low", "whisker_high",
        F.coalesce("n_outliers", F.lit(0)).cast("long").alias("n_outliers"))


def correlation_matrix(df: DataFrame, cols: Sequence[str] = CORRELATION_COLUMNS) -> DataFrame:
    """Lower-triangle Pearson correlations over pairwise non-null rows, NULL for constant columns.

    Each row becomes one (pair, x, y) row per pair with both values present,
    and one grouped aggregate computes covariance / (deviation · deviation)
    per pair with `try_divide`, so a constant column gives NULL (the
    built-in `corr` raises a division by zero under ANSI mode).  Pairs with no
    complete row still appear, with n_pairs 0.
    """
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[:i]]
    items = [F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), F.col(a).cast("double").alias("x"),
                      F.col(b).cast("double").alias("y")) for a, b in pairs]
    long = (df.select(F.explode(F.array(*items)).alias("p")).select("p.*")
            .where(F.col("x").isNotNull() & F.col("y").isNotNull()))
    stats = long.groupBy("column_a", "column_b").agg(
        F.try_divide(F.covar_samp("x", "y"), F.stddev_samp("x") * F.stddev_samp("y")).alias("r"),
        F.count(F.lit(1)).alias("n"))
    names = df.sparkSession.createDataFrame(pairs, "column_a string, column_b string")
    r = F.col("r")
    ok = (F.coalesce(F.col("n"), F.lit(0)) >= 2) & ~F.isnan(r) & (F.abs(r) <= 1.0 + 1e-9)
    return names.join(stats, ["column_a", "column_b"], "left").select(
        "column_a", "column_b", F.when(ok, r).alias("correlation"),
        F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n_pairs"))


class RepeatedEdges(ValueError):
    """Two quantile edges are equal, so quantile bins are not well defined."""


def rate_by_amount_quantile(df: DataFrame, q: int = 20, label: str = S.LABEL) -> DataFrame:
    """Cut non-null amounts into `q` right-closed quantile bins; per bin n_rows, fraud rate, median amount.

    A value's bin is the number of inner edges strictly below it.  The q + 1
    edges are collected to check that they are distinct; the job fails otherwise.
    """
    fractions = [i / q for i in range(q + 1)]
    edges = exact_quantiles(df, [], S.AMOUNT, fractions, "edge").orderBy("quantile").collect()
    values = [r["edge"] for r in edges]
    if len(values) != q + 1 or len(set(values)) != len(values):
        raise RepeatedEdges("quantile edges are not distinct")
    inner = F.array(*[F.lit(float(v)) for v in values[1:-1]])
    amt = F.col(S.AMOUNT)
    binned = df.where(amt.isNotNull()).withColumn("bin", F.size(F.filter(inner, lambda e: e < amt)).cast("int"))
    stats = binned.groupBy("bin").agg(F.count(F.lit(1)).alias("n_rows"),
                                      F.avg(F.col(label).cast("double")).alias("fraud_rate"))
    med = exact_quantiles(binned, ["bin"], S.AMOUNT, [0.5], "median_amount").select("bin", "median_amount")
    return stats.join(med, "bin", "left")


# ---------------------------------------------------------------- accounts

def account_risk(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Per (role, account): n_tx, fraud_rate, total_fraud, amount_mean, amount_std (senders only)."""
    y = F.col(label).cast("double")
    parts = []
    for role, key in (("origin", S.ORIGIN), ("destination", S.DESTINATION)):
        std = (F.coalesce(F.stddev_samp(S.AMOUNT), F.lit(0.0)) if role == "origin"
               else F.lit(None).cast("double"))
        parts.append(df.where(F.col(key).isNotNull()).groupBy(key).agg(
            F.count(F.lit(1)).alias("n_tx"), F.avg(y).alias("fraud_rate"),
            F.count_if(F.col(label) == 1).alias("total_fraud"),
            F.coalesce(F.avg(S.AMOUNT), F.lit(0.0)).alias("amount_mean"), std.alias("amount_std"),
        ).select(F.lit(role).alias("role"), F.col(key).alias("account"), "n_tx", "fraud_rate", "total_fraud",
                 "amount_mean", "amount_std"))
    return parts[0].unionByName(parts[1])


def sender_activity(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Per sender: n_tx, fraud_rate and mean non-null amount (0 if none)."""
    return df.where(F.col(S.ORIGIN).isNotNull()).groupBy(S.ORIGIN).agg(
        F.count(F.lit(1)).alias("n_tx"), F.avg(F.col(label).cast("double")).alias("fraud_rate"),
        F.coalesce(F.avg(S.AMOUNT), F.lit(0.0)).alias("amount_mean"))


def rate_by_activity_band(df: DataFrame, label: str = S.LABEL) -> DataFrame:
    """Unweighted mean of sender fraud rates per activity band; all six bands present."""
    act = sender_activity(df, label)
    band = None
    for name, lo, hi in ACTIVITY_BANDS:
        cond = F.col("n_tx") >= lo if hi is None else F.col("n_tx").between(lo, hi)
        band = F.when(cond, F.lit(name)) if band is None else band.when(cond, F.lit(name))
    per = act.withColumn("band", band).groupBy("band").agg(
        F.count(F.lit(1)).alias("n_accounts"), F.avg("fraud_rate").alias("mean_fraud_rate"))
    names = df.sparkSession.createDataFrame([(b[0], i) for i, b in enumerate(ACTIVITY_BANDS)],
                                            "band string, _order int")
    return names.join(per, "band", "left").select(
        "band", F.coalesce(F.col("n_accounts"), F.lit(0)).cast("long").alias("n_accounts"), "mean_fraud_rate")


def account_activity_histogram(df: DataFrame, bins: int = 60) -> DataFrame:
    """Histogram of ln(1 + n_tx) over senders with the interpolated median n_tx on every row."""
    act = sender_activity(df).withColumn("_x", F.log1p(F.col("n_tx").cast("double")))
    hist = histogram(act, "_x", bins, count_name="n_accounts")
    med = exact_quantiles(act, [], "n_tx", [0.5], "median_n_tx").select("median_n_tx")
    return hist.crossJoin(F.broadcast(med))


def active_sender_risk(df: DataFrame, min_tx: int = 5) -> DataFrame:
    """Senders with at least `min_tx` transfers: activity, log activity, fraud rate, mean amount."""
    return sender_activity(df).where(F.col("n_tx") >= min_tx).select(
        S.ORIGIN, "n_tx", F.log1p(F.col("n_tx").cast("double")).alias("log_n_tx"), "fraud_rate", "amount_mean")


def active_receiver_rate_histogram(df: DataFrame, min_tx: int = 5, bins: int = 50, label: str = S.LABEL) -> DataFrame:
    """Histogram of 100 · fraud rate over receivers with at least `min_tx` transfers."""
    rec = df.where(F.col(S.DESTINATION).isNotNull()).groupBy(S.DESTINATION).agg(
        F.count(F.lit(1)).alias("n_tx"), (100.0 * F.avg(F.col(label).cast("double"))).alias("_rate"))
    return histogram(rec.where(F.col("n_tx") >= min_tx), "_rate", bins, count_name="n_accounts")


def top_fraud_destinations(df: DataFrame, min_tx: int = 10, k: int = 15, label: str = S.LABEL) -> DataFrame:
    """The `k` receivers with most frauds among those with at least `min_tx` transfers (a top-k report)."""
    rec = df.where(F.col(S.DESTINATION).isNotNull()).groupBy(S.DESTINATION).agg(
        F.count(F.lit(1)).alias("n_tx"), F.count_if(F.col(label) == 1).alias("total_fraud"))
    top = rec.where(F.col("n_tx") >= min_tx).orderBy(F.col("total_fraud").desc(), F.col(S.DESTINATION)).limit(k)
    # At most k rows remain, so numbering them in one task is bounded.
    order = Window.orderBy(F.col("total_fraud").desc(), F.col(S.DESTINATION))
    return top.select(F.row_number().over(order).cast("int").alias("rank"), S.DESTINATION,
                      L.account_suffix(S.DESTINATION).alias("account_suffix"), "n_tx", "total_fraud")


def accounts_seen(train: DataFrame, test: DataFrame) -> DataFrame:
    """Per distinct test (role, account): its test rows and whether the same column of train has it."""
    parts = []
    for role, key in (("origin", S.ORIGIN), ("destination", S.DESTINATION)):
        t = test.where(F.col(key).isNotNull()).groupBy(key).agg(F.count(F.lit(1)).alias("n_test_rows"))
        seen = train.where(F.col(key).isNotNull()).select(key).distinct().withColumn("_seen", F.lit(True))
        parts.append(t.join(seen, key, "left").select(
            F.lit(role).alias("role"), F.col(key).alias("account"), "n_test_rows",
            F.coalesce(F.col("_seen"), F.lit(False)).alias("seen_in_train")))
    return parts[0].unionByName(parts[1])


def known_accounts(train: DataFrame, test: DataFrame, key: str) -> DataFrame:
    """Distinct test accounts in `key` also present in train (left semi join)."""
    return test.select(key).where(F.col(key).isNotNull()).distinct().join(train.select(key), key, "left_semi")


def new_accounts(train: DataFrame, test: DataFrame, key: str) -> DataFrame:
    """Distinct test accounts in `key` absent from train (left anti join)."""
    return test.select(key).where(F.col(key).isNotNull()).distinct().join(train.select(key), key, "left_anti")


# ---------------------------------------------------------- catalogue, checks

def column_catalogue(tables: Sequence[tuple[str, DataFrame]], dictionary: DataFrame) -> DataFrame:
    """Per (table, column): dictionary description, type, NULL cells, distinct values, whether listed."""
    stats = column_cardinalities(tables)
    rows = [(name, f.name, f.dataType.simpleString()) for name, df in tables for f in df.schema.fields]
    spark = tables[0][1].sparkSession
    types = spark.createDataFrame(rows, "table_name string, column_name string, data_type string")
    dic = dictionary.select("column_name", "description",
                            F.transform(F.split(F.col("tables"), ","), lambda t: F.trim(t)).alias("_tables"))
    out = stats.join(types, ["table_name", "column_name"], "inner").join(F.broadcast(dic), "column_name", "left")
    return out.select("table_name", "column_name", "description", "data_type", "n_null", "n_distinct",
                      F.coalesce(F.array_contains(F.col("_tables"), F.col("table_name")), F.lit(False)).alias("listed"))


def check_transfer_tables(train: DataFrame, test: DataFrame, template: DataFrame,
                          train_periods: tuple[int, int] = (0, 105), test_periods: tuple[int, int] = (106, 143),
                          label: str = S.LABEL) -> DataFrame:
    """Data-quality rules per table with their count of failing rows."""
    parts = []
    ops = list(S.OPERATION_LEVELS)
    for name, df, (lo, hi) in (("train_transfers", train, train_periods), ("test_transfers", test, test_periods)):
        id_counts = df.where(F.col(S.ID).isNotNull()).groupBy(S.ID).agg(F.count(F.lit(1)).alias("_c"))
        repeated = id_counts.agg(F.coalesce(F.sum(F.when(F.col("_c") > 1, F.col("_c"))), F.lit(0)).alias("id_repeated"))
        rules = {
            "id_null": F.count_if(F.col(S.ID).isNull()),
            "period_range": F.count_if(F.col(S.PERIOD).isNull() | ~F.col(S.PERIOD).between(lo, hi)),
            "operation_domain": F.count_if(~F.coalesce(F.col(S.OPERATION).isin(ops), F.lit(False))),
            "amount_null": F.count_if(F.col(S.AMOUNT).isNull()),
        }
        if label in df.columns:
            rules["label_domain"] = F.count_if(~F.coalesce(F.col(label).isin(0, 1), F.lit(False)))
        row = df.agg(*[v.alias(k) for k, v in rules.items()]).crossJoin(repeated)
        names = list(rules) + ["id_repeated"]
        if name == "test_transfers":
            t_ids = df.select(S.ID).where(F.col(S.ID).isNotNull()).distinct().withColumn("_t", F.lit(1))
            p_ids = template.select(S.ID).where(F.col(S.ID).isNotNull()).distinct().withColumn("_p", F.lit(1))
            mism = t_ids.join(p_ids, S.ID, "full_outer").agg(
                F.count_if(F.col("_t").isNull() | F.col("_p").isNull()).alias("template_mismatch"))
            row = row.crossJoin(mism)
            names.append("template_mismatch")
        parts.append(row.select(F.explode(F.array(*[
            F.struct(F.lit(name).alias("table_name"), F.lit(n).alias("rule"),
                     F.col(n).cast("long").alias("failed_rows")) for n in names])).alias("r")).select("r.*"))
    out = parts[0].unionByName(parts[1])
    return out.withColumn("passed", F.col("failed_rows") == 0)


# ------------------------------------------------------------ approximations

def approx_account_cardinalities(tables: Sequence[tuple[str, DataFrame]], rsd: float = 0.01) -> DataFrame:
    """Per (table, period, role): exact rows and a HyperLogLog++ estimate of distinct accounts."""
    parts = []
    for name, df in tables:
        agg = df.where(F.col(S.PERIOD).isNotNull()).groupBy(S.PERIOD).agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.approx_count_distinct(S.ORIGIN, rsd).alias("_o"),
            F.approx_count_distinct(S.DESTINATION, rsd).alias("_d"))
        parts.append(agg.select(F.lit(name).alias("table_name"), F.col(S.PERIOD).cast("int").alias(S.PERIOD),
                                "n_rows", F.explode(F.array(
                                    F.struct(F.lit("origin").alias("role"), F.col("_o").cast("double").alias("v")),
                                    F.struct(F.lit("destination").alias("role"), F.col("_d").cast("double").alias("v"))
                                )).alias("r"))
                     .select("table_name", S.PERIOD, "r.role", "n_rows", F.col("r.v").alias("approx_distinct")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


APPROX_QUANTILES = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99)


def approx_amount_quantiles(df: DataFrame, qs: Sequence[float] = APPROX_QUANTILES, accuracy: int = 10000,
                            label: str = S.LABEL) -> DataFrame:
    """Per (operation, class, quantile): a Greenwald-Khanna estimate (rank error about n / accuracy)."""
    agg = df.where(F.col(S.AMOUNT).isNotNull()).groupBy(S.OPERATION, label).agg(
        F.percentile_approx(S.AMOUNT, list(qs), accuracy).alias("_v"), F.count(S.AMOUNT).alias("n"))
    return agg.select(S.OPERATION, F.col(label).cast("int").alias(label), "n",
                      F.posexplode("_v").alias("_i", "amount")).select(
        S.OPERATION, label, F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("_i") + 1).alias("quantile"),
        "amount", "n")


def distinct_values(df: DataFrame, col: str, limit: int | None = None) -> DataFrame:
    """The levels of a column in ascending order (optionally the first `limit`, a preview)."""
    out = df.select(col).distinct().orderBy(col)
    return out.limit(limit) if limit else out


def preview(df: DataFrame, n: int = 5, from_end: bool = False, key: str = S.ID) -> DataFrame:
    """First or last `n` rows by id (a top-k over the key, not a sample)."""
    order = F.col(key).desc() if from_end else F.col(key).asc()
    return df.orderBy(order).limit(n)


def same_id_set(left: DataFrame, right: DataFrame, key: str = S.ID) -> bool:
    """Whether two tables hold the same set of ids (anti joins both ways)."""
    a = left.select(key).distinct()
    b = right.select(key).distinct()
    return a.join(b, key, "left_anti").limit(1).count() == 0 and b.join(a, key, "left_anti").limit(1).count() == 0


def segment_drilldown(df: DataFrame, op: str = S.FRAUD_OPERATION, bins: int = 50,
                      label: str = S.LABEL) -> dict[str, DataFrame]:
    """Within one operation: amount histogram and quantiles per class, and fraud rate per period."""
    seg = df.where(F.col(S.OPERATION) == op)
    typed = seg.withColumn(label, F.col(label).cast("int"))
    return {
        "amount_histogram": histogram(typed, S.AMOUNT, bins, [label], density=True),
        "amount_quantiles": amount_quantiles_by_class(typed, label),
        "rate_by_period": rate_by_period(seg, label),
    }


# ------------------------------------------------------- features over time

# Features that subtract balances: their rounding error depends on the balances, not on the result.
DIFFERENCES = ("orig_chg", "orig_error_ratio")


def _without_rounding_error(value: Column) -> Column:
    """`value` to ten significant digits."""
    size = F.pow(F.lit(10.0), F.floor(F.log10(F.abs(value))))
    return F.when(value == 0, F.lit(0.0)).otherwise(F.round(value / size, 9) * size)


def distribution_shift(df: DataFrame, features: Sequence[str], before: Column, after: Column,
                       names: tuple[str, str]) -> DataFrame:
    """How far each feature's distribution differs between the rows of `before` and those of `after`.

    Per feature: mean and share of zeros on either side, and `max_gap`, the
    largest difference between the two cumulative distributions (the two-sample
    Kolmogorov-Smirnov statistic).  Values that differ only by rounding error are equal.
    """
    first, second = names
    items = []
    for c in features:
        value = F.col(c).cast("double")
        items.append(F.struct(F.lit(c).alias("feature"),
                              _without_rounding_error(F.round(value, 9) if c in DIFFERENCES else value).alias("_v")))
    long = df.where(before | after).select(before.alias("_before"), F.explode(F.array(*items)).alias("_f")).select(
        "_before", "_f.feature", "_f._v")
    counts = running_totals(long, ["feature"], "_v", {"_a": F.col("_before").cast("long"),
                                                      "_b": (~F.col("_before")).cast("long")})

    def mean(n: str) -> Column:
        return F.try_divide(F.sum(F.col("_v") * F.col(n)), F.sum(n))

    def zeros(n: str) -> Column:
        return F.try_divide(F.sum(F.when(F.col("_v") == 0, F.col(n)).otherwise(0)).cast("double"), F.sum(n))

    sides = counts.groupBy("feature").agg(
        F.sum("_a").alias("_na"), F.sum("_b").alias("_nb"), mean("_a").alias(f"{first}_mean"),
        mean("_b").alias(f"{second}_mean"), zeros("_a").alias(f"{first}_zero_share"),
        zeros("_b").alias(f"{second}_zero_share"))
    gap = F.abs(F.try_divide((F.col("_a_before") + F.col("_a")).cast("double"), F.col("_na"))
                - F.try_divide((F.col("_b_before") + F.col("_b")).cast("double"), F.col("_nb")))
    gaps = attach_group_values(counts, sides.select("feature", "_na", "_nb"), ["feature"], "_v").groupBy(
        "feature").agg(F.max(gap).alias("max_gap"))
    return sides.join(gaps, "feature").drop("_na", "_nb")
