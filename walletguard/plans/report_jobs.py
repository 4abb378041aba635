"""Exploratory and data-quality report jobs over the transfer tables.

Each job takes a session and the folder holding the tables and returns one
result table; `eda_report` returns all of them by name.  SQL constants
beside a job state the same result in portable SQL for the tests.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletguard.operators import profiling as R
from walletguard.operators.ordering import exact_quantiles
from walletguard.operators.splits import sample_per_class as sample_rows, temporal_split_report as split_report
from walletguard.operators.splits import stratified_folds as folds
from walletguard.operators.splits import stratified_holdout as holdout
from walletguard.plans.boosting import run_parallel
from walletguard.plans.common import train_test
from walletguard.session import scratch_path
from walletguard.sources import schema as S
from walletguard.sources import tables


def _both(spark: SparkSession, folder: str) -> list[tuple[str, DataFrame]]:
    train, test = train_test(spark, folder)
    return [("train_transfers", train), ("test_transfers", test)]


def table_overview(spark: SparkSession, folder: str) -> DataFrame:
    """Size, time range and fraud rate of the labelled and unlabelled tables."""
    train, test = train_test(spark, folder)
    return R.table_overview(train, test)


TABLE_OVERVIEW_SQL = """
SELECT 'train_transfers' AS table_name, COUNT(*) AS n_rows, 11 AS n_columns, MIN(period) AS period_min,
  MAX(period) AS period_max, AVG(fraud_flag * 1.0) AS fraud_rate FROM train_transfers
UNION ALL
SELECT 'test_transfers', COUNT(*), 10, MIN(period), MAX(period), CAST(NULL AS DOUBLE) FROM test_transfers
"""


def describe_numeric(spark: SparkSession, folder: str) -> DataFrame:
    """Count, mean, spread, extremes and quartiles of each numeric labelled column."""
    return R.describe_numeric(tables.read_train(spark, folder))


DESCRIBE_NUMERIC_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, COUNT({c}) AS n, AVG({c}) AS mean, stddev_samp({c}) AS std, "
    f"CAST(MIN({c}) AS DOUBLE) AS min, quantile_cont({c}, 0.25) AS q25, quantile_cont({c}, 0.5) AS q50, "
    f"quantile_cont({c}, 0.75) AS q75, CAST(MAX({c}) AS DOUBLE) AS max FROM train_transfers"
    for c in R.DESCRIBE_COLUMNS)


def column_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct values and NULL cells of every column of both transfer tables."""
    return R.column_cardinalities(_both(spark, folder))


def _per_column_sql(table: str, cols: list[str]) -> str:
    return " UNION ALL ".join(
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(DISTINCT {c}) AS n_distinct, "
        f"COUNT(*) - COUNT({c}) AS n_null FROM {table}" for c in cols)


COLUMN_CARDINALITIES_SQL = (_per_column_sql("train_transfers", [f.name for f in S.TRAIN_SCHEMA.fields])
                            + " UNION ALL " + _per_column_sql("test_transfers", [f.name for f in S.TEST_SCHEMA.fields]))


def operation_levels(spark: SparkSession, folder: str) -> DataFrame:
    """Operation codes present in each table with their row counts and shares."""
    return R.operation_levels(_both(spark, folder))


OPERATION_LEVELS_SQL = """
SELECT 'train_transfers' AS table_name, operation, COUNT(*) AS n_rows,
  COUNT(*) * 1.0 / (SELECT COUNT(*) FROM train_transfers) AS share FROM train_transfers GROUP BY operation
UNION ALL
SELECT 'test_transfers', operation, COUNT(*), COUNT(*) * 1.0 / (SELECT COUNT(*) FROM test_transfers)
FROM test_transfers GROUP BY operation
"""


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Missing cells per column and in total for both transfer tables."""
    return R.null_counts(_both(spark, folder))


def _null_sql(table: str, cols: list[str]) -> str:
    parts = [f"SELECT '{table}' AS table_name, '{c}' AS column_name, COUNT(*) - COUNT({c}) AS n_null, "
             f"COUNT(*) AS n_rows FROM {table}" for c in cols]
    total = " + ".join(f"(COUNT(*) - COUNT({c}))" for c in cols)
    parts.append(f"SELECT '{table}', 'all_columns', {total}, COUNT(*) FROM {table}")
    return " UNION ALL ".join(parts)


NULL_COUNTS_SQL = (_null_sql("train_transfers", [f.name for f in S.TRAIN_SCHEMA.fields]) + " UNION ALL "
                   + _null_sql("test_transfers", [f.name for f in S.TEST_SCHEMA.fields]))


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Rows repeating an earlier row, over all columns and over all but the id."""
    return R.duplicate_count(_both(spark, folder))


def _dup_sql(table: str, cols: list[str]) -> str:
    allc = ", ".join(cols)
    rest = ", ".join(c for c in cols if c != "id")
    return (f"SELECT '{table}' AS table_name, 'all' AS columns_used, "
            f"(SELECT COUNT(*) FROM {table}) - (SELECT COUNT(*) FROM (SELECT DISTINCT {allc} FROM {table}) a) "
            f"AS n_duplicates UNION ALL SELECT '{table}', 'all_but_id', (SELECT COUNT(*) FROM {table}) - "
            f"(SELECT COUNT(*) FROM (SELECT DISTINCT {rest} FROM {table}) b)")


DUPLICATE_COUNT_SQL = (_dup_sql("train_transfers", [f.name for f in S.TRAIN_SCHEMA.fields]) + " UNION ALL "
                       + _dup_sql("test_transfers", [f.name for f in S.TEST_SCHEMA.fields]))


def class_balance(spark: SparkSession, folder: str) -> DataFrame:
    """Count and percentage of fraudulent and legitimate labelled transfers."""
    return R.class_balance(tables.read_train(spark, folder))


CLASS_BALANCE_SQL = """
SELECT fraud_flag, COUNT(*) AS n_rows,
  round_even(100.0 * COUNT(*) / (SELECT COUNT(*) FROM train_transfers), 2) AS pct
FROM train_transfers GROUP BY fraud_flag
"""


def negative_balance_report(spark: SparkSession, folder: str) -> DataFrame:
    """Negative balances per column in both tables and the fraud rate of negative labelled rows."""
    train, test = train_test(spark, folder)
    return R.negative_balance_report(train, test)


NEGATIVE_BALANCE_REPORT_SQL = " UNION ALL ".join(
    f"SELECT '{b}' AS column_name, (SELECT COUNT(*) FROM train_transfers WHERE {b} < 0) AS n_negative_train, "
    f"(SELECT COUNT(*) FROM test_transfers WHERE {b} < 0) AS n_negative_test, "
    f"(SELECT AVG(fraud_flag * 1.0) FROM train_transfers WHERE {b} < 0) AS fraud_rate_negative"
    for b in S.BALANCES)


def rate_by_operation(spark: SparkSession, folder: str) -> DataFrame:
    """Volume and fraud rate per operation, tagged when any fraud occurs, ranked by rate."""
    return R.rate_by_operation(tables.read_train(spark, folder))


RATE_BY_OPERATION_SQL = """
SELECT operation, n_rows, fraud_rate, n_fraud, fraud_rate > 0 AS is_fraud_operation,
  CAST(rank() OVER (ORDER BY fraud_rate DESC) AS INT) AS rate_rank
FROM (SELECT operation, COUNT(*) AS n_rows, AVG(fraud_flag * 1.0) AS fraud_rate,
        COUNT(*) FILTER (WHERE fraud_flag = 1) AS n_fraud FROM train_transfers GROUP BY operation) a
"""


def rate_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Volume, fraud count and fraud rate of each labelled period."""
    return R.rate_by_period(tables.read_train(spark, folder))


RATE_BY_PERIOD_SQL = """
SELECT period, COUNT(*) AS n_tx, COUNT(*) FILTER (WHERE fraud_flag = 1) AS n_fraud,
  (COUNT(*) FILTER (WHERE fraud_flag = 1)) * 1.0 / COUNT(*) AS fraud_rate
FROM train_transfers WHERE period IS NOT NULL GROUP BY period
"""


def rate_by_anomaly_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud rate of all labelled rows and of each overlapping ledger-anomaly segment."""
    return R.rate_by_flag(tables.read_train(spark, folder), R.anomaly_segments())


_SEGMENTS_SQL = {
    "weird_orig": "abs((origin_balance_after - origin_balance_before) + amount) > 0.5",
    "weird_dest": "abs((destination_balance_after - destination_balance_before) - amount) > 0.5",
    "orig_no_move": "abs(origin_balance_after - origin_balance_before) < 0.01 AND amount > 0",
    "dest_no_move": "abs(destination_balance_after - destination_balance_before) < 0.01 AND amount > 0",
}
RATE_BY_ANOMALY_FLAG_SQL = (
    "SELECT 'all' AS segment, COUNT(*) AS n_rows, 1.0 AS share, AVG(fraud_flag * 1.0) AS fraud_rate "
    "FROM train_transfers UNION ALL " + " UNION ALL ".join(
        f"SELECT '{k}', COUNT(*) FILTER (WHERE COALESCE({v}, false)), "
        f"(COUNT(*) FILTER (WHERE COALESCE({v}, false))) * 1.0 / COUNT(*), "
        f"AVG(CASE WHEN COALESCE({v}, false) THEN fraud_flag * 1.0 END) FROM train_transfers"
        for k, v in _SEGMENTS_SQL.items()))


def amount_quantiles_by_class(spark: SparkSession, folder: str) -> DataFrame:
    """Extremes and interpolated quantiles of the amounts of each class."""
    return R.amount_quantiles_by_class(tables.read_train(spark, folder))


AMOUNT_QUANTILES_BY_CLASS_SQL = """
SELECT fraud_flag, COUNT(amount) AS n, MIN(amount) AS min, quantile_cont(amount, 0.05) AS q05,
  quantile_cont(amount, 0.25) AS q25, quantile_cont(amount, 0.5) AS q50, quantile_cont(amount, 0.75) AS q75,
  quantile_cont(amount, 0.95) AS q95, MAX(amount) AS max
FROM train_transfers WHERE amount IS NOT NULL GROUP BY fraud_flag
"""


def amount_log_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per class, 80-bin density histogram of ln(1 + amount) over the class's own range."""
    return R.amount_log_histogram(tables.read_train(spark, folder))


def numeric_density_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Gaussian kernel density curve on 200 points for amount and each balance."""
    return R.density_curves(tables.read_train(spark, folder))


def box_stats_by_operation_class(spark: SparkSession, folder: str) -> DataFrame:
    """Box-plot statistics of ln(1 + amount) per operation and class."""
    train = tables.read_train(spark, folder).withColumn(S.LABEL, F.col(S.LABEL).cast("int"))
    return R.box_stats(train, F.log1p(S.AMOUNT), [S.OPERATION, S.LABEL])


BOX_STATS_BY_OPERATION_CLASS_SQL = """
WITH v AS (SELECT operation, fraud_flag, ln(1 + amount) AS x FROM train_transfers WHERE amount > -1),
q AS (SELECT operation, fraud_flag, COUNT(*) AS n, quantile_cont(x, 0.25) AS q1, quantile_cont(x, 0.5) AS median,
        quantile_cont(x, 0.75) AS q3 FROM v GROUP BY operation, fraud_flag)
SELECT q.operation, q.fraud_flag, q.n, q.q1, q.median, q.q3,
  MIN(CASE WHEN v.x >= q.q1 - 1.5 * (q.q3 - q.q1) THEN v.x END) AS whisker_low,
  MAX(CASE WHEN v.x <= q.q3 + 1.5 * (q.q3 - q.q1) THEN v.x END) AS whisker_high,
  COUNT(*) FILTER (WHERE v.x < q.q1 - 1.5 * (q.q3 - q.q1) OR v.x > q.q3 + 1.5 * (q.q3 - q.q1)) AS n_outliers
FROM q JOIN v ON q.operation = v.operation AND q.fraud_flag = v.fraud_flag
GROUP BY q.operation, q.fraud_flag, q.n, q.q1, q.median, q.q3
"""


def correlation_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Pearson correlations between amount, the four balances and the label (lower triangle)."""
    return R.correlation_matrix(tables.read_train(spark, folder))


def rate_by_amount_quantile(spark: SparkSession, folder: str) -> DataFrame:
    """Twenty right-closed amount quantile bins with fraud rate and median amount."""
    return R.rate_by_amount_quantile(tables.read_train(spark, folder))


def account_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Fraud risk profile of every sender and receiver."""
    return R.account_risk(tables.read_train(spark, folder))


ACCOUNT_RISK_SQL = """
SELECT 'origin' AS role, origin_account AS account, COUNT(*) AS n_tx, AVG(fraud_flag * 1.0) AS fraud_rate,
  COUNT(*) FILTER (WHERE fraud_flag = 1) AS total_fraud, COALESCE(AVG(amount), 0) AS amount_mean,
  COALESCE(stddev_samp(amount), 0) AS amount_std
FROM train_transfers WHERE origin_account IS NOT NULL GROUP BY origin_account
UNION ALL
SELECT 'destination', destination_account, COUNT(*), AVG(fraud_flag * 1.0), COUNT(*) FILTER (WHERE fraud_flag = 1),
  COALESCE(AVG(amount), 0), CAST(NULL AS DOUBLE)
FROM train_transfers WHERE destination_account IS NOT NULL GROUP BY destination_account
"""


def rate_by_activity_band(spark: SparkSession, folder: str) -> DataFrame:
    """Unweighted mean sender fraud rate within six activity bands."""
    return R.rate_by_activity_band(tables.read_train(spark, folder))


RATE_BY_ACTIVITY_BAND_SQL = """
WITH a AS (SELECT origin_account, COUNT(*) AS n, AVG(fraud_flag * 1.0) AS r FROM train_transfers
           WHERE origin_account IS NOT NULL GROUP BY origin_account),
b AS (SELECT CASE WHEN n = 1 THEN '1' WHEN n <= 5 THEN '2-5' WHEN n <= 10 THEN '6-10' WHEN n <= 50 THEN '11-50'
                  WHEN n <= 200 THEN '51-200' ELSE '200+' END AS band, r FROM a),
names AS (SELECT * FROM (VALUES ('1'), ('2-5'), ('6-10'), ('11-50'), ('51-200'), ('200+')) t(band))
SELECT names.band, COUNT(b.r) AS n_accounts, AVG(b.r) AS mean_fraud_rate
FROM names LEFT JOIN b ON names.band = b.band GROUP BY names.band
"""


def account_activity_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """60-bin histogram of ln(1 + sender activity) with the median activity."""
    return R.account_activity_histogram(tables.read_train(spark, folder))


def active_sender_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Senders with at least five labelled transfers: activity, fraud rate and mean amount."""
    return R.active_sender_risk(tables.read_train(spark, folder))


ACTIVE_SENDER_RISK_SQL = """
SELECT origin_account, COUNT(*) AS n_tx, ln(1 + COUNT(*)) AS log_n_tx, AVG(fraud_flag * 1.0) AS fraud_rate,
  COALESCE(AVG(amount), 0) AS amount_mean
FROM train_transfers WHERE origin_account IS NOT NULL GROUP BY origin_account HAVING COUNT(*) >= 5
"""


def active_receiver_rate_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """50-bin histogram of the fraud rates (in %) of receivers with at least five transfers."""
    return R.active_receiver_rate_histogram(tables.read_train(spark, folder))


def fraud_operation_rate_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """Within op_03, each period's volume and fraud rate."""
    train = tables.read_train(spark, folder)
    return R.rate_by_period(train.where(F.col(S.OPERATION) == S.FRAUD_OPERATION))


FRAUD_OPERATION_RATE_BY_PERIOD_SQL = """
SELECT period, COUNT(*) AS n_tx, COUNT(*) FILTER (WHERE fraud_flag = 1) AS n_fraud,
  (COUNT(*) FILTER (WHERE fraud_flag = 1)) * 1.0 / COUNT(*) AS fraud_rate
FROM train_transfers WHERE operation = 'op_03' AND period IS NOT NULL GROUP BY period
"""


def fraud_operation_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Within op_03, interpolated amount quantiles of each class."""
    train = tables.read_train(spark, folder).where(F.col(S.OPERATION) == S.FRAUD_OPERATION)
    train = train.withColumn(S.LABEL, F.col(S.LABEL).cast("int"))
    return exact_quantiles(train, [S.LABEL], S.AMOUNT, [0.05, 0.25, 0.5, 0.75, 0.95], "amount")


FRAUD_OPERATION_AMOUNT_QUANTILES_SQL = " UNION ALL ".join(
    f"SELECT fraud_flag, CAST({q} AS DOUBLE) AS quantile, quantile_cont(amount, {q}) AS amount, COUNT(amount) AS n "
    f"FROM train_transfers WHERE operation = 'op_03' AND amount IS NOT NULL GROUP BY fraud_flag"
    for q in (0.05, 0.25, 0.5, 0.75, 0.95))


def fraud_operation_amount_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Within op_03, per class, 80-bin density histogram of ln(1 + amount) over the class's own range."""
    train = tables.read_train(spark, folder)
    return R.amount_log_histogram(train.where(F.col(S.OPERATION) == S.FRAUD_OPERATION))


def balance_change_ratio_histogram(spark: SparkSession, folder: str) -> DataFrame:
    """Per side and class, 100-bin density histogram of balance change over amount, clipped to ±5."""
    return R.change_ratio_histogram(tables.read_train(spark, folder))


def top_fraud_destinations(spark: SparkSession, folder: str) -> DataFrame:
    """The fifteen receivers with most frauds among those with at least ten transfers."""
    return R.top_fraud_destinations(tables.read_train(spark, folder))


TOP_FRAUD_DESTINATIONS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total_fraud DESC, destination_account) AS INT) AS rank,
  destination_account, right(destination_account, 8) AS account_suffix, n_tx, total_fraud
FROM (SELECT destination_account, COUNT(*) AS n_tx, COUNT(*) FILTER (WHERE fraud_flag = 1) AS total_fraud
      FROM train_transfers WHERE destination_account IS NOT NULL GROUP BY destination_account
      HAVING COUNT(*) >= 10) a
ORDER BY total_fraud DESC, destination_account LIMIT 15
"""


def sample_per_class(spark: SparkSession, folder: str, n: int = 5000, seed: int = 42) -> DataFrame:
    """Up to 5000 random labelled transfers per class as (log sender balance, log amount) points."""
    sample = sample_rows(tables.read_train(spark, folder), n, seed)
    return sample.select(S.ID, F.col(S.LABEL).cast("int").alias(S.LABEL),
                         F.log1p(F.abs(S.OB)).alias("x"), F.log1p(S.AMOUNT).alias("y"))


def test_accounts_seen_in_train(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each sender and receiver of the unlabelled rows already occurs in the labelled ones."""
    train, test = train_test(spark, folder)
    return R.accounts_seen(train, test)


TEST_ACCOUNTS_SEEN_IN_TRAIN_SQL = """
SELECT 'origin' AS role, t.origin_account AS account, COUNT(*) AS n_test_rows,
  bool_or(EXISTS (SELECT 1 FROM train_transfers r WHERE r.origin_account = t.origin_account)) AS seen_in_train
FROM test_transfers t WHERE t.origin_account IS NOT NULL GROUP BY t.origin_account
UNION ALL
SELECT 'destination', t.destination_account, COUNT(*),
  bool_or(EXISTS (SELECT 1 FROM train_transfers r WHERE r.destination_account = t.destination_account))
FROM test_transfers t WHERE t.destination_account IS NOT NULL GROUP BY t.destination_account
"""


def temporal_split_report(spark: SparkSession, folder: str) -> DataFrame:
    """Fit (periods < 90) and validation (>= 90) parts with size, range and fraud rate."""
    return split_report(tables.read_train(spark, folder))


TEMPORAL_SPLIT_REPORT_SQL = """
SELECT CASE WHEN period < 90 THEN 'fit' ELSE 'valid' END AS split, COUNT(*) AS n_rows, MIN(period) AS period_min,
  MAX(period) AS period_max, COUNT(*) FILTER (WHERE fraud_flag = 1) AS n_fraud,
  (COUNT(*) FILTER (WHERE fraud_flag = 1)) * 1.0 / COUNT(*) AS fraud_rate
FROM train_transfers WHERE period IS NOT NULL GROUP BY 1
"""


def stratified_holdout(spark: SparkSession, folder: str, share: float = 0.2, seed: int = 42) -> DataFrame:
    """A seeded, class-stratified fifth of the labelled rows marked as holdout."""
    out = holdout(tables.read_train(spark, folder), share, seed)
    return out.select(S.ID, F.col(S.LABEL).cast("int").alias(S.LABEL), "holdout")


def stratified_folds(spark: SparkSession, folder: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Five seeded folds whose sizes differ by at most one within each class."""
    out = folds(tables.read_train(spark, folder), k, seed)
    return out.select(S.ID, F.col(S.LABEL).cast("int").alias(S.LABEL), "fold")


def column_catalogue(spark: SparkSession, folder: str) -> DataFrame:
    """Every column of the transfer tables with its description, type, NULLs and distinct values."""
    train, test = train_test(spark, folder)
    template = tables.read_template(spark, folder)
    dictionary = tables.read_named(spark, folder, "column_dictionary")
    return R.column_catalogue([("train_transfers", train), ("test_transfers", test), ("score_template", template)],
                              dictionary)


def check_transfer_tables(spark: SparkSession, folder: str) -> DataFrame:
    """Data-quality rules of both transfer tables with their failing-row counts."""
    train, test = train_test(spark, folder)
    return R.check_transfer_tables(train, test, tables.read_template(spark, folder))


CHECK_TRANSFER_TABLES_SQL = """
WITH r AS (
  SELECT 'train_transfers' AS table_name, 'id_null' AS rule, COUNT(*) FILTER (WHERE id IS NULL) AS failed_rows
  FROM train_transfers
  UNION ALL SELECT 'train_transfers', 'id_repeated', COALESCE(SUM(c), 0) FROM (
    SELECT COUNT(*) AS c FROM train_transfers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1) a
  UNION ALL SELECT 'train_transfers', 'period_range',
    COUNT(*) FILTER (WHERE period IS NULL OR period < 0 OR period > 105) FROM train_transfers
  UNION ALL SELECT 'train_transfers', 'operation_domain',
    COUNT(*) FILTER (WHERE operation IS NULL OR operation NOT IN ('op_01', 'op_02', 'op_03', 'op_04', 'op_05'))
    FROM train_transfers
  UNION ALL SELECT 'train_transfers', 'amount_null', COUNT(*) FILTER (WHERE amount IS NULL) FROM train_transfers
  UNION ALL SELECT 'train_transfers', 'label_domain',
    COUNT(*) FILTER (WHERE fraud_flag IS NULL OR fraud_flag NOT IN (0, 1)) FROM train_transfers
  UNION ALL SELECT 'test_transfers', 'id_null', COUNT(*) FILTER (WHERE id IS NULL) FROM test_transfers
  UNION ALL SELECT 'test_transfers', 'id_repeated', COALESCE(SUM(c), 0) FROM (
    SELECT COUNT(*) AS c FROM test_transfers WHERE id IS NOT NULL GROUP BY id HAVING COUNT(*) > 1) b
  UNION ALL SELECT 'test_transfers', 'period_range',
    COUNT(*) FILTER (WHERE period IS NULL OR period < 106 OR period > 143) FROM test_transfers
  UNION ALL SELECT 'test_transfers', 'operation_domain',
    COUNT(*) FILTER (WHERE operation IS NULL OR operation NOT IN ('op_01', 'op_02', 'op_03', 'op_04', 'op_05'))
    FROM test_transfers
  UNION ALL SELECT 'test_transfers', 'amount_null', COUNT(*) FILTER (WHERE amount IS NULL) FROM test_transfers
  UNION ALL SELECT 'test_transfers', 'template_mismatch',
    (SELECT COUNT(*) FROM (SELECT DISTINCT id FROM test_transfers WHERE id IS NOT NULL
                           EXCEPT SELECT DISTINCT id FROM score_template) x)
    + (SELECT COUNT(*) FROM (SELECT DISTINCT id FROM score_template WHERE id IS NOT NULL
                             EXCEPT SELECT DISTINCT id FROM test_transfers) y))
SELECT table_name, rule, CAST(failed_rows AS BIGINT) AS failed_rows, failed_rows = 0 AS passed FROM r
"""


def approx_account_cardinalities(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate distinct senders and receivers per table and period (HyperLogLog++, 1% error)."""
    return R.approx_account_cardinalities(_both(spark, folder))


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Approximate amount percentiles per operation and class (rank error well under 1%)."""
    return R.approx_amount_quantiles(tables.read_train(spark, folder))


EDA_REPORTS = [
    table_overview, class_balance, rate_by_operation, rate_by_period, rate_by_anomaly_flag,
    amount_quantiles_by_class, amount_log_histogram, negative_balance_report, box_stats_by_operation_class,
    correlation_matrix, rate_by_amount_quantile, account_risk, rate_by_activity_band,
    account_activity_histogram, active_sender_risk, active_receiver_rate_histogram,
    top_fraud_destinations, test_accounts_seen_in_train, fraud_operation_rate_by_period,
    fraud_operation_amount_quantiles, fraud_operation_amount_histogram,
    balance_change_ratio_histogram, sample_per_class, numeric_density_curves, describe_numeric,
    null_counts, duplicate_count, column_cardinalities]


def eda_report(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """Every profiling table of the exploratory report, by name."""
    return {job.__name__: job(spark, folder) for job in EDA_REPORTS}


def save_eda_report(spark: SparkSession, folder: str, out: str | None = None, parallelism: int = 4) -> DataFrame:
    """Write every table of the exploratory report below `out` and return the list of them.

    One row per table: table_name, n_rows, columns and path, where the table can be read as Parquet.  Without `out` the
    tables go to a new folder below the shared checkpoint folder.  Several tables are made at a time.
    """
    root = out or scratch_path(spark, "eda-report")

    def save(job) -> tuple[str, int, str, str]:
        path = f"{root}/{job.__name__}"
        job(spark, folder).write.parquet(path)
        saved = spark.read.parquet(path)
        return job.__name__, saved.count(), ",".join(saved.columns), path

    rows = run_parallel([partial(save, job) for job in EDA_REPORTS], parallelism)
    return spark.createDataFrame(rows, "table_name string, n_rows long, columns string, path string")


def account_behaviour_drift(spark: SparkSession, folder: str, cutoff: int = 90) -> DataFrame:
    """Senders active both before and from the validation start: how their behaviour moved.

    Per origin account with rows in periods < cutoff and >= cutoff: transfers,
    mean amount, empty-receiver share (receiver balance before < 1) and fraud
    rate in each window, and the late-minus-early differences.  One grouped
    aggregate with conditional statistics; no join.
    """
    train = tables.read_train(spark, folder)
    early = F.col(S.PERIOD) < cutoff
    late = F.col(S.PERIOD) >= cutoff
    y = F.col(S.LABEL).cast("double")
    empty = F.coalesce(F.col(S.DB) < 1, F.lit(False)).cast("double")
    agg = train.where(F.col(S.ORIGIN).isNotNull()).groupBy(S.ORIGIN).agg(
        F.count_if(early).alias("early_n_tx"), F.count_if(late).alias("late_n_tx"),
        F.avg(F.when(early, F.col(S.AMOUNT))).alias("early_amount_mean"),
        F.avg(F.when(late, F.col(S.AMOUNT))).alias("late_amount_mean"),
        F.avg(F.when(early, empty)).alias("early_empty_dest_rate"),
        F.avg(F.when(late, empty)).alias("late_empty_dest_rate"),
        F.avg(F.when(early, y)).alias("early_fraud_rate"), F.avg(F.when(late, y)).alias("late_fraud_rate"))
    both = agg.where((F.col("early_n_tx") > 0) & (F.col("late_n_tx") > 0))
    return both.withColumns({
        "amount_mean_change": F.col("late_amount_mean") - F.col("early_amount_mean"),
        "empty_dest_rate_change": F.col("late_empty_dest_rate") - F.col("early_empty_dest_rate"),
        "fraud_rate_change": F.col("late_fraud_rate") - F.col("early_fraud_rate"),
    })


ACCOUNT_BEHAVIOUR_DRIFT_SQL = """
WITH a AS (
  SELECT origin_account,
    COUNT(*) FILTER (WHERE period < 90) AS early_n_tx, COUNT(*) FILTER (WHERE period >= 90) AS late_n_tx,
    AVG(CASE WHEN period < 90 THEN amount END) AS early_amount_mean,
    AVG(CASE WHEN period >= 90 THEN amount END) AS late_amount_mean,
    AVG(CASE WHEN period < 90 THEN CAST(COALESCE(destination_balance_before < 1, false) AS DOUBLE) END)
      AS early_empty_dest_rate,
    AVG(CASE WHEN period >= 90 THEN CAST(COALESCE(destination_balance_before < 1, false) AS DOUBLE) END)
      AS late_empty_dest_rate,
    AVG(CASE WHEN period < 90 THEN fraud_flag * 1.0 END) AS early_fraud_rate,
    AVG(CASE WHEN period >= 90 THEN fraud_flag * 1.0 END) AS late_fraud_rate
  FROM train_transfers WHERE origin_account IS NOT NULL GROUP BY origin_account)
SELECT *, late_amount_mean - early_amount_mean AS amount_mean_change,
  late_empty_dest_rate - early_empty_dest_rate AS empty_dest_rate_change,
  late_fraud_rate - early_fraud_rate AS fraud_rate_change
FROM a WHERE early_n_tx > 0 AND late_n_tx > 0
"""
