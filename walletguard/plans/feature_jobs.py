"""Jobs that add row features, fitted encodings and account profiles to the transfer tables.

Each job takes a session and the folder holding the tables and returns a
DataFrame.  SQL constants beside a job state the same result in portable SQL
over views named like the tables; the tests run them on DuckDB.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletguard.functions import ledger as L
from walletguard.operators import encoders as E
from walletguard.operators import profiles as P
from walletguard.operators.cleaning import stage_clean_transfers as stage_clean, union_splits
from walletguard.operators.splits import stratified_folds
from walletguard.operators.splits import temporal_split
from walletguard.plans import matrices as M
from walletguard.plans.common import keyed, train_test
from walletguard.session import scratch_path
from walletguard.sources import schema as S
from walletguard.sources import tables
from walletguard.sources.sinks import write_stage


def _row_job(spark: SparkSession, folder: str, features: dict) -> DataFrame:
    return keyed(tables.read_train(spark, folder), features)


# ------------------------------------------------------------- row features

def operation_amount_features(spark: SparkSession, folder: str) -> DataFrame:
    """Operation flag, log / root amount and fraud-range flags of every labelled transfer."""
    return _row_job(spark, folder, L.operation_amount_features())


OPERATION_AMOUNT_FEATURES_SQL = """
SELECT id,
  CAST(COALESCE(operation = 'op_03', false) AS INT) AS is_op03,
  CASE WHEN amount > -1 THEN ln(1 + amount) END AS amount_log,
  sqrt(CASE WHEN amount < 0 THEN 0 ELSE amount END) AS amount_sqrt,
  ln(1 + CASE WHEN amount < 0 THEN 0 ELSE amount END) AS amount_log1p,
  CAST(COALESCE(amount BETWEEN 19000 AND 600000, false) AS INT) AS in_fraud_range,
  CAST(COALESCE(operation = 'op_03' AND amount BETWEEN 19000 AND 600000, false) AS INT) AS op03_in_range
FROM train_transfers
"""


def balance_change_features(spark: SparkSession, folder: str) -> DataFrame:
    """Balance changes, amount and change ratios, balance state flags and period parts."""
    return _row_job(spark, folder, L.balance_change_features())


BALANCE_CHANGE_FEATURES_SQL = """
SELECT id,
  origin_balance_after - origin_balance_before AS orig_chg,
  destination_balance_after - destination_balance_before AS dest_chg,
  amount / (abs(origin_balance_before) + 1e-6) AS amt_to_orig,
  amount / (abs(destination_balance_before) + 1e-6) AS amt_to_dest,
  (origin_balance_after - origin_balance_before) / NULLIF(amount + 1e-6, 0) AS orig_chg_ratio,
  (destination_balance_after - destination_balance_before) / NULLIF(amount + 1e-6, 0) AS dest_chg_ratio,
  CAST(COALESCE(origin_balance_before < 0, false) AS INT) AS orig_bal_neg,
  CAST(COALESCE(abs(origin_balance_before) < 1, false) AS INT) AS orig_bal_zero,
  CAST(((period % 10) + 10) % 10 AS INT) AS period_mod10,
  CAST(floor(period / 10) AS INT) AS period_div10
FROM train_transfers
"""


def no_move_flags_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Sender / receiver balance unchanged within 0.01 although a positive amount was sent."""
    return _row_job(spark, folder, L.no_move_flags_strict())


NO_MOVE_FLAGS_STRICT_SQL = """
SELECT id,
  CAST(COALESCE(abs(origin_balance_after - origin_balance_before) < 0.01 AND amount > 0, false) AS INT) AS orig_no_move,
  CAST(COALESCE(abs(destination_balance_after - destination_balance_before) < 0.01 AND amount > 0, false) AS INT)
    AS dest_no_move
FROM train_transfers
"""


def no_move_flags_loose(spark: SparkSession, folder: str) -> DataFrame:
    """Sender / receiver balance moved by less than one unit, whatever the amount."""
    return _row_job(spark, folder, L.no_move_flags_loose())


NO_MOVE_FLAGS_LOOSE_SQL = """
SELECT id,
  CAST(COALESCE(abs(origin_balance_after - origin_balance_before) < 1.0, false) AS INT) AS orig_no_move,
  CAST(COALESCE(abs(destination_balance_after - destination_balance_before) < 1.0, false) AS INT) AS dest_no_move
FROM train_transfers
"""


def ledger_mismatch_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Balance changes that disagree with the amount by more than half a unit."""
    return _row_job(spark, folder, L.ledger_mismatch_flags())


LEDGER_MISMATCH_FLAGS_SQL = """
SELECT id,
  CAST(COALESCE(abs((origin_balance_after - origin_balance_before) + amount) > 0.5, false) AS INT) AS weird_orig,
  CAST(COALESCE(abs((destination_balance_after - destination_balance_before) - amount) > 0.5, false) AS INT)
    AS weird_dest,
  CAST(COALESCE(abs((origin_balance_after - origin_balance_before) + amount) > 0.5
                AND abs((destination_balance_after - destination_balance_before) - amount) > 0.5, false) AS INT)
    AS both_weird
FROM train_transfers
"""


def ledger_error_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Relative ledger error of each side, flagged above one percent of the amount."""
    return _row_job(spark, folder, L.ledger_error_ratios())


LEDGER_ERROR_RATIOS_SQL = """
SELECT id, o AS orig_error_ratio, d AS dest_error_ratio,
  CAST(COALESCE(o > 0.01, false) AS INT) AS has_orig_error,
  CAST(COALESCE(d > 0.01, false) AS INT) AS has_dest_error
FROM (SELECT id,
        abs((origin_balance_after - origin_balance_before) + amount) / NULLIF(amount + 1e-6, 0) AS o,
        abs((destination_balance_after - destination_balance_before) - amount) / NULLIF(amount + 1e-6, 0) AS d
      FROM train_transfers) t
"""


def drain_and_empty_signals(spark: SparkSession, folder: str) -> DataFrame:
    """Drained sender, empty receiver and full-balance-sent signals."""
    return _row_job(spark, folder, L.drain_and_empty_signals())


DRAIN_AND_EMPTY_SIGNALS_SQL = """
SELECT id,
  CAST(COALESCE(origin_balance_after < 1, false) AS INT) AS orig_fully_drained,
  CAST(COALESCE(origin_balance_before > 1000 AND origin_balance_after < 1, false) AS INT) AS orig_drained_from_nonzero,
  CAST(COALESCE(destination_balance_before < 1, false) AS INT) AS dest_was_empty,
  CAST(COALESCE(destination_balance_before < 1 AND operation = 'op_03', false) AS INT) AS dest_empty_op03,
  amount / NULLIF(origin_balance_before + 1e-6, 0) AS orig_pct_sent,
  CAST(COALESCE(amount / NULLIF(origin_balance_before + 1e-6, 0) > 0.99, false) AS INT) AS full_balance_sent
FROM train_transfers
"""

_CLEANED_VIEW = """
WITH c AS (
  SELECT id, amount,
    CASE WHEN origin_balance_before < 0 THEN 0 ELSE origin_balance_before END AS ob,
    CASE WHEN origin_balance_after < 0 THEN 0 ELSE origin_balance_after END AS oa,
    CASE WHEN destination_balance_before < 0 THEN 0 ELSE destination_balance_before END AS db,
    CASE WHEN destination_balance_after < 0 THEN 0 ELSE destination_balance_after END AS da
  FROM train_transfers)
"""


def flow_coherence_features(spark: SparkSession, folder: str) -> DataFrame:
    """Money flows on cleaned balances and their departure from the amount."""
    return _row_job(spark, folder, L.flow_coherence_features())


FLOW_COHERENCE_FEATURES_SQL = _CLEANED_VIEW + """
SELECT id, ob - oa AS delta_origin, da - db AS delta_dest,
  abs(ob - oa - amount) AS coherence_origin, abs(da - db - amount) AS coherence_dest,
  CAST(COALESCE(abs(ob - oa - amount) > 1, false) AS INT) AS incoherence_forte_origin,
  CAST(COALESCE(abs(da - db - amount) > 1, false) AS INT) AS incoherence_forte_dest
FROM c
"""


def shifted_ratios(spark: SparkSession, folder: str) -> DataFrame:
    """Amount-to-balance and remaining-balance ratios on cleaned balances, shifted by one."""
    return _row_job(spark, folder, L.shifted_ratios())


SHIFTED_RATIOS_SQL = _CLEANED_VIEW + """
SELECT id, amount / NULLIF(ob + 1, 0) AS ratio_ponction, amount / NULLIF(db + 1, 0) AS amount_vs_dest,
  amount / NULLIF(da + 1, 0) AS amount_vs_dest_after, oa / NULLIF(ob + 1, 0) AS origin_remaining_ratio
FROM c
"""


def mule_pattern_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Empty, emptied and pass-through accounts on cleaned balances, with the money-mule pattern."""
    return _row_job(spark, folder, L.mule_pattern_flags())


MULE_PATTERN_FLAGS_SQL = _CLEANED_VIEW + """
SELECT id,
  CAST(COALESCE(db = 0, false) AS INT) AS dest_was_empty,
  CAST(COALESCE(da = 0 AND amount > 0, false) AS INT) AS dest_emptied,
  CAST(COALESCE(db = 0 AND da = 0 AND amount > 0, false) AS INT) AS money_mule_pattern,
  CAST(COALESCE(ob = 0, false) AS INT) AS origin_empty,
  CAST(COALESCE(oa = 0, false) AS INT) AS origin_emptied,
  CAST(COALESCE(ob = 0 AND amount > 0, false) AS INT) AS origin_empty_but_sends,
  CAST(COALESCE(amount > 0 AND abs(da - db) < 1, false) AS INT) AS dest_transit
FROM c
"""


def clipped_log_features(spark: SparkSession, folder: str) -> DataFrame:
    """Clipped logarithms of amount, cleaned balances, flows and coherences."""
    return _row_job(spark, folder, L.clipped_log_features())


CLIPPED_LOG_FEATURES_SQL = _CLEANED_VIEW + """
, f AS (SELECT id, amount, ob, oa, db, da, ob - oa AS dor, da - db AS dde,
          abs(ob - oa - amount) AS cor, abs(da - db - amount) AS cde FROM c)
SELECT id,
  ln(1 + CASE WHEN amount < 0 THEN 0 ELSE amount END) AS log_amount,
  ln(1 + CASE WHEN ob < 0 THEN 0 ELSE ob END) AS log_origin_balance_before,
  ln(1 + CASE WHEN oa < 0 THEN 0 ELSE oa END) AS log_origin_balance_after,
  ln(1 + CASE WHEN db < 0 THEN 0 ELSE db END) AS log_destination_balance_before,
  ln(1 + CASE WHEN da < 0 THEN 0 ELSE da END) AS log_destination_balance_after,
  ln(1 + CASE WHEN dor < 0 THEN 0 ELSE dor END) AS log_delta_origin,
  ln(1 + CASE WHEN dde < 0 THEN 0 ELSE dde END) AS log_delta_dest,
  ln(1 + CASE WHEN cor < 0 THEN 0 ELSE cor END) AS log_coherence_origin,
  ln(1 + CASE WHEN cde < 0 THEN 0 ELSE cde END) AS log_coherence_dest
FROM f
"""


# ---------------------------------------------------------------- encoders

def frequency_encode_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Each test transfer's sender and receiver share of the labelled rows (0 when unseen)."""
    train, test = train_test(spark, folder)
    out = E.frequency_encode(test, train, S.ACCOUNTS)
    return out.select(S.ID, "origin_account_freq", "destination_account_freq")


FREQUENCY_ENCODE_ACCOUNTS_SQL = """
WITH o AS (SELECT origin_account AS k, COUNT(*) * 1.0 / (SELECT COUNT(origin_account) FROM train_transfers) AS f
           FROM train_transfers WHERE origin_account IS NOT NULL GROUP BY origin_account),
     d AS (SELECT destination_account AS k,
                  COUNT(*) * 1.0 / (SELECT COUNT(destination_account) FROM train_transfers) AS f
           FROM train_transfers WHERE destination_account IS NOT NULL GROUP BY destination_account)
SELECT t.id, COALESCE(o.f, 0.0) AS origin_account_freq, COALESCE(d.f, 0.0) AS destination_account_freq
FROM test_transfers t LEFT JOIN o ON t.origin_account = o.k LEFT JOIN d ON t.destination_account = d.k
"""


def smoothed_target_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Test transfers encoded by the smoothed (k = 100) fraud rate of sender, receiver and operation."""
    train, test = train_test(spark, folder)
    out = E.smoothed_target_encode(test, train, (S.ORIGIN, S.DESTINATION, S.OPERATION), 100.0)
    return out.select(S.ID, "origin_account_te", "destination_account_te", "operation_te")


def _te_sql(k: str) -> str:
    return f"""
WITH g AS (SELECT AVG(fraud_flag * 1.0) AS g FROM train_transfers),
     o AS (SELECT origin_account AS key, (SUM(fraud_flag) + {k} * (SELECT g FROM g)) / (COUNT(*) + {k}) AS te
           FROM train_transfers WHERE origin_account IS NOT NULL GROUP BY origin_account),
     d AS (SELECT destination_account AS key, (SUM(fraud_flag) + {k} * (SELECT g FROM g)) / (COUNT(*) + {k}) AS te
           FROM train_transfers WHERE destination_account IS NOT NULL GROUP BY destination_account),
     p AS (SELECT operation AS key, (SUM(fraud_flag) + {k} * (SELECT g FROM g)) / (COUNT(*) + {k}) AS te
           FROM train_transfers WHERE operation IS NOT NULL GROUP BY operation)
SELECT t.id, COALESCE(o.te, (SELECT g FROM g)) AS origin_account_te,
  COALESCE(d.te, (SELECT g FROM g)) AS destination_account_te, COALESCE(p.te, (SELECT g FROM g)) AS operation_te
FROM test_transfers t LEFT JOIN o ON t.origin_account = o.key LEFT JOIN d ON t.destination_account = d.key
  LEFT JOIN p ON t.operation = p.key
"""


SMOOTHED_TARGET_ENCODE_SQL = _te_sql("100")


def mean_target_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Test transfers encoded by the plain fraud rate of sender, receiver and operation."""
    train, test = train_test(spark, folder)
    out = E.mean_target_encode(test, train)
    return out.select(S.ID, "origin_account_te", "destination_account_te", "operation_te")


MEAN_TARGET_ENCODE_SQL = _te_sql("0")


def one_hot_operation(spark: SparkSession, folder: str) -> DataFrame:
    """One-hot operation of test transfers over the operation codes present in the labelled rows."""
    train, test = train_test(spark, folder)
    out = E.one_hot_encode(test, train, S.OPERATION, S.OPERATION_LEVELS)
    return out.select(S.ID, *[f"operation_{l}" for l in S.OPERATION_LEVELS])


ONE_HOT_OPERATION_SQL = "SELECT t.id, " + ", ".join(
    f"CAST(COALESCE(t.operation = '{l}' AND EXISTS (SELECT 1 FROM train_transfers WHERE operation = '{l}'), false)"
    f" AS INT) AS operation_{l}" for l in S.OPERATION_LEVELS) + " FROM test_transfers t"


def median_impute(spark: SparkSession, folder: str) -> DataFrame:
    """Missing amounts and balances of test transfers filled with the labelled rows' medians."""
    train, test = train_test(spark, folder)
    out = E.median_impute(test, train, S.NUMERIC_INPUTS)
    return out.select(S.ID, *S.NUMERIC_INPUTS)


MEDIAN_IMPUTE_SQL = "SELECT t.id, " + ", ".join(
    f"COALESCE(t.{c}, (SELECT quantile_cont({c}, 0.5) FROM train_transfers)) AS {c}" for c in S.NUMERIC_INPUTS
) + " FROM test_transfers t"


def big_amount_flag(spark: SparkSession, folder: str) -> DataFrame:
    """Train and test transfers flagged when the amount exceeds the train 95th percentile."""
    train, test = train_test(spark, folder)
    stacked = union_splits(train, test)
    return E.quantile_flag(stacked, train, S.AMOUNT, 0.95).select("split", S.ID, "is_big_amount")


BIG_AMOUNT_FLAG_SQL = """
WITH q AS (SELECT quantile_cont(amount, 0.95) AS q FROM train_transfers)
SELECT 'train' AS split, id, CAST(COALESCE(amount > (SELECT q FROM q), false) AS INT) AS is_big_amount
FROM train_transfers
UNION ALL
SELECT 'test' AS split, id, CAST(COALESCE(amount > (SELECT q FROM q), false) AS INT) AS is_big_amount
FROM test_transfers
"""


def oof_target_encode(spark: SparkSession, folder: str, seed: int = 42, k: int = 5) -> DataFrame:
    """Class-stratified folds and out-of-fold fraud-rate encodings of sender, receiver and operation."""
    train = tables.read_train(spark, folder)
    folded = stratified_folds(train, k, seed)
    out = E.oof_target_encode(folded, (S.ORIGIN, S.DESTINATION, S.OPERATION), "fold")
    return out.select(S.ID, "fold", "origin_account_te", "destination_account_te", "operation_te")


# ---------------------------------------------------------------- profiles

def origin_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each sender's labelled history: activity, counterparties and amount statistics."""
    return P.origin_profile(tables.read_train(spark, folder)).select(
        S.ORIGIN, "orig_n_tx", "orig_n_periods", "orig_n_dest", "orig_amount_mean", "orig_amount_std",
        "orig_amount_max")


ORIGIN_PROFILE_SQL = """
SELECT origin_account, COUNT(*) AS orig_n_tx, COUNT(DISTINCT period) AS orig_n_periods,
  COUNT(DISTINCT destination_account) AS orig_n_dest, COALESCE(AVG(amount), 0) AS orig_amount_mean,
  COALESCE(stddev_samp(amount), 0) AS orig_amount_std, COALESCE(MAX(amount), 0) AS orig_amount_max
FROM train_transfers WHERE origin_account IS NOT NULL GROUP BY origin_account
"""


def destination_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Each receiver's labelled history: activity, distinct senders and amount statistics."""
    return P.destination_profile(tables.read_train(spark, folder)).select(
        S.DESTINATION, "dest_n_tx", "dest_n_orig", "dest_amount_mean", "dest_amount_std")


DESTINATION_PROFILE_SQL = """
SELECT destination_account, COUNT(*) AS dest_n_tx, COUNT(DISTINCT origin_account) AS dest_n_orig,
  COALESCE(AVG(amount), 0) AS dest_amount_mean, COALESCE(stddev_samp(amount), 0) AS dest_amount_std
FROM train_transfers WHERE destination_account IS NOT NULL GROUP BY destination_account
"""

_STACKED_CLEAN = """
WITH s AS (
  SELECT period, origin_account, destination_account, amount,
    CASE WHEN origin_balance_before < 0 THEN 0 ELSE origin_balance_before END AS ob,
    CASE WHEN origin_balance_after < 0 THEN 0 ELSE origin_balance_after END AS oa,
    CASE WHEN destination_balance_before < 0 THEN 0 ELSE destination_balance_before END AS db,
    CASE WHEN destination_balance_after < 0 THEN 0 ELSE destination_balance_after END AS da
  FROM (SELECT period, origin_account, destination_account, amount, origin_balance_before, origin_balance_after,
               destination_balance_before, destination_balance_after FROM train_transfers
        UNION ALL
        SELECT period, origin_account, destination_account, amount, origin_balance_before, origin_balance_after,
               destination_balance_before, destination_balance_after FROM test_transfers) u)
"""


def period_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per period over train and test: volume, amounts, empty-receiver rate and mule rate."""
    train, test = train_test(spark, folder)
    return P.period_profile(union_splits(train, test))


PERIOD_PROFILE_SQL = _STACKED_CLEAN + """
SELECT period, COUNT(amount) AS period_nb_transactions, COALESCE(AVG(amount), 0) AS period_amount_mean,
  COALESCE(SUM(amount), 0) AS period_amount_sum, COALESCE(stddev_samp(amount), 0) AS period_amount_std,
  COALESCE(MAX(amount), 0) AS period_amount_max,
  AVG(CASE WHEN db = 0 THEN 1.0 ELSE 0.0 END) AS period_dest_empty_rate,
  AVG(CASE WHEN db = 0 AND da = 0 AND amount > 0 THEN 1.0 ELSE 0.0 END) AS period_mule_rate
FROM s GROUP BY period
"""


def origin_behaviour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per sender over train and test: amounts, counterparties, balances and suspicious-pattern rates."""
    train, test = train_test(spark, folder)
    q = E.quantile_threshold(train, S.AMOUNT, 0.95, "_q95")
    stacked = union_splits(train, test).crossJoin(F.broadcast(q))
    return P.origin_behaviour_profile(stacked, F.col(S.AMOUNT) > F.col("_q95"))


ORIGIN_BEHAVIOUR_PROFILE_SQL = _STACKED_CLEAN + """
, q AS (SELECT quantile_cont(amount, 0.95) AS q FROM train_transfers)
SELECT origin_account, COUNT(amount) AS origin_nb_transactions, COALESCE(AVG(amount), 0) AS origin_amount_mean,
  COALESCE(MAX(amount), 0) AS origin_amount_max, COALESCE(stddev_samp(amount), 0) AS origin_amount_std,
  COALESCE(SUM(amount), 0) AS origin_amount_sum, COUNT(DISTINCT destination_account) AS origin_nb_dest_uniques,
  COALESCE(AVG(ob), 0) AS origin_balance_mean, COALESCE(stddev_samp(ob), 0) AS origin_balance_std,
  AVG(CASE WHEN ob = 0 THEN 1.0 ELSE 0.0 END) AS origin_empty_rate,
  AVG(CASE WHEN ob = 0 AND amount > 0 THEN 1.0 ELSE 0.0 END) AS origin_mule_sent_rate,
  AVG(CASE WHEN amount > (SELECT q FROM q) THEN 1.0 ELSE 0.0 END) AS origin_big_tx_rate,
  AVG(CASE WHEN abs(ob - oa - amount) > 1 THEN 1.0 ELSE 0.0 END) AS origin_incoherence_rate,
  COALESCE(AVG(amount / NULLIF(ob + 1, 0)), 0) AS origin_ratio_ponction_mean
FROM s WHERE origin_account IS NOT NULL GROUP BY origin_account
"""


def destination_behaviour_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Per receiver over train and test: amounts, senders, balances and mule-pattern rates."""
    train, test = train_test(spark, folder)
    return P.destination_behaviour_profile(union_splits(train, test))


DESTINATION_BEHAVIOUR_PROFILE_SQL = _STACKED_CLEAN + """
SELECT destination_account, COUNT(amount) AS dest_nb_transactions, COALESCE(AVG(amount), 0) AS dest_amount_mean,
  COALESCE(MAX(amount), 0) AS dest_amount_max, COALESCE(stddev_samp(amount), 0) AS dest_amount_std,
  COALESCE(SUM(amount), 0) AS dest_amount_sum, COUNT(DISTINCT origin_account) AS dest_nb_origin_uniques,
  COALESCE(AVG(db), 0) AS dest_balance_before_mean, COALESCE(AVG(da), 0) AS dest_balance_after_mean,
  AVG(CASE WHEN db = 0 THEN 1.0 ELSE 0.0 END) AS dest_empty_rate,
  AVG(CASE WHEN da = 0 AND amount > 0 THEN 1.0 ELSE 0.0 END) AS dest_emptied_rate,
  AVG(CASE WHEN db = 0 AND da = 0 AND amount > 0 THEN 1.0 ELSE 0.0 END) AS dest_mule_rate,
  AVG(CASE WHEN amount > 0 AND abs(da - db) < 1 THEN 1.0 ELSE 0.0 END) AS dest_transit_rate,
  AVG(CASE WHEN abs(da - db - amount) > 1 THEN 1.0 ELSE 0.0 END) AS dest_incoherence_rate
FROM s WHERE destination_account IS NOT NULL GROUP BY destination_account
"""


def class_weight(spark: SparkSession, folder: str) -> DataFrame:
    """Positive-class weight of the boosted models: negatives over positives in periods 0-89."""
    fit, _ = temporal_split(tables.read_train(spark, folder))
    return P.class_weight(fit)


CLASS_WEIGHT_SQL = """
SELECT COUNT(*) FILTER (WHERE fraud_flag = 0) AS n_negative, COUNT(*) FILTER (WHERE fraud_flag = 1) AS n_positive,
  (COUNT(*) FILTER (WHERE fraud_flag = 0)) * 1.0 / NULLIF(COUNT(*) FILTER (WHERE fraud_flag = 1), 0)
    AS scale_pos_weight
FROM train_transfers WHERE period < 90
"""


def amount_vs_sender_max(spark: SparkSession, folder: str) -> DataFrame:
    """Each validation transfer's amount against its sender's largest amount in periods 0-89."""
    train = tables.read_train(spark, folder)
    fit, valid = temporal_split(train)
    prof = fit.where(F.col(S.ORIGIN).isNotNull()).groupBy(S.ORIGIN).agg(F.max(S.AMOUNT).alias("orig_amount_max"))
    out = valid.join(prof, S.ORIGIN, "left").withColumn(
        "orig_amount_max", F.coalesce(F.col("orig_amount_max"), F.lit(0.0)))
    return out.select(S.ID, "orig_amount_max", L.amount_vs_max().alias("amt_vs_max"))


AMOUNT_VS_SENDER_MAX_SQL = """
WITH m AS (SELECT origin_account, MAX(amount) AS mx FROM train_transfers
           WHERE period < 90 AND origin_account IS NOT NULL GROUP BY origin_account)
SELECT t.id, COALESCE(m.mx, 0.0) AS orig_amount_max, t.amount / (COALESCE(m.mx, 0.0) + 1e-6) AS amt_vs_max
FROM train_transfers t LEFT JOIN m ON t.origin_account = m.origin_account
WHERE t.period >= 90
"""


def profile_interactions(spark: SparkSession, folder: str) -> DataFrame:
    """Each train or test transfer against the average behaviour of its sender and receiver."""
    train, test = train_test(spark, folder)
    stacked = union_splits(train, test)
    o = stacked.where(F.col(S.ORIGIN).isNotNull()).groupBy(S.ORIGIN).agg(
        F.avg(S.AMOUNT).alias("origin_amount_mean"), F.count(S.AMOUNT).alias("origin_nb_transactions"),
        F.count_distinct(S.DESTINATION).alias("origin_nb_dest_uniques"))
    d = stacked.where(F.col(S.DESTINATION).isNotNull()).groupBy(S.DESTINATION).agg(
        F.avg(S.AMOUNT).alias("dest_amount_mean"), F.count(S.AMOUNT).alias("dest_nb_transactions"),
        F.count_distinct(S.ORIGIN).alias("dest_nb_origin_uniques"))
    joined = stacked.join(o, S.ORIGIN, "left").join(d, S.DESTINATION, "left")
    feats = M.profile_interactions(joined)
    return joined.select(S.ID, "split", *[F.coalesce(v, F.lit(0.0)).alias(k) for k, v in feats.items()])


PROFILE_INTERACTIONS_SQL = """
WITH s AS (SELECT 'train' AS split, id, origin_account, destination_account, amount FROM train_transfers
           UNION ALL SELECT 'test', id, origin_account, destination_account, amount FROM test_transfers),
     o AS (SELECT origin_account, AVG(amount) AS m, COUNT(amount) AS n, COUNT(DISTINCT destination_account) AS u
           FROM s WHERE origin_account IS NOT NULL GROUP BY origin_account),
     d AS (SELECT destination_account, AVG(amount) AS m, COUNT(amount) AS n, COUNT(DISTINCT origin_account) AS u
           FROM s WHERE destination_account IS NOT NULL GROUP BY destination_account)
SELECT s.id, s.split, COALESCE(s.amount / NULLIF(o.m + 1, 0), 0) AS amount_vs_origin_mean,
  COALESCE(s.amount / NULLIF(d.m + 1, 0), 0) AS amount_vs_dest_mean,
  COALESCE(o.u * 1.0 / NULLIF(o.n + 1, 0), 0) AS origin_dest_diversity,
  COALESCE(d.u * 1.0 / NULLIF(d.n + 1, 0), 0) AS dest_origin_diversity
FROM s LEFT JOIN o ON s.origin_account = o.origin_account LEFT JOIN d ON s.destination_account = d.destination_account
"""


def ledger_feature_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """The 20-feature matrix of the ledger recipes, split fit / valid / refit / test without look-ahead."""
    train, test = train_test(spark, folder)
    return M.ledger_feature_matrix(train, test)


def stage_clean_transfers(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """Cleaned train and test rows: negative balances flagged and clipped, operation coded.

    The cleaned train and test rows are written as two staged tables under
    `out_dir` (by default a fresh folder below the checkpoint folder), and
    the returned table reads them back.
    """
    train, test = train_test(spark, folder)
    staged = stage_clean(train, test)
    out_dir = out_dir or scratch_path(spark, "clean-stage")
    for split in ("train", "test"):
        write_stage(staged.where(F.col("split") == split), f"{out_dir}/{split}_clean")
    return spark.read.parquet(f"{out_dir}/train_clean", f"{out_dir}/test_clean").select(*staged.columns)


def wide_feature_tables(spark: SparkSession, folder: str, out_dir: str | None = None) -> DataFrame:
    """The 75 label-free features of the wide recipe over stacked train and test rows, saved with the labels.

    Written partitioned by split under `out_dir` (default: a fresh folder
    below the checkpoint folder); the returned table reads the saved rows.
    """
    train, test = train_test(spark, folder)
    table = M.wide_feature_tables(train, test)
    out_dir = out_dir or scratch_path(spark, "wide-features")
    write_stage(table, out_dir, partition_by="split")
    return spark.read.parquet(out_dir).select(*table.columns)


_LEDGER_ROW_COLUMNS = ("id, fraud_flag, period, operation, amount, origin_account, destination_account, "
                       "origin_balance_before AS ob, origin_balance_after AS oa, destination_balance_before AS db")
LEDGER_FEATURE_MATRIX_SQL = f"""
WITH src AS (SELECT 'early' AS v, * FROM train_transfers WHERE period < 90
             UNION ALL SELECT 'all' AS v, * FROM train_transfers),
g AS (SELECT v, AVG(fraud_flag * 1.0) AS g, COUNT(origin_account) AS n_o FROM src GROUP BY v),
o AS (SELECT v, origin_account, COUNT(*) AS n, SUM(fraud_flag) AS s, COUNT(DISTINCT destination_account) AS nd,
        MAX(amount) AS mx FROM src WHERE origin_account IS NOT NULL GROUP BY v, origin_account),
d AS (SELECT v, destination_account, AVG(amount) AS m, stddev_samp(amount) AS sd FROM src
      WHERE destination_account IS NOT NULL GROUP BY v, destination_account),
p AS (SELECT v, operation, COUNT(*) AS n, SUM(fraud_flag) AS s FROM src WHERE operation IS NOT NULL
      GROUP BY v, operation),
r AS (SELECT CASE WHEN period < 90 THEN 'fit' ELSE 'valid' END AS split, 'early' AS v, {_LEDGER_ROW_COLUMNS}
      FROM train_transfers WHERE period IS NOT NULL
      UNION ALL SELECT 'refit', 'all', {_LEDGER_ROW_COLUMNS} FROM train_transfers
      UNION ALL SELECT 'test', 'all', id, CAST(NULL AS INT), period, operation, amount, origin_account,
        destination_account, origin_balance_before, origin_balance_after, destination_balance_before
      FROM test_transfers),
f AS (SELECT r.*, COALESCE((o.s + 100 * g.g) / (o.n + 100), g.g) AS origin_account_te,
        COALESCE((p.s + 100 * g.g) / (p.n + 100), g.g) AS operation_te, COALESCE(o.mx, 0) AS orig_amount_max,
        COALESCE(o.nd, 0) AS orig_n_dest, COALESCE(o.n * 1.0 / g.n_o, 0) AS origin_account_freq,
        COALESCE(o.n, 0) AS orig_n_tx, COALESCE(d.m, 0) AS dest_amount_mean, COALESCE(d.sd, 0) AS dest_amount_std
      FROM r JOIN g ON r.v = g.v
      LEFT JOIN o ON r.v = o.v AND r.origin_account = o.origin_account
      LEFT JOIN d ON r.v = d.v AND r.destination_account = d.destination_account
      LEFT JOIN p ON r.v = p.v AND r.operation = p.operation)
SELECT id, split, fraud_flag,
  CAST(COALESCE(operation = 'op_03' AND amount BETWEEN 19000 AND 600000, false) AS INT) AS op03_in_range,
  origin_account_te, operation_te, orig_amount_max, CAST(COALESCE(operation = 'op_03', false) AS INT) AS is_op03,
  COALESCE(CASE WHEN amount > -1 THEN ln(1 + amount) END, 0) AS amount_log, COALESCE(amount, 0) AS amount,
  COALESCE(sqrt(CASE WHEN amount < 0 THEN 0 ELSE amount END), 0) AS amount_sqrt, dest_amount_mean, orig_n_dest,
  COALESCE(amount / (abs(ob) + 1e-6), 0) AS amt_to_orig, COALESCE(amount / (abs(db) + 1e-6), 0) AS amt_to_dest,
  origin_account_freq, orig_n_tx, dest_amount_std, COALESCE(oa - ob, 0) AS orig_chg,
  COALESCE(abs((oa - ob) + amount) / NULLIF(amount + 1e-6, 0), 0) AS orig_error_ratio,
  CAST(COALESCE(abs((oa - ob) + amount) / NULLIF(amount + 1e-6, 0) > 0.01, false) AS INT) AS has_orig_error,
  CAST(COALESCE(abs(oa - ob) < 1, false) AS INT) AS orig_no_move,
  COALESCE(amount / (orig_amount_max + 1e-6), 0) AS amt_vs_max
FROM f
"""


STAGE_CLEAN_TRANSFERS_SQL = """
WITH u AS (SELECT id, 'train' AS split, period, operation, amount, origin_account, origin_balance_before,
             origin_balance_after, destination_account, destination_balance_before, destination_balance_after,
             fraud_flag FROM train_transfers
           UNION ALL
           SELECT id, 'test', period, operation, amount, origin_account, origin_balance_before, origin_balance_after,
             destination_account, destination_balance_before, destination_balance_after, CAST(NULL AS INT)
           FROM test_transfers),
lv AS (SELECT lvl, CAST(row_number() OVER (ORDER BY lvl) - 1 AS INT) AS code
       FROM (SELECT DISTINCT COALESCE(operation, 'nan') AS lvl FROM u) d)
SELECT id, split, period, lv.code AS operation_code, amount, origin_account,
  CASE WHEN origin_balance_before < 0 THEN 0 ELSE origin_balance_before END AS origin_balance_before,
  CASE WHEN origin_balance_after < 0 THEN 0 ELSE origin_balance_after END AS origin_balance_after,
  destination_account,
  CASE WHEN destination_balance_before < 0 THEN 0 ELSE destination_balance_before END AS destination_balance_before,
  CASE WHEN destination_balance_after < 0 THEN 0 ELSE destination_balance_after END AS destination_balance_after,
  CAST(COALESCE(origin_balance_before < 0, false) AS INT) AS origin_balance_before_is_negative,
  CAST(COALESCE(origin_balance_after < 0, false) AS INT) AS origin_balance_after_is_negative,
  CAST(COALESCE(destination_balance_before < 0, false) AS INT) AS destination_balance_before_is_negative,
  CAST(COALESCE(destination_balance_after < 0, false) AS INT) AS destination_balance_after_is_negative,
  fraud_flag
FROM u JOIN lv ON COALESCE(u.operation, 'nan') = lv.lvl
"""
