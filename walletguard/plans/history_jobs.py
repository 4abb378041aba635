"""Jobs that follow accounts and transfers over time: past behaviour, onward money, versions, case lists.

Accounts are reduced to one row per (account, period) before anything is
ordered.  A window over an account therefore sorts at most one row per period,
however many transfers a busy merchant has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from walletguard.functions import ledger as L
from walletguard.operators import scores as SC
from walletguard.operators.cleaning import union_splits
from walletguard.operators.ordering import global_positions
from walletguard.plans.common import train_test
from walletguard.plans.matrices import SMOOTHING
from walletguard.plans.stream_jobs import PARSED_CTE, parse_transfer_feed
from walletguard.sources import schema as S
from walletguard.sources import tables
from walletguard.sources.feed import PARSED_COLUMNS


def _earlier(*keys: str) -> Window:
    return Window.partitionBy(*keys).orderBy(S.PERIOD).rowsBetween(Window.unboundedPreceding, -1)


def _account_history(history: DataFrame, rows: DataFrame, account: str, partner: str) -> DataFrame:
    """Per (account, period) that occurs in `rows`: totals of the account's transfers in earlier periods."""
    fraud = (F.col(S.LABEL) == 1).cast("long")
    known = history.where(F.col(account).isNotNull() & F.col(S.PERIOD).isNotNull())
    per_period = known.groupBy(account, S.PERIOD).agg(
        F.count(F.lit(1)).alias("n"), F.sum(fraud).alias("frauds"), F.sum(S.AMOUNT).alias("total"),
        F.count(S.AMOUNT).alias("amounts"), F.max(S.AMOUNT).alias("largest"))
    # A partner counts from the first period in which the two accounts meet.
    partners = (known.where(F.col(partner).isNotNull()).groupBy(account, partner).agg(F.min(S.PERIOD).alias(S.PERIOD))
                .groupBy(account, S.PERIOD).agg(F.count(F.lit(1)).alias("new_partners")))
    asked = rows.where(F.col(account).isNotNull()).select(account, S.PERIOD).distinct()
    steps = asked.join(per_period, [account, S.PERIOD], "left").join(partners, [account, S.PERIOD], "left")
    before = _earlier(account)

    def so_far(c: str) -> Column:
        return F.coalesce(F.sum(c).over(before), F.lit(0))

    return steps.select(
        account, S.PERIOD, so_far("n").alias("n"), so_far("frauds").alias("frauds"),
        so_far("new_partners").alias("partners"),
        F.coalesce(F.try_divide(F.sum("total").over(before), F.sum("amounts").over(before)), F.lit(0.0)).alias("mean"),
        F.coalesce(F.max("largest").over(before), F.lit(0.0)).alias("largest"),
        F.max(F.when(F.col("n") > 0, F.col(S.PERIOD))).over(before).alias("latest"))


def point_in_time_account_history(spark: SparkSession, folder: str, k: float = SMOOTHING) -> DataFrame:
    """Every transfer with its accounts' labelled history of strictly earlier periods.

    Changing rows of a period changes nothing for transfers of that period or
    before, so models can be trained on these columns without look-ahead.
    """
    train, test = train_test(spark, folder)
    rows = union_splits(train, test)
    # One row per period: a few thousand for years of data, so it is safe to broadcast.
    per_period = rows.groupBy(S.PERIOD).agg(
        F.count_if(F.col("split") == "train").alias("_n"),
        F.count_if((F.col("split") == "train") & (F.col(S.LABEL) == 1)).alias("_s"))
    rates = per_period.select(S.PERIOD, F.try_divide(
        F.sum("_s").over(_earlier()).cast("double"), F.sum("_n").over(_earlier())).alias("_g"))
    sent = _account_history(train, rows, S.ORIGIN, S.DESTINATION)
    received = _account_history(train, rows, S.DESTINATION, S.ORIGIN)
    out = (rows.join(F.broadcast(rates), S.PERIOD, "left")
           .join(sent.select(S.ORIGIN, S.PERIOD, F.struct("*").alias("o")), [S.ORIGIN, S.PERIOD], "left")
           .join(received.select(S.DESTINATION, S.PERIOD, F.struct("*").alias("d")), [S.DESTINATION, S.PERIOD], "left"))

    def encoded(side: str) -> Column:
        n, s = (F.coalesce(F.col(f"{side}.{c}"), F.lit(0)) for c in ("n", "frauds"))
        return (s + F.lit(k) * F.col("_g")) / (n + F.lit(k))

    def count(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0)).cast("long")

    def amount(c: str) -> Column:
        return F.coalesce(F.col(c), F.lit(0.0))

    return out.select(
        S.ID, "split", S.PERIOD, count("o.n").alias("orig_n_tx"), count("o.partners").alias("orig_n_dest"),
        amount("o.mean").alias("orig_amount_mean"), amount("o.largest").alias("orig_amount_max"),
        (F.col(S.PERIOD) - F.col("o.latest")).alias("orig_periods_since"), encoded("o").alias("origin_account_te"),
        count("d.n").alias("dest_n_tx"), count("d.partners").alias("dest_n_orig"),
        amount("d.mean").alias("dest_amount_mean"), encoded("d").alias("destination_account_te"))


POINT_IN_TIME_ACCOUNT_HISTORY_SQL = """
WITH r AS (SELECT id, 'train' AS split, period, origin_account, destination_account FROM train_transfers
           UNION ALL SELECT id, 'test', period, origin_account, destination_account FROM test_transfers),
g AS (SELECT p.period, (SELECT AVG(fraud_flag * 1.0) FROM train_transfers t WHERE t.period < p.period) AS g
      FROM (SELECT DISTINCT period FROM r) p),
o AS (SELECT r.split, r.id, COUNT(*) AS n, SUM(fraud_flag) AS s, COUNT(DISTINCT t.destination_account) AS partners,
        AVG(t.amount) AS mean, MAX(t.amount) AS largest, MAX(t.period) AS latest
      FROM r JOIN train_transfers t ON t.origin_account = r.origin_account AND t.period < r.period GROUP BY ALL),
d AS (SELECT r.split, r.id, COUNT(*) AS n, SUM(fraud_flag) AS s, COUNT(DISTINCT t.origin_account) AS partners,
        AVG(t.amount) AS mean
      FROM r JOIN train_transfers t ON t.destination_account = r.destination_account AND t.period < r.period GROUP BY ALL)
SELECT r.id, r.split, r.period, COALESCE(o.n, 0) AS orig_n_tx, COALESCE(o.partners, 0) AS orig_n_dest,
  COALESCE(o.mean, 0) AS orig_amount_mean, COALESCE(o.largest, 0) AS orig_amount_max,
  r.period - o.latest AS orig_periods_since,
  (COALESCE(o.s, 0) + 100 * g) / (COALESCE(o.n, 0) + 100) AS origin_account_te,
  COALESCE(d.n, 0) AS dest_n_tx, COALESCE(d.partners, 0) AS dest_n_orig, COALESCE(d.mean, 0) AS dest_amount_mean,
  (COALESCE(d.s, 0) + 100 * g) / (COALESCE(d.n, 0) + 100) AS destination_account_te
FROM r JOIN g USING (period) LEFT JOIN o ON o.split = r.split AND o.id = r.id LEFT JOIN d ON d.split = r.split AND d.id = r.id
"""


def onward_transfers(spark: SparkSession, folder: str) -> DataFrame:
    """Each received transfer with the money its receiver sends in the next period in which it sends any."""
    rows = union_splits(*train_test(spark, folder))
    received = rows.where(F.col(S.DESTINATION).isNotNull())
    sent = (rows.where(F.col(S.ORIGIN).isNotNull() & F.col(S.PERIOD).isNotNull())
            .groupBy(F.col(S.ORIGIN).alias("account"), S.PERIOD).agg(
                F.count(F.lit(1)).alias("n"), F.count_distinct(S.DESTINATION).alias("receivers"),
                F.sum(S.AMOUNT).alias("total"))
            .select("account", S.PERIOD, F.struct(S.PERIOD, "n", "receivers", "total").alias("sent")))
    asked = received.select(F.col(S.DESTINATION).alias("account"), S.PERIOD).distinct()
    later = Window.partitionBy("account").orderBy(S.PERIOD).rowsBetween(1, Window.unboundedFollowing)
    following = asked.join(sent, ["account", S.PERIOD], "full_outer").select(
        F.col("account").alias(S.DESTINATION), S.PERIOD, F.first("sent", ignorenulls=True).over(later).alias("next"))
    return received.join(following, [S.DESTINATION, S.PERIOD], "left").select(
        S.ID, "split", F.col(S.LABEL).cast("int").alias(S.LABEL),
        (F.col(f"next.{S.PERIOD}") - F.col(S.PERIOD)).alias("periods_held"),
        F.coalesce("next.n", F.lit(0)).cast("long").alias("n_onward"),
        F.coalesce("next.receivers", F.lit(0)).cast("long").alias("n_onward_receivers"),
        F.col("next.total").alias("onward_amount"),
        F.try_divide(F.col("next.total"), F.col(S.AMOUNT)).alias("onward_share"))


ONWARD_TRANSFERS_SQL = """
WITH r AS (SELECT id, 'train' AS split, fraud_flag, period, amount, origin_account, destination_account FROM train_transfers
           UNION ALL SELECT id, 'test', NULL, period, amount, origin_account, destination_account FROM test_transfers),
s AS (SELECT origin_account, period, COUNT(*) AS n, COUNT(DISTINCT destination_account) AS receivers, SUM(amount) AS total
      FROM r WHERE origin_account IS NOT NULL GROUP BY origin_account, period),
k AS (SELECT r.split, r.id, MIN(s.period) AS next FROM r JOIN s ON s.origin_account = r.destination_account
        AND s.period > r.period GROUP BY r.split, r.id)
SELECT r.id, r.split, r.fraud_flag, k.next - r.period AS periods_held, COALESCE(s.n, 0) AS n_onward,
  COALESCE(s.receivers, 0) AS n_onward_receivers, s.total AS onward_amount,
  s.total / NULLIF(r.amount, 0) AS onward_share
FROM r LEFT JOIN k ON k.split = r.split AND k.id = r.id
LEFT JOIN s ON s.origin_account = r.destination_account AND s.period = k.next
WHERE r.destination_account IS NOT NULL
"""


VERSION_VALUES = [c for c in PARSED_COLUMNS if c != S.ID]


def transfer_version_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every delivered version of each feed transfer, when it was valid and which values it changed."""
    lines = parse_transfer_feed(spark, folder).where(F.col("reject_reason").isNull())
    versions = Window.partitionBy(S.ID).orderBy("ingested_at", "source_file", "line_no")
    changes = [F.when((F.col("version") > 1) & ~F.col(c).eqNullSafe(F.col(f"_previous.{c}")), F.lit(c))
               for c in VERSION_VALUES]
    return lines.withColumns({
        "version": F.row_number().over(versions).cast("long"),
        "valid_to": F.lead("ingested_at").over(versions),
        "_previous": F.lag(F.struct(*VERSION_VALUES)).over(versions),
    }).select(S.ID, "version", "source_file", "line_no", F.col("ingested_at").alias("valid_from"), "valid_to",
              F.col("valid_to").isNull().alias("is_current"), *VERSION_VALUES,
              F.array_compact(F.array(*changes)).alias("changed"))


TRANSFER_VERSION_HISTORY_SQL = PARSED_CTE + f"""
, v AS (SELECT *, row_number() OVER w AS version, lead(ingested_at) OVER w AS valid_to,
          {", ".join(f"lag({c}) OVER w AS old_{c}" for c in VERSION_VALUES)}
        FROM p WHERE reject_reason IS NULL WINDOW w AS (PARTITION BY id ORDER BY ingested_at, source_file, line_no))
SELECT id, version, source_file, line_no, ingested_at AS valid_from, valid_to, valid_to IS NULL AS is_current,
  {", ".join(VERSION_VALUES)},
  list_filter([{", ".join(f"CASE WHEN version > 1 AND {c} IS DISTINCT FROM old_{c} THEN '{c}' END" for c in VERSION_VALUES)}],
              lambda x: x IS NOT NULL) AS changed
FROM v
"""

# Warning signs of the case list, in the order in which they are shown.
SIGNS = ["op03_in_range", "orig_drained_from_nonzero", "dest_empty_op03", "has_orig_error", "orig_no_move"]


def investigation_queue(spark: SparkSession, folder: str) -> DataFrame:
    """Unlabelled transfers in the order in which to look at them, with their accounts' record and warning signs.

    Transfers are ordered by blended model rank, unscored ones last.
    """
    train, test = train_test(spark, folder)
    scores = SC.clean_scores(tables.read_model_scores(spark, folder)).where(F.col("split") == "test")
    blended = SC.rank_blend(scores).select(S.ID, S.TARGET)

    def record(account: str, side: str) -> DataFrame:
        return train.where(F.col(account).isNotNull()).groupBy(account).agg(
            F.count(F.lit(1)).alias(f"{side}_transfers"), F.count_if(F.col(S.LABEL) == 1).alias(f"{side}_frauds"))

    conditions = {**L.operation_amount_features(), **L.drain_and_empty_signals(), **L.ledger_error_ratios(),
                  **L.no_move_flags_loose()}
    signs = F.array_compact(F.array(*[F.when(conditions[c] == 1, F.lit(c)) for c in SIGNS]))
    cases = (test.join(blended, S.ID, "left").join(record(S.ORIGIN, "sender"), S.ORIGIN, "left")
             .join(record(S.DESTINATION, "receiver"), S.DESTINATION, "left"))
    counts = ["sender_transfers", "sender_frauds", "receiver_transfers", "receiver_frauds"]
    cases = cases.select(S.ID, S.TARGET, S.PERIOD, S.OPERATION, S.AMOUNT, S.ORIGIN, S.DESTINATION,
                         *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in counts], signs.alias("signs"),
                         F.round(S.TARGET, 9).alias("_rank"))
    placed = global_positions(cases, [F.col("_rank").desc_nulls_last(), F.col(S.ID)], "priority")
    return placed.select(S.ID, "priority", S.TARGET, S.PERIOD, S.OPERATION, S.AMOUNT, S.ORIGIN, S.DESTINATION,
                         *counts, "signs")
