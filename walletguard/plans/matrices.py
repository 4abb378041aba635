"""Feature matrices of the scoring recipes.

Account statistics are learned on a *source* table and attached to a
*target* table.  One grouped aggregate per key computes every statistic of
that key (target encoding, frequency and profile), and one left join per key
attaches them, so a recipe with fifteen account features costs three
aggregates and three joins.  A recipe's rows are labelled by split:
'fit' / 'valid' (statistics from periods before the validation start) and
'refit' / 'test' (statistics from all labelled rows).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from walletguard.functions import ledger as L
from walletguard.operators.cleaning import clean_negative_balances, union_splits
from walletguard.operators.encoders import label_encode, quantile_threshold
from walletguard.operators.profiles import (destination_behaviour_profile, origin_behaviour_profile,
                                            period_profile)
from walletguard.operators.splits import VALIDATION_START
from walletguard.session import file_exists
from walletguard.sources import schema as S
from walletguard.sources.sinks import write_stage

SMOOTHING = 100.0


def _te(k: float) -> F.Column:
    return F.try_divide(F.col("_s") + F.lit(k) * F.col("_g"), F.col("_n") + F.lit(k))


def source_totals(source: DataFrame, label: str = S.LABEL) -> DataFrame:
    """One row per source: fraud rate and non-null sender and receiver counts, in one scan."""
    return source.agg(F.avg(F.col(label).cast("double")).alias("_g"),
                      F.count(F.col(S.ORIGIN)).alias("_total_origin"),
                      F.count(F.col(S.DESTINATION)).alias("_total_destination"))


def origin_statistics(source: DataFrame, k: float = SMOOTHING, label: str = S.LABEL,
                      totals: DataFrame | None = None) -> DataFrame:
    """Per sender in `source`: target encoding, frequency and profile in one aggregate."""
    g = (totals if totals is not None else source_totals(source, label)).select(
        "_g", F.col("_total_origin").alias("_total"))
    agg = source.where(F.col(S.ORIGIN).isNotNull()).groupBy(S.ORIGIN).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("double")).alias("_s"),
        F.count_distinct(S.PERIOD).alias("orig_n_periods"),
        F.count_distinct(S.DESTINATION).alias("orig_n_dest"),
        F.avg(S.AMOUNT).alias("orig_amount_mean"), F.stddev_samp(S.AMOUNT).alias("orig_amount_std"),
        F.max(S.AMOUNT).alias("orig_amount_max"))
    return agg.crossJoin(F.broadcast(g)).select(
        S.ORIGIN, _te(k).alias("origin_account_te"),
        (F.col("_n") / F.col("_total")).alias("origin_account_freq"),
        F.col("_n").alias("orig_n_tx"), "orig_n_periods", "orig_n_dest",
        "orig_amount_mean", "orig_amount_std", "orig_amount_max")


def destination_statistics(source: DataFrame, k: float = SMOOTHING, label: str = S.LABEL,
                           totals: DataFrame | None = None) -> DataFrame:
    """Per receiver in `source`: target encoding, frequency and profile in one aggregate."""
    g = (totals if totals is not None else source_totals(source, label)).select(
        "_g", F.col("_total_destination").alias("_total"))
    agg = source.where(F.col(S.DESTINATION).isNotNull()).groupBy(S.DESTINATION).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("double")).alias("_s"),
        F.count_distinct(S.ORIGIN).alias("dest_n_orig"),
        F.avg(S.AMOUNT).alias("dest_amount_mean"), F.stddev_samp(S.AMOUNT).alias("dest_amount_std"))
    return agg.crossJoin(F.broadcast(g)).select(
        S.DESTINATION, _te(k).alias("destination_account_te"),
        (F.col("_n") / F.col("_total")).alias("destination_account_freq"),
        F.col("_n").alias("dest_n_tx"), "dest_n_orig", "dest_amount_mean", "dest_amount_std")


def operation_statistics(source: DataFrame, k: float = SMOOTHING, label: str = S.LABEL,
                         totals: DataFrame | None = None) -> DataFrame:
    """Per operation in `source`: smoothed target encoding."""
    g = (totals if totals is not None else source_totals(source, label)).select("_g")
    agg = source.where(F.col(S.OPERATION).isNotNull()).groupBy(S.OPERATION).agg(
        F.count(F.lit(1)).alias("_n"), F.sum(F.col(label).cast("double")).alias("_s"))
    return agg.crossJoin(F.broadcast(g)).select(S.OPERATION, _te(k).alias("operation_te"))


ORIGIN_STATS = ["origin_account_te", "origin_account_freq", "orig_n_tx", "orig_n_periods", "orig_n_dest",
                "orig_amount_mean", "orig_amount_std", "orig_amount_max"]
DESTINATION_STATS = ["destination_account_te", "destination_account_freq", "dest_n_tx", "dest_n_orig",
                     "dest_amount_mean", "dest_amount_std"]
TE_COLUMNS = ["origin_account_te", "destination_account_te", "operation_te"]


VERSION = "_version"
# Per row of a target: the splits it belongs to, each with the version of the statistics it takes.
USES = "_uses"


class AccountStatistics:
    """Statistics per sender, receiver and operation learned once from a source table.

    `sources` is one table, or a dict of named source tables (for example the
    early periods and all labelled rows); with a dict every statistics table
    has its columns once per source, and `attach` returns a target row once for
    each of its `_uses` (split and source).  Rows are thus joined once per key,
    however many splits they belong to.
    `attach` joins them to any target; unseen or NULL keys get the source
    fraud rate for target encodings and 0 for frequencies and profile values.
    """

    def __init__(self, sources: DataFrame | dict[str, DataFrame], k: float = SMOOTHING,
                 keys: Sequence[str] = (S.ORIGIN, S.DESTINATION, S.OPERATION), label: str = S.LABEL):
        self.keys = tuple(keys)
        self.versioned = isinstance(sources, dict)
        named = sources if self.versioned else {None: sources}
        builders = {S.ORIGIN: origin_statistics, S.DESTINATION: destination_statistics,
                    S.OPERATION: operation_statistics}

        def tag(df: DataFrame, version) -> DataFrame:
            return df.withColumn(VERSION, F.lit(version)) if self.versioned else df

        def stack(parts: list[DataFrame]) -> DataFrame:
            out = parts[0]
            for p in parts[1:]:
                out = out.unionByName(p)
            return out

        def side_by_side(key: str, parts: dict[str, DataFrame]) -> DataFrame:
            out = None
            for v, part in parts.items():
                part = part.withColumnsRenamed({c: f"{v}:{c}" for c in part.columns if c != key})
                out = part if out is None else out.join(part, key, "full")
            return out

        totals = {v: source_totals(src, label) for v, src in named.items()}
        self.rate = stack([tag(totals[v].select(F.col("_g").alias("_g_all")), v) for v in named])
        built = {key: {v: builders[key](src, k, label, totals[v]) for v, src in named.items()} for key in keys}
        self.tables = {key: side_by_side(key, parts) if self.versioned else parts[None] for key, parts in built.items()}

    def materialised(self, persist) -> "AccountStatistics":
        """Replace each statistics table by `persist(table)` (a checkpoint or a written table)."""
        self.rate = persist(self.rate)
        self.tables = {k: persist(v) for k, v in self.tables.items()}
        return self

    def save(self, path: str) -> None:
        """Write the statistics tables below `path`; the rate table comes last and marks a complete copy."""
        for key, table in self.tables.items():
            write_stage(table, f"{path}/{key}")
        write_stage(self.rate, f"{path}/rate")

    @staticmethod
    def saved(spark: SparkSession, path: str) -> bool:
        """Whether `path` holds a complete copy."""
        return file_exists(spark, f"{path}/rate/_SUCCESS")

    @classmethod
    def load(cls, spark: SparkSession, path: str,
             keys: Sequence[str] = (S.ORIGIN, S.DESTINATION, S.OPERATION)) -> "AccountStatistics":
        """Statistics that `save` wrote."""
        stats = cls.__new__(cls)
        stats.keys = tuple(keys)
        stats.rate = spark.read.parquet(f"{path}/rate")
        stats.versioned = VERSION in stats.rate.columns
        stats.tables = {key: spark.read.parquet(f"{path}/{key}") for key in keys}
        return stats

    def attach(self, target: DataFrame) -> DataFrame:
        out, fill = target, {}
        for key, table in self.tables.items():
            # A few operations share all rows: their table goes to the rows, not the rows of an operation to one task.
            table = F.broadcast(table) if key == S.OPERATION else table
            out = out.join(table, key, "left")
            if key == S.ORIGIN:
                fill.update({c: F.lit(0.0) for c in ORIGIN_STATS})
            elif key == S.DESTINATION:
                fill.update({c: F.lit(0.0) for c in DESTINATION_STATS})
        # The rate table has one row per source version, so broadcasting it is bounded.
        if self.versioned:
            out = out.select("*", F.inline(USES)).drop(USES).join(F.broadcast(self.rate), VERSION, "inner")
            found: dict[str, list[F.Column]] = {}
            for version, name in (c.split(":") for c in out.columns if ":" in c):
                found.setdefault(name, []).append(F.when(F.col(VERSION) == version, F.col(f"`{version}:{name}`")))
            out = out.withColumns({name: F.coalesce(*parts) for name, parts in found.items()})
        else:
            out = out.crossJoin(F.broadcast(self.rate))
        fill.update({c: F.col("_g_all") for c in TE_COLUMNS if c in out.columns})
        out = out.withColumns({c: F.coalesce(F.col(c), v.cast(out.schema[c].dataType)) for c, v in fill.items()
                               if c in out.columns})
        return out.drop("_g_all")


def attach_account_statistics(target: DataFrame, source: DataFrame, k: float = SMOOTHING,
                              keys: Sequence[str] = (S.ORIGIN, S.DESTINATION, S.OPERATION),
                              label: str = S.LABEL) -> DataFrame:
    """Attach the statistics of `source` per sender, receiver and operation (see AccountStatistics)."""
    return AccountStatistics(source, k, keys, label).attach(target)


def ledger_row_features(target: DataFrame) -> DataFrame:
    """The row features of the ledger recipes (no statistics)."""
    return L.with_features(target, L.operation_amount_features(), L.balance_change_features(),
                           L.ledger_error_ratios(), L.no_move_flags_loose(), L.drain_and_empty_signals())


# ------------------------------------------------------------------ ledger

LEDGER_FEATURES = ["op03_in_range", "origin_account_te", "operation_te", "orig_amount_max", "is_op03",
                   "amount_log", "amount", "amount_sqrt", "dest_amount_mean", "orig_n_dest", "amt_to_orig",
                   "amt_to_dest", "origin_account_freq", "orig_n_tx", "dest_amount_std", "orig_chg",
                   "orig_error_ratio", "has_orig_error", "orig_no_move", "amt_vs_max"]

SIGNAL_FEATURES = LEDGER_FEATURES + ["orig_fully_drained", "orig_drained_from_nonzero", "dest_was_empty",
                                     "dest_empty_op03", "has_dest_error", "dest_no_move", "full_balance_sent"]

SELECTED_FEATURES = ["op03_in_range", "origin_account_te", "destination_account_te", "operation_te",
                     "orig_amount_max", "is_op03", "amount_log", "amount", "amount_sqrt", "dest_amount_mean",
                     "orig_n_dest", "amt_to_orig", "amt_to_dest", "origin_account_freq", "orig_n_tx",
                     "dest_amount_std", "orig_chg"]


def ledger_rows(target: DataFrame, source: DataFrame, k: float = SMOOTHING,
                stats: AccountStatistics | None = None) -> DataFrame:
    """Row features and account statistics of the ledger recipes, before zero-filling.

    Row features come last, so the joins shuffle only the columns they are made of.
    """
    rows = ledger_row_features((stats or AccountStatistics(source, k)).attach(target))
    return rows.withColumn("amt_vs_max", L.amount_vs_max())


def ledger_scoring_rows(target: DataFrame, stats: AccountStatistics, features: Sequence[str] = None) -> DataFrame:
    """Ledger features of new rows from statistics learned earlier, NULLs filled with 0."""
    features = list(features or LEDGER_FEATURES)
    built = ledger_rows(target, None, stats=stats)
    return _fill_features(built, features)


def _fill_features(df: DataFrame, features: Sequence[str]) -> DataFrame:
    return df.withColumns({c: F.coalesce(F.col(c), F.lit(0).cast(df.schema[c].dataType)) for c in features})


def _stack(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def versioned_rows(train: DataFrame, test: DataFrame, cutoff: int = VALIDATION_START, refresh: bool = True,
                   label: str = S.LABEL) -> tuple[DataFrame, AccountStatistics | dict]:
    """The rows of both tables with the splits they belong to and the statistics source of each (`_uses`).

    'fit' and 'valid' rows use the periods before `cutoff`; 'refit' and
    'test' rows use all labelled rows (or the early periods too when
    `refresh` is False).  Returns the rows and the named sources.
    """
    early = train.where(F.col(S.PERIOD) < cutoff)
    late_version = "all" if refresh else "early"
    sources = {"early": early, "all": train} if refresh else {"early": early}

    def use(split: F.Column, version: str) -> F.Column:
        return F.struct(split.alias("split"), F.lit(version).alias(VERSION))

    judged = use(F.when(F.col(S.PERIOD) < cutoff, "fit").otherwise("valid"), "early")
    again = use(F.lit("refit"), late_version)
    uses = F.when(F.col(S.PERIOD).isNotNull(), F.array(judged, again)).otherwise(F.array(again))
    rows = train.withColumn(USES, uses).unionByName(
        test.withColumns({label: F.lit(None).cast("int"), USES: F.array(use(F.lit("test"), late_version))}))
    return rows, sources


def feature_matrix(train: DataFrame, test: DataFrame, features: Sequence[str], k: float = SMOOTHING,
                   cutoff: int = VALIDATION_START, refresh: bool = True, label: str = S.LABEL) -> DataFrame:
    """id, split, label and `features` for the four splits, NULL features filled with 0.

    Each key's statistics of both sources are attached with one join, which a
    transfer takes part in once for all its splits.  With `refresh`
    False every split takes its statistics from the periods before `cutoff`.
    """
    rows, sources = versioned_rows(train, test, cutoff, refresh, label)
    built = ledger_rows(rows, None, k, stats=AccountStatistics(sources, k, label=label))
    return _fill_features(built, features).select(
        S.ID, "split", F.col(label).cast("int").alias(label), *features)


def ledger_feature_matrix(train: DataFrame, test: DataFrame) -> DataFrame:
    """The 20-feature matrix of the ledger recipes over the four splits."""
    return feature_matrix(train, test, LEDGER_FEATURES)


# ---------------------------------------------------------------- temporal

TEMPORAL_ROW_FEATURES = ["period", "amount", S.OB, S.OA, S.DB, S.DA, "is_op03", "amount_log", "amount_sqrt",
                         "in_fraud_range", "op03_in_range", "orig_chg", "dest_chg", "orig_no_move",
                         "dest_no_move", "weird_orig", "weird_dest", "both_weird", "amt_to_orig", "amt_to_dest",
                         "orig_chg_ratio", "dest_chg_ratio", "orig_bal_neg", "orig_bal_zero", "period_mod10",
                         "period_div10"]
TEMPORAL_ACCOUNT_FEATURES = ["origin_account_freq", "destination_account_freq", "origin_account_te",
                             "destination_account_te", "operation_te", "orig_n_tx", "orig_n_periods",
                             "orig_n_dest", "orig_amount_mean", "orig_amount_std", "orig_amount_max", "dest_n_tx",
                             "dest_n_orig", "dest_amount_mean", "dest_amount_std"]
TEMPORAL_FEATURES = TEMPORAL_ROW_FEATURES + TEMPORAL_ACCOUNT_FEATURES


def temporal_feature_matrix(train: DataFrame, test: DataFrame, label: str = S.LABEL) -> DataFrame:
    """41 features (26 row, 15 account) over the four splits of the out-of-time recipe."""
    rows, sources = versioned_rows(train, test, label=label)
    rows = AccountStatistics(sources, SMOOTHING, label=label).attach(rows)
    built = L.with_features(rows, L.operation_amount_features(), L.balance_change_features(),
                            L.no_move_flags_strict(), L.ledger_mismatch_flags())
    return _fill_features(built, TEMPORAL_FEATURES).select(
        S.ID, "split", F.col(label).cast("int").alias(label), *TEMPORAL_FEATURES)


# --------------------------------------------------------------- wide (75)

WIDE_BASE = [S.PERIOD, "operation_code", S.AMOUNT, S.OB, S.OA, S.DB, S.DA]
WIDE_NEGATIVE = [f"{b}_is_negative" for b in S.BALANCES]
WIDE_FLOW = ["delta_origin", "delta_dest", "coherence_origin", "coherence_dest", "incoherence_forte_origin",
             "incoherence_forte_dest"]
WIDE_RATIOS = ["ratio_ponction", "amount_vs_dest", "amount_vs_dest_after", "origin_remaining_ratio"]
WIDE_MULE = ["dest_was_empty", "dest_emptied", "money_mule_pattern", "origin_empty", "origin_emptied",
             "origin_empty_but_sends", "dest_transit"]
WIDE_LOGS = [f"log_{c}" for c in L.CLIPPED_LOG_INPUTS]
WIDE_PERIOD = ["period_nb_transactions", "period_amount_mean", "period_amount_sum", "period_amount_std",
               "period_amount_max", "period_dest_empty_rate", "period_mule_rate"]
WIDE_ORIGIN = ["origin_nb_transactions", "origin_amount_mean", "origin_amount_max", "origin_amount_std",
               "origin_amount_sum", "origin_nb_dest_uniques", "origin_balance_mean", "origin_balance_std",
               "origin_empty_rate", "origin_mule_sent_rate", "origin_big_tx_rate", "origin_incoherence_rate",
               "origin_ratio_ponction_mean"]
WIDE_DEST = ["dest_nb_transactions", "dest_amount_mean", "dest_amount_max", "dest_amount_std", "dest_amount_sum",
             "dest_nb_origin_uniques", "dest_balance_before_mean", "dest_balance_after_mean", "dest_empty_rate",
             "dest_emptied_rate", "dest_mule_rate", "dest_transit_rate", "dest_incoherence_rate"]
WIDE_INTERACTIONS = ["amount_vs_origin_mean", "amount_vs_dest_mean", "origin_dest_diversity",
                     "dest_origin_diversity"]
WIDE_FEATURES = (WIDE_BASE + WIDE_NEGATIVE + WIDE_FLOW + WIDE_RATIOS + WIDE_MULE + ["is_big_amount"] + WIDE_LOGS
                 + WIDE_PERIOD + WIDE_ORIGIN + WIDE_DEST + WIDE_INTERACTIONS)


def profile_interactions(df: DataFrame) -> dict[str, F.Column]:
    """Each transfer against the average behaviour of its sender and receiver (after the profiles join)."""
    amt = F.col(S.AMOUNT)
    return {
        "amount_vs_origin_mean": F.try_divide(amt, F.col("origin_amount_mean") + 1),
        "amount_vs_dest_mean": F.try_divide(amt, F.col("dest_amount_mean") + 1),
        "origin_dest_diversity": F.try_divide(F.col("origin_nb_dest_uniques").cast("double"),
                                              F.col("origin_nb_transactions") + 1),
        "dest_origin_diversity": F.try_divide(F.col("dest_nb_origin_uniques").cast("double"),
                                              F.col("dest_nb_transactions") + 1),
    }


def wide_feature_tables(train: DataFrame, test: DataFrame, q: float = 0.95, max_levels: int = 10) -> DataFrame:
    """75 label-free features over train and test stacked, with split, id and the train label.

    Balances are cleaned (negative flags, then clipped), the operation coded,
    the big-amount threshold is the train quantile `q`, and the period,
    sender and receiver profiles are aggregated over both tables together.
    Features of single rows come last, so the joins shuffle only the columns they are made of.
    """
    stacked = union_splits(train, test)
    coded = label_encode(stacked, S.OPERATION, max_levels, out="operation_code")
    clean = clean_negative_balances(coded)
    q95 = quantile_threshold(train, S.AMOUNT, q, "_q95")
    big = F.col(S.AMOUNT) > F.col("_q95")
    periods = period_profile(clean)
    origins = origin_behaviour_profile(clean.crossJoin(F.broadcast(q95)), big)
    dests = destination_behaviour_profile(clean)
    # One row per period: a shuffle by period would bring all rows of several periods to one task.
    out = clean.join(origins, S.ORIGIN, "left").join(dests, S.DESTINATION, "left").join(
        F.broadcast(periods), S.PERIOD, "left")
    out = L.with_features(out, L.flow_coherence_features(clean=False), L.shifted_ratios(clean=False),
                          L.mule_pattern_flags(clean=False), L.clipped_log_features(clean=False))
    out = out.crossJoin(F.broadcast(q95)).withColumn("is_big_amount", L.flag(big)).drop("_q95")
    out = out.withColumns(profile_interactions(out))
    out = _fill_features(out, WIDE_FEATURES)
    return out.select(S.ID, "split", F.col(S.LABEL).cast("int").alias(S.LABEL), *WIDE_FEATURES)
