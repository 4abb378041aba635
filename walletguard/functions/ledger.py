"""Row-level transfer features as Catalyst expressions.

Conventions shared by every feature here:

* a *flag* is 1 when its condition holds and 0 otherwise, also 0 when an
  input is NULL (`flag`);
* a *ratio* is NULL when an input is NULL or the divisor is 0 (`ratio`);
* "cleaned" balances have negatives replaced by 0 and keep NULL.

Each `*_features` function returns a dict name -> Column so callers can add
several groups in one `withColumns` projection, which keeps the whole
feature step inside one whole-stage-codegen span.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from walletguard.sources import schema as S

EPS = 1e-6
# Amount range that holds nearly all fraud.
FRAUD_RANGE_LOW = 19000.0
FRAUD_RANGE_HIGH = 600000.0


def col(name: str | Column) -> Column:
    return F.col(name) if isinstance(name, str) else name


def flag(condition: Column) -> Column:
    """1 when `condition` is true, 0 when false or NULL."""
    return F.coalesce(condition, F.lit(False)).cast("int")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator, NULL for a NULL input or a zero divisor."""
    return F.try_divide(numerator, denominator)


def clip_low(c: Column, low: float = 0.0) -> Column:
    """max(c, low) that keeps NULL (unlike `greatest`, which skips NULL)."""
    return F.when(c < low, F.lit(low)).otherwise(c)


def cleaned(name: str) -> Column:
    """A balance with negatives replaced by 0; NULL stays NULL."""
    return clip_low(F.col(name).cast("double"))


def log1p_clipped(c: Column) -> Column:
    """ln(1 + max(c, 0)); NULL stays NULL."""
    return F.log1p(clip_low(c))


# ---------------------------------------------------------------- raw ledger

def operation_amount_features(op: str = S.FRAUD_OPERATION, low: float = FRAUD_RANGE_LOW,
                              high: float = FRAUD_RANGE_HIGH) -> dict[str, Column]:
    amt = F.col(S.AMOUNT)
    is_op = F.col(S.OPERATION) == F.lit(op)
    in_range = amt.between(low, high)
    return {
        "is_op03": flag(is_op),
        "amount_log": F.log1p(amt),
        "amount_sqrt": F.sqrt(clip_low(amt)),
        "amount_log1p": log1p_clipped(amt),
        "in_fraud_range": flag(in_range),
        "op03_in_range": flag(is_op & in_range),
    }


def balance_change_features(base: int = 10) -> dict[str, Column]:
    amt, ob, oa, db, da = (F.col(c) for c in S.NUMERIC_INPUTS)
    orig_chg = oa - ob
    dest_chg = da - db
    return {
        "orig_chg": orig_chg,
        "dest_chg": dest_chg,
        "amt_to_orig": ratio(amt, F.abs(ob) + EPS),
        "amt_to_dest": ratio(amt, F.abs(db) + EPS),
        "orig_chg_ratio": ratio(orig_chg, amt + EPS),
        "dest_chg_ratio": ratio(dest_chg, amt + EPS),
        "orig_bal_neg": flag(ob < 0),
        "orig_bal_zero": flag(F.abs(ob) < 1),
        "period_mod10": F.pmod(F.col(S.PERIOD), F.lit(base)).cast("int"),
        "period_div10": F.floor(F.col(S.PERIOD) / F.lit(base)).cast("int"),
    }


def no_move_flags_strict(tol: float = 0.01) -> dict[str, Column]:
    """Balance unchanged (within `tol`) although a positive amount was sent."""
    amt, ob, oa, db, da = (F.col(c) for c in S.NUMERIC_INPUTS)
    return {
        "orig_no_move": flag((F.abs(oa - ob) < tol) & (amt > 0)),
        "dest_no_move": flag((F.abs(da - db) < tol) & (amt > 0)),
    }


def no_move_flags_loose(tol: float = 1.0) -> dict[str, Column]:
    """Balance moved by less than `tol`, whatever the amount."""
    ob, oa, db, da = (F.col(c) for c in S.BALANCES)
    return {
        "orig_no_move": flag(F.abs(oa - ob) < tol),
        "dest_no_move": flag(F.abs(da - db) < tol),
    }


def ledger_mismatch_flags(tol: float = 0.5) -> dict[str, Column]:
    """Balance changes that disagree with the amount by more than `tol` (strict)."""
    amt, ob, oa, db, da = (F.col(c) for c in S.NUMERIC_INPUTS)
    weird_orig = F.abs((oa - ob) + amt) > tol
    weird_dest = F.abs((da - db) - amt) > tol
    return {
        "weird_orig": flag(weird_orig),
        "weird_dest": flag(weird_dest),
        "both_weird": flag(weird_orig & weird_dest),
    }


def ledger_error_ratios(tol: float = 0.01) -> dict[str, Column]:
    """Relative ledger error of each side, flagged above `tol` of the amount."""
    amt, ob, oa, db, da = (F.col(c) for c in S.NUMERIC_INPUTS)
    orig = ratio(F.abs((oa - ob) + amt), amt + EPS)
    dest = ratio(F.abs((da - db) - amt), amt + EPS)
    return {
        "orig_error_ratio": orig,
        "dest_error_ratio": dest,
        "has_orig_error": flag(orig > tol),
        "has_dest_error": flag(dest > tol),
    }


def drain_and_empty_signals(op: str = S.FRAUD_OPERATION) -> dict[str, Column]:
    """Drained sender, empty receiver (raw balance < 1) and full-balance-sent signals."""
    amt, ob, oa, db = (F.col(c) for c in (S.AMOUNT, S.OB, S.OA, S.DB))
    dest_empty = db < 1
    pct_sent = ratio(amt, ob + EPS)
    return {
        "orig_fully_drained": flag(oa < 1),
        "orig_drained_from_nonzero": flag((ob > 1000) & (oa < 1)),
        "dest_was_empty": flag(dest_empty),
        "dest_empty_op03": flag(dest_empty & (F.col(S.OPERATION) == F.lit(op))),
        "orig_pct_sent": pct_sent,
        "full_balance_sent": flag(pct_sent > 0.99),
    }


def amount_vs_max(max_col: str = "orig_amount_max") -> Column:
    """amount / (sender's largest earlier amount + eps)."""
    return ratio(F.col(S.AMOUNT), F.col(max_col) + EPS)


def account_suffix(name: str, n: int = 8) -> Column:
    """Last `n` characters of an account key, as a report label."""
    return F.right(F.col(name), F.lit(n))


# ----------------------------------------------------------- cleaned ledger

def negative_balance_flags() -> dict[str, Column]:
    """<balance>_is_negative for the four balances (0 for NULL)."""
    return {f"{b}_is_negative": flag(F.col(b) < 0) for b in S.BALANCES}


def cleaned_balances() -> dict[str, Column]:
    """The four balances with negatives replaced by 0."""
    return {b: cleaned(b) for b in S.BALANCES}


def flow_coherence_features(clean: bool = True, tol: float = 1.0) -> dict[str, Column]:
    """Money flows and their departure from the amount (balances cleaned first by default)."""
    amt = F.col(S.AMOUNT)
    ob, oa, db, da = (cleaned(b) if clean else F.col(b) for b in S.BALANCES)
    delta_origin = ob - oa
    delta_dest = da - db
    coh_o = F.abs(delta_origin - amt)
    coh_d = F.abs(delta_dest - amt)
    return {
        "delta_origin": delta_origin,
        "delta_dest": delta_dest,
        "coherence_origin": coh_o,
        "coherence_dest": coh_d,
        "incoherence_forte_origin": flag(coh_o > tol),
        "incoherence_forte_dest": flag(coh_d > tol),
    }


def shifted_ratios(clean: bool = True) -> dict[str, Column]:
    """Amount-to-balance and remaining-balance ratios with a one-unit shift."""
    amt = F.col(S.AMOUNT)
    ob, oa, db, da = (cleaned(b) if clean else F.col(b) for b in S.BALANCES)
    return {
        "ratio_ponction": ratio(amt, ob + 1),
        "amount_vs_dest": ratio(amt, db + 1),
        "amount_vs_dest_after": ratio(amt, da + 1),
        "origin_remaining_ratio": ratio(oa, ob + 1),
    }


def mule_pattern_flags(clean: bool = True) -> dict[str, Column]:
    """Empty, emptied and pass-through accounts; exact equality on cleaned balances."""
    amt = F.col(S.AMOUNT)
    ob, oa, db, da = (cleaned(b) if clean else F.col(b) for b in S.BALANCES)
    dest_was_empty = db == 0
    dest_emptied = (da == 0) & (amt > 0)
    return {
        "dest_was_empty": flag(dest_was_empty),
        "dest_emptied": flag(dest_emptied),
        "money_mule_pattern": flag(dest_was_empty & dest_emptied),
        "origin_empty": flag(ob == 0),
        "origin_emptied": flag(oa == 0),
        "origin_empty_but_sends": flag((ob == 0) & (amt > 0)),
        "dest_transit": flag((amt > 0) & (F.abs(da - db) < 1)),
    }


CLIPPED_LOG_INPUTS = [S.AMOUNT, S.OB, S.OA, S.DB, S.DA, "delta_origin", "delta_dest",
                      "coherence_origin", "coherence_dest"]


def clipped_log_features(clean: bool = True) -> dict[str, Column]:
    """log_<c> = ln(1 + max(c, 0)) of amount, balances, flows and coherences."""
    flows = flow_coherence_features(clean)
    source = {S.AMOUNT: F.col(S.AMOUNT)}
    source.update({b: (cleaned(b) if clean else F.col(b)) for b in S.BALANCES})
    source.update({k: flows[k] for k in ("delta_origin", "delta_dest", "coherence_origin", "coherence_dest")})
    return {f"log_{c}": log1p_clipped(source[c]) for c in CLIPPED_LOG_INPUTS}


def with_features(df: DataFrame, *groups: dict[str, Column]) -> DataFrame:
    """Add every column of the given feature groups in one projection (later groups win)."""
    merged: dict[str, Column] = {}
    for g in groups:
        merged.update(g)
    return df.withColumns(merged)
