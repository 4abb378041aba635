"""Row features on the boundary cases of the ledger rules."""

from walletguard.functions import ledger as L
from walletguard.sources import schema as S
from tests.rows import boundary_frame


def features(spark, *groups):
    df = L.with_features(boundary_frame(spark), *groups)
    return {r[S.ID]: r.asDict() for r in df.collect()}


def test_clean_transfer_sets_no_ledger_flag(spark):
    f = features(spark, L.no_move_flags_strict(), L.ledger_mismatch_flags(), L.ledger_error_ratios())["clean"]
    assert (f["orig_no_move"], f["dest_no_move"], f["weird_orig"], f["weird_dest"]) == (0, 0, 0, 0)
    assert (f["has_orig_error"], f["has_dest_error"]) == (0, 0)


def test_frozen_ledger(spark):
    f = features(spark, L.no_move_flags_strict(), L.ledger_mismatch_flags(), L.mule_pattern_flags())["frozen"]
    assert f["orig_no_move"] == 1 and f["dest_no_move"] == 1 and f["both_weird"] == 1
    assert f["money_mule_pattern"] == 1 and f["dest_transit"] == 1


def test_strict_and_loose_no_move_differ_on_zero_amount_and_half_unit(spark):
    strict = features(spark, L.no_move_flags_strict())
    loose = features(spark, L.no_move_flags_loose())
    for case in ("zero_amount", "half_unit"):
        assert strict[case]["orig_no_move"] == 0
        assert loose[case]["orig_no_move"] == 1


def test_mismatch_tolerance_is_strict(spark):
    assert features(spark, L.ledger_mismatch_flags())["on_tolerance"]["weird_orig"] == 0


def test_drained_sender(spark):
    f = features(spark, L.operation_amount_features(), L.drain_and_empty_signals())["drained"]
    assert f["in_fraud_range"] == 1 and f["orig_fully_drained"] == 1 and f["orig_drained_from_nonzero"] == 1
    assert f["full_balance_sent"] == 1


def test_overdrawn_sender(spark):
    f = features(spark, L.balance_change_features(), L.drain_and_empty_signals(), L.shifted_ratios())["overdrawn"]
    assert f["orig_bal_neg"] == 1 and f["full_balance_sent"] == 0
    assert f["ratio_ponction"] == 100.0


def test_nearly_empty_receiver_raw_versus_cleaned(spark):
    raw = features(spark, L.drain_and_empty_signals())["nearly_empty_receiver"]
    cleaned = features(spark, L.mule_pattern_flags())["nearly_empty_receiver"]
    assert raw["dest_was_empty"] == 1 and cleaned["dest_was_empty"] == 0


def test_missing_amount_gives_zero_flags_and_null_numbers(spark):
    f = features(spark, L.operation_amount_features(), L.no_move_flags_strict(), L.ledger_error_ratios(),
                 L.balance_change_features())["missing_amount"]
    assert f["in_fraud_range"] == 0 and f["orig_no_move"] == 0 and f["has_orig_error"] == 0
    assert f["amount_log"] is None and f["amt_to_orig"] is None and f["orig_error_ratio"] is None


def test_log_of_amount_at_or_below_minus_one_is_null(spark):
    from tests.rows import transfers
    df = transfers(spark, [{S.AMOUNT: -1.0}, {S.AMOUNT: -0.5}])
    out = L.with_features(df, L.operation_amount_features()).orderBy(S.ID).collect()
    assert out[0]["amount_log"] is None and out[1]["amount_log"] is not None
    assert out[0]["amount_sqrt"] == 0.0
