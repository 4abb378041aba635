"""Registry of the portable SQL statements that state what a job returns.

Each statement runs over views named like the tables of a folder; the tests
run them on DuckDB and compare with the Spark job.
"""

from __future__ import annotations

from walletguard.plans import feature_jobs as FJ
from walletguard.plans import history_jobs as HJ
from walletguard.plans import report_jobs as RJ
from walletguard.plans import risk_jobs as KJ
from walletguard.plans import score_jobs as SJ

REFERENCE_SQL = {
    "operation_amount_features": FJ.OPERATION_AMOUNT_FEATURES_SQL,
    "balance_change_features": FJ.BALANCE_CHANGE_FEATURES_SQL,
    "no_move_flags_strict": FJ.NO_MOVE_FLAGS_STRICT_SQL,
    "no_move_flags_loose": FJ.NO_MOVE_FLAGS_LOOSE_SQL,
    "ledger_mismatch_flags": FJ.LEDGER_MISMATCH_FLAGS_SQL,
    "ledger_error_ratios": FJ.LEDGER_ERROR_RATIOS_SQL,
    "drain_and_empty_signals": FJ.DRAIN_AND_EMPTY_SIGNALS_SQL,
    "flow_coherence_features": FJ.FLOW_COHERENCE_FEATURES_SQL,
    "shifted_ratios": FJ.SHIFTED_RATIOS_SQL,
    "mule_pattern_flags": FJ.MULE_PATTERN_FLAGS_SQL,
    "clipped_log_features": FJ.CLIPPED_LOG_FEATURES_SQL,
    "frequency_encode_accounts": FJ.FREQUENCY_ENCODE_ACCOUNTS_SQL,
    "smoothed_target_encode": FJ.SMOOTHED_TARGET_ENCODE_SQL,
    "mean_target_encode": FJ.MEAN_TARGET_ENCODE_SQL,
    "one_hot_operation": FJ.ONE_HOT_OPERATION_SQL,
    "median_impute": FJ.MEDIAN_IMPUTE_SQL,
    "big_amount_flag": FJ.BIG_AMOUNT_FLAG_SQL,
    "origin_profile": FJ.ORIGIN_PROFILE_SQL,
    "destination_profile": FJ.DESTINATION_PROFILE_SQL,
    "period_profile": FJ.PERIOD_PROFILE_SQL,
    "origin_behaviour_profile": FJ.ORIGIN_BEHAVIOUR_PROFILE_SQL,
    "destination_behaviour_profile": FJ.DESTINATION_BEHAVIOUR_PROFILE_SQL,
    "class_weight": FJ.CLASS_WEIGHT_SQL,
    "amount_vs_sender_max": FJ.AMOUNT_VS_SENDER_MAX_SQL,
    "profile_interactions": FJ.PROFILE_INTERACTIONS_SQL,
    "ledger_feature_matrix": FJ.LEDGER_FEATURE_MATRIX_SQL,
    "stage_clean_transfers": FJ.STAGE_CLEAN_TRANSFERS_SQL,
    "account_behaviour_drift": RJ.ACCOUNT_BEHAVIOUR_DRIFT_SQL,
    "table_overview": RJ.TABLE_OVERVIEW_SQL,
    "describe_numeric": RJ.DESCRIBE_NUMERIC_SQL,
    "column_cardinalities": RJ.COLUMN_CARDINALITIES_SQL,
    "operation_levels": RJ.OPERATION_LEVELS_SQL,
    "null_counts": RJ.NULL_COUNTS_SQL,
    "duplicate_count": RJ.DUPLICATE_COUNT_SQL,
    "class_balance": RJ.CLASS_BALANCE_SQL,
    "negative_balance_report": RJ.NEGATIVE_BALANCE_REPORT_SQL,
    "rate_by_operation": RJ.RATE_BY_OPERATION_SQL,
    "rate_by_period": RJ.RATE_BY_PERIOD_SQL,
    "rate_by_anomaly_flag": RJ.RATE_BY_ANOMALY_FLAG_SQL,
    "amount_quantiles_by_class": RJ.AMOUNT_QUANTILES_BY_CLASS_SQL,
    "box_stats_by_operation_class": RJ.BOX_STATS_BY_OPERATION_CLASS_SQL,
    "account_risk": RJ.ACCOUNT_RISK_SQL,
    "rate_by_activity_band": RJ.RATE_BY_ACTIVITY_BAND_SQL,
    "active_sender_risk": RJ.ACTIVE_SENDER_RISK_SQL,
    "fraud_operation_rate_by_period": RJ.FRAUD_OPERATION_RATE_BY_PERIOD_SQL,
    "fraud_operation_amount_quantiles": RJ.FRAUD_OPERATION_AMOUNT_QUANTILES_SQL,
    "top_fraud_destinations": RJ.TOP_FRAUD_DESTINATIONS_SQL,
    "test_accounts_seen_in_train": RJ.TEST_ACCOUNTS_SEEN_IN_TRAIN_SQL,
    "temporal_split_report": RJ.TEMPORAL_SPLIT_REPORT_SQL,
    "check_transfer_tables": RJ.CHECK_TRANSFER_TABLES_SQL,
    "rank_normalise_scores": SJ.RANK_NORMALISE_SCORES_SQL,
    "precision_recall_curve": SJ.PRECISION_RECALL_CURVE_SQL,
    "average_precision_by_model": SJ.AVERAGE_PRECISION_BY_MODEL_SQL,
    "mean_blend": SJ.MEAN_BLEND_SQL,
    "score_summary": SJ.SCORE_SUMMARY_SQL,
    "validate_submission": SJ.VALIDATE_SUBMISSION_SQL,
    "mean_fold_importance": SJ.MEAN_FOLD_IMPORTANCE_SQL,
    "top_features": SJ.TOP_FEATURES_SQL,
    "point_in_time_account_history": HJ.POINT_IN_TIME_ACCOUNT_HISTORY_SQL,
    "onward_transfers": HJ.ONWARD_TRANSFERS_SQL,
    "transfer_version_history": HJ.TRANSFER_VERSION_HISTORY_SQL,
    "circular_transfers": KJ.CIRCULAR_TRANSFERS_SQL,
}
