"""Declared schemas and column roles of the transfer tables.

Reading with a declared schema (never inference) makes a mistyped or missing
column fail at read time instead of deep inside a feature job.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = "id"
PERIOD = "period"
OPERATION = "operation"
AMOUNT = "amount"
ORIGIN = "origin_account"
DESTINATION = "destination_account"
OB = "origin_balance_before"
OA = "origin_balance_after"
DB = "destination_balance_before"
DA = "destination_balance_after"
LABEL = "fraud_flag"
TARGET = "target"

BALANCES = [OB, OA, DB, DA]
NUMERIC_INPUTS = [AMOUNT, OB, OA, DB, DA]
ACCOUNTS = [ORIGIN, DESTINATION]

# Operation codes of the transfer tables, in their natural order.
OPERATION_LEVELS = ["op_01", "op_02", "op_03", "op_04", "op_05"]
# The only operation that carries fraud.
FRAUD_OPERATION = "op_03"

UNLABELLED_FIELDS = [
    T.StructField(ID, T.StringType(), False),
    T.StructField(PERIOD, T.IntegerType(), True),
    T.StructField(OPERATION, T.StringType(), True),
    T.StructField(AMOUNT, T.DoubleType(), True),
    T.StructField(ORIGIN, T.StringType(), True),
    T.StructField(OB, T.DoubleType(), True),
    T.StructField(OA, T.DoubleType(), True),
    T.StructField(DESTINATION, T.StringType(), True),
    T.StructField(DB, T.DoubleType(), True),
    T.StructField(DA, T.DoubleType(), True),
]

TEST_SCHEMA = T.StructType(UNLABELLED_FIELDS)
TRAIN_SCHEMA = T.StructType(UNLABELLED_FIELDS + [T.StructField(LABEL, T.IntegerType(), True)])

SUBMISSION_SCHEMA = T.StructType(
    [T.StructField(ID, T.StringType(), False), T.StructField(TARGET, T.DoubleType(), True)]
)

MODEL_SCORES_SCHEMA = T.StructType(
    [
        T.StructField(ID, T.StringType(), False),
        T.StructField("split", T.StringType(), False),
        T.StructField("model_family", T.StringType(), False),
        T.StructField("model_run", T.IntegerType(), False),
        T.StructField("score", T.DoubleType(), True),
    ]
)

FEED_VALUE_COLUMNS = [ID, PERIOD, OPERATION, AMOUNT, ORIGIN, OB, OA, DESTINATION, DB, DA]

FEED_SCHEMA = T.StructType(
    [
        T.StructField("source_file", T.StringType(), False),
        T.StructField("line_no", T.IntegerType(), False),
        T.StructField("ingested_at", T.TimestampType(), False),
    ]
    + [T.StructField(c, T.StringType(), True) for c in FEED_VALUE_COLUMNS]
)

COLUMN_DICTIONARY_SCHEMA = T.StructType(
    [
        T.StructField("column_name", T.StringType(), False),
        T.StructField("tables", T.StringType(), True),
        T.StructField("description", T.StringType(), True),
    ]
)

FOLD_IMPORTANCES_SCHEMA = T.StructType(
    [
        T.StructField("model_family", T.StringType(), False),
        T.StructField("model_run", T.IntegerType(), False),
        T.StructField("fold", T.IntegerType(), False),
        T.StructField("feature", T.StringType(), False),
        T.StructField("importance", T.DoubleType(), True),
    ]
)

SCHEMAS = {
    "train_transfers": TRAIN_SCHEMA,
    "test_transfers": TEST_SCHEMA,
    "score_template": SUBMISSION_SCHEMA,
    "model_scores": MODEL_SCORES_SCHEMA,
    "transfer_feed": FEED_SCHEMA,
    "column_dictionary": COLUMN_DICTIONARY_SCHEMA,
    "fold_importances": FOLD_IMPORTANCES_SCHEMA,
}
