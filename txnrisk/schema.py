"""Column names and Spark types of the transaction tables."""

from __future__ import annotations

from pyspark.sql import types as T

# The eleven source columns of a transaction export, in file order.
SOURCE_COLUMNS = [
    "step",
    "type",
    "amount",
    "nameOrig",
    "oldbalanceOrg",
    "newbalanceOrig",
    "nameDest",
    "oldbalanceDest",
    "newbalanceDest",
    "isFraud",
    "isFlaggedFraud",
]

MONEY_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
BALANCE_COLUMNS = ["oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest"]
NUMERIC_SOURCE_COLUMNS = ["step", *MONEY_COLUMNS, "isFraud", "isFlaggedFraud"]
TEXT_SOURCE_COLUMNS = ["type", "nameOrig", "nameDest"]
INTEGER_SOURCE_COLUMNS = ["step", "isFraud", "isFlaggedFraud"]

# The stored transaction log adds a source id and an arrival time.
TXN_COLUMNS = ["txn_id", *SOURCE_COLUMNS, "received_at"]

# Event order of transactions; the arrival time breaks ties between versions.
EVENT_ORDER = ["step", "txn_id", "received_at"]
# Rows that tie on the event order are ordered by their remaining content (NULLs first),
# so every scan numbers them the same way; fully identical rows are interchangeable.
EVENT_TIEBREAK = [c for c in SOURCE_COLUMNS if c != "step"]
# Arrival order of transactions.
ARRIVAL_ORDER = ["received_at", "txn_id"]

# Fields a transaction needs before features can be built.
REQUIRED_COLUMNS = ["step", "type", "amount", "nameOrig", "nameDest", "oldbalanceOrg", "newbalanceOrig"]

SOURCE_SCHEMA = T.StructType(
    [
        T.StructField("step", T.IntegerType()),
        T.StructField("type", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("nameOrig", T.StringType()),
        T.StructField("oldbalanceOrg", T.DoubleType()),
        T.StructField("newbalanceOrig", T.DoubleType()),
        T.StructField("nameDest", T.StringType()),
        T.StructField("oldbalanceDest", T.DoubleType()),
        T.StructField("newbalanceDest", T.DoubleType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("isFlaggedFraud", T.IntegerType()),
    ]
)

TXN_SCHEMA = T.StructType(
    [T.StructField("txn_id", T.LongType()), *SOURCE_SCHEMA.fields, T.StructField("received_at", T.TimestampType())]
)

SCORE_SCHEMA = T.StructType(
    [
        T.StructField("score_id", T.LongType()),
        T.StructField("txn_id", T.LongType()),
        T.StructField("step", T.IntegerType()),
        T.StructField("isFraud", T.IntegerType()),
        T.StructField("model", T.StringType()),
        T.StructField("score", T.DoubleType()),
        T.StructField("scored_at", T.TimestampType()),
    ]
)

# Engineered features, in the order the feature table lists them.
ENGINEERED_FEATURES = [
    "orig_txn_count_prior",
    "orig_amount_prior_sum",
    "orig_avg_amount_prior",
    "orig_prev_step",
    "orig_time_since_prev",
    "orig_prev_amount",
    "orig_amount_to_oldbalance_ratio",
    "orig_balance_drop",
    "orig_balance_drop_ratio",
    "orig_amount_vs_prior_avg",
    "dest_txn_count_prior",
    "dest_amount_prior_sum",
    "dest_avg_amount_prior",
    "dest_prev_step",
    "dest_time_since_prev",
    "amount_vs_dest_prior_avg",
    "orig_txn_count_last_1",
    "orig_amount_sum_last_1",
    "orig_txn_count_last_6",
    "orig_amount_sum_last_6",
    "orig_txn_count_last_24",
    "orig_amount_sum_last_24",
]

# Inputs of both detectors: ten base columns and the engineered features.
MODEL_FEATURES = [
    "amount",
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
    "step",
    "hour",
    "day",
    "is_transfer",
    "is_cash_out",
    *ENGINEERED_FEATURES,
]

VELOCITY_WINDOWS = (1, 6, 24)
