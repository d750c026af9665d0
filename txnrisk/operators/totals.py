"""A small table of additive totals of a transaction log, from which many reports follow.

It has one row per step, type, label and rule flag: a few thousand rows for a month, however many
transactions there are. Reports that only count and add up read it in place of the log.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.cleaning import with_nan_as_null

TOTAL_KEYS = ["step", "type", "isFraud", "isFlaggedFraud"]
TOTAL_COLUMNS = ["row_count", "amount_count", "amount_sum"]


def log_totals(txns: DataFrame) -> DataFrame:
    """Rows, rows with an amount and their sum, per step, type, label and rule flag.

    A missing key is a group of its own, and a key that the log doesn't have is null. NaN amounts
    count as missing. Totals of separate logs can be stacked: every report adds them up.
    """
    keys = [F.col(c) if c in txns.columns else F.lit(None).alias(c) for c in TOTAL_KEYS]
    return with_nan_as_null(txns.select(*keys, "amount")).groupBy(*TOTAL_KEYS).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count("amount").alias("amount_count"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum"),
    )


def as_totals(log: DataFrame) -> DataFrame:
    """``log_totals`` of a log, or ``log`` itself if it already is such a table."""
    return log if set(TOTAL_COLUMNS) <= set(log.columns) else log_totals(log)


def rows(where: Column | None = None) -> Column:
    """Number of transactions, or of those ``where`` holds, as an aggregate over totals."""
    counted = F.col("row_count") if where is None else F.when(where, F.col("row_count"))
    return F.coalesce(F.sum(counted), F.lit(0).cast("long"))


def amount(where: Column | None = None) -> Column:
    """Sum of the amounts; 0 without any."""
    return F.coalesce(F.sum(F.col("amount_sum") if where is None else F.when(where, F.col("amount_sum"))), F.lit(0.0))


def mean_amount() -> Column:
    """Mean over the amounts that aren't missing; null without any."""
    return F.when(F.sum("amount_count") > 0, F.sum("amount_sum") / F.sum("amount_count"))
