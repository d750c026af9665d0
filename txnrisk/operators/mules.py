"""Mule accounts: receivers of fraudulent transfers that pass the money on as cash-outs.

Both sides are per-account aggregates (partial aggregation absorbs a hot account), then
one equi-join on the account; no row-level join of transactions is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.expressions import nan_to_null, safe_divide


def mule_accounts(txns: DataFrame) -> DataFrame:
    """Per account that received a fraudulent TRANSFER and cashed out from that hour on: what
    came in, from how many senders, and what the account then sent out as CASH_OUT.

    ``pass_through_ratio`` is cash-out money after the first fraudulent inflow over the
    fraudulent money received (NULL when nothing came in). Ranked by fraud money received.
    """
    amount = nan_to_null(F.col("amount"))
    inflow = (
        txns.where((F.col("type") == "TRANSFER") & (F.col("isFraud") == 1) & F.col("nameDest").isNotNull())
        .groupBy(F.col("nameDest").alias("account"))
        .agg(
            F.count(F.lit(1)).alias("fraud_transfers_in"),
            F.countDistinct("nameOrig").alias("distinct_fraud_senders"),
            F.coalesce(F.sum(amount), F.lit(0.0)).alias("fraud_amount_in"),
            F.min("step").alias("first_fraud_in_step"),
        )
    )
    outflow = txns.where((F.col("type") == "CASH_OUT") & F.col("nameOrig").isNotNull()).select(
        F.col("nameOrig").alias("account"), "step", amount.alias("amount"), "isFraud"
    )
    joined = outflow.join(inflow.select("account", "first_fraud_in_step"), "account").where(
        F.col("step") >= F.col("first_fraud_in_step")
    )
    cash = joined.groupBy("account").agg(
        F.count(F.lit(1)).alias("cash_outs_after"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("cash_out_amount_after"),
        F.count_if(F.col("isFraud") == 1).alias("fraud_cash_outs_after"),
        F.min("step").alias("first_cash_out_step"),
    )
    out = inflow.join(cash, "account")
    return out.select(
        "account",
        "fraud_transfers_in",
        "distinct_fraud_senders",
        "fraud_amount_in",
        "first_fraud_in_step",
        "cash_outs_after",
        "fraud_cash_outs_after",
        "cash_out_amount_after",
        "first_cash_out_step",
        safe_divide(F.col("cash_out_amount_after"), F.col("fraud_amount_in"), fill=None).alias("pass_through_ratio"),
    ).orderBy(F.desc("fraud_amount_in"), "account")
