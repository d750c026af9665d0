"""Where stolen money went: accounts that fraudulent transfers reach, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.expressions import nan_to_null
from txnrisk.sources.tables import materialize
from txnrisk.sources.versions import latest_versions


def stolen_money_trail(txns: DataFrame) -> DataFrame:
    """One row per account that stolen money may have reached, with its later cash-outs.

    The receiver of a fraudulent TRANSFER is reached in its step, and so is that of any TRANSFER that
    a reached account sends in a later step. Each round follows the money by one more transfer, from
    accounts that the last round reached for the first time or in an earlier step than before. Steps
    rise along a trail, so there are at most as many rounds as steps. Only the latest received row of
    each ``txn_id`` counts, and only with a step and both accounts.
    """
    latest = latest_versions(txns).where(F.col("type").isin("TRANSFER", "CASH_OUT"))
    latest = latest.where(F.col("step").isNotNull() & F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull())
    latest = materialize(latest.select("type", "step", "nameOrig", "nameDest", "amount", "isFraud"), "trail_txns")
    transfers = latest.where(F.col("type") == "TRANSFER")
    moves = materialize(transfers.groupBy("nameOrig", "nameDest", "step").agg(F.max("isFraud").alias("isFraud")), "trail_moves")

    first = moves.where(F.col("isFraud") == 1).groupBy(F.col("nameDest").alias("account")).agg(F.min("step").alias("first_step"))
    reached = materialize(first.select("account", "first_step", F.lit(1).alias("transfers_away"), F.lit(True).alias("earlier")), "trail_reached")
    length = 1
    while not reached.where("earlier").isEmpty():
        length += 1
        senders = reached.where("earlier").select(F.col("account").alias("nameOrig"), "first_step")
        onward = moves.join(senders, "nameOrig").where(F.col("step") > F.col("first_step"))
        onward = onward.select(F.col("nameDest").alias("account"), F.col("step").alias("first_step"), F.lit(length).alias("transfers_away"))
        known = reached.select("account", "first_step", "transfers_away", F.col("first_step").alias("before"))
        both = known.unionByName(onward, allowMissingColumns=True).groupBy("account")
        best = both.agg(*[F.min(c).alias(c) for c in ("first_step", "transfers_away", "before")])
        earlier = F.col("before").isNull() | (F.col("first_step") < F.col("before"))
        reached = materialize(best.withColumn("earlier", earlier).drop("before"), "trail_reached")

    reached = reached.drop("earlier")
    cash = latest.where(F.col("type") == "CASH_OUT").join(reached, F.col("nameOrig") == F.col("account")).where(F.col("step") > F.col("first_step"))
    cash = cash.groupBy("account").agg(F.count("*").alias("cash_out_count"), F.sum(nan_to_null("amount")).alias("cash_out_amount"))
    return reached.join(cash, "account", "left").fillna(0, ["cash_out_count", "cash_out_amount"])
