"""Case files of alerts: what both accounts did just before and after."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.operators.ordering import with_global_rank
from txnrisk.sources.tables import materialize
from txnrisk.sources.versions import latest_versions

CASE_COLUMNS = ["txn_id", "step", "type", "amount", "nameOrig", "nameDest", "isFraud"]


def alert_case_files(alerts: DataFrame, txns: DataFrame, around: int = 10) -> DataFrame:
    """Per alert and party, the alerted transaction (position 0) and up to ``around`` on each side of it.

    ``alerts`` holds ``txn_id`` and ``anomaly_rank`` of a review queue: a few thousand rows, as people
    work through them. What is made for each alert is therefore sent to every task. The accounts'
    transactions are numbered in order by ranges, so a very busy account is spread over tasks, and
    neighbours are then found by their number. Only the latest received row of each ``txn_id`` counts.
    """
    latest = materialize(latest_versions(txns).where(F.col("step").isNotNull()).select(*CASE_COLUMNS), "case_txns")
    alerts = alerts.select(F.col("txn_id").alias("alert_txn_id"), "anomaly_rank")
    alerted = latest.join(F.broadcast(alerts), F.col("txn_id") == F.col("alert_txn_id"))
    party = [F.struct(F.lit(name).alias("party"), F.col(c).alias("account")) for name, c in (("sender", "nameOrig"), ("receiver", "nameDest"))]
    parties = alerted.select("alert_txn_id", "anomaly_rank", F.inline(F.array(*party))).where(F.col("account").isNotNull())
    parties = materialize(parties, "case_parties")

    events = latest.withColumn("account", F.explode(F.array_distinct(F.array("nameOrig", "nameDest"))))
    events = events.join(F.broadcast(parties.select("account").distinct()), "account")
    placed = with_global_rank(events, ["account"], [F.asc("step"), F.asc("txn_id")], "place")
    own = placed.select("account", "place", F.col("txn_id").alias("alert_txn_id")).join(F.broadcast(parties), ["account", "alert_txn_id"])
    wanted = own.withColumn("position", F.explode(F.sequence(F.lit(-around), F.lit(around)))).withColumn("place", F.col("place") + F.col("position"))
    wanted = materialize(wanted, "case_places")
    return placed.join(F.broadcast(wanted), ["account", "place"]).select("alert_txn_id", "anomaly_rank", "party", "position", *CASE_COLUMNS)
