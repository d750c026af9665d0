"""Groups of accounts that fraudulent transactions connect, directly or through others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.expressions import nan_to_null
from txnrisk.sources.tables import materialize


def smallest_reachable(links: DataFrame) -> DataFrame:
    """The smallest account (``root``) that links (``a``, ``b``) join to each ``account``.

    Only accounts with a smaller one in reach are returned. In each round an account's larger
    neighbours, then its smaller ones, are linked to the smallest neighbour, until every account
    is linked to its root alone. Rounds grow with the logarithm of the longest chain.
    """
    links = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    before = None
    while True:
        links = materialize(links.distinct(), "account_links")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("account"), F.col("b").alias("root"))
        before = now
        neighbours = links.unionAll(links.select("b", "a"))
        lowest = neighbours.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        raised = neighbours.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = raised.groupBy("a").agg(F.min("b").alias("low"))
        links = raised.join(lowest, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b")).where("a <> b")


def fraud_rings(txns: DataFrame) -> DataFrame:
    """One row per account that a fraudulent transaction links to another, with its ring's totals.

    Only the latest received row of each ``txn_id`` counts, so a withdrawn label links nobody.
    ``ring_id`` is the ring's smallest account by byte order.
    """
    row = F.struct("isFraud", "nameOrig", "nameDest", "amount")
    latest = txns.groupBy("txn_id").agg(F.max_by(row, "received_at").alias("_r")).select("_r.*")
    frauds = latest.where((F.col("isFraud") == 1) & F.col("nameOrig").isNotNull() & F.col("nameDest").isNotNull())
    links = materialize(frauds.select(F.col("nameOrig").alias("a"), F.col("nameDest").alias("b"), nan_to_null("amount").alias("amount")), "fraud_links")
    accounts = links.select(F.explode(F.array("a", "b")).alias("account")).distinct()
    placed = accounts.join(smallest_reachable(links.select("a", "b")), "account", "left")
    placed = placed.select("account", F.coalesce("root", "account").alias("ring_id"))
    sizes = placed.groupBy("ring_id").agg(F.count("*").alias("ring_accounts"))
    money = links.groupBy(F.col("a").alias("account")).agg(F.count("*").alias("n"), F.sum("amount").alias("amount"))
    totals = money.join(placed, "account").groupBy("ring_id").agg(
        F.sum("n").alias("ring_txn_count"), F.coalesce(F.sum("amount"), F.lit(0.0)).alias("ring_amount")
    )
    return placed.join(sizes, "ring_id").join(totals, "ring_id").select("account", "ring_id", "ring_accounts", "ring_txn_count", "ring_amount")
