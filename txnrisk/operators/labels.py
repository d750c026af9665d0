"""How fraud labels settle after a transaction arrives."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.expressions import safe_divide

DAY_MICROS = 24 * 3600 * 1_000_000


def label_maturity(txns: DataFrame, max_age_days: int = 30) -> DataFrame:
    """For each age in days, how many transactions' labels were already what they end up as.

    A label holds from the arrival of its row to that of the next row of the ``txn_id``; of rows
    that arrive together, fraud wins. Each label is turned into the range of ages at which it
    holds, and equal ranges are counted before they are spread over the ages.
    """
    # One exchange by id serves the grouping and the windows.
    rows = txns.select("txn_id", "received_at", "isFraud").repartition("txn_id")
    labels = rows.groupBy("txn_id", "received_at").agg(F.max((F.col("isFraud") == 1).cast("int")).alias("label"))
    whole = Window.partitionBy("txn_id")
    age = F.unix_micros("received_at") - F.unix_micros(F.min("received_at").over(whole))
    aged = labels.withColumns({"age": age, "final": F.max_by("label", "received_at").over(whole)})
    until = F.lead("age").over(whole.orderBy("received_at"))
    ranges = aged.select(
        "label",
        "final",
        F.ceil(F.col("age") / DAY_MICROS).alias("first_day"),
        F.least(F.coalesce(F.ceil(until / DAY_MICROS), F.lit(max_age_days + 1)), F.lit(max_age_days + 1)).alias("end_day"),
    ).where((F.col("label") + F.col("final") > 0) & (F.col("first_day") < F.col("end_day")))
    counted = ranges.groupBy("label", "final", "first_day", "end_day").agg(F.count("*").alias("n"))
    by_day = counted.withColumn("age_days", F.explode(F.sequence("first_day", F.col("end_day") - 1)))
    cases = {"fraud_known": (1, 1), "fraud_unknown": (0, 1), "fraud_withdrawn": (1, 0)}
    sums = by_day.groupBy("age_days").agg(
        *[F.sum(F.when((F.col("label") == label) & (F.col("final") == final), F.col("n"))).alias(name) for name, (label, final) in cases.items()]
    )
    ages = txns.sparkSession.range(max_age_days + 1).select(F.col("id").alias("age_days"))
    out = ages.join(sums, "age_days", "left").select(F.col("age_days").cast("int").alias("age_days"), *[F.coalesce(c, F.lit(0)).alias(c) for c in cases])
    return out.withColumn("known_share", safe_divide("fraud_known", F.col("fraud_known") + F.col("fraud_unknown"))).orderBy("age_days")
