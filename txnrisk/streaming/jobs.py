"""Structured Streaming jobs over arriving transactions.

Every job takes a streaming DataFrame of transactions (any source with the log's
columns), a checkpoint location and a target folder, and returns the started query.
Aggregating jobs keep their totals in Spark's state store (restored from the checkpoint
on restart) and emit the updated keys' absolute values in ``update`` mode to a
``changelog`` sink; each job has a reader for its current result.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.expressions import is_missing, nan_to_null, safe_divide
from txnrisk.operators.quality import FLAG_COLUMNS, finish_audit_counters, flag_expressions
from txnrisk.schema import SOURCE_COLUMNS, TXN_SCHEMA
from txnrisk.streaming import changelog

# Hour 1 starts at this instant; step s ends ``s`` hours later.
STEP_ORIGIN = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def txn_stream(spark: SparkSession, path: str, files_per_batch: int = 1) -> DataFrame:
    """Transactions landing as Parquet files under ``path``, oldest files first."""
    return (
        spark.readStream.schema(TXN_SCHEMA)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("recursiveFileLookup", "true")
        .parquet(path)
    )


def _start(df: DataFrame, target: str, checkpoint: str, mode: str, name: str, prepare=None, available_now=True) -> StreamingQuery:
    writer = df.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).queryName(name)
    writer = writer.foreachBatch(changelog.batch_writer(target, prepare))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# ---------------------------------------------------------------- hourly totals


def hourly_totals_stream(txns: DataFrame) -> DataFrame:
    amount = nan_to_null(F.col("amount"))
    fraud = F.col("isFraud") == 1
    return txns.where(F.col("step").isNotNull()).groupBy("step").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.coalesce(fraud, F.lit(False))).alias("fraud_count"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.sum(F.when(fraud, amount)), F.lit(0.0)).alias("fraud_amount"),
    )


def start_hourly_totals(txns: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-step totals; a row arriving days late still updates its step's totals."""
    return _start(hourly_totals_stream(txns), target, checkpoint, "update", "hourly_totals", available_now=available_now)


def read_hourly_totals(spark: SparkSession, target: str) -> DataFrame:
    schema = "step int, txn_count bigint, fraud_count bigint, total_amount double, fraud_amount double"
    return changelog.latest_per_key(changelog.read_batches(spark, target, schema), ["step"])


def late_cutoff_stream(txns: DataFrame, lateness_hours: int = 24, origin: dt.datetime = STEP_ORIGIN) -> DataFrame:
    """Per-step totals of rows received within ``lateness_hours`` of their step's end.

    The rule is per row (arrival time against the step's end), so it does not depend on
    how rows are batched; rows past it are counted in ``late_dropped`` instead.
    """
    step_end = F.timestamp_seconds(F.lit(int(origin.timestamp())) + F.col("step").cast("long") * 3600)
    on_time = F.col("received_at") <= step_end + F.expr(f"INTERVAL {int(lateness_hours)} HOURS")
    amount = nan_to_null(F.col("amount"))
    fraud = F.coalesce(F.col("isFraud") == 1, F.lit(False))
    return txns.where(F.col("step").isNotNull()).groupBy("step").agg(
        F.count_if(on_time).alias("txn_count"),
        F.count_if(on_time & fraud).alias("fraud_count"),
        F.coalesce(F.sum(F.when(on_time, amount)), F.lit(0.0)).alias("total_amount"),
        F.coalesce(F.sum(F.when(on_time & fraud, amount)), F.lit(0.0)).alias("fraud_amount"),
        F.count_if(~on_time).alias("late_dropped"),
    )


def start_hourly_totals_late_cutoff(
    txns: DataFrame, target: str, checkpoint: str, lateness_hours: int = 24, available_now: bool = True
) -> StreamingQuery:
    return _start(late_cutoff_stream(txns, lateness_hours), target, checkpoint, "update", "hourly_totals_late_cutoff", available_now=available_now)


def read_hourly_totals_late_cutoff(spark: SparkSession, target: str) -> DataFrame:
    schema = "step int, txn_count bigint, fraud_count bigint, total_amount double, fraud_amount double, late_dropped bigint"
    return changelog.latest_per_key(changelog.read_batches(spark, target, schema), ["step"])


# ---------------------------------------------------------------- sender summary


def sender_totals_stream(txns: DataFrame) -> DataFrame:
    amount = nan_to_null(F.col("amount"))
    return txns.where(F.col("nameOrig").isNotNull()).groupBy("nameOrig").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("total_sent"),
        F.count(amount).alias("amount_count"),
        F.count_if(F.coalesce(F.col("isFraud") == 1, F.lit(False))).alias("fraud_count"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )


def start_sender_summary(txns: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Per-sender totals upserted each batch; a late row may lower ``first_step``."""
    return _start(sender_totals_stream(txns), target, checkpoint, "update", "sender_summary", available_now=available_now)


def read_sender_summary(spark: SparkSession, target: str) -> DataFrame:
    schema = "nameOrig string, txn_count bigint, total_sent double, amount_count bigint, fraud_count bigint, first_step int, last_step int"
    cur = changelog.latest_per_key(changelog.read_batches(spark, target, schema), ["nameOrig"])
    return cur.select(
        "nameOrig",
        "txn_count",
        "total_sent",
        F.when(F.col("amount_count") > 0, F.col("total_sent") / F.col("amount_count")).alias("avg_amount"),
        "fraud_count",
        "first_step",
        "last_step",
        safe_divide("fraud_count", "txn_count").alias("fraud_rate"),
        (F.col("last_step") - F.col("first_step")).alias("active_span_steps"),
    )


# ---------------------------------------------------------------- rule alerts


ALERT_COLUMNS = ["txn_id", "step", "type", "amount", "nameOrig", "nameDest", "isFraud", "received_at"]


def start_rule_alerts(txns: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """One alert per flagged txn_id: its earliest-received flagged row, emitted once.

    Each batch keeps its earliest flagged row per id and drops ids alerted by an earlier
    batch; a re-run batch sees the same earlier batches and writes the same rows.
    """
    spark = txns.sparkSession
    schema = "txn_id bigint, step int, type string, amount double, nameOrig string, nameDest string, isFraud int, received_at timestamp"

    def prepare(batch: DataFrame, batch_id: int) -> DataFrame:
        flagged = batch.where(F.col("isFlaggedFraud") == 1)
        first = flagged.groupBy("txn_id").agg(F.min_by(F.struct(*ALERT_COLUMNS), "received_at").alias("_r")).select("_r.*")
        seen = changelog.earlier_batches(changelog.read_batches(spark, target, schema), batch_id).select("txn_id")
        return first.join(seen, "txn_id", "left_anti")

    return _start(txns, target, checkpoint, "append", "rule_alerts", prepare=prepare, available_now=available_now)


def read_rule_alerts(spark: SparkSession, target: str) -> DataFrame:
    schema = "txn_id bigint, step int, type string, amount double, nameOrig string, nameDest string, isFraud int, received_at timestamp"
    rows = changelog.read_batches(spark, target, schema)
    earliest = rows.groupBy("txn_id").agg(F.min_by(F.struct(*ALERT_COLUMNS[1:]), "received_at").alias("_r"))
    return earliest.select("txn_id", *[F.col(f"_r.{c}").alias(c) for c in ALERT_COLUMNS[1:]])


# ---------------------------------------------------------------- quality audit


def audit_counter_stream(txns: DataFrame) -> DataFrame:
    """All additive audit counters per ``(type, isFraud)``: the group count stays small."""
    exprs = flag_expressions()
    types = dict(txns.dtypes)
    amount = nan_to_null(F.col("amount"))
    return txns.groupBy("type", "isFraud").agg(
        F.count(F.lit(1)).alias("rows"),
        F.coalesce(F.sum(amount), F.lit(0.0)).alias("amount_sum"),
        *[F.count_if(is_missing(c, types[c] in ("double", "float"))).alias(f"missing__{c}") for c in SOURCE_COLUMNS],
        *[F.count_if(exprs[f]).alias(f"flag__{f}") for f in FLAG_COLUMNS],
    )


def distinct_content_stream(txns: DataFrame) -> DataFrame:
    """The number of distinct rows by source content; the dedupe state holds each content once."""
    return txns.select(*SOURCE_COLUMNS).dropDuplicates(SOURCE_COLUMNS).groupBy().agg(F.count(F.lit(1)).alias("distinct_rows"))


def start_quality_audit(txns: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> list[StreamingQuery]:
    """Two queries: counters per ``(type, isFraud)`` and the distinct-content count."""
    counters = _start(audit_counter_stream(txns), f"{target}/counters", f"{checkpoint}/counters", "update", "audit_counters", available_now=available_now)
    distinct = _start(
        distinct_content_stream(txns).withColumn("_one", F.lit(1)), f"{target}/distinct", f"{checkpoint}/distinct",
        "update", "audit_distinct", available_now=available_now,
    )
    return [counters, distinct]


def read_quality_audit(spark: SparkSession, target: str) -> DataFrame:
    """The audit as ``(report, item, measure, value)`` rows, duplicates included."""
    groups = changelog.latest_per_key(changelog.read_batches(spark, f"{target}/counters"), ["type", "isFraud"])
    missing = [f"missing__{c}" for c in SOURCE_COLUMNS]
    flags = [f"flag__{f}" for f in FLAG_COLUMNS]
    totals = groups.agg(F.sum("rows").cast("double").alias("rows__all"), *[F.sum(c).cast("double").alias(c) for c in missing + flags])
    scalars = totals.unpivot([], ["rows__all", *missing, *flags], "_key", "value").select(
        F.split("_key", "__").getItem(0).alias("report"),
        F.split("_key", "__").getItem(1).alias("item"),
        F.lit("count").alias("measure"),
        "value",
    )
    classes = groups.groupBy("isFraud").agg(F.sum("rows").cast("double").alias("value")).select(
        F.lit("class").alias("report"), F.col("isFraud").cast("string").alias("item"), F.lit("count").alias("measure"), "value"
    )
    typed = groups.where(F.col("type").isNotNull()).groupBy("type").agg(
        F.sum("rows").cast("double").alias("txn_count"),
        F.sum(F.when(F.col("isFraud") == 1, F.col("rows")).otherwise(0)).cast("double").alias("fraud_count"),
        F.sum("amount_sum").alias("amount_sum"),
    )
    types_long = typed.unpivot(["type"], ["txn_count", "fraud_count", "amount_sum"], "measure", "value").select(
        F.lit("type").alias("report"), F.col("type").alias("item"), "measure", "value"
    )
    counters = scalars.unionByName(classes).unionByName(types_long)
    audit = finish_audit_counters(counters)
    distinct = changelog.latest_per_key(changelog.read_batches(spark, f"{target}/distinct"), ["_one"])
    rows_total = totals.select(F.col("rows__all").alias("_rows"), F.lit(1).alias("_one"))
    dups = distinct.join(rows_total, "_one").select(
        F.lit("duplicates").alias("report"), F.lit("all").alias("item"), F.lit("count").alias("measure"),
        (F.col("_rows") - F.col("distinct_rows")).cast("double").alias("value"),
    )
    return audit.unionByName(dups)
