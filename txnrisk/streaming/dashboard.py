"""A small table of totals per period and type that follows corrections, so that a dashboard never reads the log."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from txnrisk.functions.expressions import nan_to_null
from txnrisk.schema import TXN_COLUMNS
from txnrisk.sources import versions
from txnrisk.sources.tables import materialize
from txnrisk.streaming import changelog

KEYS = ["period_kind", "period_value", "type"]
MEASURES = ["txn_count", "fraud_count", "flagged_count", "caught_count", "total_amount", "fraud_amount"]
#: Money is added up as decimals, so that taking an amount off again leaves nothing behind.
MONEY = "decimal(38,6)"
TOTALS_SCHEMA = "period_kind string, period_value int, type string, " + ", ".join(
    f"{m} {MONEY if m.endswith('amount') else 'bigint'}" for m in MEASURES
)


def _add_up(rows: DataFrame, keys: list[str]) -> DataFrame:
    return rows.groupBy(*keys).agg(*[F.sum(m).cast(MONEY if m.endswith("amount") else "bigint").alias(m) for m in MEASURES])


def period_totals(txns: DataFrame, sign: int = 1) -> DataFrame:
    """Totals of ``txns`` by step, day and altogether, for each type and for all (null), times ``sign``.

    Rows without a step count only altogether, those without a type only for all types.
    """
    fraud, flagged = (F.coalesce((F.col(c) == 1).cast("int"), F.lit(0)) for c in ("isFraud", "isFlaggedFraud"))
    amount = F.coalesce(nan_to_null("amount").try_cast(MONEY), F.lit(0).cast(MONEY))
    values = dict(zip(MEASURES, [F.lit(1), fraud, flagged, fraud * flagged, amount, amount * fraud]))
    by_step = _add_up(txns.select("step", "type", *[(v * sign).alias(m) for m, v in values.items()]), ["step", "type"])
    day = F.floor((F.col("step") - 1) / 24).cast("int")
    periods = [F.struct(F.lit(kind).alias("period_kind"), value.alias("period_value")) for kind, value in (("all", F.lit(0)), ("step", F.col("step")), ("day", day))]
    of_period = by_step.select("type", *MEASURES, F.inline(F.when(F.col("step").isNull(), F.array(periods[0])).otherwise(F.array(*periods))))
    types = F.when(F.col("type").isNull(), F.array("type")).otherwise(F.array("type", F.lit(None).cast("string")))
    return _add_up(of_period.withColumn("type", F.explode(types)), KEYS)


def start_dashboard_totals(txns: DataFrame, target: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Keep the totals current: a correction replaces what its transaction added, a replay adds nothing.

    Each batch looks up the earlier versions of its own transactions, and writes the totals anew with
    the difference. Its transactions join the table of current ones last: a batch found there is done,
    and one that stopped before is repeated from the same state.
    """
    spark = txns.sparkSession
    current = f"{target.rstrip('/')}/transactions"

    def write(batch: DataFrame, batch_id: int) -> None:
        name = f"batch-{batch_id}"
        if name in versions.read_manifest(spark, current)["batches"]:
            return
        new = materialize(versions.latest_versions(batch.select(*TXN_COLUMNS)), "dashboard_batch")
        old = versions.read_current(spark, current).join(new.select("txn_id"), "txn_id", "left_semi").select(*TXN_COLUMNS)
        old = materialize(old, "dashboard_replaced")
        change = period_totals(versions.latest_versions(old.unionByName(new))).unionByName(period_totals(old, -1))
        totals = _add_up(_totals_before(spark, target, batch_id).unionByName(change), KEYS).where("txn_count > 0")
        totals.coalesce(1).write.parquet(f"{target.rstrip('/')}/totals/batch_id={batch_id}/attempt={uuid.uuid4().hex}")
        versions.merge_batch(spark, new, current, name)

    writer = txns.writeStream.option("checkpointLocation", checkpoint).queryName("dashboard_totals").foreachBatch(write)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()


def _totals_before(spark: SparkSession, target: str, batch_id: int | None = None) -> DataFrame:
    """The totals that the last batch, or the last before ``batch_id``, has written."""
    rows = changelog.read_batches(spark, f"{target.rstrip('/')}/totals", TOTALS_SCHEMA)
    # A batch without any totals leaves a folder without rows, so the batch is found by its folder.
    done = [int(path.split("/batch_id=")[1].split("/")[0]) for path in changelog.finished_attempts(spark, f"{target.rstrip('/')}/totals")]
    last = max((b for b in done if batch_id is None or b < batch_id), default=-1)
    return rows.where(F.col("batch_id") == last).select(*KEYS, *MEASURES)


def read_dashboard_totals(spark: SparkSession, target: str) -> DataFrame:
    totals = _totals_before(spark, target)
    return totals.withColumns({m: F.col(m).cast("double") for m in MEASURES if m.endswith("amount")})
