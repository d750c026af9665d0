"""An exactly-once sink for streaming aggregates without a table format.

Each micro-batch writes the rows it produced to a new attempt folder,
``<target>/batch_id=<n>/attempt=<id>``; Spark marks a finished attempt with ``_SUCCESS``.
Readers take one finished attempt per batch id, so a batch re-run after a restart is
never counted twice and nothing is overwritten or deleted. Stateful queries emit
absolute values (the current total of a key), so the current table is, per key, the
row of the highest batch id. Spark's checkpoint makes the query resume at the first
batch not committed.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from txnrisk.sources import fs


def batch_writer(target: str, prepare: Callable[[DataFrame, int], DataFrame] | None = None):
    """A ``foreachBatch`` function that writes each batch's rows to its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        rows = prepare(batch, batch_id) if prepare else batch
        rows.write.parquet(f"{target.rstrip('/')}/batch_id={batch_id}/attempt={uuid.uuid4().hex}")

    return write


def finished_attempts(spark: SparkSession, target: str) -> list[str]:
    """One finished attempt folder per batch id (the first by name)."""
    root = target.rstrip("/")
    paths = []
    for batch in sorted(n for n in fs.list_names(spark, root) if n.startswith("batch_id=")):
        done = sorted(
            a for a in fs.list_names(spark, f"{root}/{batch}")
            if a.startswith("attempt=") and fs.exists(spark, f"{root}/{batch}/{a}/_SUCCESS")
        )
        if done:
            paths.append(f"{root}/{batch}/{done[0]}")
    return paths


def has_batches(spark: SparkSession, target: str) -> bool:
    return bool(finished_attempts(spark, target))


def read_batches(spark: SparkSession, target: str, schema: str | None = None) -> DataFrame:
    """All batch rows with their ``batch_id``; empty (with ``schema``) before the first batch."""
    paths = finished_attempts(spark, target)
    if not paths:
        if schema is None:
            raise ValueError(f"no batches written under {target}")
        return spark.createDataFrame([], schema + ", batch_id int")
    return spark.read.option("basePath", target.rstrip("/")).parquet(*paths).drop("attempt")


def latest_per_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key, the row written by the highest batch id (the key's current value)."""
    cols = [c for c in rows.columns if c not in keys and c != "batch_id"]
    latest = rows.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_r"))
    return latest.select(*keys, *[F.col(f"_r.{c}").alias(c) for c in cols])


def earlier_batches(rows: DataFrame, batch_id: int) -> DataFrame:
    return rows.where(F.col("batch_id") < batch_id)


def ranked_latest(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return rows.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")
