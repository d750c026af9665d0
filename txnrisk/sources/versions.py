"""A maintained table of current transactions: the latest received version of each txn_id.

A batch adds its own latest versions and neither reads nor rewrites others (``merge_on_read``).
Readers take the latest version per id, a maximum, so batches may arrive in any order, and
``compact`` drops superseded versions later. Manifests are numbered files, each added once and
never replaced; the highest is current. Until it is added the table stays as it was, so a stop at
any moment loses nothing. A batch already in the manifest is skipped.
"""

from __future__ import annotations

import json
import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.schema import TXN_COLUMNS, TXN_SCHEMA
from txnrisk.sources import fs, merge_on_read

#: Hash buckets of a new table, write tasks of each, and folders of a bucket from which it is rewritten.
BUCKETS, TASKS_PER_BUCKET, MOST_FOLDERS = 64, 8, 8


def latest_versions(df: DataFrame) -> DataFrame:
    """Per txn_id the row with the latest ``received_at``.

    Versions received at the same instant are ordered by their content (NULL lowest), so
    every merge picks the same one.
    """
    order = F.struct("received_at", *[c for c in TXN_COLUMNS if c not in ("txn_id", "received_at")])
    latest = df.groupBy("txn_id").agg(F.max_by(F.struct(*TXN_COLUMNS), order).alias("_r"))
    return latest.select("_r.*")


def _manifests(table: str) -> str:
    return table.rstrip("/") + "/_manifests"


def read_manifest(spark: SparkSession, table: str) -> dict:
    text = fs.read_latest_version(spark, _manifests(table))
    return json.loads(text) if text else {"batches": [], "buckets": {}, "version": 0}


def _commit(spark: SparkSession, table: str, manifest: dict) -> None:
    manifest["version"] += 1
    fs.write_versioned(spark, _manifests(table), manifest["version"], json.dumps(manifest, sort_keys=True))


def _new_folder(manifest: dict, name: str) -> str:
    return f"g{manifest['version'] + 1:06d}-{uuid.uuid4().hex[:8]}-" + re.sub(r"[^A-Za-z0-9_.-]", "_", name)[:80]


def read_current(spark: SparkSession, table: str) -> DataFrame:
    """The maintained table, or an empty frame before the first merge."""
    current = merge_on_read.read_rows(spark, table, read_manifest(spark, table)["buckets"], latest_versions)
    return spark.createDataFrame([], TXN_SCHEMA) if current is None else current.select(*TXN_COLUMNS)


def merge_batch(
    spark: SparkSession, batch: DataFrame, table: str, batch_id: str, buckets: int = BUCKETS, tasks_per_bucket: int = TASKS_PER_BUCKET
) -> bool:
    """Add one batch to the table; returns False when the batch was merged before.

    The first batch fixes the number of ``buckets``, each written by up to ``tasks_per_bucket`` tasks.
    """
    manifest = read_manifest(spark, table)
    if batch_id in manifest["batches"]:
        return False
    buckets = manifest.setdefault("bucket_count", buckets)
    incoming = latest_versions(batch.select(*TXN_COLUMNS))
    merge_on_read.add_rows(incoming, table, _new_folder(manifest, batch_id), manifest["buckets"], "txn_id", buckets, tasks_per_bucket)
    manifest["batches"].append(batch_id)
    _commit(spark, table, manifest)
    return True


def compact(spark: SparkSession, table: str, most: int = MOST_FOLDERS) -> int:
    """Drop superseded versions from buckets that more than ``most`` batches have added to; returns their number."""
    manifest = read_manifest(spark, table)
    done = merge_on_read.compact(
        spark, table, _new_folder(manifest, "compacted"), manifest["buckets"], latest_versions, "txn_id", manifest.get("bucket_count", BUCKETS), most
    )
    if done:
        _commit(spark, table, manifest)
    return done
