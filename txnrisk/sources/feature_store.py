"""Saved feature tables that are reused only when they match their input and options.

A build writes to a new folder named by a fingerprint of the input rows and the build
options (plus a unique suffix), partitioned by ``day``, with the feature catalog beside
it, and then adds a ``_COMPLETE`` marker holding the fingerprint. A reader trusts a copy
only when the marker exists and matches, so a build stopped part-way is never read as
finished; nothing is overwritten or deleted.
"""

from __future__ import annotations

import hashlib
import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.sources import fs

MARKER = "_COMPLETE"


def input_fingerprint(df: DataFrame, options: dict) -> str:
    """A digest of the row multiset and the options: row count and the sum of row hashes.

    Summing 64-bit row hashes as a decimal ignores row order and partitioning, and counts
    repeated rows (replays) each time. Hashes skip nulls, so where nulls stand is hashed too.
    """
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        F.sum(F.xxhash64(*[F.col(c) for c in df.columns], *[F.col(c).isNull() for c in df.columns]).cast("decimal(38,0)")).alias("h"),
    ).first()
    payload = json.dumps({"n": row["n"], "h": str(row["h"]), "columns": df.columns, "options": options}, sort_keys=True)
    return hashlib.sha256(payload.encode()).hexdigest()[:24]


def new_copy_path(root: str, fingerprint: str) -> str:
    return root.rstrip("/") + f"/features-{fingerprint}-{uuid.uuid4().hex[:8]}"


def is_complete(spark: SparkSession, path: str, fingerprint: str) -> bool:
    text = fs.read_text(spark, path + "/" + MARKER)
    return bool(text) and json.loads(text).get("fingerprint") == fingerprint


def complete_copy(spark: SparkSession, root: str, fingerprint: str) -> str | None:
    """A finished copy built from this fingerprint, if any."""
    for name in sorted(fs.list_names(spark, root)):
        path = f"{root.rstrip('/')}/{name}"
        if name.startswith(f"features-{fingerprint}-") and is_complete(spark, path, fingerprint):
            return path
    return None


def save_features(spark: SparkSession, features: DataFrame, catalog: Callable[[DataFrame], DataFrame], path: str, fingerprint: str) -> None:
    """Write features by day and the ``catalog`` of the written table beside them, then mark the copy complete."""
    features.write.partitionBy("day").parquet(path + "/table")
    catalog(load_features(spark, path, features.columns)).coalesce(1).write.option("header", True).csv(path + "/feature_catalog")
    fs.write_text_atomic(spark, path + "/" + MARKER, json.dumps({"fingerprint": fingerprint}))


def load_features(spark: SparkSession, path: str, columns: list[str]) -> DataFrame:
    return spark.read.parquet(path + "/table").select(*columns)
