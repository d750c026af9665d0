"""Ingestion and table-maintenance jobs: raw CSV lines, deduplication, current versions, features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import cleaning
from txnrisk.operators.catalog import feature_catalog
from txnrisk.operators.features import model_features
from txnrisk.operators.ordering import first_rows
from txnrisk.schema import ARRIVAL_ORDER, VELOCITY_WINDOWS
from txnrisk.sources import csv_lines, feature_store, versions
from txnrisk.sources.fs import new_run_folder
from txnrisk.sources.tables import job_dir, read_lines, read_txns


def scan_head(spark: SparkSession, data_dir: str, n: int = 10_000) -> DataFrame:
    """The first ``n`` rows in arrival order ``(received_at, txn_id)``."""
    return first_rows(read_txns(spark, data_dir), "received_at", ARRIVAL_ORDER, n)


def dedupe_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact duplicates dropped, keeping the first arrival of each identical set."""
    return cleaning.dedupe_txns(read_txns(spark, data_dir))


def clean_txns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicated rows, NaN as NULL, rows missing a required field dropped."""
    return cleaning.clean_txns(read_txns(spark, data_dir))


def latest_txn_versions(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Merge the log into the maintained table of current versions and return that table.

    The whole log is merged as one batch named after its location and content; merging
    the same rows again changes nothing. Buckets that many merges have added to are compacted.
    """
    target = table or job_dir(spark, "current_txns", data_dir)
    txns = read_txns(spark, data_dir)
    batch_id = f"load:{data_dir}:{feature_store.input_fingerprint(txns, {})}"
    versions.merge_batch(spark, txns, target, batch_id=batch_id)
    versions.compact(spark, target)
    return versions.read_current(spark, target)


def ingest_csv_lines(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Parse raw export lines into typed rows, write them and the quarantine, return the rows."""
    out = new_run_folder(output_dir or job_dir(spark, "ingest_csv_lines", data_dir))
    typed, quarantine = csv_lines.parse_lines(read_lines(spark, data_dir))
    paths = csv_lines.write_ingested(typed, quarantine, out)
    return spark.read.parquet(paths["transactions"])


def infer_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.infer_schema(read_lines(spark, data_dir))


def row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    return csv_lines.row_counts(read_lines(spark, data_dir))


def load_or_build_features(
    spark: SparkSession,
    data_dir: str,
    store: str | None = None,
    windows=VELOCITY_WINDOWS,
    row_limit: int | None = None,
    reuse: bool = True,
) -> DataFrame:
    """The feature table, read from a complete saved copy built from the same input rows
    and options, or rebuilt and saved (by day, with the catalog) otherwise."""
    root = store or job_dir(spark, "features", data_dir)
    txns = read_txns(spark, data_dir)
    if row_limit is not None:
        txns = txns.orderBy(*ARRIVAL_ORDER).limit(row_limit)
    options = {"windows": list(windows), "row_limit": row_limit}
    fingerprint = feature_store.input_fingerprint(txns, options)
    built = model_features(txns, windows)
    path = feature_store.complete_copy(spark, root, fingerprint) if reuse else None
    if path is None:
        path = feature_store.new_copy_path(root, fingerprint)
        feature_store.save_features(spark, built, feature_catalog, path, fingerprint)
    return feature_store.load_features(spark, path, built.columns)
