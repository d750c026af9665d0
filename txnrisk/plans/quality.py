"""Data-quality jobs over the transaction log in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import quality as q
from txnrisk.sources.fs import new_run_folder
from txnrisk.sources.reports import write_report
from txnrisk.sources.tables import job_dir, read_txns


def validation_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    flagged = q.validation_flags(read_txns(spark, data_dir))
    return flagged.select("txn_id", "received_at", *q.FLAG_COLUMNS, "sender_balance_error", "dest_balance_error")


def suspicious_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.suspicious_rows(read_txns(spark, data_dir))


def suspicious_fraud_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.suspicious_fraud_rows(read_txns(spark, data_dir))


def missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.missing_values(read_txns(spark, data_dir))


def duplicate_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.duplicate_rows(read_txns(spark, data_dir))


def flag_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.flag_summary(read_txns(spark, data_dir))


def flags_by_type_and_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.flags_by_type_and_fraud(read_txns(spark, data_dir))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.class_balance(read_txns(spark, data_dir))


def type_risk_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.type_risk_summary(read_txns(spark, data_dir))


def numeric_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.numeric_ranges(read_txns(spark, data_dir))


def describe_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.describe_columns(read_txns(spark, data_dir))


def value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.value_counts(read_txns(spark, data_dir))


def time_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.time_coverage(read_txns(spark, data_dir))


def table_structure(spark: SparkSession, data_dir: str) -> DataFrame:
    return q.table_structure(read_txns(spark, data_dir))


def merge_audit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Audit each arrival day on its own and merge the audits by adding counts."""
    return q.merge_daily_audits(read_txns(spark, data_dir))


def quality_audit(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The six audit reports, written to a new run folder under ``output_dir``; returns the
    audit summary.

    Every report is an aggregate over the log with partial aggregation, reading only the
    columns it needs; only the duplicate count shuffles rows by their content.
    """
    out = new_run_folder(output_dir or job_dir(spark, "quality_audit", data_dir))
    txns = read_txns(spark, data_dir)
    summary = q.audit_summary(txns)
    reports = {
        "audit_summary": summary,
        "missing_values": q.missing_values(txns),
        "duplicate_rows": q.duplicate_rows(txns),
        "flag_summary": q.flag_summary(txns),
        "class_balance": q.class_balance(txns),
        "type_risk_summary": q.type_risk_totals(txns).orderBy(F.desc("fraud_rate"), "type"),
    }
    for name, df in reports.items():
        write_report(df, out, name)
    return summary
