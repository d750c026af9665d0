"""Monitoring jobs over the transaction log in ``data_dir``: where and when fraud concentrates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import monitoring as m
from txnrisk.sources.tables import read_txns


def overall_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Size, fraud, money and time span of the whole log as metric rows."""
    return m.overall_summary(read_txns(spark, data_dir))


def amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact amount percentiles."""
    return m.amount_distribution(read_txns(spark, data_dir))


def approx_amount_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Amount percentiles from a bounded sketch (rank error at most 0.1%)."""
    return m.approx_amount_distribution(read_txns(spark, data_dir))


def type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which transaction types carry the fraud: volume, money, quantiles, rate and shares."""
    return m.type_summary(read_txns(spark, data_dir))


def approx_type_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """``type_summary`` with sketch quantiles (rank error at most 1%)."""
    return m.approx_type_summary(read_txns(spark, data_dir))


def formatted_type_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """``type_summary`` as display text."""
    return m.formatted_type_report(m.type_summary(read_txns(spark, data_dir)))


def amount_by_fraud(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.amount_by_fraud(read_txns(spark, data_dir))


def fraud_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.fraud_profile(read_txns(spark, data_dir))


def flag_vs_actual_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.flag_vs_actual_counts(read_txns(spark, data_dir))


def fraud_share_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.fraud_share_by_type(read_txns(spark, data_dir))


def flag_evaluation(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.flag_evaluation(read_txns(spark, data_dir))


def flagged_vs_actual_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.flagged_vs_actual_by_type(read_txns(spark, data_dir))


def origin_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.origin_account_summary(read_txns(spark, data_dir))


def destination_account_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.destination_account_summary(read_txns(spark, data_dir))


def top_fraud_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.top_fraud_accounts(read_txns(spark, data_dir))


def top_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.top_active_accounts(read_txns(spark, data_dir))


def hourly_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.hourly_monitoring(read_txns(spark, data_dir))


def daily_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.daily_monitoring(read_txns(spark, data_dir))


def daily_monitoring_prior_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.prior_frame_spikes(read_txns(spark, data_dir), "day", 7)


def spike_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.spike_periods(m.hourly_monitoring(read_txns(spark, data_dir)))


def hourly_type_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.type_monitoring(read_txns(spark, data_dir), "hour")


def daily_type_monitoring(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.type_monitoring(read_txns(spark, data_dir), "day")


def log_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return m.log_amount_histogram(read_txns(spark, data_dir))


def rule_by_amount_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where the existing rule catches and misses fraud, by amount band."""
    return m.rule_by_amount_band(read_txns(spark, data_dir))
