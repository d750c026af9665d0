"""Multi-report jobs: the monitoring report, the business summary and the phase runner."""

from __future__ import annotations

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.operators import monitoring as m
from txnrisk.operators import quality as q
from txnrisk.operators.totals import log_totals
from txnrisk.plans import detection, ingest
from txnrisk.plans import quality as quality_jobs
from txnrisk.sources.fs import new_run_folder
from txnrisk.sources.reports import read_report, write_report
from txnrisk.sources.tables import job_dir, materialize, read_txns

PHASES = ("audit", "monitoring", "features", "anomaly", "modeling")


def monitoring_reports(txns: DataFrame, totals: DataFrame) -> dict[str, DataFrame]:
    """The fourteen monitoring reports over one log and its ``log_totals``, as lazy frames.

    Only quantiles, label profiles and accounts read the log; eight reports need nothing but the totals.
    """
    return {
        "overall_summary": m.overall_summary(txns, totals),
        "amount_distribution_summary": m.amount_distribution(txns),
        "type_summary": m.type_summary(txns, totals),
        "amount_by_fraud": m.amount_by_fraud(txns, totals),
        "fraud_profile": m.fraud_profile(txns),
        "flag_vs_actual_counts": m.flag_vs_actual_counts(totals),
        "flagged_fraud_evaluation": m.flag_evaluation(totals),
        "flagged_vs_actual_by_type": m.flagged_vs_actual_by_type(totals),
        "origin_account_summary": m.origin_account_summary(txns),
        "destination_account_summary": m.destination_account_summary(txns),
        "hourly_monitoring": m.hourly_monitoring(totals),
        "daily_monitoring": m.daily_monitoring(totals),
        "hourly_type_monitoring": m.type_monitoring(totals, "hour"),
        "daily_type_monitoring": m.type_monitoring(totals, "day"),
    }


LARGE_REPORTS = {"origin_account_summary", "destination_account_summary"}


def monitoring_report(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """Write the fourteen monitoring reports; return the overall summary.

    The per-account reports can be as large as the log and keep their partitions; the
    others are one row per metric, type, label or period and are written as one file.
    """
    out = new_run_folder(output_dir or job_dir(spark, "monitoring_report", data_dir))
    txns = read_txns(spark, data_dir)
    reports = monitoring_reports(txns, materialize(log_totals(txns), "log_totals"))
    for name, df in reports.items():
        write_report(df, out, name, small=name not in LARGE_REPORTS)
    return reports["overall_summary"]


def business_summary(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, detection_dirs: Sequence[str] | None = None
) -> DataFrame:
    """Headline audit, per-type and existing-rule numbers as ``(section, metric, value)``.

    Saved anomaly top-k and model metric reports are appended when they exist.
    """
    out = new_run_folder(output_dir or job_dir(spark, "business_summary", data_dir))
    txns = read_txns(spark, data_dir)
    totals = materialize(log_totals(txns), "log_totals")
    audit = q.audit_summary(txns, totals).where(F.col("metric").isin("row_count", "duplicate_rows", "fraud_count", "fraud_rate"))
    sections = [audit.select(F.lit("audit").alias("section"), "metric", "value")]
    types = m.type_shares(totals).select("type", "txn_count", "fraud_count", "fraud_rate", "share_of_all_txns", "share_of_all_fraud")
    per_type = types.unpivot(
        ["type"], ["txn_count", "fraud_count", "fraud_rate", "share_of_all_txns", "share_of_all_fraud"], "metric", "value"
    )
    sections.append(per_type.select(F.concat(F.lit("type:"), F.col("type")).alias("section"), "metric", F.col("value").cast("double")))
    sections.append(m.flag_evaluation(totals).select(F.lit("existing_rule").alias("section"), "metric", "value"))
    dirs = list(detection_dirs) if detection_dirs is not None else [job_dir(spark, "anomaly_backtest", data_dir), job_dir(spark, "model_backtest", data_dir)]
    for d in dirs:
        topk = read_report(spark, d, "anomaly_topk_summary")
        if topk is not None:
            sections.append(
                topk.unpivot(["top_k"], ["fraud_hits", "precision_at_k", "recall_at_k"], "measure", "value").select(
                    F.lit("anomaly_topk").alias("section"),
                    F.concat(F.col("measure"), F.lit("@"), F.col("top_k").cast("string")).alias("metric"),
                    F.col("value").cast("double"),
                )
            )
        metrics = read_report(spark, d, "model_metrics")
        if metrics is not None:
            value_cols = [c for c in metrics.columns if c != "model"]
            sections.append(
                metrics.select("model", *[F.col(c).cast("double") for c in value_cols])
                .unpivot(["model"], value_cols, "metric", "value")
                .select(F.concat(F.lit("model:"), F.col("model")).alias("section"), "metric", "value")
            )
    result = sections[0]
    for s in sections[1:]:
        result = result.unionByName(s)
    write_report(result, out, "business_summary")
    return result


def run_phases(
    spark: SparkSession,
    data_dir: str,
    phases: Sequence[str] = PHASES,
    output_dir: str | None = None,
    row_limit: int | None = None,
) -> DataFrame:
    """Run one phase or all of them on this session and save their outputs.

    ``row_limit`` applies to the feature build only; audit and monitoring read the whole
    log. The detection phases use the features of the feature phase when it ran before them
    over the whole log. Returns one row per phase with its output folder.
    """
    out = new_run_folder(output_dir or job_dir(spark, "phases", data_dir))
    done, features = [], None
    for phase in phases:
        target = os.path.join(out, phase)
        if phase == "audit":
            quality_jobs.quality_audit(spark, data_dir, target)
        elif phase == "monitoring":
            monitoring_report(spark, data_dir, target)
        elif phase == "features":
            built = ingest.load_or_build_features(spark, data_dir, store=target, row_limit=row_limit)
            features = built if row_limit is None else None
        elif phase == "anomaly":
            detection.anomaly_backtest(spark, data_dir, target, features=features)
        elif phase == "modeling":
            detection.model_backtest(spark, data_dir, target, features=features)
        else:
            raise ValueError(f"unknown phase {phase!r}; expected one of {PHASES}")
        done.append((phase, target))
    return spark.createDataFrame(done, "phase string, output string")
