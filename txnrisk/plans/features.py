"""Feature jobs over the transaction log in ``data_dir``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from txnrisk.operators import catalog as c
from txnrisk.operators import cleaning, evaluation, labels, money_trail, mules, rings
from txnrisk.operators import features as f
from txnrisk.schema import ENGINEERED_FEATURES, MODEL_FEATURES
from txnrisk.sources.fs import new_run_folder
from txnrisk.sources.reports import write_report
from txnrisk.sources.tables import job_dir, materialize, read_risk_periods, read_table, read_txns


def model_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every transaction with time helpers, history, balance ratios and sender velocity."""
    return f.model_features(read_txns(spark, data_dir))


def sender_history(spark: SparkSession, data_dir: str) -> DataFrame:
    txns = read_txns(spark, data_dir)
    return f.sender_history_view(f.add_sender_history(txns))


def destination_history(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f.add_destination_history(read_txns(spark, data_dir))
    return out.select(
        "txn_id", "received_at", "step", "nameDest", "amount", "dest_txn_count_prior", "dest_amount_prior_sum",
        "dest_avg_amount_prior", "dest_prev_step", "dest_time_since_prev", "amount_vs_dest_prior_avg",
    )


def sender_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f.add_sender_velocity(read_txns(spark, data_dir))
    return out.select("txn_id", "received_at", "step", "nameOrig", *f.velocity_columns())


def sender_velocity_clock(spark: SparkSession, data_dir: str) -> DataFrame:
    out = f.add_sender_velocity_clock(read_txns(spark, data_dir))
    cols = []
    for w in (1, 6, 24):
        cols += [f"orig_txn_count_prev_{w}h", f"orig_amount_sum_prev_{w}h"]
    return out.select("txn_id", "received_at", "step", "nameOrig", *cols)


def repeat_account_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return f.repeat_account_rows(read_txns(spark, data_dir))


def period_context(spark: SparkSession, data_dir: str) -> DataFrame:
    return f.period_context(read_txns(spark, data_dir), read_risk_periods(spark, data_dir))


def feature_health(spark: SparkSession, data_dir: str) -> DataFrame:
    return f.feature_health(f.model_features(read_txns(spark, data_dir)))


def feature_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    return c.feature_catalog(f.model_features(read_txns(spark, data_dir)))


def mule_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Receivers of fraudulent transfers that cash the money out, by fraud money received."""
    return mules.mule_accounts(read_txns(spark, data_dir))


def fraud_rings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that fraudulent transactions connect, grouped so that a whole ring can be worked at once."""
    return rings.fraud_rings(read_txns(spark, data_dir))


def stolen_money_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accounts that stolen money may have reached over any number of transfers, and their cash-outs since."""
    return money_trail.stolen_money_trail(read_txns(spark, data_dir))


def label_maturity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How long to wait before training on fraud labels: the share known by each age in days."""
    return labels.label_maturity(read_txns(spark, data_dir))


def feature_separation(spark: SparkSession, data_dir: str) -> DataFrame:
    """How well each model feature alone separates fraud from other transactions."""
    base = [c for c in MODEL_FEATURES if c not in ENGINEERED_FEATURES]
    return evaluation.feature_separation(f.model_features(read_txns(spark, data_dir)), [*ENGINEERED_FEATURES, *base])


def modelling_table(spark: SparkSession, data_dir: str, output_dir: str | None = None) -> DataFrame:
    """The table that models read, from the cleaned log; written with its feature catalog beside it."""
    out = new_run_folder(output_dir or job_dir(spark, "modelling_table", data_dir))
    # The history features read the clean rows several times.
    clean = materialize(cleaning.clean_txns(read_table(spark, data_dir, "txns")), "clean_txns")
    f.modelling_table(clean, read_risk_periods(spark, data_dir)).write.parquet(f"{out}/features")
    table = spark.read.parquet(f"{out}/features")
    write_report(c.feature_catalog(table), out, "feature_catalog")
    return table
