"""Whole jobs over a made-up log of 100 active hours, with values worked out by hand.

Every third hour has two transactions: a payment of 10, and a transfer of 20 or, in every tenth
of these hours, a fraud of 1000. The existing rule flags every other fraud.
"""

import os

import pytest
from helpers import txn, txn_frame

from txnrisk.operators import evaluation, features, monitoring, quality
from txnrisk.plans import detection, ingest, pipelines
from txnrisk.plans import features as feature_jobs
from txnrisk.schema import ENGINEERED_FEATURES
from txnrisk.sources import fs


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rows = []
    for i in range(1, 101):
        fraud = int(i % 10 == 0)
        rows.append(txn(2 * i, 3 * i, 10.0, sender=f"C{i % 7}", receiver="M1", type_="PAYMENT"))
        rows.append(txn(2 * i + 1, 3 * i, 1000.0 if fraud else 20.0, sender=f"C{i % 5}", receiver="C9", fraud=fraud, flagged=int(i % 20 == 0)))
    folder = tmp_path_factory.mktemp("log")
    txn_frame(spark, rows).write.parquet(str(folder / "txns.parquet"))
    return str(folder)


@pytest.fixture(scope="module")
def txns(spark, data_dir):
    return spark.read.parquet(data_dir + "/txns.parquet")


def by(df, key, *columns):
    return {r[key]: tuple(r[c] for c in columns) if len(columns) > 1 else r[columns[0]] for r in df.collect()}


def test_first_rows_by_arrival(spark, data_dir):
    assert [r["txn_id"] for r in ingest.scan_head(spark, data_dir, 3).collect()] == [2, 3, 4]


def test_splits_of_both_detectors(spark, data_dir):
    columns = ("row_count", "fraud_count", "min_step", "max_step")
    assert by(detection.anomaly_split_summary(spark, data_dir), "split", *columns) == {"fit": (172, 8, 3, 258), "test": (28, 2, 261, 300)}
    got = by(detection.model_split_summary(spark, data_dir), "split", "row_count", "fraud_count", "fraud_rate")
    assert got == {"train_full": (142, 7, 7 / 142), "train_sample": (142, 7, 7 / 142), "validation": (30, 1, 1 / 30), "test": (28, 2, 2 / 28)}


def test_medians_and_scales_come_from_the_fit_period(spark, data_dir):
    medians = by(detection.median_impute(spark, data_dir), "feature_name", "median")
    assert len(medians) == 32 and (medians["amount"], medians["step"], medians["is_transfer"]) == (15.0, 130.5, 0.5)
    scales = by(detection.standard_scale(spark, data_dir), "feature_name", "mean", "scale")
    mean = (86 * 10 + 78 * 20 + 8 * 1000) / 172
    deviation = ((86 * (10 - mean) ** 2 + 78 * (20 - mean) ** 2 + 8 * (1000 - mean) ** 2) / 172) ** 0.5
    assert scales["amount"] == pytest.approx((mean, deviation)) and scales["oldbalanceOrg"] == (100.0, 1.0)


def test_reports_by_type(txns):
    risk = by(quality.type_risk_summary(txns), "type", "txn_count", "fraud_count", "avg_amount", "median_amount", "fraud_rate")
    assert risk == {"PAYMENT": (100, 0, 10.0, 10.0, 0.0), "TRANSFER": (100, 10, 118.0, 20.0, 0.1)}
    totals = by(quality.type_risk_totals(txns), "type", "txn_count", "fraud_count", "amount_sum", "avg_amount")
    assert totals == {"PAYMENT": (100, 0, 1000.0, 10.0), "TRANSFER": (100, 10, 11800.0, 118.0)}
    flags = {(r["type"], r["isFraud"]): r["flag_dest_is_merchant"] for r in quality.flags_by_type_and_fraud(txns).collect()}
    assert flags == {("PAYMENT", 0): 1.0, ("TRANSFER", 0): 0.0, ("TRANSFER", 1): 0.0}
    rule = by(monitoring.flagged_vs_actual_by_type(txns), "type", "txn_count", "fraud_count", "flagged_count", "fraud_rate", "flag_rate")
    assert rule == {"PAYMENT": (100, 0, 0, 0.0, 0.0), "TRANSFER": (100, 10, 5, 0.1, 0.05)}
    text = by(monitoring.formatted_type_report(monitoring.type_summary(txns)), "type", "txn_count", "total_amount", "fraud_rate", "share_of_all_fraud")
    assert text == {"PAYMENT": ("100", "$1,000.00", "0.00%", "0.00%"), "TRANSFER": ("100", "$11,800.00", "10.00%", "100.00%")}


def test_fraud_against_other_rows(txns):
    labels = sorted(tuple(r)[1:] for r in monitoring.amount_by_fraud(txns).collect())
    assert labels == [(10, 1000.0, 1000.0, 1000.0, 1000.0, 10000.0), (190, pytest.approx(2800 / 190), 10.0, 20.0, 20.0, 2800.0)]
    rule = by(monitoring.flag_evaluation(txns), "metric", "value")
    assert (rule["true_positives"], rule["false_negatives"], rule["true_negatives"]) == (5, 5, 190)
    assert (rule["precision"], rule["recall"], rule["alert_rate"]) == (1.0, 0.5, 0.025)
    approximate = by(monitoring.approx_amount_distribution(txns), *monitoring.approx_amount_distribution(txns).columns[:2])
    assert {10.0, 1000.0} <= set(approximate.values())


def test_accounts_and_periods(txns):
    got = by(monitoring.destination_account_summary(txns), "nameDest", "txn_count", "total_received", "fraud_count", "first_step", "active_span_steps")
    assert got == {"M1": (100, 1000.0, 0, 3, 297), "C9": (100, 11800.0, 10, 3, 297)}
    hours = {(r["hour"], r["type"]): (r["txn_count"], r["fraud_count"], r["total_amount"]) for r in monitoring.type_monitoring(txns, "hour").collect()}
    assert len(hours) == 200 and hours[30, "TRANSFER"] == (1, 1, 1000.0)
    days = {(r["day"], r["type"]): (r["txn_count"], r["fraud_count"], r["total_amount"]) for r in monitoring.type_monitoring(txns, "day").collect()}
    assert len(days) == 26 and days[0, "PAYMENT"] == (8, 0, 80.0) and days[1, "TRANSFER"] == (8, 1, 1140.0)
    # One fraud after 23 quiet hours stands over three deviations above the mean.
    spikes = monitoring.spike_periods(monitoring.hourly_monitoring(txns.where("isFraud = 0 OR step = 90"))).collect()
    assert [(r["hour"], r["fraud_count"], r["fraud_count_spike_flag"], r["fraud_rate_spike_flag"]) for r in spikes] == [(90, 1, True, True)]


def test_column_descriptions(txns):
    got = {(r["column"], r["statistic"]): r["text_value"] if r["value"] is None else r["value"] for r in quality.describe_columns(txns).collect()}
    amount = {k: got["amount", k] for k in ("count", "mean", "min", "25%", "50%", "75%", "max")}
    assert amount == {"count": 200, "mean": 64.0, "min": 10.0, "25%": 10.0, "50%": 15.0, "75%": 20.0, "max": 1000.0}
    assert {k: got["nameDest", k] for k in ("count", "unique", "top", "freq")} == {"count": 200, "unique": 2, "top": "C9", "freq": 100}


def test_feature_health_and_catalog(spark, data_dir, txns):
    health = by(features.feature_health(features.model_features(txns)), "feature_name", "null_rate", "infinite_count")
    # Seven senders and two receivers have a first row.
    assert set(health) == set(ENGINEERED_FEATURES)
    assert health["orig_prev_step"] == (7 / 200, 0) and health["dest_prev_step"] == (2 / 200, 0) and health["orig_txn_count_prior"] == (0.0, 0)
    catalog = by(feature_jobs.feature_catalog(spark, data_dir), "feature_name", "null_rate", "safe_for_modeling")
    assert catalog["orig_prev_step"] == (7 / 200, True) and catalog["orig_balance_drop"] == (0.0, False)


def test_leaderboard_puts_missing_measures_last(spark):
    rows = [("a", None, None, 0.0), ("b", 0.5, 0.7, 0.1), ("c", 0.5, 0.8, 0.1), ("d", 0.9, 0.1, 0.1)]
    metrics = spark.createDataFrame(rows, "model string, average_precision double, roc_auc double, f1 double")
    assert by(evaluation.model_leaderboard(metrics), "model", "rank") == {"d": 1, "c": 2, "b": 3, "a": 4}


def test_phases_save_their_outputs(spark, data_dir, tmp_path):
    done = by(pipelines.run_phases(spark, data_dir, ("audit", "features"), str(tmp_path)), "phase", "output")
    assert list(done) == ["audit", "features"] and all(fs.exists(spark, path) for path in done.values())
    with pytest.raises(ValueError):
        pipelines.run_phases(spark, data_dir, ("unknown",), str(tmp_path))
