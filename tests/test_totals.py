"""The totals table and the reports that follow from it."""

from txnrisk.operators import monitoring
from txnrisk.operators.totals import log_totals
from txnrisk.plans.pipelines import monitoring_reports

FROM_TOTALS = {
    "flag_vs_actual_counts",
    "flagged_fraud_evaluation",
    "flagged_vs_actual_by_type",
    "hourly_monitoring",
    "daily_monitoring",
    "hourly_type_monitoring",
    "daily_type_monitoring",
}

LOG = "step int, type string, amount double, isFraud int, isFlaggedFraud int, nameOrig string, nameDest string, oldbalanceOrg double, newbalanceOrig double, oldbalanceDest double, newbalanceDest double"


def made_up_log(spark, steps):
    rows = []
    for i, step in enumerate(steps):
        amount = None if i % 7 == 3 else float("nan") if i % 11 == 5 else i * 1.25
        rows.append((step, [None, "TRANSFER", "CASH_OUT"][i % 3], amount, int(i % 4 == 1), int(i % 8 == 1), "C1", "C2", 1.0, 0.0, 0.0, 1.0))
    return spark.createDataFrame(rows, LOG)


def values(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def test_totals_count_nulls_and_skip_missing_amounts(spark):
    rows = [(1, "A", 2.0, 1, 0), (1, "A", float("nan"), 1, 0), (1, "A", None, 1, 0), (None, None, 3.0, 0, 1)]
    totals = log_totals(spark.createDataFrame(rows, "step int, type string, amount double, isFraud int, isFlaggedFraud int"))
    assert values(totals) == [(1, "A", 1, 0, 3, 1, 2.0), (None, None, 0, 1, 1, 1, 3.0)]


def test_totals_of_separate_logs_give_the_reports_of_both(spark):
    steps = [1, 2, 2, 30, None, 31, 49, 50, 50, 74] * 6
    first, second = made_up_log(spark, steps), made_up_log(spark, steps[:23])
    stacked = log_totals(first).unionByName(log_totals(second))
    whole = first.unionByName(second)
    for name in ("overall_summary", "type_summary", "amount_by_fraud", *FROM_TOTALS):
        assert values(monitoring_reports(whole, stacked)[name]) == values(monitoring_reports(whole, whole)[name]), name


def test_reports_from_totals_never_read_the_log(spark, tmp_path):
    path = str(tmp_path / "log")
    made_up_log(spark, range(1, 60)).write.parquet(path)
    log = spark.read.parquet(path)
    saved = str(tmp_path / "totals")
    log_totals(log).write.parquet(saved)
    reports = monitoring_reports(log, spark.read.parquet(saved))
    for name in FROM_TOTALS:
        assert all(saved in file for file in reports[name].inputFiles()), name


def test_an_empty_log_has_no_periods_and_zero_counts(spark):
    empty = made_up_log(spark, [1]).limit(0)
    assert monitoring.hourly_monitoring(empty).count() == 0
    found = {r.metric: r.value for r in monitoring.overall_summary(empty).collect()}
    assert found["total_transactions"] == found["total_amount"] == 0 and found["average_amount"] is None
