import pytest

from txnrisk.operators import evaluation as ev

SCORES = [(0.9, 1), (0.8, 0), (0.8, 1), (0.4, 0), (0.3, 1), (0.1, 0)]


def _scored(spark, pairs, model="m"):
    rows = [(model, i, i, label, float(score)) for i, (score, label) in enumerate(pairs)]
    return spark.createDataFrame(rows, "model string, txn_id long, step int, isFraud int, score double")


def test_decile_sizes(spark):
    n = 89_458
    df = spark.range(n).selectExpr("'m' AS model", "id AS txn_id", "CAST(id % 100 AS INT) AS step", "0 AS isFraud", "rand(3) AS score")
    sizes = {r["alert_decile"]: r["txn_count"] for r in ev.alert_deciles(df).collect()}
    assert sizes["D4"] == 8945 and sizes["D7"] == 8945
    assert all(v == 8946 for k, v in sizes.items() if k not in ("D4", "D7"))


def test_decile_of_one_row(spark):
    df = _scored(spark, [(0.5, 1)])
    rows = ev.alert_deciles(df).collect()
    assert [(r["alert_decile"], r["txn_count"]) for r in rows] == [("D1", 1)]


def test_top_alerts_ranks_ties_by_step_then_id(spark):
    df = _scored(spark, [(0.5, 0), (0.5, 1), (0.9, 0)])
    ranks = [(r["anomaly_rank"], r["txn_id"]) for r in ev.top_alerts(df, 2).orderBy("anomaly_rank").collect()]
    assert ranks == [(1, 2), (2, 0)]


def test_top_rows_of_a_group_in_many_buckets(spark):
    df = spark.range(3000).selectExpr("'m' AS model", "id AS txn_id", "1 AS step", "0 AS isFraud", "CAST(id * 7919 % 1000 AS double) AS score")
    expected = sorted(((-(i * 7919 % 1000), i) for i in range(3000)))[:1200]
    got = [(-r["score"], r["txn_id"]) for r in ev.top_alerts(df, 1200).orderBy("anomaly_rank").collect()]
    assert got == expected
