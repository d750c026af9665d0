"""Reports over a few made-up transactions, with values worked out by hand."""

import pytest
from helpers import txn, txn_frame

from txnrisk.operators import evaluation, features, monitoring, quality
from txnrisk.sources.csv_lines import HEADER, read_transactions_csv


@pytest.fixture(scope="module")
def txns(spark):
    return txn_frame(
        spark,
        [
            txn(1, 1, 10.0, sender="A", receiver="X", fraud=1),
            txn(2, 1, 30.0, sender="A", receiver="Y", fraud=1),
            txn(3, 5, 20.0, sender="B", receiver="X", fraud=1, type_="CASH_OUT"),
            txn(4, 48, None, sender="B", receiver="X", type_="CASH_OUT"),
            txn(5, None, -5.0, sender="C", receiver="X", type_=None, fraud=0),
        ],
    )


def test_class_balance(txns):
    assert [tuple(r) for r in quality.class_balance(txns).collect()] == [(0, 2, 0.4), (1, 3, 0.6)]


def test_value_counts(txns):
    got = {(r["column"], r["value"]): r["count"] for r in quality.value_counts(txns).collect()}
    assert got == {
        ("type", "TRANSFER"): 2, ("type", "CASH_OUT"): 2, ("type", None): 1,
        ("isFraud", "0"): 2, ("isFraud", "1"): 3, ("isFlaggedFraud", "0"): 5,
    }


def test_time_coverage(txns):
    assert tuple(quality.time_coverage(txns).first()) == (1, 48, 48, 2.0)
    assert tuple(quality.time_coverage(txns.where("step IS NULL")).first()) == (None, None, None, None)


def test_fraud_share_by_type(txns):
    got = {r["type"]: (r["0"], r["1"]) for r in monitoring.fraud_share_by_type(txns).collect()}
    assert got == {"TRANSFER": (0.0, 1.0), "CASH_OUT": (0.5, 0.5), "All": (0.25, 0.75)}


def test_top_fraud_accounts(txns):
    got = {(r["role"], r["rank"]): (r["account"], r["txn_count"], r["fraud_count"], r["total_amount"]) for r in monitoring.top_fraud_accounts(txns).collect()}
    assert got == {
        ("sender", 1): ("A", 2, 2, 40.0), ("sender", 2): ("B", 2, 1, 20.0), ("sender", 3): ("C", 1, 0, -5.0),
        ("receiver", 1): ("X", 4, 2, 25.0), ("receiver", 2): ("Y", 1, 1, 30.0),
    }


def test_flag_summary_counts_every_row(txns):
    got = {r["flag_name"]: (r["flag_count"], r["flag_rate"]) for r in quality.flag_summary(txns).collect()}
    assert len(got) == 11
    assert [v for name, v in got.items() if "negative" in name and "amount" in name] == [(1, 0.2)]


def test_velocity_and_risk_columns_are_filled_with_zero(spark):
    df = spark.createDataFrame([(None, None, None, None)], "orig_txn_count_last_1 long, hour_risk double, risk_name string, amount double")
    assert tuple(features.fill_defaults(df).first()) == (0, 0.0, None, None)


def test_typed_csv_scan(spark, tmp_path):
    (tmp_path / "a.csv").write_text(HEADER + "\n1,PAYMENT,9.5,C1,10,0.5,M1,0,0,0,0\n")
    row = read_transactions_csv(spark, str(tmp_path)).first()
    assert (row["step"], row["type"], row["amount"], row["isFraud"]) == (1, "PAYMENT", 9.5, 0)


def test_mean_amount_of_deciles(spark):
    df = spark.createDataFrame([("m", i, 1, 0, i / 10, float(10 * i)) for i in range(3)], "model string, txn_id long, step int, isFraud int, score double, amount double")
    got = {r["alert_decile"]: r["avg_amount"] for r in evaluation.alert_deciles(df).collect()}
    assert got == {"D1": 0.0, "D5": 10.0, "D10": 20.0}
