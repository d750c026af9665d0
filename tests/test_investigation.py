"""Rings, label ages, feature separation and review capacity against plain versions."""

import datetime as dt
import itertools
import random

import pytest
from helpers import BASE, txn, txn_frame

from txnrisk.operators import evaluation, features, labels, rings
from txnrisk.schema import SOURCE_COLUMNS, SOURCE_SCHEMA
from txnrisk.sources.csv_lines import read_transactions_csv


def test_rings_of_a_chain_a_pair_and_a_withdrawn_label(spark):
    chain = [txn(i, 1, 10.0, sender=f"C{i:02}", receiver=f"C{i + 1:02}", fraud=1) for i in range(40)]
    random.Random(4).shuffle(chain)
    others = [
        txn(90, 1, None, sender="X", receiver="X", fraud=1),
        txn(91, 1, 5.0, sender="é", receiver="z", fraud=1),
        txn(92, 1, 5.0, sender="C00", receiver="z", fraud=1),
        txn(92, 1, 5.0, sender="C00", receiver="z", fraud=0, received=BASE + dt.timedelta(days=9)),
        txn(93, 1, 5.0, sender="C00", receiver=None, fraud=1),
    ]
    got = {r["account"]: tuple(r)[1:] for r in rings.fraud_rings(txn_frame(spark, chain + others)).collect()}
    assert got == {
        **{f"C{i:02}": ("C00", 41, 40, 400.0) for i in range(41)},
        "X": ("X", 1, 1, 0.0), "é": ("z", 2, 1, 5.0), "z": ("z", 2, 1, 5.0),
    }
    assert rings.fraud_rings(txn_frame(spark, others[-1:])).count() == 0


def test_labels_by_age(spark):
    rng = random.Random(7)
    rows = [(i, BASE + dt.timedelta(hours=rng.choice([0, 5, 24, 25, 48, 900])), rng.randint(0, 1)) for i in range(60) for _ in range(rng.randint(1, 4))]

    def label(versions, until):
        last = max(t for _, t, _ in versions if t <= until)
        return max(f for _, t, f in versions if t == last)

    expected = []
    for age in range(31):
        cases = []
        for _, group in itertools.groupby(rows, key=lambda r: r[0]):
            versions = list(group)
            first = min(t for _, t, _ in versions)
            cases.append((label(versions, first + dt.timedelta(days=age)), label(versions, BASE + dt.timedelta(days=999))))
        known, unknown = cases.count((1, 1)), cases.count((0, 1))
        expected.append((age, known, unknown, cases.count((1, 0)), known / (known + unknown)))
    df = spark.createDataFrame(rows, "txn_id long, received_at timestamp, isFraud int")
    assert [tuple(r) for r in labels.label_maturity(df).collect()] == expected
    assert labels.label_maturity(df.limit(0)).count() == 31


def test_separation_counts_pairs_of_finite_values(spark):
    rows = [(1, 3.0, 1), (1, 1.0, None), (0, 1.0, 5), (0, 2.0, None), (0, float("nan"), 2), (0, float("inf"), 2)]
    df = spark.createDataFrame(rows, "isFraud int, x double, y int")
    got = {r["feature_name"]: tuple(r)[1:] for r in evaluation.feature_separation(df.withColumn("z", df.x * float("nan")), ["x", "y", "z"]).collect()}
    assert got == {"x": (2, 2, 2.5 / 4), "y": (1, 3, 0.0), "z": (0, 0, None)}


def test_separation_compares_rows_of_all_partitions_without_saving_them(spark):
    rows = [(int(i % 7 == 0), float(i * 37 % 101 - 50), i % 3) for i in range(700)]
    df = spark.createDataFrame(rows, "isFraud int, x double, y int").repartition(5)
    found = evaluation.feature_separation(df, ["x", "y"])
    assert found.inputFiles() == []
    for name, fraud_count, other_count, auc in found.collect():
        values = [(r[0], r[1 if name == "x" else 2]) for r in rows]
        fraud, other = ([v for label, v in values if label == wanted] for wanted in (1, 0))
        assert (fraud_count, other_count) == (len(fraud), len(other))
        assert abs(auc - sum((f > o) + (f == o) / 2 for f in fraud for o in other) / (len(fraud) * len(other))) < 1e-12


def test_reviews_stop_at_the_daily_capacity(spark):
    scored = spark.createDataFrame(
        [("m", 1, 1, 1, 0.9), ("m", 2, 2, 1, 0.8), ("m", 3, 3, 0, 0.95), ("m", 4, 25, 1, 0.1), ("m", 5, 26, 1, 0.1)],
        "model string, txn_id long, step int, isFraud int, score double",
    )
    later = BASE + dt.timedelta(days=20)
    txns = txn_frame(spark, [txn(1, 1, 10.0), txn(2, 2, 20.0), txn(2, 2, 25.0, received=later), txn(4, 25, 7.0), txn(4, 25, None, received=later)])
    models = spark.createDataFrame([("m",), ("none",)], "model string")
    got = {tuple(r)[:2]: tuple(r)[2:] for r in evaluation.review_capacity(scored, txns, models, (1, 2, 9)).collect()}
    assert got == {
        ("m", 1): (2, 1, 3, 0.0, 35.0), ("m", 2): (4, 3, 1, 10.0, 25.0), ("m", 9): (5, 4, 0, 35.0, 0.0),
        **{("none", k): (0, 0, 0, 0.0, 0.0) for k in (1, 2, 9)},
    }


def test_modelling_table_marks_high_risk_and_fills_velocity(spark):
    rows = [txn(1, 1, 10.0, sender="A"), txn(2, 3, 20.0, sender="A"), txn(3, 30, 5.0, sender="B")]
    day = BASE + dt.timedelta(days=1)
    periods = [(1, "step", 3, "watch", BASE), (2, "step", 3, "high", day), (3, "day", 0, "high", BASE), (4, "day", 0, None, day), (5, "day", 1, "high", BASE)]
    risk = spark.createDataFrame(periods, "period_id int, period_kind string, period_value int, risk_level string, updated_at timestamp")
    got = {r["txn_id"]: r for r in features.modelling_table(txn_frame(spark, rows), risk).collect()}
    assert {i: (r["high_risk_step"], r["high_risk_day"], r["orig_txn_count_last_1"], r["orig_amount_sum_last_24"]) for i, r in got.items()} == {
        1: (0, 0, 0, 0.0), 2: (1, 0, 1, 10.0), 3: (0, 1, 0, 0.0),
    }
    assert got[1]["orig_prev_amount"] is None


def test_csv_text_comes_back_exactly(spark, tmp_path):
    names = [' a ', 'x,"y"', 'back\\slash\\', '"', "line\nbreak\r\nand\rreturn", "é\t", "null", None, "\\\"", "#c"]
    rows = [(i, name, 0.1 + i, name, float("nan"), None, name, 1e300, -0.0, 0, 1) for i, name in enumerate(names)]
    df = spark.createDataFrame(rows, SOURCE_SCHEMA)
    df.repartition(3).write.options(header=True, quoteAll=True, escape='"', ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False).csv(str(tmp_path / "a"))
    got = sorted(read_transactions_csv(spark, str(tmp_path / "a")).collect())
    assert [repr(tuple(r)) for r in got] == [repr(r) for r in rows]


@pytest.mark.parametrize("fault", ["header", "value"])
def test_csv_faults_stop_the_load(spark, tmp_path, fault):
    columns = SOURCE_COLUMNS[:-1] if fault == "header" else SOURCE_COLUMNS
    value = "x" if fault == "value" else "1"
    (tmp_path / "a.csv").write_text(",".join(columns) + "\n" + ",".join([value, "T", "1", "a", "1", "1", "b", "1", "1", "0", "0"][: len(columns)]) + "\n")
    with pytest.raises(Exception):
        read_transactions_csv(spark, str(tmp_path)).collect()
