"""Cost-based thresholds against every threshold tried in turn."""

import datetime as dt
import random

from txnrisk.operators.evaluation import cost_based_thresholds

from helpers import BASE, txn, txn_frame


def plain_best(rows, money, review_cost):
    """The cheapest of all thresholds of one model's (txn_id, isFraud, score) rows, in cents."""
    total = sum(money[i] for i, fraud, _ in rows if fraud)
    best = (total, float("-inf"), None, 0, 0)
    for threshold in {s for _, _, s in rows}:
        alerted = [(i, fraud) for i, fraud, s in rows if s >= threshold]
        caught = [i for i, fraud in alerted if fraud]
        cost = 100 * review_cost * len(alerted) + total - sum(money[i] for i in caught)
        best = min(best, (cost, -threshold, threshold, len(alerted), len(caught)))
    cost, _, threshold, alerts, caught = best
    return threshold, alerts, caught, sum(f for _, f, _ in rows) - caught, (cost - 100 * review_cost * alerts) / 100, cost / 100


def test_no_threshold_is_cheaper(spark):
    rng = random.Random(6)
    amounts = {i: rng.choice([None, float("nan"), -5.0, 0.1, 1234.56, 25_000.0, 400.0]) for i in range(300)}
    money = {i: round(100 * a) if a and a > 0 else 0 for i, a in amounts.items()}
    txns = [txn(i, 5, amount=a, received=BASE + dt.timedelta(days=2)) for i, a in amounts.items() if i % 9]
    txns += [txn(i, 5, amount=9e9, received=BASE) for i in range(300) if i % 9]
    money |= {i: 0 for i in range(0, 300, 9)}
    scores = {m: [(i, int(rng.random() < 0.3), rng.randint(0, 12) / 12) for i in range(300)] for m in ("a", "b")}
    scores["no fraud"] = [(1, 0, 0.5)]
    rows = [(m, i, 5, fraud, s) for m, found in scores.items() for i, fraud, s in found]
    scored = spark.createDataFrame(rows, "model string, txn_id long, step int, isFraud int, score double")
    models = spark.createDataFrame([(m,) for m in (*scores, "no rows")], "model string")
    found = {(r.model, r.review_cost): tuple(r)[2:] for r in cost_based_thresholds(scored, txn_frame(spark, txns), models).collect()}
    expected = {(m, c): plain_best(rows, money, c) for m, rows in scores.items() for c in (100, 1000, 10_000)}
    expected |= {("no rows", c): (None, 0, 0, 0, 0.0, 0.0) for c in (100, 1000, 10_000)}
    assert found == expected
