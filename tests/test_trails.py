"""The trail of stolen money and the case files of alerts against plain versions."""

import datetime as dt
import math
import random

from helpers import BASE, txn, txn_frame

from txnrisk.operators.case_files import alert_case_files
from txnrisk.operators.money_trail import stolen_money_trail


def _random_log(seed, accounts, n=250):
    rng = random.Random(seed)
    names = [f"C{i}" for i in range(accounts)]
    kinds = ["TRANSFER", "TRANSFER", "CASH_OUT", "PAYMENT", "transfer", None]
    rows = [
        txn(i, rng.choice([None, *range(1, 40)]), rng.choice([None, math.nan, 5.0, 20.0]), rng.choice([None, *names * 4]),
            rng.choice([None, *names * 4]), rng.choice(kinds), fraud=int(rng.random() < 0.03))
        for i in range(n)
    ]
    # Replays change nothing, corrections replace the row.
    late = BASE + dt.timedelta(days=60)
    fixed = {r[0]: (*r[:-3], 1 - r[-3], r[-2], late) for r in rng.sample(rows, 8)}
    return rows + rng.sample(rows, 20) + list(fixed.values()), [fixed.get(r[0], r) for r in rows]


def _plain_trail(latest):
    usable = [r for r in latest if None not in (r[1], r[4], r[7])]
    moves = [(r[1], r[4], r[7], r[10]) for r in usable if r[2] == "TRANSFER"]
    arrivals = {(dest, step): 1 for step, _, dest, fraud in moves if fraud == 1}
    for step, sender, dest, _ in sorted(moves, key=lambda m: m[0]):
        lengths = [n for (account, at), n in arrivals.items() if account == sender and at < step]
        if lengths:
            arrivals[dest, step] = min([arrivals.get((dest, step), math.inf), min(lengths) + 1])
    out = {}
    for account in {a for a, _ in arrivals}:
        first = min(at for a, at in arrivals if a == account)
        cash = [r[3] for r in usable if r[2] == "CASH_OUT" and r[4] == account and r[1] > first]
        away = min(n for (a, _), n in arrivals.items() if a == account)
        out[account] = (first, away, len(cash), sum(x for x in cash if x is not None and x == x))
    return out


def test_money_is_followed_over_any_number_of_transfers(spark):
    for seed in (3, 7):
        rows, latest = _random_log(seed, accounts=150, n=600)
        expected = _plain_trail(latest)
        assert max(away for _, away, _, _ in expected.values()) >= 3
        assert {r["account"]: tuple(r)[1:] for r in stolen_money_trail(txn_frame(spark, rows)).collect()} == expected


def test_only_later_transfers_pass_the_money_on(spark):
    rows = [txn(1, 5, sender="A", receiver="B", fraud=1), txn(2, 5, sender="B", receiver="C"), txn(3, 9, sender="B", receiver="D")]
    assert {r["account"]: tuple(r)[1:] for r in stolen_money_trail(txn_frame(spark, rows)).collect()} == {"B": (5, 1, 0, 0.0), "D": (9, 2, 0, 0.0)}
    assert stolen_money_trail(txn_frame(spark, rows[1:])).count() == 0


def test_case_files_hold_the_nearest_transactions_of_both_parties(spark):
    rows, latest = _random_log(5, accounts=6)
    alerts = [(i, rank) for rank, i in enumerate(random.Random(1).sample(range(260), 60), 1)]
    by_id = {r[0]: r for r in latest if r[1] is not None}
    expected = set()
    for txn_id, rank in alerts:
        for party, place in (("sender", 4), ("receiver", 7)):
            account = by_id[txn_id][place] if txn_id in by_id else None
            if account is None:
                continue
            own = sorted((r[1], r[0]) for r in by_id.values() if account in (r[4], r[7]))
            at = own.index((by_id[txn_id][1], txn_id))
            expected |= {(txn_id, rank, party, i - at, own[i][1]) for i in range(max(0, at - 3), min(len(own), at + 4))}
    files = alert_case_files(spark.createDataFrame(alerts, "txn_id long, anomaly_rank long"), txn_frame(spark, rows), around=3)
    got = [tuple(r)[:5] for r in files.collect()]
    assert len(got) == len(set(got)) and set(got) == expected
