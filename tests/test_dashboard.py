"""Dashboard totals against plain sums over the latest version of each transaction."""

import datetime as dt
import math
from collections import defaultdict

from helpers import BASE, txn, txn_frame

from txnrisk.streaming import dashboard, jobs


def _plain(rows):
    latest = {}
    for r in sorted(rows, key=lambda r: r[-1]):
        latest[r[0]] = r
    totals = defaultdict(lambda: [0, 0, 0, 0, 0.0, 0.0])
    for _, step, kind, amount, *_, fraud, flagged, _ in latest.values():
        periods = [("all", 0)] + ([("step", step), ("day", (step - 1) // 24)] if step is not None else [])
        money = 0.0 if amount is None or math.isnan(amount) else amount
        for period in periods:
            for type_ in {kind, None}:
                for i, v in enumerate((1, fraud, flagged, fraud * flagged, money, money * fraud)):
                    totals[(*period, type_)][i] += v
    return {k: tuple(v) for k, v in totals.items()}


def test_totals_follow_corrections_and_survive_a_restart(spark, tmp_path):
    def late(hours):
        return BASE + dt.timedelta(hours=hours)

    first = [
        txn(1, 1, 10.25, fraud=1, flagged=1), txn(2, 30, 0.1, type_="DEBIT"), txn(3, None, 5.0), txn(4, 30, None, type_=None),
        txn(5, 24, math.nan, fraud=1), txn(6, 25, 0.5, type_="transfer "),
    ]
    second = [
        first[0],
        txn(2, 700, 0.1, type_="DEBIT", received=late(900)),
        txn(5, 24, 7.5, fraud=0, received=late(901)),
        txn(5, 24, 8.5, fraud=1, received=late(902)),
        txn(7, 1, 1.75, received=late(903)),
    ]
    out, checkpoint = str(tmp_path / "out"), str(tmp_path / "checkpoint")
    seen = []
    for number, rows in enumerate((first, second, second)):
        txn_frame(spark, rows).coalesce(1).write.parquet(f"{tmp_path}/landing/part={number}")
        dashboard.start_dashboard_totals(jobs.txn_stream(spark, f"{tmp_path}/landing"), out, checkpoint).awaitTermination()
        seen += rows
        got = {tuple(r)[:3]: tuple(r)[3:] for r in dashboard.read_dashboard_totals(spark, out).collect()}
        assert got == _plain(seen)
    assert ("step", 30, "DEBIT") not in got and ("step", 700, "DEBIT") in got
