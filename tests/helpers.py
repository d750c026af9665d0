"""Builders for the small transaction tables the tests make up."""

from __future__ import annotations

import datetime as dt

from txnrisk.schema import TXN_SCHEMA

BASE = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)


def txn(txn_id, step, amount=10.0, sender="C1", receiver="C9", type_="TRANSFER", old_org=100.0, new_org=90.0,
        old_dest=0.0, new_dest=10.0, fraud=0, flagged=0, received=None):
    received = received or BASE + dt.timedelta(hours=step if step is not None else 0, minutes=txn_id % 60)
    return (txn_id, step, type_, amount, sender, old_org, new_org, receiver, old_dest, new_dest, fraud, flagged, received)


def txn_frame(spark, rows):
    return spark.createDataFrame(rows, TXN_SCHEMA)
