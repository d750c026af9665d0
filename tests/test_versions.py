import datetime as dt

from txnrisk.sources import versions

from helpers import BASE, txn, txn_frame


def _rows():
    # A transaction, its later replay, a correction with the label flipped, and another id.
    return [
        txn(1, 5, amount=10.0, received=BASE + dt.timedelta(hours=5)),
        txn(1, 5, amount=10.0, received=BASE + dt.timedelta(hours=9)),
        txn(1, 5, amount=10.0, fraud=1, received=BASE + dt.timedelta(days=3)),
        txn(2, 6, amount=20.0, received=BASE + dt.timedelta(hours=7)),
    ]


def _current(spark, table):
    return sorted((r["txn_id"], r["isFraud"], r["received_at"]) for r in versions.read_current(spark, table).collect())


def test_batches_in_any_order_give_the_same_table(spark, tmp_path):
    rows = _rows()
    forward, backward = str(tmp_path / "f"), str(tmp_path / "b")
    for i, r in enumerate(rows):
        versions.merge_batch(spark, txn_frame(spark, [r]), forward, f"b{i}", buckets=4)
    for i, r in reversed(list(enumerate(rows))):
        versions.merge_batch(spark, txn_frame(spark, [r]), backward, f"b{i}", buckets=4)
    assert _current(spark, forward) == _current(spark, backward)
    assert [x[:2] for x in _current(spark, forward)] == [(1, 1), (2, 0)]


def test_rerunning_a_batch_changes_nothing(spark, tmp_path):
    table = str(tmp_path / "t")
    batch = txn_frame(spark, _rows())
    assert versions.merge_batch(spark, batch, table, "all") is True
    before = _current(spark, table)
    assert versions.merge_batch(spark, batch, table, "all") is False
    assert _current(spark, table) == before


def test_an_unfinished_merge_leaves_the_previous_table_current(spark, tmp_path):
    table = str(tmp_path / "t")
    versions.merge_batch(spark, txn_frame(spark, _rows()[:1]), table, "first", buckets=4)
    before = _current(spark, table)
    # A generation written without its manifest update is never read.
    txn_frame(spark, _rows()[2:3]).write.parquet(str(tmp_path / "t" / "g000002-orphan"))
    assert _current(spark, table) == before
