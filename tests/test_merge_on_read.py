"""Maintained tables to which batches only add rows."""

import datetime as dt

from txnrisk.operators.features import model_features
from txnrisk.sources import fs, versions

from helpers import BASE, txn, txn_frame


def plain(df):
    return sorted((tuple(round(v, 9) if isinstance(v, float) else v for v in r) for r in df.collect()), key=repr)


def rows_written(spark, root, folder):
    return spark.read.parquet(f"{root}/{folder}").count()


def test_a_merge_writes_only_its_own_rows_and_compaction_drops_old_ones(spark, tmp_path):
    table = str(tmp_path)
    hours = [txn(i, 5, amount=float(i), received=BASE + dt.timedelta(hours=i)) for i in range(40)]
    versions.merge_batch(spark, txn_frame(spark, hours), table, "first", buckets=4)
    changed = [txn(7, 5, amount=70.0, received=BASE + dt.timedelta(days=9)), txn(99, 5, amount=1.0, received=BASE)]
    versions.merge_batch(spark, txn_frame(spark, changed), table, "second")
    newest = max(n for n in fs.list_names(spark, table) if n.startswith("g"))
    assert rows_written(spark, table, newest) == 2
    before = plain(versions.read_current(spark, table))
    assert len(before) == 41 and {r["amount"] for r in versions.read_current(spark, table).where("txn_id = 7").collect()} == {70.0}
    assert versions.compact(spark, table, most=2) == 0
    assert versions.compact(spark, table, most=1) in (1, 2)
    assert plain(versions.read_current(spark, table)) == before
    manifest = versions.read_manifest(spark, table)
    assert all(len(folders) == 1 for folders in manifest["buckets"].values()) and manifest["batches"] == ["first", "second"]


def accounts(i):
    return {"sender": f"C{i % 6}", "receiver": f"M{i % 4}"}
