from pyspark.sql import functions as F

from txnrisk.operators.monitoring import origin_account_summary
from txnrisk.sources.tables import read_txns
from txnrisk.streaming import changelog, jobs

from compare import assert_frames_close


def _stage(spark, small_dir, landing, days):
    txns = read_txns(spark, small_dir)
    day = F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int"))
    all_days = [r[0] for r in txns.select(day.alias("d")).distinct().orderBy("d").collect()]
    for d in all_days[days]:
        txns.where(day == F.lit(d)).coalesce(1).write.parquet(f"{landing}/arrival={d.isoformat()}")
    return txns


def test_sender_summary_survives_a_restart(spark, small_dir, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    _stage(spark, small_dir, landing, slice(0, 10))
    jobs.start_sender_summary(jobs.txn_stream(spark, landing, files_per_batch=3), out, ckpt).awaitTermination()
    txns = _stage(spark, small_dir, landing, slice(10, None))
    # A new query on the same checkpoint resumes after the files already processed.
    jobs.start_sender_summary(jobs.txn_stream(spark, landing, files_per_batch=3), out, ckpt).awaitTermination()
    assert assert_frames_close(jobs.read_sender_summary(spark, out), origin_account_summary(txns)) > 0


def test_alerts_are_raised_once_per_transaction(spark, small_dir, tmp_path):
    landing, out, ckpt = str(tmp_path / "landing"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    txns = _stage(spark, small_dir, landing, slice(None))
    jobs.start_rule_alerts(jobs.txn_stream(spark, landing, files_per_batch=4), out, ckpt).awaitTermination()
    batches = changelog.read_batches(spark, out)
    assert batches.count() == batches.select("txn_id").distinct().count()
    assert batches.count() == txns.where("isFlaggedFraud = 1").select("txn_id").distinct().count()
