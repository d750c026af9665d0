import pytest
from pyspark.sql import functions as F

from txnrisk.operators.features import model_features
from txnrisk.operators.history import segment_starts, with_segment

from compare import assert_frames_close
from helpers import txn, txn_frame

# The worked history case: rows 0-4 of two senders into three receivers.
ROWS = [
    txn(0, 1, 10.0, "C1", "C9"),
    txn(1, 1, 20.0, "C1", "C8"),
    txn(2, 2, 5.0, "C1", "C9"),
    txn(3, 50, 7.0, "C1", "C9"),
    txn(4, 50, 40.0, "C2", "C9"),
]
EXPECTED = {
    # id: prior count, prior sum, since prev, prev amount, (count, sum last 1), (count, sum last 6), receiver (count, sum)
    0: (0, 0.0, None, None, (None, None), (None, None), (0, 0.0)),
    1: (1, 10.0, 0, 10.0, (None, None), (None, None), (0, 0.0)),
    2: (2, 30.0, 1, 20.0, (2, 30.0), (2, 30.0), (1, 10.0)),
    3: (3, 35.0, 48, 5.0, (1, 5.0), (3, 35.0), (2, 15.0)),
    4: (0, 0.0, None, None, (None, None), (None, None), (3, 22.0)),
}


def _check(rows):
    for r in rows:
        e = EXPECTED[r["txn_id"]]
        got = (
            r["orig_txn_count_prior"], r["orig_amount_prior_sum"], r["orig_time_since_prev"], r["orig_prev_amount"],
            (r["orig_txn_count_last_1"], r["orig_amount_sum_last_1"]), (r["orig_txn_count_last_6"], r["orig_amount_sum_last_6"]),
            (r["dest_txn_count_prior"], r["dest_amount_prior_sum"]),
        )
        assert got == e, (r["txn_id"], got)


@pytest.mark.parametrize("max_segment_rows", [500_000, 1])
def test_worked_case(spark, max_segment_rows):
    _check(model_features(txn_frame(spark, ROWS), max_segment_rows=max_segment_rows).collect())


def test_rows_without_step_or_account_get_null_features_and_do_not_count(spark):
    rows = ROWS + [txn(5, None, 99.0, "C1", "C9"), txn(6, 3, 99.0, None, "C9")]
    out = {r["txn_id"]: r for r in model_features(txn_frame(spark, rows), max_segment_rows=2).collect()}
    _check([out[i] for i in range(5) if i != 3 and i != 4])
    assert out[5]["orig_txn_count_prior"] is None and out[5]["dest_txn_count_prior"] is None
    assert out[6]["orig_txn_count_prior"] is None
    # Row 6 has a receiver and a step, so it counts for C9 and gets receiver history.
    assert out[6]["dest_txn_count_prior"] == 2
    assert out[3]["dest_txn_count_prior"] == 3


def test_later_rows_never_change_earlier_features(spark, small_dir):
    from txnrisk.sources.tables import read_txns

    txns = read_txns(spark, small_dir)
    cols = ["orig_txn_count_prior", "orig_amount_prior_sum", "orig_prev_step", "dest_txn_count_prior", "orig_txn_count_last_6"]
    full = model_features(txns, max_segment_rows=3).where("step <= 400").select("txn_id", "received_at", *cols)
    early = model_features(txns.where("step <= 400"), max_segment_rows=3).select("txn_id", "received_at", *cols)
    assert assert_frames_close(full, early) > 0


def test_results_survive_repartitioning(spark, small_dir):
    from txnrisk.sources.tables import read_txns

    txns = read_txns(spark, small_dir)
    a = model_features(txns)
    b = model_features(txns.repartition(7, "amount"), max_segment_rows=5)
    assert assert_frames_close(a, b) == txns.count()


@pytest.mark.parametrize(
    "txn_id", ["id", "IF(id % 50 = 0, id * 1000000000, id)", "id % 40", "IF(id % 3 = 0, 7, id)"], ids=["even", "clustered", "repeated", "one_hot"]
)
def test_a_busy_hour_splits_evenly_however_its_ids_are_spread(spark, txn_id):
    rows = spark.range(60_000).selectExpr(f"{txn_id} AS txn_id", "timestamp_seconds(id) AS received_at", "IF(id < 59900, '+busy', '+calm') AS _k", "5 AS _t")
    split = with_segment(rows, segment_starts(rows, 2_000))
    spans = split.groupBy("_k", "_sub").agg(F.count("*").alias("n"), F.min(F.struct("txn_id", "received_at")), F.max(F.struct("txn_id", "received_at")))
    busy = spans.where("_k = '+busy'").orderBy("_sub").collect()
    assert len(busy) > 20 and max(r["n"] for r in busy) < 3_200
    assert all(a[4] < b[3] for a, b in zip(busy, busy[1:]))
    assert [r["n"] for r in spans.where("_k = '+calm'").collect()] == [100]


def test_the_feature_table_joins_rows_once_for_each_account_role(spark):
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        plan = model_features(txn_frame(spark, ROWS))._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert plan.count("SortMergeJoin") == 2
