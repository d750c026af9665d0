import pytest
from pyspark.sql import functions as F

from txnrisk.operators.splits import sample_size, split_cuts, time_split, training_sample

from helpers import txn, txn_frame


@pytest.mark.parametrize("n_steps, cuts", [(743, (521, 632)), (720, (504, 613)), (744, (521, 633)), (6, (5, 6))])
def test_cut_points(spark, n_steps, cuts):
    df = spark.range(1, n_steps + 1).select(F.col("id").cast("int").alias("step"))
    row = split_cuts(df).first()
    assert (row["train_cut"], row["valid_cut"]) == cuts


def test_splits_are_ordered_disjoint_and_complete(spark, small_dir):
    from txnrisk.sources.tables import read_txns

    txns = read_txns(spark, small_dir)
    split = time_split(txns)
    assert split.count() == txns.where("step IS NOT NULL").count()
    ranges = {r["split"]: (r["lo"], r["hi"]) for r in split.groupBy("split").agg(F.min("step").alias("lo"), F.max("step").alias("hi")).collect()}
    assert ranges["train"][1] < ranges["validation"][0] <= ranges["validation"][1] < ranges["test"][0]


def test_six_steps_leave_test_empty(spark):
    df = txn_frame(spark, [txn(i, s) for i, s in enumerate([1, 2, 3, 4, 5, 6, 6])])
    assert time_split(df).where("split = 'test'").count() == 0


def test_sample_size_rule():
    assert sample_size(5795, 6_000_000, 300_000, 20) == 115_900
    assert sample_size(10, 50, 300_000, 20) == 50
    assert sample_size(400_000, 10, 300_000, 20) == 0


def test_training_sample_is_exact_and_repeatable(spark):
    rows = [txn(i, 1 + i % 50, amount=float(i), fraud=1 if i % 40 == 0 else 0) for i in range(2000)]
    df = txn_frame(spark, rows)
    a = training_sample(df, nonfraud_ratio=20, seed=42)
    b = training_sample(df.repartition(5), nonfraud_ratio=20, seed=42)
    positives = 2000 // 40
    assert a.where("isFraud = 1").count() == positives
    assert a.where("isFraud = 0").count() == min(2000 - positives, 20 * positives)
    assert a.select("txn_id").distinct().count() == a.count()
    assert sorted(r[0] for r in a.select("txn_id").collect()) == sorted(r[0] for r in b.select("txn_id").collect())
