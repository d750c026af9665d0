import numpy as np

from txnrisk.operators import classifiers as clf


def _separable(spark, n=600, seed=5):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        fraud = int(i % 20 == 0)
        rows.append((i, i % 50, fraud, float(rng.normal(3 if fraud else 0, 1)), float(rng.normal(0, 1))))
    return spark.createDataFrame(rows, "txn_id long, step int, isFraud int, a double, b double")


def test_balanced_weights_sum_to_rows(spark):
    weighted, n = clf.with_balanced_weights(_separable(spark))
    assert abs(weighted.agg({clf.WEIGHT_COL: "sum"}).first()[0] - n) < 1e-6


def test_training_rows_of_one_partition_are_spread_evenly_and_repeatably(spark):
    weighted, n = clf.with_balanced_weights(_separable(spark, n=4000))
    spread = clf.training_rows(weighted.coalesce(1), ["a", "b"])
    sizes = spread.rdd.glom().map(len).collect()
    assert len(sizes) == spark.sparkContext.defaultParallelism and sum(sizes) == n
    assert max(sizes) < 2 * n / len(sizes)
    again = clf.training_rows(weighted.repartition(7), ["a", "b"])
    assert spread.rdd.glom().collect() == again.rdd.glom().collect()


def test_the_forest_keeps_each_rows_node_from_level_to_level(spark):
    assert clf.fit_random_forest(_separable(spark), ["a", "b"], num_trees=3).getCacheNodeIds()
