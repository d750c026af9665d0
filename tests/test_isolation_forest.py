import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.operators import isolation_forest as iso
from txnrisk.operators import preprocessing as pp
from txnrisk.plans import detection


def _points(spark, n=3000, outliers=5, seed=1):
    rng = np.random.default_rng(seed)
    rows = [(i, [float(x) for x in rng.normal(0, 1, 4)]) for i in range(n)]
    rows += [(n + k, [8.0 + k, -8.0, 8.0, -8.0]) for k in range(outliers)]
    return spark.createDataFrame(rows, "txn_id long, features array<double>").withColumn("received_at", F.lit("2026-03-01 00:00:00").cast("timestamp"))


def test_average_path():
    assert list(iso.average_path(np.array([1.0, 2.0]))) == [0.0, 1.0]
    assert iso.average_path(np.array([256.0]))[0] > 9


def test_planted_outliers_rank_first(spark):
    df = _points(spark)
    nodes, m = iso.fit_isolation_forest(df, n_trees=100, seed=3)
    assert m == 256 and nodes["tree"].nunique() == 100
    scored = iso.score_isolation_forest(df, nodes, m).orderBy(F.desc("anomaly_score")).limit(5).collect()
    assert sorted(r["txn_id"] for r in scored) == list(range(3000, 3005))
    assert all(0 < r["anomaly_score"] <= 1 for r in scored)


def test_same_seed_same_forest_whatever_the_partitioning(spark):
    df = _points(spark, n=500, outliers=1)
    a, _ = iso.fit_isolation_forest(df, n_trees=20, seed=9)
    b, _ = iso.fit_isolation_forest(df.repartition(6), n_trees=20, seed=9)
    assert a.equals(b)


@pytest.mark.parametrize("n", [150, 3000])
def test_rows_with_equal_ids_give_the_same_forest(spark, n):
    df = _points(spark, n=n, outliers=0).withColumn("txn_id", F.col("txn_id") % (n // 3))
    a, m = iso.fit_isolation_forest(df, n_trees=10, max_samples=64, seed=9)
    b, _ = iso.fit_isolation_forest(df.repartition(7, "features"), n_trees=10, max_samples=64, seed=9)
    assert m == 64 and a.equals(b)
    assert (a.loc[a["node"] == 0, "size"] == 64).all() and a["tree"].nunique() == 10


def test_rows_are_scored_once_before_they_are_ranked(spark, small_dir, monkeypatch, capsys):
    ranked = []
    monkeypatch.setattr(detection, "with_global_rank", lambda df, *order: ranked.append(df) or df.withColumn("anomaly_rank", F.lit(1)))
    detection.anomaly_scores(spark, small_dir, n_trees=5)
    ranked[0].explain()
    assert "EvalPython" not in capsys.readouterr().out


def test_path_lengths_equal_a_walk_from_each_root(spark):
    nodes, _ = iso.fit_isolation_forest(_points(spark, n=400), n_trees=5, seed=2)
    x = np.random.default_rng(8).normal(0, 2, (300, 4))
    x[0, 0] = np.nan
    trees = [of_tree.set_index("node") for _, of_tree in nodes.groupby("tree")]

    def walk(tree, row):
        node = tree.loc[0]
        while node["feature"] >= 0:
            node = tree.loc[node["left"] if row[int(node["feature"])] < node["threshold"] else node["right"]]
        return node["depth"] + float(iso.average_path(np.array([node["size"]]))[0])

    expected = [np.mean([walk(tree, row) for tree in trees]) for row in x]
    assert iso.path_lengths(x, iso._pack(nodes), rows_at_once=70) == pytest.approx(expected)


def test_model_inputs_are_filled_and_scaled_in_one_expression(spark):
    df = spark.createDataFrame([(1.0, 4), (None, 6), (float("inf"), None)], "a double, b int")
    medians, scaling = {"a": 2.0, "b": 5.0, "c": None}, {"a": (1.0, 2.0), "b": (3.0, 1.0)}
    filled = df.select(pp.model_inputs(["a", "b"], medians).alias("x"), pp.model_inputs(["a", "b"], medians, scaling).alias("y")).collect()
    assert [r["x"] for r in filled] == [[1.0, 4.0], [2.0, 6.0], [2.0, 5.0]]
    assert [r["y"] for r in filled] == [[0.0, 1.0], [0.5, 3.0], [0.5, 2.0]]
