import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from txnrisk.functions.expressions import finite_or_null
from txnrisk.operators.quantiles import column_label, column_medians, exact_quantiles, stack_columns

PROBS = [0.0, 0.01, 0.25, 0.5, 0.75, 0.99, 1.0]
NAMES = [f"q{i}" for i in range(len(PROBS))]


def test_small_case(spark):
    df = spark.createDataFrame([("a", v) for v in (1.0, 2.0, 4.0, 10.0)], "g string, v double")
    row = exact_quantiles(df, ["g"], "v", [0.95, 0.25, 0.5], ["p95", "p25", "p50"]).first()
    assert (row["p25"], row["p50"], row["p95"]) == pytest.approx((1.75, 3.0, 9.1))


@pytest.mark.parametrize("ranks", [4, 32, 1024])
def test_matches_numpy_with_ties_nulls_and_tiny_groups(spark, ranks):
    rnd = random.Random(7)
    rows = []
    for g, n in (("hot", 20_000), ("cold", 37), ("two", 2), ("one", 1), (None, 9)):
        for _ in range(n):
            # Heavy ties: a third of the hot group's values are the same number.
            v = 5.0 if (g == "hot" and rnd.random() < 0.33) else round(rnd.lognormvariate(3, 1.5), 2)
            rows.append((g, v))
    rows += [("hot", None), ("cold", float("nan")), ("empty", None)]
    df = spark.createDataFrame(rows, "g string, v double").repartition(5)
    got = {r["g"]: [r[n] for n in NAMES] for r in exact_quantiles(df, ["g"], "v", PROBS, NAMES, ranks=ranks).collect()}
    assert set(got) == {"hot", "cold", "two", "one", None}
    for g, found in got.items():
        vals = np.array([v for gg, v in rows if gg == g and v is not None and v == v])
        assert found == pytest.approx([float(np.quantile(vals, p)) for p in PROBS], rel=1e-12)


def test_all_rows_group_needs_no_cross_join(spark, capsys):
    df = spark.range(101).selectExpr("CAST(id AS double) AS v")
    found = exact_quantiles(df, [], "v", [0.5, 0.99], ["m", "p99"])
    row = found.first()
    assert row["m"] == 50.0 and row["p99"] == pytest.approx(99.0)
    found.explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan
    assert "CartesianProduct" not in plan and "NestedLoop" not in plan


def test_no_rows(spark):
    df = spark.createDataFrame([], "g string, v double")
    assert exact_quantiles(df, ["g"], "v", [0.5], ["m"]).count() == 0


def test_stacked_columns_keep_every_value_under_its_name(spark):
    df = spark.createDataFrame([("x", 1, 0.5), ("y", None, float("inf"))], "key string, a int, b double")
    names = ["b", "a"]
    rows = stack_columns(df, ["key"], names).select("key", column_label(names).alias("name"), "_x").collect()
    assert sorted(map(tuple, rows), key=str) == [("x", "a", 1.0), ("x", "b", 0.5), ("y", "a", None), ("y", "b", float("inf"))]


def test_stacking_many_columns_stays_short_enough_for_the_compiler(spark, capsys):
    names = [f"c{i}" for i in range(32)]
    df = spark.range(10).select(*[F.rand(i).alias(c) for i, c in enumerate(names)]).localCheckpoint()
    stack_columns(df, [], names).select("_column", finite_or_null("_x").alias("x")).explain("codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    # The JVM never compiles a method of more than 8000 bytes.
    assert sizes and max(sizes) < 8000


def test_medians_of_many_columns_are_exact(spark):
    rng = np.random.default_rng(4)
    n = 5000
    columns = {
        "close": 1e6 + rng.random(n) * 1e-6,
        "signs": rng.normal(0, 1e-3, n),
        "ties": rng.integers(0, 3, n).astype(float),
        "gap": np.where(np.arange(n) < n // 2, -1e300, 2.0),
        "zeros": np.where(np.arange(n) % 2 == 0, -0.0, 0.0),
        "holes": np.where(np.arange(n) % 3 == 0, rng.choice([np.nan, np.inf, -np.inf], n), rng.lognormal(5, 2, n)),
        "nothing": np.full(n, np.nan),
    }
    rows = [tuple(float(v) for v in row) for row in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).withColumn("whole", F.floor("close").cast("int"))
    found = column_medians(df.repartition(5), [*columns, "whole"])
    assert found == [*[float(np.median(x[np.isfinite(x)])) if np.isfinite(x).any() else None for x in columns.values()], 1e6]


def test_medians_of_few_rows(spark):
    df = spark.range(1000).selectExpr("double(id) AS a", "double(-id) AS b")
    assert column_medians(df, ["a", "b"]) == [499.5, -499.5]
    assert column_medians(df.limit(0), ["a", "b"]) == [None, None]
    assert column_medians(df.limit(1), ["a"]) == [0.0]
