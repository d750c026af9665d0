"""Isolation forest (Liu, Ting and Zhou, ICDM 2008) on Spark.

A hash of ``(seed, row)`` picks each tree's sample of ``m = min(256, n)`` rows, so the sample
is the same whatever the partitioning. Trees are
grown one per group with ``applyInPandas`` (at most 256 rows each) and come back as a
node table of at most ``trees × (2m - 1)`` rows, which is collected and broadcast.
Scoring walks all trees over whole Arrow batches in NumPy inside a pandas UDF.

Score: ``2 ** (-mean path / c(m))`` with path = leaf depth + ``c(leaf size)`` and
``c(k) = 2 (ln(k - 1) + 0.5772156649) - 2 (k - 1) / k``, ``c(2) = 1``, ``c(1) = 0``.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from txnrisk.sources.tables import materialize

EULER_GAMMA = 0.5772156649
MAX_SAMPLES = 256
N_TREES = 300

NODE_SCHEMA = T.StructType(
    [
        T.StructField("tree", T.IntegerType()),
        T.StructField("node", T.IntegerType()),
        T.StructField("feature", T.IntegerType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("left", T.IntegerType()),
        T.StructField("right", T.IntegerType()),
        T.StructField("size", T.IntegerType()),
        T.StructField("depth", T.IntegerType()),
    ]
)


def average_path(k: np.ndarray | float) -> np.ndarray:
    """Mean path length of an unsuccessful search in a binary tree of ``k`` points."""
    k = np.asarray(k, dtype=float)
    out = np.zeros_like(k)
    big = k > 2
    out[k == 2] = 1.0
    out[big] = 2.0 * (np.log(k[big] - 1.0) + EULER_GAMMA) - 2.0 * (k[big] - 1.0) / k[big]
    return out


def _grow_tree(tree: int, x: np.ndarray, seed: int) -> list[tuple]:
    """Nodes of one isolation tree grown on the rows of ``x`` (at most 256)."""
    rng = np.random.default_rng([seed, tree])
    max_depth = int(math.ceil(math.log2(max(len(x), 2))))
    nodes: list[list] = []
    stack = [(np.arange(len(x)), 0, -1, "")]
    while stack:
        idx, depth, parent, side = stack.pop()
        node_id = len(nodes)
        nodes.append([tree, node_id, -1, 0.0, -1, -1, len(idx), depth])
        if parent >= 0:
            nodes[parent][4 if side == "l" else 5] = node_id
        if depth >= max_depth or len(idx) <= 1:
            continue
        part = x[idx]
        lo, hi = part.min(axis=0), part.max(axis=0)
        candidates = np.flatnonzero(hi > lo)
        if len(candidates) == 0:
            continue
        f = int(rng.choice(candidates))
        split = float(rng.uniform(lo[f], hi[f]))
        if split <= lo[f]:
            split = float(np.nextafter(lo[f], hi[f]))
        go_left = part[:, f] < split
        nodes[node_id][2] = f
        nodes[node_id][3] = split
        stack.append((idx[~go_left], depth + 1, node_id, "r"))
        stack.append((idx[go_left], depth + 1, node_id, "l"))
    return [tuple(n) for n in nodes]


def sample_for_trees(
    fit: DataFrame, features_col: str, n_trees: int, max_samples: int, seed: int, id_cols: Sequence[str]
) -> DataFrame:
    """``(tree, rank, features)``: each tree's ``m = min(max_samples, n)`` fit rows.

    The rows are shuffled by a hash and dealt to the trees, ``m`` in turn. When fewer than ``m`` are
    left, they are shuffled anew. So no tree gets a row twice, and trees share rows only where there
    are too few. Rows with equal ids are ordered by their features, whatever the partitioning.
    """
    rows = fit.select(*id_cols, features_col)
    n = rows.count()
    m = min(max_samples, n)
    trees_a_shuffle = max(1, n // max(1, m))
    shuffles = -(-n_trees // trees_a_shuffle)
    wanted = min(n_trees, trees_a_shuffle) * m
    key = F.shiftrightunsigned(F.xxhash64(F.lit(seed), "_shuffle", *id_cols), 1)
    keyed = rows.withColumn("_shuffle", F.explode(F.sequence(F.lit(0), F.lit(shuffles - 1)))).withColumn("_key", key)
    # Only rows with the smallest hashes can be dealt: twice the share needed, and more if that falls short.
    share = 2 * wanted / max(1, n)
    drawn = materialize(keyed.where(F.col("_key") <= F.lit(min(1.0, share) * 2.0**63)), "forest_sample")
    while share < 1 and drawn.count() < wanted:
        share *= 4
        drawn = materialize(keyed.where(F.col("_key") <= F.lit(min(1.0, share) * 2.0**63)), "forest_sample")
    order = Window.partitionBy("_shuffle").orderBy("_key", *id_cols, features_col)
    dealt = drawn.withColumn("_place", F.row_number().over(order) - 1).where(F.col("_place") < wanted)
    tree = (F.col("_shuffle") * trees_a_shuffle + F.floor(F.col("_place") / max(1, m))).cast("int")
    return dealt.select(tree.alias("tree"), (F.col("_place") % max(1, m)).alias("rank"), features_col).where(F.col("tree") < n_trees)


def fit_isolation_forest(
    fit: DataFrame,
    features_col: str = "features",
    n_trees: int = N_TREES,
    max_samples: int = MAX_SAMPLES,
    seed: int = 42,
    id_cols: Sequence[str] = ("txn_id", "received_at"),
) -> tuple[pd.DataFrame, int]:
    """Grow the forest on ``fit`` rows (an array<double> ``features_col``); labels unused.

    Returns the node table (a small pandas frame) and the per-tree sample size ``m``.
    """
    sample = sample_for_trees(fit, features_col, n_trees, max_samples, seed, id_cols)

    def grow(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("rank")
        x = np.vstack(pdf[features_col].to_numpy()).astype(float)
        rows = _grow_tree(int(pdf["tree"].iloc[0]), x, seed)
        return pd.DataFrame(rows, columns=[f.name for f in NODE_SCHEMA.fields])

    nodes = sample.groupBy("tree").applyInPandas(grow, NODE_SCHEMA).toPandas()
    m = int(nodes.loc[nodes["node"] == 0, "size"].max()) if len(nodes) else 0
    return nodes.sort_values(["tree", "node"]).reset_index(drop=True), m


def _pack(nodes: pd.DataFrame) -> dict[str, np.ndarray]:
    """Feature, threshold and path length by ``[tree, place]``, each tree filled up to its deepest level.

    The children of place ``p`` are ``2p + 1`` and ``2p + 2``, so all rows take the same steps. Both
    children of a leaf stand for the leaf itself.
    """
    n_trees, depth = int(nodes["tree"].max()) + 1, int(nodes["depth"].max())
    packed = {
        "feature": np.zeros((n_trees, 2**depth - 1), dtype=np.int64),
        "threshold": np.zeros((n_trees, 2**depth - 1)),
        "leaf_path": np.zeros((n_trees, 2**depth)),
    }
    for tree, of_tree in nodes.sort_values("node").groupby("tree"):
        feature, threshold, left, right, size, level = (of_tree[c].to_numpy() for c in ("feature", "threshold", "left", "right", "size", "depth"))
        path = level + average_path(size)
        at = np.zeros(1, dtype=np.int64)
        for d in range(depth):
            inner = feature[at] >= 0
            places = slice(2**d - 1, 2 ** (d + 1) - 1)
            packed["feature"][tree, places] = np.where(inner, feature[at], 0)
            packed["threshold"][tree, places] = threshold[at]
            at = np.stack([np.where(inner, left[at], at), np.where(inner, right[at], at)], axis=1).ravel()
        packed["leaf_path"][tree] = path[at]
    return packed


def path_lengths(x: np.ndarray, packed: dict[str, np.ndarray], rows_at_once: int = 4096) -> np.ndarray:
    """Mean path length of each row of ``x`` over all trees, walking all rows level by level."""
    n_trees, depth = len(packed["feature"]), int(math.log2(packed["leaf_path"].shape[1]))
    means = []
    for start in range(0, len(x), rows_at_once):
        part = x[start : start + rows_at_once]
        n, values = len(part), part.T.ravel()
        rows, total = np.arange(n), np.zeros(n)
        for feature, threshold, leaf_path in zip(packed["feature"] * n, packed["threshold"], packed["leaf_path"]):
            place = np.zeros(n, dtype=np.int64)
            for _ in range(depth):
                goes_left = values.take(feature.take(place) + rows) < threshold.take(place)
                place = 2 * place + 2 - goes_left
            total += leaf_path.take(place - (2**depth - 1))
        means.append(total / n_trees)
    return np.concatenate(means)


def score_isolation_forest(
    df: DataFrame, nodes: pd.DataFrame, m: int, features_col: str = "features", score_col: str = "anomaly_score"
) -> DataFrame:
    """Add ``score_col`` in (0, 1], higher is stranger. The node table is broadcast."""
    spark = df.sparkSession
    packed = spark.sparkContext.broadcast(_pack(nodes))
    norm = float(average_path(np.array([float(m)]))[0]) or 1.0

    @F.pandas_udf(T.DoubleType())
    def score(features: pd.Series) -> pd.Series:
        if len(features) == 0:
            return pd.Series([], dtype=float)
        x = np.vstack(features.to_numpy()).astype(float)
        return pd.Series(np.power(2.0, -path_lengths(x, packed.value) / norm))

    return df.withColumn(score_col, score(F.col(features_col)))
