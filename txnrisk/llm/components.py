"""Connected components of graphs that are too large for one machine."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.sources.tables import materialize


def forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The links a-b as fewer ones that connect the same nodes: each node to its smallest one."""
    nodes, place = np.unique(np.concatenate([a, b]), return_inverse=True)
    u, v = place[: len(a)], place[len(a) :]
    root = np.arange(len(nodes))
    while not np.array_equal(root[u], root[v]):
        np.minimum.at(root, np.maximum(root[u], root[v]), np.minimum(root[u], root[v]))
        while not np.array_equal(root, root[root]):
            root = root[root]
    moved = root != np.arange(len(nodes))
    return nodes[moved], nodes[root[moved]]


def _thin(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest(*(np.asarray(batch.column(i)) for i in (0, 1)))], names=["a", "b"])


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node (``root``) that each ``node`` of the links (``a``, ``b``) can reach.

    Nodes are long integers, not null. Only nodes with a link to another one and a smaller root
    are returned. Each round links all neighbours of a node to the smallest of them, first the
    larger neighbours, then the smaller ones, until every node is linked to its root alone. The
    rounds grow with the logarithm of the longest path; each one's links are saved.
    """
    links = links.mapInArrow(_thin, "a long, b long")
    before = None
    while True:
        links = materialize(links.filter("a <> b").distinct(), "links")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("low").alias("b")).filter("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("low"))
        links = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("low").alias("b"))
