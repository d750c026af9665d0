"""Exact search for the vectors with the largest inner products, by trees over their distances.

Vectors are dealt to M-trees. A node stands for the vectors within a radius of its routing vector
``c`` and keeps its distance to the parent's. For a query ``q``, no vector ``x`` at distance ``d``
from ``c`` has ``q.x`` above ``q.c + |q| d``; so a parent's product bounds those of its children
before any is computed, and nodes are opened from the best bound down until none can matter.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.sources.tables import materialize

#: Vectors of a page and children of a node; vectors of a tree and queries searched together, about.
PAGE, CHILDREN, TREE, BLOCK = 128, 16, 10_000, 500

NODE = np.dtype([("center", "i4"), ("begin", "i4"), ("end", "i4"), ("leaf", "?"), ("radius", "f8"), ("apart", "f8")])


def build_tree(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Nodes, the vectors' order by page, and each one's distance to its page's routing vector.

    ``begin`` and ``end`` are places in the order for a leaf, else numbers of nodes; node 0 is the
    root and ``apart`` a node's distance to its parent's routing vector. Vectors are distinct.
    """

    def distance(members: np.ndarray, center: int) -> np.ndarray:
        return np.sqrt(((vectors[members] - vectors[center]) ** 2).sum(axis=1))

    rng = np.random.default_rng(0)
    everything = np.arange(len(vectors))
    nodes, members, order, apart = [(0, 0, 0, False, distance(everything, 0).max(), 0.0)], [everything], [], []
    placed = n = 0
    while n < len(nodes):
        center, own = nodes[n][0], members[n]
        if len(own) <= PAGE:
            nodes[n] = (center, placed, placed + len(own), True, *nodes[n][4:])
            order.append(own)
            apart.append(distance(own, center))
            placed += len(own)
        else:
            pivots = rng.choice(own, CHILDREN, replace=False)
            away = np.stack([distance(own, p) for p in pivots])
            nearest = away.argmin(axis=0)
            nodes[n] = (center, len(nodes), len(nodes) + len(np.unique(nearest)), False, *nodes[n][4:])
            for i in np.unique(nearest):
                near = nearest == i
                nodes.append((pivots[i], 0, 0, False, away[i, near].max(), distance(pivots[i : i + 1], center)[0]))
                members.append(own[near])
        members[n] = None
        n += 1
    return np.array(nodes, NODE), np.concatenate(order), np.concatenate(apart)


def _best(which: np.ndarray, scores: np.ndarray, found: np.ndarray, k: int, least: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` best finds of each query, ties to the smaller id; raises ``least`` to each ``k``-th score."""
    order = np.lexsort((found, -scores, which))
    which, scores, found = which[order], scores[order], found[order]
    ends = np.cumsum(np.bincount(which, minlength=len(least)))
    starts = np.append(0, ends[:-1])
    full = ends - starts >= k
    least[full] = scores[starts[full] + k - 1]
    kept = np.arange(len(which)) - starts[which] < k
    return which[kept], scores[kept], found[kept]


def search(nodes: np.ndarray, centers: np.ndarray, vectors: np.ndarray, apart: np.ndarray, ids: np.ndarray, queries: np.ndarray, own_ids: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The ``k`` largest products of each of ``queries`` with the tree's vectors, ties to the smaller of ``ids``.

    Returns the query's number, the score and the id of each. A node is opened once, for all queries
    that its bound leaves open, from the best bound down.
    """
    lengths = np.maximum(np.sqrt((queries**2).sum(axis=1)) * (1 + 1e-9), 1e-30)
    least = np.full(len(queries), -np.inf)
    best, fresh, waiting = (np.empty(0, np.int64), np.empty(0), ids[:0]), [], 0
    heap = [(-np.inf, 0, queries @ centers[0])]
    while heap:
        _, n, products = heapq.heappop(heap)
        part = slice(nodes["begin"][n], nodes["end"][n])
        asking = np.flatnonzero(products + lengths * nodes["radius"][n] >= least - 1e-3)
        if not len(asking):
            continue
        # A member this far from the routing vector, or farther, can matter to one of the queries.
        far = ((least[asking] - 1e-3 - products[asking]) / lengths[asking]).min()
        if nodes["leaf"][n]:
            rows = np.flatnonzero(apart[part] >= far) + part.start
            scores = queries[asking] @ vectors[rows].T
            query, row = np.nonzero(scores >= least[asking, None])
            which, found = asking[query], ids[rows[row]]
            other = found != own_ids[which]
            fresh.append((which[other], scores[query, row][other], found[other]))
            waiting += len(which)
            if waiting >= k * len(queries) // 4:
                best, fresh, waiting = _best(*map(np.concatenate, zip(best, *fresh)), k, least), [], 0
        else:
            radius = nodes["radius"][part]
            open_ = np.flatnonzero(nodes["apart"][part] + radius >= far)
            children = np.full((len(open_), len(queries)), -np.inf)
            children[:, asking] = centers[part][open_] @ queries[asking].T
            bounds = children[:, asking].mean(axis=1) + lengths[asking].mean() * radius[open_]
            for child, bound, p in zip((open_ + part.start).tolist(), bounds.tolist(), children):
                heapq.heappush(heap, (-bound, child, p))
    return _best(*map(np.concatenate, zip(best, *fresh)), k, least)


def _matrix(column: pa.Array) -> np.ndarray:
    return np.asarray(column.flatten(), float).reshape(len(column), -1)


def plant_trees(vectors: DataFrame, k: int) -> DataFrame:
    """Trees over vectors (``vec_id``, ``vector``), one row each with its pages as binaries.

    Of equal vectors in a tree, the ``k + 1`` smallest ids are kept: no other one can be among the
    best ``k`` of any query.
    """

    def plant(key: tuple[pa.Scalar, pa.Scalar], table: pa.Table) -> pa.Table:
        ids, rows = np.asarray(table.column("vec_id")), _matrix(table.column("vector").combine_chunks())
        by_id = np.argsort(ids, kind="stable")
        ids, rows = ids[by_id], rows[by_id]
        distinct, same = np.unique(rows, axis=0, return_inverse=True)
        nodes, order, apart = build_tree(distinct)
        groups = np.argsort(same, kind="stable")
        counts = np.bincount(same)
        kept = groups[np.arange(len(groups)) - np.repeat(np.cumsum(counts) - counts, counts) <= k]
        place = np.empty(len(order), np.int64)
        place[order] = np.arange(len(order))
        kept = kept[np.argsort(place[same[kept]], kind="stable")]
        # Pages hold a row for each id: ends move on by the copies before them.
        ends = np.append(0, np.cumsum(np.minimum(counts, k + 1)[order]))
        leaf = nodes["leaf"]
        nodes["begin"][leaf], nodes["end"][leaf] = ends[nodes["begin"][leaf]], ends[nodes["end"][leaf]]
        parts = [nodes, distinct[nodes["center"]], rows[kept], apart[place[same[kept]]], ids[kept]]
        return pa.table([pa.array([x.as_py()]) for x in key] + [pa.array([np.ascontiguousarray(p).tobytes()], pa.binary()) for p in parts], names=names)

    names = ["width", "tree", "nodes", "centers", "vectors", "apart", "ids"]
    return vectors.groupBy("width", "tree").applyInArrow(plant, "width long, tree long, nodes binary, centers binary, vectors binary, apart binary, ids binary")


def usable(vector: Column) -> Column:
    """Whether a vector is there, and all of its components are finite numbers."""
    return F.coalesce(F.forall(vector, lambda x: F.coalesce(F.abs(x) < float("inf"), F.lit(False)) & ~F.isnan(x)), F.lit(False))


def largest_products(vectors: DataFrame, queries: Column, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner products for each query, the query's own row left out.

    ``vectors`` has a unique ``vec_id`` and a ``vector`` of whole numbers; ``queries`` says which rows
    are queries. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, ties to the smaller
    id, and fewer rows where there are fewer vectors. Vectors that are null or hold null or
    non-finite components take no part; those of different lengths don't meet.
    """
    vectors = vectors.filter(usable(F.col("vector"))).select(F.col("vec_id").cast("long").alias("vec_id"), F.col("vector").cast("array<double>").alias("vector"), queries.alias("query"))
    vectors = materialize(vectors.withColumn("width", F.size("vector").cast("long")), "vectors")
    trees = vectors.count() // TREE + 1
    planted = materialize(plant_trees(vectors.select("width", F.pmod(F.xxhash64("vec_id"), F.lit(trees)).alias("tree"), "vec_id", "vector"), k), "metric_trees")
    asked = vectors.filter("query")
    block = F.pmod(F.xxhash64(F.lit("block"), "vec_id"), F.lit(asked.count() // BLOCK + 1)).alias("block")
    blocks = asked.groupBy("width", block).agg(F.collect_list(F.struct("vec_id", "vector")).alias("queries"))
    meetings = blocks.withColumn("tree", F.explode(F.sequence(F.lit(0), F.lit(trees - 1)).cast("array<bigint>"))).join(planted, ["width", "tree"])

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                raw = [batch.column(c)[row].as_buffer() for c in ("nodes", "centers", "vectors", "apart", "ids")]
                width = batch.column("width")[row].as_py()
                nodes, apart, ids = np.frombuffer(raw[0], NODE), np.frombuffer(raw[3]), np.frombuffer(raw[4], np.int64)
                centers, rows = np.frombuffer(raw[1]).reshape(len(nodes), width), np.frombuffer(raw[2]).reshape(len(ids), width)
                queries = batch.column("queries")[row].values
                own_ids = np.asarray(queries.field("vec_id"))
                which, scores, found = search(nodes, centers, rows, apart, ids, _matrix(queries.field("vector")), own_ids, k)
                columns = own_ids[which], found, scores
                yield pa.RecordBatch.from_arrays([pa.array(c.astype(np.int64)) for c in columns], names=["query_id", "vec_id", "score"])

    answers = meetings.select("width", "queries", *planted.columns[2:]).mapInArrow(look_up, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return answers.withColumn("rank", rank).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
