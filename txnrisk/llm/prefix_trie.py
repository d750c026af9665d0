"""The prefix trie of conversations: which beginnings they share, and what caching these would save.

Conversations are sorted by their turns, so that those which share a beginning stand side by side.
Neighbours are linked at the depth of their common beginning; merging components by falling depth
(union-find) builds the branching nodes of a partition's trie. Its nodes between them need no links,
as their values follow from running sums. Only the few nodes on the edges of a partition, which the
conversations next to it share, are still open. Each partition counts just what its neighbour on the
left hasn't, so the open nodes of all partitions are merged by adding up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.sources.tables import materialize

#: Bytes that stand for a turn: the start of a SHA-256 of its role and text, and the text's length.
DIGEST, TURN = 16, 20

#: Bytes of sorted conversations that one task links.
PART_BYTES = 4 << 20

VALUES = ["conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def gather_turns(rows: DataFrame) -> DataFrame:
    """Conversations (``conv_id``, ``turns``) from a table with a row for each turn.

    Turns are ordered by ``turn``, null first, then role and text. A null role or text is empty.
    Rows without a ``conv_id`` belong to no conversation and are left out.
    """
    turn = F.struct("turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    found = rows.filter("conv_id is not null").groupBy("conv_id").agg(F.sort_array(F.collect_list(turn)).alias("turns"))
    return found.withColumn("turns", F.transform("turns", lambda t: F.struct(t["role"].alias("role"), t["text"].alias("text"))))


def turn_code(turn: Column) -> Column:
    """``TURN`` bytes, in hex, that are equal for equal turns only."""
    role, text = (F.coalesce(turn[c], F.lit("")) for c in ("role", "text"))
    digest = F.sha2(F.concat(F.octet_length(role).cast("string"), F.lit(":"), role, text), 256)
    return F.concat(F.left(digest, F.lit(2 * DIGEST)), F.lpad(F.hex(F.octet_length(text)), 2 * (TURN - DIGEST), "0"))


def distinct_paths(conversations: DataFrame) -> DataFrame:
    """Each distinct sequence of turns (``path``) with its number of conversations and their ids.

    ``conv_id`` is the smallest id and ``ends_sha256`` a digest of all ids. Ids are sorted in ranges,
    joined within them and then digested in a stream, as copies of one conversation may be most of all.
    """

    def join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                paths, ids = batch.column("path"), np.asarray(batch.column("conv_id"))
                keys = np.array(batch.column("key").to_pylist(), object)
                first = np.append(0, np.flatnonzero(keys[1:] != keys[:-1]) + 1)
                ends = np.append(first[1:], len(ids))
                joined = [",".join(map(str, ids[a:b].tolist())) for a, b in zip(first, ends)]
                columns = [batch.column("key").take(pa.array(first)), paths.take(pa.array(first)), pa.array(ids[first]), pa.array(ends - first), pa.array(joined, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["key", "path", "conv_id", "n", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = ["path", "conv_id", "n", "ends_sha256"]
        current, path, low, total, sha = None, None, 0, 0, hashlib.sha256()
        for batch in batches:
            done = []
            for key, own, conv_id, n, ids in zip(*(batch.column(c).to_pylist() for c in ("key", "path", "conv_id", "n", "ids"))):
                if key != current:
                    if current is not None:
                        done.append((path, low, total, sha.hexdigest()))
                    current, path, low, total, sha = key, own, conv_id, 0, hashlib.sha256()
                else:
                    sha.update(b",")
                sha.update(ids.encode())
                total += n
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in zip(*done)], names=names)
        if current is not None:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (path, low, total, sha.hexdigest())], names=names)

    codes = F.array_join(F.transform(F.coalesce("turns", F.array()), turn_code), "")
    members = conversations.filter("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"), F.unhex(codes).alias("path"))
    members = materialize(members.withColumn("key", F.sha2("path", 256)), "conversation_paths")
    ranges = members.repartitionByRange("key", "conv_id").sortWithinPartitions("key", "conv_id")
    joined = ranges.mapInArrow(join_ids, "key string, path binary, conv_id long, n long, ids string")
    return joined.repartition("key").sortWithinPartitions("key", "conv_id").mapInArrow(digest, "path binary, conv_id long, n long, ends_sha256 string")


def shared_turns(paths: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """How many first turns each path shares with the one before it; ``starts`` are turns of ``paths``."""
    sizes = np.diff(starts)
    own = np.arange(starts[1], starts[-1])
    path = np.repeat(np.arange(1, len(sizes)), sizes[1:])
    place = own - starts[path]
    differs = place >= sizes[path - 1]
    inside = np.flatnonzero(~differs)
    differs[inside] = (paths[own[inside]] != paths[starts[path[inside] - 1] + place[inside]]).any(1)
    shared = sizes[1:].copy()
    np.minimum.at(shared, path[differs] - 1, place[differs])
    return shared


def link(shared: np.ndarray, depths: np.ndarray, lows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Branching nodes from sorted paths of these ``depths`` that share ``shared`` turns with the one before.

    Returns each node's depth, first path, last path, smallest id, parent (-1: none), and the number
    of its children but the first. The first ``len(depths)`` nodes are the ends of the paths.
    """
    count = len(depths)
    depth, first, last, low = depths.tolist(), list(range(count)), list(range(count)), lows.tolist()
    parent, more = [-1] * count, [0] * count
    root, top = list(range(count)), list(range(count))

    def find(path: int) -> int:
        while root[path] != path:
            root[path] = root[root[path]]
            path = root[path]
        return path

    for right in (np.argsort(-shared, kind="stable") + 1).tolist():
        level, a, b = int(shared[right - 1]), find(right - 1), find(right)
        node, other = top[a], top[b]
        if depth[node] > level:
            parent[node] = len(depth)
            depth.append(level)
            first.append(first[node])
            last.append(last[node])
            low.append(low[node])
            parent.append(-1)
            more.append(0)
            node = parent[node]
        parent[other] = node
        last[node], low[node] = last[other], min(low[node], low[other])
        more[node] += 1
        # The larger component keeps its root.
        a, b = (a, b) if last[top[a]] - first[top[a]] >= last[other] - first[other] else (b, a)
        root[b], top[a] = a, node
    return tuple(np.array(x, np.int64) for x in (depth, first, last, low, parent, more))


def _path_key(path: np.ndarray, depth: int) -> str:
    return f"{depth}:{hashlib.sha256(path[:depth].tobytes()).hexdigest()}"


def build_trie(rows: pa.Table, neighbours: pa.Table) -> pa.Table:
    """All nodes of one partition's paths.

    Open nodes, which other partitions may share, have a ``key``; so do the parents of nodes right
    below them (``parent_key``).
    """
    rows = rows.sort_by("path")
    raw = [rows["path"][i].as_buffer() for i in range(len(rows))]
    before, after = (neighbours[c][0].as_py() for c in ("before", "after"))
    blobs = [before or b"", *raw, after or b""]
    starts = np.append(0, np.cumsum([len(b) // TURN for b in blobs]))
    turns = np.frombuffer(b"".join(blobs), np.uint8).reshape(-1, TURN)
    common = shared_turns(turns.view(np.uint32), starts)
    if before is None:
        common[0] = -1
    if after is None:
        common[-1] = -1
    left, shared, right = int(common[0]), common[1:-1], int(common[-1])
    starts = starts[1:-1]
    depths = np.diff(starts)
    depth, first, last, low, parent, more = link(shared, depths, np.asarray(rows["conv_id"]))
    count = len(depths)

    # Running sums over the paths: conversations, their bytes, bytes of turns that a path doesn't share with the one before, and leaves.
    n = np.asarray(rows["n"])
    size = turns[:, DIGEST:].copy().view(">u4").ravel().astype(np.int64)
    upto = np.append(0, np.cumsum(size))
    total = upto[starts[1:]] - upto[starts[:-1]]
    held = np.append(max(left, 0), shared)
    new = upto[starts[1:]] - upto[starts[:-1] + held]
    leaf = np.append(shared, right) < depths
    sums = [np.append(0, np.cumsum(x)) for x in (n, n * total, new, leaf)]

    # A node of the trie for each depth between a branching node and its parent.
    top = np.where(parent >= 0, depth[parent], -1)
    lengths = depth - top
    # Paths that go on below the end of another are its children, so no end is counted twice.
    node = np.repeat(np.arange(len(depth)), lengths)
    level = np.arange(len(node)) - np.repeat(np.cumsum(lengths) - lengths, lengths) + top[node] + 1
    a, b = first[node], last[node] + 1
    convs, written, fresh, leaves = (s[b] - s[a] for s in sums)
    above = upto[starts[a] + np.maximum(level - 1, 0)] - upto[starts[a]]
    own = upto[starts[a] + held[a]] - upto[starts[a]]
    saved = written - convs * above - (fresh - np.maximum(above - own, 0))
    known = np.where(a == 0, left, -1)
    bottom = level == depth[node]
    goes_on = depths[a] > level
    children = np.where(bottom, more[node], 0) + (goes_on & (known <= level))
    is_open = (level == 0) | ((a == 0) & (level <= left)) | ((b == count) & (level <= right))

    keys: dict[tuple[int, int], str] = {}

    def key(path: int, at: int) -> str:
        side = path if not path else count - 1
        if (side, at) not in keys:
            keys[side, at] = _path_key(turns[starts[side] : starts[side + 1]], at)
        return keys[side, at]

    open_keys = [key(0 if x == 0 else y, d) if o else None for x, y, d, o in zip(a.tolist(), b.tolist(), level.tolist(), is_open.tolist())]
    at = np.cumsum(lengths) - lengths
    up = np.where(level > top[node] + 1, np.arange(len(node)) - 1, np.where(parent[node] >= 0, at[parent[node]] + lengths[parent[node]] - 1, -1))
    parent_keys = [open_keys[u] if u >= 0 else None for u in up.tolist()]
    parent_low = pa.array(np.where(up >= 0, low[node[up]], 0), mask=up < 0)
    end = pa.array(np.where(bottom & (node < count), node, 0), mask=~(bottom & (node < count)))
    columns = {"part": pa.array(np.full(len(node), rows["part"][0].as_py(), np.int32)), "key": pa.array(open_keys, pa.string()), "parent_key": pa.array(parent_keys, pa.string())}
    columns |= {"depth": pa.array(level), "conv_id": pa.array(low[node]), "parent_conv_id": parent_low, "n_convs": pa.array(convs), "n_children": pa.array(children)}
    columns |= {"n_leaves": pa.array(leaves.astype(np.int64)), "saved_tokens": pa.array(saved), "ends_sha256": rows["ends_sha256"].combine_chunks().take(end)}
    return pa.table(columns)


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """Every distinct beginning of the conversations (``conv_id``, ``turns``), as nodes of a trie.

    ``turns`` is an array of structs with ``role`` and ``text``; nulls in it are empty, a null array
    has no turns. Rows without an id are left out, and repeated ids count each time; other columns
    are ignored. Without conversations there are no nodes. A node is named by its depth and its
    ``conv_id``, the smallest id of the ``n_convs`` conversations that begin so. ``saved_tokens``
    is what the node and all below it would save if shared turns were read once, in bytes of text,
    and ``ends_sha256`` a digest of the ids of conversations that end here, in ascending order.
    """
    paths = materialize(distinct_paths(conversations), "distinct_paths")
    size = paths.agg(F.sum(F.octet_length("path") + 100)).first()[0] or 0
    ordered = materialize(paths.repartitionByRange(size // PART_BYTES + 1, "path").withColumn("part", F.spark_partition_id()), "sorted_paths")
    order = Window.orderBy("part")
    edges = ordered.groupBy("part").agg(F.min("path").alias("first"), F.max("path").alias("last"))
    edges = edges.select("part", F.lag("last").over(order).alias("before"), F.lead("first").over(order).alias("after"))
    schema = "part int, key string, parent_key string, depth long, conv_id long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, ends_sha256 string"
    nodes = materialize(ordered.groupBy("part").cogroup(edges.groupBy("part")).applyInArrow(build_trie, schema), "trie_nodes")

    merged = nodes.filter("key is not null").groupBy("key", "parent_key", "depth").agg(F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in VALUES[1:]), F.max("ends_sha256").alias("ends_sha256"))
    merged = materialize(merged, "merged_nodes")
    # An open node's children are spread over partitions: each partition looks its open nodes up once.
    known = nodes.filter("key is not null").select("part", "key").join(merged.select("key", F.col("conv_id").alias("merged_id")), "key")
    known = known.withColumnRenamed("key", "parent_key")
    columns = [F.col("conv_id"), F.col("depth"), F.col("parent_conv_id"), *map(F.col, VALUES[1:]), F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")]
    inner = nodes.filter("key is null and parent_key is null").select(columns)
    below = nodes.filter("key is null").join(known, ["part", "parent_key"]).withColumn("parent_conv_id", F.col("merged_id")).select(columns)
    parents = merged.select(F.col("key").alias("parent_key"), F.col("conv_id").alias("parent_conv_id"))
    return inner.unionAll(below).unionAll(merged.join(parents, "parent_key", "left").select(columns))
