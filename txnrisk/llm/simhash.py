"""Group near-duplicate documents by SimHash fingerprints, comparing all of them exactly.

Fingerprints are dealt into tiles by the population counts of their four 16-bit parts. Two
fingerprints that differ in few bits have counts that differ by as much at most, so most pairs of
tiles are skipped; the others are compared in full by exclusive-or and bit counts.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate, product

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.components import connected_components, forest
from txnrisk.llm.words import document_key, slices
from txnrisk.sources.tables import materialize

#: Fingerprints in a tile, about, and pairs compared at once.
TILE, PAIRS = 4096, 1 << 16


def fingerprint_texts(texts: list[str | None], shingle: int) -> np.ndarray:
    """The 64-bit SimHash of each text's word shingles in lower case, A-Z only; 0 without words."""
    hashes, ends = [], [0]
    digest = xxhash.xxh64_intdigest
    for text in texts:
        words = (text or "").encode().lower().split()
        whole = b" ".join(words)
        stops = list(accumulate(map(len, words), lambda done, length: done + length + 1))
        starts = [0, *(stop + 1 for stop in stops)]
        hashes += [digest(whole[a:b], 42) for a, b in zip(starts, stops[shingle - 1 :] or stops[-1:])]
        ends.append(len(hashes))
    counts = np.diff(ends)
    ones = np.zeros((len(texts), 64), np.int64)
    if hashes:
        # Bit k of all eight bytes is counted at once, in runs of up to 255 hashes of one text.
        runs = -(-counts // 255)
        own = np.repeat(np.arange(len(texts)), runs)
        first = np.flatnonzero(np.diff(own, prepend=-1))
        starts = np.repeat(ends[:-1], runs) + 255 * (np.arange(len(own)) - np.repeat(np.cumsum(runs) - runs, runs))
        values = np.array(hashes, np.uint64)
        for k in range(8):
            bytewise = np.add.reduceat((values >> np.uint64(k)) & np.uint64(0x0101010101010101), starts)
            ones[own[first], k::8] = np.add.reduceat(bytewise.view(np.uint8).reshape(-1, 8), first, axis=0, dtype=np.int64)
    return np.packbits(2 * ones > counts[:, None], axis=1, bitorder="little").view("<u8")[:, 0]


def fingerprints(docs: DataFrame, shingle: int = 3) -> DataFrame:
    """A row (``doc_id``, ``fingerprint`` long) for each document (``doc_id``, ``text``); null is empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                prints = fingerprint_texts(part.column("text").to_pylist(), shingle)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(prints.view(np.int64))], names=["doc_id", "fingerprint"])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return docs.mapInArrow(run, "doc_id long, fingerprint long")


def close_pairs(a: np.ndarray, b: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints of ``a`` and ``b`` at most ``radius`` bits apart."""
    found = []
    step = max(1, PAIRS // len(b))
    for i in range(0, len(a), step):
        near = np.bitwise_count(a[i : i + step, None] ^ b[None, :]) <= radius
        if near.any():
            x, y = np.nonzero(near)
            found.append(forest(a[i + x], b[y]))
    return forest(*(np.concatenate(x) for x in zip(*found))) if found else (a[:0], a[:0])


def near_links(prints: DataFrame, radius: int) -> DataFrame:
    """Links (``a``, ``b``) that connect all distinct ``fingerprint`` values within ``radius`` bits."""
    counts = [F.bit_count(F.shiftright("fingerprint", 16 * i).bitwiseAND(0xFFFF)) for i in range(4)]
    cell = sum(F.shiftleft(c, 5 * i) for i, c in enumerate(counts))
    prints = prints.select("fingerprint", cell.alias("cell"))
    sizes = prints.groupBy("cell").agg(F.ceil(F.count("*") / TILE).alias("tiles"))
    tiles = prints.join(sizes, "cell").withColumn("tile", F.pmod(F.xxhash64("fingerprint"), F.col("tiles")))
    tiles = materialize(tiles.groupBy("cell", "tile").agg(F.collect_list("fingerprint").alias("members")), "fingerprint_tiles")
    steps = [sum(d << 5 * i for i, d in enumerate(ds)) for ds in product(range(-radius, radius + 1), repeat=4) if sum(map(abs, ds)) <= radius]
    others = tiles.select(F.explode(F.array(*(F.col("cell") + s for s in steps if s >= 0))).alias("other"), "cell", F.col("tile").alias("own"), F.col("members").alias("mine"))
    pairs = others.join(tiles.withColumnRenamed("cell", "at"), (F.col("other") == F.col("at")) & ((F.col("cell") != F.col("at")) | (F.col("own") <= F.col("tile"))))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            lists = [(np.asarray(c.offsets), np.asarray(c.values)) for c in (batch.column(0), batch.column(1))]
            for i in range(batch.num_rows):
                links = close_pairs(*(values[offsets[i] : offsets[i + 1]] for offsets, values in lists), radius)
                if len(links[0]):
                    found.append(links)
            if found:
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in forest(*(np.concatenate(x) for x in zip(*found)))], names=["a", "b"])

    return pairs.select("mine", "members").mapInArrow(run, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """A row (``doc_id``, ``fingerprint``, ``component_id``) for each document (``doc_id``, ``text``).

    Documents are linked if their fingerprints differ in ``radius`` bits or fewer. ``component_id``
    is the smallest ``doc_id`` that links can reach, null if no document there has an id.
    """
    prints = materialize(fingerprints(docs, shingle), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    roots = connected_components(near_links(distinct, radius)).withColumnRenamed("node", "fingerprint")
    placed = distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))
    firsts = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    return prints.join(placed.join(firsts, "root").select("fingerprint", "component_id"), "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """The documents with the smallest id of each group, all columns kept.

    Of rows with the same id and text, one stays; rows that only share an id are told apart.
    Documents without an id are no one's duplicates and stay.
    """
    keyed = docs.filter("doc_id is not null").withColumn("_key", document_key())
    groups = near_duplicates(keyed.select(F.col("_key").alias("doc_id"), "text"), shingle, radius).select(F.col("doc_id").alias("_key"), "component_id")
    members = groups.join(keyed.select("_key", "doc_id").distinct(), "_key")
    first = members.groupBy("component_id").agg(F.min(F.struct("doc_id", "_key"))["_key"].alias("_key"))
    return keyed.join(first, "_key", "left_semi").dropDuplicates(["_key"]).select(*docs.columns).unionAll(docs.filter("doc_id is null"))
