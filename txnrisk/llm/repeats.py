"""Remove passages that occur more than once in a corpus, word for word.

Every text is cut into reference blocks of half a window. A repeated window covers a whole block of
its own text, and that block's words turn up somewhere in the other text too. So all blocks are
indexed and probed with every run of words as long as a block. Around blocks that were hit, whole
windows are compared; runs of repeated windows are the maximal repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.llm.words import document_key, hashed_words, slices, window_hashes

#: Text that is hashed before its blocks and windows are dealt to shards, and text of a shard.
BATCH_BYTES, SHARD_BYTES = 8 << 20, 20 << 20

#: Bits that say which blocks were hit. With more hits than an eighth of this, more windows are
#: compared than need be, but none is missed.
HIT_BITS = 1 << 27


def _runs(words: np.ndarray, counts: np.ndarray, length: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Runs of ``length`` words in texts with a whole ``window``: their hashes, texts and places in the text."""
    text = np.repeat(np.arange(len(counts)), counts)
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    inside = np.flatnonzero((place + length <= counts[text]) & (counts[text] >= window))
    return window_hashes(words, length)[inside] if len(inside) else words[:0], text[inside], place[inside]


def _shard(hashes: np.ndarray, shards: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).astype(np.int64)


def _equal_runs(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """An order of the hashes, where each value starts in it, and whether it occurs several times."""
    order = np.argsort(hashes, kind="stable")
    first = np.flatnonzero(np.append(True, hashes[order][1:] != hashes[order][:-1])[: len(order)])
    return order, first, np.diff(np.append(first, len(order))) > 1


def _deal(hashes: np.ndarray, shards: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The shards that get any of the hashes, an order by shard, and the bounds of each shard in it."""
    shard = _shard(hashes, shards)
    order = np.argsort(shard, kind="stable")
    own, first = np.unique(shard[order], return_index=True)
    return own.astype(np.int32), order, np.append(first, len(order))


def _binaries(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.array([values[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])], pa.binary())


def hit_blocks(docs: DataFrame, window: int, shards: int) -> np.ndarray:
    """A bit for each hash value of a reference block whose words also start anywhere else.

    ``docs`` has ``text``. The bits are a fixed 16 MB, whatever the input.
    """
    block = (window + 1) // 2
    own_bits = min(HIT_BITS // shards, 1 << 23) // 8 * 8

    def probe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                hashes, _, place = _runs(*hashed_words(part, "text", fold_case=False), block, window)
                # Equal runs of a batch are sent once, with a note that there are several.
                order, first, several = _equal_runs(hashes)
                anchor = np.logical_or.reduceat(place[order] % block == 0, first) if len(order) else several
                hashes = hashes[order][first]
                own, order, bounds = _deal(hashes, shards)
                low = hashes[order].astype(np.uint32)
                notes = (anchor[order] + 2 * several[order]).astype(np.uint8)
                yield pa.RecordBatch.from_arrays([pa.array(own), _binaries(low, bounds), _binaries(notes, bounds)], names=["shard", "hashes", "notes"])

    def match(key: tuple[pa.Scalar], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, notes = [], []
        for batch in batches:
            hashes += [np.frombuffer(x.as_buffer(), np.uint32) for x in batch.column("hashes")]
            notes += [np.frombuffer(x.as_buffer(), np.uint8) for x in batch.column("notes")]
        values, notes = np.concatenate(hashes), np.concatenate(notes)
        order, first, several = _equal_runs(values)
        noted = np.bitwise_or.reduceat(notes[order], first)
        hit = (noted & 1 > 0) & ((noted & 2 > 0) | several)
        bits = np.zeros(own_bits, bool)
        bits[values[order][first][hit] % own_bits] = True
        yield pa.RecordBatch.from_arrays([pa.array([key[0].as_py()], pa.int32()), pa.array([np.packbits(bits).tobytes()])], names=["shard", "bits"])

    dealt = docs.select("text").mapInArrow(probe, "shard int, hashes binary, notes binary")
    found = dealt.groupBy("shard").applyInArrow(match, "shard int, bits binary")
    bits = np.zeros((shards, own_bits // 8), np.uint8)
    for row in found.collect():
        bits[row.shard] = np.frombuffer(row.bits, np.uint8)
    return bits


def repeated_windows(docs: DataFrame, window: int, shards: int) -> DataFrame:
    """The ``starts`` of windows of documents (``key``, ``text``) whose words also start anywhere else.

    Starts are counted in words from 0. Documents without any have no row.
    """
    block = (window + 1) // 2
    hits = docs.sparkSession.sparkContext.broadcast(hit_blocks(docs, window, shards))

    def near_hits(words: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The windows that cover a block that was hit: they start there, or up to a block before."""
        before = np.cumsum(counts) - counts
        hashes, text, place = _runs(words, counts, block, window)
        anchor = place % block == 0
        hashes, at = hashes[anchor], (before[text] + place)[anchor]
        bits, own_bits = hits.value, hits.value.shape[1] * 8
        bit = hashes.astype(np.uint32) % np.uint32(own_bits)
        at = at[bits[_shard(hashes, shards), bit >> 3] >> (7 - (bit & 7)) & 1 > 0]
        wanted = np.zeros(len(words) + block, np.int64)
        np.add.at(wanted, at + 1, -1)
        np.add.at(wanted, np.maximum(0, at - block + 1), 1)
        hashes, text, place = _runs(words, counts, window, window)
        chosen = np.cumsum(wanted)[before[text] + place] > 0
        return hashes[chosen], text[chosen], place[chosen]

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text", BATCH_BYTES):
                hashes, text, place = near_hits(*hashed_words(part, "text", fold_case=False))
                keys, place = np.asarray(part.column("key"))[text], place.astype(np.int32)
                # Windows that repeat within the batch are settled: their places are sent without a
                # hash, by document. One hash of each is sent without a place, to tell other batches.
                order, first, several = _equal_runs(hashes)
                settled = np.sort(order[np.repeat(several, np.diff(np.append(first, len(order))))])
                own, by, bounds = _deal(keys[settled].view(np.uint64), shards)
                yield pa.RecordBatch.from_arrays([pa.array(own), pa.nulls(len(own), pa.binary()), *(_binaries(x[settled][by], bounds) for x in (keys, place))], names=names)
                sent = np.sort(order[first])
                place[order[first[several]]] = -1
                own, by, bounds = _deal(hashes[sent], shards)
                yield pa.RecordBatch.from_arrays([pa.array(own), *(_binaries(x[sent][by], bounds) for x in (hashes, keys, place))], names=names)

    names = ["shard", "hashes", "keys", "places"]

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, keys, places, known = [np.empty(0, np.uint64)], [np.empty(0, np.int64)], [np.empty(0, np.int32)], []
        for batch in batches:
            for h, k, p in zip(*(batch.column(c) for c in names[1:])):
                k, p = np.frombuffer(k.as_buffer(), np.int64), np.frombuffer(p.as_buffer(), np.int32)
                if h.is_valid:
                    hashes.append(np.frombuffer(h.as_buffer(), np.uint64))
                    keys.append(k)
                    places.append(p)
                else:
                    known.append((k, p))
        order, first, several = _equal_runs(np.concatenate(hashes))
        found = order[np.repeat(several, np.diff(np.append(first, len(order))))]
        keys, places = (np.concatenate([np.concatenate(x)[found], *more]) for x, more in ((keys, [k for k, _ in known]), (places, [p for _, p in known])))
        keys, places = keys[places >= 0], places[places >= 0]
        own, by, bounds = _deal(keys.view(np.uint64), shards)
        yield pa.RecordBatch.from_arrays([pa.array(own), *(_binaries(x[by], bounds) for x in (keys, places))], names=["part", "keys", "places"])

    def gather(table: pa.Table) -> pa.Table:
        keys, places = (np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table[c]]) for c, kind in (("keys", np.int64), ("places", np.int32)))
        order = np.lexsort((places, keys))
        keys, places = keys[order], places[order]
        new = np.append(True, (keys[1:] != keys[:-1]) | (places[1:] != places[:-1]))
        own, first = np.unique(keys[new], return_index=True)
        starts = pa.ListArray.from_arrays(pa.array(np.append(first, new.sum()).astype(np.int32)), pa.array(places[new]))
        return pa.table([pa.array(own), starts], names=["key", "starts"])

    dealt = docs.select("key", "text").mapInArrow(compare, "shard int, hashes binary, keys binary, places binary")
    found = dealt.groupBy("shard").applyInArrow(match, "part int, keys binary, places binary")
    return found.groupBy("part").applyInArrow(gather, "key long, starts array<int>")


def remove_repeats(docs: DataFrame, window: int = 35) -> DataFrame:
    """A row for each document (``doc_id``, ``text``) without the words of windows that repeat.

    A window is ``window`` consecutive words of one document; it repeats if the same words start
    anywhere else, in the same document too. All occurrences go. Returns ``doc_id``, ``n_words``,
    ``n_removed`` and ``kept``, the other words joined by one space; a null text has no words.
    """
    docs = docs.select("doc_id", "text").withColumn("key", document_key())
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    starts = repeated_windows(docs, window, size // SHARD_BYTES + 1)

    def trim(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                n_words, n_removed, kept = [], [], []
                for text, starts in zip(part.column("text"), part.column("starts")):
                    words = (text.as_py() or "").encode().split()
                    n_words.append(len(words))
                    if starts.is_valid:
                        at = starts.values.to_numpy()
                        covered = np.zeros(len(words) + 1, np.int64)
                        np.add.at(covered, at, 1)
                        np.add.at(covered, at + window, -1)
                        words = list(compress(words, (np.cumsum(covered) == 0).tolist()))
                    n_removed.append(n_words[-1] - len(words))
                    kept.append(b" ".join(words))
                columns = [part.column("doc_id"), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())]
                yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "n_words", "n_removed", "kept"])

    joined = docs.join(starts, "key", "left").select("doc_id", "text", "starts")
    return joined.mapInArrow(trim, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_words long, n_removed long, kept string")
