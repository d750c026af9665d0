"""Encode texts as byte-level BPE token ids and decode them, long texts in parallel chunks.

A long text is cut into chunks that overlap. Each chunk is split into pre-tokens on its own; from
an arbitrary start these may be wrong at first, but once two neighbours share a boundary in their
overlap, they agree from there on. The text is cut at such boundaries and the pieces are encoded.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.words import slices
from txnrisk.sources.tables import materialize

#: How the vocabulary's makers split texts into pre-tokens.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Characters of a chunk, and how far it reads into the next one.
CHUNK, OVERLAP = 1 << 15, 1 << 10


def parse_ranks(rank_file: bytes) -> dict[bytes, int]:
    """The rank of each token of a rank file: a base64 token and its rank on each line."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_file.splitlines())}


def safe_boundaries(text: str, begin: int, start: int, stop: int, pattern: str = SPLIT_PATTERN) -> list[int]:
    """Ends of pre-tokens from ``start`` to ``stop``, splitting ``text`` from its character ``begin``.

    Only ends between a letter or digit and another character count: there, a text can be cut in
    two without a change to the pre-tokens on either side.
    """
    ends = (m.end() for m in regex.compile(pattern).finditer(text, begin))
    return [e for e in ends if start <= e < min(stop, len(text)) and text[e - 1].isalnum() and not text[e].isalnum()]


def _encoder(docs: DataFrame, ranks: bytes, pattern: str):
    """A function for ``mapInArrow`` that puts ``ids`` in place of ``text``, the last column."""
    shared = docs.sparkSession.sparkContext.broadcast(ranks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoding = tiktoken.Encoding("ranks", pat_str=pattern, mergeable_ranks=parse_ranks(shared.value), special_tokens={})
        for batch in batches:
            for part in slices(batch, "text"):
                ids = [encoding.encode_to_numpy(t or "", disallowed_special=()) for t in part.column("text").to_pylist()]
                ends = np.cumsum([0, *map(len, ids)], dtype=np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.RecordBatch.from_arrays([*part.columns[:-1], lists], names=[*part.schema.names[:-1], "ids"])

    return run


def chunk_cuts(chunks: DataFrame, chunk: int, overlap: int, pattern: str = SPLIT_PATTERN) -> DataFrame:
    """Where the chunks (``key``, ``chunk``, ``text``) of each text are to be cut.

    Returns ``first`` and ``last`` as offsets in the chunk's text, and ``joined``, which is false for
    all chunks of a text with two neighbours that share no boundary in their overlap.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            found = [safe_boundaries(t, 0, 1, len(t) - 4, pattern) for t in texts]
            heads = [[e for e in ends if e < overlap] for ends in found]
            tails = [[e - chunk for e in ends if e > chunk] for ends in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("chunk"), pa.array(heads, pa.list_(pa.int32())), pa.array(tails, pa.list_(pa.int32())), pa.array(map(len, texts), pa.int32())],
                names=["key", "chunk", "head", "tail", "length"],
            )

    ends = chunks.select("key", "chunk", "text").mapInArrow(run, "key long, chunk int, head array<int>, tail array<int>, length int")
    order = Window.partitionBy("key").orderBy("chunk")
    met = F.when(F.col("chunk") == 0, 0).otherwise(F.array_min(F.array_intersect("head", F.lag("tail").over(order))))
    cut = ends.select("key", "chunk", "length", met.alias("first"))
    after = F.lead("first").over(order)
    last = F.when(F.lead("chunk").over(order).isNull(), F.col("length")).otherwise(after + chunk)
    cut = cut.withColumn("last", last)
    return cut.withColumn("joined", F.count(F.when(F.col("first").isNull(), 1)).over(Window.partitionBy("key")) == 0).drop("length")


def encode(docs: DataFrame, ranks: bytes, pattern: str = SPLIT_PATTERN, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """The token ``ids`` of each document (``doc_id``, ``text``), as array<int>; no ids for null.

    ``ranks`` is a rank file's content. Strings of special tokens are ordinary text. Texts up to
    ``chunk`` characters are encoded where they are; longer ones as pieces in several tasks, or
    whole if two of their chunks never agree, as in one word that is longer than the overlap.
    """
    docs = docs.select("doc_id", "text")
    length = F.coalesce(F.length("text"), F.lit(0))
    short = docs.filter(length <= chunk)
    key = F.monotonically_increasing_id()
    long = materialize(docs.filter(length > chunk).withColumn("key", key), "long_texts")
    starts = F.sequence(F.lit(0), F.floor((F.length("text") - 1 - overlap) / chunk).cast("int"))
    chunks = long.select("key", "text", F.explode(starts).alias("chunk"))
    chunks = chunks.select("key", "chunk", F.substring("text", F.col("chunk") * chunk + 1, F.lit(chunk + overlap)).alias("text"))
    chunks = materialize(chunks.repartition("key", "chunk"), "text_chunks")
    cuts = materialize(chunk_cuts(chunks, chunk, overlap, pattern), "chunk_cuts")
    run = _encoder(docs, ranks, pattern)

    pieces = chunks.join(cuts.filter("joined"), ["key", "chunk"]).select("key", "chunk", F.substring("text", F.col("first") + 1, F.col("last") - F.col("first")).alias("text"))
    encoded = pieces.mapInArrow(run, "key long, chunk int, ids array<int>")
    whole = encoded.groupBy("key").agg(F.array_sort(F.collect_list(F.struct("chunk", "ids"))).alias("parts"))
    stitched = long.select("doc_id", "key").join(whole, "key").select("doc_id", F.flatten("parts.ids").alias("ids"))
    unjoined = long.join(cuts.filter("not joined").select("key").distinct(), "key", "left_semi").select("doc_id", "text")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, ids array<int>"
    return short.unionAll(unjoined).mapInArrow(run, schema).unionAll(stitched)


def decode(encoded: DataFrame, ranks: bytes) -> DataFrame:
    """Add ``data``, the bytes that the token ``ids`` stand for; ids that are null give null."""
    shared = encoded.sparkSession.sparkContext.broadcast(ranks)
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in encoded.schema)
    place = encoded.columns.index("ids")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokens = {rank: token for token, rank in parse_ranks(shared.value).items()}
        table = pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())
        sizes = np.asarray(pc.fill_null(pc.binary_length(table), 0))
        for batch in batches:
            lists = batch.column(place)
            ids = lists.flatten()
            # Taken one after another, the tokens' bytes lie end to end: the texts are slices of them.
            ends = np.append(0, np.cumsum(sizes[ids]))[np.append(0, np.cumsum(pc.fill_null(pc.list_value_length(lists), 0)))]
            data = pa.Array.from_buffers(pa.binary(), len(lists), [None, pa.py_buffer(ends.astype(np.int32)), table.take(ids).buffers()[2]])
            yield pa.RecordBatch.from_arrays([*batch.columns, pc.if_else(lists.is_valid(), data, None)], names=[*batch.schema.names, "data"])

    return encoded.mapInArrow(run, f"{fields}, data binary")
