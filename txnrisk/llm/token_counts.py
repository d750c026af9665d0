"""Count the tokens of texts exactly as the tokenizers library gives them.

A token of a byte-level BPE never reaches from a letter, digit or sign to white space, nor from a
letter or digit to a sign, whatever stands around them. At such places a text can be cut without a
change to its tokens. Usual texts are cut before each run of white space, and each distinct piece is
encoded once. A huge text is cut into chunks that overlap and are encoded by themselves, in any
task. From an arbitrary start the first tokens may be wrong, so neighbours are joined at a stable
boundary that both have in their overlap, and the tokens on either side are added up. Texts with two
neighbours that share none are taken again with larger chunks and overlaps.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tokenizers
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.words import slices
from txnrisk.sources.tables import materialize

#: Characters of a chunk, how far it reads into the next one, and how much both grow when chunks don't meet.
CHUNK, OVERLAP, WIDER = 1 << 15, 1 << 10, 4

#: Distinct pieces whose numbers of tokens a task remembers, and the characters of the longest of them.
REMEMBERED, REMEMBERED_LENGTH = 400_000, 64

#: The characters that Unicode lists as white space.
WHITE_SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"

PIECE = re.compile(f"[{WHITE_SPACE}]*[^{WHITE_SPACE}]+|[{WHITE_SPACE}]+")

#: A letter or digit before another character.
STABLE = re.compile(r"[^\W_](?=[\W_])")


def load_tokenizer(definition: str) -> tokenizers.Tokenizer:
    """The tokenizer of a JSON file's content, without truncation or padding.

    It has to be a byte-level BPE that takes texts as they are: its tokens then have the stable
    boundaries that counting relies on.
    """
    parts = json.loads(definition)
    splitter = parts.get("pre_tokenizer") or {}
    plain = all(not (t["lstrip"] or t["rstrip"] or t["single_word"] or re.search(r"\s", t["content"])) for t in parts["added_tokens"])
    if splitter.get("type") != "ByteLevel" or splitter["add_prefix_space"] or not splitter.get("use_regex", True) or parts["normalizer"] or not plain:
        raise ValueError("not a byte-level BPE that takes texts as they are")
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    tokenizer = tokenizers.Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


class PieceCounter:
    """Counts the tokens of texts by their pieces, remembering those seen before."""

    def __init__(self, tokenizer: tokenizers.Tokenizer) -> None:
        self.tokenizer = tokenizer
        self.known: dict[str, int] = {}

    def count(self, texts: list[str]) -> list[int]:
        if len(self.known) > REMEMBERED:
            self.known = {}
        pieces = [PIECE.findall(t) for t in texts]
        new = list({p for some in pieces for p in some} - self.known.keys())
        self.known.update((p, len(e)) for p, e in zip(new, self.tokenizer.encode_batch_fast(new, add_special_tokens=False)))
        counts = [sum(map(self.known.__getitem__, some)) for some in pieces]
        for piece in new:
            if len(piece) > REMEMBERED_LENGTH:
                del self.known[piece]
        return counts


def boundaries(tokenizer: tokenizers.Tokenizer, text: str, chunk: int, overlap: int) -> tuple[int, list[tuple[int, int]], list[tuple[int, int]]]:
    """The number of tokens of a chunk's ``text``, and its stable boundaries in both overlaps.

    Each boundary is its place in the overlap and the number of tokens before it. The end of the
    second overlap is left out as far as a special token could reach over it.
    """
    ends = np.array([end for _, end in tokenizer.encode(text, add_special_tokens=False).offsets], np.int64)
    longest = max((len(t.content) for t in tokenizer.get_added_tokens_decoder().values()), default=0)

    def found(start: int, stop: int) -> list[tuple[int, int]]:
        places = np.array([m.end() for m in STABLE.finditer(text, start, stop)], np.int64)
        before = np.searchsorted(ends, places, side="right")
        real = (before > 0) & (ends[before - 1] == places)
        return list(zip((places[real] - start).tolist(), before[real].tolist()))

    return len(ends), found(0, overlap), found(chunk, len(text) - longest)


def _count_long(texts: DataFrame, tokenizer, chunk: int, overlap: int) -> DataFrame:
    """``n_tokens`` for each ``key`` of ``texts``; null where two neighbouring chunks share no boundary."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = load_tokenizer(tokenizer.value)
        places = pa.map_(pa.int32(), pa.int32())
        for batch in batches:
            totals, heads, tails = zip(*(boundaries(own, t, chunk, overlap) for t in batch.column("text").to_pylist())) if batch.num_rows else ((), (), ())
            columns = [batch.column("key"), batch.column("chunk"), pa.array(totals, pa.int64()), pa.array(heads, places), pa.array(tails, places)]
            yield pa.RecordBatch.from_arrays(columns, names=["key", "chunk", "total", "head", "tail"])

    starts = F.sequence(F.lit(0), F.greatest(F.lit(0), F.floor((F.length("text") - 1 - overlap) / chunk)).cast("int"))
    chunks = texts.select("key", "text", F.explode(starts).alias("chunk"))
    chunks = chunks.select("key", "chunk", F.substring("text", F.col("chunk") * chunk + 1, F.lit(chunk + overlap)).alias("text"))
    encoded = chunks.repartition("key", "chunk").mapInArrow(run, "key long, chunk int, total long, head map<int,int>, tail map<int,int>")
    order = Window.partitionBy("key").orderBy("chunk")
    met = encoded.withColumn("before", F.lag("tail").over(order))
    met = met.withColumn("place", F.array_min(F.array_intersect(F.map_keys("head"), F.map_keys("before"))))
    # What a join adds: the tokens up to it of the chunk before, less those of the chunk itself.
    joined = F.col("before")[F.col("place")] - F.col("head")[F.col("place")]
    last = F.when(F.lead("chunk").over(order).isNull(), F.col("total")).otherwise(0)
    met = met.select("key", (last + F.when(F.col("chunk") == 0, 0).otherwise(joined)).alias("tokens"))
    return met.groupBy("key").agg(F.when(F.count("tokens") == F.count("*"), F.sum("tokens")).alias("n_tokens"))


def count_tokens(docs: DataFrame, definition: str, chunk: int = CHUNK, overlap: int = OVERLAP) -> DataFrame:
    """The UTF-8 bytes (``n_bytes``) and tokens (``n_tokens``) of each document (``doc_id``, ``text``).

    ``definition`` is the content of a tokenizer's JSON file. Special tokens in a text count as one,
    and none are added. A null or empty text has no tokens. Repeated rows and ids each give a row;
    other columns are left out. A text without any stable boundary is encoded whole in the end.
    """
    docs = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    tokenizer = docs.sparkSession.sparkContext.broadcast(definition)
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, n_bytes long, n_tokens long"

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = PieceCounter(load_tokenizer(tokenizer.value))
        for batch in batches:
            for part in slices(batch, "text"):
                counts = counter.count(part.column("text").to_pylist())
                sizes = pc.binary_length(part.column("text")).cast(pa.int64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), sizes, pa.array(counts, pa.int64())], names=["doc_id", "n_bytes", "n_tokens"])

    counted = docs.filter(F.length("text") <= chunk).mapInArrow(run, schema)
    long = materialize(docs.filter(F.length("text") > chunk).withColumn("key", F.monotonically_increasing_id()), "long_texts")
    while not long.isEmpty():
        totals = materialize(_count_long(long, tokenizer, chunk, overlap), "long_text_tokens")
        done = long.select("key", "doc_id", F.octet_length("text").cast("long").alias("n_bytes")).join(totals.filter("n_tokens is not null"), "key")
        counted = counted.unionByName(done.drop("key"))
        long = long.join(totals.filter("n_tokens is null"), "key", "left_semi")
        chunk, overlap = chunk * WIDER, overlap * WIDER
    return counted
