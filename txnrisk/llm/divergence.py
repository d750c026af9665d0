"""Compare the words of sources within each language by bitmaps of equally frequent terms.

Terms are numbered by frequency and cut into blocks of 64. A row of the bitmap table holds the terms
of a block that a source uses equally often, as the bits of one number. Two sources' rows ANDed give
the terms that one uses a times and the other b times, all of which differ by the same value: their
number times that value adds up to the divergence. Terms that a source doesn't use are the
complement of its other rows.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.words import text_buffer
from txnrisk.sources.tables import materialize

#: A language's vocabulary: terms in at least so many of its documents.
LEAST_DOCUMENTS = 30

#: Added to each count, and parts that make up a whole share.
SMOOTHING, WHOLE = 5, 1_000_000_000

#: Terms listed for each source.
LISTED = 50

#: Blocks that one task compares at once.
SHARD_BLOCKS = 64

#: Distinct terms that a task collects before it sends them on, and bytes of text split at once.
COLLECTED, PIECE_BYTES = 200_000, 1 << 20

#: Keeps ASCII letters, lower-cased, and all bytes of other characters; the rest becomes a space.
LETTERS = bytes(b + 32 if 65 <= b <= 90 else b if 97 <= b <= 122 or b >= 128 else 32 for b in range(256))


def terms(text: bytes) -> Iterator[list[bytes]]:
    """The terms of a UTF-8 text, piece by piece."""
    start = 0
    while start < len(text):
        stop = start + PIECE_BYTES
        piece = text[start:stop].translate(LETTERS)
        while stop < len(text) and piece[-1:] != b" ":
            more = text[stop : stop + PIECE_BYTES].translate(LETTERS)
            end = more.find(b" ") + 1 or len(more)
            piece, stop = piece + more[:end], stop + end
        yield piece.split()
        start = stop


def count_terms(docs: DataFrame) -> DataFrame:
    """How often each ``term`` occurs in each (``lang``, ``source``), and in how many documents.

    A null text, language or source is empty. Each group also has a row for the empty term, which no text holds.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        times: defaultdict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)
        within: defaultdict[tuple[str, str], Counter[bytes]] = defaultdict(Counter)

        def collected() -> pa.RecordBatch:
            rows = [(*group, term, n, within[group][term]) for group, found in times.items() for term, n in found.items()]
            langs, sources, names, n, documents = zip(*rows) if rows else [()] * 5
            columns = [pa.array(langs, pa.string()), pa.array(sources, pa.string()), pa.array(names, pa.binary()).cast(pa.string()), pa.array(n, pa.int64()), pa.array(documents, pa.int64())]
            times.clear()
            within.clear()
            return pa.RecordBatch.from_arrays(columns, names=["lang", "source", "term", "n", "documents"])

        for batch in batches:
            data, bounds = text_buffer(batch.column("text"))
            for lang, source, start, stop in zip(batch.column("lang").to_pylist(), batch.column("source").to_pylist(), bounds, bounds[1:]):
                own: Counter[bytes] = Counter()
                for piece in terms(data[start:stop].tobytes()):
                    own.update(piece)
                times[lang, source].update(own)
                times[lang, source][b""] += 0
                within[lang, source].update(own.keys())
            if sum(map(len, times.values())) > COLLECTED:
                yield collected()
        yield collected()

    named = docs.select("text", *(F.coalesce(c, F.lit("")).alias(c) for c in ("lang", "source")))
    found = named.mapInArrow(run, "lang string, source string, term string, n long, documents long")
    return found.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))


def share(n: Column, total: Column) -> Column:
    """The smoothed share of a term that occurs ``n`` times, exactly rounded down, in parts of ``WHOLE``.

    ``total`` is the sum of all smoothed counts. Decimals keep products beyond the range of long.
    """
    return F.lit(1) + F.call_function("div", (n + SMOOTHING).cast("decimal(20,0)") * F.lit(WHOLE).cast("decimal(10,0)"), total.cast("decimal(20,0)"))


def number_terms(vocabulary: DataFrame) -> DataFrame:
    """Give the terms of each ``lang`` a ``block`` and a ``bit`` in it, terms that are as frequent side by side."""
    ordered = vocabulary.repartitionByRange("lang", "n", "term").sortWithinPartitions("lang", "n", "term")
    number = F.monotonically_increasing_id()
    return materialize(ordered.withColumn("number", number), "numbered_terms").withColumns({"block": F.shiftright("number", 6), "bit": (F.col("number") % 64).cast("int")}).drop("number")


def compare_blocks(levels: pa.Table, groups: pa.Table) -> pa.Table:
    """The divergence of each two sources over some blocks of one language's terms.

    ``levels`` holds, for each ``block`` and ``source``, the terms (``bits``) with one ``share``.
    ``groups`` are all sources of the language with the share of a term that they don't use.
    """
    names = groups["source"].to_pylist()
    place = {name: i for i, name in enumerate(names)}
    unused = np.asarray(groups["unused"])
    block, bits, shares = np.asarray(levels["block"]), np.asarray(levels["bits"]).view(np.uint64), np.asarray(levels["share"])
    group = np.array([place[s] for s in levels["source"].to_pylist()], np.int64)
    order = np.lexsort((group, block))
    sums = np.zeros((len(names), len(names)), np.int64)
    for rows in np.split(order, np.flatnonzero(np.diff(block[order])) + 1):
        every = np.bitwise_or.reduce(bits[rows])
        used = np.zeros(len(names), np.uint64)
        np.bitwise_or.at(used, group[rows], bits[rows])
        owner = np.append(group[rows], np.arange(len(names)))
        by_owner = np.argsort(owner, kind="stable")
        level, value = np.append(bits[rows], every & ~used)[by_owner], np.append(shares[rows], unused)[by_owner]
        first = np.searchsorted(owner[by_owner], np.arange(len(names) + 1))
        for i in range(len(names)):
            own = slice(first[i], first[i + 1])
            joint = np.bitwise_count(level[own, None] & level).astype(np.int64)
            sums[i] += np.add.reduceat((joint * np.abs(value[own, None] - value)).sum(0), first[:-1])
    a, b = np.nonzero(~np.eye(len(names), dtype=bool))
    lang = pa.array([groups["lang"][0].as_py()] * len(a), pa.string())
    return pa.table([lang, pa.array(names, pa.string()).take(pa.array(a)), pa.array(names, pa.string()).take(pa.array(b)), pa.array(sums[a, b])], names=["lang", "source", "item", "value"])


def source_divergence(docs: DataFrame) -> DataFrame:
    """How much the sources of each language differ in their words, and by which words.

    ``docs`` has ``text``, ``lang`` and ``source``; nulls are empty, other columns are ignored, and
    repeated rows count each time. For each source, ``part`` ``pair`` has a row for each other source of
    its language, ``value`` being the sum over all terms of the difference between their shares;
    ``term`` has the terms most typical of it against the whole language. ``rank`` orders each part
    by falling value, then item. A language with one source and no typical terms gives no rows.
    """
    counts = materialize(count_terms(docs), "term_counts")
    real = counts.filter("term <> ''")
    vocabulary = real.groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents")).filter(F.col("documents") >= LEAST_DOCUMENTS)
    vocabulary = number_terms(vocabulary.select("lang", "term", "n"))
    sizes = vocabulary.groupBy("lang").agg((F.sum("n") + SMOOTHING * F.count("*")).alias("lang_total"), F.count("*").alias("kinds"))
    used = real.join(vocabulary.withColumnRenamed("n", "lang_n"), ["lang", "term"]).select("lang", "source", "term", "n", "lang_n", "block", "bit")
    used = materialize(used, "vocabulary_counts")

    groups = counts.filter("term = ''").select("lang", "source")
    groups = groups.join(used.groupBy("lang", "source").agg(F.sum("n").alias("n")), ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.withColumn("total", F.coalesce("n", F.lit(0)) + SMOOTHING * F.col("kinds"))
    groups = materialize(groups.withColumn("unused", share(F.lit(0), F.col("total"))).select("lang", "source", "total", "unused", "lang_total"), "source_totals")
    shared = used.join(groups, ["lang", "source"]).withColumn("share", share(F.col("n"), F.col("total")))

    levels = shared.groupBy("lang", "source", "block", "share").agg(F.bit_or(F.expr("shiftleft(1L, bit)")).alias("bits"))
    levels = levels.withColumn("shard", F.floor(F.col("block") / SHARD_BLOCKS))
    shards = vocabulary.select("lang", F.floor(F.col("block") / SHARD_BLOCKS).alias("shard")).distinct()
    met = levels.groupBy("lang", "shard").cogroup(groups.join(shards, "lang").select("lang", "shard", "source", "unused").groupBy("lang", "shard"))
    compared = met.applyInArrow(compare_blocks, "lang string, source string, item string, value long")
    # Every two sources have a row even where the language has no vocabulary.
    no_terms = groups.filter("unused is null").select("lang", "source")
    no_terms = no_terms.join(no_terms.select("lang", F.col("source").alias("item")), "lang").filter("source <> item").withColumn("value", F.lit(0).cast("long"))
    pairs = compared.unionByName(no_terms).groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))

    excess = F.col("share") - share(F.col("lang_n"), F.col("lang_total"))
    typical = shared.select("lang", "source", F.col("term").alias("item"), excess.alias("value")).filter("value > 0")
    rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item"))
    typical = typical.withColumn("rank", rank).filter(F.col("rank") <= LISTED)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    return pairs.withColumn("rank", rank).withColumn("part", F.lit("pair")).select(columns).unionByName(typical.withColumn("part", F.lit("term")).select(columns))
