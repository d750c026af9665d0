"""Drop documents whose text is unusual for their language and source.

Fixed rules reject texts that are too short or repeat themselves. Beyond them, each measure has a
limit that follows the documents themselves: quantiles of every language and source, from sketches
that count values in classes of equal relative width. Sketches merge by adding counts, so the limit
of a group with few documents leans on the merged sketch of its language, and that one's on everything.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.words import document_key, slices, text_buffer, window_hashes, word_hashes
from txnrisk.sources.tables import materialize

COUNTS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_capitals")
SYMBOLS = b"#*$%&|<>"

#: Relative width of a sketch's classes.
PRECISION = 0.02

#: Each measure, as two of the counts to divide, and the share that is never unusual.
MEASURES = {
    "symbols": ("n_symbols", "word_chars", 0.05),
    "capitals": ("n_capitals", "word_chars", 0.30),
    "repeated_lines": ("n_dup_lines", "n_words", 0.05),
}


def text_counts(column: pa.Array) -> list[np.ndarray]:
    """The ``COUNTS`` of each text: words, their characters, symbols, repeated lines, words in repeated 5-word windows, capitals A-Z."""
    data, bounds = text_buffer(column)
    words, n_words = word_hashes(data, bounds, fold_case=False)
    of_symbol = np.isin(np.arange(256), list(SYMBOLS))
    of_char = ~np.isin(np.arange(256), [9, 10, 11, 12, 13, 32, *range(128, 192)])

    def total(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(mask)])[bounds])

    lines = []
    for a, b in zip(bounds[:-1].tolist(), bounds[1:].tolist()):
        full = [line for line in data[a:b].tobytes().split(b"\n") if line.strip()]
        lines.append(len(full) - len(set(full)))

    text = np.repeat(np.arange(len(n_words)), n_words)
    covered = np.zeros(len(words) + 1, np.int64)
    if len(words) >= 5:
        inside = np.flatnonzero(text[:-4] == text[4:])
        windows = window_hashes(words, 5)[inside] + text[inside].astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        order = np.argsort(windows)
        same = windows[order][1:] == windows[order][:-1]
        repeated = inside[order[np.append(same, False) | np.append(False, same)]]
        np.add.at(covered, repeated, 1)
        np.add.at(covered, repeated + 5, -1)
    repeats = np.bincount(text[np.cumsum(covered)[:-1] > 0], minlength=len(n_words))
    return [n_words, total(of_char[data]), total(of_symbol[data]), np.array(lines), repeats, total((data >= 65) & (data <= 90))]


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``lang`` and ``source`` of each document (with ``text``) and its ``COUNTS``; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "text"):
                kept = [part.column(c) for c in ("doc_id", "lang", "source")]
                yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c, pa.int64()) for c in text_counts(part.column("text")))], names=["doc_id", "lang", "source", *COUNTS])

    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("lang").cast("string").alias("lang"), F.col("source").cast("string").alias("source"), "text")
    return docs.mapInArrow(run, "doc_id long, lang string, source string, " + ", ".join(f"{c} long" for c in COUNTS))


def base_failed() -> Column:
    """Whether a text has under 10 words, or over a fifth of its words in repeated windows."""
    return (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))


def _share(name: str) -> Column:
    part, whole, _ = MEASURES[name]
    return F.when(F.col(whole) > 0, F.col(part) / F.col(whole))


def sketches(measured: DataFrame) -> DataFrame:
    """Quantile sketches: how many texts of each ``lang`` and ``source`` have a ``measure`` in each ``class``.

    Class ``c`` holds values from ``exp(c * PRECISION)`` up to the next class, the null class 0.
    """
    values = F.array(*(F.struct(F.lit(name).alias("measure"), _share(name).alias("value")) for name in MEASURES))
    each = measured.select("lang", "source", F.inline(values)).filter("value is not null")
    number = F.when(F.col("value") > 0, F.floor(F.log("value") / PRECISION))
    return each.groupBy("lang", "source", "measure", number.alias("class")).agg(F.count("*").alias("texts"))


def limits(sketch: DataFrame, borrowed: int = 20, spread: float = 4.0) -> DataFrame:
    """The ``limits`` by measure of each ``lang`` and ``source``: above them a text is unusual.

    A limit is the median, plus ``spread`` times the distance from the lower quartile to there, plus
    the share that is never unusual. So unusual texts don't raise it while they are under half of a
    group. The limit of a group's own ``n`` texts weighs ``n`` and that of its language ``borrowed``, so
    that it moves smoothly from the one to the other; languages lean on all texts in the same way.
    """
    levels = [("lang", "source"), ("lang",), ()]
    found = []
    for level in levels:
        merged = sketch.groupBy(*level, "measure", "class").agg(F.sum("texts").alias("texts"))
        group = Window.partitionBy(*level, "measure")
        upto = F.sum("texts").over(group.orderBy(F.col("class").asc_nulls_first()).rowsBetween(Window.unboundedPreceding, 0))
        ranked = merged.withColumns({"upto": upto, "all": F.sum("texts").over(group), "value": F.coalesce(F.exp((F.col("class") + 1) * PRECISION), F.lit(0.0))})
        quantile = {q: F.min(F.when(F.col("upto") >= q * F.col("all"), F.col("value"))) for q in (0.25, 0.5)}
        slack = F.element_at(F.create_map(*(F.lit(x) for name, (*_, free) in MEASURES.items() for x in (name, free))), F.col("measure"))
        limit = quantile[0.5] + spread * (quantile[0.5] - quantile[0.25]) + F.first(slack)
        by_measure = ranked.groupBy(*level, "measure").agg(limit.alias("limit"), F.first("all").alias("all"))
        found.append(by_measure.groupBy(*level).agg(F.map_from_entries(F.collect_list(F.struct("measure", F.struct("limit", "all")))).alias(f"limits_{len(level)}")))
    groups = sketch.select("lang", "source").distinct()
    own, language = (f.withColumnsRenamed({"lang": "_lang", "source": "_source"}) for f in found[:2])
    overall, blended = found[2].first()["limits_0"], []
    for name in MEASURES:
        limit = F.lit(overall[name]["limit"] if name in overall else None).cast("double")
        for of in (F.col("limits_1")[name], F.col("limits_2")[name]):
            limit = F.coalesce((of["all"] * of["limit"] + borrowed * limit) / (of["all"] + borrowed), limit)
        blended += [F.lit(name), limit]
    groups = groups.join(own, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left").drop("_lang", "_source")
    groups = groups.join(language, F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang")
    return groups.select(F.col("lang").alias("_lang"), F.col("source").alias("_source"), F.create_map(*blended).alias("limits"))


def judge_quality(docs: DataFrame, borrowed: int = 20, spread: float = 4.0) -> DataFrame:
    """A row for each document (``doc_id``, ``text``, ``lang``, ``source``) with its counts, ``base_failed`` and ``kept``.

    A document is kept if it passes the fixed rules and no measure is above the limit of its
    language and source; null languages and sources are groups of their own. Limits come from the
    texts that pass the fixed rules.
    """
    measured = materialize(measure_texts(docs).withColumn("base_failed", base_failed()), "text_measures")
    of_group = limits(sketches(measured.filter("not base_failed")), borrowed, spread)
    joined = measured.join(of_group, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left").drop("_lang", "_source")
    unusual = F.lit(False)
    for name in MEASURES:
        unusual = unusual | F.coalesce(_share(name) > F.col("limits")[name], F.lit(False))
    return joined.withColumn("kept", ~F.col("base_failed") & ~unusual).drop("limits")


def keep_good(docs: DataFrame, borrowed: int = 20, spread: float = 4.0) -> DataFrame:
    """The documents that ``judge_quality`` keeps, with all their columns; ids may repeat or be null."""
    keyed = docs.withColumn("_key", document_key())
    kept = judge_quality(keyed.withColumn("doc_id", F.col("_key")), borrowed, spread).filter("kept").select(F.col("doc_id").alias("_key"))
    return keyed.join(kept, "_key", "left_semi").select(*docs.columns)
