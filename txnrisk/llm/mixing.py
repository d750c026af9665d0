"""Mix documents of several sources to target weights, counted in words.

Each source gets a budget of words. Its documents are put in a hash-random order, and running
totals of their words show where the budget ends: a source larger than its budget is cut there,
a smaller one is repeated whole as often as it fits and then cut.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.llm.running import random_key, running_totals
from txnrisk.llm.words import word_count


def source_targets(sizes: DataFrame, weights: Sequence[float], max_epochs: int) -> DataFrame:
    """Add ``target`` to a table with a row (``source``, ``source_size``) for each source.

    The sources, by code point with null last, get ``weights`` in turn, repeating. They share
    the sum of all sizes by weight; none gets more than ``max_epochs`` times its size, and what
    it can't take is shared by the others. With all sizes 0, the targets are 0.
    """
    turn = (F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1) % len(weights)
    weighted = sizes.withColumn("_weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn + 1))
    weighted = weighted.withColumn("_most", F.col("source_size") * float(max_epochs))
    # Sources reach their limit in the order of limit / weight. The level is what a weight of 1
    # would get if just the sources before were at their limits; it peaks at the true one.
    everything = Window.partitionBy()
    before = Window.orderBy(F.col("_most") / F.col("_weight"), F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    fixed = F.coalesce(F.sum("_most").over(before), F.lit(0.0))
    others = F.sum("_weight").over(everything) - F.coalesce(F.sum("_weight").over(before), F.lit(0.0))
    levels = weighted.withColumn("_level", (F.sum("source_size").over(everything) - fixed) / others)
    target = F.least(F.col("_most"), F.max("_level").over(everything) * F.col("_weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mixture(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """Add ``source_size``, ``target`` and ``taken`` to documents (``doc_id``, ``source``, ``size``, ...).

    ``taken`` is the number of words that the mix takes from the document, repeats counted: a
    multiple of its ``size`` but for one document of each source, whose last copy is cut so that
    the source's words are its target to the word. A null source is a source of its own; documents
    without words are taken 0 times. Rows that are equal are documents of their own. Input
    columns with the names of added ones are replaced. ``docs`` is read several times.
    """
    docs = docs.drop("source_size", "target", "taken", "_key", "_earlier").withColumn("_key", random_key(F.col("doc_id"), F.col("size"), seed=seed))
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(sizes, weights, max_epochs).withColumnRenamed("source", "_source")
    placed = running_totals(docs, "source", "_key", {"_earlier": "size"})
    placed = placed.join(targets, F.col("source").eqNullSafe(F.col("_source")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = F.greatest(F.lit(0), F.least(F.col("size"), budget - epochs * F.col("source_size") - F.col("_earlier")))
    return placed.withColumn("taken", (epochs * F.col("size") + rest).cast("long")).drop("_key", "_earlier", "_source")


def mixed_documents(docs: DataFrame, weights: Sequence[float] = (1, 2, 3), max_epochs: int = 3, seed: int = 0) -> DataFrame:
    """The documents of the mix, with the columns of ``docs`` (``doc_id``, ``source``, ``text``, ...).

    A document that the mix takes several times has a row for each copy. The one copy of a source
    that is cut holds the words before the cut, with ``n_chars`` to match.
    """
    # Whole rows are carried along, so that columns named like those of ``mixture`` keep their values.
    sized = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"), F.struct("*").alias("_row"))
    taken = mixture(sized, weights, max_epochs, seed).filter("taken > 0")
    copies = taken.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.ceil(F.col("taken") / F.col("size")).cast("int"))))
    left, text = F.col("taken") - (F.col("_copy") - 1) * F.col("size"), F.col("_row")["text"]
    word_ends = r"(?<=[^\x20\x09-\x0D])(?=[\x20\x09-\x0D])"
    cut = F.array_join(F.slice(F.split(text, word_ends), 1, left.cast("int")), "")
    changed = {"text": F.when(left < F.col("size"), cut).otherwise(text)}
    if "n_chars" in docs.columns:
        changed["n_chars"] = F.when(left < F.col("size"), F.length(cut)).otherwise(F.col("_row")["n_chars"])
    return copies.select(*[changed.get(c, F.col("_row")[c]).alias(c) for c in docs.columns])
