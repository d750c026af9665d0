"""Running totals over groups of any size, in a hash-random order, and memory that tasks give back."""

from __future__ import annotations

import ctypes
import inspect
from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Rows that one task sorts at once, about.
SEGMENT_ROWS = 10_000


def random_key(*columns: Column, seed: int = 0) -> Column:
    """A repeatable random number from 0 to 2^63 - 1 for the values of ``columns``."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), *columns), 1)


def running_totals(rows: DataFrame, group: str, key: str, totals: dict[str, str]) -> DataFrame:
    """Add, for each output name in ``totals``, the sum of its column over earlier rows of the group.

    Rows are ordered by ``key``, a column made by ``random_key``. The key's range is cut into
    equal segments, which hold about equal numbers of rows as keys are random. Each segment is
    sorted by itself and starts from the total of those before it, so that a group may hold
    most of the rows. ``rows`` is read three times: save it first if it is dear to compute. If the
    group can't be null by its schema, whole rows are shuffled once, else twice.
    """
    segments = rows.count() // SEGMENT_ROWS + 1
    rows = rows.withColumn("_segment", F.shiftright(F.shiftright(key, 32) * F.lit(segments), 31))
    sums = rows.groupBy(group, "_segment").agg(*(F.sum(c).alias(f"_before_{name}") for name, c in totals.items()))
    earlier = Window.partitionBy(group).orderBy("_segment").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        F.col(group).alias("_group"),
        F.col("_segment").alias("_start_segment"),
        *(F.coalesce(F.sum(f"_before_{name}").over(earlier), F.lit(0)).alias(f"_before_{name}") for name in totals),
    )
    inside = Window.partitionBy(group, "_segment").orderBy(key).rowsBetween(Window.unboundedPreceding, -1)
    ranked = rows.withColumns({name: F.coalesce(F.sum(c).over(inside), F.lit(0)) for name, c in totals.items()})
    same = F.col(group).eqNullSafe(F.col("_group")) if rows.schema[group].nullable else F.col(group) == F.col("_group")
    joined = ranked.join(starts, same & (F.col("_segment") == F.col("_start_segment")))
    return joined.withColumns({name: F.col(name) + F.col(f"_before_{name}") for name in totals}).drop(
        "_group", "_segment", "_start_segment", *(f"_before_{name}" for name in totals)
    )


def returning_memory(work: Callable) -> Callable:
    """``work`` on groups or batches, which hands freed memory back to the machine once it is done.

    A Python worker lives on for later tasks, and would else keep as much as its largest one needed.
    """

    def give_back() -> None:
        pa.default_memory_pool().release_unused()
        trim = getattr(ctypes.CDLL(None), "malloc_trim", None)
        if trim is not None:
            trim(0)

    if inspect.isgeneratorfunction(work):

        def run(*arguments):
            yield from work(*arguments)
            give_back()

    else:

        def run(*arguments):
            result = work(*arguments)
            give_back()
            return result

    # Spark tells by the parameters what a function takes.
    run.__signature__ = inspect.signature(work)
    return run
