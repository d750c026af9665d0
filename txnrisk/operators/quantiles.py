"""Exact, linearly interpolated quantiles that never sort a whole group.

``F.percentile`` keeps every value of a group in one aggregation buffer, so a type holding a third
of all rows would land in a single task. Instead:

1. A mergeable sketch (``percentile_approx``) with a known rank error gives, per group, a value just
   before and one just after each wanted rank. At either end of a group, and in small groups, the
   least and largest value take their place.
2. A second pass counts equal values inside these ranges, and all values of a gap between two ranges
   together. Map tasks combine both before the shuffle.
3. Running counts over what is left, about one in 256 values for each quantile, give exact ranks.

The result equals pandas' and DuckDB's linear interpolation ``lo + (hi - lo) * frac``.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: One in this many values lies between the two that enclose a quantile.
RANKS = 256


def exact_quantiles(
    df: DataFrame, group_cols: Sequence[str], value_col: str, probs: Sequence[float], names: Sequence[str], ranks: int = RANKS
) -> DataFrame:
    """Per group, the linearly interpolated quantile of ``value_col`` at each of ``probs``.

    NULL and NaN values are ignored. Returns ``group_cols`` plus one double column per name; a group
    without values is absent (join it to counts to keep it). Groups are categories such as
    transaction types: a row of a few numbers for each is sent to every task of the second pass.
    ``ranks`` changes how much is sorted, not the result.
    """
    keys = [f"_k{i}" for i in range(len(group_cols))]
    value = F.col(value_col).cast("double")
    # The last key is false in all rows, which the optimiser can't tell: the join has a key without groups, too.
    vals = df.select(*[F.col(c).alias(k) for c, k in zip(group_cols, keys)], F.isnan(value).alias("_all"), value.alias("_v"))
    vals = vals.where(F.col("_v").isNotNull() & ~F.isnan("_v"))
    keys = [*keys, "_all"]

    accuracy = 16 * ranks
    order = sorted(range(len(probs)), key=lambda i: probs[i])
    row = [(F.col("_n") - 1) * F.lit(float(probs[i])) for i in order]
    around = [(probs[i] - 0.5 / ranks, probs[i] + 0.5 / ranks) for i in order]
    levels = sorted({level for pair in around for level in pair if 0 < level < 1})
    sketch = vals.groupBy(*keys).agg(
        F.percentile_approx("_v", levels, accuracy).alias("_at"),
        F.count(F.lit(1)).alias("_n"),
        F.min("_v").alias("_min"),
        F.max("_v").alias("_max"),
    )
    # The levels are 8 / accuracy away. Half of that allows for four times the sketch's error; the
    # other half has to hold the three rows that rounding and interpolation may need.
    enough = F.col("_n") * (4 / accuracy) >= 3

    def level_value(level: float, end: str):
        return F.when(enough, F.get("_at", F.lit(levels.index(level)))).otherwise(F.col(end)) if level in levels else F.col(end)

    bounds = sketch.select(
        *[F.col(k).alias(f"_of{k}") for k in keys],
        "_n",
        *[level_value(below, "_min").alias(f"_lo{i}") for i, (below, _) in enumerate(around)],
        *[level_value(above, "_max").alias(f"_hi{i}") for i, (_, above) in enumerate(around)],
    )

    same_group = [F.col(k).eqNullSafe(F.col(f"_of{k}")) for k in keys]
    placed = vals.join(F.broadcast(bounds), same_group)
    # A value's range is the last one that starts at or below it. Gap values are above all others there.
    inside, started = F.lit(False), F.lit(0)
    for i in range(len(probs)):
        inside = inside | F.col("_v").between(F.col(f"_lo{i}"), F.col(f"_hi{i}"))
        started = started + (F.col("_v") >= F.col(f"_lo{i}")).cast("int")
    counted = placed.groupBy(*keys, "_n", started.alias("_range"), F.when(inside, F.col("_v")).alias("_x")).agg(F.count(F.lit(1)).alias("_count"))
    running = Window.partitionBy(*keys).orderBy("_range", F.col("_x").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    ranked = counted.withColumn("_end", F.sum("_count").over(running))

    def value_at(rank):
        return F.max(F.when((rank < F.col("_end")) & (rank >= F.col("_end") - F.col("_count")), F.col("_x")))

    ends = {}
    for i, r in zip(order, row):
        ends[f"_low{i}"] = value_at(F.floor(r))
        ends[f"_high{i}"] = value_at(F.least(F.floor(r) + 1, F.col("_n") - 1))
    found = ranked.groupBy(*keys, "_n").agg(*[c.alias(name) for name, c in ends.items()])

    def between(i: int):
        r = (F.col("_n") - 1) * F.lit(float(probs[i]))
        low, high = F.col(f"_low{i}"), F.col(f"_high{i}")
        return F.when(low == high, low).otherwise(low + (high - low) * (r - F.floor(r)))

    return found.select(*[F.col(k).alias(c) for c, k in zip(group_cols, keys)], *[between(i).alias(name) for i, name in enumerate(names)])


def stack_columns(df: DataFrame, keep: Sequence[str | Column], value_cols: Sequence[str]) -> DataFrame:
    """``keep``, the place ``_column`` of a column in ``value_cols`` and its value ``_x`` as a double, for each row and column.

    Clean or test ``_x`` afterwards: one expression for each column makes generated code so long
    that the JVM interprets it, which takes several times as long.
    """
    values = F.array(*[F.col(c).cast("double") for c in value_cols])
    return df.select(*keep, F.posexplode(values).alias("_column", "_x"))


def column_label(value_cols: Sequence[str]) -> Column:
    """The name of the column at place ``_column``."""
    return F.get(F.array(*[F.lit(c) for c in value_cols]), F.col("_column"))


def exact_quantiles_by_column(
    df: DataFrame,
    group_cols: Sequence[str],
    value_cols: Sequence[str],
    probs: Sequence[float],
    names: Sequence[str],
    column_name: str = "column",
) -> DataFrame:
    """``exact_quantiles`` of several columns at once: one row per group and column."""
    group_cols = list(group_cols)
    stacked = stack_columns(df, group_cols, value_cols)
    found = exact_quantiles(stacked, [*group_cols, "_column"], "_x", probs, names)
    return found.select(*group_cols, column_label(value_cols).alias(column_name), *names)


#: Bits of a value that each pass of ``column_medians`` tells apart, of the 64 that give its place in the order.
PASSES = (16, 32, 64)


def order_code(x: np.ndarray) -> np.ndarray:
    """Doubles as integers in the same order; both zeros are one."""
    bits = (x + 0.0).view(np.int64)
    return bits ^ ((bits >> 63) & np.int64(2**63 - 1))


def _value_of_code(code: int) -> float:
    bits = np.array([code], dtype=np.int64)
    return float((bits ^ ((bits >> 63) & np.int64(2**63 - 1))).view(np.float64)[0])


def column_medians(df: DataFrame, value_cols: Sequence[str]) -> list[float | None]:
    """The exact, interpolated median of the finite values of each column; ``None`` for a column without any.

    Values are counted by their leading bits. The next pass counts those that share them with the median by
    more bits, until all are known. Columns are read side by side: a row for each value takes many times as long.
    """
    values = df.select(*[F.col(c).alias(f"_{i}") for i, c in enumerate(value_cols)])
    # The least and largest code that the two middle values can have, and their places among these values.
    ranges = {i: (-(2**63), 2**63 - 1) for i in range(len(value_cols))}
    places: dict[int, tuple[int, int]] = {}
    for bits in PASSES:
        shift = 64 - bits

        def count(batches: Iterator[pa.RecordBatch], ranges=ranges, shift=shift) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for i, (least, largest) in ranges.items():
                    x = batch.column(i).to_numpy(zero_copy_only=False).astype(float)
                    code = order_code(x[np.isfinite(x)])
                    prefix, counts = np.unique(code[(code >= least) & (code <= largest)] >> shift, return_counts=True)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.full(len(prefix), i, np.int32)), pa.array(prefix), pa.array(counts.astype(np.int64))], ["column", "prefix", "n"]
                    )

        counted = values.mapInArrow(count, "column int, prefix long, n long").groupBy("column", "prefix").agg(F.sum("n").alias("n"))
        up_to = Window.partitionBy("column").orderBy("prefix").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        counted = counted.withColumns({"end": F.sum("n").over(up_to), "size": F.sum("n").over(Window.partitionBy("column"))})
        if places:
            low, high = (F.get(F.array(*[F.lit(places.get(i, (0, 0))[k]) for i in range(len(value_cols))]), F.col("column")) for k in (0, 1))
        else:
            low, high = F.floor((F.col("size") - 1) / 2), F.floor(F.col("size") / 2)
        middle = counted.where((F.col("end") > low) & (F.col("end") - F.col("n") <= high))
        found = middle.groupBy("column").agg(
            F.min("prefix").alias("least"), F.max("prefix").alias("largest"), F.min(F.col("end") - F.col("n")).alias("before"),
            F.first(low).alias("low"), F.first(high).alias("high"),
        ).collect()
        ranges = {r["column"]: (r["least"] << shift, (r["largest"] << shift) + 2**shift - 1) for r in found}
        places = {r["column"]: (r["low"] - r["before"], r["high"] - r["before"]) for r in found}
    medians: list[float | None] = [None] * len(value_cols)
    for i, codes in ranges.items():
        low, high = map(_value_of_code, codes)
        medians[i] = low if low == high else low + (high - low) * 0.5
    return medians


def exact_median(df: DataFrame, group_cols: Sequence[str], value_col: str, name: str) -> DataFrame:
    return exact_quantiles(df, group_cols, value_col, [0.5], [name])
