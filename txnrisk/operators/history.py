"""Per-account running history that stays parallel when one account holds a third of all rows.

``Window.partitionBy(account).orderBy(step, txn_id)`` puts every row of an account into
one task. Here the event order is cut into segments instead:

1. Rows are grouped by ``(account, step)``.
2. A group larger than ``max_segment_rows`` is split in event order. A sample of the rows gives
   the split points, so segments hold about that many rows however the ids are spread.
3. Segment totals (count, amount sum, last amount) are rolled up per account with a
   window over the segment table, which has at most a few rows per active step.
4. Rows are joined to their segment's offsets, and the running count and sum inside the
   segment come from a window over that segment alone.

The segment totals also give the velocity features: a window over an account's active
steps, again a few rows per step, never one per transaction.

Rows with a NULL step or account are kept apart under their own key (``-``, split into
segments like any other group) and get NULL features; valid accounts are keyed ``+name``
so the two can never meet, and every join stays a plain equi-join.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_MAX_SEGMENT_ROWS = 500_000
#: Sampled rows for each segment. Segments differ in size by about one over the root of this.
SAMPLED_PER_SEGMENT = 100

INVALID_KEY = "-"


def _is_valid(key: str) -> Column:
    return F.col(key).isNotNull() & F.col("step").isNotNull()


def segment_key(key: str) -> Column:
    """Non-null grouping key: ``+account`` for usable rows, ``-`` for the rest."""
    return F.when(_is_valid(key), F.concat(F.lit("+"), F.col(key))).otherwise(F.lit(INVALID_KEY))


def segment_step() -> Column:
    return F.coalesce(F.col("step"), F.lit(0))


def step_totals(df: DataFrame, key: str, value: Column) -> DataFrame:
    """Rows and non-null value sum per usable ``(key, step)``, keyed ``(_k, _t)``."""
    keyed = df.where(_is_valid(key)).select(segment_key(key).alias("_k"), F.col("step").alias("_t"), value.alias("_x"))
    return keyed.groupBy("_k", "_t").agg(
        F.count(F.lit(1)).alias("_n"),
        F.coalesce(F.sum("_x"), F.lit(0.0)).alias("_s"),
    )


def active_step_velocity(totals: DataFrame, windows: Sequence[int], prefix: str) -> DataFrame:
    """Count and amount over each account's ``w`` previous active steps (rows, not clock)."""
    cols = {}
    for w in windows:
        frame = Window.partitionBy("_k").orderBy("_t").rowsBetween(-w, -1)
        cols[f"{prefix}_txn_count_last_{w}"] = F.sum("_n").over(frame).cast("long")
        cols[f"{prefix}_amount_sum_last_{w}"] = F.sum("_s").over(frame)
    return totals.select("_k", "_t", *[c.alias(n) for n, c in cols.items()])


def segment_velocity(windows: Sequence[int], prefix: str) -> dict[str, Column]:
    """The columns of ``active_step_velocity``, from segments numbered ``_active`` by their account's active steps."""
    cols = {}
    for w in windows:
        frame = Window.partitionBy("_k").orderBy("_active").rangeBetween(-w, -1)
        cols[f"{prefix}_txn_count_last_{w}"] = F.sum("_c").over(frame).cast("long")
        cols[f"{prefix}_amount_sum_last_{w}"] = F.sum("_cs").over(frame)
    return cols


def clock_velocity(totals: DataFrame, windows: Sequence[int], prefix: str) -> DataFrame:
    """Count and amount over the ``w`` clock hours before each step; 0 when there are none."""
    cols = {}
    for w in windows:
        frame = Window.partitionBy("_k").orderBy("_t").rangeBetween(-w, -1)
        cols[f"{prefix}_txn_count_prev_{w}h"] = F.coalesce(F.sum("_n").over(frame), F.lit(0)).cast("long")
        cols[f"{prefix}_amount_sum_prev_{w}h"] = F.coalesce(F.sum("_s").over(frame), F.lit(0.0))
    return totals.select("_k", "_t", *[c.alias(n) for n, c in cols.items()])


def attach_step_features(df: DataFrame, key: str, features: DataFrame) -> DataFrame:
    """Left-join ``(account, step)`` features back to the rows, NULL for rows without a key.

    Many rows share one ``(account, step)``; AQE's skew-join handling splits a hot one.
    """
    keyed = df.withColumns({"_k": segment_key(key), "_t": segment_step()})
    return keyed.join(features, ["_k", "_t"], "left").drop("_k", "_t")


def segment_starts(rows: DataFrame, max_segment_rows: int) -> DataFrame:
    """Per ``(_k, _t)`` with several segments, the sorted places ``_starts`` where all but the first start.

    A place is ``(txn_id, received_at)``; rows that share one stay together. Places are sampled by
    hash, so the result is the same each time it is computed, and weighed by their rows.
    """
    sampled = min(max_segment_rows, SAMPLED_PER_SEGMENT)
    chosen = F.shiftrightunsigned(F.xxhash64("txn_id", "received_at"), 1) <= F.lit(sampled / max_segment_rows * 2.0**63)
    places = rows.where(chosen).groupBy("_k", "_t", "txn_id", "received_at").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_k", "_t").orderBy("txn_id", "received_at").rowsBetween(Window.unboundedPreceding, -1)
    segment = F.floor(F.sum("_n").over(earlier) / sampled)
    firsts = places.withColumn("_segment", segment).where("_segment >= 1").groupBy("_k", "_t", "_segment")
    firsts = firsts.agg(F.min(F.struct("txn_id", "received_at")).alias("_start"))
    return firsts.groupBy("_k", "_t").agg(F.sort_array(F.collect_list("_start")).alias("_starts"))


def with_segment(rows: DataFrame, starts: DataFrame) -> DataFrame:
    """Add ``_sub``: how many of its group's ``_starts`` lie at or before the row, by binary search.

    ``starts`` has one place for each full segment, so it is sent to every task and the rows stay where they are.
    """
    place = F.struct("txn_id", "received_at")
    strides = F.array(*[F.lit(2**k) for k in reversed(range(20))])
    found = F.aggregate(
        strides, F.lit(0), lambda at, stride: at + F.when(F.get("_starts", at + stride - 1) <= place, stride).otherwise(0)
    )
    sub = F.when(F.col("_starts").isNull(), 0).otherwise(found)
    return rows.join(F.broadcast(starts), ["_k", "_t"], "left").withColumn("_sub", sub).drop("_starts")


def with_prior_history(
    df: DataFrame,
    key: str,
    value: Column,
    names: dict[str, str],
    tiebreak: Sequence[str] = (),
    max_segment_rows: int = DEFAULT_MAX_SEGMENT_ROWS,
    step_features: DataFrame | None = None,
    start: DataFrame | None = None,
    stats_from: DataFrame | None = None,
    velocity: tuple[str, Sequence[int]] | None = None,
) -> DataFrame:
    """Add the history of ``key``'s earlier rows in event order ``(step, txn_id, received_at)``.

    ``names`` maps ``count``, ``sum``, ``prev_step`` and ``prev_value`` to output column
    names; any of them may be left out. Earlier rows of the same step count. ``tiebreak``
    columns order rows that tie on the event order, so that two scans over identical rows
    number them the same way. ``value`` comes from ``amount`` alone. ``step_features`` (keyed by ``_k`` and ``_t``) are carried
    along on the segment table and so reach the rows without another shuffle of the rows.
    ``velocity``, a prefix and numbers of active steps, adds such features from the segments
    themselves; it needs all earlier rows in ``df``.
    ``start`` (keyed by ``key``, columns ``_c0, _s0, _pstep0, _px0``) gives accounts whose
    earlier rows are not in ``df`` their count, sum, previous step and value so far.
    ``stats_from`` holds the same rows as ``df`` with fewer columns (for example the raw
    log under a frame that adds other features); the segment totals are computed from it,
    so the work behind ``df`` runs only once. Rows identical in content share their value,
    so tie-break columns missing from it do not change the totals.
    """
    order = [F.col("txn_id"), F.col("received_at"), *[F.col(c) for c in tiebreak]]
    rows = df.withColumns({"_k": segment_key(key), "_t": segment_step(), "_x": value})
    source = rows if stats_from is None else stats_from.withColumns({"_k": segment_key(key), "_t": segment_step(), "_x": value})
    # Rows that tie up to their amount share their value, so the last value needs no further columns.
    telling = [c for c in tiebreak if c in source.columns]
    telling = telling[: telling.index("amount") + 1] if "amount" in telling else telling
    source_order = [F.col("txn_id"), F.col("received_at"), *[F.col(c) for c in telling]]

    starts = segment_starts(source, max_segment_rows)
    rows = with_segment(rows, starts)
    source = rows if stats_from is None else with_segment(source, starts)

    segs = source.groupBy("_k", "_t", "_sub").agg(
        F.count(F.lit(1)).alias("_c"),
        F.coalesce(F.sum("_x"), F.lit(0.0)).alias("_cs"),
        F.max_by("_x", F.struct(*source_order)).alias("_last_x"),
    )
    seg_order = Window.partitionBy("_k").orderBy("_t", "_sub")
    earlier = seg_order.rowsBetween(Window.unboundedPreceding, -1)
    recent = segment_velocity(velocity[1], velocity[0]) if velocity else {}
    if recent:
        segs = segs.withColumn("_active", F.dense_rank().over(Window.partitionBy("_k").orderBy("_t")))
    segs = segs.select(
        "_k",
        "_t",
        "_sub",
        F.coalesce(F.sum("_c").over(earlier), F.lit(0)).alias("_bc"),
        F.coalesce(F.sum("_cs").over(earlier), F.lit(0.0)).alias("_bs"),
        F.lag("_t").over(seg_order).alias("_pstep"),
        F.lag("_last_x").over(seg_order).alias("_px"),
        (F.row_number().over(seg_order) == 1).alias("_first_seg"),
        *[c.alias(name) for name, c in recent.items()],
    )
    if start is not None:
        seeds = start.select(F.concat(F.lit("+"), F.col(key)).alias("_k"), "_c0", "_s0", "_pstep0", "_px0")
        segs = segs.join(seeds, "_k", "left").select(
            "_k",
            "_t",
            "_sub",
            (F.col("_bc") + F.coalesce("_c0", F.lit(0))).alias("_bc"),
            (F.col("_bs") + F.coalesce("_s0", F.lit(0.0))).alias("_bs"),
            F.when(F.col("_first_seg"), F.col("_pstep0")).otherwise(F.col("_pstep")).alias("_pstep"),
            F.when(F.col("_first_seg"), F.col("_px0")).otherwise(F.col("_px")).alias("_px"),
            *recent,
        )
    else:
        segs = segs.drop("_first_seg")
    if step_features is not None:
        segs = segs.join(step_features, ["_k", "_t"], "left")

    rows = rows.join(segs, ["_k", "_t", "_sub"], "left")
    in_seg = Window.partitionBy("_k", "_t", "_sub").orderBy(*order)
    rn = F.row_number().over(in_seg)
    in_sum = F.coalesce(F.sum("_x").over(in_seg.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    valid = F.col("_k") != F.lit(INVALID_KEY)
    out = rows.withColumns(
        {
            "_rn": rn,
            "_in_sum": in_sum,
            "_lag_x": F.lag("_x").over(in_seg),
        }
    )
    cols = {}
    if "count" in names:
        cols[names["count"]] = F.when(valid, F.col("_bc") + F.col("_rn") - 1).cast("long")
    if "sum" in names:
        cols[names["sum"]] = F.when(valid, F.col("_bs") + F.col("_in_sum"))
    if "prev_step" in names:
        cols[names["prev_step"]] = F.when(
            valid, F.when(F.col("_rn") == 1, F.col("_pstep")).otherwise(F.col("step"))
        ).cast("int")
    if "prev_value" in names:
        cols[names["prev_value"]] = F.when(
            valid, F.when(F.col("_rn") == 1, F.col("_px")).otherwise(F.col("_lag_x"))
        )
    out = out.withColumns(cols)
    carried = [*recent, *([] if step_features is None else [c for c in step_features.columns if c not in ("_k", "_t")])]
    if carried:
        out = out.withColumns({c: F.when(valid, F.col(c)) for c in carried})
    return out.drop("_k", "_t", "_x", "_sub", "_bc", "_bs", "_pstep", "_px", "_rn", "_in_sum", "_lag_x")
