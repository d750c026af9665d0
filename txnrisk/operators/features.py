"""Per-row features: time helpers, sender and receiver history, balance ratios, velocity.

Event order is ``(step, txn_id, received_at)``. History counts earlier rows of the same
step; velocity counts only earlier steps. All running values come from the segmented
scan in ``txnrisk.operators.history``, so a very busy account stays parallel.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.expressions import day_of_step, finite_or_null, hour_of_day, nan_to_null, safe_divide
from txnrisk.operators.history import (
    DEFAULT_MAX_SEGMENT_ROWS,
    active_step_velocity,
    attach_step_features,
    clock_velocity,
    step_totals,
    with_prior_history,
)
from txnrisk.schema import ENGINEERED_FEATURES, EVENT_TIEBREAK, TXN_COLUMNS, VELOCITY_WINDOWS

SENDER_NAMES = {
    "count": "orig_txn_count_prior",
    "sum": "orig_amount_prior_sum",
    "prev_step": "orig_prev_step",
    "prev_value": "orig_prev_amount",
}
RECEIVER_NAMES = {
    "count": "dest_txn_count_prior",
    "sum": "dest_amount_prior_sum",
    "prev_step": "dest_prev_step",
}


def _amount():
    return nan_to_null(F.col("amount"))


def add_time_helpers(df: DataFrame) -> DataFrame:
    """``hour`` of day 1..24, ``day`` from 0, and 0/1 indicators for TRANSFER and CASH_OUT."""
    return df.withColumns(
        {
            "hour": hour_of_day("step"),
            "day": day_of_step("step"),
            "is_transfer": F.when(F.col("type") == "TRANSFER", 1).otherwise(0),
            "is_cash_out": F.when(F.col("type") == "CASH_OUT", 1).otherwise(0),
        }
    )


def _sender_derived(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "orig_avg_amount_prior": safe_divide("orig_amount_prior_sum", "orig_txn_count_prior", fill=None),
            "orig_time_since_prev": (F.col("step") - F.col("orig_prev_step")).cast("int"),
        }
    )


def add_sender_history(
    df: DataFrame,
    max_segment_rows: int = DEFAULT_MAX_SEGMENT_ROWS,
    tiebreak: Sequence[str] = (),
    stats_from: DataFrame | None = None,
    windows: Sequence[int] = (),
) -> DataFrame:
    """Sender's earlier rows: count, amount sum and mean, previous step, gap, previous amount.

    ``windows`` adds the sender's velocity over that many active steps.
    """
    out = with_prior_history(
        df, "nameOrig", _amount(), SENDER_NAMES, [*EVENT_TIEBREAK, *tiebreak], max_segment_rows, stats_from=stats_from,
        velocity=("orig", windows),
    )
    return _sender_derived(out)


def _receiver_derived(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {
            "dest_avg_amount_prior": safe_divide("dest_amount_prior_sum", "dest_txn_count_prior", fill=None),
            "dest_time_since_prev": (F.col("step") - F.col("dest_prev_step")).cast("int"),
        }
    ).withColumn("amount_vs_dest_prior_avg", safe_divide(_amount(), "dest_avg_amount_prior", fill=None))


def add_destination_history(df: DataFrame, max_segment_rows: int = DEFAULT_MAX_SEGMENT_ROWS) -> DataFrame:
    """Receiver's earlier rows: count, inflow sum and mean, previous step, gap, amount vs mean."""
    return _receiver_derived(with_prior_history(df, "nameDest", _amount(), RECEIVER_NAMES, EVENT_TIEBREAK, max_segment_rows))


def add_balance_ratios(df: DataFrame) -> DataFrame:
    """Amount against the sender's balance and prior mean; NULL on a zero or missing divisor."""
    old = nan_to_null(F.col("oldbalanceOrg"))
    drop = old - nan_to_null(F.col("newbalanceOrig"))
    return df.withColumns(
        {
            "orig_amount_to_oldbalance_ratio": safe_divide(_amount(), old, fill=None),
            "orig_balance_drop": drop,
            "orig_balance_drop_ratio": safe_divide(drop, old, fill=None),
            "orig_amount_vs_prior_avg": safe_divide(_amount(), "orig_avg_amount_prior", fill=None),
        }
    )


def sender_velocity_features(df: DataFrame, windows: Sequence[int] = VELOCITY_WINDOWS) -> DataFrame:
    """Per ``(sender, step)``: count and amount over the sender's ``w`` previous active steps."""
    return active_step_velocity(step_totals(df, "nameOrig", _amount()), windows, "orig")


def add_sender_velocity(df: DataFrame, windows: Sequence[int] = VELOCITY_WINDOWS) -> DataFrame:
    return attach_step_features(df, "nameOrig", sender_velocity_features(df, windows))


def add_sender_velocity_clock(df: DataFrame, windows: Sequence[int] = VELOCITY_WINDOWS) -> DataFrame:
    """Count and amount of the sender's rows in the ``w`` clock hours before the step."""
    features = clock_velocity(step_totals(df, "nameOrig", _amount()), windows, "orig")
    return attach_step_features(df, "nameOrig", features)


def velocity_columns(windows: Sequence[int] = VELOCITY_WINDOWS) -> list[str]:
    cols = []
    for w in windows:
        cols += [f"orig_txn_count_last_{w}", f"orig_amount_sum_last_{w}"]
    return cols


def model_features(
    txns: DataFrame,
    windows: Sequence[int] = VELOCITY_WINDOWS,
    max_segment_rows: int = DEFAULT_MAX_SEGMENT_ROWS,
    carry: Sequence[str] = (),
) -> DataFrame:
    """The feature table: the 13 stored columns, time helpers and 22 engineered features.

    Plan: one segmented scan per account role, so the rows are shuffled by receiver once and
    by sender once. The receiver's scan comes first, as it adds only three columns to what the
    other one shuffles; all that follows from a single row is computed at the end. The sender
    scan's segment totals read the raw log, so the receiver scan runs once.
    ``carry`` names extra input columns passed through unchanged.
    """
    base = txns.select(*TXN_COLUMNS, *carry)
    received = with_prior_history(base, "nameDest", _amount(), RECEIVER_NAMES, EVENT_TIEBREAK, max_segment_rows)
    # Rows identical in content are numbered by their receiver count as well, which keeps
    # both scans in the same order.
    both = add_sender_history(
        received, max_segment_rows, tiebreak=["dest_txn_count_prior"], stats_from=txns.select(*TXN_COLUMNS), windows=windows
    )
    full = add_balance_ratios(_receiver_derived(add_time_helpers(both)))
    engineered = [c for c in ENGINEERED_FEATURES if not c.startswith("orig_txn_count_last") and not c.startswith("orig_amount_sum_last")]
    return full.select(
        *TXN_COLUMNS, "hour", "day", "is_transfer", "is_cash_out", *engineered, *velocity_columns(windows), *carry
    )


def feature_columns(df: DataFrame, candidates: Sequence[str] = ENGINEERED_FEATURES) -> list[str]:
    """The listed features present on ``df``, in list order."""
    return [c for c in candidates if c in df.columns]


def fill_defaults(df: DataFrame, windows: Sequence[int] = VELOCITY_WINDOWS) -> DataFrame:
    """Zero-fill the velocity columns and numeric columns named ``*risk*`` or ``*spike*``."""
    numeric = {f.name for f in df.schema.fields if f.dataType.typeName() in ("integer", "long", "double", "float")}
    targets = [c for c in velocity_columns(windows) if c in df.columns]
    targets += [c for c in df.columns if c in numeric and ("risk" in c or "spike" in c)]
    return df.fillna(0, subset=targets)


def repeat_account_rows(txns: DataFrame) -> DataFrame:
    """Rows whose sender or receiver already had a row earlier in event order.

    A row is compared with its account's first event. Rows with the same content are numbered, and
    only number 1 can be the first.
    """
    base = txns.select(*TXN_COLUMNS)
    event = F.struct("step", "txn_id", "received_at", *EVENT_TIEBREAK)
    copies = base.groupBy(*TXN_COLUMNS).agg(F.count(F.lit(1)).alias("_copies"))
    rows = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies").cast("int"))))
    for name, account in (("repeat_sender", "nameOrig"), ("repeat_receiver", "nameDest")):
        known = base.where(F.col(account).isNotNull() & F.col("step").isNotNull())
        first = known.groupBy(account).agg(F.min(event).alias("_first"))
        repeated = F.col("step").isNotNull() & F.col("_first").isNotNull() & ((event != F.col("_first")) | (F.col("_copy") > 1))
        rows = rows.join(first, account, "left").withColumn(name, repeated).drop("_first")
    return rows.where(F.col("repeat_sender") | F.col("repeat_receiver")).select(*TXN_COLUMNS, "repeat_sender", "repeat_receiver")


def current_risk_levels(risk_periods: DataFrame) -> DataFrame:
    """The current entry per ``(period_kind, period_value)``: latest update, then larger id."""
    latest = risk_periods.groupBy("period_kind", "period_value").agg(
        F.max_by("risk_level", F.struct("updated_at", "period_id")).alias("risk_level")
    )
    return latest


def period_context(txns: DataFrame, risk_periods: DataFrame) -> DataFrame:
    """Attach the analyst risk level of each row's absolute hour (step) and day.

    The calendar has one row per period at most (hours and days of the covered span), so
    it is broadcast; its size does not grow with the transactions.
    """
    current = current_risk_levels(risk_periods)
    steps = current.where(F.col("period_kind") == "step").select(
        F.col("period_value").alias("step"), F.col("risk_level").alias("step_risk_level")
    )
    days = current.where(F.col("period_kind") == "day").select(
        F.col("period_value").alias("day"), F.col("risk_level").alias("day_risk_level")
    )
    rows = txns.select("txn_id", "received_at", "step").withColumn("day", day_of_step("step"))
    out = rows.join(steps, "step", "left").join(days, "day", "left")
    return out.select("txn_id", "received_at", "step", "day", "step_risk_level", "day_risk_level")


def mark_high_risk(rows: DataFrame, risk_periods: DataFrame) -> DataFrame:
    """Add ``high_risk_step`` and ``high_risk_day``: 1 where the calendar's current level is ``high``, else NULL."""
    high = current_risk_levels(risk_periods).where(F.col("risk_level") == "high")
    out = rows
    for period in ("step", "day"):
        marked = high.where(F.col("period_kind") == period).select(F.col("period_value").alias(period), F.lit(1).alias(f"high_risk_{period}"))
        out = out.join(marked, period, "left")
    return out.select(*rows.columns, "high_risk_step", "high_risk_day")


def modelling_table(clean: DataFrame, risk_periods: DataFrame) -> DataFrame:
    """The feature table of a cleaned log with high-risk periods marked and defaults filled."""
    return fill_defaults(mark_high_risk(model_features(clean), risk_periods))


def feature_health(features: DataFrame, columns: Sequence[str] = ENGINEERED_FEATURES) -> DataFrame:
    """Null (or NaN) share and count of infinite values per feature, most missing first."""
    cols = [c for c in columns if c in features.columns]
    row = features.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(F.col(c).isNull() | F.isnan(F.col(c).cast("double"))).alias(f"_n_{i}") for i, c in enumerate(cols)],
        *[F.count_if(F.abs(F.col(c).cast("double")) == F.lit(float("inf"))).alias(f"_i_{i}") for i, c in enumerate(cols)],
    )
    long = row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("feature_name"),
                        safe_divide(F.col(f"_n_{i}"), F.col("_rows")).alias("null_rate"),
                        F.col(f"_i_{i}").cast("long").alias("infinite_count"),
                    )
                    for i, c in enumerate(cols)
                ]
            )
        ).alias("r")
    ).select("r.*")
    return long.orderBy(F.desc("null_rate"), "feature_name")


def sanitize_non_finite(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Plus or minus infinity and NaN become NULL in ``columns`` (as doubles)."""
    return df.withColumns({c: finite_or_null(c) for c in columns if c in df.columns})


def sender_history_view(features: DataFrame) -> DataFrame:
    return features.select(
        "txn_id", "received_at", "step", "nameOrig", "orig_txn_count_prior", "orig_amount_prior_sum",
        "orig_avg_amount_prior", "orig_prev_step", "orig_time_since_prev", "orig_prev_amount",
    )
