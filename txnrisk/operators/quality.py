"""Data-quality audit of the transaction log.

Every counter is a plain aggregate, so one scan computes them all with partial
aggregation; only the duplicate count needs a second shuffle (by row content).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.expressions import is_missing, null_safe_true, safe_divide
from txnrisk.operators.cleaning import with_nan_as_null
from txnrisk.operators.monitoring import metric_table
from txnrisk.operators.quantiles import exact_median, exact_quantiles_by_column
from txnrisk.operators.totals import as_totals, rows
from txnrisk.schema import (
    BALANCE_COLUMNS,
    NUMERIC_SOURCE_COLUMNS,
    SOURCE_COLUMNS,
    TEXT_SOURCE_COLUMNS,
)

DEFAULT_TOLERANCE = 1e-3
AUDIT_CHUNK_ROWS = 250_000

FLAG_COLUMNS = [
    "flag_amount_negative",
    "flag_amount_zero",
    "flag_oldbalanceOrg_negative",
    "flag_newbalanceOrig_negative",
    "flag_oldbalanceDest_negative",
    "flag_newbalanceDest_negative",
    "flag_sender_balance_mismatch",
    "flag_dest_balance_mismatch",
    "flag_org_balance_zero_before_nonzero_amount",
    "flag_dest_balance_zero_before_nonzero_amount",
    "flag_dest_is_merchant",
]

# The flags that make a row suspicious: either mismatch, a negative amount or balance.
SUSPICIOUS_FLAGS = [
    "flag_sender_balance_mismatch",
    "flag_dest_balance_mismatch",
    "flag_amount_negative",
    "flag_oldbalanceOrg_negative",
    "flag_newbalanceOrig_negative",
    "flag_oldbalanceDest_negative",
    "flag_newbalanceDest_negative",
]


def _num(c: str) -> Column:
    """A numeric column with NaN as NULL, so comparisons with it are never true."""
    col = F.col(c)
    return F.when(~F.isnan(col), col)


def flag_expressions(tolerance: float = DEFAULT_TOLERANCE) -> dict[str, Column]:
    """The eleven validation flags and two reconciliation errors as named expressions.

    Flags are never NULL: a comparison with a missing value is false. The balance rule
    ignores direction, so a correct CASH_IN is a sender mismatch.
    """
    amount = _num("amount")
    sender_error = F.abs(_num("oldbalanceOrg") - amount - _num("newbalanceOrig"))
    dest_error = F.abs(_num("oldbalanceDest") + amount - _num("newbalanceDest"))
    exprs = {
        "flag_amount_negative": null_safe_true(amount < 0),
        "flag_amount_zero": null_safe_true(amount == 0),
    }
    for b in BALANCE_COLUMNS:
        exprs[f"flag_{b}_negative"] = null_safe_true(_num(b) < 0)
    exprs.update(
        {
            "sender_balance_error": sender_error,
            "flag_sender_balance_mismatch": null_safe_true(sender_error > tolerance),
            "dest_balance_error": dest_error,
            "flag_dest_balance_mismatch": null_safe_true(dest_error > tolerance),
            "flag_org_balance_zero_before_nonzero_amount": null_safe_true((_num("oldbalanceOrg") == 0) & (amount > 0)),
            "flag_dest_balance_zero_before_nonzero_amount": null_safe_true(
                (_num("oldbalanceDest") == 0) & (amount > 0)
            ),
            "flag_dest_is_merchant": null_safe_true(F.col("nameDest").startswith("M")),
        }
    )
    return exprs


def validation_flags(txns: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Adds the eleven ``flag_*`` columns and the two balance errors to every row."""
    return txns.withColumns(flag_expressions(tolerance))


def suspicious_rows(txns: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Rows with either balance mismatch, a negative amount or any negative balance."""
    exprs = flag_expressions(tolerance)
    cond = F.lit(False)
    for f in SUSPICIOUS_FLAGS:
        cond = cond | exprs[f]
    return txns.where(cond)


def suspicious_fraud_rows(txns: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    return suspicious_rows(txns, tolerance).where(F.col("isFraud") == 1)


def _missing(c: str, df: DataFrame) -> Column:
    numeric = dict(df.dtypes)[c] in ("double", "float")
    return is_missing(c, numeric)


def missing_values(txns: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Missing (NULL or NaN) count per source column, most missing first."""
    row = txns.agg(*[F.count_if(_missing(c, txns)).alias(c) for c in columns])
    out = row.unpivot([], list(columns), "column", "missing_count")
    return out.orderBy(F.desc("missing_count"), "column")


def duplicate_rows(txns: DataFrame, columns: Sequence[str] = SOURCE_COLUMNS) -> DataFrame:
    """Rows beyond the first of each set equal in ``columns`` (NULL = NULL, NaN = NaN).

    ``count(*) - count(distinct content)``; grouping by the content compares NULL and
    NaN as equal, which ``countDistinct`` would not. Independent of file or batch splits.
    """
    groups = txns.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
    return groups.agg(F.coalesce(F.sum(F.col("_n") - 1), F.lit(0)).cast("long").alias("value"))


def flag_summary(txns: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Count and rate of each flag over all rows, most frequent first.

    Extra boolean ``flag_*`` columns already on the input are summarised as well.
    """
    exprs = flag_expressions(tolerance)
    extra = [c for c in txns.columns if c.startswith("flag_") and c not in exprs]
    flags = FLAG_COLUMNS + extra
    values = {**{f: exprs[f] for f in FLAG_COLUMNS}, **{f: null_safe_true(F.col(f)) for f in extra}}
    row = txns.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(values[f]).alias(f) for f in flags])
    long = row.unpivot(["_rows"], flags, "flag_name", "flag_count")
    return long.select(
        "flag_name", "flag_count", safe_divide("flag_count", "_rows").alias("flag_rate")
    ).orderBy(F.desc("flag_count"), "flag_name")


def flags_by_type_and_fraud(txns: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Share of rows where each flag fires, per observed ``(type, isFraud)`` with a type."""
    exprs = flag_expressions(tolerance)
    df = txns.where(F.col("type").isNotNull())
    return df.groupBy("type", "isFraud").agg(*[F.avg(exprs[f].cast("double")).alias(f) for f in FLAG_COLUMNS])


def class_balance(txns: DataFrame) -> DataFrame:
    """Rows per label value and their share of all rows."""
    counts = txns.groupBy("isFraud").agg(F.count(F.lit(1)).alias("count"))
    # The share window runs over the aggregate: one row per label value.
    total = F.sum("count").over(Window.partitionBy())
    return counts.select("isFraud", "count", safe_divide(F.col("count"), total).alias("rate")).orderBy("isFraud")


def type_risk_summary(txns: DataFrame) -> DataFrame:
    """Per non-null type: counts, mean and exact median amount and fraud rate."""
    df = with_nan_as_null(txns.select("type", "amount", "isFraud")).where(F.col("type").isNotNull())
    base = df.groupBy("type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("isFraud") == 1).alias("fraud_count"),
        F.avg("amount").alias("avg_amount"),
    )
    med = exact_median(df, ["type"], "amount", "median_amount")
    return (
        base.join(med, "type", "left")
        .select(
            "type",
            "txn_count",
            "fraud_count",
            "avg_amount",
            "median_amount",
            safe_divide("fraud_count", "txn_count").alias("fraud_rate"),
        )
        .orderBy(F.desc("fraud_rate"), "type")
    )


def type_risk_totals(txns: DataFrame) -> DataFrame:
    """The mergeable per-type report: counts and the amount sum; the mean follows from them."""
    df = with_nan_as_null(txns.select("type", "amount", "isFraud")).where(F.col("type").isNotNull())
    agg = df.groupBy("type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("isFraud") == 1).alias("fraud_count"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum"),
    )
    return agg.select(
        "type",
        "txn_count",
        "fraud_count",
        "amount_sum",
        safe_divide("fraud_count", "txn_count").alias("fraud_rate"),
        safe_divide("amount_sum", "txn_count").alias("avg_amount"),
    )


def numeric_ranges(txns: DataFrame, columns: Sequence[str] = NUMERIC_SOURCE_COLUMNS) -> DataFrame:
    """``column, dtype, min, max, mean, median`` of each numeric source column."""
    types = dict(txns.dtypes)
    clean = with_nan_as_null(txns.select(*columns))
    row = clean.agg(
        *[
            F.struct(
                F.min(c).cast("double").alias("min"),
                F.max(c).cast("double").alias("max"),
                F.avg(c).cast("double").alias("mean"),
            ).alias(c)
            for c in columns
        ]
    )
    stats = row.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("dtype"), F.col(c).alias("s")) for c in columns])).alias("r")
    ).select("r.column", "r.dtype", "r.s.min", "r.s.max", "r.s.mean")
    med = exact_quantiles_by_column(clean.withColumn("_all", F.lit(0)), ["_all"], columns, [0.5], ["median"])
    return stats.join(med.drop("_all"), "column", "left").select("column", "dtype", "min", "max", "mean", "median")


def describe_columns(
    txns: DataFrame,
    numeric: Sequence[str] = NUMERIC_SOURCE_COLUMNS,
    text: Sequence[str] = TEXT_SOURCE_COLUMNS,
) -> DataFrame:
    """Long ``(column, statistic, value, text_value)`` description of every source column.

    Numbers: count, mean, sample std, min, exact quartiles, max. Text: count, distinct
    values, the most frequent value (ties to the smallest) and its frequency. The text
    statistics group by ``(column, value)``, so a hot value is combined map-side.
    """
    clean = with_nan_as_null(txns.select(*numeric, *text))
    num_row = clean.agg(
        *[
            F.struct(
                F.count(c).cast("double").alias("count"),
                F.avg(c).cast("double").alias("mean"),
                F.stddev_samp(c).cast("double").alias("std"),
                F.min(c).cast("double").alias("min"),
                F.max(c).cast("double").alias("max"),
            ).alias(c)
            for c in numeric
        ]
    )
    num_long = num_row.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("s")) for c in numeric])).alias("r")
    ).select(
        "r.column",
        F.explode(
            F.array(
                *[F.struct(F.lit(k).alias("statistic"), F.col(f"r.s.{k}").alias("value")) for k in ("count", "mean", "std", "min", "max")]
            )
        ).alias("kv"),
    ).select("column", "kv.statistic", "kv.value")
    quart = exact_quantiles_by_column(clean.withColumn("_all", F.lit(0)), ["_all"], numeric, [0.25, 0.5, 0.75], ["q1", "q2", "q3"])
    quart_long = quart.select(
        "column",
        F.explode(
            F.array(
                F.struct(F.lit("25%").alias("statistic"), F.col("q1").alias("value")),
                F.struct(F.lit("50%").alias("statistic"), F.col("q2").alias("value")),
                F.struct(F.lit("75%").alias("statistic"), F.col("q3").alias("value")),
            )
        ).alias("kv"),
    ).select("column", "kv.statistic", "kv.value")
    numbers = num_long.unionByName(quart_long).withColumn("text_value", F.lit(None).cast("string"))

    stacked = clean.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).alias("v")) for c in text])).alias("r")
    ).select("r.column", "r.v").where(F.col("v").isNotNull())
    freq = stacked.groupBy("column", "v").agg(F.count(F.lit(1)).alias("n"))
    per_col = freq.groupBy("column").agg(
        F.sum("n").cast("double").alias("count"),
        F.count(F.lit(1)).cast("double").alias("unique"),
        F.min(F.struct(-F.col("n"), F.col("v"))).alias("_top"),
    )
    present = F.array(*[F.lit(c) for c in text])
    text_all = clean.sparkSession.range(1).select(F.explode(present).alias("column"))
    per_col = text_all.join(per_col, "column", "left")
    texts = per_col.select(
        "column",
        F.explode(
            F.array(
                F.struct(F.lit("count").alias("statistic"), F.coalesce("count", F.lit(0.0)).alias("value"), F.lit(None).cast("string").alias("text_value")),
                F.struct(F.lit("unique").alias("statistic"), F.coalesce("unique", F.lit(0.0)).alias("value"), F.lit(None).cast("string").alias("text_value")),
                F.struct(F.lit("top").alias("statistic"), F.lit(None).cast("double").alias("value"), F.col("_top.v").alias("text_value")),
                F.struct(F.lit("freq").alias("statistic"), (-F.col("_top.col1")).cast("double").alias("value"), F.lit(None).cast("string").alias("text_value")),
            )
        ).alias("kv"),
    ).select("column", "kv.statistic", "kv.value", "kv.text_value")
    return numbers.unionByName(texts)


def value_counts(txns: DataFrame, columns: Sequence[str] = ("type", "isFraud", "isFlaggedFraud")) -> DataFrame:
    """Rows per value of each column, missing values included as a NULL value."""
    stacked = txns.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column"), F.col(c).cast("string").alias("value")) for c in columns])).alias("r")
    ).select("r.column", "r.value")
    return stacked.groupBy("column", "value").agg(F.count(F.lit(1)).alias("count"))


def time_coverage(txns: DataFrame) -> DataFrame:
    """Min and max step, hours ``max - min + 1`` and days ``hours / 24``."""
    row = txns.agg(F.min("step").alias("min_step"), F.max("step").alias("max_step"))
    hours = (F.col("max_step") - F.col("min_step") + 1).cast("int")
    return row.select("min_step", "max_step", hours.alias("hours"), (hours / F.lit(24.0)).alias("days"))


def table_structure(txns: DataFrame) -> DataFrame:
    """Each column's position, Spark type name and non-missing count, with the row count."""
    dtypes = txns.dtypes
    row = txns.agg(
        F.count(F.lit(1)).alias("_rows"),
        *[F.count_if(~_missing(c, txns)).alias(f"_nn_{i}") for i, (c, _) in enumerate(dtypes)],
    )
    return row.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column"),
                        F.lit(i + 1).alias("position"),
                        F.lit(t).alias("data_type"),
                        F.col(f"_nn_{i}").alias("non_null_count"),
                        F.col("_rows").alias("row_count"),
                    )
                    for i, (c, t) in enumerate(dtypes)
                ]
            )
        ).alias("r")
    ).select("r.*")


def audit_summary(txns: DataFrame, totals: DataFrame | None = None, chunk_rows: int = AUDIT_CHUNK_ROWS) -> DataFrame:
    """``row_count, chunk_count, duplicate_rows, fraud_count, fraud_rate`` as metric rows.

    The counts come from the log's ``totals`` if given; duplicates always need the log.
    """
    counts = as_totals(txns if totals is None else totals).agg(
        rows().alias("row_count"), rows(F.col("isFraud") == 1).alias("fraud_count")
    ).withColumn("_one", F.lit(1))
    dups = duplicate_rows(txns).select(F.col("value").alias("duplicate_rows"), F.lit(1).alias("_one"))
    row = counts.join(dups, "_one", "left").select(
        "row_count",
        F.ceil(F.col("row_count") / F.lit(chunk_rows)).alias("chunk_count"),
        "duplicate_rows",
        "fraud_count",
        safe_divide("fraud_count", "row_count").alias("fraud_rate"),
    )
    return metric_table(row, ["row_count", "chunk_count", "duplicate_rows", "fraud_count", "fraud_rate"])


# ---------------------------------------------------------------- mergeable audit counters


def audit_counters(txns: DataFrame, group_cols: Sequence[str] = (), tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Additive audit counters as ``(*group_cols, report, item, measure, value)`` rows.

    Reports: ``rows/all/count``, ``missing/<column>/count``, ``flag/<flag>/count``,
    ``class/<label>/count``, and ``type/<type>/txn_count|fraud_count|amount_sum``.
    Counters of separate loads add up to the counters of their union.
    """
    group_cols = list(group_cols)
    exprs = flag_expressions(tolerance)
    types = dict(txns.dtypes)
    scalars = txns.groupBy(*group_cols).agg(
        F.count(F.lit(1)).cast("double").alias("rows|all|count"),
        *[F.count_if(is_missing(c, types[c] in ("double", "float"))).cast("double").alias(f"missing|{c}|count") for c in SOURCE_COLUMNS],
        *[F.count_if(exprs[f]).cast("double").alias(f"flag|{f}|count") for f in FLAG_COLUMNS],
    )
    names = [c for c in scalars.columns if c not in group_cols]
    scalars_long = scalars.unpivot(group_cols, names, "_key", "value")
    scalars_long = scalars_long.select(
        *group_cols,
        F.split("_key", r"\|").getItem(0).alias("report"),
        F.split("_key", r"\|").getItem(1).alias("item"),
        F.split("_key", r"\|").getItem(2).alias("measure"),
        "value",
    )
    classes = txns.groupBy(*group_cols, "isFraud").agg(F.count(F.lit(1)).cast("double").alias("value")).select(
        *group_cols,
        F.lit("class").alias("report"),
        F.col("isFraud").cast("string").alias("item"),
        F.lit("count").alias("measure"),
        "value",
    )
    typed = with_nan_as_null(txns.select(*group_cols, "type", "amount", "isFraud")).where(F.col("type").isNotNull())
    per_type = typed.groupBy(*group_cols, "type").agg(
        F.count(F.lit(1)).cast("double").alias("txn_count"),
        F.count_if(F.col("isFraud") == 1).cast("double").alias("fraud_count"),
        F.coalesce(F.sum("amount"), F.lit(0.0)).alias("amount_sum"),
    )
    types_long = per_type.unpivot([*group_cols, "type"], ["txn_count", "fraud_count", "amount_sum"], "measure", "value").select(
        *group_cols, F.lit("type").alias("report"), F.col("type").alias("item"), "measure", "value"
    )
    return scalars_long.unionByName(classes).unionByName(types_long)


def finish_audit_counters(counters: DataFrame) -> DataFrame:
    """Add the rates that follow from summed counters.

    Flag and class rates divide by the total row count, type rates by the type's count.
    """
    total = counters.where((F.col("report") == "rows") & (F.col("measure") == "count")).select(
        F.col("value").alias("_rows"), F.lit(1).alias("_one")
    )
    rated = counters.where(F.col("report").isin("flag", "class") & (F.col("measure") == "count"))
    rates = rated.withColumn("_one", F.lit(1)).join(total, "_one", "left").select(
        "report", "item", F.lit("rate").alias("measure"), safe_divide("value", F.coalesce("_rows", F.lit(0.0))).alias("value")
    )
    per_type = counters.where(F.col("report") == "type").groupBy("item").agg(
        *[F.max(F.when(F.col("measure") == m, F.col("value"))).alias(m) for m in ("txn_count", "fraud_count", "amount_sum")]
    )
    type_rates = per_type.select(
        F.lit("type").alias("report"),
        "item",
        F.explode(
            F.array(
                F.struct(F.lit("fraud_rate").alias("measure"), safe_divide("fraud_count", "txn_count").alias("value")),
                F.struct(F.lit("avg_amount").alias("measure"), safe_divide("amount_sum", "txn_count").alias("value")),
            )
        ).alias("kv"),
    ).select("report", "item", "kv.measure", "kv.value")
    return counters.select("report", "item", "measure", "value").unionByName(rates).unionByName(type_rates)


def merge_audit_counters(*counter_tables: DataFrame) -> DataFrame:
    """Add counters of separate audits item by item; an item missing from one counts 0."""
    stacked = counter_tables[0].select("report", "item", "measure", "value")
    for t in counter_tables[1:]:
        stacked = stacked.unionByName(t.select("report", "item", "measure", "value"))
    return stacked.groupBy("report", "item", "measure").agg(F.sum("value").alias("value"))


def merge_daily_audits(txns: DataFrame, tolerance: float = DEFAULT_TOLERANCE) -> DataFrame:
    """Audit each arrival day (UTC date of ``received_at``) on its own, then merge.

    The per-load counters are computed in one grouped pass keyed by the load, then summed
    across loads, which is exactly how separately saved audits combine.
    """
    loads = txns.withColumn("load_date", F.date_from_unix_date(F.floor(F.unix_seconds("received_at") / 86400).cast("int")))
    per_load = audit_counters(loads, ["load_date"], tolerance)
    merged = per_load.groupBy("report", "item", "measure").agg(F.sum("value").alias("value"))
    return finish_audit_counters(merged)
