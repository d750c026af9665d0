"""Where and when fraud concentrates: summaries per type, label, account and period.

All inputs are the raw transaction log; NaN money counts as missing. Reports that only count
and add up (their argument is ``log``) also take its ``log_totals``, so that several of them
share one scan. Every group-by runs as partial plus final aggregation, so a hot account or type
is combined map-side before the shuffle. Quantiles use ``exact_quantiles``, which never holds a group in one task.
Trailing windows run over the per-period series (one row per observed hour or day), whose
size is bounded by the time span, not by the number of transactions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.expressions import day_of_step, safe_divide
from txnrisk.functions.formatting import format_count, format_money, format_percent
from txnrisk.operators import totals as t
from txnrisk.operators.cleaning import with_nan_as_null
from txnrisk.operators.quantiles import exact_quantiles, exact_quantiles_by_column

def _is_fraud() -> Column:
    return F.col("isFraud") == 1


def _count_if(cond: Column) -> Column:
    return F.count_if(F.coalesce(cond, F.lit(False)))


def _sum_or_zero(c: Column | str) -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.coalesce(F.sum(c), F.lit(0.0))


def fraud_label(c: Column | str = "isFraud") -> Column:
    c = F.col(c) if isinstance(c, str) else c
    return F.when(c == 1, F.lit("Fraud")).otherwise(F.lit("Non-Fraud"))


def metric_table(df: DataFrame, metrics: Sequence[str], name_col: str = "metric", value_col: str = "value") -> DataFrame:
    """Turn a one-row frame of metrics into ``(name, double value)`` rows, in the given order."""
    cast = df.select(*[F.col(m).cast("double").alias(m) for m in metrics])
    return cast.unpivot([], list(metrics), name_col, value_col)


def _with_quantiles(
    base: DataFrame, amounts: DataFrame, keys: Sequence[str], probs: Sequence[float], names: Sequence[str]
) -> DataFrame:
    q = exact_quantiles(amounts, keys, "amount", probs, names)
    return base.join(q, list(keys), "left")


# ---------------------------------------------------------------- whole-log summaries


def overall_summary(txns: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Size, fraud count and rate, money totals and the span, as ``(metric, value)`` rows.

    Hours are counted from step 1 (``total_hours = max_step``) and days cover
    ``floor((max_step - 1) / 24) + 1``. All but the median comes from ``totals``.
    """
    sums = t.as_totals(txns if totals is None else totals).agg(
        t.rows().alias("total_transactions"),
        t.rows(_is_fraud()).alias("total_fraud_transactions"),
        t.amount().alias("total_amount"),
        t.mean_amount().alias("average_amount"),
        F.min("step").alias("min_step"),
        F.max("step").alias("max_step"),
    ).withColumn("_all", F.lit(0))
    amounts = with_nan_as_null(txns.select("amount")).withColumn("_all", F.lit(0))
    med = exact_quantiles(amounts, ["_all"], "amount", [0.5], ["median_amount"])
    row = sums.join(med, "_all", "left").select(
        "total_transactions",
        "total_fraud_transactions",
        safe_divide("total_fraud_transactions", "total_transactions").alias("fraud_rate"),
        "total_amount",
        "average_amount",
        "median_amount",
        "min_step",
        "max_step",
        F.col("max_step").alias("total_hours"),
        (day_of_step("max_step") + 1).alias("total_days_covered"),
    )
    return metric_table(row, row.columns)


AMOUNT_STATISTICS = ["min", "p01", "p05", "p25", "median", "p75", "p95", "p99", "max"]
AMOUNT_LEVELS = [0.0, 0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99, 1.0]


def amount_distribution(txns: DataFrame) -> DataFrame:
    """Amount at fixed percentiles (exact, linearly interpolated) as ``(statistic, value)`` rows."""
    df = with_nan_as_null(txns.select("amount"))
    q = exact_quantiles(df, [], "amount", AMOUNT_LEVELS, AMOUNT_STATISTICS)
    return metric_table(q, AMOUNT_STATISTICS, "statistic", "value")


def approx_amount_distribution(txns: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Like ``amount_distribution`` from a bounded-memory sketch; min and max stay exact.

    ``percentile_approx`` with accuracy ``a`` has rank error at most ``1/a``; the accuracy
    is chosen ten times tighter than ``rank_error``.
    """
    accuracy = int(10 / rank_error)
    df = with_nan_as_null(txns.select("amount"))
    row = df.agg(
        F.min("amount").alias("min"),
        F.percentile_approx("amount", AMOUNT_LEVELS[1:-1], accuracy).alias("_q"),
        F.max("amount").alias("max"),
    )
    row = row.select("min", *[F.col("_q")[i].alias(n) for i, n in enumerate(AMOUNT_STATISTICS[1:-1])], "max")
    return metric_table(row, AMOUNT_STATISTICS, "statistic", "value")


# ---------------------------------------------------------------- per type and label


def type_shares(log: DataFrame) -> DataFrame:
    """``type_summary`` without the quantiles, which need the log itself."""
    return _with_shares(_type_totals(log))


def _type_totals(log: DataFrame) -> DataFrame:
    return t.as_totals(log).where(F.col("type").isNotNull()).groupBy("type").agg(
        t.rows().alias("txn_count"),
        t.rows(_is_fraud()).alias("fraud_count"),
        t.amount().alias("total_amount"),
        t.mean_amount().alias("avg_amount"),
    )


def _with_shares(base: DataFrame) -> DataFrame:
    all_rows = Window.partitionBy()
    shares = {"share_of_all_txns": "txn_count", "share_of_all_amount": "total_amount", "share_of_all_fraud": "fraud_count"}
    return base.withColumns(
        {
            "fraud_rate": safe_divide("fraud_count", "txn_count"),
            **{share: safe_divide(F.col(c), F.sum(c).over(all_rows)) for share, c in shares.items()},
        }
    )


TYPE_SUMMARY_COLUMNS = [
    "type",
    "txn_count",
    "fraud_count",
    "total_amount",
    "avg_amount",
    "median_amount",
    "q95_amount",
    "q99_amount",
    "fraud_rate",
    "share_of_all_txns",
    "share_of_all_amount",
    "share_of_all_fraud",
]


def type_summary(txns: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Per non-null type: volume, money, exact amount quantiles, fraud rate and shares.

    The share windows run over the aggregated result, one row per type.
    """
    df = with_nan_as_null(txns.select("type", "amount")).where(F.col("type").isNotNull())
    base = _with_quantiles(
        _type_totals(txns if totals is None else totals),
        df,
        ["type"],
        [0.5, 0.95, 0.99],
        ["median_amount", "q95_amount", "q99_amount"],
    )
    return _with_shares(base).select(TYPE_SUMMARY_COLUMNS).orderBy(F.desc("fraud_rate"), "type")


def approx_type_summary(txns: DataFrame, rank_error: float = 0.01) -> DataFrame:
    """``type_summary`` with sketch quantiles: memory per type is bounded whatever its size.

    The sketch gives the amounts at 1,024 even ranks, which are all amounts of a smaller type;
    quantiles are interpolated between the two nearest ones.
    """
    accuracy, ranks = int(10 / rank_error), 1024
    df = with_nan_as_null(txns.select("type", "amount", "isFraud")).where(F.col("type").isNotNull())
    base = df.groupBy("type").agg(
        F.count(F.lit(1)).alias("txn_count"),
        _count_if(_is_fraud()).alias("fraud_count"),
        _sum_or_zero("amount").alias("total_amount"),
        F.avg("amount").alias("avg_amount"),
        F.count("amount").alias("_n"),
        F.percentile_approx("amount", [i / ranks for i in range(1, ranks + 1)], accuracy).alias("_q"),
    )

    def amount_at(row):
        place = F.greatest(F.lit(1), F.floor((row + 1) * ranks / F.col("_n"))).cast("int")
        return F.when(F.col("_n") > 0, F.element_at("_q", F.least(F.lit(ranks), place)))

    def quantile(level: float):
        row = (F.col("_n") - 1) * level
        low = amount_at(F.floor(row))
        return low + (row - F.floor(row)) * (amount_at(F.ceil(row)) - low)

    levels = {"median_amount": 0.5, "q95_amount": 0.95, "q99_amount": 0.99}
    base = base.select("*", *[quantile(level).alias(name) for name, level in levels.items()]).drop("_q", "_n")
    return _with_shares(base).select(TYPE_SUMMARY_COLUMNS).orderBy(F.desc("fraud_rate"), "type")


def formatted_type_report(summary: DataFrame) -> DataFrame:
    """Display text for a ``type_summary``: ``1,234``, ``$1,234.56`` and ``0.77%``."""
    money = ["total_amount", "avg_amount", "median_amount", "q95_amount", "q99_amount"]
    shares = ["fraud_rate", "share_of_all_txns", "share_of_all_amount", "share_of_all_fraud"]
    return summary.select(
        "type",
        format_count(F.col("txn_count")).alias("txn_count"),
        format_count(F.col("fraud_count")).alias("fraud_count"),
        *[format_money(F.col(c)).alias(c) for c in money],
        *[format_percent(F.col(c)).alias(c) for c in shares],
    )


def amount_by_fraud(txns: DataFrame, totals: DataFrame | None = None) -> DataFrame:
    """Amounts of fraudulent against other rows: count, mean, exact quantiles, total."""
    df = with_nan_as_null(txns.select("amount", "isFraud")).select(fraud_label().alias("fraud_label"), "amount")
    base = t.as_totals(txns if totals is None else totals).groupBy(fraud_label().alias("fraud_label")).agg(
        t.rows().alias("txn_count"), t.mean_amount().alias("avg_amount"), t.amount().alias("total_amount")
    )
    out = _with_quantiles(
        base, df, ["fraud_label"], [0.5, 0.95, 0.99], ["median_amount", "q95_amount", "q99_amount"]
    )
    return out.select(
        "fraud_label", "txn_count", "avg_amount", "median_amount", "q95_amount", "q99_amount", "total_amount"
    )


PROFILE_COLUMNS = ["amount", "oldbalanceOrg", "newbalanceOrig", "oldbalanceDest", "newbalanceDest", "step"]


def fraud_profile(txns: DataFrame) -> DataFrame:
    """Per label: count, and mean and exact median of amount, the four balances and step."""
    df = with_nan_as_null(txns.select(*PROFILE_COLUMNS, "isFraud")).withColumn("fraud_label", fraud_label())
    base = df.groupBy("fraud_label").agg(
        F.count(F.lit(1)).alias("txn_count"), *[F.avg(c).cast("double").alias(f"avg_{c}") for c in PROFILE_COLUMNS]
    )
    med = exact_quantiles_by_column(df, ["fraud_label"], PROFILE_COLUMNS, [0.5], ["median"])
    wide = med.groupBy("fraud_label").agg(
        *[F.max(F.when(F.col("column") == c, F.col("median"))).alias(f"median_{c}") for c in PROFILE_COLUMNS]
    )
    out = base.join(wide, "fraud_label", "left")
    return out.select(
        "fraud_label",
        "txn_count",
        "avg_amount",
        "median_amount",
        "avg_oldbalanceOrg",
        "avg_newbalanceOrig",
        "avg_oldbalanceDest",
        "avg_newbalanceDest",
        "median_oldbalanceOrg",
        "median_newbalanceOrig",
        "median_oldbalanceDest",
        "median_newbalanceDest",
        "avg_step",
        "median_step",
    )


# ---------------------------------------------------------------- the existing rule


def flag_vs_actual_counts(log: DataFrame) -> DataFrame:
    """Cross-tab of the rule's alert against the label, with an ``All`` row and column."""
    rolled = t.as_totals(log).rollup("isFlaggedFraud").agg(
        t.rows(F.col("isFraud") == 0).alias("0"),
        t.rows(_is_fraud()).alias("1"),
        t.rows().alias("All"),
        F.grouping("isFlaggedFraud").alias("_total"),
    )
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit("All")).otherwise(F.col("isFlaggedFraud").cast("string")).alias(
            "isFlaggedFraud"
        ),
        "0",
        "1",
        "All",
    )


def fraud_share_by_type(txns: DataFrame) -> DataFrame:
    """Per non-null type, and for all of them, the shares of rows with label 0 and 1."""
    df = txns.select("type", "isFraud").where(F.col("type").isNotNull())
    rolled = df.rollup("type").agg(
        F.avg((F.col("isFraud") == 0).cast("double")).alias("0"),
        F.avg((F.col("isFraud") == 1).cast("double")).alias("1"),
        F.grouping("type").alias("_total"),
    )
    return rolled.select(
        F.when(F.col("_total") == 1, F.lit("All")).otherwise(F.col("type")).alias("type"), "0", "1"
    )


def confusion_metrics(predicted: Column, actual: Column) -> list[Column]:
    """TP, FP, FN, TN as aggregates over totals; inputs are boolean, NULL counted as false."""
    p = F.coalesce(predicted, F.lit(False))
    a = F.coalesce(actual, F.lit(False))
    return [
        t.rows(p & a).alias("true_positives"),
        t.rows(p & ~a).alias("false_positives"),
        t.rows(~p & a).alias("false_negatives"),
        t.rows(~p & ~a).alias("true_negatives"),
    ]


EVALUATION_METRICS = [
    "true_positives",
    "false_positives",
    "false_negatives",
    "true_negatives",
    "precision",
    "recall",
    "false_positive_rate",
    "alert_rate",
]


def with_rates(counts: DataFrame) -> DataFrame:
    tp, fp, fn, tn = (F.col(c) for c in EVALUATION_METRICS[:4])
    return counts.withColumns(
        {
            "precision": safe_divide(tp, tp + fp),
            "recall": safe_divide(tp, tp + fn),
            "false_positive_rate": safe_divide(fp, fp + tn),
            "alert_rate": safe_divide(tp + fp, tp + fp + fn + tn),
        }
    )


def flag_evaluation(log: DataFrame) -> DataFrame:
    """The existing rule (``isFlaggedFraud = 1``) scored against the label, as metric rows."""
    counts = t.as_totals(log).agg(*confusion_metrics(F.col("isFlaggedFraud") == 1, _is_fraud()))
    return metric_table(with_rates(counts), EVALUATION_METRICS)


def flagged_vs_actual_by_type(log: DataFrame) -> DataFrame:
    agg = t.as_totals(log).where(F.col("type").isNotNull()).groupBy("type").agg(
        t.rows().alias("txn_count"),
        t.rows(_is_fraud()).alias("fraud_count"),
        t.rows(F.col("isFlaggedFraud") == 1).alias("flagged_count"),
    )
    return agg.withColumns(
        {
            "fraud_rate": safe_divide("fraud_count", "txn_count"),
            "flag_rate": safe_divide("flagged_count", "txn_count"),
        }
    )


# ---------------------------------------------------------------- accounts


def account_summary(txns: DataFrame, account_col: str, total_name: str) -> DataFrame:
    """One row per non-null account: activity, money, fraud and active span.

    A hot account is combined map-side by partial aggregation; the output can hold as
    many rows as the input and is never collected.
    """
    df = with_nan_as_null(txns.select(account_col, "step", "amount", "isFraud")).where(
        F.col(account_col).isNotNull()
    )
    agg = df.groupBy(account_col).agg(
        F.count(F.lit(1)).alias("txn_count"),
        _sum_or_zero("amount").alias(total_name),
        F.avg("amount").alias("avg_amount"),
        _count_if(_is_fraud()).alias("fraud_count"),
        F.min("step").alias("first_step"),
        F.max("step").alias("last_step"),
    )
    return agg.select(
        account_col,
        "txn_count",
        total_name,
        "avg_amount",
        "fraud_count",
        "first_step",
        "last_step",
        safe_divide("fraud_count", "txn_count").alias("fraud_rate"),
        (F.col("last_step") - F.col("first_step")).alias("active_span_steps"),
    )


def origin_account_summary(txns: DataFrame) -> DataFrame:
    return account_summary(txns, "nameOrig", "total_sent")


def destination_account_summary(txns: DataFrame) -> DataFrame:
    return account_summary(txns, "nameDest", "total_received")


def _top_accounts(txns: DataFrame, n: int, by_fraud: bool) -> DataFrame:
    parts = []
    for role, summary, account, total in (
        ("sender", origin_account_summary(txns), "nameOrig", "total_sent"),
        ("receiver", destination_account_summary(txns), "nameDest", "total_received"),
    ):
        s = summary.select(
            F.col(account).alias("account"), "txn_count", "fraud_count", F.col(total).alias("total_amount")
        )
        if by_fraud:
            order = [F.desc("fraud_count"), F.desc("txn_count"), F.asc("account")]
        else:
            order = [F.desc("txn_count"), F.desc("total_amount"), F.asc("account")]
        # orderBy + limit plans as a bounded top-n per map task, then a small merge.
        top = s.orderBy(*order).limit(n)
        ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
        parts.append(ranked.select(F.lit(role).alias("role"), "rank", "account", "txn_count", "fraud_count", "total_amount"))
    return parts[0].unionByName(parts[1])


def top_fraud_accounts(txns: DataFrame, n: int = 20) -> DataFrame:
    return _top_accounts(txns, n, by_fraud=True)


def top_active_accounts(txns: DataFrame, n: int = 20) -> DataFrame:
    return _top_accounts(txns, n, by_fraud=False)


# ---------------------------------------------------------------- periods


def with_periods(log: DataFrame) -> DataFrame:
    """Monitoring periods: ``hour`` is the absolute step, ``day`` counts from 0."""
    return log.withColumns({"hour": F.col("step"), "day": day_of_step("step")})


def period_totals(log: DataFrame, period: str) -> DataFrame:
    """Per observed period: counts, money, fraud money, fraud rate and fraud money share."""
    agg = with_periods(t.as_totals(log)).where(F.col("step").isNotNull()).groupBy(period).agg(
        t.rows().alias("txn_count"),
        t.rows(_is_fraud()).alias("fraud_count"),
        t.amount().alias("total_amount"),
        t.mean_amount().alias("avg_amount"),
        t.amount(_is_fraud()).alias("fraud_amount"),
    )
    return agg.withColumns(
        {
            "fraud_rate": safe_divide("fraud_count", "txn_count"),
            "fraud_amount_share": safe_divide("fraud_amount", "total_amount"),
        }
    )


def period_monitoring(
    log: DataFrame,
    period: str,
    window: int,
    with_amount_mean: bool,
    with_count_spike: bool,
    threshold: float = 3.0,
) -> DataFrame:
    """Period totals with trailing means over the period and up to ``window - 1`` earlier
    observed periods, the sample deviation of the fraud rate, its z-score and spike flags.

    The frame holds the current period, so with ``window`` periods the z-score cannot
    exceed ``(window - 1) / sqrt(window)``; see ``prior_frame_spikes`` for a frame that
    leaves the current period out. The window runs over the period series only.
    """
    totals = period_totals(log, period)
    frame = Window.orderBy(period).rowsBetween(-(window - 1), 0)
    sfx = f"_{window}"
    cols = {
        f"txn_count_roll_mean{sfx}": F.avg("txn_count").over(frame),
        f"fraud_count_roll_mean{sfx}": F.avg("fraud_count").over(frame),
        f"fraud_rate_roll_mean{sfx}": F.avg("fraud_rate").over(frame),
        f"fraud_rate_roll_std{sfx}": F.coalesce(F.stddev_samp("fraud_rate").over(frame), F.lit(0.0)),
    }
    if with_amount_mean:
        cols[f"avg_amount_roll_mean{sfx}"] = F.avg("avg_amount").over(frame)
    if with_count_spike:
        cols["_count_std"] = F.coalesce(F.stddev_samp("fraud_count").over(frame), F.lit(0.0))
    out = totals.withColumns(cols)
    z = safe_divide(
        F.col("fraud_rate") - F.col(f"fraud_rate_roll_mean{sfx}"), F.col(f"fraud_rate_roll_std{sfx}")
    )
    out = out.withColumn("fraud_rate_zscore_like", z)
    if with_count_spike:
        out = out.withColumn(
            "fraud_count_spike_flag",
            F.coalesce(
                F.col("fraud_count") > F.col(f"fraud_count_roll_mean{sfx}") + F.lit(threshold) * F.col("_count_std"),
                F.lit(False),
            ),
        ).drop("_count_std")
    out = out.withColumn(
        "fraud_rate_spike_flag", F.coalesce(F.col("fraud_rate_zscore_like") > threshold, F.lit(False))
    )
    ordered = [
        period,
        "txn_count",
        "fraud_count",
        "total_amount",
        "avg_amount",
        "fraud_amount",
        "fraud_rate",
        "fraud_amount_share",
        f"txn_count_roll_mean{sfx}",
        f"fraud_count_roll_mean{sfx}",
        f"fraud_rate_roll_mean{sfx}",
        f"fraud_rate_roll_std{sfx}",
    ]
    if with_amount_mean:
        ordered.append(f"avg_amount_roll_mean{sfx}")
    ordered.append("fraud_rate_zscore_like")
    if with_count_spike:
        ordered.append("fraud_count_spike_flag")
    ordered.append("fraud_rate_spike_flag")
    return out.select(*ordered)


def hourly_monitoring(log: DataFrame, window: int = 24) -> DataFrame:
    return period_monitoring(log, "hour", window, with_amount_mean=True, with_count_spike=True)


def daily_monitoring(log: DataFrame, window: int = 7) -> DataFrame:
    return period_monitoring(log, "day", window, with_amount_mean=False, with_count_spike=False)


def prior_frame_spikes(log: DataFrame, period: str = "day", window: int = 7, threshold: float = 3.0) -> DataFrame:
    """Fraud-rate z-score against the ``window`` previous observed periods only."""
    totals = period_totals(log, period).select(period, "txn_count", "fraud_count", "fraud_rate")
    frame = Window.orderBy(period).rowsBetween(-window, -1)
    out = totals.withColumns(
        {
            f"prior_rate_mean_{window}": F.avg("fraud_rate").over(frame),
            f"prior_rate_std_{window}": F.stddev_samp("fraud_rate").over(frame),
        }
    )
    std = F.col(f"prior_rate_std_{window}")
    z = F.when(std != 0, (F.col("fraud_rate") - F.col(f"prior_rate_mean_{window}")) / std)
    return out.withColumn("fraud_rate_zscore_prior", z).withColumn(
        "fraud_rate_spike_flag", F.coalesce(F.col("fraud_rate_zscore_prior") > threshold, F.lit(False))
    )


def spike_periods(hourly: DataFrame) -> DataFrame:
    """Hours of an ``hourly_monitoring`` frame where either spike flag is set."""
    return hourly.where(F.col("fraud_rate_spike_flag") | F.col("fraud_count_spike_flag")).select(
        "hour",
        "txn_count",
        "fraud_count",
        "fraud_rate",
        "fraud_rate_zscore_like",
        "fraud_count_spike_flag",
        "fraud_rate_spike_flag",
    )


def type_monitoring(log: DataFrame, period: str) -> DataFrame:
    """Per observed ``(period, type)``: count, fraud count, money and fraud rate; no gap filling."""
    df = with_periods(t.as_totals(log)).where(F.col("step").isNotNull() & F.col("type").isNotNull())
    agg = df.groupBy(period, "type").agg(
        t.rows().alias("txn_count"),
        t.rows(_is_fraud()).alias("fraud_count"),
        t.amount().alias("total_amount"),
    )
    return agg.withColumn("fraud_rate", safe_divide("fraud_count", "txn_count"))


def log_amount_histogram(txns: DataFrame, bins: int = 50) -> DataFrame:
    """Equal-width bins of ``ln(1 + amount)`` per class over that class's own range.

    A class whose values are all equal spans ``[x - 0.5, x + 0.5]``. Every bin is listed.
    """
    df = with_nan_as_null(txns.select("amount", "isFraud")).where(
        F.col("isFraud").isin(0, 1) & F.col("amount").isNotNull() & (F.col("amount") > -1)
    )
    df = df.select(fraud_label().alias("fraud_label"), F.log1p("amount").alias("x"))
    bounds = df.groupBy("fraud_label").agg(F.min("x").alias("_min"), F.max("x").alias("_max"))
    bounds = bounds.select(
        "fraud_label",
        F.when(F.col("_min") == F.col("_max"), F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(F.col("_min") == F.col("_max"), F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
    ).withColumn("width", (F.col("hi") - F.col("lo")) / F.lit(bins))
    # Two rows at most.
    binned = df.join(F.broadcast(bounds), "fraud_label").select(
        "fraud_label",
        F.least(F.floor((F.col("x") - F.col("lo")) / F.col("width")) + 1, F.lit(bins)).cast("int").alias("bin"),
    )
    counts = binned.groupBy("fraud_label", "bin").agg(F.count(F.lit(1)).alias("count"))
    grid = bounds.select(
        "fraud_label", "lo", "width", F.explode(F.sequence(F.lit(1), F.lit(bins))).alias("bin")
    )
    out = grid.join(counts, ["fraud_label", "bin"], "left")
    return out.select(
        "fraud_label",
        "bin",
        (F.col("lo") + (F.col("bin") - 1) * F.col("width")).alias("bin_low"),
        (F.col("lo") + F.col("bin") * F.col("width")).alias("bin_high"),
        F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
    )


def rule_by_amount_band(txns: DataFrame) -> DataFrame:
    """The existing rule against the label per amount band of one power of ten.

    Band ``k`` holds amounts in ``[10^k, 10^(k+1))``; amounts of zero or less form band
    ``-1000`` (no bounds); missing amounts are left out. Precision is TP over flagged
    rows and recall TP over fraud rows in the band, 0 on an empty denominator.
    """
    amount = F.when(~F.isnan("amount"), F.col("amount"))
    df = txns.select(amount.alias("amount"), "isFraud", "isFlaggedFraud").where(F.col("amount").isNotNull())
    band = F.when(F.col("amount") > 0, F.floor(F.log10("amount"))).otherwise(F.lit(-1000)).cast("int")
    agg = df.groupBy(band.alias("band")).agg(
        F.count(F.lit(1)).alias("txn_count"),
        _count_if(_is_fraud()).alias("fraud_count"),
        _count_if(F.col("isFlaggedFraud") == 1).alias("flagged_count"),
        _count_if(_is_fraud() & (F.col("isFlaggedFraud") == 1)).alias("true_positives"),
    )
    positive = F.col("band") != -1000
    return agg.select(
        "band",
        F.when(positive, F.pow(F.lit(10.0), F.col("band"))).alias("band_low"),
        F.when(positive, F.pow(F.lit(10.0), F.col("band") + 1)).alias("band_high"),
        "txn_count",
        "fraud_count",
        "flagged_count",
        "true_positives",
        safe_divide("true_positives", "flagged_count").alias("precision"),
        safe_divide("true_positives", "fraud_count").alias("recall"),
    ).orderBy("band")
