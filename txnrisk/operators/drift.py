"""Feature drift between the fit period and the test period.

One pass stacks every feature into ``(period, feature, value)`` rows, so all features are
profiled by one grouped aggregation and one exact-quantile job, never one job per feature.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.expressions import finite_or_null, safe_divide
from txnrisk.operators.quantiles import column_label, exact_quantiles, stack_columns

PERIODS = ("fit", "test")


def feature_drift(split_df: DataFrame, features: Sequence[str], period_col: str = "period") -> DataFrame:
    """Per feature: missing share, mean, deviation and median in each period, and the test
    mean's shift in fit-period deviations (NULL when that deviation is 0 or missing).

    ``split_df`` holds one row per transaction with ``period_col`` set to ``fit`` or ``test``.
    Missing means NULL, NaN or infinite.
    """
    stacked = stack_columns(split_df, [F.col(period_col).alias("period")], features).withColumn("x", finite_or_null("_x"))
    stats = stacked.groupBy("period", "_column").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("x").isNull()).alias("missing"),
        F.avg("x").alias("mean"),
        F.stddev_pop("x").alias("std"),
    )
    med = exact_quantiles(stacked, ["period", "_column"], "x", [0.5], ["median"])
    long = stats.join(med, ["period", "_column"], "left").withColumn("feature_name", column_label(features))

    def pick(period: str, col: str):
        return F.max(F.when(F.col("period") == period, F.col(col)))

    wide = long.groupBy("feature_name").agg(
        *[
            agg.alias(f"{p}_{name}")
            for p in PERIODS
            for name, agg in (
                ("null_share", F.max(F.when(F.col("period") == p, safe_divide(F.col("missing"), F.col("rows"))))),
                ("mean", pick(p, "mean")),
                ("std", pick(p, "std")),
                ("median", pick(p, "median")),
            )
        ]
    )
    shift = F.when(F.col("fit_std") > 0, (F.col("test_mean") - F.col("fit_mean")) / F.col("fit_std"))
    order = {c: i for i, c in enumerate(features)}
    names = split_df.sparkSession.createDataFrame(list(order.items()), "feature_name string, _order int")
    out = names.join(wide.withColumn("mean_shift_in_fit_std", shift), "feature_name", "left")
    return out.orderBy("_order").drop("_order")
