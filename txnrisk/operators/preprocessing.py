"""Median filling and standard scaling with statistics from a fit set only.

MLlib's ``Imputer`` takes a different median (no interpolation) and fails on an all-missing
column, and ``StandardScaler`` uses the sample deviation without centring, so both steps
are column expressions here. The statistics are one number per feature, collected once.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from txnrisk.functions.expressions import finite_or_null
from txnrisk.operators.quantiles import column_label, column_medians, stack_columns


def fit_medians(fit: DataFrame, features: Sequence[str]) -> DataFrame:
    """``(feature_name, median)``: interpolated median of each feature's finite values.

    A feature with no finite value gets NULL (models drop it).
    """
    medians = list(zip(features, column_medians(fit, features)))
    return fit.sparkSession.createDataFrame(medians, "feature_name string, median double")


def medians_dict(medians: DataFrame) -> dict[str, float | None]:
    return {r["feature_name"]: r["median"] for r in medians.collect()}


def apply_medians(df: DataFrame, medians: dict[str, float | None]) -> DataFrame:
    """Infinities become missing, missing values take the median; features without one are dropped."""
    kept = {c: m for c, m in medians.items() if m is not None}
    out = df.withColumns({c: F.coalesce(finite_or_null(c), F.lit(float(m))) for c, m in kept.items()})
    return out.drop(*[c for c, m in medians.items() if m is None])


def fit_scaling(fit: DataFrame, features: Sequence[str], medians: dict[str, float | None]) -> DataFrame:
    """``(feature_name, mean, scale)``: fit-set mean and population deviation, 1 when that is 0.

    Values are those of ``apply_medians``, filled here once they are stacked: one short expression
    takes a fraction of the time of one for each feature.
    """
    fill = F.get(F.array(*[F.lit(float(medians[c])) for c in features]), F.col("_column"))
    values = stack_columns(fit, [], features).withColumn("_x", F.coalesce(finite_or_null("_x"), fill))
    found = values.groupBy("_column").agg(F.avg("_x").alias("mean"), F.stddev_pop("_x").alias("std"))
    names = fit.sparkSession.createDataFrame([(i, c) for i, c in enumerate(features)], "_column int, feature_name string")
    scale = F.when(F.col("std") == 0, F.lit(1.0)).otherwise(F.coalesce("std", F.lit(1.0)))
    return names.join(found, "_column", "left").orderBy("_column").select("feature_name", "mean", scale.alias("scale"))


def scaling_dict(scaling: DataFrame) -> dict[str, tuple[float, float]]:
    return {r["feature_name"]: (r["mean"], r["scale"]) for r in scaling.collect()}


def apply_scaling(df: DataFrame, scaling: dict[str, tuple[float, float]]) -> DataFrame:
    return df.withColumns({c: (F.col(c) - F.lit(m)) / F.lit(s) for c, (m, s) in scaling.items()})


def model_inputs(features: Sequence[str], medians: dict[str, float | None], scaling: dict[str, tuple[float, float]] | None = None) -> Column:
    """The values of ``apply_medians``, and with ``scaling`` those of ``apply_scaling``, as one array.

    One short expression for all features: one for each makes generated code so long that the JVM
    interprets it, which takes longer than most models do.
    """

    def number(values: Sequence[float], i: Column) -> Column:
        return F.get(F.array(*[F.lit(float(v)) for v in values]), i)

    def prepared(x: Column, i: Column) -> Column:
        filled = F.coalesce(finite_or_null(x), number([medians[c] for c in features], i))
        if scaling is None:
            return filled
        return (filled - number([scaling[c][0] for c in features], i)) / number([scaling[c][1] for c in features], i)

    return F.transform(F.array(*[F.col(c).cast("double") for c in features]), prepared)
