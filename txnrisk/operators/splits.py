"""Chronological splits and exact-size down-sampling."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.expressions import safe_divide

TRAIN_FRACTION = 0.7
VALIDATION_FRACTION = 0.15


def split_cuts(df: DataFrame, train: float = TRAIN_FRACTION, validation: float = VALIDATION_FRACTION) -> DataFrame:
    """One row ``(train_cut, valid_cut, _one)``: the steps at 0-based positions
    ``min(floor(n·f), n-1)`` among the ``n`` sorted distinct non-null steps.

    The distinct steps are few (one per observed hour), so numbering them in one window
    is cheap; the fractions are multiplied in double precision.
    """
    upper = train + validation
    steps = df.select("step").where(F.col("step").isNotNull()).distinct()
    ranked = steps.withColumns(
        {"_i": F.row_number().over(Window.orderBy("step")) - 1, "_n": F.count(F.lit(1)).over(Window.partitionBy())}
    )
    ti = F.least(F.floor(F.col("_n").cast("double") * F.lit(train)), F.col("_n") - 1)
    vi = F.least(F.floor(F.col("_n").cast("double") * F.lit(upper)), F.col("_n") - 1)
    return ranked.agg(
        F.max(F.when(F.col("_i") == ti, F.col("step"))).alias("train_cut"),
        F.max(F.when(F.col("_i") == vi, F.col("step"))).alias("valid_cut"),
    ).withColumn("_one", F.lit(1))


def time_split(df: DataFrame, train: float = TRAIN_FRACTION, validation: float = VALIDATION_FRACTION) -> DataFrame:
    """Adds ``split``: train up to the first cut, validation up to the second, then test.

    Rows with a NULL step are in no split and are dropped. The one-row cut table is
    broadcast.
    """
    cuts = split_cuts(df, train, validation)
    rows = df.where(F.col("step").isNotNull()).withColumn("_one", F.lit(1))
    joined = rows.join(F.broadcast(cuts), "_one")
    split = (
        F.when(F.col("step") <= F.col("train_cut"), F.lit("train"))
        .when(F.col("step") <= F.col("valid_cut"), F.lit("validation"))
        .otherwise(F.lit("test"))
    )
    return joined.withColumn("split", split).drop("_one", "train_cut", "valid_cut")


def split_summary(split_df: DataFrame, names: Sequence[str], split_col: str = "split") -> DataFrame:
    """Rows, fraud rows and step range per named split; empty splits get zeros and NULL steps."""
    spark = split_df.sparkSession
    wanted = spark.createDataFrame([(n, i) for i, n in enumerate(names)], f"{split_col} string, _order int")
    agg = split_df.groupBy(split_col).agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("isFraud") == 1).alias("fraud_count"),
        F.min("step").alias("min_step"),
        F.max("step").alias("max_step"),
    )
    out = wanted.join(agg, split_col, "left")
    return out.select(
        split_col,
        F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"),
        F.coalesce("fraud_count", F.lit(0)).cast("long").alias("fraud_count"),
        "min_step",
        "max_step",
    ).orderBy("_order")


def with_fraud_rate(summary: DataFrame) -> DataFrame:
    return summary.select("split", "row_count", "fraud_count", safe_divide("fraud_count", "row_count").alias("fraud_rate"))


def _uniform(seed: int, cols: Sequence[str]):
    """A reproducible uniform draw in [0, 1) from a hash of the seed and the row's content."""
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    return (h.bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF)).cast("double") / F.lit(float(2**63)))


def sample_size(positives: int, negatives: int, max_rows: int, ratio: int) -> int:
    """Negatives to keep: ``max(0, min(N, ratio·P, max_rows - P))``."""
    return max(0, min(negatives, ratio * positives, max_rows - positives))


def training_sample(
    train: DataFrame,
    target: str = "isFraud",
    max_rows: int = 300_000,
    nonfraud_ratio: int = 20,
    seed: int = 42,
    row_cols: Sequence[str] | None = None,
) -> DataFrame:
    """All fraud rows plus exactly ``max(0, min(N, ratio·P, max_rows - P))`` others.

    The others are the rows with the smallest hash draws of ``(seed, content)``: the same
    seed picks the same rows however the input is partitioned. A hash pre-filter keeps
    about 1.2 times the needed rows, so the exact cut (a bounded top-n) never sees the
    whole table.
    """
    row_cols = list(row_cols or train.columns)
    counts = train.agg(
        F.count_if(F.col(target) == 1).alias("p"), F.count_if(F.col(target) == 0).alias("n")
    ).first()
    positives, negatives = int(counts["p"]), int(counts["n"])
    keep = sample_size(positives, negatives, max_rows, nonfraud_ratio)
    fraud = train.where(F.col(target) == 1)
    if keep == 0:
        return fraud
    others = train.where(F.col(target) == 0).withColumn("_u", _uniform(seed, row_cols))
    if keep < negatives:
        frac = min(1.0, (1.2 * keep + 50) / negatives)
        candidates = others.where(F.col("_u") < frac)
        if candidates.count() < keep:
            candidates = others
        order = [F.col("_u"), *[F.col(c).asc_nulls_first() for c in row_cols]]
        chosen = candidates.orderBy(*order).limit(keep)
    else:
        chosen = others
    return fraud.unionByName(chosen.drop("_u"))
