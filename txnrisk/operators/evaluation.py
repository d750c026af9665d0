"""Ranking quality of fraud scores: curves, thresholds, top-k and score deciles.

Inputs are scored rows ``(model, txn_id, step, isFraud, score)``. The precision-recall
curve is one row per model and distinct score. Its running totals come from a two-level
scan: scores are cut into ranges, range totals give offsets, and the running sum runs
inside each range, so no window holds all of a model's scores.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from txnrisk.functions.expressions import day_of_step, nan_to_null, safe_divide
from txnrisk.operators.ordering import top_n_per_group, with_global_rank
from txnrisk.operators.quantiles import order_code
from txnrisk.sources.tables import materialize

TOP_KS = (100, 500, 1000, 5000)


def latest_scores(scores: DataFrame) -> DataFrame:
    """Per ``(txn_id, model)``, the row with the latest ``scored_at``; NULL scores left out.

    The aggregate keeps one candidate per key in each map task before the shuffle.
    """
    latest = scores.groupBy("txn_id", "model").agg(
        F.max_by(F.struct("score", "step", "isFraud"), "scored_at").alias("_r")
    )
    return latest.select("model", "txn_id", "_r.step", "_r.isFraud", "_r.score").where(F.col("score").isNotNull())


def score_curve(scored: DataFrame, partitions: int | None = None) -> DataFrame:
    """Per model and distinct score ``t``: rows and fraud at ``t``, cumulative TP and FP of
    ``score >= t``, and the model's totals ``P`` and ``N``.

    Scores are cut into ranges with about equal numbers of them and saved, so reading the curve
    again doesn't read ``scored`` again. ``partitions`` is the number of ranges. If ``scored`` has
    the ``money`` of each row, that of fraud is added up in the same way: ``caught`` and ``M``.
    """
    fraud = F.col("isFraud") == 1
    money = [F.coalesce(F.sum(F.when(fraud, F.col(c))), F.lit(0)).alias("pos_money") for c in scored.columns if c == "money"]
    per_score = scored.groupBy("model", "score").agg(
        F.count_if(fraud).alias("pos"), F.count_if(F.col("isFraud") != 1).alias("neg"), F.count("score").alias("rows"), *money
    )
    # What is added up, the running sum's name and that of the model's total.
    summed = [("pos", "tp", "P"), ("neg", "fp", "N"), *[("pos_money", "caught", "M") for _ in money]]
    partitions = partitions or int(scored.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = per_score.repartitionByRange(partitions, F.asc("model"), F.desc("score"))
    ranges = materialize(ranges.withColumn("_range", F.spark_partition_id()), "score_counts")
    sums = ranges.groupBy("model", "_range").agg(*[F.sum(c).alias(c) for c, _, _ in summed])
    everything = Window.partitionBy("model")
    earlier = everything.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = sums.select(
        "model",
        "_range",
        *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"_{running}") for c, running, _ in summed],
        *[F.sum(c).over(everything).alias(total) for c, _, total in summed],
    )
    down = Window.partitionBy("model", "_range").orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, 0)
    inside = ranges.withColumns({running: F.sum(c).over(down) for c, running, _ in summed})
    return inside.join(starts, ["model", "_range"]).select(
        "model",
        "score",
        "pos",
        "neg",
        "rows",
        *[(F.col(running) + F.col(f"_{running}")).alias(running) for _, running, _ in summed],
        *[total for _, _, total in summed],
    )


def _with_curve_rates(curve: DataFrame) -> DataFrame:
    precision = safe_divide("tp", F.col("tp") + F.col("fp"))
    recall = safe_divide("tp", "P")
    return curve.withColumns({"precision": precision, "recall": recall}).withColumn(
        "f1", safe_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall"))
    )


def best_threshold(scored: DataFrame, models: DataFrame | None = None, curve: DataFrame | None = None) -> DataFrame:
    """Per model, the score with the highest F1 (the lowest score on ties).

    A model with no rows, or no fraud, gets threshold 0.5 and zeros. ``curve`` is the
    ``score_curve`` of ``scored``, if there is one already.
    """
    curve = _with_curve_rates(curve or score_curve(scored)).where(F.col("P") > 0)
    best = curve.groupBy("model").agg(F.min(F.struct(-F.col("f1"), F.col("score"), "precision", "recall", "f1")).alias("_b"))
    best = best.select("model", F.col("_b.score").alias("threshold"), "_b.precision", "_b.recall", "_b.f1")
    if models is None:
        models = scored.select("model").distinct()
    out = models.join(best, "model", "left")
    return out.select(
        "model",
        F.coalesce("threshold", F.lit(0.5)).alias("threshold"),
        F.coalesce("precision", F.lit(0.0)).alias("precision"),
        F.coalesce("recall", F.lit(0.0)).alias("recall"),
        F.coalesce("f1", F.lit(0.0)).alias("f1"),
    )


def ranking_quality(scored: DataFrame, curve: DataFrame | None = None) -> DataFrame:
    """Per model: ROC AUC (tied pairs count half) and average precision.

    ``roc_auc`` is NULL without both classes; ``average_precision`` is NULL without fraud.
    ``curve`` is as for ``best_threshold``. Pairs are counted as doubles: large tables have
    more of them than a long holds.
    """
    curve = _with_curve_rates(curve or score_curve(scored))
    pos, positives = F.col("pos").cast("double"), F.col("P").cast("double")
    agg = curve.groupBy("model").agg(
        F.sum(pos * (F.col("N") - F.col("fp")) + 0.5 * pos * F.col("neg")).alias("_auc_num"),
        F.sum(safe_divide("pos", "P") * F.col("precision")).alias("_ap"),
        F.first("P").alias("P"),
        F.first("N").alias("N"),
    )
    return agg.select(
        "model",
        F.when((F.col("P") > 0) & (F.col("N") > 0), F.col("_auc_num") / (positives * F.col("N"))).alias("roc_auc"),
        F.when(F.col("P") > 0, F.col("_ap")).alias("average_precision"),
    )


def metrics_at_threshold(curve: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Precision, recall, F1 and alert rate of ``score >= threshold`` per model, from its ``score_curve``."""
    # One threshold per model: broadcast onto the scores, then keep models without rows.
    th = thresholds.select("model", "threshold")
    predicted = F.col("score") >= F.col("threshold")
    counts = curve.join(F.broadcast(th), "model").groupBy("model").agg(
        F.sum(F.when(predicted, F.col("pos"))).alias("_tp"),
        F.sum(F.when(predicted, F.col("rows"))).alias("_pred"),
        F.sum("pos").alias("_pos"),
        F.sum("rows").alias("_n"),
    )
    agg = th.join(counts, "model", "left").select(
        "model", "threshold", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("_tp", "_pred", "_pos", "_n")]
    )
    precision = safe_divide("_tp", "_pred")
    recall = safe_divide("_tp", "_pos")
    out = agg.withColumns({"precision": precision, "recall": recall})
    return out.select(
        "model",
        "threshold",
        "precision",
        "recall",
        safe_divide(2 * F.col("precision") * F.col("recall"), F.col("precision") + F.col("recall")).alias("f1"),
        safe_divide("_pred", "_n").alias("alert_rate"),
    )


def model_metrics(scored: DataFrame, thresholds: DataFrame | None = None, models: DataFrame | None = None) -> DataFrame:
    """Per model: threshold, ROC AUC, average precision, precision, recall, F1, alert rate.

    ``thresholds`` defaults to ``best_threshold`` on the same rows; pass thresholds
    chosen on validation rows to measure a test split.
    """
    if models is None:
        models = scored.select("model").distinct()
    curve = score_curve(scored)
    if thresholds is None:
        thresholds = best_threshold(scored, models, curve)
    at = metrics_at_threshold(curve, thresholds)
    quality = ranking_quality(scored, curve)
    out = at.join(quality, "model", "left")
    return out.select("model", "threshold", "roc_auc", "average_precision", "precision", "recall", "f1", "alert_rate")


def model_leaderboard(metrics: DataFrame) -> DataFrame:
    """Models by average precision, then ROC AUC, then name; missing values rank last."""
    order = [F.desc_nulls_last("average_precision"), F.desc_nulls_last("roc_auc"), F.asc("model")]
    # One row per model: the window runs over the metrics table only.
    ranked = metrics.withColumn("rank", F.row_number().over(Window.orderBy(*order)).cast("int"))
    return ranked.select("model", "rank", "average_precision", "roc_auc", "f1")


def _alert_order() -> list[Column]:
    return [F.desc("score"), F.asc("step"), F.asc("txn_id")]


def _saved(scored: DataFrame) -> DataFrame:
    """The columns that alerts need, written once for the passes over them."""
    return materialize(scored.select("model", "txn_id", "step", "isFraud", "score"), "scored_rows")


def top_alerts(scored: DataFrame, n: int = 5000, rank_col: str = "anomaly_rank") -> DataFrame:
    """Each model's ``n`` highest-scored rows (ties by step, then txn_id) with their rank."""
    top = top_n_per_group(_saved(scored), ["model"], "score", _alert_order(), n, rank_col)
    return top.select("model", F.col(rank_col).cast("long").alias(rank_col), "txn_id", "step", "isFraud", "score")


def precision_at_k(scored: DataFrame, top_ks: Sequence[int] = TOP_KS, models: DataFrame | None = None) -> DataFrame:
    """Fraud caught among each model's first ``k`` alerts, for each ``k``.

    Precision divides by ``k`` even when fewer rows exist; recall by the model's fraud.
    """
    if models is None:
        models = scored.select("model").distinct()
    scored = _saved(scored)
    top = top_n_per_group(scored, ["model"], "score", _alert_order(), max(top_ks), "_rank")
    hits = top.groupBy("model").agg(
        *[F.count_if((F.col("_rank") <= k) & (F.col("isFraud") == 1)).alias(f"_h{k}") for k in top_ks]
    )
    fraud = scored.groupBy("model").agg(F.count_if(F.col("isFraud") == 1).alias("_fraud"))
    base = models.join(hits, "model", "left").join(fraud, "model", "left")
    long = base.select(
        "model",
        F.coalesce("_fraud", F.lit(0)).alias("_fraud"),
        F.explode(F.array(*[F.struct(F.lit(k).alias("top_k"), F.coalesce(F.col(f"_h{k}"), F.lit(0)).alias("fraud_hits")) for k in top_ks])).alias("kv"),
    )
    return long.select(
        "model",
        F.col("kv.top_k").cast("int").alias("top_k"),
        F.col("kv.fraud_hits").cast("long").alias("fraud_hits"),
        (F.col("kv.fraud_hits") / F.col("kv.top_k")).alias("precision_at_k"),
        safe_divide(F.col("kv.fraud_hits"), F.col("_fraud")).alias("recall_at_k"),
    )


def alert_deciles(scored: DataFrame, bins: int = 10) -> DataFrame:
    """Equal-frequency score bins per model, ``D1`` lowest to ``D<bins>`` highest.

    With ascending rank ``r`` of ``n`` rows, the bin is ``max(1, ceil((r-1)·bins/(n-1)))``
    in integer arithmetic. Ranks come from ``with_global_rank``, not a one-task window.
    If ``scored`` has an ``amount``, its mean is added as ``avg_amount``.
    """
    amount = [c for c in scored.columns if c == "amount"]
    ranked = with_global_rank(scored, ["model"], [F.asc("score"), F.asc("step"), F.asc("txn_id")], "_r")
    sizes = scored.groupBy("model").agg(F.count(F.lit(1)).alias("_n"))
    num = (F.col("_r") - 1) * bins
    den = F.col("_n") - 1
    ceil_div = F.when(den > 0, F.expr("(_num + _den - 1) div _den"))
    # One row per model.
    binned = ranked.join(F.broadcast(sizes), "model").withColumns({"_num": num, "_den": den}).withColumn(
        "_bin", F.when(F.col("_n") <= 1, F.lit(1)).otherwise(F.greatest(F.lit(1), ceil_div))
    )
    agg = binned.groupBy("model", "_bin").agg(
        F.count(F.lit(1)).alias("txn_count"),
        F.count_if(F.col("isFraud") == 1).alias("fraud_count"),
        F.avg("score").alias("avg_score"),
        *[F.avg(nan_to_null(F.col(c))).alias("avg_amount") for c in amount],
    )
    return agg.select(
        "model",
        F.concat(F.lit("D"), F.col("_bin").cast("string")).alias("alert_decile"),
        "txn_count",
        "fraud_count",
        "avg_score",
        safe_divide("fraud_count", "txn_count").alias("fraud_rate"),
        *["avg_amount" for _ in amount],
    )


def feature_separation(features: DataFrame, columns: Sequence[str]) -> DataFrame:
    """How well each feature alone tells fraud from other rows: the ROC AUC of its finite values.

    Rows are counted by value, first within each batch, and the counts are shuffled once, by ranges of
    feature and value. Each partition compares its own rows, and all of them with those of lower ranges.
    """
    fraud = (F.col("isFraud") == 1).cast("int").alias("_fraud")
    labelled = features.select(fraud, *[F.col(c).alias(f"_{i}") for i, c in enumerate(columns)]).where("_fraud IS NOT NULL")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            label, *values = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(batch.num_columns))
            for i, x in enumerate(values):
                x = x.astype(float)
                finite = np.isfinite(x)
                value, place = np.unique(order_code(x[finite]), return_inverse=True)
                rows, pos = np.bincount(place, minlength=len(value)), np.bincount(place, label[finite], len(value)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(a) for a in (np.full(len(value), i, np.int32), value, pos, rows - pos)], ["column", "value", "pos", "neg"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Per feature: its lowest value here, fraud and other rows so far, and pairs in which fraud is higher.
        found: dict[int, list] = {}
        for batch in batches:
            column, value, pos, neg = (batch.column(i).to_numpy() for i in range(4))
            for i in np.unique(column):
                here = column == i
                p, n = pos[here], neg[here]
                so_far = found.setdefault(int(i), [int(value[here][0]), 0, 0, 0.0])
                so_far[3] += float(p @ (so_far[2] + np.cumsum(n) - n / 2))
                so_far[1] += int(p.sum())
                so_far[2] += int(n.sum())
        rows = [{"column": i, "least": least, "pos": p, "neg": n, "wins": wins} for i, (least, p, n, wins) in found.items()]
        yield pa.RecordBatch.from_pylist(rows, pa.schema({"column": pa.int32(), "least": pa.int64(), "pos": pa.int64(), "neg": pa.int64(), "wins": pa.float64()}))

    counts = labelled.mapInArrow(count, "column int, value long, pos long, neg long").repartitionByRange("column", "value")
    counts = counts.groupBy("column", "value").agg(F.sum("pos").alias("pos"), F.sum("neg").alias("neg")).sortWithinPartitions("column", "value")
    ranges = counts.mapInArrow(compare, "column int, least long, pos long, neg long, wins double")
    lower = Window.partitionBy("column").orderBy("least").rowsBetween(Window.unboundedPreceding, -1)
    wins = F.col("wins") + F.col("pos").cast("double") * F.coalesce(F.sum("neg").over(lower), F.lit(0))
    found = ranges.withColumn("wins", wins).groupBy("column").agg(*[F.sum(c).alias(c) for c in ("pos", "neg", "wins")])
    names = features.sparkSession.createDataFrame(list(enumerate(columns)), "column int, feature_name string")
    pairs = F.col("pos").cast("double") * F.col("neg")
    return names.join(found, "column", "left").select(
        "feature_name",
        F.coalesce("pos", F.lit(0)).alias("fraud_count"),
        F.coalesce("neg", F.lit(0)).alias("other_count"),
        F.when(pairs > 0, F.col("wins") / pairs).alias("roc_auc"),
    )


def review_capacity(scored: DataFrame, txns: DataFrame, models: DataFrame, capacities: Sequence[int] = TOP_KS) -> DataFrame:
    """Fraud and fraud money that analysts catch and miss if they review so many alerts a day.

    Within each model and day, rows are reviewed by score, then step, then ``txn_id``. Money is the
    amount of the latest received row of the ``txn_id`` in ``txns``, 0 if it is missing.
    """
    order = [F.desc("score"), F.asc("step"), F.asc("txn_id")]
    ranked = with_global_rank(scored.withColumn("day", day_of_step("step")), ["model", "day"], order, "_rank")
    reviewed = ranked.groupBy("model").agg(*[F.count_if(F.col("_rank") <= k).alias(f"_n{k}") for k in capacities])
    fraud = ranked.where(F.col("isFraud") == 1).select("model", "txn_id", "_rank")
    # Only fraud rows need their amount.
    latest = latest_amounts(txns, fraud)
    money = F.coalesce(nan_to_null(F.col("amount")), F.lit(0.0))
    sums = []
    for k in capacities:
        caught = F.col("_rank") <= k
        sums += [F.count_if(caught).alias(f"_c{k}"), F.count_if(~caught).alias(f"_m{k}")]
        sums += [F.sum(F.when(caught, money)).alias(f"_ca{k}"), F.sum(F.when(~caught, money)).alias(f"_ma{k}")]
    by_model = fraud.join(latest, "txn_id", "left").groupBy("model").agg(*sums)
    names = {"reviewed_count": "_n", "fraud_caught": "_c", "fraud_missed": "_m", "amount_caught": "_ca", "amount_missed": "_ma"}
    each = F.array(
        *[
            F.struct(
                F.lit(k).alias("daily_capacity"),
                *[F.coalesce(F.col(f"{c}{k}"), F.lit(0.0 if "amount" in name else 0)).alias(name) for name, c in names.items()],
            )
            for k in capacities
        ]
    )
    return models.join(reviewed, "model", "left").join(by_model, "model", "left").select("model", F.inline(each))


#: What one review costs, in money.
REVIEW_COSTS = (100, 1000, 10_000)


def latest_amounts(txns: DataFrame, wanted: DataFrame) -> DataFrame:
    """The ``amount`` of the latest received row of each ``txn_id`` in ``wanted``."""
    rows = txns.select("txn_id", "received_at", "amount").join(wanted.select("txn_id").distinct(), "txn_id", "left_semi")
    return rows.groupBy("txn_id").agg(F.max_by(F.struct("amount"), "received_at").alias("_r")).select("txn_id", "_r.amount")


def cost_based_thresholds(scored: DataFrame, txns: DataFrame, models: DataFrame, review_costs: Sequence[int] = REVIEW_COSTS) -> DataFrame:
    """Per model and cost of a review, the alert threshold at which reviews and missed fraud cost least.

    All rows with ``score >= threshold`` are reviewed; fraud below it costs its amount, in whole
    cents, 0 if that is missing or negative. On ties the highest threshold wins; it is null, for no
    alerts, if that costs no more.
    """
    amount = F.greatest(nan_to_null(F.col("amount")), F.lit(0.0)).cast("decimal(30,2)")
    fraud = latest_amounts(txns, scored.where(F.col("isFraud") == 1)).select("txn_id", F.coalesce(amount, F.lit(0)).alias("money"))
    curve = score_curve(scored.join(fraud, "txn_id", "left"))
    alerts = F.col("tp") + F.col("fp")
    each = F.explode(F.array(*[F.lit(c) for c in review_costs])).alias("review_cost")
    costs = curve.select("*", each).withColumn("cost", alerts * F.col("review_cost") + F.col("M") - F.col("caught"))
    # The smallest struct has the lowest cost, then the highest score.
    best = costs.groupBy("model", "review_cost").agg(
        F.min(F.struct("cost", (-F.col("score")).alias("_score"), alerts.alias("alerts"), "tp", "caught")).alias("_b"),
        F.first("P").alias("P"),
        F.first("M").alias("M"),
    )
    out = models.select("model", each).join(best, ["model", "review_cost"], "left")
    worth = F.col("_b.cost") < F.col("M")

    def chosen(value: Column, otherwise: Column) -> Column:
        return F.coalesce(F.when(worth, value).otherwise(otherwise), F.lit(0))

    return out.select(
        "model",
        "review_cost",
        F.when(worth, -F.col("_b._score")).alias("threshold"),
        chosen(F.col("_b.alerts"), F.lit(0)).alias("alert_count"),
        chosen(F.col("_b.tp"), F.lit(0)).alias("fraud_caught"),
        chosen(F.col("P") - F.col("_b.tp"), F.col("P")).alias("fraud_missed"),
        chosen(F.col("M") - F.col("_b.caught"), F.col("M")).cast("double").alias("amount_missed"),
        chosen(F.col("_b.cost"), F.col("M")).cast("double").alias("total_cost"),
    )
