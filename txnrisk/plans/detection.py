"""Detection jobs: chronological splits, the isolation-forest backtest and the supervised backtest.

Both backtests build the feature table once and checkpoint it to the shared folder, the
hand-off point that every later step (statistics, fitting, scoring) reads.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from txnrisk.functions.expressions import safe_divide
from txnrisk.operators import classifiers as clf
from txnrisk.operators import drift
from txnrisk.operators import evaluation as ev
from txnrisk.operators import isolation_forest as iso
from txnrisk.operators import preprocessing as pp
from txnrisk.operators import splits as sp
from txnrisk.operators.features import model_features, velocity_columns
from txnrisk.operators.ordering import top_n_per_group, with_global_rank
from txnrisk.schema import MODEL_FEATURES, TXN_COLUMNS
from txnrisk.sources.fs import new_run_folder
from txnrisk.sources.reports import write_report
from txnrisk.sources.tables import ensure_checkpoint_dir, job_dir, materialize, read_txns
from txnrisk.sources.versions import latest_versions

ANOMALY_MODEL = "isolation_forest"

#: When step 1 starts, and the steps of a week.
LOG_START = dt.datetime(2026, 3, 1, tzinfo=dt.timezone.utc)
WEEK_STEPS = 168


def split_features(spark: SparkSession, data_dir: str, features: DataFrame | None = None) -> DataFrame:
    """The feature table with its chronological split, written once to the shared folder.

    ``features`` is a feature table of the same log, if there is one already.
    """
    ensure_checkpoint_dir(spark)
    if features is None:
        features = model_features(read_txns(spark, data_dir))
    split = materialize(sp.time_split(features), "split_features")
    return with_model_inputs(split)


# ---------------------------------------------------------------- splits


def time_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.time_split(read_txns(spark, data_dir)).select("txn_id", "received_at", "step", "split")


def split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return sp.split_summary(sp.time_split(read_txns(spark, data_dir)), ["train", "validation", "test"])


def anomaly_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return _anomaly_split_summary(sp.time_split(read_txns(spark, data_dir)))


def _anomaly_split_summary(split: DataFrame) -> DataFrame:
    fit_or_test = split.withColumn("split", F.when(F.col("split") == "test", "test").otherwise("fit"))
    return sp.split_summary(fit_or_test, ["fit", "test"])


def training_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    train = sp.time_split(read_txns(spark, data_dir)).where(F.col("split") == "train").select(*TXN_COLUMNS)
    return sp.training_sample(train, row_cols=TXN_COLUMNS)


def model_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    split = sp.time_split(read_txns(spark, data_dir)).select(*TXN_COLUMNS, "split")
    return _model_split_summary(split)


def _model_split_summary(split: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    train = split.where(F.col("split") == "train")
    if sample is None:
        sample = sp.training_sample(train.select(*TXN_COLUMNS), row_cols=TXN_COLUMNS)
    rows = split.withColumn("split", F.when(F.col("split") == "train", "train_full").otherwise(F.col("split")))
    rows = rows.select("split", "isFraud", "step").unionByName(
        sample.select(F.lit("train_sample").alias("split"), "isFraud", "step")
    )
    summary = sp.split_summary(rows, ["train_full", "train_sample", "validation", "test"])
    return sp.with_fraud_rate(summary)


# ---------------------------------------------------------------- model inputs


INPUT_PREFIX = "_in_"


def with_model_inputs(df: DataFrame, features=MODEL_FEATURES) -> DataFrame:
    """Copies of the model features under ``_in_`` names, so filling and scaling never
    change the stored columns that the outputs report."""
    return df.withColumns({INPUT_PREFIX + c: F.col(c) for c in features})


def _fit_inputs(fit: DataFrame, features=MODEL_FEATURES):
    """Fit-set medians of the input copies and the inputs that have one."""
    names = [INPUT_PREFIX + c for c in features]
    medians = pp.medians_dict(pp.fit_medians(fit, names))
    kept = [c for c in names if medians.get(c) is not None]
    return medians, kept


def median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit-period (train and validation) median of each of the 32 model features."""
    split = sp.time_split(model_features(read_txns(spark, data_dir)))
    # Saved once, as exact quantiles read their input twice.
    split = materialize(split.select("split", *MODEL_FEATURES), "model_inputs")
    return pp.fit_medians(split.where(F.col("split") != "test"), MODEL_FEATURES)


def standard_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit-period mean and population deviation of each median-filled model feature."""
    split = split_features(spark, data_dir)
    fit = split.where(F.col("split") != "test")
    medians, kept = _fit_inputs(fit)
    scaling = pp.fit_scaling(fit, kept, medians)
    return scaling.withColumn("feature_name", F.substring("feature_name", len(INPUT_PREFIX) + 1, 1000))


# ---------------------------------------------------------------- isolation forest


def _anomaly_frames(split: DataFrame, n_trees: int, seed: int):
    fit = split.where(F.col("split") != "test")
    test = split.where(F.col("split") == "test")
    medians, kept = _fit_inputs(fit)
    scaling = pp.scaling_dict(pp.fit_scaling(fit, kept, medians))

    def vectorise(df: DataFrame) -> DataFrame:
        return df.withColumn("features", pp.model_inputs(kept, medians, scaling)).drop(*medians)

    nodes, m = iso.fit_isolation_forest(vectorise(fit), "features", n_trees=n_trees, seed=seed)
    return nodes, m, vectorise, test


def isolation_forest_fit(spark: SparkSession, data_dir: str, n_trees: int = iso.N_TREES, seed: int = 42) -> DataFrame:
    """The fitted forest as a node table: one row per tree node (feature, threshold, children)."""
    nodes, _, _, _ = _anomaly_frames(split_features(spark, data_dir), n_trees, seed)
    return spark.createDataFrame(nodes, iso.NODE_SCHEMA)


def _score_test(split: DataFrame, n_trees: int, seed: int) -> DataFrame:
    nodes, m, vectorise, test = _anomaly_frames(split, n_trees, seed)
    scored = iso.score_isolation_forest(vectorise(test), nodes, m)
    return scored.drop("features", *[c for c in scored.columns if c.startswith(INPUT_PREFIX)])


def anomaly_scores(spark: SparkSession, data_dir: str, n_trees: int = iso.N_TREES, seed: int = 42) -> DataFrame:
    """Every test-period row with its isolation-forest score and global rank."""
    scored = _score_test(split_features(spark, data_dir), n_trees, seed)
    # Saved, as ranking first samples its input: that would walk all trees twice.
    scored = materialize(scored.select("txn_id", "received_at", "step", "isFraud", "anomaly_score"), "anomaly_scored")
    ranked = with_global_rank(
        scored,
        [],
        [F.desc("anomaly_score"), F.asc("step"), F.asc("txn_id"), F.asc("received_at")],
        "anomaly_rank",
    )
    return ranked.select("txn_id", "received_at", "step", "isFraud", "anomaly_score", F.col("anomaly_rank").cast("long"))


def _as_scores(scored: DataFrame) -> DataFrame:
    return scored.select(F.lit(ANOMALY_MODEL).alias("model"), "txn_id", "step", "isFraud", "amount", F.col("anomaly_score").alias("score"))


def _decile_summary(scores: DataFrame) -> DataFrame:
    deciles = ev.alert_deciles(scores).orderBy("avg_score")
    return deciles.select("alert_decile", "txn_count", "fraud_count", F.col("avg_score").alias("avg_anomaly_score"), "avg_amount", "fraud_rate")


def anomaly_decile_summary(spark: SparkSession, data_dir: str, n_trees: int = iso.N_TREES, seed: int = 42) -> DataFrame:
    """Whether fraud rises with strangeness: fraud and amounts per tenth of the test rows by anomaly score."""
    scored = _score_test(split_features(spark, data_dir), n_trees, seed)
    return _decile_summary(materialize(_as_scores(scored), "anomaly_scored"))


def anomaly_backtest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    n_trees: int = iso.N_TREES,
    top_n: int = 5000,
    seed: int = 42,
    features: DataFrame | None = None,
) -> DataFrame:
    """Fit on train + validation, score test; write split sizes, top-k, deciles and alerts.

    Returns the top-k table ``(top_k, fraud_hits, precision_at_k, recall_at_k)``.
    """
    out = new_run_folder(output_dir or job_dir(spark, "anomaly_backtest", data_dir))
    split = split_features(spark, data_dir, features)
    scored = materialize(_score_test(split, n_trees, seed), "anomaly_scored")
    as_scores = _as_scores(scored)
    models = spark.createDataFrame([(ANOMALY_MODEL,)], "model string")
    topk = ev.precision_at_k(as_scores, models=models).drop("model")
    write_report(_anomaly_split_summary(split), out, "anomaly_split_summary")
    write_report(topk, out, "anomaly_topk_summary")
    write_report(_decile_summary(as_scores), out, "anomaly_decile_summary")
    order = [F.desc("anomaly_score"), F.asc("step"), F.asc("txn_id"), F.asc("received_at")]
    top_rows = top_n_per_group(scored.withColumn("_m", F.lit(1)), ["_m"], "anomaly_score", order, top_n, "anomaly_rank").drop("_m")
    write_report(top_rows.orderBy("anomaly_rank"), out, "anomaly_top_alerts")
    return topk


# ---------------------------------------------------------------- supervised models


#: Names a row of the feature table where its own columns can't: replays repeat them all.
ROW_ID = "_row_id"


def _supervised(spark: SparkSession, split: DataFrame, models: tuple[str, ...], rf_trees: int = 250, seed: int = 42):
    """The training sample, and each model's scored test rows with its threshold from validation rows."""
    train = split.where(F.col("split") == "train")
    sample = materialize(sp.training_sample(train, row_cols=TXN_COLUMNS, seed=seed), "training_sample")
    medians, kept = _fit_inputs(sample)
    filled_sample = pp.apply_medians(sample, medians)
    scaling = pp.scaling_dict(pp.fit_scaling(sample, kept, medians))
    validation, test = (split.where(F.col("split") == part) for part in ("validation", "test"))
    results = {}
    for name in models:
        if name == "logistic_regression":
            model = clf.fit_logistic_regression(pp.apply_scaling(filled_sample, scaling), kept)
            inputs = pp.model_inputs(kept, medians, scaling)
        else:
            model = clf.fit_random_forest(filled_sample, kept, num_trees=rf_trees, seed=seed)
            inputs = pp.model_inputs(kept, medians)
        val_scored = clf.fraud_probability(model, validation, kept, inputs=inputs)
        val_rows = val_scored.select(F.lit(name).alias("model"), "txn_id", "step", "isFraud", F.col("predicted_probability").alias("score"))
        thresholds = ev.best_threshold(val_rows, spark.createDataFrame([(name,)], "model string"))
        threshold = thresholds.first()["threshold"]
        test_scored = clf.fraud_probability(model, test, kept, inputs=inputs).select(
            *[c for c in split.columns if c == ROW_ID], "txn_id", "received_at", "step", "isFraud", F.lit(name).alias("model"), "predicted_probability",
            (F.col("predicted_probability") >= F.lit(threshold)).cast("int").alias("predicted_label"),
        )
        results[name] = (materialize(test_scored, "model_scored"), thresholds)
    return sample, results


def logistic_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test-period fraud probabilities of a logistic regression fitted on the training sample."""
    _, results = _supervised(spark, split_features(spark, data_dir), ("logistic_regression",))
    return results["logistic_regression"][0]


def random_forest(spark: SparkSession, data_dir: str, num_trees: int = 250) -> DataFrame:
    """Test-period fraud probabilities of a random forest fitted on the training sample."""
    _, results = _supervised(spark, split_features(spark, data_dir), ("random_forest",), rf_trees=num_trees)
    return results["random_forest"][0]


def model_backtest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rf_trees: int = 250, features: DataFrame | None = None
) -> DataFrame:
    """Both models fitted on the sample, thresholds from validation, measured on test.

    Writes the split summary, the metrics and the scored test rows; returns the metrics.
    """
    out = new_run_folder(output_dir or job_dir(spark, "model_backtest", data_dir))
    split = split_features(spark, data_dir, features)
    sample, results = _supervised(spark, split, ("logistic_regression", "random_forest"), rf_trees=rf_trees)
    metrics = []
    scored_all = None
    for name, (scored, thresholds) in results.items():
        rows = scored.select("model", "txn_id", "step", "isFraud", F.col("predicted_probability").alias("score"))
        metrics.append(ev.model_metrics(rows, thresholds, spark.createDataFrame([(name,)], "model string")))
        scored_all = scored if scored_all is None else scored_all.unionByName(scored)
    table = metrics[0].unionByName(metrics[1])
    write_report(_model_split_summary(split.select(*TXN_COLUMNS, "split"), sample.select(*TXN_COLUMNS)), out, "model_split_summary")
    write_report(table, out, "model_metrics")
    write_report(scored_all, out, "model_test_scored_rows", small=False)
    return table


def detector_comparison(
    spark: SparkSession, data_dir: str, alerts: int = 500, n_trees: int = iso.N_TREES, rf_trees: int = 250, seed: int = 42
) -> DataFrame:
    """The fraud that the existing rule, the isolation forest and both models each catch in one test period.

    All detectors share one feature table. The isolation forest alerts on its ``alerts`` highest
    scores, the models from their validation thresholds on.
    """
    features = model_features(read_txns(spark, data_dir)).withColumn(ROW_ID, F.monotonically_increasing_id())
    split = split_features(spark, data_dir, features)
    test = split.where(F.col("split") == "test")
    order = [F.desc("anomaly_score"), F.asc("step"), F.asc("txn_id"), F.asc("received_at")]
    strange = _score_test(split, n_trees, seed).select(ROW_ID, "txn_id", "received_at", "step", "isFraud", "anomaly_score")
    strange = materialize(strange, "strangeness")
    _, models = _supervised(spark, split, ("logistic_regression", "random_forest"), rf_trees, seed)
    found = {
        "existing_rule": test.where(F.col("isFlaggedFraud") == 1),
        ANOMALY_MODEL: top_n_per_group(strange.withColumn("_m", F.lit(1)), ["_m"], "anomaly_score", order, alerts),
        **{name: scored.where(F.col("predicted_label") == 1) for name, (scored, _) in models.items()},
    }
    alerted = None
    for name, rows in found.items():
        rows = rows.select(ROW_ID, "isFraud", F.lit(name).alias("detector"))
        alerted = rows if alerted is None else alerted.unionByName(rows)
    by_row = alerted.groupBy(ROW_ID).agg(F.max("isFraud").alias("isFraud"), F.collect_set("detector").alias("detectors"))
    hit = F.col("isFraud") == 1
    counts = by_row.withColumn("detector", F.explode("detectors")).groupBy("detector").agg(
        F.count("*").alias("alert_count"), F.count_if(hit).alias("fraud_hits"), F.count_if(hit & (F.size("detectors") == 1)).alias("sole_fraud_hits")
    )
    fraud = test.where(hit).count()
    out = spark.createDataFrame([(name,) for name in found], "detector string").join(counts, "detector", "left").fillna(0)
    return out.select(
        "detector",
        "alert_count",
        "fraud_hits",
        safe_divide("fraud_hits", "alert_count").alias("precision"),
        safe_divide("fraud_hits", F.lit(fraud)).alias("recall"),
        "sole_fraud_hits",
    )


#: Features removed together to see what they add.
FEATURE_GROUPS = {
    "none": [],
    "sender_history": [
        "orig_txn_count_prior", "orig_amount_prior_sum", "orig_avg_amount_prior", "orig_prev_step", "orig_time_since_prev",
        "orig_prev_amount", "orig_amount_vs_prior_avg",
    ],
    "destination_history": [
        "dest_txn_count_prior", "dest_amount_prior_sum", "dest_avg_amount_prior", "dest_prev_step", "dest_time_since_prev",
        "amount_vs_dest_prior_avg",
    ],
    "balance_context": ["orig_amount_to_oldbalance_ratio", "orig_balance_drop", "orig_balance_drop_ratio"],
    "short_window_activity": velocity_columns(),
    "known_afterwards": ["newbalanceOrig", "newbalanceDest", "orig_balance_drop", "orig_balance_drop_ratio"],
}


def feature_group_ablation(spark: SparkSession, data_dir: str, rf_trees: int = 250, seed: int = 42) -> DataFrame:
    """What each group of features adds to the random forest, by its ranking quality without them.

    ``known_afterwards`` leaves out what is only known once a transaction has completed. All forests
    share one feature table and one training sample. Measures are null if training or test rows lack
    fraud or other rows.
    """
    split = split_features(spark, data_dir)
    sample = materialize(sp.training_sample(split.where(F.col("split") == "train"), row_cols=TXN_COLUMNS, seed=seed), "training_sample")
    medians, kept = _fit_inputs(sample)
    train = pp.apply_medians(sample, medians)
    test = materialize(pp.apply_medians(split.where(F.col("split") == "test"), medians).select("isFraud", *kept), "test_inputs")
    fraud = F.coalesce(F.col("isFraud") == 1, F.lit(False))
    both_labels = all(df.select(fraud.alias("fraud")).distinct().count() == 2 for df in (train, test))
    scores = None
    for name, removed in FEATURE_GROUPS.items() if both_labels else ():
        used = [c for c in kept if c.removeprefix(INPUT_PREFIX) not in removed]
        model = clf.fit_random_forest(train, used, num_trees=rf_trees, seed=seed)
        scored = clf.fraud_probability(model, test, used).select(F.lit(name).alias("model"), "isFraud", F.col("predicted_probability").alias("score"))
        scores = scored if scores is None else scores.unionByName(scored)
    measures = {} if scores is None else {r["model"]: r for r in ev.ranking_quality(materialize(scores, "ablation_scores")).collect()}
    rows = []
    for name, removed in FEATURE_GROUPS.items():
        auc, precision = measures[name][1:] if measures else (None, None)
        lost = measures["none"]["average_precision"] - precision if measures else None
        rows.append((name, len(MODEL_FEATURES) - len(removed), auc, precision, lost))
    return spark.createDataFrame(rows, "left_out string, feature_count int, roc_auc double, average_precision double, average_precision_lost double")


def weekly_retraining(
    spark: SparkSession, data_dir: str, output_dir: str | None = None, rf_trees: int = 250, seed: int = 42, log_start: dt.datetime = LOG_START
) -> DataFrame:
    """Whether detection holds up: each week, a random forest trained on what was known by then scores the week.

    Training rows are the latest versions received before the week, of earlier steps; test rows are
    the latest versions of all. Writes each week's scored test rows to ``week=N`` and returns the
    row counts, fraud counts and ranking quality by week.
    """
    out = new_run_folder(output_dir or job_dir(spark, "weekly_retraining", data_dir))
    week = F.floor((F.col("step") - 1) / WEEK_STEPS)
    txns = read_txns(spark, data_dir).where(F.col("step").isNotNull())
    latest = materialize(latest_versions(txns), "latest_txns")
    counts, scores = [], None
    for (number,) in latest.select(week.alias("week")).where("week >= 1").distinct().orderBy("week").collect():
        known = txns.where(F.col("received_at") < F.lit(log_start + dt.timedelta(hours=WEEK_STEPS * number)))
        train = latest_versions(known).where(week < number).withColumn("part", F.lit("train"))
        both = materialize(train.unionByName(latest.where(week == number).withColumn("part", F.lit("test"))), "week_txns")
        features = with_model_inputs(materialize(model_features(both, carry=["part"]), "week_features"))
        sizes = {r["part"]: r for r in features.groupBy("part").agg(F.count("*").alias("n"), F.count_if(F.col("isFraud") == 1).alias("fraud")).collect()}
        rows = [sizes[part][c] if part in sizes else 0 for part in ("train", "test") for c in ("n", "fraud")]
        counts.append((number, *rows))
        if not all(0 < fraud < n for n, fraud in (rows[:2], rows[2:])):
            continue
        sample = materialize(sp.training_sample(features.where(F.col("part") == "train"), row_cols=TXN_COLUMNS, seed=seed), "training_sample")
        medians, kept = _fit_inputs(sample)
        model = clf.fit_random_forest(pp.apply_medians(sample, medians), kept, num_trees=rf_trees, seed=seed)
        test = features.where(F.col("part") == "test")
        scored = clf.fraud_probability(model, test, kept, inputs=pp.model_inputs(kept, medians)).select("txn_id", "received_at", "step", "isFraud", "predicted_probability")
        scored.write.parquet(f"{out}/week={number}")
        saved = spark.read.parquet(f"{out}/week={number}").select(F.lit(number).alias("model"), "isFraud", F.col("predicted_probability").alias("score"))
        scores = saved if scores is None else scores.unionByName(saved)
    table = spark.createDataFrame(counts, "week int, train_rows long, train_fraud long, test_rows long, test_fraud long")
    if scores is None:
        return table.select("*", *[F.lit(None).cast("double").alias(c) for c in ("roc_auc", "average_precision")])
    return table.join(ev.ranking_quality(scores).withColumnRenamed("model", "week"), "week", "left").orderBy("week")


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each model feature moved between the fit period and the test period."""
    split = split_features(spark, data_dir)
    periods = split.withColumn("period", F.when(F.col("split") == "test", "test").otherwise("fit"))
    return drift.feature_drift(periods, MODEL_FEATURES)
