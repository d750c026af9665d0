"""Supervised fraud models on MLlib with balanced class weights.

Logistic regression: scaled features, L2 penalty equal to ``C = 1`` on the weighted loss
(``regParam = 1 / n`` because balanced weights sum to ``n``), MLlib standardisation off
since the features are already scaled. Random forest: unscaled features, 250 trees of
depth at most 14 with at least 20 rows per leaf and ``sqrt`` features per split; MLlib
has no per-bootstrap weights, so the balanced weights are global.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WEIGHT_COL = "_weight"
LABEL_COL = "_label"


def with_balanced_weights(df: DataFrame, target: str = "isFraud") -> tuple[DataFrame, int]:
    """Adds ``n / (2 n_class)`` weights; returns the frame and its row count."""
    counts = {r[0]: r[1] for r in df.groupBy((F.col(target) == 1).alias("_pos")).count().collect()}
    n = sum(counts.values())
    pos, neg = counts.get(True, 0), counts.get(False, 0)
    w_pos = n / (2.0 * pos) if pos else 0.0
    w_neg = n / (2.0 * neg) if neg else 0.0
    weighted = df.withColumns(
        {
            WEIGHT_COL: F.when(F.col(target) == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)),
            LABEL_COL: F.when(F.col(target) == 1, F.lit(1.0)).otherwise(F.lit(0.0)),
        }
    )
    return weighted, n


def spread(df: DataFrame) -> DataFrame:
    """The rows dealt evenly to all cores, in an order that depends on nothing but their content.

    A sample that ends in a sorted limit is one partition, so each pass over it would be one task.
    The bootstrap draws by place in a partition, hence the order.
    """
    n = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(n, *df.columns).sortWithinPartitions(*df.columns)


def training_rows(weighted: DataFrame, features: Sequence[str]) -> DataFrame:
    """Label, weight and assembled features, ready for many passes."""
    return assemble(spread(weighted.select(LABEL_COL, WEIGHT_COL, *features)), features)


def assemble(df: DataFrame, features: Sequence[str], out: str = "features") -> DataFrame:
    return VectorAssembler(inputCols=list(features), outputCol=out, handleInvalid="keep").transform(df)


def fit_logistic_regression(train: DataFrame, features: Sequence[str], max_iter: int = 1000):
    weighted, n = with_balanced_weights(train)
    lr = LogisticRegression(
        featuresCol="features",
        labelCol=LABEL_COL,
        weightCol=WEIGHT_COL,
        maxIter=max_iter,
        regParam=1.0 / max(n, 1),
        elasticNetParam=0.0,
        standardization=False,
        tol=1e-6,
    )
    return lr.fit(training_rows(weighted, features))


def fit_random_forest(
    train: DataFrame,
    features: Sequence[str],
    num_trees: int = 250,
    max_depth: int = 14,
    min_rows_per_leaf: int = 20,
    seed: int = 42,
    max_bins: int = 64,
):
    weighted, _ = with_balanced_weights(train)
    rf = RandomForestClassifier(
        featuresCol="features",
        labelCol=LABEL_COL,
        weightCol=WEIGHT_COL,
        numTrees=num_trees,
        maxDepth=max_depth,
        minInstancesPerNode=min_rows_per_leaf,
        featureSubsetStrategy="sqrt",
        maxBins=max_bins,
        # Each row's node is kept from level to level. Otherwise every level walks all trees from their roots.
        cacheNodeIds=True,
        seed=seed,
    )
    return rf.fit(training_rows(weighted, features))


def fraud_probability(
    model, df: DataFrame, features: Sequence[str], out: str = "predicted_probability", inputs: Column | None = None
) -> DataFrame:
    """Model probability of the fraud class as a double column.

    ``inputs`` is an array of the values that the model reads, if they differ from the columns ``features``.
    """
    vectors = assemble(df, features) if inputs is None else df.withColumn("features", array_to_vector(inputs))
    drop = ["features", "rawPrediction", "probability", "prediction", *features]
    return model.transform(vectors).withColumn(out, vector_to_array("probability")[1]).drop(*drop)
