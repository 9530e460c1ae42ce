"""Train gradient-boosted trees on `(label, features)` examples.

Boosting scans its input once per tree level, hundreds of times in total. Examples with identical
features are therefore pre-aggregated into weighted rows. This preserves every split gain and leaf
value, and with encoded categorical features the source table is read only once.
"""

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.runtime.scratch import enable_checkpoints, materialize

# Default hyperparameters.
CLASSIFIER_TREES, CLASSIFIER_DEPTH = 100, 3
REGRESSOR_TREES, REGRESSOR_DEPTH = 3, 5
STEP_SIZE = 0.1
BINS = 32


def fit_gbt_classifier(
    examples: DataFrame,
    trees: int = CLASSIFIER_TREES,
    depth: int = CLASSIFIER_DEPTH,
    seed: int = 1,
) -> GBTClassificationModel:
    """Fit a GBT classifier with log loss on a 0/1 label."""
    weighted_df = examples.groupBy("features", "label").agg(
        F.count("*").alias("n_rows")
    )
    return _fit(GBTClassifier(maxIter=trees, maxDepth=depth, seed=seed), weighted_df)


def fit_gbt_regressor(
    examples: DataFrame,
    trees: int = REGRESSOR_TREES,
    depth: int = REGRESSOR_DEPTH,
    seed: int = 1,
) -> GBTRegressionModel:
    """Fit a GBT regressor with squared-error loss on a numeric label."""
    weighted_df = examples.groupBy("features").agg(
        _mean_label().alias("label"), F.count("*").alias("n_rows")
    )
    return _fit(GBTRegressor(maxIter=trees, maxDepth=depth, seed=seed), weighted_df)


def _mean_label() -> Column:
    """Average the labels, summing as decimals when they fit so row order can't break split ties."""
    label = F.col("label").try_cast("decimal(38, 18)")
    n_rows = F.count("*")
    exact_mean = F.when(
        F.count(label) == n_rows, F.try_sum(label).cast("double") / n_rows
    )
    return F.coalesce(exact_mean, F.avg("label"))


def _fit(estimator: GBTClassifier | GBTRegressor, weighted_df: DataFrame) -> Model:
    weighted_df = materialize(weighted_df.sortWithinPartitions("features", "label"))
    if weighted_df.isEmpty():
        raise ValueError("there are no labelled examples to train on")
    enable_checkpoints(weighted_df.sparkSession)
    estimator.setStepSize(STEP_SIZE).setMaxBins(BINS).setWeightCol("n_rows")
    return estimator.fit(
        weighted_df.withColumn("features", array_to_vector("features"))
    )
