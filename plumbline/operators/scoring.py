"""Score DataFrames with Spark ML models and extract model weights."""

import numpy as np
import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType


def score(
    model: Model,
    df: DataFrame,
    features_col: str = "features",
    prediction: str = "prediction",
) -> DataFrame:
    """Add the model's prediction and, for a classifier, the `probability` of class 1.

    `features_col` may contain arrays or vectors and is left unchanged.
    """
    is_array = isinstance(df.schema[features_col].dataType, ArrayType)
    vectors = df.withColumn(
        "_vector", array_to_vector(features_col) if is_array else df[features_col]
    )
    params = {"featuresCol": "_vector", "predictionCol": prediction}
    if model.hasParam("probabilityCol"):
        params |= {"probabilityCol": "_probabilities", "rawPredictionCol": "_raw"}
    scored = model.transform(
        vectors, {model.getParam(key): name for key, name in params.items()}
    )
    if "_probabilities" in scored.columns:
        scored = scored.withColumn(
            "probability", F.unwrap_udt("_probabilities")["values"][1]
        )
    return scored.drop("_vector", "_probabilities", "_raw")


def get_model_weights(model: Model, vocabulary: DataFrame) -> DataFrame:
    """Add a linear or logistic model's coefficients to the vocabulary as `weight`."""
    coefficients = model.coefficients.toArray()
    weights = pa.table({"idx": np.arange(len(coefficients)), "weight": coefficients})
    return join_weights_to_vocabulary(
        vocabulary.sparkSession.createDataFrame(weights), vocabulary
    )


def join_weights_to_vocabulary(weights: DataFrame, vocabulary: DataFrame) -> DataFrame:
    """Add each feature's `weight` to the vocabulary by joining on `idx`."""
    return vocabulary.join(weights, "idx").select(*vocabulary.columns, "weight")
