"""Train and save each model type, then verify that reloading it preserves its predictions."""

from collections.abc import Mapping
from functools import reduce

from pyspark.ml import Model
from pyspark.ml.clustering import KMeansModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.probability import predicted_class
from plumbline.operators import boosting, features, kmeans, linear, logistic
from plumbline.operators.logistic import LogisticFit
from plumbline.operators.scoring import score
from plumbline.runtime.concurrency import map_concurrently
from plumbline.sources.model_folders import load_model, save_model

TRAINING_TABLES = ("dense_rows", "token_rows", "point_rows", "device_profiles")


def release_models(tables: Mapping[str, DataFrame], output_path: str) -> DataFrame:
    """Train all five model types, overwrite `output_path/<kind>` and report on each reloaded model."""
    profiles = features.encode_profiles(tables["device_profiles"])
    model_specs = {
        "linear": (
            features.parse_labelled_dense(tables["dense_rows"]),
            linear.fit_linear,
        ),
        "logistic": (
            features.parse_labelled_tokens(tables["token_rows"]),
            lambda examples: logistic.fit_logistic(logistic.prepare_training(examples)),
        ),
        "kmeans": (features.parse_points(tables["point_rows"]), kmeans.fit_kmeans),
        "gbt_classifier": (
            features.labelled_by_response(profiles),
            boosting.fit_gbt_classifier,
        ),
        "gbt_regressor": (
            features.labelled_by_spend(profiles),
            boosting.fit_gbt_regressor,
        ),
    }

    def release_model(kind: str) -> DataFrame:
        examples, fit_model = model_specs[kind]
        return save_and_verify(
            kind, fit_model(examples), examples, f"{output_path}/{kind}"
        )

    return reduce(
        DataFrame.unionByName,
        map_concurrently(profiles.sparkSession, release_model, model_specs),
    )


def save_and_verify(
    kind: str, model: Model | LogisticFit, examples: DataFrame, model_path: str
) -> DataFrame:
    """Save and reload a model. `n_changed` counts the examples whose prediction changes."""
    spark = examples.sparkSession
    save_model(spark, model, model_path)
    loaded_model = load_model(spark, kind, model_path)
    return _predict_with_both(model, loaded_model, examples).agg(
        F.lit(kind).alias("kind"),
        F.count("*").alias("n_rows"),
        F.lit(_n_features(loaded_model)).cast("bigint").alias("n_features"),
        F.count_if(~F.col("before").eqNullSafe(F.col("after"))).alias("n_changed"),
    )


def _predict_with_both(
    model: Model | LogisticFit, loaded_model: Model | LogisticFit, examples: DataFrame
) -> DataFrame:
    if not isinstance(model, LogisticFit):
        return score(
            loaded_model,
            score(model, examples, prediction="before"),
            prediction="after",
        )
    scored = logistic.with_margins(
        examples.select("packed"), logistic.to_logistic_models(model, loaded_model)
    )
    before, after = (predicted_class(F.get("margins", i)) for i in range(2))
    return scored.withColumns({"before": before, "after": after})


def _n_features(model: Model | LogisticFit) -> int:
    if isinstance(model, LogisticFit):
        return model.weights.count()
    return (
        len(model.clusterCenters()[0])
        if isinstance(model, KMeansModel)
        else model.numFeatures
    )
