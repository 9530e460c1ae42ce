"""Save and load trained models.

Each model is stored entirely in the `model` subfolder, so an overwrite leaves no stale files.
Logistic models are stored as a table with one row per feature, regardless of feature count. Other
kinds use the standard Spark ML format. `_about.json` records the model kind and is written last.
"""

import json

from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, LogisticRegressionModel
from pyspark.ml.clustering import KMeansModel
from pyspark.ml.regression import GBTRegressionModel, LinearRegressionModel
from pyspark.sql import SparkSession

from plumbline.operators.logistic import LogisticFit
from plumbline.runtime.files import SharedPath
from plumbline.sources.outputs import create_overwrite_writer

MODEL_CLASSES = {
    "linear": LinearRegressionModel,
    "logistic": LogisticRegressionModel,
    "kmeans": KMeansModel,
    "gbt_classifier": GBTClassificationModel,
    "gbt_regressor": GBTRegressionModel,
}

_KINDS = {model_class.__name__: kind for kind, model_class in MODEL_CLASSES.items()}
_MODEL = "model"


def save_model(spark: SparkSession, model: Model | LogisticFit, folder: str) -> None:
    """Save a model of any supported kind, overwriting any existing model in `folder`."""
    if isinstance(model, LogisticFit):
        metadata = {"kind": "logistic", "intercept": model.intercept}
        create_overwrite_writer(model.weights, folder, _MODEL).save()
    elif (
        isinstance(model, LogisticRegressionModel) or type(model).__name__ not in _KINDS
    ):
        raise TypeError(f"cannot save a {type(model).__name__}")
    else:
        metadata = {"kind": _KINDS[type(model).__name__]}
        model.write().overwrite().save(f"{folder}/{_MODEL}")
    _metadata_path(spark, folder).create_text(json.dumps(metadata))


def has_saved_model(spark: SparkSession, folder: str) -> bool:
    """Return whether `save_model` has finished writing a model to `folder`."""
    return _metadata_path(spark, folder).exists()


def load_model(spark: SparkSession, kind: str, folder: str) -> Model | LogisticFit:
    """Load a model written by `save_model`, raising if it is missing or of a different kind."""
    if not has_saved_model(spark, folder):
        raise FileNotFoundError(f"no model is saved in {folder}")
    metadata = json.loads(_metadata_path(spark, folder).read_text())
    _validate_model_kind(metadata["kind"], kind, folder)
    if kind == "logistic":
        return LogisticFit(
            metadata["intercept"], spark.read.parquet(f"{folder}/{_MODEL}")
        )
    return MODEL_CLASSES[kind].load(f"{folder}/{_MODEL}")


def resolve_spark_model_folder(spark: SparkSession, kind: str, folder: str) -> str:
    """Return the path of the native Spark model: either `folder` or its `model` subfolder."""
    if has_saved_model(spark, folder):
        folder = f"{folder}/{_MODEL}"
    if not SharedPath(spark, f"{folder}/metadata").exists():
        raise FileNotFoundError(f"no Spark ML model is saved in {folder}")
    class_name = (
        spark.read.schema("class string").json(f"{folder}/metadata").first()["class"]
    )
    _validate_model_kind(
        _KINDS.get(class_name.rpartition(".")[2], class_name), kind, folder
    )
    return folder


def _metadata_path(spark: SparkSession, folder: str) -> SharedPath:
    return SharedPath(spark, f"{folder}/{_MODEL}/_about.json")


def _validate_model_kind(actual: str, expected: str, folder: str) -> None:
    if actual != expected:
        raise ValueError(f"{folder} holds a {actual} model, not a {expected} model")
