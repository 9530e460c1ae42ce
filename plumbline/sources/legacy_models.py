"""Load any number of Spark 1.6 models from a table containing their files."""

import json

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from plumbline.operators.validation import OK

# Maps each supported model class to its kind and vector column.
_CLASSES = {
    "org.apache.spark.ml.regression.LinearRegressionModel": ("linear", "coefficients"),
    "org.apache.spark.ml.classification.LogisticRegressionModel": (
        "logistic",
        "coefficients",
    ),
    "org.apache.spark.mllib.classification.LogisticRegressionModel": (
        "logistic",
        "weights",
    ),
    "org.apache.spark.ml.clustering.KMeansModel": ("kmeans", "clusterCenters"),
}
_METADATA = "metadata/part-00000"
_DATA = "data/part-"
_OUTPUT_SCHEMA = (
    "model_id bigint, status string, kind string, "
    "vector_no bigint, intercept double, vector array<double>"
)


def load_model_files(files_df: DataFrame) -> DataFrame:
    """Load model parameters from files given as `(model_id, path, content)` rows.

    A linear or logistic model yields one row with its `intercept` and its weights as `vector`.
    A k-means model yields one row per center. A model that fails to load yields one row whose
    `status` is `bad_metadata`, `other_class` or `bad_data`.
    """
    schema = StructType.fromDDL(_OUTPUT_SCHEMA)
    arrow_schema = to_arrow_schema(schema)

    def parse_model(group: pa.Table) -> pa.Table:
        contents = dict(zip(group["path"].to_pylist(), group["content"].to_pylist()))
        rows = [
            {"model_id": group["model_id"][0].as_py(), **row}
            for row in _parse_parameters(contents)
        ]
        return pa.Table.from_pylist(rows, arrow_schema)

    is_needed = (F.col("path") == _METADATA) | F.col("path").startswith(_DATA)
    pruned_df = files_df.select(
        "model_id", "path", F.when(is_needed, F.col("content")).alias("content")
    )
    return pruned_df.groupBy("model_id").applyInArrow(parse_model, schema)


def _parse_parameters(contents: dict[str, bytes]) -> list[dict]:
    try:
        kind, column = _CLASSES.get(
            json.loads(contents[_METADATA])["class"], (None, None)
        )
    except (KeyError, TypeError, ValueError):
        return [{"status": "bad_metadata"}]
    if not kind:
        return [{"status": "other_class"}]
    try:
        parts = (
            pa.BufferReader(contents[path])
            for path in contents
            if path.startswith(_DATA)
        )
        (row,) = (
            row for part in parts for row in pq.ParquetFile(part).read().to_pylist()
        )
        intercept = None if kind == "kmeans" else row["intercept"]
        vectors = list(
            map(_to_dense_list, row[column] if kind == "kmeans" else [row[column]])
        )
    except (KeyError, OSError, TypeError, ValueError):
        return [{"status": "bad_data", "kind": kind}]
    return [
        {
            "status": OK,
            "kind": kind,
            "vector_no": i,
            "intercept": intercept,
            "vector": vector,
        }
        for i, vector in enumerate(vectors)
    ]


def _to_dense_list(vector: dict) -> list[float]:
    if vector["type"] == 1:
        return vector["values"]
    values = np.zeros(vector["size"])
    values[vector["indices"]] = vector["values"]
    return values.tolist()
