"""Read saved models as parameter tables for auditing and scoring.

Supports the `spark.ml` (1.6 and later) and `spark.mllib` formats, so legacy and externally saved
models can still be audited.
"""

from collections.abc import Mapping
from functools import partial, reduce

from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators.saved_vocabularies import (
    SavedLogistic,
    indexed_weights,
    parse_entries,
)
from plumbline.operators.trees import CLASSIFIER, REGRESSOR
from plumbline.runtime.concurrency import map_concurrently
from plumbline.runtime.files import SharedPath
from plumbline.sources.model_folders import (
    has_saved_model,
    load_model,
    resolve_spark_model_folder,
)
from plumbline.sources.vocabulary_files import read_vocabulary_files


def is_model_folder(spark: SparkSession, path: str) -> bool:
    return (
        has_saved_model(spark, path) or SharedPath(spark, f"{path}/metadata").exists()
    )


def read_model_table(
    spark: SparkSession, kind: str, folders: Mapping[int, str]
) -> DataFrame:
    """Read native Spark models of one kind, given a mapping from model ID to folder.

    Linear and logistic models yield `(model_id, intercept, weights)`, k-means models yield
    `(model_id, cluster_no, center)`, and GBT models yield one row per node, numbered root first.
    """
    read_fn = {
        "linear": _weights,
        "logistic": _weights,
        "kmeans": _read_cluster_centers,
        "gbt_classifier": partial(_nodes, kind=CLASSIFIER),
        "gbt_regressor": partial(_nodes, kind=REGRESSOR),
    }[kind]

    def read_model(model_id: int) -> DataFrame:
        parameters = read_fn(
            spark, resolve_spark_model_folder(spark, kind, folders[model_id])
        )
        return parameters.select(F.lit(model_id).cast("bigint").alias("model_id"), "*")

    return reduce(DataFrame.unionByName, map_concurrently(spark, read_model, folders))


def read_logistic_folders(
    spark: SparkSession,
    folders: Mapping[int, str],
    vocabulary_files: Mapping[int, str] | None = None,
    latest_model_id: int | None = None,
) -> SavedLogistic:
    """Read logistic models saved by either `save_model` or Spark, keyed by model ID.

    Models from `save_model` are read as rows regardless of feature count and include a vocabulary.
    Native Spark models have no feature names, so each needs an entry in `vocabulary_files`.
    """

    def read_model(model_id: int) -> tuple[DataFrame, DataFrame, DataFrame]:
        folder = folders[model_id]
        model_id_col = F.lit(model_id).cast("bigint")
        lines = None
        if has_saved_model(spark, folder):
            model = load_model(spark, "logistic", folder)
            weights = model.weights.withColumn("model_id", model_id_col)
            header = weights.agg(model_id_col, F.lit(model.intercept), F.count("*"))
            line = F.concat_ws(" ", "feature", "idx")
            lines = weights.withColumns({"line_no": F.col("idx") + 1, "line": line})
        else:
            model_df = read_model_table(spark, "logistic", {model_id: folder})
            weights = indexed_weights(model_df)
            header = model_df.select("model_id", "intercept", F.size("weights"))
        if vocabulary_path := (vocabulary_files or {}).get(model_id):
            lines = parse_entries(
                read_vocabulary_files(spark, {model_id: vocabulary_path})
            )
        elif lines is None:
            raise ValueError(f"the model in {folder} needs a vocabulary file")
        return (
            header.toDF("model_id", "intercept", "n_weights"),
            lines.select("model_id", "line_no", "line", "feature", "idx"),
            weights.select("model_id", "idx", "weight"),
        )

    components = zip(*map_concurrently(spark, read_model, folders))
    headers, lines, weights = (reduce(DataFrame.union, dfs) for dfs in components)
    return SavedLogistic(headers, lines, latest_model_id, weights)


def _weights(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.parquet(f"{folder}/data")
    if "coefficientMatrix" in df.columns:
        if df.select("isMultinomial").first()[0]:
            raise ValueError(f"{folder} holds a multinomial model, not a binary one")
        weights = _single_row_matrix_to_array(F.unwrap_udt("coefficientMatrix")).alias(
            "weights"
        )
        return df.select(
            vector_to_array("interceptVector")[0].alias("intercept"), weights
        )
    vector_col = "coefficients" if "coefficients" in df.columns else "weights"
    return df.select("intercept", vector_to_array(vector_col).alias("weights"))


def _single_row_matrix_to_array(matrix: Column) -> Column:
    """Convert a single-row Spark matrix in dense, CSR or CSC format to a dense array."""
    values = matrix["values"]
    col_ptrs = matrix["colPtrs"]
    padded = F.transform(
        F.array_append(values, 0.0),
        lambda value, i: F.array_append(
            F.array_repeat(F.lit(0.0), _place(matrix, i) - _place(matrix, i - 1) - 1),
            value,
        ),
    )
    from_csr = F.slice(F.flatten(padded), 1, matrix["numCols"])
    from_csc = F.transform(
        F.slice(col_ptrs, 1, matrix["numCols"]),
        lambda start, i: F.when(col_ptrs[i + 1] > start, values[start]).otherwise(0.0),
    )
    is_dense = matrix["type"] == 1
    return (
        F.when(is_dense, values)
        .when(matrix["isTransposed"], from_csr)
        .otherwise(from_csc)
    )


def _place(matrix: Column, value_index: Column) -> Column:
    """Return a CSR value's column index: -1 before the first value, `numCols` after the last."""
    column_index = F.coalesce(
        F.get(matrix["rowIndices"], value_index), matrix["numCols"]
    )
    return F.when(value_index < 0, -1).otherwise(column_index)


def _read_cluster_centers(spark: SparkSession, folder: str) -> DataFrame:
    df = spark.read.parquet(f"{folder}/data")
    if "clusterCenters" in df.columns:
        df = df.select(F.posexplode("clusterCenters"))
    id_col, center_col = df.columns
    return df.select(
        F.col(id_col).cast("bigint").alias("cluster_no"),
        vector_to_array(center_col).alias("center"),
    )


def _nodes(spark: SparkSession, folder: str, kind: str) -> DataFrame:
    trees = spark.read.parquet(f"{folder}/treesMetadata").toDF(
        "treeID", "metadata", "tree_weight"
    )
    return (
        spark.read.parquet(f"{folder}/data")
        .join(trees, "treeID")
        .selectExpr(
            f"'{kind}' AS kind",
            "bigint(treeID) AS tree_no",
            "tree_weight",
            "bigint(nodeData.id) AS node_no",
            "nodeData.split.featureIndex AS feature_no",
            "zeroifnull(get(nodeData.split.leftCategoriesOrThreshold, 0)) AS threshold",
            "bigint(nodeData.leftChild) AS left_no",
            "bigint(nodeData.rightChild) AS right_no",
            "nodeData.prediction AS node_value",
        )
    )
