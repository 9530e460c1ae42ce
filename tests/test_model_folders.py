"""Test saving and loading models, including folders written by other Spark versions."""

import json

import pytest
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.mllib import classification, clustering, regression
from pyspark.mllib.linalg import Vectors

from plumbline.operators import features, kmeans, linear, logistic
from plumbline.plans import inputs, persistence
from plumbline.sources.model_folders import load_model, save_model
from plumbline.sources.model_tables import read_logistic_folders, read_model_table
from tests.support.compare import assert_same_rows


def test_save_overwrites_model_and_load_validates_model_type(spark, odd, tmp_path):
    folder = str(tmp_path / "model")
    with pytest.raises(FileNotFoundError):
        load_model(spark, "linear", folder)

    model = linear.fit_linear(
        features.parse_labelled_dense(odd.table(spark, "dense_rows"))
    )
    save_model(spark, model, folder)
    expected = [(4, model.intercept, model.coefficients.tolist())]
    assert_same_rows(read_model_table(spark, "linear", {4: folder}), expected)

    examples = inputs.labelled_examples(spark, odd.path)
    fit = logistic.fit_logistic(logistic.prepare_training(examples))
    save_model(spark, fit, folder)
    assert_same_rows(load_model(spark, "logistic", folder).weights, fit.weights)
    loaded = read_logistic_folders(spark, {4: folder}).models()
    assert loaded.intercepts == {4: fit.intercept}
    assert_same_rows(
        loaded.weights.select("feature", "idx", "weight"), fit.weights.drop("n_rows")
    )

    model = kmeans.fit_kmeans(inputs.points(spark, odd.path), k=2)
    save_model(spark, model, folder)
    centers = read_model_table(spark, "kmeans", {4: f"{folder}/model"})
    assert kmeans.saved_centers(centers) == kmeans.model_centers(model)
    with pytest.raises(ValueError, match="holds a kmeans model, not a logistic model"):
        load_model(spark, "logistic", folder)
    with pytest.raises(ValueError, match="holds a kmeans model, not a linear model"):
        read_model_table(spark, "linear", {4: folder})


@pytest.mark.parametrize("l1_share", [0.0, 1.0])
def test_reads_dense_and_sparse_spark_ml_logistic_models(spark, tmp_path, l1_share):
    rows = [
        (float(hot_idx > 4), [float(i == hot_idx) for i in range(20)])
        for hot_idx in (4, 7, 10)
    ] * 10
    examples = spark.createDataFrame(
        rows, "label double, features array<double>"
    ).coalesce(1)
    estimator = LogisticRegression(regParam=0.1, elasticNetParam=l1_share, maxIter=5)
    model = estimator.fit(examples.withColumn("features", array_to_vector("features")))
    model.save(folder := str(tmp_path / "model"))
    (vocab_path := tmp_path / "names.txt").write_text(
        "".join(f"f{n} {n}\n" for n in range(20))
    )
    loaded = read_logistic_folders(spark, {1: folder}, {1: str(vocab_path)}).models()
    assert loaded.intercepts == {1: model.intercept}
    expected = [
        (f"f{n}", weight) for n, weight in enumerate(model.coefficients.toArray())
    ]
    assert_same_rows(loaded.weights.select("feature", "weight"), expected)
    with pytest.raises(ValueError, match="needs a vocabulary file"):
        read_logistic_folders(spark, {1: folder})


def test_archived_models_match_models_loaded_from_disk(spark, given, tmp_path):
    data = given("sf0.001")
    for file in data.rows("legacy_model_files"):
        path = tmp_path / str(file.model_id) / file.path
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file.content)
    rows = persistence.load_legacy_model_files(spark, data.path).collect()
    assert {str(row.model_id) for row in rows} == {
        folder.name for folder in tmp_path.iterdir()
    }
    assert {row.status for row in rows} == {
        "ok",
        "bad_metadata",
        "other_class",
        "bad_data",
    }
    for kind in ("linear", "logistic", "kmeans"):
        valid_rows = [row for row in rows if (row.kind, row.status) == (kind, "ok")]
        folders = {
            row.model_id: str(tmp_path / str(row.model_id)) for row in valid_rows
        }
        second_col = "vector_no" if kind == "kmeans" else "intercept"
        expected = [(row.model_id, row[second_col], row.vector) for row in valid_rows]
        assert_same_rows(read_model_table(spark, kind, folders), expected)


def test_reads_rdd_based_mllib_models(spark, tmp_path):
    weights = Vectors.dense(1.0, -2.0)
    models = {
        "linear": regression.LinearRegressionModel(weights, 0.5),
        "logistic": classification.LogisticRegressionModel(weights, 0.5, 2, 2),
        "kmeans": clustering.KMeansModel([[1.0, 2.0], [3.0, 4.0]]),
    }
    for kind, model in models.items():
        model.save(spark.sparkContext, folder := str(tmp_path / kind))
        centers = [(9, 0, [1.0, 2.0]), (9, 1, [3.0, 4.0])]
        expected = centers if kind == "kmeans" else [(9, 0.5, [1.0, -2.0])]
        assert_same_rows(read_model_table(spark, kind, {9: folder}), expected)


@pytest.mark.parametrize(
    ("kind", "class_name", "stored", "expected"),
    [
        (
            "logistic",
            "classification.LogisticRegressionModel",
            {
                "numClasses": 2,
                "intercept": 0.5,
                "coefficients": Vectors.sparse(3, {1: 2.0}),
            },
            [(1, 0.5, [0.0, 2.0, 0.0])],
        ),
        (
            "kmeans",
            "clustering.KMeansModel",
            {"clusterCenters": [Vectors.dense(1.0, 2.0), Vectors.dense(3.0, 4.0)]},
            [(1, 0, [1.0, 2.0]), (1, 1, [3.0, 4.0])],
        ),
    ],
)
def test_reads_spark_1_6_models(spark, tmp_path, kind, class_name, stored, expected):
    # Build a synthetic model folder with the Spark 1.6 layout.
    metadata = {"class": f"org.apache.spark.ml.{class_name}", "sparkVersion": "1.6.3"}
    (tmp_path / "metadata").mkdir()
    (tmp_path / "metadata" / "part-00000").write_text(json.dumps(metadata))
    spark.createDataFrame([stored]).write.parquet(str(tmp_path / "data"))
    assert_same_rows(read_model_table(spark, kind, {1: str(tmp_path)}), expected)
