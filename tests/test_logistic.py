"""Test logistic regression training and audits against an independent reference solver."""

import math
from datetime import date, datetime
from types import SimpleNamespace

import numpy as np
import pytest

from plumbline.jobs import audits, evaluation
from plumbline.operators import comparison, features, logistic, sampling
from plumbline.operators.saved_vocabularies import SavedLogistic
from plumbline.plans import logistic as queries
from plumbline.plans.inputs_sql import VOCABULARIES
from plumbline.runtime.limits import BROADCAST_BYTES_SETTING, TASK_ROWS_SETTING
from plumbline.sources.model_folders import load_model, save_model
from tests.support.brute_force import LogisticProblem, cosine
from tests.support.compare import assert_same_rows, collect_column

WEIGHTS = "feature string, idx bigint, weight double"


def get_labelled_rows(data):
    rows = data.rows("token_rows")
    return [row for row in rows if row.label in (0, 1) and row.packed is not None]


def fit_reference_weights(rows):
    problem = LogisticProblem(rows)
    return dict(zip(problem.features, problem.solve()[1]))


def train(spark, examples, **options):
    df = features.parse_labelled_tokens(
        spark.createDataFrame(examples, "label double, packed string")
    )
    return logistic.fit_logistic(logistic.prepare_training(df), **options)


def assert_is_minimum(problem, intercept, rows):
    rows = sorted(rows, key=lambda row: row.idx)
    vocabulary = [(row.idx, (row.feature, row.n_rows)) for row in rows]
    assert vocabulary == list(enumerate(zip(problem.features, problem.counts)))
    weights = np.array([row.weight for row in rows])
    optimum = problem.solve()
    min_objective = problem.objective(*optimum)
    assert problem.objective(intercept, weights) == pytest.approx(
        min_objective, rel=1e-5
    )
    assert np.linalg.norm(weights - optimum[1]) <= 0.005 * np.linalg.norm(optimum[1])


def test_fit_converges_to_minimum(spark, data):
    rows = queries.fit_logistic(spark, data.path).collect()
    assert_is_minimum(LogisticProblem(get_labelled_rows(data)), rows[0].intercept, rows)


def test_fit_converges_when_weights_exceed_broadcast_limit(spark, as_if_huge, tmp_path):
    examples = [
        (1.0, "all,a,b"),
        (0.0, "all,b"),
        (1.0, "all,a"),
        (0.0, "all"),
        (0.0, "all,a,c"),
    ]
    examples *= 3
    model = train(spark, examples, tolerance=1e-3)
    save_model(spark, model, str(tmp_path))
    loaded = load_model(spark, "logistic", str(tmp_path))
    rows = [SimpleNamespace(label=label, packed=packed) for label, packed in examples]
    assert_is_minimum(LogisticProblem(rows), loaded.intercept, loaded.weights.collect())
    assert collect_column(loaded.weights.filter("feature = 'all'"), "weight") == [0]


def test_high_dimensional_fit_has_bounded_job_count(spark, given, settings):
    data, sc = given("sf0.001"), spark.sparkContext
    settings({BROADCAST_BYTES_SETTING: 20_000, TASK_ROWS_SETTING: 100})
    training = logistic.prepare_training(
        features.parse_labelled_tokens(data.table(spark, "token_rows"))
    )
    assert dict(training.examples.dtypes)["indices"] == "array<bigint>"
    sc.setLocalProperty("spark.jobGroup.id", "wide fit")
    model = logistic.fit_logistic(training)
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert_is_minimum(
        LogisticProblem(get_labelled_rows(data)),
        model.intercept,
        model.weights.collect(),
    )
    assert len(sc.statusTracker().getJobIdsForGroup("wide fit")) < 200


def test_frequent_and_rare_features_sharing_an_index_count_once(spark, settings):
    settings({BROADCAST_BYTES_SETTING: 150, TASK_ROWS_SETTING: 2})
    entries = [
        ("often", 5, 1.0),
        ("seldom", 5, 1.0),
        ("always", 2, 10.0),
        ("once", 9, 100.0),
    ]
    weights = spark.createDataFrame(entries, WEIGHTS).selectExpr("*", "1L AS model_id")
    texts = ["often,always"] * 999 + ["always,seldom,often,once,new"]
    examples = spark.createDataFrame(zip(texts), "packed string")
    scored = logistic.with_margins(examples, logistic.LogisticModels({1: 0.5}, weights))
    assert_same_rows(scored.groupBy("margins").count(), [([11.5], 999), ([111.5], 1)])


def test_examples_without_features_fit_only_the_intercept(spark):
    model = train(spark, [(1.0, ""), (1.0, ","), (1.0, ""), (0.0, "")])
    assert model.weights.isEmpty() and model.intercept == pytest.approx(math.log(3))


def test_single_class_model_always_predicts_that_class(spark):
    model = train(spark, [(1.0, "a"), (1.0, "b")])
    examples = spark.createDataFrame([("a",), ("z",)], "packed string")
    assert_same_rows(
        logistic.score_logistic(examples, logistic.to_logistic_models(model)),
        [(1.0, 1.0)] * 2,
    )


def test_audit_returns_null_cosine_on_empty_input(spark, empty):
    assert queries.fit_logistic(spark, empty.path).isEmpty()
    report = queries.audit_logistic(spark, empty.path).drop("model_id")
    assert_same_rows(report, [(0, 0, 0, 0, 0.0, 0.0, 0.0, 0.0, None)])


def test_audit_matches_reference_metrics(spark, data):
    latest_sql = (
        f"WITH {VOCABULARIES} SELECT feature, weight FROM named_weights WHERE age = 0"
    )
    rows = get_labelled_rows(data)
    saved = dict(data.sql(latest_sql).fetchall())
    new = fit_reference_weights(rows)
    a = np.array(list(new.values()))
    b = np.array([saved.get(name, 0.0) for name in new])
    norms = np.linalg.norm(a), np.linalg.norm(b)
    expected = (
        max(model.model_id for model in data.rows("saved_logistic")),
        *(
            len(rows),
            len(data.rows("token_rows")) - len(rows),
            len(new),
            len(new.keys() - saved),
        ),
        *(a @ b, *norms, math.prod(norms), cosine(a, b)),
    )
    assert_same_rows(
        queries.audit_logistic(spark, data.path), [expected], tolerance=1e-4
    )


def test_audit_overwrites_outputs_and_preserves_unrelated_files(spark, odd, tmp_path):
    (tmp_path / "notes.txt").write_text("kept")
    (tmp_path / "weights" / "vector=new").mkdir(parents=True)
    (tmp_path / "weights" / "vector=new" / "part-old.txt").write_text("1\r\n")
    table_names = ("token_rows", "saved_logistic", "vocabulary_lines")
    df, *model_dfs = (odd.table(spark, name) for name in table_names)
    report = audits.audit_logistic(
        df, SavedLogistic(*model_dfs, newest=1), str(tmp_path)
    ).first()

    def read_weights(name):
        files = sorted((tmp_path / "weights" / f"vector={name}").glob("part-*"))
        content = b"".join(file.read_bytes() for file in files)
        return [float(line) for line in content.split(b"\r\n")[:-1]]

    model = load_model(spark, "logistic", str(tmp_path))
    assert read_weights("new") == collect_column(model.weights.orderBy("idx"), "weight")
    assert (
        read_weights("saved")
        == max(odd.rows("saved_logistic"), key=lambda m: m.model_id).weights
    )
    assert cosine(read_weights("new"), read_weights("aligned")) == pytest.approx(
        report.cosine
    )
    assert (tmp_path / "notes.txt").read_text() == "kept"


def test_audit_and_replace_compares_against_previous_model(spark, data):
    rows = get_labelled_rows(data)
    earlier = [
        row
        for row in rows
        if row.logged_at is None or row.logged_at < datetime(2017, 3, 6)
    ]
    old = fit_reference_weights(earlier)
    new = fit_reference_weights(rows)
    similarity = cosine(list(new.values()), [old.get(name, 0.0) for name in new])
    expected = [
        (name, name not in old, old.get(name), new[name], similarity) for name in new
    ]
    assert_same_rows(
        queries.audit_and_replace_logistic(spark, data.path), expected, tolerance=1e-3
    )


def test_split_half_weight_similarity(spark, odd):
    first_half, _ = sampling.train_test_split(
        odd.table(spark, "token_rows"), ["row_id"], 0.5
    )
    ids = set(collect_column(first_half, "row_id"))
    weights_a = fit_reference_weights(
        [row for row in get_labelled_rows(odd) if row.row_id in ids]
    )
    weights_b = fit_reference_weights(
        [row for row in get_labelled_rows(odd) if row.row_id not in ids]
    )
    expected = cosine(
        list(weights_a.values()), [weights_b.get(name, 0.0) for name in weights_a]
    )
    actual = queries.weight_similarity(spark, odd.path).first()
    assert (actual.n_features, actual.cosine) == (
        len(weights_a),
        pytest.approx(expected, abs=1e-3),
    )


def test_holdout_precision_matches_reference_solver(spark, data):
    rows = get_labelled_rows(data)
    report = queries.evaluate_logistic_holdout(spark, data.path).first()
    assert report.n_rows == len(rows) == report.n_train + report.n_test
    assert report.n_rejected == len(data.rows("token_rows")) - len(rows)
    assert report.n_positive == sum(row.label for row in rows)
    assert report.n_test / report.n_rows == pytest.approx(
        0.4, abs=3 / math.sqrt(len(rows))
    )
    assert report.overall_precision == pytest.approx(report.n_right / report.n_test)

    np.random.default_rng(0).shuffle(rows)
    problem = LogisticProblem(rows[: report.n_train])
    test_rows = rows[report.n_train :]
    correct = (problem.margins(test_rows, *problem.solve()) > 0) == [
        row.label for row in test_rows
    ]
    tolerance = 0.02 + 2 / math.sqrt(len(test_rows))
    assert report.overall_precision == pytest.approx(correct.mean(), abs=tolerance)


def test_penalty_tuning_reports_validation_loss_of_converged_fits(spark, data):
    train_rows, validation_rows, expected = [], [], []
    for row in get_labelled_rows(data):
        is_validation = row.logged_at is not None and row.logged_at >= datetime(
            2017, 3, 6
        )
        (validation_rows if is_validation else train_rows).append(row)
    for penalty in (0.006, 0.06, 0.6, 6.0):
        problem = LogisticProblem(train_rows, penalty)
        loss = problem.log_loss(validation_rows, *problem.solve())
        expected.append(
            (
                penalty,
                len(train_rows),
                len(validation_rows),
                len(problem.features),
                loss,
            )
        )
    assert_same_rows(
        queries.tune_logistic_penalty(spark, data.path), expected, tolerance=1e-4
    )


def test_penalty_tuning_returns_null_loss_without_training_rows(spark, odd):
    df = odd.table(spark, "token_rows").dropna(subset="logged_at")
    report = evaluation.tune_logistic_penalty(df, [0.6], date(2000, 1, 1)).first()
    assert (report.n_train, report.n_features, report.log_loss) == (
        0,
        0,
        None,
    ) and report.n_valid


def test_weights_align_by_name_and_strict_mode_rejects_missing_features(spark):
    a = spark.createDataFrame([("a", 0, 1.0), ("b", 1, 2.0), ("c", 2, 2.0)], WEIGHTS)
    b = spark.createDataFrame(
        [("c", 0, 2.0), ("a", 1, 1.0), ("b", 2, 2.0), ("d", 3, 4.0)], WEIGHTS
    )
    similarity = comparison.weight_similarity(
        comparison.align_weights(a, b, strict=True)
    )
    assert_same_rows(similarity, [(3, 0, 9.0, 3.0, 3.0, 9.0, 1.0)])
    swapped = comparison.weight_similarity(comparison.align_weights(b, a))
    assert_same_rows(swapped, [(4, 1, 9.0, 5.0, 3.0, 15.0, 0.6)])
    with pytest.raises(ValueError, match="'d'"):
        comparison.align_weights(b, a, strict=True)
