"""Test gradient-boosted trees against a greedy reference implementation and holdout data."""

import logging
import math
from operator import attrgetter

import numpy as np
import pytest

from plumbline.jobs import evaluation
from plumbline.plans import boosting as queries
from plumbline.plans import persistence
from plumbline.plans.preparation_sql import ENCODE_PROFILES
from plumbline.sources.model_folders import load_model
from tests.support.brute_force import compute_boosted_scores, group_by_key, is_finite
from tests.support.compare import assert_same_rows


def examples(data, label_col):
    label_idx, is_valid = {
        "responded": (2, (0, 1).__contains__),
        "spend": (3, is_finite),
    }[label_col]
    rows = [
        row for row in data.sql(ENCODE_PROFILES).fetchall() if is_valid(row[label_idx])
    ]
    return np.array([row[1] for row in rows]), np.array(
        [row[label_idx] for row in rows]
    )


def assert_train_test_split(report, data, n_rows):
    assert report.n_rows == n_rows == report.n_train + report.n_test
    assert report.n_rejected == len(data.rows("device_profiles")) - n_rows
    assert report.n_test / n_rows == pytest.approx(0.3, abs=3 / math.sqrt(n_rows))


def compute_reference_holdout(x, y, classify):
    train_mask = np.random.default_rng(0).random(len(y)) > 0.3
    return (
        compute_boosted_scores(x, y, train_mask, classify)[~train_mask],
        y[~train_mask],
    )


def test_classifier_log_loss_matches_reference(spark, one_folder):
    rows = queries.fit_gbt_classifier(spark, one_folder.path).collect()
    profiles_sql = f"SELECT device_id, responded, features FROM ({ENCODE_PROFILES})"
    assert_same_rows([row[:3] for row in rows], one_folder.sql(profiles_sql).fetchall())
    assert all(row.prediction == (row.probability > 0.5) for row in rows)
    predictions = {(tuple(row.features), row.probability) for row in rows}
    assert len(predictions) == len(dict(predictions))

    x, y = examples(one_folder, "responded")
    scores = compute_boosted_scores(x, y, np.ones(len(y), dtype=bool), classify=True)
    expected_loss = np.logaddexp(0, -2 * (2 * y - 1) * scores).mean()
    likelihoods = [
        abs(1 - r.responded - r.probability) for r in rows if r.responded in (0, 1)
    ]
    assert -np.log(likelihoods).mean() == pytest.approx(expected_loss, abs=0.01)


def test_regressor_returns_trained_trees(spark, data):
    x, y = examples(data, "spend")
    trees = queries.fit_gbt_regressor(spark, data.path).orderBy("tree_no").collect()
    assert [tree[:3] for tree in trees] == [
        (0, 1.0, len(y)),
        (1, 0.1, len(y)),
        (2, 0.1, len(y)),
    ]
    scores = np.zeros(len(y))
    for tree in trees:
        targets = 2 * (y - scores) if tree.tree_no else y
        stack = [(0, np.arange(len(y)), 0)]
        while stack:
            node_idx, row_indices, depth = stack.pop()
            node = tree.nodes[node_idx]
            assert depth <= 5
            assert node.node_value == pytest.approx(
                targets[row_indices].mean(), abs=1e-8
            )
            if node.feature_no is None:
                scores[row_indices] += tree.tree_weight * node.node_value
                continue
            left_mask = x[row_indices, node.feature_no] <= node.threshold
            stack.append((node.left_no, row_indices[left_mask], depth + 1))
            stack.append((node.right_no, row_indices[~left_mask], depth + 1))
        assert tree.train_mse == pytest.approx(np.mean((y - scores) ** 2))
    reference_scores = compute_boosted_scores(
        x, y, np.ones(len(y), dtype=bool), classify=False
    )
    assert trees[-1].train_mse <= 1.02 * np.mean((y - reference_scores) ** 2)


def test_audit_metrics_match_reference_for_each_saved_model(spark, one_folder):
    def score_ensemble(nodes, features):
        score = 0.0
        for node in (node for (_, node_no), node in nodes.items() if node_no == 0):
            while node.feature_no >= 0:
                goes_left = features[node.feature_no] <= node.threshold
                node = nodes[node.tree_no, node.left_no if goes_left else node.right_no]
            score += node.tree_weight * node.node_value
        return score

    models = group_by_key(one_folder.rows("saved_trees"), attrgetter("model_id"))
    report = queries.audit_gbt(spark, one_folder.path).collect()
    assert sorted(row.model_id for row in report) == sorted(models)
    for row in report:
        is_classifier = row.kind == "classifier"
        x, y = examples(one_folder, "responded" if is_classifier else "spend")
        nodes = {(node.tree_no, node.node_no): node for node in models[row.model_id]}
        reference_scores = compute_boosted_scores(
            x, y, np.ones(len(y), dtype=bool), is_classifier
        )
        scores = np.array(
            [[score_ensemble(nodes, features) for features in x], reference_scores]
        )
        y_saved, y_new = 1 / (1 + np.exp(-2 * scores)) if is_classifier else scores
        rmse_saved, *new_metrics = np.sqrt(
            np.mean(np.square([y - y_saved, y - y_new, y_new - y_saved]), axis=1)
        )
        assert (row.n_rows, row.rmse_saved) == (len(y), pytest.approx(rmse_saved))
        assert [row.rmse_new, row.rms_gap] == pytest.approx(
            new_metrics, abs=0.03 * y.std()
        )


def test_audit_returns_null_metrics_for_empty_input(spark, empty):
    report_df = queries.audit_gbt(spark, empty.path).drop("model_id", "kind").distinct()
    assert_same_rows(report_df, [(0, None, None, None)])


def test_loaded_regressor_mse_matches_reference(spark, odd):
    x, y = examples(odd, "spend")
    reference_scores = compute_boosted_scores(
        x, y, np.ones(len(y), dtype=bool), classify=False
    )
    rows = persistence.load_model(spark, odd.path).collect()
    squared_errors = [
        (row.spend - row.prediction) ** 2 for row in rows if is_finite(row.spend)
    ]
    assert np.mean(squared_errors) == pytest.approx(
        np.mean((y - reference_scores) ** 2), rel=0.02
    )


@pytest.mark.parametrize("query", [queries.fit_gbt_regressor, persistence.save_model])
def test_estimators_raise_on_empty_training_set(spark, empty, query):
    with pytest.raises(ValueError, match="no labelled examples"):
        query(spark, empty.path)


def test_classifier_evaluation(spark, one_folder):
    x, y = examples(one_folder, "responded")
    report = queries.evaluate_gbt_classifier(spark, one_folder.path).first()
    assert_train_test_split(report, one_folder, len(y))
    assert report.n_positive == y.sum()
    assert report.test_error == pytest.approx(report.n_wrong / report.n_test)
    scores, labels = compute_reference_holdout(x, y, classify=True)
    tolerance = 0.02 + 2 / math.sqrt(report.n_test)
    assert report.test_error == pytest.approx(
        np.mean((scores > 0) != labels), abs=tolerance
    )


def test_regressor_evaluation(spark, given):
    data = given("sf0.01")
    x, y = examples(data, "spend")
    report = queries.evaluate_gbt_regressor(spark, data.path).first()
    assert_train_test_split(report, data, len(y))
    assert report.label_variance == pytest.approx(y.var())
    assert report.n_trees == report.model_text.count("Tree ") == 3
    scores, labels = compute_reference_holdout(x, y, classify=False)
    assert 1 / 1.5 < report.test_mse / np.mean((labels - scores) ** 2) < 1.5


def test_evaluation_saves_model_and_ignores_row_order(spark, odd, tmp_path, caplog):
    profiles_df = odd.table(spark, "device_profiles")
    with caplog.at_level(logging.INFO, "plumbline"):
        first, second = (
            evaluation.evaluate_boosting(df, "reg", str(tmp_path)).first()
            for df in (profiles_df, profiles_df.repartition(5))
        )
    assert_train_test_split(first, odd, len(examples(odd, "spend")[1]))
    assert (first.n_test, first.test_mse) == (
        second.n_test,
        pytest.approx(second.test_mse),
    )
    assert load_model(spark, "gbt_regressor", str(tmp_path)).getNumTrees == 3
    assert [len(record.args[-1]) for record in caplog.records] == [10, 10]


def test_random_labels_give_chance_level_loss(spark, given):
    classifier, regressor = sorted(
        queries.evaluate_gbt_random_labels(spark, given("sf0.01").path).collect()
    )
    n_rows, n_positive, n_test = classifier[1:4]
    assert (classifier.run_mode, *regressor[:4]) == (
        "clf",
        "reg",
        n_rows,
        n_positive,
        n_test,
    )
    assert n_positive == pytest.approx(n_rows / 2, abs=3 * math.sqrt(n_rows))
    assert n_test / n_rows == pytest.approx(0.3, abs=3 / math.sqrt(n_rows))
    assert classifier.test_loss == pytest.approx(0.5, abs=0.02 + 2 / math.sqrt(n_test))
    assert 0.24 < regressor.test_loss < 0.3
