"""Test linear regression fits and audits against an independent reference solver."""

import math

import numpy as np
import pytest

from plumbline.jobs import audits
from plumbline.operators import linear
from plumbline.plans import linear as queries
from plumbline.plans import persistence
from tests.support.brute_force import (
    cosine,
    fit_elastic_net,
    group_by_key,
    is_finite,
    parse_leading_numbers,
)
from tests.support.compare import assert_same_rows

EXAMPLE_SCHEMA = "label double, features array<double>"


def get_numeric_rows(data):
    rows = data.rows("dense_rows")
    for row in rows:
        row.features = parse_leading_numbers(row.packed, 4)
    return [row for row in rows if row.features]


def get_labelled_rows(data):
    return [row for row in get_numeric_rows(data) if is_finite(row.label)]


def solve(rows):
    return fit_elastic_net([row.features for row in rows], [row.label for row in rows])


def test_fit_matches_reference_solver(spark, data):
    rows = get_labelled_rows(data)
    intercept, weights = solve(rows)
    terms = dict(zip(["intercept", "f1", "f2", "f3", "f4"], [intercept, *weights]))
    actual = queries.fit_linear(spark, data.path).collect()
    assert_same_rows(actual, [(*term, len(rows)) for term in terms.items()])
    assert all((row.weight == 0) == (terms[row.term] == 0) for row in actual)


def test_saved_estimator_model_matches_reference_solver(spark, odd):
    intercept, weights = solve(get_labelled_rows(odd))
    named_weights = [(idx, f"f{idx + 1}", weight) for idx, weight in enumerate(weights)]
    assert_same_rows(
        persistence.model_weights(spark, odd.path), named_weights, tolerance=1e-3
    )
    predictions = [
        (row.row_id, intercept + weights @ row.features)
        for row in get_numeric_rows(odd)
    ]
    assert_same_rows(persistence.score(spark, odd.path), predictions, tolerance=1e-2)


def test_save_model_appends_latest_row_to_model_table(spark, odd):
    intercept, weights = solve(get_labelled_rows(odd))
    expected = [*map(vars, odd.rows("saved_linear")), (5, intercept, weights.tolist())]
    assert_same_rows(persistence.save_model(spark, odd.path), expected, tolerance=1e-3)


def test_audit_matches_reference_metrics(spark, data):
    rows, expected = get_labelled_rows(data), []
    _, new_weights = solve(rows)
    for model in data.rows("saved_linear"):
        dot = float(sum(a * b for a, b in zip(new_weights, model.weights)))
        norms = np.linalg.norm(new_weights), np.linalg.norm(model.weights)
        counts = len(rows), len(data.rows("dense_rows")) - len(rows)
        norm_product = math.prod(norms)
        metrics = (
            dot,
            *norms,
            norm_product,
            dot / norm_product if norm_product else None,
        )
        expected.append(
            (model.model_id, *counts, *new_weights, model.weights, *metrics)
        )
    assert_same_rows(queries.audit_linear(spark, data.path), expected)


def test_strict_audit_raises_on_invalid_row(spark, odd):
    df = odd.table(spark, "dense_rows")
    saved_models = odd.table(spark, "saved_linear")
    with pytest.raises(Exception, match="unusable input row"):
        audits.audit_linear(df, saved_models, strict=True)


def test_audit_by_day(spark, data):
    compatible_models = [
        model for model in data.rows("saved_linear") if len(model.weights) == 4
    ]
    saved_weights = max(compatible_models, key=lambda model: model.model_id).weights
    expected = []
    dated_rows = [row for row in get_labelled_rows(data) if row.logged_at]
    for day, rows in group_by_key(dated_rows, lambda row: row.logged_at.date()).items():
        _, weights = solve(rows)
        expected.append(
            (day, len(rows), np.linalg.norm(weights), cosine(weights, saved_weights))
        )
    assert_same_rows(
        queries.audit_linear_by_day(spark, data.path), expected, tolerance=1e-7
    )


def test_weights_are_zero_for_constants_and_scale_inversely_with_features(spark):
    def fit(label_fn, scale):
        rows = [(label_fn(n), [0.1, scale * float(n)]) for n in range(90)]
        return linear.fit_linear_by_group(
            spark.createDataFrame(rows, EXAMPLE_SCHEMA), 2
        ).first()

    unscaled = fit(float, 1)
    scaled = fit(float, 1e6)
    constant = fit(lambda _: 0.7, 1)
    assert unscaled.weights[0] == 0 and unscaled.weights[1] == pytest.approx(
        1e6 * scaled.weights[1]
    )
    assert constant.weights == [0, 0] and constant.intercept == pytest.approx(0.7)


def test_audit_on_empty_input(spark, empty):
    report = queries.audit_linear(spark, empty.path).select(
        "n_rows", "norm_new", "cosine"
    )
    assert_same_rows(report.distinct(), [(0, 0.0, None)])


def test_error_quantiles_are_within_rank_tolerance(spark, data):
    rows = get_labelled_rows(data)
    x = np.array([row.features for row in rows])
    y = np.array([row.label for row in rows])
    models = {m.model_id: m for m in data.rows("saved_linear") if len(m.weights) == 4}
    actual = queries.approx_error_quantiles(spark, data.path).collect()
    assert sorted(row[:3] for row in actual) == [
        (model_id, pct, len(rows))
        for model_id in sorted(models)
        for pct in (50, 90, 99)
    ]
    for model_id, pct, n_rows, estimate in actual:
        errors = np.abs(y - models[model_id].intercept - x @ models[model_id].weights)
        assert (errors < estimate - 1e-9).sum() <= (pct / 100 + 0.001) * n_rows + 1
        assert (errors <= estimate + 1e-9).sum() >= (pct / 100 - 0.001) * n_rows - 1
