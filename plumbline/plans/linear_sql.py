"""DuckDB reference queries for saved linear models."""

from plumbline.plans.inputs_sql import DENSE

LINEAR_SCORES = f"""{DENSE},
fitting AS (SELECT * FROM saved_linear WHERE len(weights) = 4),
linear_scores AS (
    SELECT row_id, logged_at, model_id, model_id = (SELECT max(model_id) FROM fitting) AS is_newest,
        intercept + list_sum([weights[i] * features[i] FOR i IN [1, 2, 3, 4]]) AS prediction,
        CASE WHEN status = 'ok' THEN label - prediction END AS residual
    FROM dense CROSS JOIN fitting WHERE problem IS NULL
)
"""

SCORE_LINEAR = f"""
WITH {LINEAR_SCORES} SELECT row_id, prediction, residual FROM linear_scores WHERE is_newest
"""

MEAN_SQUARED_ERROR = f"""
WITH {LINEAR_SCORES}
SELECT model_id, count(residual) AS n_rows, avg(residual ^ 2) AS mse, avg(residual) AS mean_residual
FROM fitting LEFT JOIN linear_scores USING (model_id) GROUP BY model_id
"""
