"""DuckDB SQL equivalent of the model save/load report."""

from plumbline.plans.inputs_sql import DENSE, EXAMPLES, POINTS, PROFILES

SAVE_AND_LOAD_MODELS = f"""
WITH {DENSE}, {EXAMPLES}, {POINTS}, {PROFILES},
sizes AS (
    SELECT 'linear' AS kind, count(*) AS n_rows, 4 AS n_features FROM dense WHERE status = 'ok'
    UNION ALL
    SELECT 'logistic', count(*), (SELECT count(DISTINCT feature) FROM entries WHERE label IN (0, 1))
    FROM examples WHERE label IN (0, 1)
    UNION ALL SELECT 'kmeans', count(*), 2 FROM points
    UNION ALL SELECT 'gbt_classifier', count(*), 6 FROM profiles WHERE responded IN (0, 1)
    UNION ALL SELECT 'gbt_regressor', count(*), 6 FROM profiles WHERE isfinite(spend)
)
SELECT *, 0::BIGINT AS n_changed FROM sizes
"""
