"""DuckDB reference queries for saved gradient-boosted tree models."""

from plumbline.plans.inputs_sql import PROFILES

TREE_SUMS = f"""RECURSIVE {PROFILES},
visits AS (
    SELECT features, model_id, tree_no, node_no
    FROM (SELECT DISTINCT features FROM profiles) CROSS JOIN saved_trees WHERE node_no = 0
    UNION ALL
    SELECT features, model_id, tree_no, if(features[feature_no + 1] <= threshold, left_no, right_no)
    FROM visits JOIN saved_trees USING (model_id, tree_no, node_no) WHERE feature_no >= 0
),
leaves AS (
    SELECT features, model_id, kind, tree_no, tree_weight * node_value AS contribution
    FROM visits JOIN saved_trees USING (model_id, tree_no, node_no) WHERE feature_no < 0
),
newest_sums AS (
    SELECT features,
        sum(contribution ORDER BY tree_no) FILTER (kind = 'classifier') AS margin,
        sum(contribution ORDER BY tree_no) FILTER (kind = 'regressor') AS predicted_spend
    FROM leaves WHERE model_id IN (SELECT max(model_id) FROM saved_trees GROUP BY kind)
    GROUP BY features
),
scored AS (
    SELECT *, (margin > 0)::DOUBLE AS prediction
    FROM profiles LEFT JOIN newest_sums USING (features)
)
"""

SCORE_GBT = f"""
WITH {TREE_SUMS}
SELECT device_id, margin, prediction AS predicted_response, predicted_spend FROM scored
"""

MISCLASSIFIED = f"""
WITH {TREE_SUMS}
SELECT device_id, features, responded, prediction
FROM scored WHERE responded IN (0, 1) AND responded <> prediction
"""

CLASSIFICATION_ERROR = f"""
WITH {TREE_SUMS}
SELECT count(*) AS n_rows, count(*) FILTER (responded <> prediction) AS n_wrong,
    avg((responded <> prediction)::INT) AS classification_error
FROM scored WHERE responded IN (0, 1)
"""

GBT_ERROR_BY_TREE_COUNT = f"""
WITH {TREE_SUMS},
running AS (
    SELECT *, sum(contribution) OVER (PARTITION BY features, model_id ORDER BY tree_no) AS total
    FROM leaves
),
losses AS (
    SELECT model_id, tree_no, CASE
        WHEN kind = 'classifier' AND responded IN (0, 1) THEN ((total > 0)::INT <> responded)::INT
        WHEN kind = 'regressor' AND isfinite(spend) THEN (spend - total) ^ 2 END AS loss
    FROM profiles JOIN running USING (features)
)
SELECT model_id, (tree_no + 1)::INT AS n_trees, kind, count(loss) AS n_rows, avg(loss) AS loss
FROM saved_trees LEFT JOIN losses USING (model_id, tree_no) WHERE node_no = 0
GROUP BY model_id, tree_no, kind
"""

DESCRIBE_TREES = f"""
WITH {TREE_SUMS},
depths AS (
    SELECT model_id, tree_no, node_no, 0 AS node_depth FROM saved_trees WHERE node_no = 0
    UNION ALL
    SELECT model_id, tree_no, unnest([left_no, right_no]), node_depth + 1
    FROM depths JOIN saved_trees USING (model_id, tree_no, node_no) WHERE feature_no >= 0
),
reached AS (
    SELECT model_id, tree_no, node_no, count(*) AS n_rows
    FROM profiles JOIN visits USING (features) GROUP BY ALL
)
SELECT model_id, tree_no, node_no, node_depth,
    ['sex', 'marriage_status', 'is_parent', 'car_owner', 'user_job', 'city_level'][feature_no + 1]
        AS feature_name,
    CASE WHEN feature_no >= 0 THEN threshold END AS threshold,
    CASE WHEN feature_no < 0 THEN node_value END AS leaf_value, coalesce(n_rows, 0) AS n_rows
FROM saved_trees JOIN depths USING (model_id, tree_no, node_no)
LEFT JOIN reached USING (model_id, tree_no, node_no)
"""
