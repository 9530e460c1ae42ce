"""DuckDB reference queries for saved k-means models."""

from plumbline.plans.inputs_sql import POINTS

_CENTERS = """
centers AS (
    SELECT model_id, cluster_no, center[1] AS cx, center[2] AS cy,
        dense_rank() OVER (ORDER BY model_id DESC) - 1 AS age
    FROM saved_centers
)
"""

_NEAREST = f"""{POINTS}, {_CENTERS},
closest AS (
    SELECT *, sqrt((x - cx) ^ 2 + (y - cy) ^ 2) AS distance FROM points CROSS JOIN centers
    QUALIFY row_number() OVER (PARTITION BY point, model_id ORDER BY distance, cluster_no) = 1
)
"""

SCORE_KMEANS = (
    f"WITH {_NEAREST} SELECT tag, x, y, cluster_no, distance FROM closest WHERE age = 0"
)

VECTOR_COSINE = f"""
WITH {_NEAREST}
SELECT x, y, cluster_no, distance, x * cx + y * cy AS dot, sqrt(x * x + y * y) AS norm_a,
    sqrt(cx * cx + cy * cy) AS norm_b, dot / nullif(norm_a * norm_b, 0) AS cosine
FROM closest WHERE age = 0
"""

PAIR_CENTERS = f"""
WITH {_CENTERS},
pairs AS (
    SELECT b.model_id AS other_model, a.cluster_no, b.cluster_no AS other_no,
        a.cx * b.cx + a.cy * b.cy AS dot,
        dot / nullif(sqrt(a.cx ^ 2 + a.cy ^ 2) * sqrt(b.cx ^ 2 + b.cy ^ 2), 0) AS cosine,
        sqrt((a.cx - b.cx) ^ 2 + (a.cy - b.cy) ^ 2) AS distance
    FROM centers AS a JOIN centers AS b ON a.age = 0 AND b.age > 0
)
SELECT other_model, 'index' AS pairing, * EXCLUDE other_model FROM pairs WHERE cluster_no = other_no
UNION ALL
SELECT other_model, 'nearest', * EXCLUDE other_model FROM pairs
QUALIFY row_number() OVER (PARTITION BY other_model, cluster_no ORDER BY distance, other_no) = 1
"""

CLUSTER_AGREEMENT = f"""
WITH {_NEAREST}
SELECT a.cluster_no AS old_no, b.cluster_no AS new_no, count(*) AS n_points,
    count(*) / sum(count(*)) OVER (PARTITION BY a.cluster_no) AS share_of_old
FROM closest AS a JOIN closest AS b USING (point) WHERE a.age = 1 AND b.age = 0
GROUP BY a.cluster_no, b.cluster_no
"""
