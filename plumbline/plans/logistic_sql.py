"""DuckDB SQL equivalents of the queries on saved logistic models."""

from plumbline.plans.inputs_sql import EXAMPLES, LOGISTIC_SCORES, VOCABULARIES, number

_PAIRED_WEIGHTS = f"""{VOCABULARIES},
pairs AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b
    FROM saved_logistic AS a JOIN saved_logistic AS b ON a.model_id <> b.model_id
),
paired AS (
    SELECT * FROM pairs LEFT JOIN (
        SELECT model_a, model_b, feature,
            max(weight) FILTER (model_id = model_a) AS a,
            max(weight) FILTER (model_id = model_b) AS b
        FROM pairs JOIN named_weights ON model_id IN (model_a, model_b) GROUP BY ALL
    ) USING (model_a, model_b)
)
"""

SCORE_LOGISTIC = f"""
WITH {LOGISTIC_SCORES} SELECT row_id, probability, prediction FROM logistic_scores WHERE age = 0
"""

OVERALL_PRECISION = f"""
WITH {LOGISTIC_SCORES}
SELECT model_id,
    count(*) FILTER (prediction = 1 AND label = 1) AS true_pos,
    count(*) FILTER (prediction = 1 AND label = 0) AS false_pos,
    count(*) FILTER (prediction = 0 AND label = 0) AS true_neg,
    count(*) FILTER (prediction = 0 AND label = 1) AS false_neg,
    avg((prediction = label)::INT) AS overall_precision,
    avg((prediction <> label)::INT) AS classification_error
FROM logistic_ages LEFT JOIN (FROM logistic_scores WHERE label IN (0, 1)) USING (model_id)
GROUP BY model_id
"""

ERROR_BY_PROFILE_SEGMENT = f"""
WITH {LOGISTIC_SCORES},
latest AS (
    SELECT device_id, if(sex IN ('male', 'female'), sex, 'other') AS sex,
        {number("city_level")} AS city
    FROM device_profiles
    QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY updated_at DESC) = 1
)
SELECT coalesce(sex, 'no_profile') AS sex_group, coalesce(city, -1) AS city_code,
    count(*) AS n_rows, count(DISTINCT device_id) AS n_devices,
    count(*) FILTER (prediction <> label) AS n_wrong, n_wrong / n_rows AS classification_error
FROM logistic_scores LEFT JOIN latest USING (device_id)
WHERE age = 0 AND label IN (0, 1) GROUP BY sex_group, city_code
"""

UPSERT_DEVICE_SCORES = f"""
WITH {LOGISTIC_SCORES}
SELECT device_id, row_id, probability, prediction
FROM logistic_scores WHERE age = 0 AND device_id IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY device_id ORDER BY logged_at DESC NULLS LAST, row_id DESC
) = 1
"""

WRITE_WEIGHTS = f"WITH {VOCABULARIES} SELECT * FROM indexed_weights"

ALIGN_WEIGHTS = f"""
WITH {VOCABULARIES}
SELECT a.feature, a.idx AS idx_a, a.weight AS weight_a, b.idx AS idx_b, b.weight AS weight_b
FROM named_weights AS a LEFT JOIN named_weights AS b ON a.feature = b.feature AND b.age = 1
WHERE a.age = 0 AND (SELECT count(*) FROM saved_logistic) > 1
"""

COMPARE_SAVED_MODELS = f"""
WITH {_PAIRED_WEIGHTS}
SELECT model_a, model_b, count(a) AS n_features, count(a) - count(a * b) AS n_missing,
    count(b) - count(a * b) AS n_dropped, coalesce(sum(a * b), 0) AS dot,
    sqrt(coalesce(sum(a * a), 0)) AS norm_a,
    sqrt(coalesce(sum(b * b) FILTER (a IS NOT NULL), 0)) AS norm_b,
    norm_a * norm_b AS norm_product, dot / nullif(norm_product, 0) AS cosine
FROM paired GROUP BY model_a, model_b
"""

WEIGHT_SIMILARITY_UNION = f"""
WITH {_PAIRED_WEIGHTS}
SELECT model_a, model_b, count(feature) AS n_union, count(a * b) AS n_shared,
    coalesce(sum(a * b), 0) / nullif(sqrt(sum(a * a)) * sqrt(sum(b * b)), 0) AS cosine,
    sqrt(sum((coalesce(a, 0) - coalesce(b, 0)) ^ 2)) AS distance
FROM paired WHERE model_a < model_b GROUP BY model_a, model_b
"""

LARGEST_WEIGHT_CHANGES = f"""
WITH {EXAMPLES}, {VOCABULARIES},
changes AS (
    SELECT feature, n_rows, coalesce(max(weight) FILTER (age = 0), 0) AS weight_new,
        coalesce(max(weight) FILTER (age = 1), 0) AS weight_old,
        n_rows * abs(weight_new - weight_old) AS impact
    FROM (SELECT feature, count(*) AS n_rows FROM entries GROUP BY feature)
    LEFT JOIN named_weights USING (feature) GROUP BY feature, n_rows
)
SELECT feature, row_number() OVER (ORDER BY impact DESC, feature)::INT AS rank_no,
    n_rows, weight_new, weight_old, impact
FROM changes WHERE impact > 0 QUALIFY rank_no <= 100
"""

PREDICTION_AGREEMENT = f"""
WITH {LOGISTIC_SCORES},
gaps AS (
    SELECT a.model_id AS model_a, b.model_id AS model_b,
        abs(a.probability - b.probability) AS gap, a.prediction <> b.prediction AS disagree
    FROM logistic_scores AS a JOIN logistic_scores AS b USING (example)
)
SELECT a.model_id AS model_a, b.model_id AS model_b, count(gap) AS n_rows,
    count(*) FILTER (disagree) AS n_disagree, avg(gap) AS mean_gap, max(gap) AS max_gap
FROM logistic_ages AS a JOIN logistic_ages AS b ON a.model_id < b.model_id
LEFT JOIN gaps ON model_a = a.model_id AND model_b = b.model_id
GROUP BY a.model_id, b.model_id
"""

LOGISTIC_RANKING_QUALITY = f"""
WITH {LOGISTIC_SCORES},
levels AS (
    SELECT model_id, round(margin, 10) AS level,
        count(*) FILTER (label = 1) AS positive, count(*) FILTER (label = 0) AS negative
    FROM logistic_scores WHERE label IN (0, 1) GROUP BY ALL
),
reached AS (
    SELECT *, sum(positive) OVER downwards AS hits, sum(negative) OVER downwards AS misses
    FROM levels WINDOW downwards AS (PARTITION BY model_id ORDER BY level DESC)
)
SELECT model_id, coalesce(sum(positive), 0)::BIGINT AS n_positive,
    coalesce(sum(negative), 0)::BIGINT AS n_negative,
    sum(negative * (hits - positive / 2)) / nullif(n_positive * n_negative, 0) AS auc,
    sum(positive * hits / (hits + misses)) / nullif(n_positive, 0) AS average_precision,
    first(level ORDER BY hits - misses DESC, level DESC) AS best_margin,
    (n_negative + max(hits - misses))::BIGINT AS n_right
FROM logistic_ages LEFT JOIN reached USING (model_id) GROUP BY model_id
"""
