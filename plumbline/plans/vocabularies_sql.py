"""Vocabulary queries in DuckDB SQL."""

from plumbline.plans.inputs_sql import EXAMPLES, VOCABULARIES

_TRAINING_VOCABULARY = f"""{EXAMPLES},
own AS (
    SELECT feature, row_number() OVER (ORDER BY feature) - 1 AS idx, count(*) AS n_rows
    FROM entries GROUP BY feature
)
"""

_LATEST_VOCABULARY = f"""{EXAMPLES}, {VOCABULARIES},
newest AS (SELECT feature, idx FROM named_weights WHERE age = 0),
width AS (SELECT n_weights FROM logistic_ages WHERE age = 0)
"""

DATASET_COUNTS = f"""
WITH {EXAMPLES}
SELECT count(*) AS n_rows, count(*) FILTER (coalesce(len(tokens), 0) = 0) AS n_empty,
    (SELECT count(DISTINCT feature) FROM entries) AS n_features,
    (SELECT count(*) FROM entries) AS n_entries, coalesce(max(len(tokens)), 0) AS max_entries
FROM all_examples
"""

BUILD_VOCABULARY = f"WITH {_TRAINING_VOCABULARY} SELECT * FROM own"

MULTI_HOT = f"""
WITH {_TRAINING_VOCABULARY},
encoded AS (
    SELECT row_id, list_sort(list(DISTINCT idx)) AS indices
    FROM entries JOIN own USING (feature) GROUP BY row_id
)
SELECT row_id, label, (SELECT count(*) FROM own) AS n_features, coalesce(indices, []) AS indices
FROM examples LEFT JOIN encoded USING (row_id)
"""

MULTI_HOT_SAVED_VOCABULARY = f"""
WITH {_LATEST_VOCABULARY},
encoded AS (
    SELECT row_id, list_sort(list(DISTINCT idx)) AS indices, count(DISTINCT feature) AS n_known
    FROM entries JOIN newest USING (feature) GROUP BY row_id
)
SELECT row_id, (FROM width) AS n_weights, coalesce(indices, []) AS indices,
    len(tokens) - coalesce(n_known, 0) AS n_unknown
FROM examples LEFT JOIN encoded USING (row_id)
"""

READ_VOCABULARY = f"WITH {VOCABULARIES} SELECT * FROM vocabularies"

WRITE_VOCABULARY = rf"""
WITH {EXAMPLES},
numbered AS (
    SELECT feature, row_number() OVER (ORDER BY feature) - 1 AS idx
    FROM entries WHERE label IN (0, 1) GROUP BY feature
)
SELECT feature || ' ' || idx AS line, feature, idx
FROM numbered WHERE NOT regexp_matches(feature, '[\t-\r ]')
"""

VALIDATE_SAVED_VOCABULARIES = f"""
WITH {VOCABULARIES},
names AS (SELECT model_id, idx, count(*) AS n_names FROM vocabularies GROUP BY ALL),
counts AS (
    SELECT model_id, n_weights,
        (SELECT count(*) FROM vocabulary_lines WHERE model_id = m.model_id) AS n_lines,
        (SELECT count(*) FROM usable_lines WHERE model_id = m.model_id) AS n_usable,
        (SELECT count(*) FROM vocabularies WHERE model_id = m.model_id) AS n_features,
        (SELECT count(*) FROM names WHERE model_id = m.model_id) AS n_named,
        (SELECT count(*) FROM names WHERE model_id = m.model_id AND n_names > 1) AS n_shared
    FROM logistic_ages AS m
)
SELECT model_id, n_weights, n_lines, n_lines - n_usable AS n_unusable,
    n_usable - n_features AS n_overridden, n_features, n_weights - n_named AS n_unnamed, n_shared,
    n_unusable + n_overridden + n_unnamed + n_shared = 0 AS is_sound
FROM counts
"""

MISSING_FEATURES = f"""
WITH {_LATEST_VOCABULARY}
SELECT feature, count(*) AS n_rows, count(DISTINCT device_id) AS n_devices,
    min(logged_at)::DATE AS first_date
FROM entries ANTI JOIN newest USING (feature) GROUP BY feature
"""

EXTEND_VOCABULARY = f"""
WITH {_LATEST_VOCABULARY}
SELECT feature, idx, false AS is_new FROM newest
UNION ALL
SELECT feature, (FROM width) + row_number() OVER (ORDER BY feature) - 1, true
FROM entries ANTI JOIN newest USING (feature) GROUP BY feature
"""
