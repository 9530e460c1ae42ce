"""DuckDB SQL equivalents of the data preparation queries."""

from plumbline.plans.inputs_sql import ARTICLES, DENSE, EXAMPLES, POINTS, PROFILES

_ATTRIBUTES = "device_id, sex, user_age, marriage_status, is_parent, car_owner, user_job, city_level"

SCAN_TABLE = f"SELECT {_ATTRIBUTES} FROM device_profiles"

LIMIT_ROWS = f"""
SELECT row_number() OVER (ORDER BY device_id, updated_at) AS row_no, {_ATTRIBUTES}
FROM device_profiles QUALIFY row_no <= 1000
"""

QUARANTINE_BAD_ROWS = f"""
WITH {DENSE}, {POINTS}, {PROFILES}, {ARTICLES},
statuses AS (
    SELECT 'token_rows' AS source_table, CASE
        WHEN packed IS NULL THEN 'null_packed'
        WHEN label IN (0, 1) THEN 'ok' ELSE 'bad_label' END AS status
    FROM token_rows
    UNION ALL SELECT 'dense_rows', status FROM dense
    UNION ALL SELECT 'point_rows', coalesce(problem, 'ok') FROM checked_points
    UNION ALL SELECT 'device_profiles', CASE
        WHEN list_count(texts) < 5 THEN 'null_code'
        WHEN list_count(codes) < 5 THEN 'not_number' ELSE 'ok' END
    FROM checked_profiles
    UNION ALL SELECT 'article_lines', if(status = 'ok', 'ok', 'malformed') FROM checked_lines
)
SELECT source_table, status, count(*) AS n_rows FROM statuses GROUP BY ALL
"""

CAST_COLUMNS = f"""
WITH {PROFILES}
SELECT device_id, codes[1] AS marriage_status, codes[2] AS is_parent, codes[3] AS car_owner,
    codes[4] AS user_job, codes[5] AS city_level
FROM checked_profiles
"""

ENCODE_CATEGORY = f"""
WITH {PROFILES} SELECT sex, sex_code AS code, count(*) AS n_rows FROM checked_profiles GROUP BY ALL
"""

ENCODE_PROFILES = (
    f"WITH {PROFILES} SELECT device_id, features, responded, spend FROM profiles"
)

PARSE_DENSE = f"""
WITH {DENSE}
SELECT row_id, status, kept[1] AS label, kept[2] AS f1, kept[3] AS f2, kept[4] AS f3, kept[5] AS f4
FROM (SELECT *, CASE WHEN status = 'ok' THEN list_prepend(label, features) END AS kept FROM dense)
"""

ASSEMBLE_FEATURES = (
    f"WITH {DENSE} SELECT row_id, label, features FROM dense WHERE status = 'ok'"
)

PARSE_TOKENS = (
    f"WITH {EXAMPLES} SELECT row_id, label, list_sort(tokens) AS tokens FROM examples"
)

RANGE_TABLE = "SELECT row_number() OVER () AS n FROM token_rows"

ZIP_BY_POSITION = """
WITH by_id AS (
    SELECT row_number() OVER (ORDER BY row_id) - 1 AS pos, row_id AS left_row_id FROM token_rows
),
by_time AS (
    SELECT row_number() OVER (ORDER BY logged_at NULLS LAST, row_id) - 1 AS pos,
        row_id AS right_row_id
    FROM token_rows
)
SELECT * FROM by_id JOIN by_time USING (pos)
"""

ATTACH_PARAMETERS = """
SELECT row_id, packed, 0.9::DOUBLE AS d, 's2' AS s, 1 AS num1, 22 AS num2 FROM dense_rows
"""

MAP_BATCHES = """
SELECT row_id, CASE WHEN isfinite(label) THEN label END AS label, 0.9::DOUBLE AS d, 's2' AS s
FROM dense_rows
"""
