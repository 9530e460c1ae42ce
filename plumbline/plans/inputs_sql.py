"""DuckDB CTEs for the preprocessed inputs, for use in `WITH` clauses."""


def number(expr: str) -> str:
    """Return SQL that parses a string expression as a finite double, or null if invalid."""
    pattern = r"[\t-\r ]*[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?[\t-\r ]*"
    value = rf"try_cast(regexp_replace({expr}, '[\t-\r ]', '', 'g') AS DOUBLE)"
    return f"if(regexp_full_match({expr}, '{pattern}') AND isfinite({value}), {value}, NULL)"


EXAMPLES = """
all_examples AS (
    SELECT *, row_number() OVER () AS example,
        list_distinct(list_filter(string_split(packed, ','), lambda name: name <> '')) AS tokens
    FROM token_rows
),
examples AS (SELECT * FROM all_examples WHERE packed IS NOT NULL),
entries AS (SELECT * EXCLUDE (tokens, packed), unnest(tokens) AS feature FROM examples)
"""

VOCABULARIES = r"""
logistic_ages AS (
    SELECT model_id, intercept, len(weights) AS n_weights,
        row_number() OVER (ORDER BY model_id DESC) - 1 AS age
    FROM saved_logistic
),
line_pieces AS (
    SELECT *, string_split(regexp_replace(line, '\r$', ''), ' ') AS pieces
    FROM vocabulary_lines JOIN logistic_ages USING (model_id)
),
usable_lines AS (
    SELECT model_id, line_no, pieces[1] AS feature, try_cast(pieces[2] AS BIGINT) AS idx
    FROM line_pieces
    WHERE pieces[1] <> '' AND regexp_full_match(pieces[2], '[0-9]+') AND idx < n_weights
),
vocabularies AS (
    SELECT model_id, feature, arg_max(idx, line_no) AS idx, count(*) AS n_lines
    FROM usable_lines GROUP BY model_id, feature
),
indexed_weights AS (
    SELECT model_id, generate_subscripts(weights, 1) - 1 AS idx, unnest(weights) AS weight
    FROM saved_logistic
),
named_weights AS (
    SELECT model_id, age, feature, idx, weight
    FROM vocabularies JOIN indexed_weights USING (model_id, idx) JOIN logistic_ages USING (model_id)
)
"""

LOGISTIC_SCORES = f"""{EXAMPLES}, {VOCABULARIES},
hits AS (
    SELECT row_id, model_id, sum(weight) AS total
    FROM (
        SELECT DISTINCT row_id, model_id, idx, weight
        FROM entries JOIN named_weights USING (feature)
    )
    GROUP BY row_id, model_id
),
logistic_scores AS (
    SELECT example, row_id, label, device_id, logged_at, model_id, age,
        intercept + coalesce(total, 0) AS margin,
        1 / (1 + exp(-margin)) AS probability, (margin > 0)::DOUBLE AS prediction
    FROM examples CROSS JOIN logistic_ages LEFT JOIN hits USING (row_id, model_id)
)
"""


def _build_packed_numbers_sql(table: str, width: int) -> str:
    return f"""
    SELECT *, CASE
        WHEN packed IS NULL THEN 'null_packed'
        WHEN len(features) < {width} THEN 'too_short'
        WHEN list_count(features) < {width} THEN 'not_number' END AS problem
    FROM (
        SELECT *, [{number("piece")} FOR piece IN string_split(packed, ',')[:{width}]] AS features
        FROM {table}
    )"""


DENSE = f"""
dense AS (
    SELECT *, coalesce(problem, CASE WHEN isfinite(label) THEN 'ok' ELSE 'bad_label' END) AS status
    FROM ({_build_packed_numbers_sql("dense_rows", 4)})
)
"""

POINTS = f"""
checked_points AS ({_build_packed_numbers_sql("point_rows", 2)}),
points AS (
    SELECT row_number() OVER () AS point, tag, features[1] AS x, features[2] AS y
    FROM checked_points WHERE problem IS NULL
)
"""

PROFILES = f"""
checked_profiles AS (
    SELECT *, [marriage_status, is_parent, car_owner, user_job, city_level] AS texts,
        [{number("code")} FOR code IN texts] AS codes,
        (CASE sex WHEN 'male' THEN 1 WHEN 'female' THEN 2 ELSE 0 END)::DOUBLE AS sex_code
    FROM device_profiles
),
profiles AS (
    SELECT device_id, updated_at, responded, spend, list_prepend(sex_code, codes) AS features
    FROM checked_profiles WHERE list_count(codes) = 5
)
"""

ARTICLES = f"""
line_parts AS (
    SELECT line_id, stat_date, arrived_at, string_split(line, chr(1)) AS fields,
        [string_split(piece, ':') FOR piece IN string_split(fields[2], ',')] AS keywords,
        [keyword[1] FOR keyword IN keywords] AS raw_words,
        [{number("keyword[2]")} FOR keyword IN keywords] AS raw_weights,
        [{number("piece")} FOR piece IN string_split(fields[3], ',')] AS vec
    FROM article_lines
),
checked_lines AS (
    SELECT *, CASE
        WHEN len(fields) < 3 THEN 'few_fields'
        WHEN list_count(raw_weights) < len(raw_weights) THEN 'bad_keywords'
        WHEN len(vec) <> 32 OR list_count(vec) < 32 THEN 'bad_vector'
        ELSE 'ok' END AS status
    FROM line_parts
),
articles AS (SELECT *, fields[1] AS doc_id FROM checked_lines WHERE status = 'ok'),
article_words AS (
    SELECT line_id, word, arg_max(weight, place) AS weight
    FROM (
        SELECT line_id, unnest(raw_words) AS word, unnest(raw_weights) AS weight,
            generate_subscripts(raw_words, 1) AS place
        FROM articles
    )
    GROUP BY line_id, word
)
"""
