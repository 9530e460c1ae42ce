"""DuckDB SQL equivalents of the queries on articles and saved topics."""

from plumbline.plans.inputs_sql import ARTICLES

MATCHES = f"""{ARTICLES},
shared AS (
    SELECT line_id, topic_id, count(*)::INT AS n_shared
    FROM article_words
    JOIN (SELECT topic_id, unnest(keywords).word AS word FROM saved_topics) USING (word)
    GROUP BY line_id, topic_id
),
vectors AS MATERIALIZED (SELECT line_id, vec FROM articles),
passing_pairs AS (
    SELECT line_id, topic_id,
        list_dot_product(vec, sum_vec) / nullif(sqrt(list_dot_product(sum_vec, sum_vec)), 0)
            AS score,
        score / sqrt(list_dot_product(vec, vec)) AS cosine
    FROM vectors CROSS JOIN saved_topics WHERE score > 0.9
),
best AS (
    SELECT line_id, topic_id, coalesce(shared.n_shared, 0) AS n_shared, score
    FROM passing_pairs LEFT JOIN shared USING (line_id, topic_id)
    QUALIFY row_number() OVER (
        PARTITION BY line_id ORDER BY shared.n_shared DESC NULLS LAST, topic_id
    ) = 1
),
matched AS (SELECT * FROM articles JOIN best USING (line_id))
"""

SCAN_DAY_PARTITION = r"""
SELECT stat_date, nullif(fields[1], '') AS doc_id, nullif(fields[2], '') AS words,
    nullif(fields[3], '') AS vec
FROM (SELECT *, string_split(regexp_replace(line, '\r$', ''), chr(1)) AS fields FROM article_lines)
WHERE stat_date = '20170302' AND NOT regexp_full_match(line, '[\t-\r ]*')
"""

PARSE_DOCUMENTS = f"""
WITH {ARTICLES},
parsed AS (
    SELECT line_id, doc_id, list(word ORDER BY word) AS words,
        list(weight ORDER BY word) AS weights, vec
    FROM articles JOIN article_words USING (line_id) GROUP BY line_id, doc_id, vec
)
SELECT * FROM (SELECT line_id, stat_date, status FROM checked_lines)
LEFT JOIN parsed USING (line_id)
"""

KEYWORD_OVERLAP = f"WITH {MATCHES} SELECT * FROM shared"

RANK_TOPICS = f"""
WITH {MATCHES},
pairs AS (
    SELECT line_id, topic_id, coalesce(n_shared, 0) AS n_shared
    FROM articles CROSS JOIN saved_topics LEFT JOIN shared USING (line_id, topic_id)
)
SELECT line_id,
    row_number() OVER (PARTITION BY line_id ORDER BY n_shared DESC, topic_id)::INT AS rank_no,
    topic_id, n_shared
FROM pairs QUALIFY rank_no <= 5
"""

TOPIC_SCORE = f"WITH {MATCHES} SELECT * FROM passing_pairs"

MATCH_TOPIC = f"""
WITH {MATCHES}
SELECT line_id, doc_id, topic_id, n_shared, score FROM articles LEFT JOIN best USING (line_id)
"""

MERGE_KEYWORDS = f"""
WITH {MATCHES}
SELECT topic_id, word, sum(weight) AS weight, count(*) AS n_articles
FROM matched JOIN article_words USING (line_id) GROUP BY topic_id, word
"""

TOP_KEYWORDS = f"""
WITH {MATCHES},
sums AS (
    SELECT stat_date, topic_id, word, round(sum(weight), 6) AS weight
    FROM matched JOIN article_words USING (line_id) GROUP BY stat_date, topic_id, word
)
SELECT *,
    row_number() OVER (PARTITION BY stat_date, topic_id ORDER BY weight DESC, word)::INT AS rank_no
FROM sums QUALIFY rank_no <= 50
"""

SUM_VECTORS = f"""
WITH {MATCHES},
elements AS (
    SELECT topic_id, (generate_subscripts(vec, 1) - 1)::INT AS pos, unnest(vec) AS x FROM matched
)
SELECT topic_id, pos, round(sum(x), 6) AS total, count(*) AS n_articles
FROM elements GROUP BY topic_id, pos
"""

TOPIC_MEMBERS = f"""
WITH {MATCHES}
SELECT topic_id,
    coalesce(list(doc_id ORDER BY line_id) FILTER (line_id IS NOT NULL), []) AS doc_ids,
    count(line_id) AS n_articles, count(DISTINCT stat_date) AS n_days,
    (SELECT count(DISTINCT topic_id) FROM matched) AS n_active_topics
FROM saved_topics LEFT JOIN matched USING (topic_id) GROUP BY topic_id
"""

TOPIC_MEMBER_POSITIONS = f"""
WITH {MATCHES}
SELECT topic_id, line_id, doc_id,
    row_number() OVER (PARTITION BY topic_id ORDER BY line_id) - 1 AS member_no
FROM matched
"""

WRITE_TOPICS = """
SELECT members, len(members) AS n_members, list(word ORDER BY weight DESC, word) AS words,
    list(weight ORDER BY weight DESC, word) AS weights, sum_vec
FROM (SELECT topic_id, members, sum_vec, unnest(keywords, recursive := true) FROM saved_topics)
WHERE NOT regexp_matches(array_to_string(members, ''), '[, ]')
GROUP BY topic_id, members, sum_vec
"""
