"""DuckDB SQL that computes the final results of the streaming queries."""

from plumbline.plans.boosting_sql import TREE_SUMS
from plumbline.plans.inputs_sql import EXAMPLES, LOGISTIC_SCORES
from plumbline.plans.linear_sql import LINEAR_SCORES
from plumbline.plans.saved_topics_sql import MATCHES

STREAM_TOPIC_VOLUME = f"""
WITH {MATCHES}
SELECT topic_id, arrived_at::DATE AS arrival_date, hour(arrived_at)::INT AS arrival_hour,
    count(*) AS n_articles, count(*) FILTER (stat_date < strftime(arrived_at, '%Y%m%d')) AS n_late
FROM matched GROUP BY topic_id, arrival_date, arrival_hour
"""

STREAM_SCORE_LOGISTIC = f"""
WITH {LOGISTIC_SCORES}
SELECT DISTINCT row_id, device_id, probability, prediction FROM logistic_scores WHERE age = 0
"""

STREAM_DAILY_ERROR = f"""
WITH {LINEAR_SCORES}
SELECT logged_at::DATE AS log_date, count(*) AS n_rows, avg(residual ^ 2) AS mse
FROM linear_scores WHERE is_newest AND residual IS NOT NULL AND logged_at IS NOT NULL
GROUP BY log_date
"""

STREAM_VOCABULARY = f"""
WITH {EXAMPLES}
SELECT feature, min(row_id) AS first_row_id,
    row_number() OVER (ORDER BY min(row_id), feature) - 1 AS idx
FROM entries GROUP BY feature
"""

STREAM_PROFILE_SCORES = f"""
WITH {TREE_SUMS}
SELECT device_id, features, margin, prediction FROM scored
QUALIFY row_number() OVER (PARTITION BY device_id ORDER BY updated_at DESC) = 1
"""
