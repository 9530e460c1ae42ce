"""Cluster articles into topics by vector similarity and keyword overlap.

An *article* has a unique `line_id`, distinct `words` with their `weights`, and a vector `vec`. A
*topic* has `words`, `weights` and `sum_vec`, the sum of its members' vectors. A topic is a
*candidate* for an article if the similarity `dot(vec, sum_vec) / |sum_vec|` is strictly above a
threshold. Each article is assigned to the candidate it shares the most words with, and ties are
broken by the oldest topic.
"""

# Defaults for the exclusive similarity threshold and the maximum keywords kept as a topic grows.
THRESHOLD = 0.9
MAX_KEYWORDS = 50
