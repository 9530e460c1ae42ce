"""Brute-force reference implementations that share no code with the library."""

import math
from collections import defaultdict
from types import SimpleNamespace

import numpy as np


def number(text):
    text = (text or "").strip(" \t\n\x0b\x0c\r")
    try:
        value = float(text) if set(text) <= set("0123456789+-.eE") else math.nan
    except ValueError:
        return None
    return value if math.isfinite(value) else None


def parse_leading_numbers(packed, count):
    values = [number(field) for field in (packed or "").split(",")[:count]]
    return values if len(values) == count and None not in values else None


def is_finite(value):
    return value is not None and math.isfinite(value)


def cosine(a, b):
    norm_product = np.linalg.norm(a) * np.linalg.norm(b)
    return float(np.dot(a, b) / norm_product) if norm_product else None


def group_by_key(rows, key):
    groups = defaultdict(list)
    for row in rows:
        groups[key(row)].append(row)
    return groups


def parse_article(row):
    fields = row.line.split("\x01")
    if len(fields) < 3:
        return None
    entries = [(*entry.split(":"), None) for entry in fields[1].split(",")]
    keywords = [(entry[0], number(entry[1])) for entry in entries]
    vec = [number(entry) for entry in fields[2].split(",")]
    if len(vec) != 32 or None in vec or any(weight is None for _, weight in keywords):
        return None
    parsed_fields = {
        "doc_id": fields[0],
        "keywords": dict(keywords),
        "vec": np.array(vec),
    }
    return SimpleNamespace(**vars(row), **parsed_fields)


class Topic:
    def __init__(self, topic_id, keywords, vec, is_saved=False):
        self.topic_id = topic_id
        self.keywords = dict(keywords)
        self.is_saved = is_saved
        self.members, self.rank = [], None
        self.sum = np.array(vec)
        self.norm = float(np.linalg.norm(vec))

    def score(self, article):
        return float(article.vec @ self.sum) / self.norm if self.norm else -math.inf

    def shared(self, article):
        return len(set(self.keywords) & set(article.keywords))

    def add(self, article):
        self.sum = self.sum + article.vec
        self.norm = float(np.linalg.norm(self.sum))
        for word, weight in article.keywords.items():
            self.keywords[word] = self.keywords.get(word, 0.0) + weight

    def heaviest_first(self):
        return sorted(self.keywords.items(), key=lambda item: (-item[1], item[0]))

    def cut(self):
        self.keywords = dict(self.heaviest_first()[:50])


def saved_topics(rows):
    return [
        Topic(row.topic_id, map(dict.values, row.keywords), row.sum_vec, is_saved=True)
        for row in sorted(rows, key=lambda row: row.topic_id)
    ]


def find_best_topic(article, topics, threshold=0.9, frozen=False):
    ranked = sorted(
        topics, key=lambda t: -(t.rank or 0 if frozen else t.shared(article))
    )
    return next((topic for topic in ranked if topic.score(article) > threshold), None)


def cluster(articles, threshold=0.9, frozen=False, saved=()):
    """Cluster each day's articles in input order. Return the assignments and non-empty topics."""
    assignments, nonempty_topics = [], []
    for day, daily_articles in group_by_key(
        articles, lambda article: article.stat_date
    ).items():
        topics = saved_topics(saved)
        for index, article in enumerate(daily_articles):
            for topic in topics:
                if topic.rank is None and index != 1:
                    topic.rank = topic.shared(article)
            if topic := find_best_topic(article, topics, threshold, frozen):
                score = topic.score(article)
                topic.add(article)
                topic.cut()
            else:
                score, topic = None, Topic(
                    article.line_id, article.keywords, article.vec
                )
                topics.append(topic)
            topic.stat_date = day
            topic.members.append(article)
            fields = {
                "score": score,
                "n_topics": len(topics),
                "topic_size": len(topic.members),
            }
            fields |= {"topic_id": topic.topic_id, "is_saved": topic.is_saved}
            assignments.append(SimpleNamespace(**vars(article), **fields))
        nonempty_topics += [topic for topic in topics if topic.members]
    return assignments, nonempty_topics


class LogisticProblem:
    """Minimise mean log-loss plus an L2 penalty on standardised weights using Nesterov's method."""

    def __init__(self, rows, penalty=0.6):
        self.rows, self.penalty = rows, penalty
        self.features = sorted(
            {name for row in rows for name in row.packed.split(",")} - {""}
        )
        self.labels = np.array([row.label for row in rows])
        self.owners, self.columns = self.entries(rows)
        self.counts = np.bincount(self.columns, minlength=len(self.features))
        self.means = self.counts / len(rows)
        self.variances = self.means * (1 - self.means) * len(rows) / (len(rows) - 1)

    def entries(self, rows):
        index = {name: i for i, name in enumerate(self.features)}
        row_features = (set(row.packed.split(",")) & index.keys() for row in rows)
        return np.array(
            [
                (row, index[name])
                for row, names in enumerate(row_features)
                for name in names
            ]
        ).T

    def margins(self, rows, intercept, weights):
        row_indices, column_indices = self.entries(rows)
        return intercept + np.bincount(row_indices, weights[column_indices], len(rows))

    def log_loss(self, rows, intercept, weights):
        margins = self.margins(rows, intercept, weights)
        return float(
            np.mean(np.logaddexp(0, margins) - margins * [row.label for row in rows])
        )

    def objective(self, intercept, weights):
        l2_penalty = self.penalty / 2 * (self.variances @ weights**2)
        return self.log_loss(self.rows, intercept, weights) + l2_penalty

    def solve(self):
        scale = np.divide(
            1, self.variances**0.5, where=self.variances > 0, out=0 * self.means
        )

        def unpack_params(params):
            return params[0] - self.means @ (scale * params[1:]), scale * params[1:]

        def compute_gradient(params):
            intercept, weights = unpack_params(params)
            margins = intercept + np.bincount(
                self.owners, weights[self.columns], len(self.rows)
            )
            errors = ((1 + np.tanh(margins / 2)) / 2 - self.labels) / len(self.rows)
            unscaled_gradient = (
                np.bincount(self.columns, errors[self.owners])
                - self.means * errors.sum()
            )
            return np.append(
                errors.sum(), scale * unscaled_gradient + self.penalty * params[1:]
            )

        step_size = 1 / (self.penalty + np.bincount(self.owners).max())
        params = lookahead = np.zeros(len(self.features) + 1)
        momentum = 1 - 2 * math.sqrt(step_size * min(self.penalty, 0.1))
        while np.linalg.norm(gradient := compute_gradient(lookahead)) > 1e-9:
            params, prev_params = lookahead - step_size * gradient, params
            lookahead = params + momentum * (params - prev_params)
        return unpack_params(lookahead)


def fit_elastic_net(features, labels):
    """Fit by proximal gradient descent directly on the rows. Return the intercept and weights."""
    x, y = np.array(features), np.array(labels)
    has_variance = (np.ptp(x, axis=0) > 0) & (np.ptp(y) > 0)
    scale = np.divide(1, x.std(axis=0), where=has_variance, out=np.zeros(x.shape[1]))
    z = (x - x.mean(axis=0)) * scale
    b = np.zeros(x.shape[1])
    for _ in range(3_000 if has_variance.any() else 0):
        updated = b - 0.2 * (z.T @ (z @ b - y + y.mean()) / len(y) + 0.06 * b / y.std())
        b = np.sign(updated) * np.maximum(np.abs(updated) - 0.2 * 0.24, 0)
    return float(y.mean() - x.mean(axis=0) @ (b * scale)), b * scale


def squared_distances(points, centers):
    return ((np.array(points)[:, None] - np.array(centers)[None]) ** 2).sum(axis=2)


def run_lloyd(points, centers, iterations=51):
    points = np.array(points)
    centers = np.array(centers)
    for _ in range(iterations):
        assignments = squared_distances(points, centers).argmin(axis=1)
        prev_centers = centers.copy()
        for cluster_id in np.unique(assignments):
            centers[cluster_id] = points[assignments == cluster_id].mean(axis=0)
        if np.linalg.norm(centers - prev_centers, axis=1).max() <= 1e-4:
            break
    return centers


def kmeans_cost(points, centers):
    return float(squared_distances(points, centers).min(axis=1).sum())


def best_kmeans_cost(points, k, restarts=10):
    points = np.array(points)
    rng = np.random.default_rng(0)
    costs = []
    for _ in range(restarts):
        centers = [rng.choice(points)]
        while len(centers) < k:
            min_sq_distances = squared_distances(points, centers).min(axis=1)
            centers.append(
                rng.choice(points, p=min_sq_distances / min_sq_distances.sum())
            )
        costs.append(kmeans_cost(points, run_lloyd(points, centers)))
    return min(costs)


def _fit_and_predict_tree(x, targets, x_predict, depth):
    """Fit a greedy regression tree on (x, targets) and return its predictions for `x_predict`."""
    best_split, best_gain = None, 1e-12
    for feature in range(x.shape[1] if depth else 0):
        for threshold in np.unique(x[:, feature])[:-1]:
            left = x[:, feature] <= threshold
            mean_diff = targets[left].mean() - targets[~left].mean()
            if (gain := left.mean() * (1 - left.mean()) * mean_diff**2) > best_gain:
                best_split = (left, x_predict[:, feature] <= threshold)
                best_gain = gain
    predictions = np.full(len(x_predict), targets.mean())
    if best_split:
        for train_mask, predict_mask in (best_split, (~best_split[0], ~best_split[1])):
            predictions[predict_mask] = _fit_and_predict_tree(
                x[train_mask], targets[train_mask], x_predict[predict_mask], depth - 1
            )
    return predictions


def compute_boosted_scores(features, labels, train_mask, classify):
    """Fit standard gradient-boosted trees on the `train_mask` rows and return all rows' raw scores."""
    x = np.array(features)
    y = 2 * np.array(labels) - 1 if classify else np.array(labels)
    n_trees, depth = (100, 3) if classify else (3, 5)
    scores = _fit_and_predict_tree(x[train_mask], y[train_mask], x, depth)
    for _ in range(n_trees - 1):
        targets = 4 * y / (1 + np.exp(2 * y * scores)) if classify else 2 * (y - scores)
        scores = scores + 0.1 * _fit_and_predict_tree(
            x[train_mask], targets[train_mask], x, depth
        )
    return scores
