"""Small tables with edge cases and skewed keys. All data, even the malformed text, is synthetic."""

import math
import random
from datetime import datetime, timedelta

import numpy as np

START_TIME = datetime(2017, 3, 1)

# Covers case, whitespace, quotes, the NFC and NFD forms of one letter, and two characters that sort
# differently by code point and by UTF-16 code unit.
EDGE_CASE_NAMES = [
    *("A", "a", " a", "a b", "a\tb", '"q"', "\\N"),
    *("\u00e9", "e\u0301", "\uff5a", "\U0001f600"),
]
VALID_NUMBER_STRINGS = [
    *("7", " -.5", "+1.2E3", "1.", "\t2\r", "\x0b3\x0c"),
    *("-0", "1e-400", "0" * 250 + "4", "1e+002"),
]
INVALID_NUMBER_STRINGS = [
    *(
        "",
        " ",
        ".",
        "-",
        "e1",
        "1e",
        "1 2",
        "1;2",
        "1_0",
        "NaN",
        "Infinity",
        "-inf",
        "\\N",
    ),
    *("1d", "1f", "0x1p3", "1e999", "9" * 400, "\u0663", "\u00a01", "1\u2028", "\x001"),
]


def make_edge_case_tables() -> dict[str, list[dict]]:
    rng = random.Random(5)
    feature_names = [f"f{i}" for i in range(40)] + EDGE_CASE_NAMES
    story_vectors = make_story_vectors(12, seed=5)
    return {
        "token_rows": _make_token_rows(rng, feature_names),
        "dense_rows": _make_dense_rows(rng),
        "point_rows": _make_point_rows(rng),
        "device_profiles": _make_device_profiles(rng),
        "article_lines": _make_article_lines(rng, story_vectors),
        **_make_saved_logistic(rng, feature_names),
        "saved_linear": [
            {"model_id": 1, "intercept": 1.0, "weights": [0.0] * 4},
            {"model_id": 2, "intercept": 0.0, "weights": [1.0, -1.0]},
            {"model_id": 3, "intercept": 2.5, "weights": [1.9, -1.1, 0.1, 0.0]},
            {
                "model_id": 4,
                "intercept": 3.0,
                "weights": [2.0, -1.0, 0.0, 0.5, 4.0, 1.0],
            },
        ],
        "saved_centers": _make_saved_centers(),
        "saved_trees": _make_saved_trees(rng),
        "saved_topics": _make_saved_topics(rng, story_vectors),
    }


def make_story_vectors(count: int, seed: int) -> np.ndarray:
    """Generate unit vectors in similar pairs, so that an article often matches several topics."""
    rng = np.random.default_rng(seed)
    vectors = np.repeat(rng.normal(size=(count // 2, 32)), 2, axis=0)
    vectors += 0.3 * rng.normal(size=vectors.shape)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def format_article_line(doc_id: str, keywords: str, vector) -> str:
    """Format an article as a delimited line, zero-padding its vector to 32 dimensions."""
    padded_vector = [*vector, *[0] * (32 - len(vector))]
    return "\x01".join([doc_id, keywords, ",".join(map(str, padded_vector))])


def _add_skewed_duplicates(rng, rows):
    """Add random duplicates and repeat the first row to fill about a third of the table."""
    rows = rows + rng.sample(rows, 10) + rows[:1] * (len(rows) // 2)
    rng.shuffle(rows)
    return rows


def _random_timestamp(rng):
    return (
        None
        if rng.random() < 0.1
        else START_TIME + timedelta(hours=rng.randrange(8 * 24))
    )


def _make_token_rows(rng, feature_names):
    examples = []
    for _ in range(300):
        tokens = rng.choices(feature_names, k=rng.randrange(1, 9))
        positive_prob = 0.3 + 0.6 * ("f1" in tokens or "f2" in tokens or "a" in tokens)
        examples.append((float(rng.random() < positive_prob), ",".join(tokens)))
    examples += [(label, "f1,only_here") for label in (None, -1.0, 2.0, math.nan, 0.5)]
    examples += [(1.0, packed) for packed in (None, "", ",,", ",f3,,f3,")]
    examples.append((0.0, ",".join(f"rare{i}" for i in range(1_100))))
    rows = [
        {
            "row_id": 2**53 + i,
            "label": label,
            "packed": packed,
            "device_id": rng.choice(
                [None, 0, 0, rng.randrange(260), rng.randrange(20)]
            ),
            "logged_at": _random_timestamp(rng),
        }
        for i, (label, packed) in enumerate(examples)
    ]
    return _add_skewed_duplicates(rng, rows)


def _make_packed_edge_cases(width):
    suffix = ",1" * (width - 1)
    small_numbers = [text for text in VALID_NUMBER_STRINGS if abs(float(text)) < 10]
    first_field_cases = [
        text + suffix for text in small_numbers + INVALID_NUMBER_STRINGS
    ]
    return [
        None,
        "",
        "1",
        "," * width,
        f"1{suffix},junk",
        f"1{suffix}x",
        f"1{suffix * 300}",
        *first_field_cases,
    ]


def _make_dense_rows(rng):
    examples = []
    for _ in range(300):
        x = [round(rng.gauss(0, stddev), 3) for stddev in (1, 3, 1, 0.1)]
        examples.append((2 * x[0] - x[1] + rng.gauss(3, 1), ",".join(map(str, x))))
    examples += [(label, "1,2,3,4") for label in (None, math.nan, math.inf, -math.inf)]
    examples += [(1.0, packed) for packed in _make_packed_edge_cases(4)] + [
        (None, "1,x"),
        (None, None),
    ]
    rows = [
        {
            "row_id": i,
            "label": label,
            "packed": packed,
            "logged_at": _random_timestamp(rng),
        }
        for i, (label, packed) in enumerate(examples)
    ]
    isolated_timestamp = datetime(2017, 3, 12, 2, 30)
    rows.append(
        {
            "row_id": -1,
            "label": 1.0,
            "packed": "1,2,3,4",
            "logged_at": isolated_timestamp,
        }
    )
    return _add_skewed_duplicates(rng, rows)


def _make_point_rows(rng):
    centers = [
        (30 * (cluster_no % 4), 30 * (cluster_no // 4)) for cluster_no in range(8)
    ]
    packed_points = [
        f"{rng.gauss(x, 3):.3f},{rng.gauss(y, 3):.3f}" for x, y in centers * 30
    ]
    packed_points += ["0,0", "15,0", *_make_packed_edge_cases(2)]
    rows = [
        {"tag": rng.choice([None, "", " g", "G"]), "packed": packed}
        for packed in packed_points
    ]
    return _add_skewed_duplicates(rng, rows)


def _make_device_profiles(rng):
    cardinalities = {
        "marriage_status": 3,
        "is_parent": 2,
        "car_owner": 2,
        "user_job": 6,
        "city_level": 4,
    }
    rows = []
    for i in range(300):
        values = {name: rng.randrange(-1, size) for name, size in cardinalities.items()}
        raw_values = {
            name: rng.choice(["{}", " {}", "{}.0"]).format(v)
            for name, v in values.items()
        }
        if i % 9 == 8:
            raw_values[rng.choice(list(cardinalities))] = rng.choice(
                [None, None, *INVALID_NUMBER_STRINGS]
            )
        responded = float(rng.random() < 0.2 + 0.6 * (values["city_level"] > 1))
        spend = rng.gauss(50 + 20 * values["car_owner"], 3)
        has_valid_labels = i % 11 != 10
        rows.append(
            {
                "device_id": i % 220,
                "sex": rng.choice(["male", "female", "Male", "female ", "", None]),
                "user_age": rng.choice(["male", "25", None]),
                **raw_values,
                "responded": (
                    responded if has_valid_labels else rng.choice([None, 2.0, math.nan])
                ),
                "spend": (
                    spend
                    if has_valid_labels
                    else rng.choice([None, math.inf, math.nan])
                ),
                "updated_at": START_TIME + timedelta(minutes=(i * 37) % 300),
            }
        )
    return _add_skewed_duplicates(rng, rows)


def _make_keywords(rng, story_idx, count):
    words = [f"s{story_idx}w{i}" for i in range(70)] + EDGE_CASE_NAMES + ["common"] * 9
    return [(word, rng.randrange(1, 9) / 10) for word in rng.choices(words, k=count)]


def _make_article_lines(rng, story_vectors):
    lines = []
    for i in range(130):
        story_idx = 0 if i % 3 == 0 else rng.randrange(len(story_vectors))
        vector = story_vectors[story_idx] + [rng.gauss(0, 0.045) for _ in range(32)]
        vector *= rng.choice([1] * 12 + [0, 0.8, 1.5, 4]) / np.linalg.norm(vector)
        keywords = ",".join(
            f"{word}:{weight}" for word, weight in _make_keywords(rng, story_idx, 14)
        )
        lines.append(format_article_line(f"d{i % 120}", keywords, vector.round(4)))
    hot_vector = story_vectors[0].round(4)
    many_keywords = ",".join(f"m{i}:{i % 7}" for i in range(3_000))
    well_formed = ["a:1,b:2:9,a:3", ":1", "a: 1e0 ,b:-2:", many_keywords]
    malformed = ["", "a", "a:", "a:1,", "a:NaN", "a::1", "a:1e999"]
    lines += [
        format_article_line(' "d" ', keywords, hot_vector)
        for keywords in well_formed + malformed
    ]
    lines += [
        format_article_line("d", "a:1", vector)
        for vector in ([1] * 33, ["x"], ["1e999"], [""])
    ]
    lines += [
        lines[0],
        lines[1] + "\r",
        lines[2] + "\x01more\x01",
        format_article_line("", many_keywords, [0, 1]),
    ]
    lines += [
        "",
        " \t",
        "\r",
        "d",
        "d\x01a:1",
        "d\x01a:1\x01",
        "d\x01a:1\x01\\N",
        "d\x01a:1\x011",
    ]
    rng.shuffle(lines)
    rows = []
    for i, line in enumerate(lines):
        day = START_TIME + timedelta(days=rng.choice([0, 1, 1, 2, 3, 5]))
        arrival_hours = rng.choice([rng.randrange(24)] * 8 + [24, 30, 47.999, 48, 90])
        rows.append(
            {
                "line_id": 3 * i - 20,
                "line": line,
                "stat_date": f"{day:%Y%m%d}",
                "arrived_at": day + timedelta(hours=arrival_hours),
            }
        )
    return rows


def _make_saved_topics(rng, story_vectors):
    """Generate topics whose IDs overlap the line IDs, including duplicates and a zero sum vector."""
    topics = []
    for i in range(26):
        story_idx = i % 8
        noise = np.array([rng.gauss(0, 0.02) for _ in range(32)])
        keywords = dict(_make_keywords(rng, story_idx, 150 if i == 0 else 12))
        topics.append(
            {
                "topic_id": 100 - 3 * i,
                "members": [
                    f"old{i}",
                    rng.choice(["x", "x", '"\u00e9"', "a b", "a,b"]),
                ],
                "keywords": [
                    {"word": word, "weight": weight}
                    for word, weight in keywords.items()
                ],
                "sum_vec": ((25 - i) * (story_vectors[story_idx] + noise)).tolist(),
            }
        )
    return [*topics, topics[3] | {"topic_id": 400}]


def _make_saved_logistic(rng, feature_names):
    """Generate models and vocabularies. Model 20 has no vocabulary; vocabulary 99 has no model."""
    invalid_lines = [
        "",
        "\r",
        "f1",
        "f1 ",
        "f1  3",
        "f1\t3",
        " f1 3",
        "f1 -1",
        "f1 +1",
        "f1 45",
    ]
    invalid_lines += ["f1 1.0", "f1 \u0663", "f1 " + "9" * 30]
    models, vocabulary_rows = [], []
    for model_id in (10, 20, 30, 2**40):
        weights = [rng.gauss(0, 1) for _ in range(42)] + [0.0, 1e-300, -2.5e3]
        models.append(
            {"model_id": model_id, "intercept": rng.gauss(0, 1), "weights": weights}
        )
    for model_id in (10, 30, 2**40, 99):
        vocabulary = rng.sample([name for name in feature_names if " " not in name], 45)
        lines = [
            f"{name} {idx}" + rng.choice(["", "\r"])
            for idx, name in enumerate(vocabulary)
        ]
        if model_id != 10:
            lines += [*invalid_lines, "f2 007 old\r", "f3 7", "f4 1", "f4 2", "gone 5"]
        vocabulary_rows += [
            {"model_id": model_id, "line_no": n, "line": line}
            for n, line in enumerate(lines, 1)
        ]
    rng.shuffle(vocabulary_rows)
    return {"saved_logistic": models, "vocabulary_lines": vocabulary_rows}


def _make_saved_centers():
    """Generate centers. The latest model has one at the origin, a duplicate and an empty cluster."""
    models = {
        1: [(1, 1), (50, 20)],
        2: [(15, 0), (60, 5), (90, 25), (10, 35), (-15, 0)],
        3: [(30, 0), (0, 0), (70, 10), (70, 10), (20, 30), (5_000, 5_000)],
    }
    return [
        {
            "model_id": model_id,
            "cluster_no": cluster_no,
            "center": list(map(float, center)),
        }
        for model_id, centers in models.items()
        for cluster_no, center in enumerate(centers)
    ]


def _make_saved_trees(rng):
    """Generate unbalanced trees, including single-leaf trees, with non-contiguous node numbers."""

    def build_subtree(node_no, depth):
        node = {"node_no": node_no, "node_value": rng.gauss(0, 1)}
        if depth == 4 or rng.random() < 0.25:
            return [
                node
                | {"feature_no": -1, "threshold": 0.0, "left_no": -1, "right_no": -1}
            ]
        left, right = 3 * node_no + 2, 3 * node_no + 1
        split = {"feature_no": rng.randrange(6), "threshold": float(rng.randrange(2))}
        descendants = build_subtree(left, depth + 1) + build_subtree(right, depth + 1)
        return [node | split | {"left_no": left, "right_no": right}, *descendants]

    models = [(1, "classifier", 2), (2, "regressor", 3), (3, "classifier", 5)]
    return [
        {
            "model_id": model_id,
            "kind": kind,
            "tree_no": tree_no,
            "tree_weight": 0.5**tree_no,
            **node,
        }
        for model_id, kind, n_trees in models
        for tree_no in range(n_trees)
        for node in build_subtree(0, 0)
    ]
