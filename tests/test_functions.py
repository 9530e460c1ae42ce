"""Test column expressions and parsing on hand-computed cases. Malformed text is synthetic."""

from itertools import product

from pyspark.sql import functions as F

from plumbline.functions import probability, text, vectors
from plumbline.operators import features
from plumbline.operators.topics.articles import parse_documents
from tests.support import brute_force
from tests.support.compare import assert_same_rows
from tests.support.odd_tables import INVALID_NUMBER_STRINGS, VALID_NUMBER_STRINGS


def test_to_number_accepts_only_finite_ascii_decimals(spark):
    short_strings = [
        "".join(chars) for n in range(6) for chars in product("1.e-+ ", repeat=n)
    ]
    raw_values = [
        *VALID_NUMBER_STRINGS,
        *INVALID_NUMBER_STRINGS,
        *short_strings,
        "1e308",
        "2e308",
        "-2e308",
        "1\n",
        None,
    ]
    df = spark.createDataFrame(zip(raw_values), "value string")
    parsed_df = df.withColumn("number", text.to_number(F.col("value")))
    assert_same_rows(
        parsed_df,
        [(value, brute_force.number(value)) for value in raw_values],
        tolerance=0,
    )
    assert None not in map(brute_force.number, VALID_NUMBER_STRINGS)
    assert set(map(brute_force.number, INVALID_NUMBER_STRINGS)) == {None}


def test_vector_metrics(spark):
    pairs = [([2.0, 0.0], [3.0, 4.0]), ([1.0, 0.0], [0.0, 0.0]), ([3.0], [3.0, 4.0])]
    df = spark.createDataFrame(pairs, "a array<double>, b array<double>")
    metrics = (vectors.dot, vectors.cosine, vectors.projection, vectors.distance)
    assert_same_rows(
        df.select(*(metric("a", "b") for metric in metrics)),
        [(6.0, 0.6, 1.2, 17**0.5), (0.0, None, None, 1.0), (9.0, 0.6, 1.8, None)],
    )


def test_extreme_margins_do_not_overflow(spark):
    df = spark.createDataFrame([(-1e4,), (0.0,), (1e4,)], "margin double")
    result_df = df.select(
        probability.sigmoid(df.margin),
        probability.predicted_class(df.margin),
        probability.log_loss(df.margin, F.lit(1.0)),
    )
    assert_same_rows(
        result_df, [(0.0, 0.0, 1e4), (0.5, 0.0, 0.69314718056), (1.0, 1.0, 0.0)]
    )


def test_parse_dense_assigns_first_matching_status(spark):
    cases = [(1.0, "1,2,x"), (1.0, "1"), (None, "1,"), (None, "1,2"), (None, None)]
    df = spark.createDataFrame(cases, "label double, packed string")
    assert features.parse_dense(df, ["x", "y"]).drop("packed").collect() == [
        (1.0, "ok", 1.0, 2.0),
        (None, "too_short", None, None),
        (None, "not_number", None, None),
        (None, "bad_label", None, None),
        (None, "null_packed", None, None),
    ]


def test_duplicate_keywords_keep_last_weight_in_long_lines(spark):
    filler = ",".join(f"w{i % 20_000}:{i}" for i in range(60_000))
    lines_df = spark.createDataFrame(
        [(f"d\x01b:2:9,a:1,{filler},a:3\x010.6,0.8\r",)], "line string"
    )
    parsed = parse_documents(lines_df, dimensions=2).first()
    assert (parsed.status, parsed.vec, len(parsed.words)) == ("ok", [0.6, 0.8], 20_002)
    assert list(zip(parsed.words, parsed.weights))[:3] == [
        ("a", 3),
        ("b", 2),
        ("w0", 40_000),
    ]
