"""Small test corpora. All text is synthetic, including the deliberate edge cases."""

import os
import random
import re
import string

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

SCHEMA = "doc_id bigint, text string, lang string, source string"

# Column names that the operators use internally, to test for name collisions.
CLASHING_NAMES = (
    "bits budget copies count digest hash kept key length listed offset rank row score shard size "
    "slot start weight word _salt"
).split()

_LOWER_CASE = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def ascii_lower(text: str) -> str:
    return text.translate(_LOWER_CASE)


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", ascii_lower(text))


def generate_text(seed: int, n_words: int, vocabulary: int = 400) -> str:
    """Generate text with skewed word frequencies and correlated consecutive words."""
    rng, words, word_id = random.Random(seed), [], 0
    for _ in range(n_words):
        word_id = (
            word_id // 2 + 1 if rng.random() < 0.3 else int(vocabulary ** rng.random())
        )
        words.append(f"w{word_id}")
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Build rows with nulls, blanks, duplicate texts and ids, unusual characters and long texts."""
    passage = generate_text(1, 150)
    long_text = generate_text(2, 30_000, vocabulary=3000)
    texts = [
        None,
        "",
        "",
        " ",
        "\t\r\n \x0b\x0c",
        "one",
        "One",
        "one two",
        "one  two",
        " one\ntwo ",
        "ÉCOLE école x y \x85 \x00 ß İ 日本語 👩‍🔬 é <|endoftext|>",
        "12 34 !!",
        "x" * 5000,
        "again and " * 700,
        passage,
        passage,
        passage.upper(),
        f"{generate_text(3, 40)}\n{passage}\r\n\n  {generate_text(4, 40)}\n",
        f"\t{passage} \n{passage}",
        long_text,
        f"{long_text} differs",
        *(generate_text(seed, 10 + 7 * seed) for seed in range(10, 30)),
    ]
    languages = ["en", "de", None]
    sources = ["b", "a", "Z", None, "é"]
    rows = [
        (3 * n - 7, text, languages[n % 3], sources[n % 5])
        for n, text in enumerate(texts)
    ]
    return [
        *rows,
        rows[14],
        (2**62, "the lesser text of a repeated id", "en", "a"),
        (2**62, "the other text of a repeated id", "en", "a"),
        (None, passage, "en", "a"),
    ]


def get_texts_by_doc_id(rows: list[tuple]) -> dict[int, str]:
    """Map each non-null `doc_id` to its text. For duplicate ids, keep the text that sorts last."""
    id_text_pairs = sorted((row[0], row[1] or "") for row in rows if row[0] is not None)
    return dict(id_text_pairs)


def table(spark: SparkSession, rows: list[tuple], n_partitions: int = 3) -> DataFrame:
    """Build a DataFrame from null-padded `rows`, adding a column for each of `CLASHING_NAMES`."""
    padded_rows = [(*row, None, None)[:4] for row in rows]
    docs = spark.createDataFrame(
        spark.createDataFrame(padded_rows, SCHEMA).toArrow(), SCHEMA
    )
    return docs.coalesce(n_partitions).withColumns(
        dict.fromkeys(CLASHING_NAMES, F.lit("extra"))
    )


def get_test_data_folder(name: str) -> str:
    return f"{os.environ['TEST_DATA_DIR']}/{name}"
