"""From raw documents to packed training sequences: filter, deduplicate, mix and pack.

Each stage takes a SparkSession, the previous stage's output and the data directory. All stages
except the last preserve the input schema.
"""

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.llm.documents import filter_kept_documents
from plumbline.llm.exact_dedup import find_exact_duplicates
from plumbline.llm.mixing import assign_cyclic_weights, mix_sources, apply_mix
from plumbline.llm.near_dedup import find_near_duplicates
from plumbline.llm.packing import pack_pieces
from plumbline.llm.quality import classify_quality
from plumbline.llm.queries import (
    END_ID,
    MIX_BUDGET,
    SEQUENCE_LENGTH,
    SOURCE_WEIGHTS,
    read_table,
    tokenizer_file,
    read_trusted_doc_ids,
)
from plumbline.llm.tokenization import tokenize_and_split
from plumbline.runtime.scratch import materialize_and_clean_up


def filter_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are highly unlikely under a model trained on the trusted documents."""
    return filter_kept_documents(
        docs, classify_quality(docs, read_trusted_doc_ids(spark, sf_dir))
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate documents that differ only in whitespace, keeping the first."""
    return filter_kept_documents(docs, find_exact_duplicates(docs))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by five-word shingle similarity, keeping the first of each group."""
    return filter_kept_documents(
        docs, find_near_duplicates(docs, shingle_words=5, similarity=0.8)
    )


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample documents so each source has its target share of the words."""
    weights = assign_cyclic_weights(docs, SOURCE_WEIGHTS)
    return apply_mix(docs, mix_sources(docs, weights, [MIX_BUDGET]))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize all rows, including repeats, and pack the chunks of 16-bit ids into sequences."""
    chunks = tokenize_and_split(
        docs, tokenizer_file(), SEQUENCE_LENGTH, END_ID, id_bytes=2
    )
    packed = pack_pieces(chunks, SEQUENCE_LENGTH)
    return packed.select(*packed.drop("ids").columns, "ids")


STAGES = [
    ("quality_classifier", filter_quality),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("source_mix", mix),
    ("sequence_packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages, materializing each result in the shared directory for the next stage."""
    docs = read_table(spark, sf_dir)
    for _, stage in STAGES:
        docs = materialize_and_clean_up(partial(stage, spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data", help="a folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("output", help="the new Parquet folder for the packed pieces")
    args = parser.parse_args()
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    run(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
