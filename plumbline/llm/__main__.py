"""Run a corpus query on a data folder and write its result."""

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from plumbline.llm import queries

QUERIES = (
    queries.quality_classifier,
    queries.katz_scoring,
    queries.language_id,
    queries.exact_dedup,
    queries.near_dedup,
    queries.suffix_dedup,
    queries.line_dedup,
    queries.source_mix,
    queries.sequence_packing,
    queries.top_k_search,
)


def main(argv: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="plumbline.llm", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        subparser = subparsers.add_parser(
            query.__name__, help=query.__doc__, description=query.__doc__
        )
        subparser.add_argument(
            "data", help="a folder with the tables as <name>.parquet"
        )
        subparser.add_argument("output", help="the new Parquet folder for the result")
        subparser.set_defaults(query=query)
    args = parser.parse_args(argv)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    args.query(spark, args.data).write.parquet(args.output)


if __name__ == "__main__":
    main()
