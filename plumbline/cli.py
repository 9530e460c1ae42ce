"""Run a job from the command line. A table is a catalog name or a path to Parquet files."""

import argparse
import logging
from argparse import Namespace
from collections.abc import Callable, Iterable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from plumbline.jobs import audits, evaluation, ingestion, model_release, quarantine
from plumbline.jobs.daily_topics import DailyTopicStore
from plumbline.jobs.device_scores import DeviceScoreTable
from plumbline.jobs.splitting import write_split
from plumbline.jobs.topic_store import TopicStore
from plumbline.jobs.vocabulary_table import VocabularyTable
from plumbline.operators import comparison, kmeans, sampling
from plumbline.operators.saved_vocabularies import SavedLogistic
from plumbline.operators.topics import MAX_KEYWORDS, THRESHOLD
from plumbline.operators.topics.articles import DIMENSIONS, unpack_keywords
from plumbline.operators.topics.sharding import SHARD_SIZE
from plumbline.operators.topics.single_pass import RANKINGS, Rule
from plumbline.plans.catalog import get_queries
from plumbline.sources import model_tables
from plumbline.sources.tables import (
    SCHEMAS,
    select_columns_by_position,
    scan_table,
    table_path,
)
from plumbline.streaming.inbox import read_inbox
from plumbline.streaming.job import StreamJob
from plumbline.streaming.scoring import DailyError, LogisticScores, ProfileScores
from plumbline.streaming.topics import ClosingDays, TopicAssignments, TopicVolume
from plumbline.streaming.vocabulary import GrowingVocabulary

Command = Callable[[SparkSession, Namespace], DataFrame]

_ARGUMENTS = {
    "name": {"choices": sorted(get_queries()), "metavar": "name", "help": "see below"},
    "data": {"help": "a folder with the standard tables as <name>.parquet"},
    "table": {"help": "the input table"},
    "input": {
        "help": "a folder with one subfolder stat_date=YYYYMMDD of text files per day"
    },
    "inbox": {"help": "the folder in which Parquet files land"},
    "output": {"help": "the folder that the job writes to"},
    "mode": {"help": "'reg' for the regressor, anything else for the classifier"},
    "--saved": {"required": True, "help": "the table of saved models or topics"},
    "--models": {
        "nargs": "+",
        "required": True,
        "help": "a table of saved models, or model folders from the oldest to the newest",
    },
    "--vocabularies": {
        "nargs": "+",
        "help": "the table of vocabulary lines, or one file per model folder that keeps none",
    },
    "--strict": {
        "action": "store_true",
        "help": "fail on unusable input instead of skipping it",
    },
    "--seed": {"type": int, "default": sampling.DEFAULT_SEED},
    "--key": {
        "nargs": "+",
        "default": ["row_id"],
        "help": "rows equal in these stay together",
    },
    "--test-share": {"type": float, "default": 0.3},
    "--sharded": {
        "action": "store_true",
        "help": "approximate, for days too large for one pass",
    },
    "--shard-size": {
        "type": int,
        "default": SHARD_SIZE,
        "help": "articles per shard, if sharded",
    },
    "--clusters": {"type": int, "default": kmeans.N_CLUSTERS},
    "--by": {
        "choices": audits.CENTER_PAIRINGS,
        "default": "index",
        "help": "how to pair centers",
    },
    "--by-day": {"action": "store_true", "help": "fit each day of logged_at alone"},
    "--union": {
        "action": "store_true",
        "help": "compare over the features of either model",
    },
    "--random-labels": {
        "action": "store_true",
        "help": "train on coin flips, as a baseline",
    },
    "--penalties": {"type": float, "nargs": "+", "required": True},
    "--validate-from": {
        "type": date.fromisoformat,
        "required": True,
        "metavar": "YYYY-MM-DD",
    },
    "--day": {"metavar": "YYYYMMDD", "help": "one day instead of all"},
    "--text": {
        "metavar": "FOLDER",
        "help": "also write the topics there as lines of text",
    },
    "--threshold": {"type": float, "default": THRESHOLD},
    "--max-keywords": {"type": int, "default": MAX_KEYWORDS},
    "--ranking": {"choices": RANKINGS, "default": RANKINGS[0]},
    "--dimensions": {
        "type": int,
        "default": DIMENSIONS,
        "help": "the length of the vectors",
    },
    "--every": {"help": "keep running with a batch this often, such as '1 minute'"},
    "--grace-hours": {"type": int, "default": 24},
    "--close": {
        "action": "store_true",
        "help": "the stream has ended: publish all open days",
    },
}
_RULE_OPTIONS = ("--threshold", "--max-keywords", "--ranking", "--dimensions")
_LOGISTIC_OPTIONS = ("--models", "--vocabularies")
_COMMANDS: dict[Command, Sequence[str]] = {}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(message)s")
    logging.getLogger("plumbline").setLevel(logging.INFO)
    spark = SparkSession.builder.config("spark.ui.enabled", "false").getOrCreate()
    report = args.command(spark, args)
    if args.report:
        report.write.parquet(args.report)
    else:
        report.show(args.rows, truncate=False)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="plumbline", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for command, arguments in _COMMANDS.items():
        name = command.__name__.replace("_", "-")
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if command is query:
            subparser.formatter_class, subparser.epilog = (
                argparse.RawDescriptionHelpFormatter,
                _format_query_list(),
            )
        for argument in arguments:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        if "table" in arguments:
            subparser.add_argument(
                "--columns", nargs="+", help="names for the table's leading columns"
            )
        subparser.add_argument(
            "--report", help="write the report to this new Parquet folder"
        )
        subparser.add_argument(
            "--rows", type=int, default=20, help="else print this many rows of it"
        )
    return parser


def _format_query_list() -> str:
    lines = (
        f"  {name}: {query_fn.__doc__.splitlines()[0]}"
        for name, query_fn in get_queries().items()
    )
    return "\n".join(["queries:", *lines])


def _register_command(*arguments: str) -> Callable[[Command], Command]:
    def register(command: Command) -> Command:
        _COMMANDS[command] = arguments
        return command

    return register


@_register_command("name", "data")
def query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a named query on a data folder."""
    return get_queries()[args.name](spark, args.data)


@_register_command("data", "output", "--strict")
def check_inputs(spark: SparkSession, args: Namespace) -> DataFrame:
    """Validate the five raw tables and quarantine invalid rows."""
    tables = _read_tables(spark, args.data, quarantine.STATUS_FUNCTIONS)
    return quarantine.quarantine(tables, args.output, args.strict)


@_register_command("table", "output", "--key", "--test-share", "--seed")
def split(spark: SparkSession, args: Namespace) -> DataFrame:
    """Split a table into training and test sets and write both."""
    input_df = _read_input_table(spark, args)
    split_df = write_split(input_df, args.key, args.output, args.test_share, args.seed)
    return split_df.groupBy("side").count()


@_register_command("data", "output")
def release_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train, save and verify all five model types."""
    tables = _read_tables(spark, args.data, model_release.TRAINING_TABLES)
    return model_release.release_models(tables, args.output)


@_register_command("table", "output", *_LOGISTIC_OPTIONS, "--strict")
def audit_logistic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain the logistic model and compare it with the latest saved model."""
    input_df = _read_input_table(spark, args)
    return audits.audit_logistic(
        input_df, _load_saved_logistic(spark, args), args.output, args.strict
    )


@_register_command("table", "output", "--strict")
def replace_logistic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain the logistic model, overwrite the model in `output` and compare the two."""
    return audits.audit_and_replace_logistic(
        _read_input_table(spark, args), args.output, args.strict
    )


@_register_command("table", "--saved", "--strict")
def audit_boosting(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain both gradient-boosted models and compare predictions with the saved models."""
    nodes = scan_table(spark, args.saved)
    return audits.audit_boosting(_read_input_table(spark, args), nodes, args.strict)


@_register_command("table", "--models", "--by-day", "--strict")
def audit_linear(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain the linear model and compare it with the saved models."""
    audit = audits.audit_linear_by_day if args.by_day else audits.audit_linear
    return audit(
        _read_input_table(spark, args),
        _models(spark, args, "linear"),
        strict=args.strict,
    )


@_register_command("table", "--models", "--clusters", "--by", "--strict")
def audit_kmeans(spark: SparkSession, args: Namespace) -> DataFrame:
    """Retrain k-means and compare its centers with those of the latest saved model."""
    input_df = _read_input_table(spark, args)
    saved_models = _models(spark, args, "kmeans")
    return audits.audit_kmeans(
        input_df, saved_models, args.clusters, args.by, args.strict
    )


@_register_command(*_LOGISTIC_OPTIONS, "--union")
def compare_models(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare saved logistic models with each other, without training."""
    compare = comparison.compare_over_union if args.union else comparison.compare_models
    return compare(_load_saved_logistic(spark, args, newest=None).models())


@_register_command("mode", "table", "output", "--random-labels", "--seed")
def evaluate_boosting(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train gradient-boosted trees on device profiles and evaluate them on a holdout set."""
    profiles = _read_input_table(spark, args)
    if args.random_labels:
        return evaluation.evaluate_random_labels(profiles, [args.mode], args.seed)
    return evaluation.evaluate_boosting(profiles, args.mode, args.output, args.seed)


@_register_command("table", "output", "--seed")
def evaluate_logistic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Train the logistic model and evaluate it on a holdout set."""
    return evaluation.evaluate_logistic(
        _read_input_table(spark, args), args.output, args.seed
    )


@_register_command("table", "--penalties", "--validate-from")
def tune_logistic(spark: SparkSession, args: Namespace) -> DataFrame:
    """Compare regularization penalties by their log-loss on the latest examples."""
    input_df = _read_input_table(spark, args)
    return evaluation.tune_logistic_penalty(
        input_df, args.penalties, args.validate_from
    )


@_register_command("table", "output", *_LOGISTIC_OPTIONS)
def extend_vocabulary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Add new feature names to a stored copy of the latest model's vocabulary."""
    saved_model = _load_saved_logistic(spark, args)
    table = VocabularyTable(spark, args.output)
    table.initialize(saved_model.vocabularies(), saved_model.newest_width)
    table.extend(_read_input_table(spark, args))
    return table.read()


@_register_command("table", "output", *_LOGISTIC_OPTIONS)
def upsert_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score a batch of examples and upsert the latest score for each device."""
    table = DeviceScoreTable(spark, args.output)
    table.upsert(
        _read_input_table(spark, args), _load_saved_logistic(spark, args).models()
    )
    return table.read()


@_register_command("input", "output", "--day")
def ingest_days(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest and number the raw text lines for one day or all days."""
    lines = ingestion.ingest_day_folders(spark, args.input, args.output, args.day)
    return lines.groupBy("stat_date").count()


@_register_command(
    "input", "output", "--day", "--sharded", "--shard-size", "--text", *_RULE_OPTIONS
)
def daily_topics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Cluster the article files for one day or all days."""
    store = DailyTopicStore(spark, args.output, _rule(args), args.dimensions)
    store.cluster_files(args.input, args.day, args.shard_size if args.sharded else None)
    if args.text:
        store.export_text(args.text, args.day)
    return store.summary(args.day) if args.sharded else store.report(args.day)


@_register_command("table", "output", *_RULE_OPTIONS)
def backfill_topics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Backfill stored daily topics from a table of late-arriving article lines."""
    store = DailyTopicStore(spark, args.output, _rule(args), args.dimensions)
    store.backfill(_read_input_table(spark, args))
    return store.lateness_report()


@_register_command("table", "output", "--saved", *_RULE_OPTIONS)
def upsert_topics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Merge article lines into a stored copy of the saved topics."""
    store = TopicStore(spark, args.output, _rule(args), args.dimensions)
    store.initialize(unpack_keywords(scan_table(spark, args.saved)))
    store.merge(_read_input_table(spark, args))
    return store.report()


@_register_command("inbox", "output", "--every", *_RULE_OPTIONS)
def stream_topics(spark: SparkSession, args: Namespace) -> DataFrame:
    """Assign articles to topics as their lines arrive."""
    job = TopicAssignments(spark, args.output, _rule(args), args.dimensions)
    return _run_stream(spark, args, job, "article_lines")


@_register_command(
    "inbox", "output", "--every", "--grace-hours", "--close", *_RULE_OPTIONS
)
def stream_closing_days(spark: SparkSession, args: Namespace) -> DataFrame:
    """Publish each day's topics once its grace period is over."""
    job = ClosingDays(
        spark, args.output, _rule(args), args.dimensions, args.grace_hours
    )
    _run_stream(spark, args, job, "article_lines")
    if args.close:
        job.close_open_days()
    return job.result()


@_register_command(
    "inbox", "output", "--every", "--saved", "--threshold", "--dimensions"
)
def stream_topic_volume(spark: SparkSession, args: Namespace) -> DataFrame:
    """Count incoming articles per saved topic and hour."""
    topics = unpack_keywords(scan_table(spark, args.saved))
    job = TopicVolume(spark, args.output, topics, args.threshold, args.dimensions)
    return _run_stream(spark, args, job, "article_lines")


@_register_command("inbox", "output", "--every", *_LOGISTIC_OPTIONS)
def stream_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Score incoming examples with the latest saved logistic model."""
    job = LogisticScores(spark, args.output, _load_saved_logistic(spark, args).models())
    return _run_stream(spark, args, job, "token_rows")


@_register_command("inbox", "output", "--every", "--models")
def stream_daily_error(spark: SparkSession, args: Namespace) -> DataFrame:
    """Track the daily mean squared error of the latest saved linear model."""
    job = DailyError(spark, args.output, _models(spark, args, "linear"))
    return _run_stream(spark, args, job, "dense_rows")


@_register_command("inbox", "output", "--every")
def stream_vocabulary(spark: SparkSession, args: Namespace) -> DataFrame:
    """Build a vocabulary incrementally from incoming examples."""
    return _run_stream(spark, args, GrowingVocabulary(spark, args.output), "token_rows")


@_register_command("inbox", "output", "--every", "--models")
def stream_profile_scores(spark: SparkSession, args: Namespace) -> DataFrame:
    """Update each device's predicted response as profiles arrive."""
    job = ProfileScores(spark, args.output, _models(spark, args, "gbt_classifier"))
    return _run_stream(spark, args, job, "device_profiles")


def _read_input_table(spark: SparkSession, args: Namespace) -> DataFrame:
    df = scan_table(spark, args.table)
    return select_columns_by_position(df, args.columns) if args.columns else df


def _read_tables(
    spark: SparkSession, data_dir: str, names: Iterable[str]
) -> dict[str, DataFrame]:
    return {name: scan_table(spark, table_path(data_dir, name)) for name in names}


def _models(spark: SparkSession, args: Namespace, kind: str) -> DataFrame:
    if model_tables.is_model_folder(spark, args.models[0]):
        return model_tables.read_model_table(spark, kind, dict(enumerate(args.models)))
    return scan_table(spark, args.models[0])


def _load_saved_logistic(
    spark: SparkSession, args: Namespace, newest: int | None = 1
) -> SavedLogistic:
    models = args.models
    vocabularies = args.vocabularies or []
    uses_model_dirs = model_tables.is_model_folder(spark, models[0])
    if len(vocabularies) != len(models) and (vocabularies or not uses_model_dirs):
        raise ValueError("give one vocabulary for each entry of --models")
    if uses_model_dirs:
        model_dirs = dict(enumerate(models))
        vocabulary_files = dict(enumerate(vocabularies))
        return model_tables.read_logistic_folders(
            spark, model_dirs, vocabulary_files, newest
        )
    return SavedLogistic(
        scan_table(spark, models[0]), scan_table(spark, vocabularies[0]), newest
    )


def _rule(args: Namespace) -> Rule:
    return Rule(args.threshold, args.max_keywords, args.ranking)


def _run_stream(
    spark: SparkSession, args: Namespace, job: StreamJob, table_name: str
) -> DataFrame:
    job.start(
        read_inbox(spark, args.inbox, SCHEMAS[table_name]), args.every
    ).awaitTermination()
    if not job.store.version:
        raise SystemExit(f"no files have landed in {args.inbox} yet")
    return job.result()
