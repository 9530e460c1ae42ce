"""Queries that build, read, validate and extend vocabularies, and use them to encode examples."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.jobs.vocabulary_table import VocabularyTable
from plumbline.operators import registry, vocabulary
from plumbline.operators.saved_vocabularies import SavedLogistic
from plumbline.plans import inputs
from plumbline.runtime.scratch import create_scratch_folder
from plumbline.sources import vocabulary_files
from plumbline.sources.outputs import write_rejects
from plumbline.sources.tables import load_table


def dataset_counts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return exact counts of examples, features and entries, to size the data before training."""
    return vocabulary.dataset_counts(load_table(spark, data_folder, "token_rows"))


def approx_vocabulary_size(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute a cheap approximate count of distinct features per day and for the whole table."""
    return vocabulary.approx_vocabulary_size(
        load_table(spark, data_folder, "token_rows")
    )


def build_vocabulary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign contiguous, deterministic indices to feature names and count examples per feature."""
    return vocabulary.build_vocabulary(inputs.examples(spark, data_folder))


def multi_hot(spark: SparkSession, data_folder: str) -> DataFrame:
    """Encode each example as feature indices, using a vocabulary built from the same table."""
    examples = inputs.examples(spark, data_folder).select("row_id", "label", "packed")
    vocab = vocabulary.build_vocabulary(examples)
    n_features = F.lit(vocab.count()).cast("bigint").alias("n_features")
    return vocabulary.multi_hot(examples, vocab).select(
        "row_id", "label", n_features, "indices"
    )


def multi_hot_saved_vocabulary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Encode each example with the latest saved vocabulary and count out-of-vocabulary features."""
    latest_model = inputs.saved_logistic(spark, data_folder, newest=1)
    examples = inputs.examples(spark, data_folder).select("row_id", "packed")
    n_weights = F.lit(latest_model.newest_width).cast("bigint").alias("n_weights")
    encoded = vocabulary.multi_hot(examples, latest_model.vocabularies())
    return encoded.select("row_id", n_weights, "indices", "n_unknown")


def read_vocabulary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read each saved model's vocabulary file as a lookup table, and quarantine invalid lines."""
    models = load_table(spark, data_folder, "saved_logistic")
    lines = inputs.vocabulary_files(spark, data_folder, registry.get_model_ids(models))
    saved_logistic = SavedLogistic(models, lines)
    write_rejects(
        saved_logistic.unusable_lines(), create_scratch_folder(spark, "vocabularies")
    )
    return saved_logistic.vocabularies()


def write_vocabulary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write the training vocabulary to text files and read it back."""
    folder = create_scratch_folder(spark, "vocabulary")
    training_vocab = vocabulary.build_vocabulary(
        inputs.labelled_examples(spark, data_folder)
    )
    vocabulary_files.write_vocabulary(training_vocab, folder)
    return vocabulary_files.read_vocabulary(spark, folder)


def validate_saved_vocabularies(spark: SparkSession, data_folder: str) -> DataFrame:
    """Report whether each saved model's vocabulary has exactly one entry per weight."""
    return inputs.saved_logistic(spark, data_folder).validate()


def missing_features(spark: SparkSession, data_folder: str) -> DataFrame:
    """Find current features missing from the latest saved model, which would fail a strict audit."""
    saved_vocab = inputs.saved_logistic(spark, data_folder, newest=1).vocabularies()
    return vocabulary.missing_features(inputs.examples(spark, data_folder), saved_vocab)


def extend_vocabulary(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extend the latest saved vocabulary with new features, preserving existing indices."""
    latest_model = inputs.saved_logistic(spark, data_folder, newest=1)
    table = VocabularyTable(spark, create_scratch_folder(spark, "vocabulary"))
    table.initialize(latest_model.vocabularies(), latest_model.newest_width)
    table.extend(inputs.examples(spark, data_folder))
    return table.read()
