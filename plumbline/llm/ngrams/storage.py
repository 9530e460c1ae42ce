"""Save and load fitted n-gram models so that later Spark applications can score other corpora."""

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from plumbline.llm.ngrams.estimation import NgramModel
from plumbline.llm.ngrams.shards import ShardLayout
from plumbline.llm.ngrams.vocabulary import (
    RANK_ORDER,
    Vocabulary,
    WordCodes,
    count_spectrum,
)
from plumbline.runtime.files import SharedPath


def save_ngram_model(model: NgramModel, model_dir: str) -> None:
    """Write the model to a new directory. It cannot be loaded until the write completes."""
    spark = model.counts.sparkSession
    layout = model.layout
    for name, table in {"counts": model.counts, "weights": model.weights}.items():
        table.select("packed", "shard").write.partitionBy("shard").parquet(
            f"{model_dir}/{name}"
        )
    model.loose.write.parquet(f"{model_dir}/loose")
    model.vocabulary.counts.write.parquet(f"{model_dir}/words")
    index, counts, _ = layout.codes.frequent.value
    *probabilities, unseen_prob = model.unigrams.value.tolist()
    ranked_columns = [
        index.to_numpy(),
        counts[:-1],
        pa.array(probabilities, pa.float64()),
    ]
    frequent_words = pa.table(ranked_columns, ["word", "count", "probability"])
    spark.createDataFrame(frequent_words).write.parquet(f"{model_dir}/frequent")
    settings = {
        "layout": [layout.order, layout.n_shards, layout.shard_tokens],
        "interpolated": model.interpolated,
        "unseen": unseen_prob,
    }
    SharedPath(spark, f"{model_dir}/settings.json").create_text(json.dumps(settings))


def load_ngram_model(spark: SparkSession, model_dir: str) -> NgramModel:
    settings = json.loads(SharedPath(spark, f"{model_dir}/settings.json").read_text())
    word_counts, cross_shard_entries = (
        spark.read.parquet(f"{model_dir}/{name}") for name in ("words", "loose")
    )
    shard_reader = spark.read.schema("packed array<binary>, shard int")
    counts, weights = (
        shard_reader.parquet(f"{model_dir}/{name}") for name in ("counts", "weights")
    )
    frequent_words = (
        spark.read.parquet(f"{model_dir}/frequent").toArrow().sort_by(RANK_ORDER)
    )
    spectrum = count_spectrum(word_counts)
    codes = WordCodes.of(spark, frequent_words, spectrum)
    unigrams = spark.sparkContext.broadcast(
        np.append(frequent_words["probability"], settings["unseen"])
    )
    vocabulary = Vocabulary(word_counts, spectrum, codes)
    layout = ShardLayout(codes, *settings["layout"])
    interpolated = settings["interpolated"]
    return NgramModel(
        vocabulary, layout, interpolated, counts, weights, unigrams, cross_shard_entries
    )
