"""Streaming jobs that score examples and profiles, and monitor model error."""

from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plumbline.operators import features, linear, registry, trees
from plumbline.operators.joins import filter_unseen_rows
from plumbline.operators.logistic import LogisticModels, score_logistic
from plumbline.operators.metrics import mean_squared_error
from plumbline.operators.rows import keep_latest
from plumbline.operators.validation import filter_invalid_rows
from plumbline.runtime.limits import override_shuffle_partitions
from plumbline.runtime.scratch import materialize
from plumbline.sources.outputs import REJECTS
from plumbline.sources.table_store import ChangeSet
from plumbline.streaming.job import StreamJob

_DAY_PARTITIONS = 2


class LogisticScores(StreamJob):
    """Appends one score per `row_id`.

    Duplicates can arrive arbitrarily late, so no watermark could bound the deduplication state.
    Rows are deduplicated against the stored scores instead, whose ids are scanned but not shuffled.
    """

    def __init__(self, spark: SparkSession, folder: str, models: LogisticModels):
        super().__init__(spark, folder)
        self._models = replace(models, weights=materialize(models.weights))

    def prepare(self, stream: DataFrame) -> DataFrame:
        return features.filter_token_examples(stream).select(
            "row_id", "device_id", "packed"
        )

    def change_for(self, batch: DataFrame) -> ChangeSet:
        new_rows = (
            filter_unseen_rows(batch, self.result(), "row_id")
            if self.store.version
            else batch
        )
        return ChangeSet(
            add={"scores": score_logistic(new_rows.distinct(), self._models)}
        )

    def result(self) -> DataFrame:
        return self.store.read("scores")


class DailyError(StreamJob):
    """Tracks the mean squared error of the latest compatible linear model per `logged_at` date.

    There is no watermark: the state per day is only a few numbers, so late rows are never dropped.
    """

    merges = {"days": partial(keep_latest, key=["log_date"], order=["n_rows"])}
    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        saved: DataFrame,
        width: int = len(features.DENSE_FEATURES),
    ):
        super().__init__(spark, folder)
        self._model = registry.get_latest_models(
            linear.filter_models_by_width(saved, width)
        )
        self._width = width

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        # Every batch commits every state partition, so use only a few: state is one row per day.
        with override_shuffle_partitions(stream.sparkSession, _DAY_PARTITIONS):
            return super().start(stream, trigger_interval)

    def prepare(self, stream: DataFrame) -> DataFrame:
        examples = features.parse_labelled_dense(
            stream.dropna(subset="logged_at"), self._width
        )
        scored = linear.score_linear(examples, self._model, self._width)
        return mean_squared_error(scored, [F.to_date("logged_at").alias("log_date")])

    def change_for(self, batch: DataFrame) -> ChangeSet:
        return ChangeSet(add={"days": batch.select("log_date", "n_rows", "mse")})

    def result(self) -> DataFrame:
        return self.store.read("days")


class ProfileScores(StreamJob):
    """Upserts the latest boosted classifier's prediction for each device's latest valid profile."""

    merges = {"devices": partial(keep_latest, key=["device_id"], order=["updated_at"])}

    def __init__(self, spark: SparkSession, folder: str, nodes: DataFrame):
        super().__init__(spark, folder)
        self._nodes = nodes

    def change_for(self, batch: DataFrame) -> ChangeSet:
        valid_profiles = features.encode_profiles(batch).select(
            "device_id", "updated_at", "features"
        )
        scored = trees.classify(self.merges["devices"](valid_profiles), self._nodes)
        return ChangeSet(
            add={
                "devices": scored,
                REJECTS: filter_invalid_rows(batch, features.profile_status()),
            }
        )

    def result(self) -> DataFrame:
        return self.store.read("devices")
