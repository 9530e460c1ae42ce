"""A persistent table of the latest logistic model score for each device."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from plumbline.operators.logistic import LogisticModels, score_logistic
from plumbline.operators.rows import keep_latest
from plumbline.sources.table_store import ChangeSet, TableStore

_latest_per_device = partial(
    keep_latest, key=["device_id"], order=["logged_at", "row_id"]
)


class DeviceScoreTable:
    """The latest score for each device, stored at `path`.

    A device's latest example is determined only by `logged_at` and `row_id`, so late-arriving or
    replayed batches cannot overwrite a newer score.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path, {"scores": _latest_per_device})

    def upsert(self, batch_df: DataFrame, models: LogisticModels) -> None:
        """Score only the latest example per device in the batch and upsert the results."""
        examples = batch_df.select("device_id", "row_id", "logged_at", "packed")
        latest_df = _latest_per_device(examples.dropna(subset=["device_id", "packed"]))
        self._store.commit(ChangeSet(add={"scores": score_logistic(latest_df, models)}))

    def read(self) -> DataFrame:
        """Return the scores as `(device_id, row_id, logged_at, probability, prediction)`."""
        return self._store.read("scores")
