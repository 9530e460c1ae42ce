"""Base class for streaming jobs, with checkpointing and exactly-once commits to a table store."""

from abc import ABC, abstractmethod
from collections.abc import Mapping
from dataclasses import replace
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from plumbline.runtime.scratch import scratch_scope
from plumbline.sources.table_store import ChangeSet, MergeFunction, TableStore


class StreamJob(ABC):
    """A job that commits one change set per micro-batch to the tables in `folder`.

    The batch id is committed together with the change set, which makes writes idempotent: when
    Spark replays a batch after a restart, the job can tell whether it has already been applied.
    """

    merges: ClassVar[Mapping[str, MergeFunction]] = {}
    partitions: ClassVar[Mapping[str, str]] = {}
    output_mode: ClassVar[str] = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.store = TableStore(spark, folder, self.merges, self.partitions)
        self._checkpoint = f"{folder}/_checkpoint"

    def start(
        self, stream: DataFrame, trigger_interval: str | None = None
    ) -> StreamingQuery:
        """Process the available data and stop, or keep running if `trigger_interval` is set."""
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(self._apply)
            .option("checkpointLocation", self._checkpoint)
            .trigger(**trigger)
            .start()
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the transformations that run in the streaming plan, before `foreachBatch`."""
        return stream

    @abstractmethod
    def change_for(self, batch: DataFrame) -> ChangeSet:
        """Return the changes to commit to the stored tables for one micro-batch."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current snapshot of the job's main table."""

    def _apply(self, batch: DataFrame, batch_id: int) -> None:
        stream_id = batch.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        if self.store.notes.get("stream_id", stream_id) != stream_id:
            raise RuntimeError(
                f"{self._checkpoint} is not the checkpoint of the stored tables"
            )
        if batch_id <= self.store.notes.get("batch_id", -1):
            # Spark's own operator state advances only if the batch is evaluated.
            batch.write.format("noop").mode("append").save()
            return
        with scratch_scope():
            change_set = self.change_for(batch)
            metadata = {
                **change_set.notes,
                "stream_id": stream_id,
                "batch_id": batch_id,
            }
            self.store.commit(replace(change_set, notes=metadata))
