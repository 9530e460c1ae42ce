"""Build a vocabulary incrementally from a stream of examples."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.operators.feature_lookup import explode_features
from plumbline.operators.vocabulary import index_new_features
from plumbline.sources.table_store import ChangeSet
from plumbline.streaming.job import StreamJob


class GrowingVocabulary(StreamJob):
    """Assigns stable, sequential indices to new features, ordered by first `row_id`, then name."""

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("row_id", "packed")

    def change_for(self, batch: DataFrame) -> ChangeSet:
        batch_features = (
            explode_features(batch, "row_id")
            .groupBy("feature")
            .agg(F.min("row_id").alias("first_row_id"))
        )
        known_features = (
            self.result() if self.store.version else batch_features.limit(0)
        )
        next_idx = self.store.notes.get("next_idx", 0)
        new_features = index_new_features(
            batch_features, known_features, next_idx, ["first_row_id", "feature"]
        )
        return ChangeSet(
            add={"features": new_features},
            notes={"next_idx": next_idx + new_features.count()},
        )

    def result(self) -> DataFrame:
        return self.store.read("features")
