"""A persistent, append-only vocabulary with stable feature indices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plumbline.operators.feature_lookup import explode_features
from plumbline.operators.vocabulary import index_new_features
from plumbline.sources.table_store import ChangeSet, TableStore


class VocabularyTable:
    """A `(feature, idx, is_new)` table persisted at `path`."""

    def __init__(self, spark: SparkSession, path: str):
        self._store = TableStore(spark, path)

    def initialize(self, vocabulary: DataFrame, n_weights: int) -> None:
        """Seed the table with a model's vocabulary, reserving its indices. No-op if it exists."""
        if not self._store.version:
            initial_features = vocabulary.select(
                "feature", "idx", F.lit(False).alias("is_new")
            )
            self._store.commit(
                ChangeSet(
                    add={"features": initial_features}, notes={"next_idx": n_weights}
                )
            )

    def extend(self, examples: DataFrame) -> None:
        """Append unseen features from `examples`, assigning the next indices in code point order."""
        next_idx = self._store.notes["next_idx"]
        distinct_features = explode_features(examples).distinct()
        new_features = index_new_features(
            distinct_features, self.read(), next_idx, ["feature"]
        )
        if n_new := new_features.count():
            rows_by_table = {"features": new_features.withColumn("is_new", F.lit(True))}
            self._store.commit(
                ChangeSet(add=rows_by_table, notes={"next_idx": next_idx + n_new})
            )

    def read(self) -> DataFrame:
        return self._store.read("features")
