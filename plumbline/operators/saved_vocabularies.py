"""Parse and validate the `feature index` vocabulary files of saved logistic models.

`lines` has the columns `(model_id, line_no, line)` and `saved` has `(model_id, intercept, weights)`.
Lines that already have `feature` and `idx` columns are not parsed again.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.functions.literals import nested_literal, create_small_dataframe
from plumbline.operators.logistic import LogisticModels
from plumbline.operators.registry import MAX_MODELS, filter_by_ids
from plumbline.runtime.limits import collect_at_most

# Matches a feature name, one space and a decimal index. Anything after another space is ignored.
_ENTRY_PATTERN = r"\A([^ ]++) ([0-9]++)(?: |\r?\z)"


def parse_entries(lines: DataFrame) -> DataFrame:
    """Parse each `line` into `feature` and `idx` columns. `idx` is null for malformed lines."""
    idx = F.regexp_extract("line", _ENTRY_PATTERN, 2).try_cast("bigint")
    return lines.withColumns(
        {"feature": F.regexp_extract("line", _ENTRY_PATTERN, 1), "idx": idx}
    )


class SavedLogistic:
    """Saved logistic models and their vocabulary lines, optionally limited to the `newest` N.

    If weights are stored as `(model_id, idx, weight)` rows rather than arrays, pass them as
    `weight_rows` and include each model's weight count in `saved` as `n_weights`.
    """

    def __init__(
        self,
        saved: DataFrame,
        lines: DataFrame,
        newest: int | None = None,
        weight_rows: DataFrame | None = None,
    ):
        if weight_rows is None:
            weight_rows = indexed_weights(saved)
            saved = saved.withColumn("n_weights", F.size("weights"))
        metadata = saved.select("model_id", "intercept", "n_weights")
        if newest:
            metadata = metadata.orderBy(F.desc("model_id")).limit(newest)
        model_rows = collect_at_most(metadata, MAX_MODELS, "logistic models")
        self._n_weights = {model.model_id: model.n_weights for model in model_rows}
        self._intercepts = {model.model_id: model.intercept for model in model_rows}
        self._weights = filter_by_ids(weight_rows, list(self._intercepts))
        entries = lines if "idx" in lines.columns else parse_entries(lines)
        n_weights = nested_literal(self._n_weights, "map<string, bigint>")[
            F.col("model_id").cast("string")
        ]
        is_valid = F.coalesce(F.col("idx") < n_weights, F.lit(False))
        self._lines = filter_by_ids(entries, list(self._intercepts)).withColumn(
            "usable", is_valid
        )

    @property
    def newest_width(self) -> int:
        """The number of weights in the latest model, or 0 if there are no models."""
        return self._n_weights[max(self._n_weights)] if self._n_weights else 0

    def unusable_lines(self) -> DataFrame:
        """Return lines that are malformed or whose index is out of range for their model."""
        return self._lines.filter(~F.col("usable")).select(
            "model_id", "line_no", "line"
        )

    def vocabularies(self) -> DataFrame:
        """Return `(model_id, feature, idx, n_lines)`, using each feature's last valid line."""
        return (
            self._lines.filter("usable")
            .groupBy("model_id", "feature")
            .agg(F.max_by("idx", "line_no").alias("idx"), F.count("*").alias("n_lines"))
        )

    def weights(self) -> DataFrame:
        """Return all `(model_id, idx, weight)` rows, including those with no vocabulary entry."""
        return self._weights

    def models(self) -> LogisticModels:
        """Return the models with their weights inner-joined to feature names."""
        weights = self.vocabularies().join(self.weights(), ["model_id", "idx"])
        return LogisticModels(self._intercepts, weights.drop("n_lines"))

    def validate(self) -> DataFrame:
        """Check that each model's vocabulary names every weight once, and count the violations."""
        line_counts = self._lines.groupBy("model_id").agg(
            F.count("*").alias("n_lines"),
            F.count_if(~F.col("usable")).alias("n_unusable"),
        )
        index_counts = (
            self.vocabularies()
            .groupBy("model_id", "idx")
            .count()
            .groupBy("model_id")
            .agg(
                F.sum("count").alias("n_features"),
                F.count("*").alias("n_named"),
                F.count_if(F.col("count") > 1).alias("n_shared"),
            )
        )
        records = (
            {"model_id": model_id, "n_weights": size}
            for model_id, size in self._n_weights.items()
        )
        return (
            create_small_dataframe(
                self._weights.sparkSession, records, "model_id bigint, n_weights bigint"
            )
            .join(line_counts, "model_id", "left")
            .join(index_counts, "model_id", "left")
            .fillna(0)
            .selectExpr(
                "model_id",
                "n_weights",
                "n_lines",
                "n_unusable",
                "n_lines - n_unusable - n_features AS n_overridden",
                "n_features",
                "n_weights - n_named AS n_unnamed",
                "n_shared",
            )
            .withColumn(
                "is_sound",
                F.expr("n_unusable + n_overridden + n_unnamed + n_shared = 0"),
            )
        )


def indexed_weights(saved: DataFrame) -> DataFrame:
    """Explode each model's `weights` array into `(model_id, idx, weight)` rows."""
    entries = saved.select("model_id", F.posexplode("weights").alias("idx", "weight"))
    return entries.withColumn("idx", F.col("idx").cast("bigint"))
