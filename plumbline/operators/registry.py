"""Select models from a table of saved models. A higher `model_id` means a newer model."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plumbline.runtime.limits import collect_at_most

# Maximum number of models that a single job can compare or score.
MAX_MODELS = 1_000


def get_model_ids(models: DataFrame) -> list[int]:
    """Return all model ids, oldest first."""
    id_rows = collect_at_most(
        models.select("model_id").distinct(), MAX_MODELS, "models"
    )
    return sorted(row.model_id for row in id_rows)


def get_latest_model_ids(models: DataFrame, limit: int) -> list[int]:
    """Return up to `limit` model ids, newest first."""
    id_rows = (
        models.select("model_id").distinct().orderBy(F.desc("model_id")).take(limit)
    )
    return [row.model_id for row in id_rows]


def filter_by_ids(models: DataFrame, model_ids: list[int]) -> DataFrame:
    return models.filter(F.col("model_id").isin(model_ids))


def get_latest_models(models: DataFrame, limit: int = 1) -> DataFrame:
    """Return all rows of the latest `limit` models."""
    return filter_by_ids(models, get_latest_model_ids(models, limit))
