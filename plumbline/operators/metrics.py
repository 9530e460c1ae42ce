"""Evaluation metrics for DataFrames with a `label` and either a `prediction` or a `margin`."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions.literals import create_small_dataframe
from plumbline.functions.text import to_number
from plumbline.operators.features import SEX_CODES
from plumbline.operators.numbering import running_sums
from plumbline.operators.rows import keep_latest
from plumbline.runtime.scratch import materialize

# The relative rank error of approximate quantiles is at most 1 / accuracy.
_QUANTILE_ACCURACY = 10_000
# Round margins to this many decimals so that floating-point summation order cannot break ties.
_MARGIN_DECIMALS = 10


def misclassified(scored: DataFrame) -> DataFrame:
    return scored.filter(_is_misclassified())


def classification_error(
    scored: DataFrame, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows`, `n_wrong` and the misclassification rate."""
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.count_if(_is_misclassified()).alias("n_wrong"),
        F.avg(_is_misclassified().cast("double")).alias("classification_error"),
    )


def overall_precision(scored: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Compute the confusion matrix counts, accuracy (`overall_precision`) and error rate."""

    def count_outcome(prediction: int, label: int) -> Column:
        return F.count_if(
            (F.col("prediction") == prediction) & (F.col("label") == label)
        )

    return scored.groupBy(*group_cols).agg(
        count_outcome(1, 1).alias("true_pos"),
        count_outcome(1, 0).alias("false_pos"),
        count_outcome(0, 0).alias("true_neg"),
        count_outcome(0, 1).alias("false_neg"),
        F.avg((~_is_misclassified()).cast("double")).alias("overall_precision"),
        F.avg(_is_misclassified().cast("double")).alias("classification_error"),
    )


def mean_squared_error(
    scored: DataFrame, group_cols: Sequence[Column | str] = ()
) -> DataFrame:
    """Compute `n_rows`, `mse` and `mean_residual` (bias). Supports streaming DataFrames."""
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.avg(F.pow(_residual(), 2)).alias("mse"),
        F.avg(_residual()).alias("mean_residual"),
    )


def compute_error_quantiles(
    scored: DataFrame, percentiles: Sequence[int], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Compute `n_rows` and absolute error percentiles (`abs_errors`) using a mergeable sketch."""
    quantiles = [percentile / 100 for percentile in percentiles]
    return scored.groupBy(*group_cols).agg(
        F.count("*").alias("n_rows"),
        F.percentile_approx(F.abs(_residual()), quantiles, _QUANTILE_ACCURACY).alias(
            "abs_errors"
        ),
    )


def compute_ranking_metrics(scored: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Compute exact, unbinned ranking metrics per group from `margin` and 0/1 labels.

    Returns `n_positive`, `n_negative`, `auc` (ties count as half), `average_precision`,
    `best_margin` (the most accurate inclusive threshold for predicting 1) and `n_right` (the number
    of correct predictions at that threshold). Threshold ties are broken by the highest margin.
    Metrics with a zero denominator are null.
    """
    margin_counts = scored.groupBy(
        *group_cols, F.round("margin", _MARGIN_DECIMALS).alias("margin")
    ).agg(
        F.count_if(F.col("label") == 1).alias("positive"),
        F.count_if(F.col("label") == 0).alias("negative"),
    )
    sum_cols = {"hits": "positive", "misses": "negative"}
    cumulative_counts = running_sums(
        materialize(margin_counts), group_cols, [F.desc("margin")], sum_cols
    )
    positive, negative, true_pos, false_pos = map(
        F.col, ("positive", "negative", "hits", "misses")
    )
    n_pairs = F.sum(positive).cast("double") * F.sum(negative)
    precision_sum = F.sum(positive * (true_pos / (true_pos + false_pos)))
    best_threshold = F.max(F.struct((true_pos - false_pos).alias("gain"), "margin"))
    return cumulative_counts.groupBy(*group_cols).agg(
        F.sum(positive).alias("n_positive"),
        F.sum(negative).alias("n_negative"),
        F.try_divide(F.sum(negative * (true_pos - positive / 2)), n_pairs).alias("auc"),
        F.try_divide(precision_sum, F.sum(positive)).alias("average_precision"),
        best_threshold["margin"].alias("best_margin"),
        (best_threshold["gain"] + F.sum(negative)).alias("n_right"),
    )


def fill_missing_models(
    metrics: DataFrame, model_ids: Sequence[int], counts: list[str] | None = None
) -> DataFrame:
    """Return `metrics` for every id in `model_ids`, adding a row for each missing model.

    Missing metrics are null, except that the `counts` columns (by default, all bigint columns) are
    filled with 0.
    """
    records = ({"model_id": model_id} for model_id in model_ids)
    counts = counts or [
        name for name, data_type in metrics.dtypes if data_type == "bigint"
    ]
    models = create_small_dataframe(metrics.sparkSession, records, "model_id bigint")
    return models.join(metrics, "model_id", "left").fillna(0, counts)


def error_by_profile_segment(scored: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute classification error by the sex and city level in each device's latest profile.

    Both sides are aggregated to one row per device before the join, to avoid skew from
    factory-default device ids or frequently updated profiles.
    """
    device_errors = classification_error(scored, ["device_id"])
    attributes = profiles.select("device_id", "updated_at", "sex", "city_level")
    sex_group = (
        F.when(F.isnull("updated_at"), "no_profile")
        .when(F.col("sex").isin(*SEX_CODES), F.col("sex"))
        .otherwise("other")
    )
    city_code = F.coalesce(to_number(F.col("city_level")), F.lit(-1.0))
    return (
        device_errors.join(
            keep_latest(attributes, ["device_id"], ["updated_at"]), "device_id", "left"
        )
        .groupBy(sex_group.alias("sex_group"), city_code.alias("city_code"))
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("device_id").alias("n_devices"),
            F.sum("n_wrong").alias("n_wrong"),
        )
        .withColumn("classification_error", F.col("n_wrong") / F.col("n_rows"))
    )


def _is_misclassified() -> Column:
    return F.col("label") != F.col("prediction")


def _residual() -> Column:
    return F.col("label") - F.col("prediction")
