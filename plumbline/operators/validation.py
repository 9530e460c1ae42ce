"""Row-level validation and handling of invalid rows.

Each input type has a *status* expression that evaluates to `ok` or names the first failed check.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

OK = "ok"


def first_failed_check(**failure_conditions: Column) -> Column:
    """Return the name of the first failure condition that is true, or `ok` if none is."""
    (name, condition), *remaining = failure_conditions.items()
    status = F.when(condition, name)
    for name, condition in remaining:
        status = status.when(condition, name)
    return status.otherwise(OK)


def filter_valid_rows(df: DataFrame, status: Column, strict: bool = False) -> DataFrame:
    """Return the rows whose status is `ok`. If `strict`, any invalid row fails the job."""
    if not strict:
        return df.filter(status == OK)
    failure = F.raise_error(F.concat(F.lit("unusable input row: "), status))
    return df.filter(F.when(status == OK, True).otherwise(failure))


def filter_invalid_rows(df: DataFrame, status: Column) -> DataFrame:
    """Return the rows that fail validation, with an added `status` column."""
    return df.withColumn("status", status).filter(F.col("status") != OK)
