"""Build model inputs from raw packed numbers, packed feature names and device profiles.

Dense features are stored in an `array<double>` column `features` and converted to Spark ML vectors
only at the estimator. Named features stay `packed` until they are used, because a single string is
much cheaper to shuffle or serialize to Arrow than an array of strings.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plumbline.functions import text
from plumbline.operators.validation import OK, filter_valid_rows, first_failed_check

DENSE_FEATURES = ("f1", "f2", "f3", "f4")
POINT_FEATURES = ("x", "y")

# Profile attributes used by the boosted trees, in feature order, and the encoding of `sex`.
PROFILE_CODES = ("marriage_status", "is_parent", "car_owner", "user_job", "city_level")
PROFILE_FEATURES = ("sex", *PROFILE_CODES)
SEX_CODES = {"male": 1.0, "female": 2.0}


def cast_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Cast string columns to numbers. Unparseable values become null."""
    return df.withColumns({name: text.to_number(F.col(name)) for name in columns})


def encode_category(
    df: DataFrame, column: str, codes: Mapping[str, float], default: float = 0.0
) -> DataFrame:
    """Encode a categorical column by exact match on `codes`. Other values map to `default`."""
    return df.withColumn(column, _category_code(column, codes, default))


def assemble_features(df: DataFrame, columns: Sequence[Column | str]) -> DataFrame:
    """Assemble numeric columns, in order, into the `features` array."""
    return df.withColumn("features", F.array(*columns).cast("array<double>"))


def is_class_label(label_col: str) -> Column:
    return F.isnotnull(label_col) & F.col(label_col).isin(0.0, 1.0)


def token_status() -> Column:
    return first_failed_check(
        null_packed=F.isnull("packed"), bad_label=~is_class_label("label")
    )


def dense_status(width: int = len(DENSE_FEATURES)) -> Column:
    return first_failed_check(
        **_packed_error_conditions(width), bad_label=~text.is_finite("label")
    )


def point_status(width: int = len(POINT_FEATURES)) -> Column:
    return first_failed_check(**_packed_error_conditions(width))


def profile_status() -> Column:
    return first_failed_check(
        null_code=reduce(or_, (F.isnull(code) for code in PROFILE_CODES)),
        not_number=reduce(
            or_, (~text.is_number(F.col(code)) for code in PROFILE_CODES)
        ),
    )


def filter_token_examples(df: DataFrame) -> DataFrame:
    """Keep rows with non-null `packed`, which a logistic model can score regardless of label."""
    return df.filter(F.isnotnull("packed"))


def parse_tokens(df: DataFrame) -> DataFrame:
    """Apply `filter_token_examples` and add a `tokens` array of distinct feature names."""
    return filter_token_examples(df).withColumn(
        "tokens", text.parse_feature_names("packed")
    )


def parse_labelled_tokens(df: DataFrame, strict: bool = False) -> DataFrame:
    """Return the valid training examples for a logistic model."""
    return filter_valid_rows(df, token_status(), strict)


def parse_dense(df: DataFrame, names: Sequence[str] = DENSE_FEATURES) -> DataFrame:
    """Add `status` and one column per feature. Label and features are null for invalid rows."""
    is_valid = F.col("status") == OK
    numbers = F.when(is_valid, text.parse_leading_numbers(F.col("packed"), len(names)))
    validated_df = df.withColumn("status", dense_status(len(names))).withColumns(
        {"label": F.when(is_valid, F.col("label")), "features": numbers}
    )
    return array_to_columns(validated_df, "features", names).drop("features")


def parse_points(
    df: DataFrame, width: int = len(POINT_FEATURES), strict: bool = False
) -> DataFrame:
    """Keep rows whose `packed` starts with `width` numbers and parse those into `features`."""
    return _unpack_features(filter_valid_rows(df, point_status(width), strict), width)


def parse_dense_examples(df: DataFrame, width: int = len(DENSE_FEATURES)) -> DataFrame:
    """Return the rows a linear model can score, regardless of label, with parsed `features`."""
    return parse_points(df, width)


def parse_labelled_dense(
    df: DataFrame, width: int = len(DENSE_FEATURES), strict: bool = False
) -> DataFrame:
    """Return the valid training examples for a linear model, with parsed `features`."""
    return _unpack_features(filter_valid_rows(df, dense_status(width), strict), width)


def encode_profiles(profiles: DataFrame, strict: bool = False) -> DataFrame:
    """Keep profiles whose five codes are numeric and assemble the six-element `features` array."""
    codes = (F.col(code).try_cast("double") for code in PROFILE_CODES)
    valid_df = filter_valid_rows(profiles, profile_status(), strict)
    return assemble_features(valid_df, [_category_code("sex", SEX_CODES, 0.0), *codes])


def labelled_by_response(profiles: DataFrame) -> DataFrame:
    """Rename `responded` to `label` and keep the profiles where it is 0 or 1."""
    return profiles.withColumnRenamed("responded", "label").filter(
        is_class_label("label")
    )


def labelled_by_spend(profiles: DataFrame) -> DataFrame:
    """Rename `spend` to `label` and keep the profiles where it is finite."""
    return profiles.withColumnRenamed("spend", "label").filter(text.is_finite("label"))


def array_to_columns(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Add one named column per element of an array column."""
    return df.withColumns(
        {name: F.get(column, index) for index, name in enumerate(names)}
    )


def _category_code(column: str, codes: Mapping[str, float], default: float) -> Column:
    matches = (
        F.when(F.col(column) == value, float(code)) for value, code in codes.items()
    )
    return F.coalesce(*matches, F.lit(float(default)))


def _packed_error_conditions(width: int) -> dict[str, Column]:
    packed = F.col("packed")
    return {
        "null_packed": packed.isNull(),
        "too_short": ~packed.rlike(rf"\A(?:[^,]*+,){{{width - 1}}}+"),
        "not_number": ~text.starts_with_numbers(packed, width),
    }


def _unpack_features(df: DataFrame, width: int) -> DataFrame:
    return df.withColumn(
        "features", text.parse_leading_numbers(F.col("packed"), width)
    ).drop("packed")
