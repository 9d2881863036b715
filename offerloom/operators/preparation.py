"""Training data preparation from raw user history: imputation, labelling and train/test splits."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    conv,
    isnull,
    lit,
    md5,
    rand,
    substring,
    when,
)

from offerloom.functions.numbers import nan_to_null
from offerloom.schema import (
    ATTRIBUTES,
    FUNCTION_COUNTERS,
    NUMERIC_ATTRIBUTES,
    NUMERIC_COLUMNS,
    TEXT_ATTRIBUTES,
    UNKNOWN_CATEGORY,
)

TRAIN_PERCENT = 80
SPLIT_SEED = 42

# Imputation value per numeric column; None if there is no data to derive one from.
FillValues = Mapping[str, float | None]


def column_means(df: DataFrame, columns: Sequence[str]) -> FillValues:
    """Compute the mean of each column in a single pass, ignoring nulls and NaNs."""
    means = [avg(nan_to_null(col(name))).alias(name) for name in columns]
    return df.agg(*means).first().asDict()


def fill_numeric_nulls(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Replace nulls and NaNs with ``fill_values``, truncated toward zero for integer columns."""
    dtypes = dict(df.dtypes)
    return df.withColumns(
        {
            name: coalesce(nan_to_null(col(name)), lit(value).cast(dtypes[name]))
            for name, value in fill_values.items()
        }
    )


def fill_text_nulls(df: DataFrame) -> DataFrame:
    """Replace null text attributes with the category ``Unknown``."""
    return df.fillna(UNKNOWN_CATEGORY, subset=TEXT_ATTRIBUTES)


def fill_attributes(df: DataFrame, fill_values: FillValues) -> DataFrame:
    """Impute all nine attributes: text with ``Unknown``, numeric with ``fill_values`` or else 0."""
    numeric_values = {name: fill_values.get(name) or 0 for name in NUMERIC_ATTRIBUTES}
    return fill_numeric_nulls(fill_text_nulls(df), numeric_values)


def null_count(columns: Sequence[str]) -> Column:
    """Count the nulls across ``columns`` in each row."""
    return reduce(add, [isnull(name).cast("int") for name in columns])


def complete_profiles(profiles_df: DataFrame) -> DataFrame:
    """Return rows with no null attributes. The predicates are pushed down to the Parquet scan."""
    return profiles_df.where(" AND ".join(f"{name} IS NOT NULL" for name in ATTRIBUTES))


def incomplete_profiles(profiles_df: DataFrame) -> DataFrame:
    """Return rows with at least one null attribute."""
    return profiles_df.where(" OR ".join(f"{name} IS NULL" for name in ATTRIBUTES))


def with_labels(history_df: DataFrame) -> DataFrame:
    """Add a 0/1 label column per function, indicating whether the user ever used it."""
    return history_df.withColumns(
        {
            function: when(col(counter_col) > 0, 1).otherwise(0)
            for function, counter_col in FUNCTION_COUNTERS.items()
        }
    )


def fill_and_label(history_df: DataFrame) -> DataFrame:
    """Impute missing values, using the input's own means for numeric columns, then add labels."""
    return with_labels(
        fill_text_nulls(
            fill_numeric_nulls(history_df, column_means(history_df, NUMERIC_COLUMNS))
        )
    )


def split_bucket(user_id: Column) -> Column:
    """Hash the user id to a deterministic bucket from 0 to 99; null for a null id."""
    digest = substring(md5(user_id.cast("string")), 1, 8)
    return (conv(digest, 16, 10).cast("bigint") % 100).cast("int")


def with_keyed_split(df: DataFrame) -> DataFrame:
    """Add ``split_bucket`` and ``split_name``, keeping all of a user's rows in the same split."""
    bucketed_df = df.withColumn("split_bucket", split_bucket(col("user_id")))
    return _with_split_name(bucketed_df, col("split_bucket") >= TRAIN_PERCENT)


def with_random_split(df: DataFrame, seed: int = SPLIT_SEED) -> DataFrame:
    """Add ``split_name``, assigned randomly and independently for each row.

    The assignment depends on row order. Apply this directly to a scan, where the order is
    deterministic across task retries, and not after a shuffle.
    """
    return _with_split_name(df, rand(seed) * 100 >= TRAIN_PERCENT)


def train_test_split(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and test sets according to ``split_name``."""
    return df.where("split_name = 'train'"), df.where("split_name = 'test'")


def _with_split_name(df: DataFrame, is_test: Column) -> DataFrame:
    return df.withColumn("split_name", when(is_test, "test").otherwise("train"))
