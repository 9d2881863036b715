"""Jobs that impute, label and split the user history, and filter out incomplete profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if, try_divide, when

from offerloom.operators import preparation
from offerloom.operators.reshaping import aggregate_measures
from offerloom.schema import (
    ATTRIBUTES,
    FUNCTION_COUNTERS,
    LABEL_COLUMNS,
    NUMERIC_ATTRIBUTES,
    NUMERIC_COLUMNS,
    TEXT_ATTRIBUTES,
)
from offerloom.session import job_dir
from offerloom.sources.tables import read_table
from offerloom.stores.tables import SnapshotTable


def training_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the history imputed, labelled and split by user, as input for downstream jobs."""
    history_df = read_table(spark, data_dir, "user_history")
    return preparation.with_keyed_split(preparation.fill_and_label(history_df))


def training_means(spark: SparkSession, data_dir: str) -> preparation.FillValues:
    """Compute numeric attribute means on the training split, for imputation at serving time."""
    history_df = read_table(spark, data_dir, "user_history")
    train_df, _ = preparation.train_test_split(preparation.with_keyed_split(history_df))
    return preparation.column_means(train_df, NUMERIC_ATTRIBUTES)


def prepare_training_set(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the training set, partitioned by train/test split."""
    columns = ("user_id", *ATTRIBUTES, *LABEL_COLUMNS.values(), "split_name")
    table = SnapshotTable(spark, job_dir(spark, "training-set", work_dir))
    return table.replace(training_set(spark, data_dir).select(*columns), ["split_name"])


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute missing values in the history's numeric columns with the column mean."""
    history_df = read_table(spark, data_dir, "user_history").select(
        "user_id", *NUMERIC_COLUMNS
    )
    return preparation.fill_numeric_nulls(
        history_df, preparation.column_means(history_df, NUMERIC_COLUMNS)
    )


def impute_unknown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute the history's null text attributes with ``Unknown`` and count them per row."""
    imputed_count = preparation.null_count(TEXT_ATTRIBUTES).alias("filled_fields")
    history_df = read_table(spark, data_dir, "user_history")
    return preparation.fill_text_nulls(
        history_df.select("user_id", *TEXT_ATTRIBUTES, imputed_count)
    )


def function_label_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each function's positive labels before and after imputing its missing counters."""

    def build_measures(counter: Column) -> dict[str, Column]:
        raw_positives = count_if(counter > 0)
        # All nulls are imputed with the same integer, so either all become positive or none do.
        positives = raw_positives + when(
            avg(counter) >= 1, count_if(counter.isNull())
        ).otherwise(0)
        return {
            "total_rows": count("*"),
            "raw_positives": raw_positives,
            "filled_positives": positives,
            "positive_share": try_divide(positives, count("*")),
        }

    measures = {
        name: build_measures(col(counter))
        for name, counter in FUNCTION_COUNTERS.items()
    }
    return aggregate_measures(
        read_table(spark, data_dir, "user_history"), "target_name", measures
    )


def split_random(spark: SparkSession, data_dir: str) -> DataFrame:
    """Randomly assign each history row to ``train`` (80%) or ``test``, independently per row."""
    return preparation.with_random_split(read_table(spark, data_dir, "user_history"))


def split_keyed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each history row to a deterministic 80/20 split based only on the user id."""
    history_df = read_table(spark, data_dir, "user_history")
    return preparation.with_keyed_split(history_df.select("user_id"))


def drop_incomplete_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profiles that have every attribute the models require."""
    profiles_df = read_table(spark, data_dir, "user_profiles")
    return preparation.complete_profiles(profiles_df).select("id", *ATTRIBUTES)
