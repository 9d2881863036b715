"""Jobs that ingest the training export and profile the user history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from offerloom.models.boosting import BoostingSettings
from offerloom.operators import profiling, sketches
from offerloom.schema import HISTORY_SCHEMA, NUMERIC_COLUMNS, TEXT_ATTRIBUTES
from offerloom.session import job_dir
from offerloom.sources.export_vetting import validate_export
from offerloom.sources.history_export import parse_lines, split_lines
from offerloom.sources.tables import read_repartitioned, read_table
from offerloom.stores.tables import SnapshotTable


def read_history_csv(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Load the export into a typed table. Malformed lines are flagged and keep parseable fields."""
    lines_df = read_repartitioned(spark, data_dir, "history_csv_lines", ["line_id"])
    parsed_df = parse_lines(lines_df.select("line_id", "line_text"))
    return SnapshotTable(spark, job_dir(spark, "history", work_dir)).replace(parsed_df)


def vet_export_files(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Accept export files with the expected header, quarantine the rest and report on each file."""
    lines_df = read_repartitioned(spark, data_dir, "history_csv_lines", ["line_id"])
    return validate_export(lines_df, job_dir(spark, "vetted-export", work_dir))


def infer_history_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each export column's data type from all of its values, and its role from that type."""
    fields_df = split_lines(
        read_repartitioned(spark, data_dir, "history_csv_lines", ["line_id"])
    )
    return profiling.inferred_types(fields_df.select(*HISTORY_SCHEMA))


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the nulls and NaNs in each column of the history."""
    return profiling.null_counts(read_table(spark, data_dir, "user_history"))


def describe_numeric(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for the history's ten numeric columns."""
    return profiling.numeric_summary(
        read_table(spark, data_dir, "user_history"), NUMERIC_COLUMNS
    )


def describe_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics per text attribute; its cardinality is its one-hot vector size."""
    return profiling.text_summary(
        read_table(spark, data_dir, "user_history"), TEXT_ATTRIBUTES
    )


def approx_history_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantile bin edges for each numeric column, using the tree training bin count."""
    history_df = read_table(spark, data_dir, "user_history")
    return sketches.approx_bin_edges(history_df, NUMERIC_COLUMNS, BoostingSettings.bins)
