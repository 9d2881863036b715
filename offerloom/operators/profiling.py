"""Column-level data profiling. Each profile scans the table once, regardless of column count."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    get,
    isnan,
    isnotnull,
    isnull,
    lit,
    stddev_samp,
    when,
)

from offerloom.functions.numbers import parse_number, nan_to_null
from offerloom.operators.reshaping import aggregate_measures, total, with_placeholders

# The training role of each data type, ordered from the narrowest type to the widest.
COLUMN_ROLES = {
    "int": "numeric",
    "bigint": "ignored",
    "double": "numeric",
    "string": "categorical",
}


def columns_with_role(df: DataFrame, role: str) -> list[str]:
    """Return the columns whose data type maps to ``role`` (``numeric`` or ``categorical``)."""
    return [
        name for name, data_type in df.dtypes if COLUMN_ROLES.get(data_type) == role
    ]


def null_counts(df: DataFrame) -> DataFrame:
    """Count the total rows, nulls and NaNs for each column."""

    def build_counts(name: str, data_type: str) -> dict[str, Column]:
        supports_nan = data_type in ("float", "double")
        return {
            "total_rows": count("*"),
            "null_rows": count_if(isnull(name)),
            "nan_rows": (
                count_if(isnan(name)) if supports_nan else lit(0).cast("bigint")
            ),
        }

    measures = {name: build_counts(name, data_type) for name, data_type in df.dtypes}
    return aggregate_measures(df, "column_name", measures)


def numeric_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's count, mean, sample stddev, min and max, ignoring nulls and NaNs."""
    agg_funcs = {
        "value_count": count,
        "mean_value": avg,
        "std_dev": stddev_samp,
        "min_value": F.min,
        "max_value": F.max,
    }
    measures = {
        name: {alias: agg_func(name) for alias, agg_func in agg_funcs.items()}
        for name in columns
    }
    return aggregate_measures(usable_numbers(df, columns), "column_name", measures)


def text_summary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each text column's non-null count, exact distinct count, min and max."""
    values_df = df.unpivot([], list(columns), "column_name", "value").where(
        isnotnull("value")
    )
    counts_df = values_df.groupBy("column_name", "value").count()
    return (
        with_placeholders(counts_df, "column_name", columns)
        .groupBy("column_name")
        .agg(
            total("count").alias("value_count"),
            count("value").alias("distinct_values"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
        )
    )


def inferred_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits all values of each text column, and that type's role."""
    types = list(COLUMN_ROLES)
    widest_rank = len(types) - 1

    def infer_type_rank(text: Column) -> Column:
        candidate_ranks = [
            when(parse_number(text, data_type).isNotNull(), rank)
            for rank, data_type in enumerate(types[:-1])
        ]
        return coalesce(*candidate_ranks, when(text.isNotNull(), widest_rank))

    measures = {
        name: {"column_no": lit(ordinal), "width": F.max(infer_type_rank(col(name)))}
        for ordinal, name in enumerate(df.columns, start=1)
    }
    type_rank = coalesce("width", lit(widest_rank))
    return aggregate_measures(df, "column_name", measures).select(
        "column_name",
        "column_no",
        get(lit(types), type_rank).alias("inferred_type"),
        get(lit(list(COLUMN_ROLES.values())), type_rank).alias("column_role"),
    )


def usable_numbers(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` cast to double, replacing NaN with null."""
    return df.select(
        *[nan_to_null(col(name).cast("double")).alias(name) for name in columns]
    )
