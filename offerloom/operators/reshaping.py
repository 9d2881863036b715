"""Helpers for computing measures in a single pass and unpivoting them into rows."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, explode, inline, lit, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from offerloom.schema import to_ddl

Measures = Mapping[str, Mapping[str, Column]]


def stack_measures(key_col: str, measures: Measures) -> Column:
    """Return a generator expression with one row per ``measures`` entry, keyed by ``key_col``."""
    return inline(_to_struct_array(key_col, measures))


def aggregate_measures(
    df: DataFrame | GroupedData, key_col: str, measures: Measures
) -> DataFrame:
    """Compute all aggregates in one pass and return one row per entry of ``measures``."""
    return df.agg(_to_struct_array(key_col, measures).alias("measured")).select(
        inline("measured")
    )


def with_placeholders(df: DataFrame, key_col: str, names: Sequence[str]) -> DataFrame:
    """Add an otherwise null row per name, so that grouping by ``key_col`` yields every name."""
    placeholders_df = df.sparkSession.range(1, numPartitions=1)
    placeholders_df = placeholders_df.select(explode(lit(list(names))).alias(key_col))
    return df.unionByName(placeholders_df, allowMissingColumns=True)


def total(count_col: Column | str) -> Column:
    """Sum ``count_col``, returning 0 instead of null when there are no values."""
    return coalesce(F.sum(count_col), lit(0))


def literal_rows(
    spark: SparkSession,
    records: Iterable[Mapping[str, object]],
    column_types: dict[str, str],
) -> DataFrame:
    """Create a small DataFrame from in-memory records; missing fields are null."""
    schema = StructType.fromDDL(to_ddl(column_types))
    table = pa.Table.from_pylist(list(records), to_arrow_schema(schema))
    return spark.createDataFrame(table, schema)


def _to_struct_array(key_col: str, measures: Measures) -> Column:
    return array(
        *[
            struct(
                lit(name).alias(key_col),
                *[expr.alias(alias) for alias, expr in exprs.items()],
            )
            for name, exprs in measures.items()
        ]
    )
