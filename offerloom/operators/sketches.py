"""Approximate aggregations using mergeable sketches: single pass, shuffling only the sketches."""

from __future__ import annotations

import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    date_add,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    isnotnull,
    kll_merge_agg_double,
    kll_sketch_agg_double,
    kll_sketch_get_quantile_double,
    lit,
    sequence,
    spark_partition_id,
    try_element_at,
    when,
)

from offerloom.operators.profiling import usable_numbers
from offerloom.operators.reshaping import aggregate_measures, total, with_placeholders

# 2^15 HyperLogLog registers give distinct counts a standard error of about 0.6%.
_REGISTER_BITS = 15
# A KLL sketch of this size has a normalized rank error below 0.04% at 99% confidence.
_QUANTILE_SKETCH_SIZE = 8192
_MERGE_GROUPS = 256


def daily_distinct(
    df: DataFrame, day: Column, item_col: str, trailing_days: int
) -> DataFrame:
    """Return row counts and approximate daily and trailing-window distinct counts per ``day``.

    Days without rows are omitted. Columns: ``day``, ``rows``, ``on_day`` and ``trailing``.
    """
    daily_df = df.groupBy(day.alias("seen_on")).agg(
        count("*").alias("rows"),
        hll_sketch_agg(item_col, _REGISTER_BITS).alias("sketch"),
    )
    window_end_dates = sequence("seen_on", date_add("seen_on", trailing_days - 1))
    is_same_day = col("seen_on") == col("day")
    return (
        daily_df.withColumn("day", explode(window_end_dates))
        .groupBy("day")
        .agg(
            F.max(when(is_same_day, col("rows"))).alias("rows"),
            F.max(when(is_same_day, hll_sketch_estimate("sketch"))).alias("on_day"),
            hll_sketch_estimate(hll_union_agg("sketch")).alias("trailing"),
        )
        .where(isnotnull("rows"))
    )


def frequent_values(df: DataFrame, columns: Sequence[str], share: float) -> DataFrame:
    """Return every value with a relative frequency of at least ``share`` in its column.

    Values below ``share / 2`` are never returned. A frequent-items sketch of capacity c has a
    frequency error of at most 3.5 / c. The chosen capacity keeps that below ``share / 4``, and
    the estimates are filtered at ``0.75 * share``.
    """
    capacity = math.ceil(16 / share)
    max_values = math.ceil(2 / share)

    def build_sketch(name: str) -> Column:
        return expr(f"approx_top_k_accumulate(CAST(`{name}` AS STRING), {capacity})")

    top_k = expr(
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {capacity}), {max_values})"
    )
    return (
        _partially_merge_sketches(df, columns, build_sketch)
        .groupBy("column_name")
        .agg(top_k.alias("top"), F.sum("rows").alias("total_rows"))
        .select("column_name", inline("top").alias("value", "rows"), "total_rows")
        .where(col("rows") >= 0.75 * share * col("total_rows"))
    )


def approx_bin_edges(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Estimate equal-frequency bin edges for each column, ignoring nulls and NaNs."""

    def build_sketch(name: str) -> Column:
        return kll_sketch_agg_double(name, _QUANTILE_SKETCH_SIZE)

    sketches_df = _partially_merge_sketches(
        usable_numbers(df, columns), columns, build_sketch
    )
    merged_sketch = kll_merge_agg_double("sketch", _QUANTILE_SKETCH_SIZE)
    edges = kll_sketch_get_quantile_double(
        "sketch", lit([n / bins for n in range(1, bins)])
    )
    return (
        with_placeholders(sketches_df, "column_name", columns)
        .groupBy("column_name")
        .agg(total("rows").alias("value_count"), merged_sketch.alias("sketch"))
        .withColumn("cuts", when(col("value_count") > 0, edges))
        .withColumn("cut_no", explode(sequence(lit(1), lit(bins - 1))))
        .withColumn("cut_value", try_element_at("cuts", "cut_no"))
        .select("column_name", "cut_no", "value_count", "cut_value")
    )


def _partially_merge_sketches(
    df: DataFrame, columns: Sequence[str], build_sketch: Callable[[str], Column]
) -> DataFrame:
    """Pre-aggregate into a bounded number of sketches per ``column_name``, with ``rows`` counts.

    Two-stage aggregation avoids sending every task's sketches to a single task.
    """
    grouped = df.withColumn("_group", spark_partition_id() % _MERGE_GROUPS).groupBy(
        "_group"
    )
    measures = {
        name: {"sketch": build_sketch(name), "rows": count(name)} for name in columns
    }
    return aggregate_measures(grouped, "column_name", measures)
