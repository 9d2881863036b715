"""Sessionize messages into bursts per key, using two-stage aggregation to handle hot keys."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    isnotnull,
    lit,
    timestamp_micros,
    unix_micros,
)

from offerloom.functions.times import floor_time, to_micros, micros_between
from offerloom.operators.keyed import latest_per_key

SPAN_SCHEMA = {
    "msg_key": "string",
    "first_at": "timestamp",
    "last_at": "timestamp",
    "messages": "bigint",
}
# The end time comes first so that scans of a key-sorted table can skip old bursts.
BURST_KEY = ("last_at", "msg_key")


def activity_spans(messages_df: DataFrame, gap: timedelta) -> DataFrame:
    """Aggregate messages into one span per non-null key and time bucket of length ``gap``.

    No gap within a bucket is long enough to end a burst, so burst boundaries are preserved.
    """
    message_spans_df = messages_df.where(isnotnull("msg_key")).select(
        "msg_key",
        col("arrived_at").alias("first_at"),
        col("arrived_at").alias("last_at"),
        lit(1).alias("messages"),
    )
    return _merge_by_period(message_spans_df, gap)


def merge_spans(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    """Merge each key's spans or bursts that overlap or are at most ``gap`` apart.

    Each window partition holds one row per time bucket, regardless of the key's message count.
    """
    key_window = Window.partitionBy("msg_key").orderBy("first_at")
    preceding_window = key_window.rowsBetween(Window.unboundedPreceding, -1)
    idle_micros = micros_between(
        F.max("last_at").over(preceding_window), col("first_at")
    )
    numbered_df = (
        _merge_by_period(spans_df, gap)
        .withColumn("starts_burst", idle_micros > to_micros(gap))
        .withColumn("burst_no", count_if("starts_burst").over(key_window))
    )
    return _aggregate_spans(numbered_df.groupBy("msg_key", "burst_no"))


def compute_burst_upserts(
    existing_df: DataFrame, spans_df: DataFrame, gap: timedelta
) -> DataFrame:
    """Merge new spans into existing bursts and return the rows to upsert by ``BURST_KEY``.

    A burst superseded by a longer one gets a tombstone row with 0 messages. Only bursts that
    share a key with a new span and end late enough to merge with a span are affected.
    """
    cutoff_micros = spans_df.agg(
        unix_micros(F.min("first_at")) - to_micros(gap)
    ).first()[0]
    is_recent = col("last_at") >= timestamp_micros(lit(cutoff_micros).cast("bigint"))
    recent_df = existing_df.where(is_recent & (col("messages") > 0)).select(
        *SPAN_SCHEMA
    )
    affected_df = recent_df.join(
        spans_df.select("msg_key").distinct(), "msg_key", "left_semi"
    )
    merged_df = merge_spans(affected_df.unionByName(spans_df), gap)
    tombstones_df = affected_df.withColumn("messages", lit(0))
    return latest_per_key(merged_df.unionByName(tombstones_df), BURST_KEY, ["messages"])


def _merge_by_period(spans_df: DataFrame, gap: timedelta) -> DataFrame:
    return _aggregate_spans(
        spans_df.groupBy("msg_key", floor_time(col("first_at"), gap))
    )


def _aggregate_spans(groups: GroupedData) -> DataFrame:
    return groups.agg(
        F.min("first_at").alias("first_at"),
        F.max("last_at").alias("last_at"),
        F.sum("messages").alias("messages"),
    ).select(*SPAN_SCHEMA)
