"""Streaming monitors for the topic: hourly volume, rejection rates and per-key message bursts.

None of them uses a watermark, so late messages are always counted.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, count_if, lit
from pyspark.sql.streaming import StreamingQuery

from offerloom.functions.times import HOUR, floor_time, to_micros, micros_between
from offerloom.operators import bursts
from offerloom.operators.registrations import classify_messages, valid_registrations
from offerloom.session import default_settings, job_dir
from offerloom.sources.topics import open_registration_topic
from offerloom.stores.tables import KeyedTable
from offerloom.streaming.runner import (
    ROCKSDB_STATE_STORE_CONFIG,
    parse_batch_id,
    start_foreach_batch,
)

BURST_GAP = timedelta(minutes=30)


def start_upserting(
    totals: DataFrame, table: KeyedTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Sync ``table`` with a streaming aggregation by upserting each batch's updated groups."""
    with default_settings(totals.sparkSession, ROCKSDB_STATE_STORE_CONFIG):
        return start_foreach_batch(
            totals, partial(_upsert, table), checkpoint, interval, "update"
        )


def hourly_registrations(messages: DataFrame) -> DataFrame:
    """Count valid messages per platform and hour of ``sent_at``, falling back to ``arrived_at``."""
    event_time = coalesce("sent_at", "arrived_at")
    delay = micros_between(event_time, col("arrived_at"))
    return (
        valid_registrations(messages)
        .groupBy(floor_time(event_time, HOUR).alias("hour_start"), "platform")
        .agg(
            count("*").alias("messages"),
            count_if(col("is_organic") == 1).alias("organic_messages"),
            count_if(delay > to_micros(HOUR)).alias("late_messages"),
        )
    )


def hourly_outcomes(messages: DataFrame) -> DataFrame:
    """Count messages per arrival hour and outcome (``valid`` or the rejection reason)."""
    hour = floor_time(col("arrived_at"), HOUR).alias("hour_start")
    outcome = coalesce("reason", lit("valid")).alias("outcome")
    return (
        classify_messages(messages)
        .groupBy(hour, outcome)
        .agg(count("*").alias("messages"))
    )


def stream_hourly_registrations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Materialize ``hourly_registrations``, updating the counts as late messages arrive."""
    totals = hourly_registrations(open_registration_topic(data_dir).stream(spark))
    return _materialize_aggregation(
        totals, ["hour_start", "platform"], job_dir(spark, "hourly", work_dir)
    )


def stream_reject_rates(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Materialize ``hourly_outcomes`` and return it with each outcome's share of its hour."""
    totals = hourly_outcomes(open_registration_topic(data_dir).stream(spark))
    folder = job_dir(spark, "outcomes", work_dir)
    outcomes = _materialize_aggregation(totals, ["hour_start", "outcome"], folder)
    hourly_total = F.sum("messages").over(Window.partitionBy("hour_start"))
    return outcomes.withColumn("hour_share", col("messages") / hourly_total)


def stream_registration_bursts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Detect bursts: sessions of two or more messages per key with no gap over ``BURST_GAP``.

    Bursts are stored in a table, and each batch updates only those its messages could extend. The
    query is therefore stateless, and even a very late message can merge adjacent bursts.
    """
    folder = job_dir(spark, "bursts", work_dir)
    table = KeyedTable(spark, f"{folder}/table", bursts.SPAN_SCHEMA, bursts.BURST_KEY)

    def write_batch(batch: DataFrame, write_id: str) -> None:
        spans = bursts.activity_spans(batch, BURST_GAP).persist()
        try:
            _upsert(
                table,
                bursts.compute_burst_upserts(table.read(), spans, BURST_GAP),
                write_id,
            )
        finally:
            spans.unpersist()

    arrivals = (
        open_registration_topic(data_dir).stream(spark).select("msg_key", "arrived_at")
    )
    start_foreach_batch(
        arrivals, write_batch, f"{folder}/checkpoint"
    ).awaitTermination()
    return table.read().where(col("messages") > 1).drop("version")


def _upsert(table: KeyedTable, changed: DataFrame, write_id: str) -> bool:
    """Upsert the changed rows, versioned by batch ID so that later batches take precedence."""
    version = array(parse_batch_id(lit(write_id)))
    return table.write(changed.withColumn("version", version), write_id)


def _materialize_aggregation(
    totals: DataFrame, key: Sequence[str], folder: str
) -> DataFrame:
    table = KeyedTable(totals.sparkSession, f"{folder}/table", dict(totals.dtypes), key)
    start_upserting(totals, table, f"{folder}/checkpoint").awaitTermination()
    return table.read().drop("version")
