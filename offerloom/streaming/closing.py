"""Hourly registration counts, finalized by a watermark to keep streaming state bounded.

Spark silently drops rows behind the watermark, so a late-data filter runs before the aggregation.
It routes every message that could be behind the watermark to a late table and pre-aggregates the
rest. Each valid message ends up in exactly one hourly window or in the late table.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    unix_micros,
    window,
)
from pyspark.sql.streaming import StreamingQuery

from offerloom.functions.times import HOUR, floor_time, to_micros
from offerloom.operators.registrations import valid_registrations
from offerloom.operators.reshaping import total
from offerloom.schema import LOG_ORDER, to_ddl
from offerloom.session import job_dir
from offerloom.sources.tables import stream_parquet
from offerloom.stores.tables import AppendTable
from offerloom.streaming.backlog import stream_log_in_batches
from offerloom.streaming.ingest import PARSED_MESSAGE_SCHEMA
from offerloom.streaming.runner import start_foreach_batch, start_parquet_sink

ALLOWED_LATENESS = timedelta(hours=2)

_HOUR_KEY = ["hour_start", "platform"]
_HOUR_COUNT_SCHEMA = {
    "hour_start": "timestamp",
    "platform": "string",
    "messages": "bigint",
}
_ON_TIME_COUNT_SCHEMA = _HOUR_COUNT_SCHEMA | {"newest": "timestamp"}
_LATE_MESSAGE_SCHEMA = PARSED_MESSAGE_SCHEMA | {"hour_start": "timestamp"}


class WatermarkedCounts:
    """Hourly counts per platform, finalized once the stream is ``lateness`` past the window end.

    Event time is ``sent_at``, falling back to ``arrived_at`` if it is null or later than the
    arrival. This prevents one producer's clock skew from closing windows prematurely.
    """

    def __init__(self, spark: SparkSession, folder: str, lateness: timedelta) -> None:
        self._spark = spark
        self._folder = folder
        self._lateness = lateness
        self._admitted = AppendTable(spark, f"{folder}/admitted", _ON_TIME_COUNT_SCHEMA)
        self.late = AppendTable(spark, f"{folder}/late", _LATE_MESSAGE_SCHEMA)

    def start_gate(
        self, messages: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Start the query that splits valid messages into late records and on-time counts."""
        event_time = least("sent_at", "arrived_at")
        cutoff = unix_micros("hour_start") + to_micros(HOUR + self._lateness)
        max_event_time = self._advance(None, self._admitted.read())

        def route_batch(batch: DataFrame, write_id: str) -> None:
            nonlocal max_event_time
            is_late = cutoff <= greatest(unix_micros("arrived_at"), lit(max_event_time))
            on_time_groups = batch.where(~is_late).groupBy(*_HOUR_KEY)
            batch.persist()
            try:
                # Counts advance the max event time; write them last so a retry sees the same value.
                self.late.write(batch.where(is_late), write_id)
                measures = count("*").alias("messages"), F.max(event_time).alias(
                    "newest"
                )
                self._admitted.write(on_time_groups.agg(*measures), write_id)
            finally:
                batch.unpersist()
            max_event_time = self._advance(
                max_event_time, self._admitted.read_writes([write_id])
            )

        events = valid_registrations(messages).withColumn(
            "hour_start", floor_time(event_time, HOUR)
        )
        return start_foreach_batch(
            events, route_batch, f"{self._folder}/gate-checkpoint", interval
        )

    def start_closing(self, interval: str | None = None) -> StreamingQuery:
        """Sum the on-time counts and append each window once, when the watermark passes it."""
        hourly_counts = (
            stream_parquet(
                self._spark, self._admitted.folder.path, _ON_TIME_COUNT_SCHEMA
            )
            .withWatermark("newest", f"{to_micros(self._lateness)} microseconds")
            .groupBy(window("newest", "1 hour"), "platform")
            .agg(F.sum("messages").alias("messages"))
            .select(col("window.start").alias("hour_start"), "platform", "messages")
        )
        checkpoint = f"{self._folder}/closing-checkpoint"
        return start_parquet_sink(
            hourly_counts, f"{self._folder}/closed", checkpoint, interval
        )

    def closed(self) -> DataFrame:
        """Read the finalized hourly counts."""
        return self._spark.read.schema(to_ddl(_HOUR_COUNT_SCHEMA)).parquet(
            f"{self._folder}/closed"
        )

    def report(self) -> DataFrame:
        """Return the on-time count, late count and closed flag for each hour and platform."""
        finalized = self.closed().withColumnRenamed("messages", "final")
        late = self.late.read().select(*_HOUR_KEY, lit(1).alias("late"))
        return (
            self._admitted.read()
            .unionByName(finalized, allowMissingColumns=True)
            .unionByName(late, allowMissingColumns=True)
            .groupBy(*_HOUR_KEY)
            .agg(
                coalesce(F.sum("final"), total("messages")).alias("messages"),
                count("late").alias("late_messages"),
                ((count("final") > 0) | (count("messages") == 0)).alias("closed"),
            )
        )

    @staticmethod
    def _advance(prev_max: int | None, counts: DataFrame) -> int | None:
        """Return the updated max event time, which drives the watermark, in epoch microseconds."""
        return counts.agg(
            greatest(unix_micros(F.max("newest")), lit(prev_max))
        ).first()[0]


def stream_late_cutoff(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    lateness: timedelta = ALLOWED_LATENESS,
) -> DataFrame:
    """Replay the log in arrival order through ``WatermarkedCounts`` and return its report."""
    folder = job_dir(spark, "closing-counts", work_dir)
    counts = WatermarkedCounts(spark, folder, lateness)
    counts.start_gate(
        stream_log_in_batches(spark, data_dir, folder, order=LOG_ORDER)
    ).awaitTermination()
    counts.start_closing().awaitTermination()
    return counts.report()
