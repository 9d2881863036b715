"""Rate limiting: cap the number of messages per micro-batch.

The Kafka source supports this natively. Spark's file source limits files rather than rows, so a
folder topic is first split into segment files of a known size. This is a map-only step over
bounded batches, unless a job requires ordered messages.
"""

from __future__ import annotations

import math
import re
import time
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from offerloom.schema import MESSAGE_SCHEMA
from offerloom.session import run_concurrently
from offerloom.sources.tables import read_table, stream_parquet
from offerloom.sources.topics import KafkaTopic, Topic, open_registration_topic
from offerloom.stores.folder import Folder
from offerloom.streaming.runner import start_foreach_batch

# Preserves offset order within each partition, as a broker does.
OFFSET_ORDER = ("msg_offset", "topic_partition")

_MIN_SEGMENT_ROWS = 2_000
_MAX_SEGMENT_ROWS = 2_000_000
_MAX_SEGMENTS_PER_CORE = 2
_PART_FILE_PATTERN = re.compile(r"part-(\d+)-.*-c(\d+)\.")


def read_rate_limited_stream(
    spark: SparkSession,
    topic: Topic,
    batch_limit: int | None,
    folder: str,
    interval: str | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream the topic with at most ``batch_limit`` messages per batch, in ``order`` if given.

    For a folder topic, this also starts the query that writes its segment files under ``folder``.
    """
    if batch_limit is not None and batch_limit < 1:
        raise ValueError("the batch limit must be at least 1")
    if isinstance(topic, KafkaTopic):
        return topic.stream(spark, batch_limit)
    if batch_limit is None:
        return topic.stream(spark)

    segments = Folder(spark, f"{folder}/segments")
    segment_rows = _segment_rows(segments, batch_limit)

    def write_segments(messages: DataFrame, write_id: str) -> None:
        if (segments / write_id).exists():
            return
        with segments.publishing(write_id) as staging:
            rows = messages.orderBy(*order) if order else messages
            rows.write.option("maxRecordsPerFile", segment_rows).parquet(staging.path)
            if order:
                _set_ascending_mtimes(staging)

    # Any file may contain any offsets, so ordering requires sorting the whole backlog in one batch.
    source = stream_parquet(
        spark, topic.path, MESSAGE_SCHEMA, limits={} if order else None
    )
    segment_query = start_foreach_batch(
        source, write_segments, f"{folder}/intake", interval
    )
    if interval is None:
        segment_query.awaitTermination()
    max_cacheable_segments = (
        _MAX_SEGMENTS_PER_CORE * spark.sparkContext.defaultParallelism
    )
    limits = {
        "maxFilesPerTrigger": min(batch_limit // segment_rows, max_cacheable_segments)
    }
    return stream_parquet(spark, segments.path, MESSAGE_SCHEMA, limits)


def stream_log_in_batches(
    spark: SparkSession,
    data_dir: str,
    folder: str,
    batch_limit: int | None = None,
    order: Sequence[str] = (),
) -> DataFrame:
    """Stream the registration log with a rate limit, by default a quarter of its rows per batch."""
    if batch_limit is None:
        batch_limit = max(
            1, math.ceil(read_table(spark, data_dir, "registration_log").count() / 4)
        )
    return read_rate_limited_stream(
        spark, open_registration_topic(data_dir), batch_limit, folder, order=order
    )


def _segment_rows(segments: Folder, batch_limit: int) -> int:
    """Return the max rows per segment, sized once to spread a batch across cores and persisted."""
    max_rows = segments.read_note("_segment_rows")
    if max_rows is None:
        num_cores = segments.spark.sparkContext.defaultParallelism
        num_files = min(num_cores, batch_limit // _MIN_SEGMENT_ROWS)
        max_rows = str(
            batch_limit // max(num_files, math.ceil(batch_limit / _MAX_SEGMENT_ROWS))
        )
        segments.write_note("_segment_rows", max_rows)
    if int(max_rows) > batch_limit:
        raise ValueError(
            f"this stream's segments need a batch limit of at least {max_rows}"
        )
    return int(max_rows)


def _set_ascending_mtimes(segments: Folder) -> None:
    """Set ascending modification times so that the file source reads the part files in order."""
    names = sorted(
        segments.names(),
        key=lambda name: [*map(int, _PART_FILE_PATTERN.match(name).groups())],
    )
    start_ms = time.time_ns() // 1_000_000
    tasks = [
        partial((segments / name).set_modified, ts)
        for ts, name in enumerate(names, start_ms)
    ]
    run_concurrently(segments.spark, tasks)
    # Wait so that subsequent segments get later modification times than all of these.
    time.sleep(max(0.0, (start_ms + len(names)) / 1000 - time.time()))
