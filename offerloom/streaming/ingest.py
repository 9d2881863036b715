"""Streaming ingestion from the topic into tables: raw, rate-limited, parsed and deduplicated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    current_timestamp,
    isnotnull,
    isnull,
    lit,
    octet_length,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from offerloom.operators.registrations import classify_messages, valid_registrations
from offerloom.operators.reshaping import total
from offerloom.schema import ATTRIBUTE_TYPES, MESSAGE_SCHEMA, MESSAGE_ID
from offerloom.session import default_settings, job_dir
from offerloom.sources.tables import stream_parquet, table_path
from offerloom.sources.topics import open_registration_topic
from offerloom.stores.offers import REJECTED_MESSAGE_SCHEMA
from offerloom.stores.tables import AppendTable
from offerloom.streaming.backlog import OFFSET_ORDER, stream_log_in_batches
from offerloom.streaming.runner import (
    ROCKSDB_STATE_STORE_CONFIG,
    parse_batch_id,
    run_to_parquet,
    repartition_for_parallelism,
    start_foreach_batch,
)

REGISTRATION_SCHEMA = {"user_id": "bigint", **ATTRIBUTE_TYPES, "sent_at": "timestamp"}
PARSED_MESSAGE_SCHEMA = {
    **{name: MESSAGE_SCHEMA[name] for name in MESSAGE_ID},
    **REGISTRATION_SCHEMA,
    "arrived_at": "timestamp",
}


def start_parsing(
    messages: DataFrame,
    valid_table: AppendTable,
    quarantine: AppendTable,
    checkpoint: str,
    interval: str | None = None,
) -> StreamingQuery:
    """Parse each message once and append it to either ``valid_table`` or ``quarantine``."""
    is_rejected = isnotnull("reason")
    raw_if_rejected = when(is_rejected, col("msg_value"))

    def write_batch(batch: DataFrame, write_id: str) -> None:
        classified = classify_messages(repartition_for_parallelism(batch, MESSAGE_ID))
        classified = classified.withColumn("msg_value", raw_if_rejected).persist()
        try:
            quarantine.write(classified.where(is_rejected), write_id)
            valid_table.write(classified.where(~is_rejected), write_id)
        finally:
            classified.unpersist()

    return start_foreach_batch(messages, write_batch, checkpoint, interval)


def start_deduplicating(
    rows: DataFrame, table: AppendTable, checkpoint: str, interval: str | None = None
) -> StreamingQuery:
    """Append each distinct row of a stream once, no matter how late its duplicates arrive.

    ``dropDuplicates`` would send all duplicates of a row to one task. Partial aggregation combines
    them before the shuffle instead: a row is new if it was first and last seen in the same batch.
    """
    is_new = (F.min("batch_time") == F.max("batch_time")).alias("new")
    seen = (
        rows.withColumn("batch_time", current_timestamp())
        .groupBy(*rows.columns)
        .agg(is_new)
    )
    with default_settings(rows.sparkSession, ROCKSDB_STATE_STORE_CONFIG):
        return start_foreach_batch(
            seen.where("new"), table.write, checkpoint, interval, "update"
        )


def stream_read_registrations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Ingest raw messages and return message counts, offset gaps and bytes per partition."""
    messages = stream_parquet(
        spark, table_path(data_dir, "registration_log"), MESSAGE_SCHEMA
    )
    ingested = run_to_parquet(messages, job_dir(spark, "landing", work_dir))
    first_offset = F.min("msg_offset")
    last_offset = F.max("msg_offset")
    return ingested.groupBy("topic_partition").agg(
        count("*").alias("messages"),
        first_offset.alias("first_offset"),
        last_offset.alias("last_offset"),
        (last_offset - first_offset + 1 - count("*")).alias("missing_offsets"),
        count_if(isnull("msg_value")).alias("null_values"),
        total(octet_length("msg_value")).alias("value_bytes"),
    )


def stream_rate_limit(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    batch_limit: int | None = None,
) -> DataFrame:
    """Ingest a backlog in rate-limited batches and return each message's batch number."""
    folder = job_dir(spark, "paced-landing", work_dir)
    table = AppendTable(
        spark, f"{folder}/table", MESSAGE_SCHEMA | {"batch_no": "bigint"}
    )

    def write_batch(batch: DataFrame, write_id: str) -> None:
        table.write(
            batch.withColumn("batch_no", parse_batch_id(lit(write_id))), write_id
        )

    messages = stream_log_in_batches(spark, data_dir, folder, batch_limit, OFFSET_ORDER)
    start_foreach_batch(
        messages, write_batch, f"{folder}/checkpoint"
    ).awaitTermination()
    return table.read().select(*MESSAGE_ID, "msg_key", "batch_no")


def stream_parse_registrations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Parse valid registrations into a table with send and arrival times; quarantine the rest."""
    folder = job_dir(spark, "registrations", work_dir)
    valid_table = AppendTable(spark, f"{folder}/table", PARSED_MESSAGE_SCHEMA)
    quarantine = AppendTable(spark, f"{folder}/quarantine", REJECTED_MESSAGE_SCHEMA)
    messages = open_registration_topic(data_dir).stream(spark)
    start_parsing(
        messages, valid_table, quarantine, f"{folder}/checkpoint"
    ).awaitTermination()
    return valid_table.read()


def stream_dedupe_registrations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Maintain a table of registrations, dropping duplicates caused by producer retries."""
    folder = job_dir(spark, "distinct-registrations", work_dir)
    table = AppendTable(spark, f"{folder}/table", REGISTRATION_SCHEMA)
    registrations = valid_registrations(
        open_registration_topic(data_dir).stream(spark)
    ).select(*REGISTRATION_SCHEMA)
    start_deduplicating(registrations, table, f"{folder}/checkpoint").awaitTermination()
    return table.read()
