"""Jobs that publish, parse and audit messages on the registration topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull

from offerloom.operators import registrations
from offerloom.schema import ATTRIBUTES, MESSAGE_ID
from offerloom.session import job_dir
from offerloom.sources.tables import read_log, read_table
from offerloom.sources.topics import FolderTopic
from offerloom.stores.offers import REJECTED_MESSAGE_SCHEMA
from offerloom.stores.tables import SnapshotTable


def publish_registrations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Publish every profile to the folder topic at ``work_dir`` and read the messages back."""
    topic = FolderTopic(job_dir(spark, "topic", work_dir))
    topic.publish(
        registrations.serialize_profiles(read_table(spark, data_dir, "user_profiles"))
    )
    messages_df = topic.table(spark).read()
    return messages_df.withColumn(
        "payload", registrations.deserialize_payload(col("msg_value"))
    ).select(
        "msg_key",
        col("msg_value").cast("string"),
        col("payload.user_id").alias("payload_user_id"),
        *[f"payload.{name}" for name in ATTRIBUTES],
        col("payload.timestamp").alias("sent_text"),
    )


def parse_registrations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse each valid message into a typed registration, without deduplicating retries."""
    valid_df = registrations.valid_registrations(read_log(spark, data_dir))
    return valid_df.select(*MESSAGE_ID, "user_id", *ATTRIBUTES)


def reject_registrations(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Quarantine invalid messages with their raw bytes and return the rejection reasons."""
    messages_df = registrations.classify_messages(read_log(spark, data_dir))
    rejected_df = messages_df.where(isnotnull("reason")).select(
        *REJECTED_MESSAGE_SCHEMA
    )
    quarantined_df = SnapshotTable(
        spark, job_dir(spark, "quarantine", work_dir)
    ).replace(rejected_df)
    return quarantined_df.select(*MESSAGE_ID, "msg_key", "reason", "field_name")


def count_envelope_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the message count and last-seen timestamp for each envelope variant."""
    return registrations.envelope_variants(read_log(spark, data_dir))


def audit_payload_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every observed payload field and JSON type to detect drift from the declared schema."""
    return registrations.payload_fields(read_log(spark, data_dir))
