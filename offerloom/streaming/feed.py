"""A fixed-rate generator of test registrations for observing a running serving job."""

from __future__ import annotations

import threading
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, lit

from offerloom.operators.registrations import serialize_profiles
from offerloom.schema import ATTRIBUTE_TYPES
from offerloom.session import job_dir
from offerloom.sources.topics import Topic
from offerloom.streaming.runner import start_foreach_batch


def publish_test_users(
    spark: SparkSession,
    topic: Topic,
    attributes: Mapping[str, object],
    num_users: int,
    per_second: int,
) -> None:
    """Publish users 1 to ``num_users`` at a fixed rate, all with the same ``attributes``."""
    source = (
        spark.readStream.format("rate-micro-batch")
        .option("rowsPerBatch", per_second)
        .load()
    )
    constants = {
        name: lit(attributes.get(name)).cast(dtype)
        for name, dtype in ATTRIBUTE_TYPES.items()
    }
    per_user_columns = {"id": col("value") + 1, "registered_at": current_timestamp()}
    profiles = source.withColumns(constants | per_user_columns)
    all_sent = threading.Event()

    def publish_batch(batch: DataFrame, write_id: str) -> None:
        to_publish = batch.where(col("id") <= num_users)
        if to_publish.isEmpty():
            all_sent.set()
        else:
            topic.publish(serialize_profiles(to_publish))

    query = start_foreach_batch(
        profiles, publish_batch, job_dir(spark, "feed"), "1 second"
    )
    try:
        while not all_sent.is_set() and not query.awaitTermination(0.2):
            pass
    finally:
        query.stop()
