"""The registration topic, backed by Kafka or a directory. Both produce ``MESSAGE_SCHEMA`` rows."""

from __future__ import annotations

import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    lit,
    monotonically_increasing_id,
    pmod,
)

from offerloom.schema import MESSAGE_SCHEMA
from offerloom.sources.tables import stream_parquet, table_path
from offerloom.stores.tables import AppendTable

_PUBLISHED = "published"


@dataclass(frozen=True)
class FolderTopic:
    """A Parquet-backed topic: a dump of a broker log, or a directory that producers append to."""

    path: str
    partitions: int = 3

    def stream(self, spark: SparkSession) -> DataFrame:
        """Stream all messages, starting from the earliest."""
        return stream_parquet(spark, self.path, MESSAGE_SCHEMA)

    def table(self, spark: SparkSession) -> AppendTable:
        """Return the topic's backing table, creating it if the directory is new."""
        return AppendTable(spark, self.path, MESSAGE_SCHEMA)

    def publish(self, messages: DataFrame) -> None:
        """Append ``msg_key`` and ``msg_value`` pairs, hash-partitioned by key.

        Offsets are unique and greater than all previous ones, but not consecutive. Each write ID
        includes its first offset, so only the latest write is read to find the next offset. After
        the first publish, messages must therefore not be added to the directory in any other way.
        """
        table = self.table(messages.sparkSession)
        latest_write_ids = [
            name for name in table.folder.names() if name.startswith(f"{_PUBLISHED}-")
        ][-1:]
        previous_messages = (
            table.read_writes(latest_write_ids) if latest_write_ids else table.read()
        )
        first_offset = previous_messages.agg(F.max("msg_offset") + 1).first()[0]
        if first_offset is None:
            first_offset = (
                int(latest_write_ids[0].split("-")[1]) + 1 if latest_write_ids else 0
            )
        metadata_columns = {
            "topic_partition": pmod(F.hash("msg_key"), lit(self.partitions)),
            "msg_offset": monotonically_increasing_id() + first_offset,
            "arrived_at": current_timestamp(),
        }
        write_id = f"{_PUBLISHED}-{first_offset:019d}-{uuid.uuid4().hex}"
        table.write(messages.withColumns(metadata_columns), write_id)


@dataclass(frozen=True)
class KafkaTopic:
    """A topic on a Kafka broker. Requires the ``spark-sql-kafka`` package."""

    servers: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def read_options(
        self, tasks: int, batch_limit: int | None = None
    ) -> dict[str, str]:
        """Return source options. ``tasks`` splits offset ranges to parallelize skewed partitions."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "subscribe": self.name,
            "startingOffsets": "earliest",
            "minPartitions": str(tasks),
        }
        if batch_limit is not None:
            options["maxOffsetsPerTrigger"] = str(batch_limit)
        return options | self.options

    def stream(self, spark: SparkSession, batch_limit: int | None = None) -> DataFrame:
        """Stream from the earliest offset, with at most ``batch_limit`` messages per micro-batch."""
        options = self.read_options(spark.sparkContext.defaultParallelism, batch_limit)
        return from_kafka_records(
            spark.readStream.format("kafka").options(**options).load()
        )

    def publish(self, messages: DataFrame) -> None:
        """Publish ``msg_key`` and ``msg_value`` pairs from the executors."""
        options = {
            "kafka.bootstrap.servers": self.servers,
            "topic": self.name,
        } | self.options
        to_kafka_records(messages).write.format("kafka").options(**options).save()


Topic = FolderTopic | KafkaTopic


def open_topic(uri: str) -> Topic:
    """Open ``kafka://host:port[,host:port]/name`` as a ``KafkaTopic``, other paths as a ``FolderTopic``."""
    if uri.startswith("kafka://"):
        servers, _, topic_name = uri.removeprefix("kafka://").partition("/")
        if not servers or not topic_name:
            raise ValueError(f"expected kafka://servers/topic, got {uri}")
        return KafkaTopic(servers, topic_name)
    return FolderTopic(uri)


def open_registration_topic(data_dir: str) -> FolderTopic:
    """Open the registration log in ``data_dir`` as a source topic."""
    return FolderTopic(table_path(data_dir, "registration_log"))


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to ``MESSAGE_SCHEMA``."""
    key = col("key").cast("string")
    return records.select(key, "value", "partition", "offset", "timestamp").toDF(
        *MESSAGE_SCHEMA
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to the key and value columns that Spark's Kafka sink expects."""
    return messages.select(col("msg_key").alias("key"), col("msg_value").alias("value"))
