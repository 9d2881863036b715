"""Helpers for starting checkpointed streaming queries.

With an ``interval`` such as ``"10 seconds"``, a query uses a processing-time trigger and runs until
stopped. Without one, it uses ``availableNow``: it processes the available data and terminates.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import substring_index
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from offerloom.session import default_settings, is_local_mode
from offerloom.stores.folder import Folder

# Takes a micro-batch and its write ID. Returns False if it skipped the batch without reading it.
BatchWriter = Callable[[DataFrame, str], bool | None]

# For state that grows with the data and must therefore be kept off the executor heap.
ROCKSDB_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_SINGLE_BATCH_TRIGGER_INTERVAL = "36500 days"
_MIN_ROWS_TO_REPARTITION = 2_000


def start_foreach_batch(
    stream_df: DataFrame,
    batch_writer: BatchWriter,
    checkpoint_dir: str,
    interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``batch_writer`` for each micro-batch.

    The write ID is stable across batch replays and differs between checkpoints, so stores can
    write idempotently even when several streams write to them.
    """
    checkpoint_folder = Folder(stream_df.sparkSession, checkpoint_dir)
    stream_id = checkpoint_folder.read_note("stream_id")
    if stream_id is None:
        stream_id = uuid.uuid4().hex[:12]
        checkpoint_folder.write_note("stream_id", stream_id)

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if batch_writer(batch_df, f"{stream_id}-{batch_id:010d}") is False:
            # Force evaluation of a skipped batch: state is only committed when it is computed.
            batch_df.write.format("noop").mode("append").save()

    writer = stream_df.writeStream.outputMode(output_mode).foreachBatch(write_batch)
    return _start(stream_df, writer, checkpoint_dir, interval)


def start_parquet_sink(
    stream_df: DataFrame, path: str, checkpoint_dir: str, interval: str | None = None
) -> StreamingQuery:
    """Append a stream to a Parquet directory, exactly once thanks to the file sink's commit log."""
    writer = stream_df.writeStream.format("parquet").option("path", path)
    return _start(stream_df, writer, checkpoint_dir, interval)


def run_to_parquet(df: DataFrame, output_dir: str) -> DataFrame:
    """Append the stream's available data to a table under ``output_dir`` and return the table."""
    start_parquet_sink(
        df, f"{output_dir}/table", f"{output_dir}/checkpoint"
    ).awaitTermination()
    return df.sparkSession.read.schema(df.schema).parquet(f"{output_dir}/table")


def run_one_batch(start_query: Callable[[str], StreamingQuery]) -> None:
    """Call ``start_query(interval)``, wait for one micro-batch to commit, then stop the query."""
    query = start_query(_SINGLE_BATCH_TRIGGER_INTERVAL)
    try:
        while not query.awaitTermination(0.05):
            status = query.status
            if not status["isTriggerActive"] and status["message"].startswith(
                "Waiting"
            ):
                break
    finally:
        query.stop()


def repartition_for_parallelism(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Repartition a micro-batch by key if it is large enough and would use at most half the cores.

    This is evaluated per batch, so a stream's initial size does not limit its later parallelism.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    partitions = df.rdd.getNumPartitions()
    if 2 * partitions > cores:
        return df
    target_partitions = min(cores, df.count() // _MIN_ROWS_TO_REPARTITION)
    return (
        df.repartition(target_partitions, *key_cols)
        if target_partitions > partitions
        else df
    )


def parse_batch_id(write_id: Column) -> Column:
    """Extract the zero-based micro-batch ID from a write ID."""
    return substring_index(write_id, "-", -1).cast("bigint")


def _start(
    stream_df: DataFrame,
    writer: DataStreamWriter,
    checkpoint_dir: str,
    interval: str | None,
) -> StreamingQuery:
    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    spark = stream_df.sparkSession
    # State partition count is fixed. Match it to the cores in local mode only; a cluster may grow.
    shuffle_conf = {
        "spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)
    }
    with default_settings(spark, shuffle_conf if is_local_mode(spark) else {}):
        return (
            writer.option("checkpointLocation", checkpoint_dir)
            .trigger(**trigger)
            .start()
        )
