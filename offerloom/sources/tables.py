"""Read Parquet tables from a data directory, each stored as a ``<name>.parquet`` file or directory."""

from __future__ import annotations

import math
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from offerloom.schema import MESSAGE_ID, TABLE_SCHEMAS, to_ddl
from offerloom.session import BATCH_BYTES_PER_CORE, configured_limit
from offerloom.stores.folder import Folder

# A scan cannot split a Parquet row group, so expect about one non-empty task per this many bytes.
_BYTES_PER_SCAN_TASK = 16 * 1024 * 1024
_MIN_BYTES_PER_TASK = 64 * 1024


def table_path(data_dir: str, table_name: str) -> str:
    """Return the path of a table in ``data_dir``."""
    return f"{str(data_dir).rstrip('/')}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a table with its declared schema to avoid a schema inference job."""
    return spark.read.schema(to_ddl(TABLE_SCHEMAS[table_name])).parquet(
        table_path(data_dir, table_name)
    )


def read_repartitioned(
    spark: SparkSession,
    data_dir: str,
    table_name: str,
    partition_by: Sequence[str] = (),
) -> DataFrame:
    """Read a table with enough parallelism for parsing or scoring; see ``repartition_if_small``."""
    return repartition_if_small(
        read_table(spark, data_dir, table_name),
        table_path(data_dir, table_name),
        partition_by,
    )


def read_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all messages of the registration topic, partitioned for parsing."""
    return read_repartitioned(spark, data_dir, "registration_log", MESSAGE_ID)


def stream_parquet(
    spark: SparkSession,
    path: str,
    schema: dict[str, str],
    limits: dict[str, int] | None = None,
) -> DataFrame:
    """Stream a Parquet file, or all existing and new files under a directory, oldest first.

    ``limits`` holds the file source options that cap the micro-batch size. The default is a byte
    limit that fits comfortably in the cluster's cache.
    """
    if limits is None:
        cores = spark.sparkContext.defaultParallelism
        limits = {
            "maxBytesPerTrigger": cores * configured_limit(spark, BATCH_BYTES_PER_CORE)
        }
    reader = spark.readStream.schema(to_ddl(schema)).options(
        recursiveFileLookup=True, **limits
    )
    location = Folder(spark, path)
    if location.is_file():
        # The file source requires a directory or a glob, so turn the file name into a glob.
        path = re.sub(r"[^/]+$", lambda match: f"{{{match[0]}}}", location.path)
    return reader.parquet(str(path))


def repartition_if_small(
    df: DataFrame, path: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Repartition ``df`` if the input at ``path`` is too small for its scan to use the available cores.

    Larger inputs are returned unchanged to avoid a shuffle.
    """
    spark = df.sparkSession
    file_count, total_bytes = Folder(spark, path).files_and_bytes()
    scan_tasks = max(1, file_count, math.ceil(total_bytes / _BYTES_PER_SCAN_TASK))
    num_partitions = min(
        spark.sparkContext.defaultParallelism, total_bytes // _MIN_BYTES_PER_TASK
    )
    return (
        df.repartition(num_partitions, *partition_by)
        if num_partitions >= 2 * scan_tasks
        else df
    )
