"""Spark session setup, library configuration and shared storage for intermediate results."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

T = TypeVar("T")

# Skew threshold: maximum rows per key that a join or window processes in a single task.
HOT_KEY_ROWS = "spark.offerloom.hotKeyRows"
# Maximum size of a lookup table that is broadcast rather than shuffled.
BROADCAST_BYTES = "spark.offerloom.broadcastBytes"
# Bytes of file backlog to read in one micro-batch, per cluster core.
BATCH_BYTES_PER_CORE = "spark.offerloom.batchBytesPerCore"
# Maximum memory per process for a trained model's categories.
MODEL_BYTES = "spark.offerloom.modelBytes"
# Number of upserts after which a keyed table, such as the cache, is compacted into a snapshot.
CHANGES_PER_COMPACTION = "spark.offerloom.changesPerCompaction"

_MEGABYTE = 1024 * 1024
_DEFAULT_LIMITS = {
    HOT_KEY_ROWS: 100_000,
    BROADCAST_BYTES: 16 * _MEGABYTE,
    BATCH_BYTES_PER_CORE: 128 * _MEGABYTE,
    MODEL_BYTES: 256 * _MEGABYTE,
    CHANGES_PER_COMPACTION: 100,
}


def build_session(
    app_name: str = "offerloom", settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a session with job defaults, leaving master, memory and parallelism to the cluster."""
    defaults = {
        "spark.ui.enabled": "false",
        "spark.sql.session.timeZone": "UTC",
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
        "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
        # Recording the Python call site of every column costs several JVM calls per expression.
        "spark.python.sql.dataFrameDebugging.enabled": "false",
    }
    builder = SparkSession.builder.appName(app_name)
    return builder.config(map=defaults | (settings or {})).getOrCreate()


def configured_limit(spark: SparkSession, key: str) -> int:
    """Read a limit from the session config, falling back to the library default."""
    return int(spark.conf.get(key, str(_DEFAULT_LIMITS[key])))


@contextmanager
def default_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session runs in local mode."""
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, using it for checkpoints if none is set.

    On a cluster, set it with ``spark.checkpoint.dir``. Only local mode falls back to a
    temporary directory, which is removed when the process exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="offerloom-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def application_dir(spark: SparkSession) -> str:
    """Return this application's subdirectory of the shared directory."""
    return f"{shared_dir(spark)}/offerloom/{spark.sparkContext.applicationId}"


def job_dir(spark: SparkSession, job_name: str, work_dir: str | None = None) -> str:
    """Return ``work_dir`` if given, otherwise a unique shared directory path for this job run."""
    return work_dir or f"{application_dir(spark)}/{job_name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to the shared directory so it survives executor loss."""
    shared_dir(df.sparkSession)
    return df.checkpoint()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently, inheriting the caller's job group and tags."""
    thread_targets = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor(max_workers=16) as pool:
        return [
            future.result()
            for future in [pool.submit(action) for action in thread_targets]
        ]
