"""Skew-aware joins, windows and aggregations by key.

Joins and windows first estimate which keys have more rows than ``spark.offerloom.hotKeyRows``.
These hot keys are split across multiple tasks, while all others use a regular join or window.
Both paths return the same rows, so the estimate affects performance but never correctness.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    flatten,
    greatest,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from offerloom.operators.reshaping import literal_rows, total
from offerloom.schema import uniform_schema
from offerloom.session import (
    BROADCAST_BYTES,
    HOT_KEY_ROWS,
    configured_limit,
    materialize,
)

# Keys outside the top N by row count hold too small a share of the rows to need splitting.
_MAX_HOT_KEYS = 10_000
# Expected sample count for a key at the hot-key threshold, giving about 10% sampling error.
_SAMPLES_PER_HOT_KEY = 100

Aggregate = Callable[[Column], Column]


@dataclass(frozen=True)
class HotKeys:
    """Hashes of the keys with too many rows for one task, and the number of tasks each needs."""

    key_hash: Column
    tasks: dict[int, int]

    @property
    def matches(self) -> Column:
        """Whether a row's key is hot."""
        return self.key_hash.isin(list(self.tasks))

    def with_tasks(self, df: DataFrame) -> DataFrame:
        """Add ``_tasks``, the task count for each row's key (1 unless the key is hot)."""
        records = [
            {"_hash": key_hash, "_tasks": tasks}
            for key_hash, tasks in self.tasks.items()
        ]
        tasks_df = literal_rows(
            df.sparkSession, records, uniform_schema(("_hash", "_tasks"), "bigint")
        )
        joined_df = df.join(broadcast(tasks_df), self.key_hash == col("_hash"), "left")
        return joined_df.drop("_hash").fillna(1, "_tasks")


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> HotKeys | None:
    """Return the estimated hot keys of ``df``, or None. Only sampled key hashes are shuffled."""
    threshold = configured_limit(df.sparkSession, HOT_KEY_ROWS)
    samples_per_task = min(threshold, _SAMPLES_PER_HOT_KEY)
    key_hash = xxhash64(*keys)
    top_keys = (
        df.select(key_hash.alias("key_hash"))
        .sample(samples_per_task / threshold, seed=0)
        .groupBy("key_hash")
        .agg(ceil(count("*") / samples_per_task).alias("tasks"))
        .where("tasks > 1")
        .orderBy(desc("tasks"))
        .take(_MAX_HOT_KEYS)
    )
    return HotKeys(key_hash, dict(top_keys)) if top_keys else None


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row per key, ordered by ``order_cols`` with nulls sorting first.

    Partial aggregation runs before the shuffle, so hot keys need no special handling.
    """
    value_cols = [name for name in df.columns if name not in (*keys, *order_cols)]
    latest_df = df.groupBy(*keys).agg(
        F.max(struct(*order_cols, *value_cols)).alias("_last")
    )
    return latest_df.select(
        *[name if name in keys else f"_last.{name}" for name in df.columns]
    )


def collect_ids_by_key(df: DataFrame, keys: Sequence[str], id_col: str) -> DataFrame:
    """Collect the ids of distinct rows into an array per key, so each key is processed once.

    Hot keys are salted into several rows to bound the array size. Explode ``id_col`` to restore
    one row per id.
    """
    df, salt = df.select(id_col, *keys), []
    if hot_keys := find_hot_keys(df, keys):
        df = hot_keys.with_tasks(df)
        salt = [pmod(xxhash64(id_col), col("_tasks"))]
    # The aggregation sorts the rows, which is much faster with a high-cardinality leading column.
    grouped = df.groupBy(xxhash64(*keys), *salt, *keys)
    return grouped.agg(flatten(collect_list(array(id_col))).alias(id_col)).select(
        id_col, *keys
    )


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    source_df: DataFrame | None = None,
) -> DataFrame:
    """Join ``df``, whose rows are distinct, to a lookup table of any size with one row per key.

    Hot-key rows are salted by a content hash, which is deterministic across task retries, and the
    matching lookup row is replicated for each salt. ``how`` is ``left`` or ``inner``. Pass the
    upstream table as ``source_df`` to detect hot keys there when it is cheaper to read than ``df``.
    """
    hot_keys = find_hot_keys(df if source_df is None else source_df, keys)
    if hot_keys is None:
        return df.join(lookup_df, list(keys), how)
    row_salt = pmod(xxhash64(*df.columns), col("_tasks"))
    all_salts = explode(sequence(lit(0), col("_tasks") - 1))
    salted_df = hot_keys.with_tasks(df).withColumn("_salt", row_salt).drop("_tasks")
    replicated_df = (
        hot_keys.with_tasks(lookup_df).withColumn("_salt", all_salts).drop("_tasks")
    )
    return salted_df.join(replicated_df, [*keys, "_salt"], how).drop("_salt")


def size_aware_lookup_join(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``lookup_df`` by broadcast if its measured size allows, else by ``lookup_join``."""
    lookup_df = materialize(lookup_df)
    size = lookup_df.agg(
        total(octet_length(to_json(struct(*lookup_df.columns))))
    ).first()[0]
    if size <= configured_limit(df.sparkSession, BROADCAST_BYTES):
        return df.join(broadcast(lookup_df), list(keys), "left")
    return lookup_join(df, lookup_df, keys)


def running_sum(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    value: Column,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the cumulative sum of ``value`` per key, including the current row.

    ``order_cols`` must be unique within each key, and ``value`` must not be null.
    """
    df = df.withColumn(output_col, value)
    hot_keys = find_hot_keys(df, keys)
    if hot_keys is None:
        return _running_aggregate(df, keys, order_cols, output_col, F.sum)

    def add_offset(local_sum: Column, offset: Column) -> Column:
        return local_sum + coalesce(offset, lit(0))

    regular_df = _running_aggregate(
        df.where(~hot_keys.matches), keys, order_cols, output_col, F.sum
    )
    return regular_df.unionByName(
        _sliced_running_aggregate(
            df.where(hot_keys.matches), keys, order_cols, output_col, F.sum, add_offset
        )
    )


def as_of_join(
    requests_df: DataFrame,
    versions_df: DataFrame,
    key: str,
    as_of_col: str,
    order_cols: Sequence[str],
) -> DataFrame:
    """Join each distinct request to the version in effect at its time, as the struct ``found``.

    The match is the latest version by ``order_cols`` that has the same key and a timestamp (the
    first of ``order_cols``) at or before ``as_of_col``. Both sides are unioned into one timeline
    per key, so a request is never paired with more than one version.
    """
    version = struct(
        *order_cols, *[name for name in versions_df.columns if name not in order_cols]
    )
    left_df = requests_df.select(
        key, col(as_of_col).alias("_at"), struct("*").alias("_request")
    )
    right_df = versions_df.select(
        key, col(order_cols[0]).alias("_at"), version.alias("found")
    )
    hot_keys = find_hot_keys(
        requests_df.select(key).union(versions_df.select(key)), [key]
    )
    timeline_df = left_df.distinct().unionByName(right_df, allowMissingColumns=True)
    # Version rows have a null _request, so they sort before requests with the same timestamp.
    timeline_order = ["_at", "_request"]

    if hot_keys is None:
        filled_df = _running_aggregate(
            timeline_df, [key], timeline_order, "found", F.max
        )
    else:
        regular_df = _running_aggregate(
            timeline_df.where(~hot_keys.matches), [key], timeline_order, "found", F.max
        )
        hot_df = timeline_df.where(hot_keys.matches).groupBy(key, *timeline_order)
        hot_df = hot_df.agg(F.max("found").alias("found"))
        filled_df = regular_df.unionByName(
            _sliced_running_aggregate(
                hot_df, [key], timeline_order, "found", F.max, greatest
            )
        )
    return filled_df.where(col("_request").isNotNull()).select("_request.*", "found")


def _running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    value_col: str,
    agg_func: Aggregate,
) -> DataFrame:
    window = (
        Window.partitionBy(*keys)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    return df.withColumn(value_col, agg_func(col(value_col)).over(window))


def _sliced_running_aggregate(
    df: DataFrame,
    keys: Sequence[str],
    order_cols: Sequence[Column | str],
    value_col: str,
    agg_func: Aggregate,
    combine_func: Callable[[Column, Column], Column],
) -> DataFrame:
    """Compute ``_running_aggregate`` in parallel for a few hot keys.

    Aggregates within each range partition, then combines with the preceding partitions' totals.
    """
    # Range boundaries are resampled on every evaluation, so the partitions must be materialized.
    repartitioned_df = df.repartitionByRange(*keys, *order_cols)
    sliced_df = materialize(
        repartitioned_df.withColumns(
            {"_slice": spark_partition_id(), "_key": struct(*keys)}
        )
    )
    totals_df = sliced_df.groupBy("_key", "_slice").agg(
        agg_func(col(value_col)).alias("_carried")
    )
    window = (
        Window.partitionBy("_key")
        .orderBy("_slice")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    # Small enough to broadcast: at most one row per partition plus one per hot key.
    offsets_df = totals_df.withColumn(
        "_carried", agg_func(col("_carried")).over(window)
    )
    return (
        _running_aggregate(
            sliced_df, ["_key", "_slice"], order_cols, value_col, agg_func
        )
        .join(broadcast(offsets_df), ["_key", "_slice"])
        .withColumn(value_col, combine_func(col(value_col), col("_carried")))
        .select(df.columns)
    )
