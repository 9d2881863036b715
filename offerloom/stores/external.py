"""External offer stores: a Redis-compatible cache and a JDBC database table.

Both are written from the executors, and completed writes are skipped on retry. Neither can commit
atomically with Spark, so retrying a partial write may duplicate some offers. Cache writes are
idempotent; the table must deduplicate rows on ``topic_partition`` and ``msg_offset``.
"""

from __future__ import annotations

import json
from abc import ABC, abstractmethod
from collections.abc import Callable, Iterator
from contextlib import closing
from dataclasses import dataclass, field, replace
from itertools import islice
from typing import Any

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col

from offerloom.schema import MESSAGE_SCHEMA, MESSAGE_ID, STORED_OFFER_SCHEMA
from offerloom.stores.folder import Folder
from offerloom.stores.offers import OfferStores, latest_cache_entries

VERSION_PREFIX = "version:"

_TABLE_SCHEMA = STORED_OFFER_SCHEMA | {
    name: MESSAGE_SCHEMA[name] for name in MESSAGE_ID
}
_STANDARD_TYPES = {
    "int": "INTEGER",
    "bigint": "BIGINT",
    "float": "REAL",
    "timestamp": "TIMESTAMP",
}
_CLICKHOUSE_TYPES = {
    "int": "Int32",
    "bigint": "Int64",
    "float": "Float32",
    "timestamp": "DateTime",
}
_CLICKHOUSE_ENGINE_CLAUSE = (
    " ENGINE = ReplacingMergeTree ORDER BY (user_id, topic_partition, msg_offset)"
)


@dataclass(frozen=True)
class _ExternalStore(ABC):
    """A store that cannot track completed writes itself and uses marker files in ``receipts``."""

    receipts: Folder

    def write(self, rows: DataFrame, write_id: str) -> bool:
        """Write ``rows``, or return False if ``write_id`` has already completed."""
        if (self.receipts / write_id).exists():
            return False
        self._send(rows)
        self.receipts.write_note(write_id, "")
        return True

    @abstractmethod
    def _send(self, rows: DataFrame) -> None:
        """Deliver every row at least once."""


@dataclass(frozen=True)
class KeyValueCache(_ExternalStore):
    """A cache accessed through a ``redis``-compatible client, which ``connect`` opens per task.

    Keeps each user's latest offer in log order, regardless of batch order. Each entry's version is
    stored under its key prefixed with ``VERSION_PREFIX``. The entry and its version are updated in
    one optimistic transaction, which is retried on a concurrent write.
    """

    connect: Callable[[], Any]
    entries_per_request: int = 1_000

    @classmethod
    def redis(cls, receipts: Folder, url: str) -> KeyValueCache:
        """Create a cache for a ``redis://`` URL. Requires the ``redis`` package on the executors."""

        def connect() -> Any:
            try:
                import redis
            except ImportError as error:
                raise ImportError(
                    "install the redis package on the executors"
                ) from error
            return redis.Redis.from_url(url)

        return cls(receipts, connect)

    def _send(self, rows: DataFrame) -> None:
        connect = self.connect
        batch_size = self.entries_per_request

        def set_if_newer(client: Any, batch: list[Row]) -> None:
            version_keys = [VERSION_PREFIX + entry.cache_key for entry in batch]

            def compare_and_set(pipeline: Any) -> None:
                updates = {}
                for entry, version_key, stored_version in zip(
                    batch, version_keys, pipeline.mget(version_keys)
                ):
                    if (
                        stored_version is None
                        or json.loads(stored_version) < entry.version
                    ):
                        updates[entry.cache_key] = entry.cache_value
                        updates[version_key] = json.dumps(entry.version)
                pipeline.multi()
                if updates:
                    pipeline.mset(updates)

            client.transaction(compare_and_set, *version_keys)

        def write_partition(entries: Iterator[Row]) -> None:
            if batch := list(islice(entries, batch_size)):
                with closing(connect()) as client:
                    while batch:
                        set_if_newer(client, batch)
                        batch = list(islice(entries, batch_size))

        latest_cache_entries(rows).foreachPartition(write_partition)


@dataclass(frozen=True)
class JdbcOfferTable(_ExternalStore):
    """An offer table in a database. ``options`` are passed to Spark's JDBC data source."""

    url: str
    name: str
    options: dict[str, str] = field(default_factory=dict)

    def definition(self) -> str:
        """Return the ``CREATE TABLE IF NOT EXISTS`` statement, using narrow column types."""
        sql_types = _CLICKHOUSE_TYPES if self._is_clickhouse else _STANDARD_TYPES
        columns = {
            name: sql_types[data_type] for name, data_type in _TABLE_SCHEMA.items()
        }
        if self._is_clickhouse:
            columns["user_id"] = "UInt32"
        columns_ddl = ", ".join(
            f"{name} {data_type} NOT NULL" for name, data_type in columns.items()
        )
        engine = _CLICKHOUSE_ENGINE_CLAUSE if self._is_clickhouse else ""
        return f"CREATE TABLE IF NOT EXISTS {self.name} ({columns_ddl}){engine}"

    def create(self, spark: SparkSession) -> None:
        """Execute the ``definition`` DDL, which Spark can only run as a query's session init statement."""
        read_options = {
            "url": self.url,
            "sessionInitStatement": self.definition(),
        } | self.options
        spark.read.load(
            format="jdbc", query="SELECT 1 AS ready", **read_options
        ).collect()

    def write_options(self) -> dict[str, str]:
        """Return the options for Spark's JDBC writer; ``options`` overrides the defaults."""
        options = {"url": self.url, "dbtable": self.name, "batchsize": "100000"}
        if self._is_clickhouse:
            options["isolationLevel"] = "NONE"
        return options | self.options

    @staticmethod
    def table_rows(offers: DataFrame) -> DataFrame:
        """Cast offers to the table's narrow types and sort each partition by user."""
        typed_columns = [
            col(name).cast(data_type) for name, data_type in _TABLE_SCHEMA.items()
        ]
        return offers.select(*typed_columns).sortWithinPartitions("user_id")

    @property
    def _is_clickhouse(self) -> bool:
        return self.url.startswith(("jdbc:clickhouse:", "jdbc:ch:"))

    def _send(self, rows: DataFrame) -> None:
        self.table_rows(rows).write.save(
            format="jdbc", mode="append", **self.write_options()
        )


def open_external_stores(
    stores: OfferStores,
    cache_url: str | None = None,
    table_url: str | None = None,
    table_name: str | None = None,
) -> OfferStores:
    """Return ``stores`` with the cache and table replaced by external stores where a URL is given.

    The table is created eagerly if it does not exist, so a bad URL fails before the stream starts.
    """
    marker_dir = stores.journal.folder / "_receipts"
    if cache_url:
        stores = replace(
            stores, cache=KeyValueCache.redis(marker_dir / "cache", cache_url)
        )
    if table_url:
        table = JdbcOfferTable(marker_dir / "table", table_url, table_name or "offers")
        table.create(marker_dir.spark)
        stores = replace(stores, table=table)
    return stores
