"""Offer stores and the writer that fans each batch out to all of them."""

from __future__ import annotations

import json
import time
import uuid
from dataclasses import dataclass
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnotnull, isnull, lit, timestamp_seconds

from offerloom.operators.cache_entries import cache_key, cache_value
from offerloom.operators.keyed import latest_per_key
from offerloom.operators.offers import (
    deduplicate_pending_offers,
    pending_version,
    storage_rejection_reason,
)
from offerloom.operators.reshaping import literal_rows
from offerloom.schema import (
    CACHE_ENTRY_SCHEMA,
    MESSAGE_SCHEMA,
    PENDING_OFFER_SCHEMA,
    STORED_OFFER_SCHEMA,
    to_ddl,
    uniform_schema,
)
from offerloom.session import run_concurrently, default_settings
from offerloom.sources.tables import table_path
from offerloom.stores.folder import Folder
from offerloom.stores.tables import AppendTable, KeyedTable

# An offer's source: either a message and the model that scored it, or the pending offer queue.
OFFER_LINEAGE_SCHEMA = {
    "topic_partition": "int",
    "msg_offset": "bigint",
    "model_name": "string",
    "batch_id": "bigint",
    "offer_seq": "bigint",
}
OFFER_ROW_SCHEMA = STORED_OFFER_SCHEMA | OFFER_LINEAGE_SCHEMA
REJECTED_MESSAGE_SCHEMA = MESSAGE_SCHEMA | {"reason": "string", "field_name": "string"}
REJECTED_OFFER_SCHEMA = PENDING_OFFER_SCHEMA | {"reason": "string"}

# Write the table last, so an offer in the table implies that the other writes have completed.
WRITE_ORDER = ("quarantine", "cache", "table")

# Let AQE coalesce cached shuffle partitions; otherwise each one becomes a file, however small.
_CACHED_PLAN_AQE_CONF = {
    "spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"
}

BATCH_REPORT_SCHEMA = {
    "write_id": "string",
    **uniform_schema(
        ("started_ms", "duration_ms", "offers", "rejected", "arrived"), "bigint"
    ),
    **uniform_schema([f"{store}_outcome" for store in WRITE_ORDER], "string"),
    **uniform_schema([f"{store}_ms" for store in WRITE_ORDER], "bigint"),
}


class Store(Protocol):
    """A sink that accepts writes identified by a write ID."""

    def write(self, rows: DataFrame, write_id: str) -> bool:
        """Write ``rows``, or return False if ``write_id`` is known to be committed already."""


class OfferTable(AppendTable):
    """An append-only table of all offers, with 32-bit predictions and insert timestamps."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: dict[str, str] = OFFER_ROW_SCHEMA,
        base: str | None = None,
    ) -> None:
        super().__init__(spark, path, layout, base)

    def write(self, rows: DataFrame, write_id: str) -> bool:
        """Append offers, sorting each file by user to enable data skipping on lookups."""
        return super().write(rows.sortWithinPartitions("user_id"), write_id)


class OfferCache(KeyedTable):
    """A keyed table holding each user's current offer as an encoded cache entry."""

    def __init__(self, spark: SparkSession, path: str, base: str | None = None) -> None:
        super().__init__(spark, path, CACHE_ENTRY_SCHEMA, ["cache_key"], base)

    def write(self, rows: DataFrame, write_id: str) -> bool:
        """Upsert offers, keeping the highest ``version`` per user regardless of write order."""
        return super().write(latest_cache_entries(rows), write_id)


def latest_cache_entries(offers: DataFrame) -> DataFrame:
    """Return the cache entry and version for each user's latest offer."""
    latest_offers = latest_per_key(
        offers.select(*STORED_OFFER_SCHEMA, "version"), ["user_id"], ["version"]
    )
    return latest_offers.select(cache_key(), cache_value(), "version")


class BatchJournal:
    """A log with one small report per batch write attempt, including failed attempts.

    Callers set ``arrived`` to the number of messages the source has received, if known. Subsequent
    reports include that count.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.folder = Folder(spark, path)
        self.arrived: int | None = None

    def record(self, report: dict[str, object]) -> None:
        """Append a report that conforms to ``BATCH_REPORT_SCHEMA``."""
        report_json = json.dumps(report | {"arrived": self.arrived})
        self.folder.write_note(
            f"{report['write_id']}-{uuid.uuid4().hex}.json", report_json
        )

    def record_range(self, write_id: str, min_seq: int, max_seq: int) -> None:
        """Record the ``offer_seq`` range of an upcoming write in the name of a marker file."""
        ranges_dir = self.folder / "_ranges"
        marker_name = f"{min_seq}_{max_seq}_{write_id}"
        if not (ranges_dir / marker_name).exists():
            ranges_dir.write_note(marker_name, "")

    def writes_outside(self, min_seq: int, max_seq: int) -> set[str]:
        """Return the IDs of writes known to have no ``offer_seq`` in ``[min_seq, max_seq]``."""
        ranges = [name.split("_", 2) for name in (self.folder / "_ranges").names()]
        overlapping_ids = {
            write_id
            for low, high, write_id in ranges
            if int(low) <= max_seq and min_seq <= int(high)
        }
        return {write_id for _, _, write_id in ranges} - overlapping_ids

    def read(self) -> DataFrame:
        """Read all recorded reports."""
        spark = self.folder.spark
        if not self.folder.exists():
            return literal_rows(spark, [], BATCH_REPORT_SCHEMA)
        return spark.read.schema(to_ddl(BATCH_REPORT_SCHEMA)).json(self.folder.path)


@dataclass(frozen=True)
class OfferStores:
    """The stores that a batch of offers is written to."""

    table: Store
    cache: Store | None
    quarantine: AppendTable
    journal: BatchJournal

    @classmethod
    def in_folder(
        cls,
        spark: SparkSession,
        path: str,
        *,
        starting_from: str | None = None,
        offers: dict[str, str] = OFFER_ROW_SCHEMA,
        rejects: dict[str, str] = REJECTED_MESSAGE_SCHEMA,
    ) -> OfferStores:
        """Open or create all stores as subdirectories of ``path``.

        The table and cache start empty, or are seeded from ``stored_offers`` and ``offer_cache`` in
        the data directory ``starting_from``. ``offers`` and ``rejects`` are the table and
        quarantine schemas.
        """
        table_base = starting_from and table_path(starting_from, "stored_offers")
        cache_base = starting_from and table_path(starting_from, "offer_cache")
        return cls(
            OfferTable(spark, f"{path}/offers", offers, table_base),
            OfferCache(spark, f"{path}/cache", cache_base),
            AppendTable(spark, f"{path}/quarantine", rejects),
            BatchJournal(spark, f"{path}/journal"),
        )

    @classmethod
    def existing(cls, spark: SparkSession, path: str) -> OfferStores:
        """Open the stores that ``in_folder`` created under ``path``."""
        offer_schema = AppendTable.layout_at(spark, f"{path}/offers")
        quarantine_schema = AppendTable.layout_at(spark, f"{path}/quarantine")
        return cls.in_folder(
            spark, path, offers=offer_schema, rejects=quarantine_schema
        )

    def write(self, batch: DataFrame, write_id: str) -> None:
        """Quarantine rows that have a ``reason`` and write the rest to the cache and table.

        The batch is computed once and shares one insert timestamp. Stores with no rows to write are
        skipped. A failed write raises so that the caller can retry the batch with the same
        ``write_id``; stores that have already committed it skip the retry.
        """
        start_time = time.time()
        report: dict[str, object] = {
            "write_id": write_id,
            "started_ms": round(start_time * 1000),
        }
        report |= {
            f"{store_name}_outcome": "not_attempted" for store_name in WRITE_ORDER
        }
        with default_settings(batch.sparkSession, _CACHED_PLAN_AQE_CONF):
            batch.persist()
        try:
            row_count, rejected_count = batch.agg(count("*"), count("reason")).first()
            report |= {"offers": row_count - rejected_count, "rejected": rejected_count}
            now = timestamp_seconds(lit(int(time.time())))
            offers = batch.where(isnull("reason")).withColumn("inserted_at", now)
            rejects = batch.where(isnotnull("reason"))
            concurrent_writes = [
                partial(self._send, "quarantine", rejects, rejected_count, report),
                partial(
                    self._send, "cache", offers, row_count - rejected_count, report
                ),
            ]
            run_concurrently(batch.sparkSession, concurrent_writes)
            self._send("table", offers, row_count - rejected_count, report)
        finally:
            batch.unpersist()
            self.journal.record(report | {"duration_ms": _elapsed_ms(start_time)})

    def write_pending(self, pending_offers: DataFrame, write_id: str) -> None:
        """Write the pending offers that are not already in the table or the quarantine.

        Offers are deduplicated on ``offer_seq``, so redelivery is idempotent under any ``write_id``.
        The check only scans writes whose ``offer_seq`` range overlaps the batch's.
        """
        min_seq, max_seq = (
            pending_offers.agg(F.min("offer_seq"), F.max("offer_seq")).fillna(0).first()
        )
        self.journal.record_range(write_id, min_seq, max_seq)
        pruned_write_ids = self.journal.writes_outside(min_seq, max_seq)
        stored_seqs, quarantined_seqs = (
            table.read_writes(
                sorted(set(table.folder.names()) - pruned_write_ids)
            ).select("offer_seq")
            for table in (self.table, self.quarantine)
        )
        existing_seqs = stored_seqs.union(quarantined_seqs).where(
            col("offer_seq").between(min_seq, max_seq)
        )
        new_offers = deduplicate_pending_offers(pending_offers).join(
            existing_seqs, "offer_seq", "left_anti"
        )
        validated_offers = new_offers.withColumns(
            {"reason": storage_rejection_reason(), "version": pending_version()}
        )
        # Adding offer_seq to the sort key lets a skewed user's offers span several tasks.
        self.write(validated_offers.orderBy("user_id", "offer_seq"), write_id)

    def _send(
        self,
        store_name: str,
        rows: DataFrame,
        row_count: int,
        report: dict[str, object],
    ) -> None:
        store = getattr(self, store_name)
        if store is None:
            return
        start_time, outcome = time.time(), "failed"
        try:
            if row_count == 0:
                outcome = "nothing_to_write"
            else:
                outcome = (
                    "written"
                    if store.write(rows, report["write_id"])
                    else "already_written"
                )
        finally:
            report |= {
                f"{store_name}_outcome": outcome,
                f"{store_name}_ms": _elapsed_ms(start_time),
            }


def _elapsed_ms(start_time: float) -> int:
    return round((time.time() - start_time) * 1000)
