"""Jobs that check and repair the stores after restarts, outages and lost writes."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, timestamp_seconds

from offerloom.models.trees import TreeModel
from offerloom.operators import cache_entries, offers
from offerloom.operators.registrations import latest_registrations
from offerloom.plans.lookups import decode_cache_entries
from offerloom.schema import MESSAGE_ID, PREDICTIONS
from offerloom.session import job_dir
from offerloom.sources.tables import read_log, read_table
from offerloom.stores.offers import OfferCache, OfferStores
from offerloom.stores.repair import compare_stores, repair
from offerloom.stores.tables import SnapshotTable


def compact_offer_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Deduplicate each user's identical offers and rewrite the table sorted by user."""
    deduplicated = offers.deduplicate_stored_offers(
        read_table(spark, data_dir, "stored_offers")
    )
    table = SnapshotTable(spark, job_dir(spark, "compacted-offers", work_dir))
    return table.replace(deduplicated.orderBy("user_id", *PREDICTIONS))


def rebuild_offer_cache(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Rebuild the cache from each user's latest stored offer and return the decoded entries."""
    latest = offers.latest_offers(read_table(spark, data_dir, "stored_offers"))
    cache = OfferCache(spark, job_dir(spark, "cache", work_dir))
    cache.replace(latest.select(cache_entries.cache_key(), cache_entries.cache_value()))
    entries = cache.read().withColumn(
        "entry", cache_entries.parse_trusted_value(col("cache_value"))
    )
    return entries.select(
        "cache_key",
        *[col(f"entry.{name}").cast("float").alias(name) for name in PREDICTIONS],
        timestamp_seconds("entry.inserted_datetime").alias("inserted_at"),
    )


def reconcile_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each key in either store, report whether cache and table match and which is stale."""
    stored = read_table(spark, data_dir, "stored_offers")
    return compare_stores(decode_cache_entries(spark, data_dir), stored).select(
        "cache_key",
        "verdict",
        col("cached.inserted_at").alias("cache_time"),
        col("latest.inserted_at").alias("table_time"),
    )


def repair_stores(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Sync missing offers between the cache and the table and report whether they now match."""
    stores_dir = job_dir(spark, "stores", work_dir)
    stores = OfferStores.in_folder(spark, stores_dir, starting_from=data_dir)
    return repair(stores.table, stores.cache)


def backfill_missing_offers(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Score the latest registration of each user without an offer; store and return the offers."""
    stores_dir = job_dir(spark, "stores", work_dir)
    stores = OfferStores.in_folder(spark, stores_dir, starting_from=data_dir)
    served_users = stores.table.read().select("user_id").distinct()
    registrations = latest_registrations(read_log(spark, data_dir)).where(
        col("user_id") >= 0
    )
    unserved_users = registrations.join(served_users, "user_id", "left_anti")
    scored = TreeModel.load(spark, data_dir).transform(unserved_users)

    write_id = uuid.uuid4().hex
    metadata_columns = {
        "reason": offers.storage_rejection_reason(),
        "version": offers.log_version(),
    }
    stores.write(scored.withColumns(metadata_columns), write_id)
    return stores.table.read_writes([write_id]).select(
        "user_id", *MESSAGE_ID, *PREDICTIONS
    )
