"""Jobs that write pending offers to the offer table and the cache."""

from __future__ import annotations

import uuid
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_timestamp, get, lit, when

from offerloom.operators import cache_entries
from offerloom.operators.offers import (
    deduplicate_pending_offers,
    pending_version,
    storage_rejection_reason,
)
from offerloom.schema import PREDICTIONS
from offerloom.session import job_dir
from offerloom.sources.tables import read_table, table_path
from offerloom.stores.offers import REJECTED_OFFER_SCHEMA, OfferCache, OfferStores


def narrow_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate pending offers against the table's types and downcast storable ones to float32."""
    pending = deduplicate_pending_offers(read_table(spark, data_dir, "pending_offers"))
    validated = pending.withColumn(
        "verdict", coalesce(storage_rejection_reason(), lit("storable"))
    )
    is_storable = col("verdict") == "storable"
    float_columns = [
        when(is_storable, col(name).cast("float")).alias(name) for name in PREDICTIONS
    ]
    return validated.select("offer_seq", "user_id", "verdict", *float_columns)


def append_offer_table(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Append pending offers to a table seeded from ``stored_offers`` and return the full table.

    Offers that fail storage validation are quarantined. Offers already in the table are skipped.
    """
    stores_dir = job_dir(spark, "stores", work_dir)
    stores = OfferStores.in_folder(
        spark, stores_dir, starting_from=data_dir, rejects=REJECTED_OFFER_SCHEMA
    )
    pending = read_table(spark, data_dir, "pending_offers")
    replace(stores, cache=None).write_pending(pending, uuid.uuid4().hex)
    return stores.table.read().select(
        "user_id", *PREDICTIONS, "batch_id", "inserted_at"
    )


def encode_cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the serialized cache entry and its parsed fields for each storable pending offer."""
    offers = deduplicate_pending_offers(_storable_offers(spark, data_dir))
    entries = offers.select(
        "offer_seq", cache_entries.cache_key(), cache_entries.cache_value()
    )
    parsed = entries.withColumn(
        "entry", cache_entries.parse_trusted_value(col("cache_value"))
    )
    return parsed.select(*entries.columns, "entry.*").drop("inserted_datetime")


def upsert_offer_cache(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Upsert pending offers into a cache seeded from ``offer_cache``; return each key's outcome."""
    base_path = table_path(data_dir, "offer_cache")
    cache = OfferCache(spark, job_dir(spark, "cache", work_dir), base_path)
    offers = _storable_offers(spark, data_dir).withColumn("version", pending_version())
    cache.write(offers, uuid.uuid4().hex)
    cache.compact()

    existing_keys = read_table(spark, data_dir, "offer_cache").selectExpr(
        "cache_key", "true AS had"
    )
    outcome = (
        when(~col("written"), "kept").when(col("had"), "replaced").otherwise("inserted")
    )
    return (
        cache_entries.classify_cache_changes(cache.read())
        .join(existing_keys, "cache_key", "left")
        .withColumns({"outcome": outcome, "offer_seq": get("version", 1)})
        .select("cache_key", "outcome", "offer_seq", *PREDICTIONS, "kept_value")
    )


def _storable_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    pending = read_table(spark, data_dir, "pending_offers")
    return pending.where(storage_rejection_reason().isNull()).withColumn(
        "inserted_at", current_timestamp()
    )
