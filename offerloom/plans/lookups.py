"""Jobs that query the offer table and the cache."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, isnotnull, lit, when

from offerloom.functions.times import utc_date
from offerloom.operators.cache_entries import cache_key, decode_entries, parse_user_id
from offerloom.operators.keyed import as_of_join, lookup_join
from offerloom.operators.offers import STORED_ORDER
from offerloom.schema import STORED_OFFER_SCHEMA
from offerloom.sources.tables import read_repartitioned, read_table


def first_stored_offer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest offer for the lowest user id, as a spot check of the table."""
    offers_df = read_table(spark, data_dir, "stored_offers")
    return offers_df.orderBy("user_id", *map(desc, STORED_ORDER)).limit(1)


def decode_cache_entries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each cache entry into a typed offer, flagging unreadable entries."""
    return decode_entries(
        read_repartitioned(spark, data_dir, "offer_cache", ["cache_key"])
    )


def lookup_cached_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the cached value for each request by exact key match."""
    lookups_df = read_table(spark, data_dir, "cache_lookups").select(
        "lookup_id", "cache_key"
    )
    cache_df = read_table(spark, data_dir, "offer_cache")
    joined_df = lookup_join(
        lookups_df.distinct(), cache_df, ["cache_key"], "left", lookups_df
    )
    is_hit = isnotnull("cache_value").alias("hit")
    return joined_df.select("lookup_id", "cache_key", is_hit, "cache_value")


def explain_cache_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cache hits and misses per day, with misses broken down by cause.

    A ``hit`` finds a readable entry. ``lost_from_cache`` covers missing or corrupt entries that a
    cache rebuild would fix, ``no_offer`` those that need a backfill, and ``bad_key`` requests whose
    key is not a valid registration user id.
    """
    # Pre-aggregate to one row per key and day so that hot keys do not skew the joins.
    request_counts_df = (
        read_table(spark, data_dir, "cache_lookups")
        .distinct()
        .groupBy("cache_key", utc_date(col("requested_at")).alias("request_date"))
        .count()
    )
    cache_df = decode_cache_entries(spark, data_dir).select("cache_key", "readable")
    stored_keys_df = (
        read_table(spark, data_dir, "stored_offers").select(cache_key()).distinct()
    )
    outcome = (
        when(col("readable"), "hit")
        .when(col("stored"), "lost_from_cache")
        .when(parse_user_id(col("cache_key")).try_cast("int") >= 0, "no_offer")
        .otherwise("bad_key")
    )
    return (
        request_counts_df.join(cache_df, "cache_key", "left")
        .join(stored_keys_df.withColumn("stored", lit(True)), "cache_key", "left")
        .groupBy("request_date", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("requests"), count("cache_key").alias("distinct_keys")
        )
    )


def lookup_offer_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's latest stored offer as of each request's timestamp."""
    user_id = parse_user_id(col("cache_key")).alias("user_id")
    lookups_df = read_table(spark, data_dir, "cache_lookups")
    requests_df = lookups_df.select("lookup_id", user_id, "requested_at")
    offers_df = read_table(spark, data_dir, "stored_offers")
    joined_df = as_of_join(
        requests_df, offers_df, "user_id", "requested_at", STORED_ORDER
    )
    is_hit = isnotnull("found").alias("hit")
    return joined_df.select(
        "lookup_id", is_hit, *[f"found.{name}" for name in STORED_OFFER_SCHEMA]
    )
