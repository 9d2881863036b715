"""End-to-end smoke test: publish to a running job, then look up every user in its stores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from offerloom.operators.cache_entries import parse_trusted_value, parse_user_id
from offerloom.operators.registrations import serialize_profiles
from offerloom.schema import PREDICTIONS
from offerloom.session import job_dir
from offerloom.sources.tables import read_table
from offerloom.sources.topics import FolderTopic
from offerloom.stores.offers import OfferStores
from offerloom.streaming.serving import serve

NUM_CHUNKS = 3

_POLLING_INTERVAL = "100 milliseconds"


def feed_serve_and_verify(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Start serving on an empty topic, publish all profiles to it, and return each user's outcome.

    Profiles are published in ``NUM_CHUNKS`` chunks, each after the previous one is processed,
    without restarting the query. A rerun in the same ``work_dir`` publishes only remaining chunks.
    """
    folder = job_dir(spark, "rehearsal", work_dir)
    topic = FolderTopic(f"{folder}/topic")
    stores = OfferStores.in_folder(spark, folder)
    num_published = len(topic.table(spark).folder.names())
    profiles = read_table(spark, data_dir, "user_profiles")
    chunk_id = pmod(xxhash64("id"), lit(NUM_CHUNKS))

    query = serve(spark, topic, data_dir, stores, folder, interval=_POLLING_INTERVAL)
    try:
        query.processAllAvailable()
        for i in range(num_published, NUM_CHUNKS):
            topic.publish(serialize_profiles(profiles.where(chunk_id == i)))
            query.processAllAvailable()
    finally:
        query.stop()
    return get_user_outcomes(profiles.select("id"), stores)


def get_user_outcomes(users: DataFrame, stores: OfferStores) -> DataFrame:
    """Look up ``users`` by ``id`` in the offer table, cache and quarantine.

    Assumes one registration per user. ``outcome`` is the rejection reason if the message was
    quarantined, ``served`` if the user is in both the table and the cache, and ``lost`` otherwise.
    """
    offers_by_user = stores.table.read().groupBy(col("user_id").alias("id"))
    offer_summary = offers_by_user.agg(
        count("*").alias("table_rows"),
        *[F.max(name).alias(name) for name in PREDICTIONS],
    )
    cached_costs = stores.cache.read().select(
        parse_user_id(col("cache_key")).alias("id"),
        parse_trusted_value(col("cache_value"))["predicted_cost"].alias("cached_cost"),
    )
    rejected_by_user = stores.quarantine.read().groupBy(
        parse_user_id(col("msg_key")).alias("id")
    )
    rejection_reasons = rejected_by_user.agg(F.min("reason").alias("reason"))

    is_cached = isnotnull("cached_cost")
    # A parsed ID always fits in 32 bits, so the table can only reject it for being negative.
    outcome = (
        when(col("reason") == "bad_id", "negative_id")
        .when(isnotnull("reason"), col("reason"))
        .when(isnotnull("table_rows") & is_cached, "served")
        .otherwise("lost")
    )
    for lookup in (offer_summary, cached_costs, rejection_reasons):
        users = users.join(lookup, "id", "left")
    return users.select(
        "id",
        outcome.alias("outcome"),
        zeroifnull("table_rows").alias("table_rows"),
        is_cached.alias("cached"),
        *PREDICTIONS,
        "cached_cost",
    )
