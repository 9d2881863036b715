"""Reconcile the cache with the offer table and backfill offers missing because of lost writes."""

from __future__ import annotations

import uuid
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    coalesce,
    col,
    collect_set,
    count,
    struct,
    when,
    zeroifnull,
)

from offerloom.operators.cache_entries import cache_key, decode_entries
from offerloom.operators.offers import STORED_ORDER, storage_rejection_reason
from offerloom.schema import PREDICTIONS, STORED_OFFER_SCHEMA
from offerloom.session import materialize
from offerloom.stores.offers import OfferCache, OfferTable

_CACHE_IS_NEWER = ("cache_only", "table_behind")
_MIN_VERSION = -(2**63)


def compare_stores(decoded_entries: DataFrame, stored_offers: DataFrame) -> DataFrame:
    """Compare cache entries with stored offers, returning one row per ``cache_key`` in either.

    ``cached`` is the cache entry and ``latest`` the user's latest stored offer, both nullable structs.
    ``table_rows`` counts the user's stored offers, and ``verdict`` indicates which side is stale.
    """
    table_summary = stored_offers.groupBy(cache_key()).agg(
        F.max(struct(*STORED_ORDER, "user_id")).alias("latest"),
        count("*").alias("table_rows"),
    )
    cache_entries = decoded_entries.select(
        "cache_key", struct(decoded_entries.drop("cache_key").columns).alias("cached")
    )
    cached, latest = col("cached"), col("latest")
    prediction_matches = [
        cached[name].cast("float") == latest[name] for name in PREDICTIONS
    ]
    sync_status = (
        when(cached.isNull(), "table_only")
        .when(~cached["readable"], "unreadable")
        .when(latest.isNull(), "cache_only")
        .when(reduce(and_, prediction_matches), "equal")
        .when(cached["inserted_at"] < latest["inserted_at"], "cache_behind")
        .when(cached["inserted_at"] > latest["inserted_at"], "table_behind")
        .otherwise("conflict")
    )
    return cache_entries.join(table_summary, "cache_key", "full").withColumns(
        {"verdict": sync_status, "table_rows": zeroifnull("table_rows")}
    )


def repair(table: OfferTable, cache: OfferCache) -> DataFrame:
    """Backfill each store with newer offers from the other; the table takes precedence on conflict.

    Copied offers keep their insert timestamp. Offers that are invalid for the table or cached under
    another user's key stay ``unresolved``. Nothing is deleted. Writes are atomic and the plan is
    derived from the current state of the stores, so an interrupted repair is safe to rerun. Stop
    serving first, since an in-flight batch would look like a lost write.

    Returns each key's ``action``, its sync status before and after, and its resulting table state.
    """

    def compare_current_state() -> DataFrame:
        return compare_stores(decode_entries(cache.read(), "version"), table.read())

    plan = materialize(_plan_repairs(compare_current_state()))
    planned_actions = plan.agg(collect_set("action")).first()[0]
    for action, store in (("table_appended", table), ("cache_set", cache)):
        if action in planned_actions:
            store.write(
                plan.where(col("action") == action), f"repair-{uuid.uuid4().hex}"
            )

    actions_by_key = plan.select("cache_key", "verdict_before", "action")
    return actions_by_key.join(compare_current_state(), "cache_key", "left").select(
        *actions_by_key.columns,
        col("verdict").alias("verdict_after"),
        "table_rows",
        *[f"latest.{name}" for name in (*PREDICTIONS, "inserted_at")],
    )


def _plan_repairs(comparison: DataFrame) -> DataFrame:
    """Return each key's ``action``, the offer to copy and the cache ``version`` to assign it."""
    sync_status = col("verdict_before")
    is_cache_newer = sync_status.isin(*_CACHE_IS_NEWER)
    is_mismatch = sync_status != "equal"

    def select_newer_value(name: str) -> Column:
        cached_value = col("cached")[name].cast(STORED_OFFER_SCHEMA[name])
        return (
            when(is_cache_newer, cached_value)
            .when(is_mismatch, col("latest")[name])
            .alias(name)
        )

    # Use the smallest version above the current one, so any later offer still overwrites the copy.
    version = array_append(coalesce("cached.version", array()), _MIN_VERSION)
    candidates = comparison.withColumnRenamed("verdict", "verdict_before").select(
        "cache_key",
        sync_status,
        *map(select_newer_value, STORED_OFFER_SCHEMA),
        version.alias("version"),
    )
    is_valid = (
        col("cache_key").eqNullSafe(cache_key()) & storage_rejection_reason().isNull()
    )
    action = (
        when(~is_mismatch, "none")
        .when(~is_valid, "unresolved")
        .when(is_cache_newer, "table_appended")
        .otherwise("cache_set")
    )
    return candidates.withColumn("action", action)
