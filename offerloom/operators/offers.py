"""Validation, deduplication, versioning and text rendering of scored offers."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    lit,
    unix_micros,
    when,
)

from offerloom.functions.numbers import exceeds, fits_float
from offerloom.operators.keyed import latest_per_key
from offerloom.schema import FUNCTIONS, MESSAGE_ID, PREDICTIONS, predicted

MAX_USER_ID = 2**32 - 1
SELECTION_THRESHOLD = 0.5
WORDING_KEYS = (*FUNCTIONS, "prefix", "none")

# Insert timestamps have one-second precision, so the predictions act as a tiebreaker.
STORED_ORDER = ("inserted_at", *PREDICTIONS)

_SEPARATOR = ", "


def deduplicate_pending_offers(pending_df: DataFrame) -> DataFrame:
    """Drop duplicate deliveries of pending offers by ``offer_seq``."""
    return pending_df.dropDuplicates(["offer_seq"])


def storage_rejection_reason() -> Column:
    """Return why an offer cannot be stored (``bad_id``, ``bad_prediction``), or null if valid."""
    reason = when(~col("user_id").between(0, MAX_USER_ID), "bad_id")
    for name in PREDICTIONS:
        reason = reason.when(~fits_float(col(name)), "bad_prediction")
    return reason


def log_version() -> Column:
    """Return an offer's cache version, based on its message's position in log order.

    It is always greater than a ``pending_version``, so a queued offer never overwrites one
    produced from the live topic.
    """
    return array(unix_micros("arrived_at"), *MESSAGE_ID)


def pending_version() -> Column:
    """Return a pending offer's cache version, based on write order."""
    return array("batch_id", "offer_seq")


def latest_offers(stored_df: DataFrame) -> DataFrame:
    """Return the most recently inserted offer for each user."""
    return latest_per_key(stored_df, ["user_id"], STORED_ORDER)


def deduplicate_stored_offers(stored_df: DataFrame) -> DataFrame:
    """Deduplicate offers per user, adding the row count and the first and last insert times."""
    return stored_df.groupBy("user_id", *PREDICTIONS).agg(
        count("*").alias("copies"),
        F.min("inserted_at").alias("first_inserted_at"),
        F.max("inserted_at").alias("last_inserted_at"),
    )


def is_selected(function: str) -> Column:
    """Return whether the prediction for ``function`` exceeds the selection threshold."""
    return exceeds(col(predicted(function)), SELECTION_THRESHOLD)


def read_wording(offer_texts_df: DataFrame) -> dict[str, str]:
    """Collect the eight texts required to render an offer, keyed by ``text_key``."""
    required_df = offer_texts_df.where(col("text_key").isin(*WORDING_KEYS))
    wording = dict(required_df.select("text_key", "wording").collect())
    missing_keys = [key for key in WORDING_KEYS if wording.get(key) is None]
    if missing_keys:
        raise ValueError(f"the offer texts lack {missing_keys}")
    return wording


def with_function_slots(offers_df: DataFrame, wording: Mapping[str, str]) -> DataFrame:
    """Add a text column per function, empty unless selected, and the concatenation of all six."""
    slots = {
        name: when(is_selected(name), wording[name]).otherwise("") for name in FUNCTIONS
    }
    concatenated = concat_ws(_SEPARATOR, *FUNCTIONS)
    return offers_df.withColumns(slots).withColumn("selected_functions", concatenated)


def with_description(offers_df: DataFrame, wording: Mapping[str, str]) -> DataFrame:
    """Add ``selected_functions`` and ``tariff_description``, the sentence that the user reads."""
    selected = [when(is_selected(name), wording[name]) for name in FUNCTIONS]
    fallback = when(coalesce(*selected).isNull(), wording["none"])
    description = concat(
        lit(wording["prefix"]), fallback.otherwise(col("selected_functions"))
    )
    return offers_df.withColumn(
        "selected_functions", concat_ws(_SEPARATOR, *selected)
    ).withColumn("tariff_description", description)
