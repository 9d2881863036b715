"""Encode and decode cache entries. The key is the user ID and the value is a flat JSON object."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    from_json,
    isnotnull,
    lit,
    replace,
    struct,
    timestamp_seconds,
    to_json,
    unix_seconds,
    when,
)

from offerloom.functions.strict_json import parse_object
from offerloom.schema import PREDICTIONS, to_ddl, uniform_schema

ENTRY_VALUE_SCHEMA = {
    "user_id": "bigint",
    **uniform_schema(PREDICTIONS, "double"),
    "inserted_datetime": "bigint",
}

# Timestamps are stored as 64-bit microseconds, so times further from the epoch would overflow.
_MAX_EPOCH_SECONDS = 2**63 // 1_000_000


def cache_key() -> Column:
    """Return the cache key column for an offer."""
    return col("user_id").cast("string").alias("cache_key")


def cache_value() -> Column:
    """Serialize an offer to its JSON cache value. Requires an ``inserted_at`` column."""
    payload = struct(
        "user_id",
        *[col(name).cast("double").alias(name) for name in PREDICTIONS],
        unix_seconds("inserted_at").alias("inserted_datetime"),
    )
    return to_json(payload).alias("cache_value")


def parse_user_id(key: Column) -> Column:
    """Parse ``key`` as a user ID. Return null for padding, leading zeros or any other format."""
    user_id = key.try_cast("bigint")
    return when(user_id.cast("string") == key, user_id)


def parse_trusted_value(value: Column) -> Column:
    """Parse a value written by ``cache_value`` into a struct, failing on malformed JSON."""
    return from_json(value, to_ddl(ENTRY_VALUE_SCHEMA), {"mode": "FAILFAST"})


def decode_entries(entries_df: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Parse untrusted entries into typed offer columns, which are null if ``readable`` is false.

    Legacy writers single-quoted field names, so single quotes are replaced with double quotes
    before parsing. ``passthrough_cols`` are returned unchanged.
    """
    entry = col("entry")
    is_valid = entry["inserted_datetime"].between(
        -_MAX_EPOCH_SECONDS, _MAX_EPOCH_SECONDS
    )
    for name in ENTRY_VALUE_SCHEMA:
        is_valid = entry[name].isNotNull() & is_valid
    normalized_json = replace("cache_value", lit("'"), lit('"'))
    parsed_df = entries_df.withColumn(
        "entry", parse_object(normalized_json, ENTRY_VALUE_SCHEMA)
    )
    return parsed_df.withColumn("entry", when(is_valid, entry)).select(
        "cache_key",
        entry.isNotNull().alias("readable"),
        *[entry[name].alias(name) for name in ("user_id", *PREDICTIONS)],
        timestamp_seconds(entry["inserted_datetime"]).alias("inserted_at"),
        *passthrough_cols,
    )


def classify_cache_changes(cache_df: DataFrame) -> DataFrame:
    """Flag and decode ``written`` entries, and return pre-existing values as ``kept_value``."""
    is_written = isnotnull("version")
    decoded_df = cache_df.withColumn(
        "entry", parse_trusted_value(when(is_written, col("cache_value")))
    )
    return decoded_df.select(
        "cache_key",
        is_written.alias("written"),
        *[f"entry.{name}" for name in PREDICTIONS],
        when(~is_written, col("cache_value")).alias("kept_value"),
        "version",
    )
