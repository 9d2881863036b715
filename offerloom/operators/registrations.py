"""Serialization, parsing and schema auditing of registration messages.

A message is a JSON envelope whose ``payload`` is an object or a string-encoded object. Parsing
supports batch and streaming DataFrames, requires no shuffle and never fails on a malformed message.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    from_json,
    isnotnull,
    isnull,
    length,
    lit,
    struct,
    to_json,
    trim,
    when,
)

from offerloom.functions import strict_json
from offerloom.functions.evaluation import pushdown_barrier
from offerloom.functions.numbers import parse_number
from offerloom.functions.times import SENDER_TIME_FORMAT, parse_sender_time
from offerloom.operators.keyed import latest_per_key
from offerloom.operators.preparation import FillValues, fill_attributes
from offerloom.schema import (
    ATTRIBUTE_TYPES,
    ATTRIBUTES,
    LOG_ORDER,
    MESSAGE_ID,
    NUMERIC_ATTRIBUTES,
    TEXT_ATTRIBUTES,
    to_ddl,
    uniform_schema,
)

REQUIRED_FIELDS = ("user_id", *ATTRIBUTES)
ENVELOPE_SCHEMA = {"payload": "string"}
PAYLOAD_SCHEMA = {"user_id": "string", **ATTRIBUTE_TYPES, "timestamp": "string"}


def serialize_profiles(profiles_df: DataFrame) -> DataFrame:
    """Serialize profiles to ``msg_key`` and ``msg_value``; missing attributes become JSON nulls."""
    key = col("id").cast("string")
    envelope = struct(
        struct(lit("string").alias("type"), lit(False).alias("optional")).alias(
            "schema"
        ),
        struct(
            key.alias("user_id"), *ATTRIBUTES, col("registered_at").alias("timestamp")
        ).alias("payload"),
    )
    options = {
        "ignoreNullFields": "false",
        "timeZone": "UTC",
        "timestampFormat": SENDER_TIME_FORMAT,
    }
    value = to_json(envelope, options).cast("binary")
    return profiles_df.select(key.alias("msg_key"), value.alias("msg_value"))


def deserialize_payload(msg_value: Column) -> Column:
    """Parse the payload of a ``serialize_profiles`` message into a struct, without validation."""
    return from_json(
        msg_value.cast("string"), f"payload struct<{to_ddl(PAYLOAD_SCHEMA)}>"
    )["payload"]


def classify_messages(messages_df: DataFrame) -> DataFrame:
    """Parse and validate each message, adding its registration fields and any rejection reason.

    New columns: ``user_id``, the nine attributes, ``sent_at``, ``reason`` (null for a valid
    message) and ``field_name`` (the first failing field, for field-level errors).
    """
    steps, typed_fields, result_cols = _classifier_expressions(messages_df.sparkSession)
    parsed_df = messages_df
    for step in steps:
        parsed_df = parsed_df.withColumns(step)
    typed_df = parsed_df.select(*messages_df.columns, typed_fields)
    return typed_df.select(*messages_df.columns, *REQUIRED_FIELDS, *result_cols)


def impute_incomplete_messages(
    classified_df: DataFrame, fill_values: FillValues
) -> DataFrame:
    """Impute missing and invalid attributes of classified messages, as in training.

    Only messages without a valid ``user_id`` remain rejected; attributes are never the cause.
    """
    id_is_null = isnull("user_id")
    error_field = col("field_name")
    reason = when(error_field != "user_id", "bad_field").otherwise(col("reason"))
    error_cols = {
        "reason": when(id_is_null, reason),
        "field_name": when(id_is_null & error_field.isNotNull(), "user_id"),
    }
    return fill_attributes(classified_df, fill_values).withColumns(error_cols)


def valid_registrations(messages_df: DataFrame) -> DataFrame:
    """Return a typed row for each message with a valid id and all nine attributes."""
    valid_df = classify_messages(messages_df).where(isnull("reason"))
    return valid_df.select(*MESSAGE_ID, *REQUIRED_FIELDS, "sent_at", "arrived_at")


def latest_registrations(messages_df: DataFrame) -> DataFrame:
    """Return each user's latest valid registration in log order."""
    return latest_per_key(
        valid_registrations(messages_df).drop("sent_at"), ["user_id"], LOG_ORDER
    )


def envelope_variants(messages_df: DataFrame) -> DataFrame:
    """Count messages by envelope metadata, without parsing the payload."""
    text = strict_json.decode_utf8(col("msg_value"))
    schema = {"schema": "struct<type string, optional string>", "payload": "string"}
    primary, fallback = col("usual"), col("other")
    # The fallback parse handles the few messages whose schema field is not an object.
    parsed_df = messages_df.withColumn(
        "usual", strict_json.parse_object(text, schema)
    ).withColumn(
        "other", when(primary.isNull(), strict_json.parse_object(text, ENVELOPE_SCHEMA))
    )
    return parsed_df.groupBy(
        (primary.isNotNull() | fallback.isNotNull()).alias("readable"),
        coalesce(primary["schema"]["type"], lit("")).alias("schema_type"),
        coalesce(primary["schema"]["optional"], lit("")).alias("schema_optional"),
        coalesce(primary["payload"], fallback["payload"])
        .isNotNull()
        .alias("has_payload"),
    ).agg(count("*").alias("messages"), F.max("arrived_at").alias("last_seen"))


def payload_fields(messages_df: DataFrame) -> DataFrame:
    """Count payloads by field name and JSON type, including payloads that fail validation."""
    text = strict_json.decode_utf8(col("msg_value"))
    payload = strict_json.parse_object(text, ENVELOPE_SCHEMA)["payload"]
    entry = col("entry")
    return (
        messages_df.select(
            explode(strict_json.parse_member_entries(payload)).alias("entry"),
            "arrived_at",
        )
        .groupBy(
            strict_json.entry_name(entry).alias("field_name"),
            strict_json.entry_type(entry).alias("json_type"),
        )
        .agg(count("*").alias("messages"), F.min("arrived_at").alias("first_seen"))
        .withColumn("declared", col("field_name").isin(*REQUIRED_FIELDS))
    )


@lru_cache(maxsize=1)
def _classifier_expressions(
    spark: SparkSession,
) -> tuple[list[dict[str, Column]], Column, list[Column]]:
    """Build the classifier expressions, cached per session because this takes many JVM calls."""
    return _parsing_steps(), _typed_fields(), _verdict()


def _parsing_steps() -> list[dict[str, Column]]:
    """Return ordered ``withColumns`` steps that parse the payload into ``_direct`` or ``_texts``.

    Most messages have a well-typed payload object and are parsed in a single pass. The rest fall
    back to parsing the envelope and payload separately.
    """
    text = strict_json.decode_utf8(col("msg_value"))
    looks_escaped = col("msg_value").cast("string").contains('"payload":"')
    direct_payload = strict_json.parse_object(
        text, {"payload": f"struct<{to_ddl(PAYLOAD_SCHEMA)}>"}
    )["payload"]
    payload = col("_envelope.payload")
    return [
        {"_direct": when(~looks_escaped, direct_payload)},
        {
            "_envelope": when(
                isnull("_direct"), strict_json.parse_object(text, ENVELOPE_SCHEMA)
            )
        },
        {
            "_texts": strict_json.parse_object(
                payload, uniform_schema(PAYLOAD_SCHEMA, "string")
            ),
            "_integers": strict_json.parse_integer_members(payload, NUMERIC_ATTRIBUTES),
        },
    ]


def _typed_fields() -> Column:
    """Extract the typed payload fields (null if invalid), plus ``_unreadable`` and ``_missing``."""

    def get_field(name: str, fallback_col: str = "_texts") -> Column:
        return coalesce(f"_direct.{name}", f"{fallback_col}.{name}")

    def is_missing(name: str) -> Column:
        return isnull(f"_direct.{name}") & isnull(f"_texts.{name}")

    parse_error = (
        when(isnotnull("_direct"), None)
        .when(coalesce(length("msg_value"), lit(0)) == 0, "no_value")
        .when(isnull("_envelope"), "bad_envelope")
        .when(isnull("_envelope.payload"), "no_payload")
        .when(isnull("_texts"), "bad_payload")
    )
    return pushdown_barrier(
        parse_number(trim(get_field("user_id")), "int").cast("bigint").alias("user_id"),
        *[get_field(name).alias(name) for name in (*TEXT_ATTRIBUTES, "timestamp")],
        *[get_field(name, "_integers").alias(name) for name in NUMERIC_ATTRIBUTES],
        parse_error.alias("_unreadable"),
        _first_matching_name(
            {name: is_missing(name) for name in REQUIRED_FIELDS}
        ).alias("_missing"),
    )


def _verdict() -> list[Column]:
    invalid_field = _first_matching_name(
        {name: isnull(name) for name in ("user_id", *NUMERIC_ATTRIBUTES)}
    )
    field_error = when(isnotnull("_missing"), "missing_field").when(
        invalid_field.isNotNull(), "bad_field"
    )
    return [
        parse_sender_time(col("timestamp")).alias("sent_at"),
        coalesce("_unreadable", field_error).alias("reason"),
        when(isnull("_unreadable"), coalesce("_missing", invalid_field)).alias(
            "field_name"
        ),
    ]


def _first_matching_name(conditions: dict[str, Column]) -> Column:
    return coalesce(*[when(condition, name) for name, condition in conditions.items()])
