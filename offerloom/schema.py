"""Column names and table schemas shared by all jobs."""

from __future__ import annotations

from collections.abc import Iterable

# User attributes from a registration, in model input order.
TEXT_ATTRIBUTES = (
    "ip_country",
    "device_country",
    "device_language",
    "platform",
    "platform_store",
    "smartphone_brand",
    "child_smartphone_brand",
)
NUMERIC_ATTRIBUTES = ("is_organic", "child_age")
ATTRIBUTES = TEXT_ATTRIBUTES + NUMERIC_ATTRIBUTES

# Maps each optional app function to its usage count column in the history.
FUNCTION_COUNTERS = {
    "function_map": "zones_place_create_cnt",
    "function_ignore_sound": "noise_sent_cnt",
    "function_listen_sound": "listen_live_cnt",
    "function_detailed_routes": "open_function_history_cnt",
    "function_sos_signal": "sos_push_cnt",
    "function_invite_second_parent": "invite_second_parent_cnt",
}
# Maps each offer amount (regression target) to its label column in the history.
AMOUNT_COLUMNS = {
    "cost": "total_payments_usd",
    "subscription": "subscription_days_amount",
}

AMOUNTS = tuple(AMOUNT_COLUMNS)
FUNCTIONS = tuple(FUNCTION_COUNTERS)
TARGETS = AMOUNTS + FUNCTIONS
LABEL_COLUMNS = {**AMOUNT_COLUMNS, **{function: function for function in FUNCTIONS}}
NUMERIC_COLUMNS = (
    *NUMERIC_ATTRIBUTES,
    *FUNCTION_COUNTERS.values(),
    *AMOUNT_COLUMNS.values(),
)

UNKNOWN_CATEGORY = "Unknown"
MESSAGE_ID = ("topic_partition", "msg_offset")
LOG_ORDER = ("arrived_at", *MESSAGE_ID)


def predicted(target: str) -> str:
    """Return the prediction column name for ``target``."""
    return f"predicted_{target}"


PREDICTIONS = tuple(predicted(target) for target in TARGETS)


def uniform_schema(names: Iterable[str], data_type: str) -> dict[str, str]:
    """Build a schema in which every column in ``names`` has type ``data_type``."""
    return dict.fromkeys(names, data_type)


def to_ddl(schema: dict[str, str]) -> str:
    """Convert a mapping of column names to Spark types into a DDL string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in schema.items())


ATTRIBUTE_TYPES = uniform_schema(TEXT_ATTRIBUTES, "string") | uniform_schema(
    NUMERIC_ATTRIBUTES, "int"
)

MESSAGE_SCHEMA = {
    "msg_key": "string",
    "msg_value": "binary",
    "topic_partition": "int",
    "msg_offset": "bigint",
    "arrived_at": "timestamp",
}

# Column order matches the CSV export.
HISTORY_SCHEMA = {
    "user_id": "bigint",
    **uniform_schema(TEXT_ATTRIBUTES[:-1], "string"),
    **uniform_schema(NUMERIC_ATTRIBUTES, "int"),
    "child_smartphone_brand": "string",
    **uniform_schema(FUNCTION_COUNTERS.values(), "int"),
    "total_payments_usd": "double",
    "subscription_days_amount": "int",
}

PROFILE_SCHEMA = {"id": "bigint", **ATTRIBUTE_TYPES, "registered_at": "timestamp"}

PENDING_OFFER_SCHEMA = {
    **uniform_schema(("offer_seq", "batch_id", "user_id"), "bigint"),
    **uniform_schema(PREDICTIONS, "double"),
    "scored_at": "timestamp",
}

STORED_OFFER_SCHEMA = {
    "user_id": "bigint",
    **uniform_schema(PREDICTIONS, "float"),
    "inserted_at": "timestamp",
}

CACHE_ENTRY_SCHEMA = {"cache_key": "string", "cache_value": "string"}

MODEL_FEATURE_SCHEMA = {
    "feature_id": "bigint",
    "attribute_name": "string",
    "category": "string",
    "std_dev": "double",
}

MODEL_NODE_SCHEMA = {
    "node_id": "bigint",
    "target_name": "string",
    "tree_no": "int",
    "node_depth": "int",
    "feature_id": "bigint",
    "threshold": "double",
    "left_id": "bigint",
    "right_id": "bigint",
    "node_value": "double",
}

TABLE_SCHEMAS = {
    "registration_log": MESSAGE_SCHEMA,
    "history_csv_lines": {
        "line_id": "bigint",
        "file_name": "string",
        "line_text": "string",
    },
    "user_history": HISTORY_SCHEMA,
    "user_profiles": PROFILE_SCHEMA,
    "pending_offers": PENDING_OFFER_SCHEMA,
    "stored_offers": STORED_OFFER_SCHEMA,
    "offer_cache": CACHE_ENTRY_SCHEMA,
    "cache_lookups": {
        "lookup_id": "bigint",
        "cache_key": "string",
        "requested_at": "timestamp",
    },
    "model_features": MODEL_FEATURE_SCHEMA,
    "model_nodes": MODEL_NODE_SCHEMA,
    "offer_texts": {"text_key": "string", "wording": "string"},
}
