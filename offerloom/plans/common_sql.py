"""Common table expressions (CTEs) shared by the DuckDB reference queries."""

from __future__ import annotations

from collections.abc import Iterable

from offerloom.schema import (
    AMOUNTS,
    ATTRIBUTES,
    FUNCTION_COUNTERS,
    FUNCTIONS,
    HISTORY_SCHEMA,
    NUMERIC_ATTRIBUTES,
    NUMERIC_COLUMNS,
    PREDICTIONS,
    TEXT_ATTRIBUTES,
)


def each(template: str, items: Iterable[str | tuple], separator: str = ", ") -> str:
    """Format ``template`` with each item and join the results with ``separator``."""
    return separator.join(
        template.format(*(item if isinstance(item, tuple) else (item,)))
        for item in items
    )


def union(template: str, items: Iterable[str | tuple]) -> str:
    """Format the query ``template`` with each item and combine the results with ``UNION ALL``."""
    return each(template, items, "\nUNION ALL ")


def utc(timestamp_expr: str) -> str:
    """Return SQL converting to a naive UTC timestamp, regardless of the connection's time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def json_object(text_expr: str) -> str:
    """Return SQL that evaluates to ``text_expr`` if it is a JSON object, and to null otherwise."""
    return f"CASE WHEN try(json_type({text_expr})) = 'OBJECT' THEN {text_expr} END"


ATTRIBUTE_LIST = ", ".join(ATTRIBUTES)
PREDICTION_LIST = ", ".join(PREDICTIONS)
FLOAT_PREDICTIONS = each("{0}::FLOAT AS {0}", PREDICTIONS)
IS_COMPLETE = each("{} IS NOT NULL", ATTRIBUTES, " AND ")
SPLIT_BUCKET = "(('0x' || left(md5(user_id::VARCHAR), 8))::BIGINT % 100)::INTEGER"
QUALIFY_LATEST_PER_USER = """QUALIFY row_number() OVER (
    PARTITION BY user_id ORDER BY arrived_at DESC, topic_partition DESC, msg_offset DESC) = 1"""

_JSON_INTEGER = """CASE WHEN json_type(payload, '$.{0}') IN ('BIGINT', 'UBIGINT')
    THEN try_cast(payload ->> '$.{0}' AS INTEGER) END AS {0}"""

# Defines payloads (all messages), outcomes (adds any rejection reason) and registrations (valid).
MESSAGES = f"""
envelopes AS (
    SELECT * REPLACE ({utc("arrived_at")} AS arrived_at),
        {json_object("try(decode(msg_value))")} AS envelope
    FROM registration_log),
payloads AS (SELECT *, {json_object("(envelope ->> '$.payload')")} AS payload FROM envelopes),
fields AS (
    SELECT *,
        try_cast(regexp_extract(payload ->> '$.user_id', '^ *([+-]?[0-9]+) *$', 1) AS INTEGER)
            ::BIGINT AS user_id,
        {each("payload ->> '$.{0}' AS {0}", TEXT_ATTRIBUTES)},
        {each(_JSON_INTEGER, NUMERIC_ATTRIBUTES)},
        CASE WHEN length(payload ->> '$.timestamp') = 20
            THEN try_strptime(payload ->> '$.timestamp', '%Y-%m-%dT%H:%M:%SZ') END AS sent_at,
        CASE {each("WHEN (payload ->> '$.{0}') IS NULL THEN '{0}'", ("user_id", *ATTRIBUTES), " ")}
            END AS missing
    FROM payloads),
outcomes AS (
    SELECT *,
        CASE {each("WHEN {0} IS NULL THEN '{0}'", ("user_id", *NUMERIC_ATTRIBUTES), " ")}
            END AS unusable,
        CASE WHEN coalesce(octet_length(msg_value), 0) = 0 THEN 'no_value'
            WHEN envelope IS NULL THEN 'bad_envelope'
            WHEN (envelope ->> '$.payload') IS NULL THEN 'no_payload'
            WHEN payload IS NULL THEN 'bad_payload'
            WHEN missing IS NOT NULL THEN 'missing_field'
            WHEN unusable IS NOT NULL THEN 'bad_field' END AS reason
    FROM fields),
registrations AS MATERIALIZED (
    SELECT topic_partition, msg_offset, user_id, {ATTRIBUTE_LIST}, sent_at, arrived_at
    FROM outcomes WHERE reason IS NULL)"""

_INTEGER_COLUMNS = [name for name in NUMERIC_COLUMNS if HISTORY_SCHEMA[name] == "int"]

TRAINING_SET = f"""
usable_history AS (
    SELECT * REPLACE (if(isnan(total_payments_usd), NULL, total_payments_usd) AS total_payments_usd)
    FROM user_history),
filled_history AS (
    SELECT user_id,
        {each("coalesce({0}, 'Unknown') AS {0}", TEXT_ATTRIBUTES)},
        {each("coalesce({0}, trunc(avg({0}) OVER ())::INTEGER) AS {0}", _INTEGER_COLUMNS)},
        coalesce(total_payments_usd, avg(total_payments_usd) OVER ()) AS total_payments_usd
    FROM usable_history),
training_set AS MATERIALIZED (
    SELECT *,
        {each("CASE WHEN {1} > 0 THEN 1 ELSE 0 END AS {0}", FUNCTION_COUNTERS.items())},
        CASE WHEN {SPLIT_BUCKET} >= 80 THEN 'test' ELSE 'train' END AS split_name
    FROM filled_history)"""

_TRAIN_SPLIT = f"user_history WHERE coalesce({SPLIT_BUCKET} < 80, true)"
_TRAINING_MEAN = f"(SELECT trunc(avg({{0}}))::INTEGER FROM {_TRAIN_SPLIT})"
FILLED_ATTRIBUTES = f"""
    {each("coalesce({0}, 'Unknown') AS {0}", TEXT_ATTRIBUTES)},
    {each("coalesce({0}, " + _TRAINING_MEAN + ", 0) AS {0}", NUMERIC_ATTRIBUTES)}"""

COMPLETE_PROFILES = f"""
complete_profiles AS (SELECT id, {ATTRIBUTE_LIST} FROM user_profiles WHERE {IS_COMPLETE})"""

LATEST_OFFERS = f"""
latest_offers AS (
    SELECT * REPLACE ({utc("inserted_at")} AS inserted_at) FROM stored_offers
    QUALIFY row_number() OVER (
        PARTITION BY user_id ORDER BY inserted_at DESC, {each("{} DESC", PREDICTIONS)}) = 1)"""

CHECKED_OFFERS = f"""
checked_offers AS (
    SELECT DISTINCT *,
        CASE WHEN user_id NOT BETWEEN 0 AND 4294967295 THEN 'bad_id'
            WHEN {each("isfinite(try_cast({} AS FLOAT))", PREDICTIONS, " AND ")} THEN 'storable'
            ELSE 'bad_prediction' END AS verdict
    FROM pending_offers),
storable_offers AS MATERIALIZED (FROM checked_offers WHERE verdict = 'storable'),
winning_offers AS (
    FROM storable_offers
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY batch_id DESC, offer_seq DESC) = 1)"""

WORDING = "(SELECT wording FROM offer_texts WHERE text_key = '{0}')"
IS_SELECTED = "coalesce(predicted_{0} > 0.5 AND NOT isnan(predicted_{0}), false)"
_SELECTED_FUNCTION_TEXTS = each(
    f"CASE WHEN {IS_SELECTED} THEN {WORDING} END", FUNCTIONS
)
DESCRIPTION = f"""
    concat_ws(', ', {_SELECTED_FUNCTION_TEXTS}) AS selected_functions,
    {WORDING.format("prefix")} || CASE WHEN {each(IS_SELECTED, FUNCTIONS, " OR ")}
        THEN concat_ws(', ', {_SELECTED_FUNCTION_TEXTS}) ELSE {WORDING.format("none")} END AS tariff_description"""

_MARGIN = "sum(margin) FILTER (target_name = '{0}')"


def scoring(source: str) -> str:
    """Return CTEs that score ``source`` with the deployed trees. Requires ``WITH RECURSIVE``.

    Defines ``scored`` (the input rows with their predictions and a ``profile`` id), plus
    ``scaled_features`` and ``leaves`` for each profile.
    """
    unpivot_sql = (
        "SELECT profile, '{0}' AS attribute_name, {0}::VARCHAR AS raw FROM profiles"
    )
    return f"""
profiles AS MATERIALIZED (
    SELECT row_number() OVER () AS profile, *
    FROM (SELECT DISTINCT {ATTRIBUTE_LIST} FROM {source})),
scaled_features AS MATERIALIZED (
    SELECT profile, feature_id, attribute_name, raw = category AS matches,
        CASE WHEN std_dev = 0 THEN 0
            WHEN attribute_name IN {NUMERIC_ATTRIBUTES} THEN try_cast(raw AS DOUBLE) / std_dev
            WHEN raw = category THEN 1 / std_dev ELSE 0 END AS scaled
    FROM ({union(unpivot_sql, ATTRIBUTES)}) JOIN model_features USING (attribute_name)),
nodes AS MATERIALIZED (
    SELECT *, feature_id + threshold + left_id + right_id IS NULL AS is_leaf FROM model_nodes),
walk AS (
    SELECT profile, unnest((SELECT list(node_id) FROM nodes WHERE node_depth = 0)) AS node_id
    FROM profiles
    UNION ALL
    SELECT profile, CASE WHEN scaled <= threshold THEN left_id ELSE right_id END
    FROM walk JOIN nodes USING (node_id) JOIN scaled_features USING (profile, feature_id)
    WHERE NOT is_leaf),
leaves AS (
    SELECT profile, target_name, tree_no, node_value AS margin
    FROM walk JOIN nodes USING (node_id) WHERE is_leaf),
predictions AS (
    SELECT profile,
        {each(_MARGIN + " AS predicted_{0}", AMOUNTS)},
        {each("(" + _MARGIN + " > 0)::DOUBLE AS predicted_{0}", FUNCTIONS)}
    FROM leaves GROUP BY profile),
scored AS (
    SELECT given.*, predictions.* FROM {source} AS given
    JOIN profiles ON {each("given.{0} IS NOT DISTINCT FROM profiles.{0}", ATTRIBUTES, " AND ")}
    JOIN predictions ON predictions.profile = profiles.profile)"""
