"""DuckDB reference queries for the jobs in ``registrations``."""

from offerloom.plans.common_sql import MESSAGES
from offerloom.schema import ATTRIBUTES

VALID_REGISTRATIONS = (
    f"WITH {MESSAGES} SELECT * EXCLUDE (sent_at, arrived_at) FROM registrations"
)

REJECTED_MESSAGES = f"""
WITH {MESSAGES}
SELECT topic_partition, msg_offset, msg_key, reason,
    CASE reason WHEN 'missing_field' THEN missing WHEN 'bad_field' THEN unusable END AS field_name
FROM outcomes WHERE reason IS NOT NULL"""

ENVELOPE_VARIANTS = f"""
WITH {MESSAGES}
SELECT envelope IS NOT NULL AS readable,
    coalesce(envelope ->> '$.schema.type', '') AS schema_type,
    coalesce(envelope ->> '$.schema.optional', '') AS schema_optional,
    (envelope ->> '$.payload') IS NOT NULL AS has_payload,
    count(*) AS messages, max(arrived_at) AS last_seen
FROM envelopes GROUP BY ALL"""

PAYLOAD_FIELDS = f"""
WITH {MESSAGES},
members AS (SELECT payload, arrived_at, unnest(json_keys(payload)) AS field_name FROM payloads),
kinds AS (SELECT *, lower(json_type(payload, '/' || field_name)) AS kind FROM members)
SELECT field_name,
    CASE WHEN kind = 'varchar' THEN 'string'
        WHEN kind IN ('bigint', 'ubigint', 'double') THEN 'number' ELSE kind END AS json_type,
    count(*) AS messages, min(arrived_at) AS first_seen,
    field_name IN {("user_id", *ATTRIBUTES)} AS declared
FROM kinds GROUP BY ALL"""
