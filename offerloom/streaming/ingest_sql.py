"""DuckDB reference queries for the expected output of the ``ingest`` jobs."""

from offerloom.plans.common_sql import ATTRIBUTE_LIST, MESSAGES

PARTITION_STATS = """
SELECT topic_partition, count(*) AS messages, min(msg_offset) AS first_offset,
    max(msg_offset) AS last_offset, last_offset - first_offset + 1 - messages AS missing_offsets,
    count(*) - count(msg_value) AS null_values,
    coalesce(sum(octet_length(msg_value)), 0)::BIGINT AS value_bytes
FROM registration_log GROUP BY topic_partition"""

TIMED_REGISTRATIONS = f"WITH {MESSAGES} FROM registrations"

DISTINCT_REGISTRATIONS = f"""
WITH {MESSAGES} SELECT DISTINCT user_id, {ATTRIBUTE_LIST}, sent_at FROM registrations"""
