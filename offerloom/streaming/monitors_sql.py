"""DuckDB reference queries for the expected output of the ``monitors`` jobs."""

from offerloom.plans.common_sql import MESSAGES, utc

HOURLY_REGISTRATIONS = f"""
WITH {MESSAGES}
SELECT date_trunc('hour', coalesce(sent_at, arrived_at)) AS hour_start, platform,
    count(*) AS messages, count(*) FILTER (is_organic = 1) AS organic_messages,
    count(*) FILTER (arrived_at > sent_at + INTERVAL 1 HOUR) AS late_messages
FROM registrations GROUP BY ALL"""

HOURLY_OUTCOMES = f"""
WITH {MESSAGES},
counted AS (
    SELECT date_trunc('hour', arrived_at) AS hour_start, coalesce(reason, 'valid') AS outcome,
        count(*) AS messages
    FROM outcomes GROUP BY ALL)
SELECT *, messages / sum(messages) OVER (PARTITION BY hour_start) AS hour_share FROM counted"""

BURSTS = f"""
WITH instants AS (
    SELECT msg_key, {utc("arrived_at")} AS instant, count(*) AS messages
    FROM registration_log WHERE msg_key IS NOT NULL GROUP BY ALL),
pauses AS (
    SELECT *, instant - lag(instant) OVER (PARTITION BY msg_key ORDER BY instant) AS pause
    FROM instants),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE)
        OVER (PARTITION BY msg_key ORDER BY instant) AS burst_no
    FROM pauses)
SELECT msg_key, min(instant) AS first_at, max(instant) AS last_at,
    sum(messages)::BIGINT AS messages
FROM numbered GROUP BY msg_key, burst_no HAVING sum(messages) > 1"""
