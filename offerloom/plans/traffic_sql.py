"""DuckDB reference queries for ``traffic``, including exact versions of its approximate jobs."""

from offerloom.plans.common_sql import (
    QUALIFY_LATEST_PER_USER,
    MESSAGES,
    TRAINING_SET,
    union,
    utc,
)
from offerloom.schema import ATTRIBUTES, TEXT_ATTRIBUTES

_VALUES = """SELECT '{0}' AS attribute_name, {0}::VARCHAR AS category, user_id, arrived_at
    FROM registrations"""

UNSEEN_CATEGORIES = f"""
WITH {MESSAGES}
SELECT attribute_name, category, count(*) AS messages, count(DISTINCT user_id) AS users,
    min(arrived_at) AS first_seen
FROM ({union(_VALUES, TEXT_ATTRIBUTES)}) ANTI JOIN model_features USING (attribute_name, category)
GROUP BY ALL"""

_LIVE_AND_TRAINING_VALUES = """SELECT '{0}' AS attribute_name, {0}::VARCHAR AS class, 1 AS is_live FROM live_users
    UNION ALL SELECT '{0}', {0}::VARCHAR, 0 FROM training_set"""

ATTRIBUTE_DRIFT = f"""
WITH {MESSAGES}, {TRAINING_SET},
live_users AS MATERIALIZED (FROM registrations {QUALIFY_LATEST_PER_USER}),
classes AS (
    SELECT attribute_name, sum(is_live) AS live, sum(1 - is_live) AS trained
    FROM ({union(_LIVE_AND_TRAINING_VALUES, ATTRIBUTES)}) GROUP BY attribute_name, class),
shares AS (
    SELECT *, (live + 0.5)::DOUBLE / sum(live + 0.5) OVER attribute AS live_share,
        (trained + 0.5)::DOUBLE / sum(trained + 0.5) OVER attribute AS trained_share
    FROM classes WINDOW attribute AS (PARTITION BY attribute_name))
SELECT attribute_name, count(*) AS class_count,
    sum((live_share - trained_share) * ln(live_share / trained_share)) AS stability_index,
    coalesce(sum(live) FILTER (trained = 0), 0)::BIGINT AS new_users
FROM shares GROUP BY attribute_name"""

EXACT_DAILY_USERS = f"""
WITH {MESSAGES},
days AS (
    SELECT arrived_at::DATE AS arrival_date, count(*) AS messages,
        count(DISTINCT user_id) AS day_users
    FROM registrations GROUP BY ALL)
SELECT *, (
    SELECT count(DISTINCT user_id) FROM registrations
    WHERE arrived_at::DATE BETWEEN arrival_date - 6 AND arrival_date) AS week_users
FROM days"""

EXACT_VALUE_COUNTS = f"""
WITH {MESSAGES}
SELECT attribute_name AS field_name, category AS field_value, count(*) AS messages
FROM ({union(_VALUES, ("user_id", *TEXT_ATTRIBUTES))}) GROUP BY ALL"""

EXACT_OFFER_LATENCY = f"""
WITH {MESSAGES},
starts AS (
    SELECT user_id, date_trunc('second', min(arrived_at)) AS started
    FROM registrations GROUP BY ALL),
waits AS (
    SELECT started, date_diff('second', started, (
        SELECT min({utc("inserted_at")}) FROM stored_offers o
        WHERE o.user_id = starts.user_id AND {utc("inserted_at")} >= started)) AS wait
    FROM starts)
SELECT started::DATE AS arrival_date, count(*) AS users,
    coalesce(list(wait ORDER BY wait) FILTER (wait IS NOT NULL), []) AS waits
FROM waits GROUP BY arrival_date"""
