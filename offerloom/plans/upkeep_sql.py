"""DuckDB reference queries for the jobs in ``upkeep``."""

from offerloom.plans.common_sql import (
    QUALIFY_LATEST_PER_USER,
    LATEST_OFFERS,
    MESSAGES,
    FLOAT_PREDICTIONS,
    PREDICTION_LIST,
    each,
    scoring,
    utc,
)
from offerloom.plans.lookups_sql import DECODED_ENTRIES
from offerloom.schema import PREDICTIONS

DEDUPLICATED_OFFERS = f"""
SELECT user_id, {PREDICTION_LIST}, count(*) AS copies,
    {utc("min(inserted_at)")} AS first_inserted_at, {utc("max(inserted_at)")} AS last_inserted_at
FROM stored_offers GROUP BY ALL"""

REBUILT_CACHE = f"""
WITH {LATEST_OFFERS}
SELECT user_id::VARCHAR AS cache_key, {PREDICTION_LIST}, inserted_at FROM latest_offers"""

STORE_RECONCILIATION = f"""
WITH {LATEST_OFFERS}
SELECT cache_key,
    CASE WHEN readable IS NULL THEN 'table_only'
        WHEN NOT readable THEN 'unreadable'
        WHEN t.user_id IS NULL THEN 'cache_only'
        WHEN {each("try_cast(c.{0} AS FLOAT) = t.{0}", PREDICTIONS, " AND ")} THEN 'equal'
        WHEN c.inserted_at < t.inserted_at THEN 'cache_behind'
        WHEN c.inserted_at > t.inserted_at THEN 'table_behind'
        ELSE 'conflict' END AS verdict,
    c.inserted_at AS cache_time, t.inserted_at AS table_time
FROM ({DECODED_ENTRIES}) c
    FULL JOIN (SELECT *, user_id::VARCHAR AS cache_key FROM latest_offers) t USING (cache_key)"""

_IS_STORABLE = f"""user_id BETWEEN 0 AND 4294967295
    AND {each("isfinite(try_cast({} AS FLOAT))", PREDICTIONS, " AND ")}"""

REPAIRED_STORES = f"""
WITH {LATEST_OFFERS},
verdicts AS MATERIALIZED (SELECT cache_key, verdict FROM ({STORE_RECONCILIATION})),
appended AS MATERIALIZED (
    SELECT cache_key, {FLOAT_PREDICTIONS}, inserted_at, 'table_appended' AS repair
    FROM ({DECODED_ENTRIES}) JOIN verdicts USING (cache_key)
    WHERE verdict IN ('cache_only', 'table_behind') AND user_id::VARCHAR = cache_key
        AND {_IS_STORABLE}),
unchanged AS (
    SELECT cache_key, {PREDICTION_LIST}, inserted_at,
        CASE WHEN verdict = 'equal' THEN 'none'
            WHEN verdict <> 'table_behind' AND {_IS_STORABLE} THEN 'cache_set' END AS repair
    FROM latest_offers JOIN verdicts ON user_id::VARCHAR = cache_key
    WHERE cache_key NOT IN (SELECT cache_key FROM appended)),
counted AS (SELECT user_id::VARCHAR AS cache_key, count(*) AS n FROM stored_offers GROUP BY ALL)
SELECT cache_key, verdict AS verdict_before, coalesce(repair, 'unresolved') AS action,
    if(repair IS NULL, verdict, 'equal') AS verdict_after,
    coalesce(n, 0) + (action = 'table_appended')::BIGINT AS table_rows,
    {PREDICTION_LIST}, inserted_at
FROM verdicts LEFT JOIN (FROM appended UNION ALL FROM unchanged) USING (cache_key)
    LEFT JOIN counted USING (cache_key)"""

BACKFILLED_OFFERS = f"""
WITH RECURSIVE {MESSAGES},
unserved AS (
    FROM registrations WHERE user_id >= 0 AND user_id NOT IN (SELECT user_id FROM stored_offers)
    {QUALIFY_LATEST_PER_USER}),
{scoring("unserved")}
SELECT user_id, topic_partition, msg_offset, {FLOAT_PREDICTIONS} FROM scored"""
