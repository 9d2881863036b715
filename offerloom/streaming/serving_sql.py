"""DuckDB reference queries for the final output of the ``serving`` and ``operations`` jobs."""

from offerloom.plans.common_sql import (
    CHECKED_OFFERS,
    DESCRIPTION,
    FILLED_ATTRIBUTES,
    QUALIFY_LATEST_PER_USER,
    MESSAGES,
    FLOAT_PREDICTIONS,
    PREDICTION_LIST,
    scoring,
)

_SERVING_CTES = f"""
WITH RECURSIVE {MESSAGES}, {scoring("registrations")},
offers AS MATERIALIZED (FROM scored WHERE user_id >= 0),
cached AS (SELECT *, user_id::VARCHAR AS cache_key FROM offers {QUALIFY_LATEST_PER_USER})"""

SERVED_CACHE = f"""{_SERVING_CTES}
SELECT cache_key, user_id IS NOT NULL AS written, {PREDICTION_LIST},
    CASE WHEN user_id IS NULL THEN cache_value END AS kept_value
FROM offer_cache FULL JOIN cached USING (cache_key)"""

SERVED_TABLE_WITH_CACHED_COST = f"""{_SERVING_CTES}
SELECT topic_partition, msg_offset, user_id, {FLOAT_PREDICTIONS}, cached_cost
FROM offers JOIN (SELECT user_id, predicted_cost AS cached_cost FROM cached) USING (user_id)"""

IMPUTED_OFFERS = f"""
WITH RECURSIVE {MESSAGES},
filled AS (
    SELECT topic_partition, msg_offset, user_id, {FILLED_ATTRIBUTES}
    FROM outcomes WHERE user_id >= 0),
{scoring("filled")}
SELECT topic_partition, msg_offset, user_id, {FLOAT_PREDICTIONS} FROM scored"""

DESCRIBED_MESSAGES = f"""{_SERVING_CTES}
SELECT topic_partition, msg_offset, user_id, predicted_cost, predicted_subscription, {DESCRIPTION}
FROM scored"""

STORED_BATCHES_PER_USER = f"""
WITH {CHECKED_OFFERS},
counted AS (
    SELECT user_id, count(*) AS table_rows, count(offer_seq) AS new_rows
    FROM (SELECT user_id, offer_seq FROM storable_offers
        UNION ALL SELECT user_id, NULL FROM stored_offers)
    GROUP BY user_id)
SELECT counted.*, predicted_cost AS cached_cost, predicted_subscription AS cached_subscription
FROM counted LEFT JOIN winning_offers USING (user_id)"""
