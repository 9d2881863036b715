"""DuckDB reference queries for the jobs in ``lookups``."""

from offerloom.plans.common_sql import (
    LATEST_OFFERS,
    PREDICTION_LIST,
    each,
    json_object,
    utc,
)
from offerloom.schema import PREDICTIONS

FIRST_USERS_OFFER = f"WITH {LATEST_OFFERS} FROM latest_offers ORDER BY user_id LIMIT 1"

_IS_INTEGER = "json_type(entry, '$.{}') IN ('BIGINT', 'UBIGINT')"
_IS_NUMBER = "json_type(entry, '$.{}') IN ('BIGINT', 'UBIGINT', 'DOUBLE')"

DECODED_ENTRIES = f"""
WITH parsed AS (
    SELECT cache_key, {json_object("replace(cache_value, chr(39), chr(34))")} AS entry
    FROM offer_cache),
checked AS (
    SELECT cache_key,
        CASE WHEN {each(_IS_INTEGER, ("user_id", "inserted_datetime"), " AND ")}
            AND {each(_IS_NUMBER, PREDICTIONS, " AND ")} THEN entry END AS entry
    FROM parsed)
SELECT cache_key, entry IS NOT NULL AS readable, (entry ->> '$.user_id')::BIGINT AS user_id,
    {each("(entry ->> '$.{0}')::DOUBLE AS {0}", PREDICTIONS)},
    make_timestamp((entry ->> '$.inserted_datetime')::BIGINT * 1000000) AS inserted_at
FROM checked"""

CACHED_ANSWERS = """
SELECT DISTINCT lookup_id, cache_key, cache_value IS NOT NULL AS hit, cache_value
FROM cache_lookups LEFT JOIN offer_cache USING (cache_key)"""

DAILY_LOOKUP_OUTCOMES = f"""
SELECT {utc("requested_at")}::DATE AS request_date,
    CASE WHEN cache_key IN (SELECT cache_key FROM ({DECODED_ENTRIES}) WHERE readable) THEN 'hit'
        WHEN cache_key IN (SELECT user_id::VARCHAR FROM stored_offers) THEN 'lost_from_cache'
        WHEN try_cast(cache_key AS INT)::VARCHAR = cache_key AND cache_key[1] <> '-' THEN 'no_offer'
        ELSE 'bad_key' END AS outcome,
    count(DISTINCT lookup_id) AS requests, count(DISTINCT cache_key) AS distinct_keys
FROM cache_lookups GROUP BY request_date, outcome"""

OFFERS_AS_OF_REQUESTS = f"""
SELECT lookup_id, user_id IS NOT NULL AS hit, user_id, {PREDICTION_LIST},
    {utc("o.inserted_at")} AS inserted_at
FROM cache_lookups LEFT JOIN stored_offers o
    ON user_id::VARCHAR = cache_key AND o.inserted_at <= requested_at
QUALIFY row_number() OVER (
    PARTITION BY lookup_id ORDER BY o.inserted_at DESC, {each("{} DESC", PREDICTIONS)}) = 1"""
