"""DuckDB reference queries for the jobs in ``storing``."""

from offerloom.plans.common_sql import (
    CHECKED_OFFERS,
    FLOAT_PREDICTIONS,
    PREDICTION_LIST,
    each,
)
from offerloom.schema import PREDICTIONS

DOWNCAST_OFFERS = f"""
WITH {CHECKED_OFFERS}
SELECT offer_seq, user_id, verdict,
    {each("CASE verdict WHEN 'storable' THEN try_cast({0} AS FLOAT) END AS {0}", PREDICTIONS)}
FROM checked_offers"""

APPENDED_TABLE_WITHOUT_TIMES = f"""
WITH {CHECKED_OFFERS}
SELECT user_id, {FLOAT_PREDICTIONS}, batch_id FROM storable_offers
UNION ALL SELECT user_id, {PREDICTION_LIST}, NULL FROM stored_offers"""

KEYED_OFFERS = f"""
WITH {CHECKED_OFFERS}
SELECT offer_seq, user_id::VARCHAR AS cache_key, user_id, {PREDICTION_LIST} FROM storable_offers"""

MERGED_CACHE = f"""
WITH {CHECKED_OFFERS}
SELECT cache_key,
    CASE WHEN offer_seq IS NULL THEN 'kept' WHEN cache_value IS NULL THEN 'inserted'
        ELSE 'replaced' END AS outcome,
    offer_seq, {PREDICTION_LIST}, CASE WHEN offer_seq IS NULL THEN cache_value END AS kept_value
FROM offer_cache FULL JOIN (SELECT *, user_id::VARCHAR AS cache_key FROM winning_offers)
    USING (cache_key)"""
