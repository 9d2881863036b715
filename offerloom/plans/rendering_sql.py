"""DuckDB reference queries for the jobs in ``rendering``."""

from offerloom.plans.common_sql import (
    CHECKED_OFFERS,
    DESCRIPTION,
    IS_SELECTED,
    LATEST_OFFERS,
    PREDICTION_LIST,
    WORDING,
    each,
)
from offerloom.schema import FUNCTIONS

FUNCTION_SLOTS = f"""
WITH {CHECKED_OFFERS},
slots AS (
    SELECT offer_seq, user_id,
        {each(f"CASE WHEN {IS_SELECTED} THEN {WORDING} ELSE '' END AS {{0}}", FUNCTIONS)}
    FROM checked_offers)
SELECT *, {" || ', ' || ".join(FUNCTIONS)} AS selected_functions FROM slots"""

DESCRIBED_OFFERS = f"""
WITH {CHECKED_OFFERS}
SELECT offer_seq, user_id, {PREDICTION_LIST}, {DESCRIPTION} FROM checked_offers"""

BUNDLE_MIX = f"""
WITH {LATEST_OFFERS}
SELECT concat({each(IS_SELECTED + "::INTEGER", FUNCTIONS)}) AS bundle, count(*) AS users,
    count(*) / (SELECT count(*) FROM latest_offers) AS user_share,
    avg(predicted_cost) AS mean_cost, avg(predicted_subscription) AS mean_subscription
FROM latest_offers GROUP BY bundle"""
