"""DuckDB reference queries for the jobs in ``scoring``."""

from offerloom.plans.common_sql import (
    ATTRIBUTE_LIST,
    COMPLETE_PROFILES,
    FILLED_ATTRIBUTES,
    IS_SELECTED,
    QUALIFY_LATEST_PER_USER,
    LATEST_OFFERS,
    MESSAGES,
    PREDICTION_LIST,
    each,
    scoring,
)
from offerloom.schema import AMOUNTS, ATTRIBUTES, FUNCTIONS

_SCORED_PROFILES = f"WITH RECURSIVE {COMPLETE_PROFILES}, {scoring('complete_profiles')}"

PROFILE_OFFERS = (
    f"{_SCORED_PROFILES} SELECT id AS user_id, {PREDICTION_LIST} FROM scored"
)

STAGE_RESULTS = f"""{_SCORED_PROFILES},
encoded AS (
    SELECT profile, (count(DISTINCT attribute_name) FILTER (matches))::INTEGER AS known_categories,
        sum(scaled) AS scaled_sum
    FROM scaled_features GROUP BY profile),
margins AS (SELECT profile, target_name, sum(margin) AS margin FROM leaves GROUP BY ALL)
SELECT id, target_name, known_categories, scaled_sum, margin,
    CASE WHEN target_name NOT IN {AMOUNTS} THEN 1 / (1 + exp(-2 * margin)) END AS probability,
    CASE WHEN target_name IN {AMOUNTS} THEN margin ELSE (margin > 0)::DOUBLE END AS prediction
FROM scored JOIN encoded USING (profile) JOIN margins USING (profile)"""

_CONTRIBUTION = "coalesce(sum(credit) FILTER (attribute_name = '{0}'), 0) AS from_{0}"

ATTRIBUTE_CONTRIBUTIONS = f"""{_SCORED_PROFILES},
steps AS (
    SELECT unnest([left_id, right_id]) AS node_id, node_value AS parent_value, attribute_name
    FROM nodes JOIN model_features USING (feature_id) WHERE NOT is_leaf),
visits AS (
    SELECT *, node_value - parent_value AS credit
    FROM walk JOIN nodes USING (node_id) LEFT JOIN steps USING (node_id)),
credits AS (
    SELECT profile, target_name, sum(node_value) FILTER (node_depth = 0) AS base_value,
        {each(_CONTRIBUTION, ATTRIBUTES)}, sum(node_value) FILTER (is_leaf) AS margin
    FROM visits GROUP BY ALL)
SELECT id, credits.* EXCLUDE (profile) FROM scored JOIN credits USING (profile)"""

FILLED_PROFILE_OFFERS = f"""
WITH RECURSIVE filled_profiles AS (
    SELECT id, {FILLED_ATTRIBUTES},
        {each("(user_profiles.{} IS NULL)::INTEGER", ATTRIBUTES, " + ")} AS filled_fields
    FROM user_profiles),
{scoring("filled_profiles")}
SELECT id, {ATTRIBUTE_LIST}, filled_fields, {PREDICTION_LIST} FROM scored"""

_SUMMARY = f"""user_id, predicted_cost AS cost, predicted_subscription AS subscription,
    {each(IS_SELECTED + " AS {0}", FUNCTIONS)}"""

OFFER_CHANGES = f"""
WITH RECURSIVE {MESSAGES}, {LATEST_OFFERS},
last_registrations AS (FROM registrations {QUALIFY_LATEST_PER_USER}),
{scoring("last_registrations")}
SELECT user_id, o.cost AS old_cost, n.cost AS new_cost,
    o.subscription AS old_subscription, n.subscription AS new_subscription,
    {each("(n.{0} AND NOT o.{0})::INTEGER", FUNCTIONS, " + ")} AS functions_added,
    {each("(o.{0} AND NOT n.{0})::INTEGER", FUNCTIONS, " + ")} AS functions_removed
FROM (SELECT {_SUMMARY} FROM latest_offers) o JOIN (SELECT {_SUMMARY} FROM scored) n
    USING (user_id)"""
