"""DuckDB reference queries for the jobs in ``evaluation``."""

from offerloom.plans.common_sql import (
    IS_SELECTED,
    LATEST_OFFERS,
    TRAINING_SET,
    each,
    scoring,
    union,
)
from offerloom.schema import (
    AMOUNT_COLUMNS,
    AMOUNTS,
    FUNCTION_COUNTERS,
    LABEL_COLUMNS,
    TEXT_ATTRIBUTES,
)

_PAIRS = f"WITH {LATEST_OFFERS}, paired AS (FROM user_history JOIN latest_offers USING (user_id))"
_ERRORS = "count(*) AS pairs, sqrt(avg(gap * gap)) AS rmse, avg(gap) AS bias"

AMOUNT_ERRORS = _PAIRS + union(
    f"""SELECT '{{0}}' AS target_name, {_ERRORS}
    FROM (SELECT predicted_{{0}}::DOUBLE - {{1}} AS gap FROM paired WHERE NOT isnan({{1}}))""",
    AMOUNT_COLUMNS.items(),
)

SEGMENT_ERRORS = _PAIRS + union(
    f"""SELECT '{{0}}' AS attribute_name, coalesce({{0}}, 'Unknown') AS category, {_ERRORS}
    FROM (SELECT *, predicted_cost::DOUBLE - total_payments_usd AS gap FROM paired)
    WHERE NOT isnan(total_payments_usd) GROUP BY category""",
    TEXT_ATTRIBUTES,
)

FUNCTION_CONFUSION = _PAIRS + union(
    f"""SELECT '{{0}}' AS target_name,
        count(*) FILTER (offered AND used) AS true_pos,
        count(*) FILTER (offered AND NOT used) AS false_pos,
        count(*) FILTER (NOT offered AND NOT used) AS true_neg,
        count(*) FILTER (NOT offered AND used) AS false_neg,
        (avg(offered::INTEGER) FILTER (used) + 1 - avg(offered::INTEGER) FILTER (NOT used)) / 2
            AS auc
    FROM (SELECT {IS_SELECTED} AS offered, {{1}} > 0 AS used FROM paired)""",
    FUNCTION_COUNTERS.items(),
)

_ACTUAL = (
    f"""CASE target_name {each("WHEN '{}' THEN {}", LABEL_COLUMNS.items(), " ")} END"""
)

_SCORED_HISTORY = f"""
WITH RECURSIVE {TRAINING_SET}, {scoring("training_set")},
function_scores AS MATERIALIZED (
    SELECT target_name, platform, margin, {_ACTUAL} AS label
    FROM scored JOIN (SELECT profile, target_name, sum(margin) AS margin FROM leaves GROUP BY ALL)
        USING (profile)
    WHERE target_name NOT IN {AMOUNTS})"""

# AUC from the rank sum of the positives (Mann-Whitney U), using average ranks for ties.
_RANK_SUM_AUC = """,
ranked AS (
    SELECT *, (rank() OVER ordered + count(*) OVER ordered) / 2 AS place
    FROM function_scores WINDOW ordered AS (PARTITION BY {0} ORDER BY margin))
SELECT {0}, count(*) FILTER (label = 1) AS positives, count(*) FILTER (label = 0) AS negatives,
    (sum(place * label) - positives * (positives + 1) / 2) / nullif(positives * negatives, 0) AS auc
FROM ranked GROUP BY {0}"""

FUNCTION_AUC = _SCORED_HISTORY + _RANK_SUM_AUC.format("target_name")

EXACT_PLATFORM_AUC = _SCORED_HISTORY + _RANK_SUM_AUC.format("target_name, platform")

THRESHOLD_SWEEP = f"""{_SCORED_HISTORY},
decisions AS (
    SELECT *, 1 / (1 + exp(-2 * margin)) > cutoff_percent / 100 AS yes
    FROM (SELECT *, unnest(range(5, 100, 5))::INTEGER AS cutoff_percent FROM function_scores))
SELECT target_name, cutoff_percent, count(*) FILTER (yes) AS offered,
    count(*) FILTER (yes AND label = 1) AS hits, avg(label) FILTER (yes) AS precision_value,
    avg(yes::INTEGER) FILTER (label = 1) AS recall_value
FROM decisions GROUP BY target_name, cutoff_percent"""

CALIBRATION_BANDS = f"""{_SCORED_HISTORY}
SELECT target_name, 10 * least(floor(10 * chance), 9)::INTEGER AS from_percent,
    count(*) AS scored_rows, avg(chance) AS mean_probability, avg(label) AS positive_share
FROM (SELECT *, 1 / (1 + exp(-2 * margin)) AS chance FROM function_scores) GROUP BY ALL"""

ERROR_CURVE = f"""{_SCORED_HISTORY},
partial_margins AS (
    SELECT profile, target_name, tree_no AS round_no,
        sum(margin) OVER (PARTITION BY profile, target_name ORDER BY tree_no) AS margin
    FROM leaves),
compared AS (
    SELECT target_name, round_no, margin, {_ACTUAL} AS actual
    FROM scored JOIN partial_margins USING (profile))
SELECT target_name, round_no, 'rmse' AS metric_name,
    sqrt(avg((margin - actual) ^ 2)) AS metric_value
FROM compared WHERE target_name IN {AMOUNTS} GROUP BY ALL
UNION ALL
SELECT target_name, round_no, 'log_loss', avg(ln(1 + exp(-2 * (2 * actual - 1) * margin)))
FROM compared WHERE target_name NOT IN {AMOUNTS} GROUP BY ALL"""
