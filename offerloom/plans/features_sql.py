"""DuckDB reference queries for the jobs in ``features``."""

from offerloom.plans.common_sql import COMPLETE_PROFILES, TRAINING_SET, union
from offerloom.schema import ATTRIBUTES, NUMERIC_ATTRIBUTES, TEXT_ATTRIBUTES

_TRAINING_TEXT = "SELECT '{0}' AS attribute_name, {0} AS category FROM training_set"
_PROFILE_TEXT = (
    "SELECT id, '{0}' AS attribute_name, {0} AS category, 1 AS raw FROM user_profiles"
)
_PROFILE_NUMBER = "SELECT id, '{0}', NULL, {0} FROM user_profiles"
_NUMERIC_STDDEV = "SELECT '{0}', NULL, 0, stddev_samp({0}) FROM training_set"

_FEATURES = f"""
WITH {TRAINING_SET}, {COMPLETE_PROFILES},
training_texts AS ({union(_TRAINING_TEXT, TEXT_ATTRIBUTES)}),
profile_texts AS ({union(_PROFILE_TEXT, TEXT_ATTRIBUTES)}),
vocabulary AS (
    SELECT attribute_name, category,
        (row_number() OVER (PARTITION BY attribute_name ORDER BY count(*) DESC, category) - 1)
            ::INTEGER AS category_index,
        count(*) AS row_count
    FROM training_texts GROUP BY attribute_name, category),
deviations AS (
    SELECT attribute_name, v.category, category_index,
        stddev_samp((v.category = t.category)::INTEGER) AS deviation
    FROM vocabulary v JOIN training_texts t USING (attribute_name) GROUP BY ALL
    UNION ALL {union(_NUMERIC_STDDEV, NUMERIC_ATTRIBUTES)}),
features AS (
    SELECT (row_number() OVER (
            ORDER BY list_position({list(ATTRIBUTES)}, attribute_name), category_index) - 1)
            ::INTEGER AS feature_position,
        attribute_name, category, coalesce(deviation, 0) AS std_dev
    FROM deviations),
set_features AS (
    SELECT id, feature_position, raw::DOUBLE AS raw, std_dev
    FROM (FROM profile_texts UNION ALL {union(_PROFILE_NUMBER, NUMERIC_ATTRIBUTES)}) p
    JOIN features f
        ON f.attribute_name = p.attribute_name AND f.category IS NOT DISTINCT FROM p.category
    WHERE raw <> 0 AND id IN (SELECT id FROM complete_profiles))"""

VOCABULARY = f"{_FEATURES} FROM vocabulary"

ONE_HOT_BLOCKS = f"""{_FEATURES},
sizes AS (SELECT attribute_name, count(*)::INTEGER AS size FROM vocabulary GROUP BY ALL)
SELECT id, attribute_name, coalesce(v.category_index, size, 0) AS category_index,
    coalesce(size, 0) AS vector_size, v.category_index AS hot_position
FROM profile_texts LEFT JOIN sizes USING (attribute_name)
    LEFT JOIN vocabulary v USING (attribute_name, category)"""

FEATURE_VECTORS = f"""{_FEATURES}
SELECT id, (SELECT count(*) FROM features)::INTEGER AS vector_size,
    coalesce(list(feature_position ORDER BY feature_position) FILTER (raw <> 0), []) AS positions,
    coalesce(list(raw ORDER BY feature_position) FILTER (raw <> 0), []) AS entries
FROM complete_profiles LEFT JOIN set_features USING (id) GROUP BY id"""

FEATURE_STDDEVS = f"{_FEATURES} FROM features"

SCALED_FEATURES = f"""{_FEATURES}
SELECT id, feature_position, raw / std_dev AS scaled_value FROM set_features WHERE std_dev <> 0"""
