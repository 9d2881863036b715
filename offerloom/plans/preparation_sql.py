"""DuckDB reference queries for the jobs in ``preparation``."""

from offerloom.plans.common_sql import (
    ATTRIBUTE_LIST,
    COMPLETE_PROFILES,
    SPLIT_BUCKET,
    TRAINING_SET,
    each,
    union,
)
from offerloom.schema import (
    FUNCTION_COUNTERS,
    LABEL_COLUMNS,
    NUMERIC_COLUMNS,
    TEXT_ATTRIBUTES,
)

PREPARED_ROWS = f"""
WITH {TRAINING_SET}
SELECT user_id, {ATTRIBUTE_LIST}, {", ".join(LABEL_COLUMNS.values())}, split_name
FROM training_set"""

FILLED_NUMBERS = f"""
WITH {TRAINING_SET} SELECT user_id, {", ".join(NUMERIC_COLUMNS)} FROM training_set"""

FILLED_TEXTS = f"""
SELECT user_id, {each("coalesce({0}, 'Unknown') AS {0}", TEXT_ATTRIBUTES)},
    {each("(user_history.{} IS NULL)::INTEGER", TEXT_ATTRIBUTES, " + ")} AS filled_fields
FROM user_history"""

LABEL_BALANCE = f"WITH {TRAINING_SET}" + union(
    """SELECT '{0}' AS target_name, count(*) AS total_rows,
        (SELECT count(*) FROM user_history WHERE {1} > 0) AS raw_positives,
        count(*) FILTER ({0} = 1) AS filled_positives, avg({0}) AS positive_share
    FROM training_set""",
    FUNCTION_COUNTERS.items(),
)

KEYED_SPLIT = f"""
SELECT user_id, {SPLIT_BUCKET} AS split_bucket,
    CASE WHEN split_bucket >= 80 THEN 'test' ELSE 'train' END AS split_name
FROM user_history"""

PROFILES_WITH_ALL_ATTRIBUTES = f"WITH {COMPLETE_PROFILES} FROM complete_profiles"
