"""DuckDB reference query for the expected output of the ``rehearsal`` job."""

from offerloom.plans.common_sql import IS_COMPLETE, FLOAT_PREDICTIONS, scoring

PROFILE_OUTCOMES = f"""
WITH RECURSIVE judged AS (
    SELECT *,
        CASE WHEN NOT ({IS_COMPLETE}) THEN 'missing_field'
            WHEN try_cast(id AS INTEGER) IS NULL THEN 'bad_field'
            WHEN id < 0 THEN 'negative_id' ELSE 'served' END AS outcome
    FROM user_profiles),
served AS (FROM judged WHERE outcome = 'served'),
{scoring("served")}
SELECT id, outcome, (outcome = 'served')::BIGINT AS table_rows, outcome = 'served' AS cached,
    {FLOAT_PREDICTIONS}, scored.predicted_cost AS cached_cost
FROM judged LEFT JOIN scored USING (id, outcome)"""
