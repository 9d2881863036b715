"""DuckDB reference queries for the jobs in ``history``."""

from offerloom.plans.common_sql import each, union
from offerloom.schema import HISTORY_SCHEMA, NUMERIC_COLUMNS, TEXT_ATTRIBUTES

_INTEGER_PATTERN = "[+-]?[0-9]+"
_DECIMAL_PATTERN = "[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?"
_TYPE_PATTERNS = {
    "int": _INTEGER_PATTERN,
    "bigint": _INTEGER_PATTERN,
    "double": f"NaN|{_DECIMAL_PATTERN}",
    "string": "(?s).*",
}
_COLUMNS = [
    (name, position, dtype, _TYPE_PATTERNS[dtype])
    for position, (name, dtype) in enumerate(HISTORY_SCHEMA.items(), 1)
]

_DATA_LINES = """
split_lines AS (
    SELECT line_id, list_transform(
        regexp_extract_all(',' || line_text, ',("(?:[^"]|"")*"|[^,]*)', 1),
        lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
    ) AS fields
    FROM history_csv_lines WHERE trim(line_text) <> ''),
data_lines AS MATERIALIZED (FROM split_lines WHERE fields[1] IS DISTINCT FROM 'user_id')"""

_TYPED_FIELD = """
    CASE WHEN regexp_full_match(fields[{1}], '{3}') THEN try_cast(fields[{1}] AS {2}) END AS {0}"""

TYPED_EXPORT = f"""
WITH {_DATA_LINES}
SELECT line_id, {each(_TYPED_FIELD, _COLUMNS)},
    len(fields) <> 18 OR {each("(fields[{1}] IS NOT NULL AND {0} IS NULL)", _COLUMNS, " OR ")}
        AS malformed
FROM data_lines"""

HEADER_VALIDATION = f"""
WITH {_DATA_LINES},
files AS (
    SELECT file_name, {list(HISTORY_SCHEMA)} AS expected,
        list_transform(coalesce(arg_min(fields, line_id), []), lambda f: coalesce(f, '')) AS header,
        count(malformed) AS data_lines, count(*) FILTER (malformed) AS malformed_lines
    FROM history_csv_lines
        LEFT JOIN split_lines USING (line_id) LEFT JOIN ({TYPED_EXPORT}) USING (line_id)
    GROUP BY file_name),
faults AS (
    SELECT *, list_filter(expected, lambda c: c NOT IN header) AS missing_columns,
        list_filter(expected, lambda c, n: c IN header AND header[n] IS DISTINCT FROM c)
            AS moved_columns,
        len(list_filter(header, lambda f, n: f NOT IN expected OR list_position(header, f) < n))
            ::INTEGER AS surplus_fields
    FROM files)
SELECT file_name, len(missing_columns) + len(moved_columns) + surplus_fields = 0 AS accepted,
    missing_columns, moved_columns, surplus_fields, data_lines, malformed_lines
FROM faults"""

_FIELD_TEXTS = "SELECT '{0}' AS column_name, {1} AS column_no, fields[{1}] AS field FROM data_lines"

INFERRED_TYPES = f"""
WITH {_DATA_LINES},
texts AS (
    SELECT *, regexp_full_match(field, '{_INTEGER_PATTERN}') AS whole
    FROM ({union(_FIELD_TEXTS, _COLUMNS)}))
SELECT column_name, column_no,
    CASE WHEN bool_and(whole) AND count(try_cast(field AS INTEGER)) = count(field) THEN 'int'
        WHEN bool_and(whole) AND count(try_cast(field AS BIGINT)) = count(field) THEN 'bigint'
        WHEN bool_and(regexp_full_match(field, '{_DECIMAL_PATTERN}')) THEN 'double'
        ELSE 'string' END AS inferred_type,
    CASE inferred_type WHEN 'string' THEN 'categorical' WHEN 'bigint' THEN 'ignored'
        ELSE 'numeric' END AS column_role
FROM texts GROUP BY column_name, column_no"""

NULL_COUNTS = union(
    """SELECT '{0}' AS column_name, count(*) AS total_rows, count(*) - count({0}) AS null_rows,
        count(*) FILTER (typeof({0}) = 'DOUBLE' AND isnan(try_cast({0} AS DOUBLE))) AS nan_rows
    FROM user_history""",
    HISTORY_SCHEMA,
)

NUMERIC_SUMMARY = union(
    """SELECT '{0}' AS column_name, count(v) AS value_count, avg(v) AS mean_value,
        stddev_samp(v) AS std_dev, min(v) AS min_value, max(v) AS max_value
    FROM (SELECT if(isnan({0}), NULL, {0}::DOUBLE) AS v FROM user_history)""",
    NUMERIC_COLUMNS,
)

TEXT_SUMMARY = union(
    """SELECT '{0}' AS column_name, count({0}) AS value_count,
        count(DISTINCT {0}) AS distinct_values, min({0}) AS min_value, max({0}) AS max_value
    FROM user_history""",
    TEXT_ATTRIBUTES,
)
