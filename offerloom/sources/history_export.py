"""Read and parse the training export: CSV files with headers, or a table of their archived lines."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    concat,
    contains,
    get,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    nullif,
    raise_error,
    regexp_extract,
    regexp_extract_all,
    replace,
    size,
    split,
    struct,
    transform,
    when,
)

from offerloom.functions.evaluation import pushdown_barrier
from offerloom.functions.numbers import parse_number
from offerloom.schema import HISTORY_SCHEMA, TABLE_SCHEMAS

# Matches a comma and the field after it. A field may start with quoted text, which extends to the
# end of the line if the closing quote is missing.
_FIELD_PATTERN = r',((?:"[^"]*+"?)*+[^,]*+)'
_QUOTED_FIELD_PATTERN = r'(?s)\A"((?:[^"]++|"")*+)"?(.*)'


def read_export_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at ``path`` into typed history rows using ``parse_lines``.

    Fields are mapped by position, so a header with different or reordered columns fails the read.
    """
    lines = spark.read.option("recursiveFileLookup", True).text(str(path))
    return parse_lines(lines.toDF("line_text"), check_headers=True)


def read_export_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the CSV files at ``path`` as ``line_id, file_name, line_text`` rows.

    Large files are split into blocks across tasks, so ``line_id`` is a struct that increases within
    a file: the block's start offset and an increasing ID within the block. Empty files yield no rows.
    """
    block_start = col("_metadata.file_block_start").alias("block_start")
    line_id = struct(block_start, monotonically_increasing_id().alias("number"))
    lines = spark.read.option("recursiveFileLookup", True).text(str(path))
    return lines.select(line_id, "_metadata.file_path", "value").toDF(
        *TABLE_SCHEMAS["history_csv_lines"]
    )


def unpack_export(lines: DataFrame, path: str) -> None:
    """Write archived lines back to CSV files, including headers. Large files are split."""
    lines.select("line_text").write.text(path)


def is_non_blank(column_name: str) -> Column:
    """Return whether the column contains a non-whitespace character."""
    return col(column_name).rlike(r"\S")


def split_fields(line: Column | str) -> Column:
    """Split a line into an array of unquoted fields. Only lines with quotes need the field regex."""
    raw_fields = regexp_extract_all(concat(lit(","), line), lit(_FIELD_PATTERN))
    has_quotes = contains(line, lit('"'))
    return when(has_quotes, transform(raw_fields, _unquote)).otherwise(split(line, ","))


def split_lines(lines: DataFrame, check_headers: bool = False) -> DataFrame:
    """Replace ``line_text`` with its 18 fields as string columns, skipping blank lines and headers.

    Empty and missing fields are null. ``malformed`` flags lines with the wrong field count.
    Headers are detected by their first field, so files may be split or concatenated freely. Spark's
    built-in CSV parser is not used because a single line with too many fields fails the whole job.
    """
    passthrough_columns = [name for name in lines.columns if name != "line_text"]
    fields = col("fields")
    is_malformed = size(fields) != len(HISTORY_SCHEMA)
    if check_headers:
        header_error = raise_error(
            concat(lit("unexpected header in the export: "), "line_text")
        )
        is_malformed = when(_is_mismatched_header(fields), header_error).otherwise(
            is_malformed
        )
    # Pass the fields through the generator as a single array. With 18 separate columns, the
    # generated method would be too large for the JVM to compile.
    field_columns = [
        nullif(get("_fields", i), lit("")).alias(name)
        for i, name in enumerate(HISTORY_SCHEMA)
    ]
    return (
        lines.where(is_non_blank("line_text"))
        .withColumn("fields", split_fields("line_text"))
        .select(
            *passthrough_columns,
            pushdown_barrier(fields.alias("_fields"), is_malformed.alias("malformed")),
        )
        .where(~get("_fields", 0).eqNullSafe("user_id"))
        .select(*passthrough_columns, *field_columns, "malformed")
    )


def parse_lines(lines: DataFrame, check_headers: bool = False) -> DataFrame:
    """Cast ``split_lines`` output to the schema. Invalid numbers become null and set ``malformed``."""
    split_rows = split_lines(lines, check_headers)
    numeric_schema = {
        name: data_type
        for name, data_type in HISTORY_SCHEMA.items()
        if data_type != "string"
    }
    parsed_rows = split_rows.withColumns(
        {
            f"_{name}": _parse_number(col(name), data_type)
            for name, data_type in numeric_schema.items()
        }
    )
    parse_failures = [isnotnull(name) & isnull(f"_{name}") for name in numeric_schema]
    typed_columns = {name: col(f"_{name}") for name in numeric_schema}
    typed_columns["malformed"] = reduce(or_, parse_failures, col("malformed"))
    return parsed_rows.withColumns(typed_columns).select(split_rows.columns)


def _unquote(field: Column) -> Column:
    quoted_text, suffix = (
        regexp_extract(field, _QUOTED_FIELD_PATTERN, group) for group in (1, 2)
    )
    unquoted = concat(replace(quoted_text, lit('""'), lit('"')), suffix)
    return when(field.startswith('"'), unquoted).otherwise(field)


def _is_mismatched_header(fields: Column) -> Column:
    """Return whether a line has most of the expected column names but differs at some position."""
    expected = lit(list(HISTORY_SCHEMA))
    is_header = size(array_intersect(fields, expected)) > len(HISTORY_SCHEMA) / 2
    return is_header & (
        F.slice(fields, 1, len(HISTORY_SCHEMA)) != F.slice(expected, 1, size(fields))
    )


def _parse_number(text: Column, data_type: str) -> Column:
    number = parse_number(text, data_type)
    if data_type == "double":
        return when(text == "NaN", float("nan")).otherwise(number)
    return number
