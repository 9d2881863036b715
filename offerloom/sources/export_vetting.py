"""Validate the header of each training export file before the data is used for training.

Fields are mapped by position, so a file with reordered columns would silently produce wrong labels.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_intersect,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    count_if,
    get,
    isnull,
    lit,
    min_by,
    nullif,
    nullifzero,
    size,
    when,
)

from offerloom.operators.keyed import size_aware_lookup_join
from offerloom.schema import HISTORY_SCHEMA
from offerloom.session import materialize
from offerloom.sources.history_export import split_fields, is_non_blank, parse_lines
from offerloom.stores.tables import SnapshotTable


def validate_export(lines: DataFrame, output_dir: str) -> DataFrame:
    """Accept or quarantine each file in ``lines`` (``line_id``, ``file_name``, ``line_text``).

    Under ``output_dir``, typed rows from files with a valid header go to the ``history`` table, and
    all lines of the other files go to ``quarantine`` with a ``reason``. Returns the result of
    ``validate_headers`` with each file's ``data_lines`` and ``malformed_lines`` counts. Malformed
    lines never cause a file to be rejected.
    """
    spark = lines.sparkSession
    is_accepted = isnull("reason")
    header_results = materialize(validate_headers(lines))
    rejected_files = header_results.where(~col("accepted")).select(
        "file_name", _header_rejection_reason().alias("reason")
    )
    flagged_lines = size_aware_lookup_join(lines, rejected_files, ["file_name"])

    typed_rows = parse_lines(flagged_lines.where(is_accepted).drop("reason"))
    history = SnapshotTable(spark, f"{output_dir}/history").replace(typed_rows)
    quarantined = SnapshotTable(spark, f"{output_dir}/quarantine").replace(
        flagged_lines.where(~is_accepted)
    )
    line_counts = (
        history.unionByName(parse_lines(quarantined.drop("reason")))
        .groupBy("file_name")
        .agg(
            count("*").alias("data_lines"),
            count_if("malformed").alias("malformed_lines"),
        )
    )
    return header_results.join(line_counts, "file_name", "left").fillna(
        0, line_counts.columns[1:]
    )


def validate_headers(lines: DataFrame) -> DataFrame:
    """Check that the first non-blank line of each ``file_name`` matches the expected columns.

    ``missing_columns`` lists absent columns and ``moved_columns`` those in the wrong position.
    ``surplus_fields`` counts unknown, empty and duplicate names. Only quoting may differ.
    """
    expected = lit(list(HISTORY_SCHEMA))
    header = col("header")
    first_line = min_by("line_text", when(is_non_blank("line_text"), col("line_id")))
    headers = lines.groupBy("file_name").agg(
        coalesce(split_fields(first_line), array()).alias("header")
    )

    def is_misplaced(name: Column, index: Column) -> Column:
        return array_contains(header, name) & ~get(header, index).eqNullSafe(name)

    return headers.select(
        "file_name",
        (header == expected).alias("accepted"),
        array_except(expected, header).alias("missing_columns"),
        F.filter(expected, is_misplaced).alias("moved_columns"),
        (size(header) - size(array_intersect(header, expected))).alias(
            "surplus_fields"
        ),
    )


def _header_rejection_reason() -> Column:
    """Build a header's rejection reason, e.g. ``missing: platform; surplus fields: 1``."""
    errors = {
        "missing: ": nullif(array_join("missing_columns", ", "), lit("")),
        "moved: ": nullif(array_join("moved_columns", ", "), lit("")),
        "surplus fields: ": nullifzero("surplus_fields").cast("string"),
    }
    return concat_ws(
        "; ", *[concat(lit(label), detail) for label, detail in errors.items()]
    )
