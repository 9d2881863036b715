"""NaN-safe numeric parsing and comparisons that do not raise on invalid input."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, isnan, lit, when

_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"
_DECIMAL_PATTERN = r"\A[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


def parse_number(text: Column, data_type: str) -> Column:
    """Parse a decimal string as ``int``, ``bigint`` or ``double``, returning null if invalid."""
    pattern = _DECIMAL_PATTERN if data_type == "double" else _INTEGER_PATTERN
    return when(text.rlike(pattern), text.try_cast(data_type))


def nan_to_null(value: Column) -> Column:
    """Replace NaN with null so that aggregates skip it."""
    return when(~isnan(value), value)


def exceeds(value: Column, threshold: Column | float) -> Column:
    """Return whether ``value`` is greater than ``threshold``; false for null and NaN."""
    return coalesce(nan_to_null(value) > threshold, lit(False))


def fits_float(value: Column) -> Column:
    """Return whether ``value`` is non-null and finite when cast to a 32-bit float."""
    return coalesce(F.abs(value.cast("float")) < float("inf"), lit(False))
