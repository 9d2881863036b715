"""Helpers that make Spark evaluate an expensive expression only once per row."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql.functions import array, get, inline, struct, transform


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, binding ``value`` to a lambda variable to avoid recomputing it."""
    return get(transform(array(value), func), 0)


def pushdown_barrier(*columns: Column | str) -> Column:
    """Wrap ``columns`` in a single-row generator to block predicate pushdown.

    Catalyst pushes a filter through a projection by inlining the referenced expressions, which
    would parse or score each row once per predicate. It cannot push a filter through a generator.
    """
    return inline(array(struct(*columns)))
