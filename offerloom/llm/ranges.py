"""Deterministic, weight-balanced range partitioning.

``repartitionByRange`` resamples on every run and balances by row count rather than bytes. These
bounds do not depend on how the input is partitioned, so rerunning a job writes the same shards.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    concat,
    get,
    lit,
    lpad,
    shiftrightunsigned,
    split,
    when,
    xxhash64,
)

RANGE_BYTES = 16 * 1024 * 1024
MAX_RANGES = 32_768
_SAMPLES_PER_RANGE = 32


def sort_key(id_col: str, digest: Column) -> Column:
    """Build a hex key that sorts by the integer ``id_col`` (nulls last), then by a hex ``digest``.

    The digest allows rows with the same id to be split across ranges.
    """
    unsigned_id = col(id_col).cast("bigint").bitwiseXOR(-(2**63))
    return concat(coalesce(lpad(F.hex(unsigned_id), 17, "0"), lit("F" * 17)), digest)


def compute_range_bounds(
    df: DataFrame,
    key_col: str,
    weight_col: str,
    target_weight: int = RANGE_BYTES,
    max_ranges: int = MAX_RANGES,
) -> list[str]:
    """Return the ``sort_key`` values at which a new range starts, in ascending order.

    Each range weighs about ``target_weight``, or more if needed to stay within ``max_ranges``.
    Bounds are quantiles of a hash-based sample of a few keys per range, with sampling probability
    proportional to weight. ``df`` is scanned twice.
    """
    total_weight = df.agg(F.sum(weight_col)).first()[0] or 0
    num_ranges = min(math.ceil(total_weight / target_weight), max_ranges)
    if num_ranges < 2:
        return []
    uniform_hash = shiftrightunsigned(xxhash64(key_col), 11) / 2.0**53
    sample_df = df.where(
        uniform_hash
        < col(weight_col) * (num_ranges * _SAMPLES_PER_RANGE / total_weight)
    )
    keys = sorted(sample_df.select(key_col).distinct().toArrow()[key_col].to_pylist())
    return sorted(
        {keys[len(keys) * i // num_ranges] for i in range(1, num_ranges)}
        if keys
        else ()
    )


def range_index(key: Column, bounds: Sequence[str]) -> Column:
    """Return the number of ``bounds`` less than or equal to ``key``, using binary search."""
    if not bounds:
        return lit(0)
    bounds_array = bounds_literal(bounds)
    steps = lit([2**power for power in reversed(range(len(bounds).bit_length()))])

    def advance(index: Column, step: Column) -> Column:
        return when(get(bounds_array, index + step - 1) <= key, index + step).otherwise(
            index
        )

    return aggregate(steps, lit(0), advance)


def bounds_literal(bounds: Sequence[str]) -> Column:
    """Return the bounds as a constant array, sent as one string to avoid a JVM call per bound."""
    return split(lit(",".join(bounds)), ",")
