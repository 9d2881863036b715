"""Discretize encoded rows into one bin index per attribute for histogram-based tree training."""

from __future__ import annotations

import pickle
from collections import Counter
from collections.abc import Iterator, Sequence
from itertools import accumulate, pairwise

import numpy as np
import pyarrow as pa
from pyspark import RDD
from pyspark.ml import PipelineModel
from pyspark.ml.feature import StringIndexerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array

from offerloom.schema import NUMERIC_ATTRIBUTES

_ROWS_PER_BLOCK = 30_000
# Numeric columns with more distinct values than this are binned using this many quantiles.
_MOST_VALUES = 10_000


class Binning:
    """A global bin index across all attributes, mapping bins to splits on scaled features.

    Categorical attributes have one bin per category, plus a final bin for all other values.
    Numeric attributes are binned at the thresholds in ``cuts``. ``starts`` holds each attribute's
    bin offset. ``tests`` holds the feature index and threshold that route each bin to the right
    child, or ``None`` if the bin has no such split.
    """

    def __init__(self, encoder: PipelineModel, rows: DataFrame, max_bins: int) -> None:
        indexer = next(
            stage for stage in encoder.stages if isinstance(stage, StringIndexerModel)
        )
        std_devs = encoder.stages[-1].std.toArray().tolist()
        scales = enumerate(1 / std_dev if std_dev else 0.0 for std_dev in std_devs)
        splits_by_attribute, self.cuts = [], {}
        for labels in indexer.labelsArray:
            splits = [
                (feature_idx, scale / 2)
                for _, (feature_idx, scale) in zip(labels, scales)
            ]
            splits_by_attribute.append([*splits, None])
        for name, (feature_idx, scale) in zip(NUMERIC_ATTRIBUTES, scales, strict=True):
            boundaries = _find_bin_boundaries(rows, name, max_bins)
            self.cuts[name] = [
                (low * scale + high * scale) / 2 for low, high in boundaries
            ], scale
            splits_by_attribute.append(
                [None, *((feature_idx, cut) for cut in self.cuts[name][0])]
            )

        self.index_columns = indexer.getOutputCols()
        self.features = len(std_devs)
        self.sizes = [len(splits) for splits in splits_by_attribute]
        *self.starts, self.width = accumulate(self.sizes, initial=0)
        self.tests = [split for splits in splits_by_attribute for split in splits]
        self.splittable = np.array([split is not None for split in self.tests])

    def right_sides(self, histogram: np.ndarray) -> np.ndarray:
        """Return the right child's histogram totals for each bin's candidate split."""
        totals = histogram.copy()
        for start, end in pairwise([*self.starts[-len(self.cuts) :], self.width]):
            totals[:, start:end] = np.cumsum(histogram[:, start:end][:, ::-1], axis=1)[
                :, ::-1
            ]
        return totals

    def blocks(
        self,
        encoded_df: DataFrame,
        labels: Sequence[Column],
        sample_flags: Sequence[Column],
    ) -> RDD:
        """Pack bin indices, subsampling flags and labels into blocks for ``histograms.started``."""
        index_columns = self.index_columns
        cuts = self.cuts
        model_ids = range(len(labels))
        offsets = np.array(self.starts)[:, None]
        bin_dtype = np.min_scalar_type(self.width)

        def serialize_block(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
            rows = pa.Table.from_batches(batches)
            bin_indices = [rows[name].to_numpy() for name in index_columns]
            for name, (thresholds, scale) in cuts.items():
                bin_indices.append(
                    np.searchsorted(thresholds, rows[name].to_numpy() * scale)
                )
            flags = np.asarray(rows["draws"].combine_chunks().flatten()).reshape(
                len(rows), -1
            )
            block = (
                (np.array(bin_indices) + offsets).astype(bin_dtype),
                np.packbits(np.ascontiguousarray(flags.T), axis=1),
                [rows[f"label_{model_id}"].to_numpy() for model_id in model_ids],
            )
            return pa.record_batch([[pickle.dumps(block)]], ["block"])

        def pack_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            buffer, row_count = [], 0
            for batch in batches:
                buffer.append(batch)
                row_count += len(batch)
                if row_count >= _ROWS_PER_BLOCK:
                    yield serialize_block(buffer)
                    buffer, row_count = [], 0
            if row_count:
                yield serialize_block(buffer)

        input_df = encoded_df.select(
            *index_columns,
            *cuts,
            *(
                label.alias(f"label_{model_id}")
                for model_id, label in enumerate(labels)
            ),
            array(*sample_flags).cast("array<boolean>").alias("draws"),
        )
        return input_df.mapInArrow(pack_partition, "block binary").rdd.map(
            lambda row: pickle.loads(row.block)
        )


def _find_bin_boundaries(
    rows: DataFrame, column: str, max_bins: int
) -> list[tuple[int, int]]:
    """Return the pairs of adjacent values to split between.

    Falls back to equal-frequency binning if there are more distinct values than ``max_bins``.
    """
    counts = dict(rows.groupBy(column).count().take(_MOST_VALUES + 1))
    if len(counts) > _MOST_VALUES:
        probabilities = np.linspace(0, 1, _MOST_VALUES).tolist()
        # The relative error must be well below the quantile spacing to avoid duplicate quantiles.
        counts = Counter(rows.approxQuantile(column, probabilities, 0.1 / _MOST_VALUES))
    candidates = list(pairwise(sorted(counts)))
    if len(candidates) < max_bins:
        return candidates
    boundaries = []
    cumulative_count = 0
    target_bin_size = sum(counts.values()) / max_bins
    for low, high in candidates:
        cumulative_count += counts[low]
        if cumulative_count + counts[high] / 2 > target_bin_size * (
            len(boundaries) + 1
        ):
            boundaries.append((low, high))
    return boundaries
