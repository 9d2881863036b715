"""Executor-side boosting logic: aggregate residuals into histograms by tree node and bin.

Each row is encoded as one bin per attribute. Rows with identical bins follow the same path through
every tree, so they are grouped into a cohort with a single margin. Labels and sample masks are
stored per row, but trees are fitted on cohort aggregates, at a cost of nine additions each
regardless of the number of one-hot features.
"""

from __future__ import annotations

import math
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence

import numpy as np
from pyspark import cloudpickle

from offerloom.schema import TEXT_ATTRIBUTES

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# The children of node n are 2n and 2n + 1.
ROOT = 1
# A histogram with this many entries fits in the L1 cache.
_MAX_BIN_COMBINATIONS = 4096
# Number of rows to buffer before sorting them into cohorts. Bounds memory usage per task.
_SORTED_ROWS = 1_000_000
_BLOCK_COHORTS = 30_000
# An odd number with well-mixed bits, for multiplicative hashing.
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

# A batch of rows: (bins per attribute, bit-packed sample mask per round, labels per model).
BinnedRows = tuple[np.ndarray, np.ndarray, list[np.ndarray]]
# Row-level data, ordered by cohort: (cohort sizes, bit-packed sample masks, labels).
CohortMembers = tuple[np.ndarray, np.ndarray, list[np.ndarray]]
# A batch of cohorts: (bins per attribute, member rows, current margins per model).
Block = tuple[np.ndarray, CohortMembers, list[np.ndarray]]
# One round's sample, aggregated by cohort: (bins, sampled row counts, residual sums and sums of
# squares per model).
Subsample = tuple[np.ndarray, np.ndarray, dict[int, tuple[np.ndarray, np.ndarray]]]
# Internal node -> (attribute, bin that goes right). For numeric attributes, higher bins do too.
Splits = Mapping[int, tuple[int, int]]
# A fitted tree: (model index, splits, margin increment per leaf).
BoostingStep = tuple[int, Splits, Mapping[int, float]]
# (model, node) -> count, sum and sum of squares of the residuals in each bin.
Histograms = dict[tuple[int, int], np.ndarray]


def dealt(tasks: int, rows: BinnedRows) -> Iterator[tuple[int, BinnedRows]]:
    """Partition ``rows`` evenly across tasks, co-locating most rows with identical bins.

    Rows are assigned by the rank of their bin hash rather than its value, so a very large cohort
    is spread over several tasks instead of causing skew.
    """
    bins, packed_masks, labels = rows
    hashes = np.zeros(bins.shape[1], np.uint64)
    for attribute_bins in bins:
        hashes = (hashes + attribute_bins) * _HASH_MULTIPLIER
    sample_masks = np.unpackbits(packed_masks, 1, bins.shape[1])
    for task, indices in enumerate(
        np.array_split(np.argsort(hashes, kind="stable"), tasks)
    ):
        if len(indices):
            task_masks = np.packbits(sample_masks.take(indices, axis=1), axis=1)
            yield task, (
                bins.take(indices, axis=1),
                task_masks,
                [y.take(indices) for y in labels],
            )


def started(binned: Iterable[BinnedRows]) -> Iterator[Block]:
    """Group a partition's rows into cohort blocks with margins initialized to zero."""
    batches, row_count = [], 0
    for batch in binned:
        batches.append(batch)
        row_count += batch[0].shape[1]
        if row_count >= _SORTED_ROWS:
            yield from _build_cohort_blocks(batches)
            batches, row_count = [], 0
    if row_count:
        yield from _build_cohort_blocks(batches)


def advanced(steps: Sequence[BoostingStep], block: Block) -> Block:
    """Return the block with the predictions of the trees in ``steps`` added to its margins."""
    bins, members, margins = block
    margins = list(margins)
    for model, splits, leaf_values in steps:
        leaf_indices = np.zeros(bins.shape[1], np.min_scalar_type(len(leaf_values)))
        increments = []
        for leaf, row_mask in _iter_leaf_row_masks(bins, splits):
            leaf_indices += row_mask * leaf_indices.dtype.type(len(increments))
            increments.append(leaf_values[leaf])
        margins[model] = margins[model] + np.take(increments, leaf_indices)
    return bins, members, margins


def drawn(round_no: int, logistic: Mapping[int, bool], block: Block) -> Subsample:
    """Aggregate the pseudo-residuals of one round's sampled rows by cohort.

    The first round fits the labels; later rounds fit the negative gradient of the loss.
    ``logistic`` maps each requested model to whether it is a classifier.
    """
    bins, (sizes, packed_masks, labels), margins = block
    ends = np.cumsum(sizes, dtype=np.intp)
    sampled = np.unpackbits(packed_masks[round_no], count=ends[-1]).view(bool)
    starts = ends - sizes

    def count_by_cohort(mask: np.ndarray) -> np.ndarray:
        return np.diff(
            np.cumsum(mask, dtype=np.int32).take(ends - 1), prepend=np.int32(0)
        )

    counts, residuals = count_by_cohort(sampled), {}
    for model, is_logistic in logistic.items():
        label, margin = labels[model], margins[model]
        if is_logistic:
            pos_counts = count_by_cohort(sampled & (label > 0))
            pos_residual = 4 / (1 + np.exp(2 * margin)) if round_no else 1.0
            neg_residual = pos_residual - 4 if round_no else -1.0
            pos_sum = pos_counts * pos_residual
            neg_sum = (counts - pos_counts) * neg_residual
            residuals[model] = (
                pos_sum + neg_sum,
                pos_sum * pos_residual + neg_sum * neg_residual,
            )
        else:
            resid = (
                2 * (label - margin.repeat(sizes)) if round_no else label
            ) * sampled
            residuals[model] = np.add.reduceat(resid, starts), np.add.reduceat(
                resid * resid, starts
            )
    return bins, counts, residuals


def loss_sums(logistic: Sequence[bool], block: Block) -> np.ndarray:
    """Return the block's row count, followed by each model's total loss on the block."""
    _, (sizes, _, labels), margins = block
    margins = (margin.repeat(sizes) for margin in margins)
    losses = [
        (
            2 * np.logaddexp(0, -2 * label * margin)
            if is_logistic
            else np.square(label - margin)
        )
        for is_logistic, label, margin in zip(logistic, labels, margins, strict=True)
    ]
    return np.array([sizes.sum(), *map(np.sum, losses)])


def root_histograms(
    models: Sequence[int], sizes: Sequence[int], draws: Iterable[Subsample]
) -> Iterator[Histograms]:
    """Build the root node histograms from all sampled rows in a partition.

    ``sizes`` is the number of bins per attribute. Row counts are shared across models, and
    low-cardinality attributes are aggregated jointly by bin combination.
    """
    offsets = np.cumsum([0, *sizes]).tolist()
    groups = _attribute_groups(sizes)
    shapes = [[sizes[attribute] for attribute in group] for group in groups]
    tables = [np.zeros((1 + 2 * len(models), math.prod(shape))) for shape in shapes]
    for bins, counts, residuals in draws:
        stats = [counts, *(sums for model in models for sums in residuals[model])]
        for group, table in zip(groups, tables):
            joint_bins = np.zeros(bins.shape[1], np.intp)
            for attribute in group:
                joint_bins = joint_bins * sizes[attribute] + (
                    bins[attribute] - offsets[attribute]
                )
            for sums, values in zip(table, stats):
                sums += np.bincount(joint_bins, values, len(sums))
    bin_stats = np.hstack(
        [
            table.reshape(len(table), math.prod(shape[:dim]), size, -1).sum(axis=(1, 3))
            for table, shape in zip(tables, shapes)
            for dim, size in enumerate(shape)
        ]
    )
    yield {
        (model, ROOT): bin_stats[[0, 2 * i + 1, 2 * i + 2]]
        for i, model in enumerate(models)
    }


def node_histograms(
    wanted: Sequence[tuple[int, Splits, set[int]]],
    width: int,
    draws: Iterable[Subsample],
) -> Iterator[Histograms]:
    """Build a partition's histograms for the requested nodes.

    Each entry of ``wanted`` holds a model, its tree's splits so far, and the leaves to aggregate.
    """
    tables = {model: np.zeros((3, len(nodes) * width)) for model, _, nodes in wanted}
    for bins, counts, residuals in draws:
        for model, splits, nodes in wanted:
            indices = {
                node: np.flatnonzero(mask)
                for node, mask in _iter_leaf_row_masks(bins, splits)
                if node in nodes
            }
            cohorts = np.concatenate([indices[node] for node in nodes])
            offsets = np.repeat(
                np.arange(len(nodes)) * width, [len(indices[node]) for node in nodes]
            )
            stats = [
                np.asarray(stat.take(cohorts), float)
                for stat in (counts, *residuals[model])
            ]
            for attribute_bins in bins:
                flat_indices = offsets + attribute_bins.take(cohorts)
                for sums, values in zip(tables[model], stats):
                    sums += np.bincount(flat_indices, values, len(sums))
    yield {
        (model, node): sums
        for model, _, nodes in wanted
        for node, sums in zip(nodes, np.hsplit(tables[model], len(nodes)))
    }


def merged(first: Histograms, second: Histograms) -> Histograms:
    """Merge the histograms of two partitions by summing them element-wise."""
    return {key: sums + second[key] for key, sums in first.items()}


def _build_cohort_blocks(batches: Sequence[BinnedRows]) -> Iterator[Block]:
    """Sort rows by their bins and split them into blocks at cohort boundaries."""
    bins = np.hstack([batch_bins for batch_bins, _, _ in batches])
    sample_masks = np.hstack(
        [np.unpackbits(packed, 1, b.shape[1]) for b, packed, _ in batches]
    )
    labels = [np.concatenate(parts) for parts in zip(*(ys for _, _, ys in batches))]
    order = np.lexsort(bins)
    bins = bins.take(order, axis=1)
    bounds = np.flatnonzero(
        np.hstack([True, (bins[:, 1:] != bins[:, :-1]).any(axis=0), True])
    )
    for start in range(0, len(bounds) - 1, _BLOCK_COHORTS):
        offsets = bounds[start : start + _BLOCK_COHORTS + 1]
        row_indices, sizes = order[offsets[0] : offsets[-1]], np.diff(offsets).astype(
            np.int32
        )
        packed_masks = np.packbits(sample_masks.take(row_indices, axis=1), axis=1)
        members = sizes, packed_masks, [label.take(row_indices) for label in labels]
        yield bins.take(offsets[:-1], axis=1), members, [
            np.zeros(len(sizes)) for _ in labels
        ]


def _attribute_groups(sizes: Sequence[int]) -> list[list[int]]:
    """Group consecutive attributes while their bin combinations fit ``_MAX_BIN_COMBINATIONS``."""
    groups, combinations = [], math.inf
    for attribute, size in enumerate(sizes):
        combinations *= size
        if combinations > _MAX_BIN_COMBINATIONS:
            groups.append([])
            combinations = size
        groups[-1].append(attribute)
    return groups


def _iter_leaf_row_masks(
    bins: np.ndarray, splits: Splits
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each leaf node with a boolean mask of the rows that reach it."""
    stack = [(ROOT, np.ones(bins.shape[1], bool))]
    while stack:
        node, row_mask = stack.pop()
        if node not in splits:
            yield node, row_mask
            continue
        attr, split_bin = splits[node]
        is_text = attr < len(TEXT_ATTRIBUTES)
        right_mask = row_mask & (
            bins[attr] == split_bin if is_text else bins[attr] >= split_bin
        )
        stack += [(2 * node, row_mask ^ right_mask), (2 * node + 1, right_mask)]
