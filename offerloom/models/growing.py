"""Train several gradient-boosted models together, with one Spark job per tree level.

Rows and their margins stay cached on the executors. Each job returns only histograms, whose size
depends on the trees and the vocabulary but not on the row count. Losses, subsampling, gains and
early stopping follow MLlib, so the trees match MLlib's for the same bin boundaries, apart from
tie-breaking between equally good splits.
"""

from __future__ import annotations

import math
from bisect import bisect_right
from collections.abc import Mapping, Sequence
from contextlib import ExitStack, closing
from functools import partial

import numpy as np
from pyspark import RDD, StorageLevel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, raise_error, rand, when

from offerloom.models import histograms
from offerloom.models.binning import Binning
from offerloom.models.histograms import ROOT, Splits, BoostingStep

# An unfitted estimator that holds one model's hyperparameters.
Booster = GBTRegressor | GBTClassifier

# Recompute margins from the materialized rows at this interval to keep the RDD lineage short.
_ROUNDS_PER_LINEAGE = 25
# Binned rows are compact, so one task can process up to this many input partitions.
_MAX_PARTITIONS_PER_TASK = 16
# Above this many tasks, histograms are partially aggregated on executors before being collected.
_MAX_MERGED_TASKS = 32
# Gains within this relative tolerance differ only by rounding; ties go to the lowest feature index.
_GAIN_TOLERANCE = 1e-10


class Tree:
    """A regression tree grown level by level.

    ``moments`` holds each node's count, sum and sum of squares. ``wanted`` holds the nodes whose
    histograms are needed for the next level. It includes only the smaller of two siblings, since
    the other's histogram is derived by subtraction from the parent's.
    """

    def __init__(self, booster: Booster, binning: Binning, weight: float) -> None:
        self.weight, self.wanted = weight, {ROOT}
        self.splits: dict[int, tuple[int, int]] = {}
        self.gains: dict[int, float] = {}
        self.moments: dict[int, list[float]] = {}
        self._booster, self._binning = booster, binning
        self._parents: dict[int, np.ndarray] = {}

    def value(self, node: int) -> float:
        """Return the mean residual of a node's rows."""
        count, total, _ = self.moments[node]
        return total / count if count else 0.0

    def step(self, model: int) -> BoostingStep:
        """Return the splits and weighted leaf values used to update the margins of ``model``."""
        leaves = self.moments.keys() - self.splits.keys()
        return (
            model,
            self.splits,
            {leaf: self.weight * self.value(leaf) for leaf in leaves},
        )

    def deepen(self, node_histograms: Mapping[int, np.ndarray]) -> None:
        """Split the nodes at the deepest level, given the histograms of the ``wanted`` nodes."""
        level = dict(node_histograms)
        if ROOT in level:
            self.moments[ROOT] = (
                level[ROOT][:, : self._binning.starts[1]].sum(axis=1).tolist()
            )
        else:
            level |= {
                node ^ 1: self._parents[node // 2] - hist
                for node, hist in node_histograms.items()
            }
        self.wanted, self._parents = set(), {}
        for node, histogram in level.items():
            remaining_depth = self._booster.getMaxDepth() - (node.bit_length() - 1)
            if (
                remaining_depth > 0
                and self._split(node, histogram)
                and remaining_depth > 1
            ):
                self._parents[node] = histogram
                self.wanted.add(
                    min(
                        2 * node, 2 * node + 1, key=lambda child: self.moments[child][0]
                    )
                )

    def _split(self, node: int, histogram: np.ndarray) -> bool:
        """Apply the valid split with the largest variance reduction; return whether one exists."""
        right = self._binning.right_sides(histogram)
        left = np.array(self.moments[node])[:, None] - right
        has_min_rows = (
            np.minimum(left[0], right[0]) >= self._booster.getMinInstancesPerNode()
        )
        candidate_bins = np.flatnonzero(has_min_rows & self._binning.splittable)
        left = left[:, candidate_bins]
        right = right[:, candidate_bins]
        scaled_mean_diffs = (left[1] / left[0] - right[1] / right[0]) / (
            left[0] + right[0]
        )
        gains = left[0] * right[0] * np.square(scaled_mean_diffs)
        best_gain = float(gains.max(initial=0))
        if best_gain <= 0 or best_gain < self._booster.getMinInfoGain():
            return False
        best_idx = np.argmax(gains >= best_gain * (1 - _GAIN_TOLERANCE))
        split_bin = int(candidate_bins[best_idx])
        self.splits[node] = bisect_right(self._binning.starts, split_bin) - 1, split_bin
        self.gains[node] = best_gain
        self.moments |= {
            2 * node: left[:, best_idx].tolist(),
            2 * node + 1: right[:, best_idx].tolist(),
        }
        return True


class _MarginCache:
    """Cache of binned rows and their current margins across boosting rounds."""

    def __init__(self, blocks: RDD) -> None:
        self._start = _rebalance_partitions(blocks).mapPartitions(histograms.started)
        self._rounds: list[Sequence[BoostingStep]] = []
        self._cached: list[RDD] = []

    def after(self, steps: Sequence[BoostingStep]) -> RDD:
        """Return the blocks with ``steps`` applied. The previous round must already be computed."""
        self._rounds.append(steps)
        if (len(self._rounds) - 1) % _ROUNDS_PER_LINEAGE:
            blocks = self._cached[-1]
        else:
            blocks = self._start
            steps = [step for round_steps in self._rounds for step in round_steps]
        if len(self._cached) > 1:
            self._cached.pop(0).unpersist()
        self._cached.append(blocks.map(partial(histograms.advanced, steps)))
        return self._cached[-1].persist(StorageLevel.MEMORY_AND_DISK)

    def close(self) -> None:
        """Unpersist the cached RDDs."""
        for blocks in self._cached:
            blocks.unpersist()


def fit_boosted_trees(
    boosters: Sequence[Booster],
    binning: Binning,
    encoded_df: DataFrame,
    validation: DataFrame | None = None,
) -> list[list[Tree]]:
    """Fit and return the trees for each booster.

    If ``validation`` is given, each model stops early at the first tree that does not sufficiently
    reduce the validation loss, and that tree is discarded.
    """
    is_logistic = [isinstance(booster, GBTClassifier) for booster in boosters]
    labels = [_label(booster) for booster in boosters]
    ensembles: list[list[Tree]] = [[] for _ in boosters]
    active_boosters = dict(enumerate(boosters))
    losses = [math.inf] * len(boosters)
    steps = []
    with ExitStack() as stack:

        def create_margin_cache(
            df: DataFrame, sample_flags: Sequence[Column]
        ) -> _MarginCache:
            return stack.enter_context(
                closing(_MarginCache(binning.blocks(df, labels, sample_flags)))
            )

        sample_flags = _subsample_flags(boosters)
        train_cache = create_margin_cache(encoded_df, sample_flags)
        validation_cache = (
            None if validation is None else create_margin_cache(validation, [])
        )
        for round_idx in range(len(sample_flags)):
            trees = {
                model: Tree(
                    booster, binning, booster.getStepSize() if round_idx else 1.0
                )
                for model, booster in active_boosters.items()
            }
            _grow_trees(
                trees, train_cache.after(steps), round_idx, is_logistic, binning
            )
            steps, prev_losses = [
                tree.step(model) for model, tree in trees.items()
            ], losses
            if validation_cache:
                losses = _mean_losses(validation_cache.after(steps), is_logistic)
            for model, tree in trees.items():
                min_delta = boosters[model].getValidationTol() * max(
                    losses[model], 0.01
                )
                stop_early = (
                    validation_cache and prev_losses[model] - losses[model] < min_delta
                )
                if not stop_early:
                    ensembles[model].append(tree)
                if stop_early or round_idx + 1 >= boosters[model].getMaxIter():
                    del active_boosters[model]
            if not active_boosters:
                break
    return ensembles


def _rebalance_partitions(blocks: RDD) -> RDD:
    """Repartition rows evenly when partitions outnumber cores, to avoid straggler tasks."""
    cores = blocks.context.defaultParallelism
    num_partitions = blocks.getNumPartitions()
    if num_partitions <= cores:
        return blocks
    num_tasks = cores * math.ceil(num_partitions / (cores * _MAX_PARTITIONS_PER_TASK))
    return (
        blocks.flatMap(partial(histograms.dealt, num_tasks))
        .partitionBy(num_tasks, int)
        .values()
    )


def _grow_trees(
    trees: Mapping[int, Tree],
    blocks: RDD,
    round_idx: int,
    is_logistic: Sequence[bool],
    binning: Binning,
) -> None:
    """Grow each model's next tree. Residuals are cached only for trees that go beyond the root."""

    def get_pending_trees() -> list[tuple[int, Splits, set[int]]]:
        return [
            (model, tree.splits, tree.wanted)
            for model, tree in trees.items()
            if tree.wanted
        ]

    def sample_residuals() -> RDD:
        logistic_by_model = {
            model: is_logistic[model] for model, *_ in get_pending_trees()
        }
        return blocks.map(partial(histograms.drawn, round_idx, logistic_by_model))

    def grow_level(task_histograms: RDD) -> None:
        reduce_depth = max(
            1,
            math.ceil(math.log(task_histograms.getNumPartitions(), _MAX_MERGED_TASKS)),
        )
        totals = task_histograms.treeReduce(histograms.merged, reduce_depth)
        for model, _, nodes in get_pending_trees():
            trees[model].deepen({node: totals[model, node] for node in nodes})

    grow_level(
        sample_residuals().mapPartitions(
            partial(histograms.root_histograms, list(trees), binning.sizes)
        )
    )
    if not get_pending_trees():
        return
    sampled_rdd = sample_residuals().persist(StorageLevel.MEMORY_AND_DISK)
    try:
        while pending := get_pending_trees():
            grow_level(
                sampled_rdd.mapPartitions(
                    partial(histograms.node_histograms, pending, binning.width)
                )
            )
    finally:
        sampled_rdd.unpersist()


def _mean_losses(blocks: RDD, is_logistic: Sequence[bool]) -> list[float]:
    block_losses = blocks.map(partial(histograms.loss_sums, is_logistic))
    row_count, *totals = block_losses.fold(
        np.zeros(1 + len(is_logistic)), np.add
    ).tolist()
    return [total / max(row_count, 1) for total in totals]


def _subsample_flags(boosters: Sequence[Booster]) -> list[Column]:
    """Return one boolean column per boosting round for Bernoulli sampling of the rows."""
    (seed, sampling_rate), *conflicts = {
        (b.getSeed(), b.getSubsamplingRate()) for b in boosters
    }
    if conflicts:
        raise ValueError(
            "models that are fitted together must have one seed and one row share"
        )
    num_rounds = max(1, *(booster.getMaxIter() for booster in boosters))
    return [
        rand(seed + round_idx + 1) < sampling_rate for round_idx in range(num_rounds)
    ]


def _label(booster: Booster) -> Column:
    """Return the validated label: unchanged for regression, or -1 or 1 for classification."""
    label_col = booster.getLabelCol()
    label = col(label_col).cast("double")
    if isinstance(booster, GBTClassifier):
        is_valid = label.isin(0, 1)
        value = (2 * label - 1).cast("tinyint")
    else:
        is_valid, value = F.abs(label) < math.inf, label
    return when(is_valid, value).otherwise(
        raise_error(f"{label_col} has an invalid label")
    )
