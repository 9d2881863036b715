"""Score a tree ensemble on an Arrow batch using bitmasks instead of tree traversal.

Each attribute value maps to a bitmask of the leaves it can reach. Intersecting the masks of a
row's nine values gives its exit leaf in every tree at once (based on Lucchese et al.,
"QuickScorer", SIGIR 2015).
"""

from __future__ import annotations

import math
import sys
from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cache, reduce
from itertools import accumulate, batched, pairwise
from operator import iand

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle

from offerloom.models.nodes import Feature, ModelTooLargeError, Node
from offerloom.schema import ATTRIBUTES, NUMERIC_ATTRIBUTES

# Pickle this module by value so that executors do not need the library installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Mask size limit per ensemble. Fifty full trees of depth 6 need at most 1.3 MB.
MOST_MASK_BYTES = 8 * 1024 * 1024

# Rows per chunk, chosen so that the masks stay in the CPU cache while they are intersected.
_CACHED_ROWS = 1024
_INT32_RANGE = range(-(2**31), 2**31)


@dataclass(frozen=True)
class LeafMasks:
    """An ensemble encoded with one bit per leaf. Each tree is aligned to a word of 8 to 64 bits.

    ``landmarks`` holds each attribute's split values: categories or ascending numeric thresholds.
    ``masks`` has one row of words per split value, plus a final row for all other values.
    ``leaf_values`` holds, for each word, one value per bit followed by a zero.
    ``tree_words`` holds each tree's range of word indices.
    Array-valued leaves produce array-valued margins.
    """

    landmarks: Sequence[pa.Array]
    masks: Sequence[np.ndarray]
    leaf_values: np.ndarray
    tree_words: Sequence[range]

    def margins(self, attributes: Sequence[pa.DictionaryArray]) -> np.ndarray:
        """Return the sum of all tree predictions for each row."""
        *_, margins = self.running_margins(attributes)
        return margins

    def running_margins(
        self, attributes: Sequence[pa.DictionaryArray]
    ) -> Iterator[np.ndarray]:
        """Yield the cumulative margins after each tree. The same array is updated in place."""
        leaf_indices = self._reached_leaves(attributes)
        shape = self.leaf_values.shape[2:]
        margins = np.zeros((leaf_indices.shape[1], *shape))
        for word_range in self.tree_words:
            for word in word_range:
                margins += self.leaf_values[word].take(leaf_indices[word], axis=0)
            yield margins

    def _reached_leaves(self, attributes: Sequence[pa.DictionaryArray]) -> np.ndarray:
        """Return the exit leaf's bit index per word and row, or the word width if no bit is set."""
        mask_rows = []
        for column, split_values in zip(attributes, self.landmarks, strict=True):
            if pa.types.is_string(split_values.type):
                indices = pc.index_in(column.dictionary, split_values).fill_null(
                    len(split_values)
                )
            else:
                indices = np.searchsorted(split_values, column.dictionary)
            mask_rows.append(np.asarray(indices, np.intp).take(column.indices))
        leaf_indices = np.empty((len(self.leaf_values), len(attributes[0])), np.uint8)
        for start in range(0, leaf_indices.shape[1], _CACHED_ROWS):
            chunk = slice(start, start + _CACHED_ROWS)
            reachable = (
                m.take(rows[chunk], axis=0) for m, rows in zip(self.masks, mask_rows)
            )
            leaf_indices[:, chunk] = np.bitwise_count(reduce(iand, reachable) - 1).T
        return leaf_indices


def dictionary_encode(columns: Sequence[pa.Array]) -> list[pa.DictionaryArray]:
    """Dictionary-encode the nine attributes so ``LeafMasks`` looks up each distinct value once."""
    return [column.dictionary_encode(null_encoding="encode") for column in columns]


def build_leaf_masks(
    features: Mapping[int, Feature], nodes: Mapping[int, Node]
) -> LeafMasks:
    """Build an ensemble's bitmasks of the leaves that each attribute value can reach."""
    split_values = _collect_split_values(features, nodes)
    rows_per_attribute = [len(split_values[name]) + 1 for name in ATTRIBUTES]
    row_attributes = np.repeat(ATTRIBUTES, rows_per_attribute)
    roots = sorted(
        (n for n in nodes.values() if n.node_depth == 0), key=lambda n: n.tree_no
    )
    leaf_counts = Counter(
        node.tree_no for node in nodes.values() if node.is_leaf
    ).values()
    bits = next((width for width in (8, 16, 32) if max(leaf_counts) <= width), 64)
    row_bytes = sum(math.ceil(count / bits) for count in leaf_counts) * bits // 8
    if len(row_attributes) * row_bytes > MOST_MASK_BYTES:
        raise ModelTooLargeError(
            f"an ensemble needs masks of over {MOST_MASK_BYTES} bytes"
        )

    @cache
    def build_split_masks(
        feature: Feature, threshold: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the left and right branch masks. Other attributes' values are set in both."""
        is_split_attribute = row_attributes == feature.attribute_name
        left = ~is_split_attribute
        right = ~is_split_attribute
        raw_values = _raw_values(feature, split_values[feature.attribute_name])
        left[is_split_attribute] = [
            feature.scaled(raw) <= threshold for raw in raw_values
        ]
        right[is_split_attribute] = ~left[is_split_attribute]
        return left, right

    def iter_leaves(
        node: Node, reachable: np.ndarray
    ) -> Iterator[tuple[np.ndarray, float]]:
        if node.is_leaf:
            yield reachable, node.node_value
        else:
            left, right = build_split_masks(features[node.feature_id], node.threshold)
            yield from iter_leaves(nodes[node.left_id], reachable & left)
            yield from iter_leaves(nodes[node.right_id], reachable & right)

    tree_masks, leaf_values = [], []
    for root in roots:
        reachable, values = zip(*iter_leaves(root, np.ones(len(row_attributes), bool)))
        padded = np.pad(np.column_stack(reachable), [(0, 0), (0, -len(values) % bits)])
        tree_masks.append(
            np.packbits(padded, axis=1, bitorder="little").view(f"<u{bits // 8}")
        )
        for chunk in batched(values, bits):
            leaf_values.append(
                [*chunk, *[np.zeros_like(chunk[0])] * (bits + 1 - len(chunk))]
            )

    tree_offsets = accumulate((mask.shape[1] for mask in tree_masks), initial=0)
    return LeafMasks(
        landmarks=[
            pa.array(
                split_values[name],
                pa.int64() if name in NUMERIC_ATTRIBUTES else pa.string(),
            )
            for name in ATTRIBUTES
        ],
        masks=np.split(np.hstack(tree_masks), np.cumsum(rows_per_attribute)[:-1]),
        leaf_values=np.array(leaf_values),
        tree_words=[range(start, end) for start, end in pairwise(tree_offsets)],
    )


def _collect_split_values(
    features: Mapping[int, Feature], nodes: Mapping[int, Node]
) -> dict[str, list]:
    """Return each attribute's sorted split categories, or each split's largest left-side value."""
    splits = {
        (features[n.feature_id], n.threshold) for n in nodes.values() if not n.is_leaf
    }
    split_values: dict[str, set] = {name: set() for name in ATTRIBUTES}
    for feature, threshold in splits:
        if feature.attribute_name in NUMERIC_ATTRIBUTES:
            split_values[feature.attribute_name].add(
                _max_left_value(feature, threshold)
            )
        elif feature.category is not None:
            split_values[feature.attribute_name].add(feature.category)
    return {name: sorted(values) for name, values in split_values.items()}


def _max_left_value(feature: Feature, threshold: float) -> int:
    left_count = bisect_left(
        _INT32_RANGE, True, key=lambda raw: feature.scaled(raw) > threshold
    )
    return _INT32_RANGE.start + left_count - 1


def _raw_values(feature: Feature, landmarks: Sequence) -> list[float]:
    """Return the unscaled feature value for each split value, plus one for all other values."""
    if feature.attribute_name in NUMERIC_ATTRIBUTES:
        return [*landmarks, math.inf]
    return [*(float(category == feature.category) for category in landmarks), 0.0]
