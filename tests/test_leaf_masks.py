"""Check that trees of any size are scored with the fewest bitmask lookups their leaf count allows."""

import pyarrow as pa
import pytest

from offerloom.models.leaf_masks import build_leaf_masks, dictionary_encode
from offerloom.models.nodes import Feature, Node
from offerloom.schema import ATTRIBUTES
from tests.samples import DEFAULT_ATTRIBUTES


@pytest.mark.parametrize(
    ("leaves", "words"), [(1, 1), (8, 1), (9, 1), (32, 1), (64, 1), (130, 3)]
)
def test_uses_one_lookup_per_64_leaves(leaves, words):
    last_leaf = leaves - 1
    nodes = [
        Node(
            2 * last_leaf, "cost", 1, last_leaf, None, None, None, None, last_leaf + 1.0
        )
    ]
    for age in range(last_leaf):
        nodes.append(
            Node(2 * age, "cost", 1, age, 0, age + 0.5, 2 * age + 1, 2 * age + 2, 0.0)
        )
        nodes.append(
            Node(2 * age + 1, "cost", 1, age + 1, None, None, None, None, age + 1.0)
        )
    features = {0: Feature(0, "child_age", None, 1.0)}
    ensemble = build_leaf_masks(features, {node.node_id: node for node in nodes})
    ages = [i % 140 for i in range(2500)]
    batch = pa.RecordBatch.from_pylist(
        [DEFAULT_ATTRIBUTES | {"child_age": age} for age in ages]
    )
    margins = ensemble.margins(dictionary_encode([batch[name] for name in ATTRIBUTES]))
    assert margins.tolist() == [min(age, last_leaf) + 1 for age in ages]
    assert len(ensemble.leaf_values) == words
