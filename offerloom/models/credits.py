"""Feature attribution: decompose model scores into per-attribute contributions.

The change in node value at each split is assigned to the split's attribute. A leaf's attributions
depend only on its decision path, so they are precomputed once per model. Explaining a row then
works like scoring it: sum over its leaves in a single projection, with no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from offerloom.models.leaf_masks import build_leaf_masks, dictionary_encode
from offerloom.models.nodes import Node
from offerloom.models.trees import TreeModel
from offerloom.operators.reshaping import stack_measures
from offerloom.schema import ATTRIBUTES, to_ddl, uniform_schema

ATTRIBUTION_COLUMNS = ("base_value", *[f"from_{name}" for name in ATTRIBUTES], "margin")


def explain_margins(
    df: DataFrame, model: TreeModel, *passthrough_cols: str
) -> DataFrame:
    """Return ``passthrough_cols`` and ``ATTRIBUTION_COLUMNS`` per input row and ``target_name``.

    ``base_value`` is the sum of the root node values. Adding the nine attributions to it gives
    ``margin``.
    """
    ensembles = {
        target: build_leaf_masks(
            model.features, _nodes_with_attributions(model, target)
        )
        for target in model.ensembles
    }

    @arrow_udf(
        to_ddl(
            uniform_schema(
                ensembles,
                f"struct<{to_ddl(uniform_schema(ATTRIBUTION_COLUMNS, 'double'))}>",
            )
        )
    )
    def compute_attributions(*columns: pa.Array) -> pa.Array:
        attributes = dictionary_encode(columns)
        totals = [ensemble.margins(attributes).T for ensemble in ensembles.values()]
        per_target = [
            pa.StructArray.from_arrays(list(values), ATTRIBUTION_COLUMNS)
            for values in totals
        ]
        return pa.StructArray.from_arrays(per_target, list(ensembles))

    explained_df = df.select(
        *passthrough_cols, compute_attributions(*ATTRIBUTES).alias("_parts")
    )
    measures = {
        target: {col: F.col("_parts")[target][col] for col in ATTRIBUTION_COLUMNS}
        for target in ensembles
    }
    return explained_df.select(
        *passthrough_cols, stack_measures("target_name", measures)
    )


def _nodes_with_attributions(model: TreeModel, target: str) -> dict[int, Node]:
    """Return a target's nodes with each value replaced by its path's ``ATTRIBUTION_COLUMNS``."""

    def walk_subtree(node: Node, attributions: np.ndarray) -> Iterator[Node]:
        yield node._replace(node_value=np.append(attributions, node.node_value))
        if node.is_leaf:
            return
        col_idx = ATTRIBUTION_COLUMNS.index(
            f"from_{model.features[node.feature_id].attribute_name}"
        )
        for child in (model.nodes[node.left_id], model.nodes[node.right_id]):
            child_attributions = attributions.copy()
            child_attributions[col_idx] += child.node_value - node.node_value
            yield from walk_subtree(child, child_attributions)

    return {
        node.node_id: node
        for root in model.nodes.values()
        if root.target_name == target and root.node_depth == 0
        for node in walk_subtree(
            root, np.append(root.node_value, np.zeros(len(ATTRIBUTES)))
        )
    }
