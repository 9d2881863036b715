"""Export the serving model and feature importances from a pipeline returned by ``fit_models``."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import count

from pyspark.ml import PipelineModel
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.feature import StandardScalerModel, StringIndexerModel
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import Row, SparkSession

from offerloom.models.encoder import LABEL_PREFIX
from offerloom.models.ensembles import ensure_trees_saved
from offerloom.models.nodes import Feature, Node
from offerloom.models.trees import TreeModel
from offerloom.schema import (
    ATTRIBUTES,
    NUMERIC_ATTRIBUTES,
    TARGETS,
    TEXT_ATTRIBUTES,
    predicted,
)
from offerloom.session import run_concurrently

# The subset of columns read from a saved MLlib ensemble's node table.
_SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>>>"
)

Ensemble = GBTRegressionModel | GBTClassificationModel


def to_tree_model(model: PipelineModel) -> TreeModel:
    """Convert a pipeline to an equivalent ``TreeModel``, which scores several times faster."""
    spark = SparkSession.active()
    ensembles = _ensembles_by_target(model)
    readers = [
        partial(_read_saved_nodes, spark, ensemble) for ensemble in ensembles.values()
    ]
    features = _extract_features(model)
    node_ids = count()
    nodes = []
    for (target, ensemble), saved_nodes in zip(
        ensembles.items(), run_concurrently(spark, readers)
    ):
        nodes += _nodes(target, saved_nodes, ensemble.treeWeights, features, node_ids)
    return TreeModel(features, nodes)


def attribute_importances(model: PipelineModel) -> dict[str, dict[str, float]]:
    """Return each target's gain-based feature importances, summed by attribute."""
    features = _extract_features(model)
    importances = {}
    for target, ensemble in _ensembles_by_target(model).items():
        importances[target] = dict.fromkeys(ATTRIBUTES, 0.0)
        for feature, importance in zip(
            features, ensemble.featureImportances.toArray().tolist()
        ):
            importances[target][feature.attribute_name] += importance
    return importances


def _ensembles_by_target(model: PipelineModel) -> dict[str, Ensemble]:
    target_by_col = {predicted(target): target for target in TARGETS}
    return {
        target_by_col[s.getPredictionCol()]: s
        for s in model.stages
        if isinstance(s, Ensemble)
    }


def _extract_features(model: PipelineModel) -> list[Feature]:
    stages = {type(stage): stage for stage in model.stages}
    feature_keys = [
        (name, label.removeprefix(LABEL_PREFIX))
        for name, labels in zip(TEXT_ATTRIBUTES, stages[StringIndexerModel].labelsArray)
        for label in labels
    ]
    feature_keys += [(name, None) for name in NUMERIC_ATTRIBUTES]
    std_devs = stages[StandardScalerModel].std.toArray().tolist()
    return [
        Feature(feature_id, *key, std_dev)
        for feature_id, (key, std_dev) in enumerate(
            zip(feature_keys, std_devs, strict=True)
        )
    ]


def _read_saved_nodes(
    spark: SparkSession, ensemble: Ensemble
) -> dict[tuple[int, int], Row]:
    """Read nodes keyed by (tree ID, node ID). PySpark only exposes them through the saved model."""
    rows = (
        spark.read.schema(_SAVED_NODE_SCHEMA)
        .parquet(ensure_trees_saved(spark, ensemble))
        .collect()
    )
    return {(tree_id, node.id): node for tree_id, node in rows}


def _nodes(
    target: str,
    saved_nodes: dict[tuple[int, int], Row],
    weights: list[float],
    features: list[Feature],
    node_ids: Iterator[int],
) -> Iterator[Node]:
    def walk_subtree(
        tree_id: int, mllib_id: int, node_id: int, depth: int
    ) -> Iterator[Node]:
        node = saved_nodes[tree_id, mllib_id]
        base_fields = (node_id, target, tree_id + 1, depth)
        value = weights[tree_id] * node.prediction
        if node.leftChild < 0:
            yield Node(*base_fields, None, None, None, None, value)
            return
        feature = features[node.split.featureIndex]
        threshold = _snap_to_midpoint(
            node.split.leftCategoriesOrThreshold[0], feature.std_dev
        )
        child_ids = next(node_ids), next(node_ids)
        yield Node(*base_fields, feature.feature_id, threshold, *child_ids, value)
        for child_mllib_id, child_id in zip(
            (node.leftChild, node.rightChild), child_ids
        ):
            yield from walk_subtree(tree_id, child_mllib_id, child_id, depth + 1)

    for tree_id in range(len(weights)):
        yield from walk_subtree(tree_id, 0, next(node_ids), 0)


def _snap_to_midpoint(threshold: float, std_dev: float) -> float:
    """Return an equivalent split threshold halfway between two raw values.

    MLlib scales by multiplying by ``1 / std_dev``, whereas the serving model divides. Raw values
    are integers, so at the midpoint, rounding differences cannot change which branch a row takes.
    """
    max_left_value = round(threshold * std_dev)
    if max_left_value * (1 / std_dev) > threshold:
        max_left_value -= 1
    return (max_left_value + 0.5) / std_dev
