"""Convert fitted trees to an MLlib model that can be used and saved as a pipeline stage."""

from __future__ import annotations

import json
import time
from collections.abc import Iterator, Sequence
from weakref import WeakKeyDictionary

import pyarrow as pa
from pyspark.ml import Model
from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession

from offerloom.models.binning import Binning
from offerloom.models.growing import Booster, Tree
from offerloom.session import job_dir

_SAVED_NODE_SCHEMA = (
    "treeID int, nodeData struct<id int, prediction double, impurity double, "
    "impurityStats array<double>, rawCount bigint, gain double, leftChild int, rightChild int, "
    "split struct<featureIndex int, leftCategoriesOrThreshold array<double>, numCategories int>>"
)
_TREE_PARAMS = (
    "featuresCol",
    "impurity",
    "maxDepth",
    "minInfoGain",
    "minInstancesPerNode",
)

# A model's trees are immutable, so its saved copy can be reused for the model's lifetime.
_saved_paths: WeakKeyDictionary[Model, str] = WeakKeyDictionary()


def to_ensemble(
    spark: SparkSession, booster: Booster, trees: Sequence[Tree], binning: Binning
) -> Model:
    """Build an MLlib GBT model from ``trees`` and the parameters of ``booster``.

    PySpark cannot construct one directly, so it is written in MLlib's format and loaded back.
    """
    params = {param.name: value for param, value in booster.extractParamMap().items()}
    explicit_params = {
        name: value for name, value in params.items() if booster.isSet(name)
    }
    default_params = {
        name: value for name, value in params.items() if name not in explicit_params
    }
    package = "regression"
    model_cls = GBTRegressionModel
    if isinstance(booster, GBTClassifier):
        package = "classification"
        model_cls = GBTClassificationModel

    base_metadata = {
        "timestamp": int(time.time() * 1000),
        "sparkVersion": spark.version,
    }
    metadata = base_metadata | {
        "class": f"org.apache.spark.ml.{package}.{model_cls.__name__}",
        "uid": booster.uid,
        "paramMap": explicit_params,
        "defaultParamMap": default_params,
        "numFeatures": binning.features,
        "numTrees": len(trees),
    }
    tree_metadata = base_metadata | {
        "class": "org.apache.spark.ml.regression.DecisionTreeRegressionModel",
        "uid": f"{booster.uid}_tree",
        "paramMap": {name: params[name] for name in _TREE_PARAMS},
        "defaultParamMap": {},
    }
    tree_records = [
        {
            "treeID": tree_id,
            "metadata": json.dumps(tree_metadata),
            "weights": tree.weight,
        }
        for tree_id, tree in enumerate(trees)
    ]
    node_records = [
        {"treeID": tree_id, "nodeData": node}
        for tree_id, tree in enumerate(trees)
        for node in _serialize_nodes(tree, binning)
    ]

    model_dir = job_dir(spark, "ensemble")
    for name, file_format, schema, records in (
        ("metadata", "text", "value string", [{"value": json.dumps(metadata)}]),
        (
            "treesMetadata",
            "parquet",
            "treeID int, metadata string, weights double",
            tree_records,
        ),
        ("data", "parquet", _SAVED_NODE_SCHEMA, node_records),
    ):
        df = spark.createDataFrame(pa.Table.from_pylist(records), schema)
        df.coalesce(1).write.save(f"{model_dir}/{name}", file_format)
    ensemble = model_cls.load(model_dir)
    _saved_paths[ensemble] = model_dir
    return ensemble


def ensure_trees_saved(spark: SparkSession, ensemble: Model) -> str:
    """Return the path of an ensemble's node table, saving the ensemble first if necessary."""
    if ensemble not in _saved_paths:
        model_dir = job_dir(spark, "ensemble")
        ensemble.save(model_dir)
        _saved_paths[ensemble] = model_dir
    return f"{_saved_paths[ensemble]}/data"


def _serialize_nodes(tree: Tree, binning: Binning) -> Iterator[dict[str, object]]:
    # MLlib assigns node IDs in preorder, which matches sorting heap indices as binary strings.
    mllib_ids = {
        node: mllib_id for mllib_id, node in enumerate(sorted(tree.moments, key=bin))
    }
    for node, mllib_id in mllib_ids.items():
        (count, _, sum_squares), prediction = tree.moments[node], tree.value(node)
        feature_idx, *threshold = (
            binning.tests[tree.splits[node][1]] if node in tree.splits else (-1,)
        )
        yield {
            "id": mllib_id,
            "prediction": prediction,
            "impurity": max(0.0, sum_squares / max(count, 1) - prediction * prediction),
            "impurityStats": tree.moments[node],
            "rawCount": int(count),
            "gain": tree.gains.get(node, -1.0),
            "leftChild": mllib_ids.get(2 * node, -1),
            "rightChild": mllib_ids.get(2 * node + 1, -1),
            "split": {
                "featureIndex": feature_idx,
                "leftCategoriesOrThreshold": threshold,
                "numCategories": -1,
            },
        }
