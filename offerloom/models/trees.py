"""The model serving format: two small tables, one of features and one of tree nodes.

All targets are scored in a single Arrow-batched projection, which needs no feature vectors or
shuffle and supports streaming. The trees are kept out of the query plan because replanning
thousands of conditionals for every micro-batch costs more than scoring the batch.
"""

from __future__ import annotations

import logging
from collections import defaultdict
from collections.abc import Iterable, Sequence
from functools import partial, reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    exp,
    lit,
    map_from_arrays,
    try_element_at,
)

from offerloom.models.leaf_masks import build_leaf_masks, dictionary_encode
from offerloom.models.nodes import Feature, ModelTooLargeError, Node
from offerloom.operators.reshaping import literal_rows
from offerloom.schema import (
    ATTRIBUTES,
    FUNCTIONS,
    MODEL_FEATURE_SCHEMA,
    MODEL_NODE_SCHEMA,
    NUMERIC_ATTRIBUTES,
    TARGETS,
    TEXT_ATTRIBUTES,
    to_ddl,
    predicted,
    uniform_schema,
)
from offerloom.session import run_concurrently
from offerloom.sources.tables import read_table, table_path

_log = logging.getLogger(__name__)

# Row limit for each model table. Eight full ensembles of depth 6 have 50,800 nodes.
MOST_MODEL_ROWS = 250_000


def margin_column_name(target: str) -> str:
    """Return the column name for a target's margin, the sum of its tree predictions."""
    return f"margin_{target}"


def probability(margin: Column) -> Column:
    """Convert a classifier's margin to the probability of label 1."""
    return 1 / (1 + exp(-2 * margin))


def prediction(target: str, margin: Column) -> Column:
    """Return the prediction: 1.0 or 0.0 for a function target, or the margin for an amount."""
    return (margin > 0).cast("double") if target in FUNCTIONS else margin


class TreeModel:
    """A model with one tree ensemble per target, over one-hot encoded, scaled attributes."""

    def __init__(self, features: Iterable[Feature], nodes: Iterable[Node]) -> None:
        self.features = {feature.feature_id: feature for feature in features}
        self.nodes = {node.node_id: node for node in nodes}
        if max(len(self.features), len(self.nodes)) > MOST_MODEL_ROWS:
            raise ModelTooLargeError(
                f"a model table has more than {MOST_MODEL_ROWS} rows"
            )
        n_incomplete = sum(node.is_incomplete for node in self.nodes.values())
        if n_incomplete:
            _log.warning(
                "%d nodes have an incomplete split and are scored as leaves",
                n_incomplete,
            )

        nodes_by_target: dict[str, dict[int, Node]] = defaultdict(dict)
        for node in self.nodes.values():
            nodes_by_target[node.target_name][node.node_id] = node
        self.ensembles = {
            target: build_leaf_masks(self.features, nodes_by_target[target])
            for target in TARGETS
            if target in nodes_by_target
        }

    @classmethod
    def load(cls, spark: SparkSession, folder: str) -> TreeModel:
        """Read ``model_features`` and ``model_nodes``, raising if either exceeds the row limit."""
        tables = [
            read_table(spark, folder, name)
            for name in ("model_features", "model_nodes")
        ]
        reads = [partial(table.take, MOST_MODEL_ROWS + 1) for table in tables]
        features, nodes = run_concurrently(spark, reads)
        return cls(map(Feature._make, features), map(Node._make, nodes))

    def save(self, spark: SparkSession, folder: str) -> None:
        """Write the feature and node tables to ``folder``. The tables must not already exist."""
        for name, schema, rows in (
            ("model_features", MODEL_FEATURE_SCHEMA, self.features),
            ("model_nodes", MODEL_NODE_SCHEMA, self.nodes),
        ):
            df = literal_rows(spark, [row._asdict() for row in rows.values()], schema)
            df.coalesce(1).write.parquet(table_path(folder, name))

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add a prediction column for each target. ``rows`` must contain the nine attributes."""
        margins = self._margins(list(self.ensembles))
        return rows.withColumns(
            {predicted(t): prediction(t, margins[t]) for t in self.ensembles}
        )

    def with_margins(
        self, rows: DataFrame, targets: Sequence[str] = TARGETS
    ) -> DataFrame:
        """Add a margin column for each of ``targets``."""
        margins = self._margins(targets)
        return rows.withColumns(
            {margin_column_name(target): margins[target] for target in targets}
        )

    def knows(self, attribute: str) -> Column:
        """Check whether a text attribute's value is one of the model's known categories."""
        return col(attribute).isin(list(self._category_values(attribute)))

    def scaled_sum(self) -> Column:
        """Return the sum of each row's scaled features."""
        terms = []
        for name in TEXT_ATTRIBUTES:
            if values := self._category_values(name):
                lookup = map_from_arrays(lit(list(values)), lit(list(values.values())))
                terms.append(coalesce(try_element_at(lookup, name), lit(0.0)))
        for feature in self.features.values():
            if feature.attribute_name in NUMERIC_ATTRIBUTES and feature.std_dev:
                terms.append(col(feature.attribute_name) / feature.std_dev)
        return reduce(add, terms, lit(0.0))

    def _category_values(self, attribute: str) -> dict[str, float]:
        values: dict[str, float] = defaultdict(float)
        for feature in self.features.values():
            if feature.attribute_name == attribute and feature.category is not None:
                values[feature.category] += feature.scaled(1)
        return values

    def _margins(self, targets: Sequence[str]) -> Column:
        """Return a struct of margins by target. Spark calls the UDF once for all fields read."""
        ensembles = {target: self.ensembles[target] for target in targets}

        @arrow_udf(to_ddl(uniform_schema(targets, "double")))
        def tree_margins(*columns: pa.Array) -> pa.Array:
            attributes = dictionary_encode(columns)
            margins = [ensemble.margins(attributes) for ensemble in ensembles.values()]
            return pa.StructArray.from_arrays(margins, list(ensembles))

        return tree_margins(*ATTRIBUTES)


class ModelChoice:
    """Scores with several models in one pass, routing each row to the model at ``model_index``."""

    def __init__(self, models: Sequence[TreeModel], model_index: Column) -> None:
        self._models, self._choice = models, model_index

    def transform(self, rows: DataFrame) -> DataFrame:
        """Add the eight prediction columns, using the model assigned to each row."""
        models = [
            [model.ensembles[target] for target in TARGETS] for model in self._models
        ]

        @arrow_udf(to_ddl(uniform_schema(TARGETS, "double")))
        def tree_margins(model_index: pa.Array, *columns: pa.Array) -> pa.Array:
            margins = np.full((len(TARGETS), len(model_index)), np.nan)
            for i, ensembles in enumerate(models):
                indices = np.flatnonzero(np.asarray(model_index) == i)
                if len(indices):
                    attributes = dictionary_encode(
                        [column.take(indices) for column in columns]
                    )
                    margins[:, indices] = [
                        ensemble.margins(attributes) for ensemble in ensembles
                    ]
            return pa.StructArray.from_arrays(list(margins), list(TARGETS))

        margins = tree_margins(self._choice, *ATTRIBUTES)
        return rows.withColumns(
            {predicted(t): prediction(t, margins[t]) for t in TARGETS}
        )
