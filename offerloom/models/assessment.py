"""Model evaluation on imputed, labelled data. All targets are evaluated in a single pass."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    lit,
    posexplode,
    sqrt,
    try_divide,
    when,
)

from offerloom.functions.numbers import exceeds
from offerloom.models.leaf_masks import dictionary_encode
from offerloom.models.registry import OfferModel
from offerloom.models.trees import TreeModel, margin_column_name
from offerloom.operators.metrics import rmse, binary_prediction_auc
from offerloom.operators.preparation import column_means
from offerloom.operators.reshaping import (
    aggregate_measures,
    literal_rows,
    stack_measures,
)
from offerloom.schema import (
    AMOUNT_COLUMNS,
    AMOUNTS,
    ATTRIBUTES,
    FUNCTIONS,
    LABEL_COLUMNS,
    PREDICTIONS,
    TARGETS,
    to_ddl,
    predicted,
)

_LOSS_SUMS_SCHEMA = {
    "target_name": "string",
    "losses": "array<double>",
    "rows": "bigint",
}


def held_out_metrics(model: OfferModel, train: DataFrame, test: DataFrame) -> DataFrame:
    """Compute each target's RMSE or binary-prediction AUC on ``test``, with a naive baseline."""
    means = column_means(train, list(AMOUNT_COLUMNS.values()))

    def build_metrics(target: str) -> dict[str, Column]:
        prediction = col(predicted(target))
        label = col(LABEL_COLUMNS[target])
        if target in AMOUNTS:
            mean = lit(means[LABEL_COLUMNS[target]]).cast("double")
            name = "rmse"
            value = rmse(prediction, label)
            baseline = rmse(mean, label)
        else:
            counts = [prediction * label, label, prediction * (1 - label), 1 - label]
            name = "auc"
            value = binary_prediction_auc(*map(F.sum, counts))
            baseline = lit(0.5)
        return {
            "metric_name": lit(name),
            "metric_value": value,
            "baseline": baseline,
            "test_rows": count("*"),
        }

    return aggregate_measures(
        model.transform(test), "target_name", {t: build_metrics(t) for t in TARGETS}
    )


def with_agreement(
    df: DataFrame, model: OfferModel, others: Sequence[OfferModel]
) -> DataFrame:
    """Add ``model``'s predictions and ``agreed``, true if all ``others`` match within tolerance."""
    aliases = {name: f"own_{name}" for name in PREDICTIONS}
    columns = [*df.columns, *aliases.values()]
    df = (
        model.transform(df)
        .withColumnsRenamed(aliases)
        .select(*columns, lit(True).alias("agreed"))
    )
    all_match = col("agreed")
    for name, alias in aliases.items():
        all_match &= F.abs(col(name) - col(alias)) <= 1e-9 * (1 + F.abs(alias))
    for other in others:
        df = other.transform(df).select(*columns, all_match.alias("agreed"))
    return df.withColumnsRenamed({alias: name for name, alias in aliases.items()})


def compare_models(
    deployed: OfferModel, candidate: OfferModel, test: DataFrame
) -> DataFrame:
    """Compare both models' per-target error on ``test``; ``promoted`` if most targets improve."""
    deployed_cols = [
        col(predicted(target)).alias(f"deployed_{target}") for target in TARGETS
    ]
    scored = candidate.transform(
        deployed.transform(test).select(*test.columns, *deployed_cols)
    )

    def compute_error(target: str, prediction_col: str) -> Column:
        label = col(LABEL_COLUMNS[target])
        if target in AMOUNTS:
            return rmse(col(prediction_col), label)
        return avg((col(prediction_col) != label).cast("int"))

    errors = {
        t: (compute_error(t, f"deployed_{t}"), compute_error(t, predicted(t)))
        for t in TARGETS
    }
    improved = {
        target: exceeds(old_error, new_error)
        for target, (old_error, new_error) in errors.items()
    }
    promoted = (
        sum(is_improved.cast("int") for is_improved in improved.values())
        > len(TARGETS) / 2
    )
    metrics = {
        target: {
            "metric_name": lit("rmse" if target in AMOUNTS else "error_rate"),
            "test_rows": count("*"),
            "deployed_error": old_error,
            "new_error": new_error,
            "improved": improved[target],
            "promoted": promoted,
        }
        for target, (old_error, new_error) in errors.items()
    }
    return aggregate_measures(scored, "target_name", metrics)


def function_margins(model: TreeModel, df: DataFrame, *extra_cols: str) -> DataFrame:
    """Unpivot the six function targets into ``target_name``, ``score`` (margin) and ``label``."""
    measures = {
        name: {"score": col(margin_column_name(name)), "label": col(name)}
        for name in FUNCTIONS
    }
    return model.with_margins(df, FUNCTIONS).select(
        stack_measures("target_name", measures), *extra_cols
    )


def error_curve(model: TreeModel, df: DataFrame) -> DataFrame:
    """Compute each target's RMSE or log loss after every boosting round.

    Each tree is evaluated once per row. Losses are pre-aggregated per Arrow batch, leaving one
    row per tree and batch for Spark to aggregate.
    """
    ensembles = model.ensembles

    def sum_loss(target: str, margins: np.ndarray, labels: np.ndarray) -> float:
        if target in AMOUNTS:
            return np.square(margins - labels).sum()
        exponent = (2 - 4 * labels) * margins
        # Numerically stable softplus, ln(1 + e^x), to avoid overflow.
        return (np.maximum(exponent, 0) + np.log1p(np.exp(-np.abs(exponent)))).sum()

    def sum_batch_losses(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            attributes = dictionary_encode([batch[name] for name in ATTRIBUTES])
            for target, ensemble in ensembles.items():
                has_label = np.asarray(batch[target].is_valid())
                labels = batch[target].drop_null().to_numpy()
                staged_margins = ensemble.running_margins(attributes)
                losses = [
                    sum_loss(target, margins[has_label], labels)
                    for margins in staged_margins
                ]
                yield pa.record_batch(
                    [[target], [losses], [len(labels)]], list(_LOSS_SUMS_SCHEMA)
                )

    label_cols = [
        col(LABEL_COLUMNS[target]).cast("double").alias(target) for target in ensembles
    ]
    # Add zero-loss rows so that every round appears in the output even if the input is empty.
    zero_loss_rows = [
        {"target_name": target, "losses": [0.0] * len(ensemble.tree_words), "rows": 0}
        for target, ensemble in ensembles.items()
    ]
    is_amount = col("target_name").isin(*AMOUNTS)
    mean_loss = try_divide(F.sum("loss"), F.sum("rows"))
    return (
        df.select(*ATTRIBUTES, *label_cols)
        .mapInArrow(sum_batch_losses, to_ddl(_LOSS_SUMS_SCHEMA))
        .union(literal_rows(df.sparkSession, zero_loss_rows, _LOSS_SUMS_SCHEMA))
        .select(
            "target_name", "rows", posexplode("losses").alias("earlier_trees", "loss")
        )
        .groupBy("target_name", (col("earlier_trees") + 1).alias("round_no"))
        .agg(
            when(is_amount, "rmse").otherwise("log_loss").alias("metric_name"),
            when(is_amount, sqrt(mean_loss)).otherwise(mean_loss).alias("metric_value"),
        )
    )
