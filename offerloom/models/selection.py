"""Hyperparameter tuning for the amount models: cross-validation and early stopping.

Both expect training data with a ``split_bucket`` column, which keeps each user within one fold.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import replace
from functools import partial
from itertools import product

from pyspark.ml import Model
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit

from offerloom.models.boosting import BoostingSettings, Trainer
from offerloom.models.encoder import FEATURES_COL
from offerloom.operators.metrics import rmse
from offerloom.operators.preparation import column_means
from offerloom.operators.reshaping import literal_rows
from offerloom.schema import AMOUNT_COLUMNS, predicted, uniform_schema
from offerloom.session import run_concurrently

_CV_RESULT_SCHEMA = {
    **uniform_schema(("max_depth", "step_percent"), "int"),
    "scored_rows": "bigint",
    **uniform_schema(("cv_rmse", "baseline_rmse"), "double"),
    "chosen": "boolean",
}
_EARLY_STOPPING_SCHEMA = {
    "target_name": "string",
    **uniform_schema(("fit_rows", "validation_rows"), "bigint"),
    "rounds_kept": "int",
    **uniform_schema(("first_rmse", "final_rmse", "baseline_rmse"), "double"),
}


def cross_validate(
    df: DataFrame,
    target: str,
    depths: Sequence[int],
    step_percents: Sequence[int],
    folds: int,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Return the cross-validated RMSE of each depth and step size, with a mean-only baseline.

    All fits share one encoder. This causes no leakage between folds: the encoder never sees a
    label, and trees are unaffected by feature scaling and constant features.
    """
    label = AMOUNT_COLUMNS[target]
    grid = list(product(sorted(depths), sorted(step_percents)))
    df = df.withColumn("fold", coalesce(col("split_bucket") % folds, lit(0)))
    trainer = Trainer(df, [label, "fold"], settings, len(grid) * folds)

    def evaluate_fold(fold: int) -> Row:
        """Return the row count and the total squared error of the baseline and each candidate."""
        held_out = col("fold") == fold
        candidates = [
            replace(settings, amount_depth=depth, step=step / 100)
            for depth, step in grid
        ]
        models = trainer.fit_together(
            [c.estimator(target) for c in candidates], ~held_out
        )
        scored_df = trainer.encode(trainer.rows.where(held_out))
        predictions = [lit(column_means(trainer.rows.where(~held_out), [label])[label])]
        for i, model in enumerate(models):
            scored_df = model.setPredictionCol(f"guess_{i}").transform(scored_df)
            predictions.append(col(f"guess_{i}"))
        sse_cols = [
            coalesce(F.sum((p - col(label)) ** 2), lit(0.0)) for p in predictions
        ]
        return scored_df.agg(count("*"), *sse_cols).first()

    jobs = [partial(evaluate_fold, fold) for fold in range(folds)]
    row_count, baseline_sse, *grid_sses = map(
        sum, zip(*run_concurrently(df.sparkSession, jobs))
    )

    def build_result(depth: int, step_percent: int, sse: float) -> dict[str, object]:
        return {
            "max_depth": depth,
            "step_percent": step_percent,
            "scored_rows": row_count,
            "cv_rmse": math.sqrt(sse / row_count),
            "baseline_rmse": math.sqrt(baseline_sse / row_count),
        }

    trials = [
        build_result(*params, sse) for params, sse in zip(grid, grid_sses, strict=True)
    ]
    best = min(trials, key=lambda trial: trial["cv_rmse"])
    results = [trial | {"chosen": trial is best} for trial in trials]
    return literal_rows(df.sparkSession, results, _CV_RESULT_SCHEMA)


def evaluate_early_stopping(
    df: DataFrame,
    first_validation_bucket: int,
    least_improvement: float,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Train both amount models with early stopping and return their validation metrics.

    Boosting continues while each tree reduces the squared error on the validation buckets by
    ``least_improvement``, measured as a fraction of the remaining error.
    """
    labels = list(AMOUNT_COLUMNS.values())
    df = df.fillna(0, "split_bucket")
    trainer = Trainer(df, [*labels, "split_bucket"], settings, len(labels))
    held_out = col("split_bucket") >= first_validation_bucket
    train_df = trainer.rows.where(~held_out)
    fit_rows = train_df.count()
    means = column_means(train_df, labels)
    validation_df = trainer.encode(trainer.rows.where(held_out))
    estimators = [
        settings.estimator(target).setParams(validationTol=least_improvement)
        for target in AMOUNT_COLUMNS
    ]
    models = trainer.fit_together(estimators, ~held_out, validation=held_out)

    def evaluate_model(target: str, label: str, model: Model) -> dict[str, object]:
        first_tree = (
            model.trees[0].setFeaturesCol(FEATURES_COL).setPredictionCol("first")
        )
        metrics_df = first_tree.transform(model.transform(validation_df)).agg(
            count("*").alias("validation_rows"),
            rmse(col("first"), col(label)).alias("first_rmse"),
            rmse(col(predicted(target)), col(label)).alias("final_rmse"),
            rmse(lit(means[label]), col(label)).alias("baseline_rmse"),
        )
        summary = {
            "target_name": target,
            "fit_rows": fit_rows,
            "rounds_kept": model.getNumTrees,
        }
        return summary | metrics_df.first().asDict()

    jobs = [
        partial(evaluate_model, *item, m)
        for item, m in zip(AMOUNT_COLUMNS.items(), models)
    ]
    return literal_rows(
        df.sparkSession, run_concurrently(df.sparkSession, jobs), _EARLY_STOPPING_SCHEMA
    )
