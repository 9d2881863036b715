"""Jobs that train, tune, save and promote the offer models."""

from __future__ import annotations

from functools import partial

from pyspark.ml import PipelineModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, lit

from offerloom.models import selection
from offerloom.models.assessment import compare_models, held_out_metrics, with_agreement
from offerloom.models.boosting import (
    BoostingSettings,
    fit_models,
    probability_column_name,
)
from offerloom.models.export import attribute_importances
from offerloom.models.registry import (
    ModelRegistry,
    has_model_tables,
    load_model,
    to_serving_model,
)
from offerloom.operators import profiling
from offerloom.operators.keyed import collect_ids_by_key
from offerloom.operators.preparation import (
    complete_profiles,
    fill_and_label,
    train_test_split,
    with_random_split,
)
from offerloom.operators.reshaping import literal_rows, stack_measures
from offerloom.plans.preparation import training_set
from offerloom.schema import (
    AMOUNT_COLUMNS,
    AMOUNTS,
    ATTRIBUTES,
    FUNCTIONS,
    HISTORY_SCHEMA,
    PREDICTIONS,
    predicted,
)
from offerloom.session import application_dir, run_concurrently, job_dir, materialize
from offerloom.sources.history_export import read_export_files, unpack_export
from offerloom.sources.tables import read_table, table_path
from offerloom.stores.folder import Folder

_IMPORTANCE_SCHEMA = {
    "target_name": "string",
    "attribute_name": "string",
    "importance": "double",
}


def train_from_export(
    spark: SparkSession,
    export_path: str,
    model_path: str,
    settings: BoostingSettings = BoostingSettings(),
) -> PipelineModel:
    """Train the eight models on the CSV files at ``export_path`` and release them for serving.

    The export is parsed once, imputed, labelled and randomly split. Encoders and models are
    fitted on the training split only. The new version in the registry at ``model_path`` includes
    the reports ``metrics`` (from the test split), ``importance``, ``null_counts``,
    ``numeric_summary`` and ``text_summary``.
    """
    split_history = materialize(
        with_random_split(read_export_files(spark, export_path))
    )
    train, test = train_test_split(fill_and_label(split_history))
    history = split_history.select(*HISTORY_SCHEMA)
    fit = partial(fit_models, train, settings=settings)
    # Fitting leaves cores idle between its many short jobs, so compute the summaries concurrently.
    # They do not depend on the model.
    model, summaries, row_count = run_concurrently(
        spark, [fit, partial(_compute_summaries, history), history.count]
    )

    input_rows = lit(row_count).cast("bigint").alias("input_rows")
    importance_rows = [
        dict(zip(_IMPORTANCE_SCHEMA, (target, *item)))
        for target, importances in attribute_importances(model).items()
        for item in importances.items()
    ]
    reports = {
        "metrics": held_out_metrics(to_serving_model(model), train, test).select(
            "target_name",
            "metric_name",
            "metric_value",
            "baseline",
            input_rows,
            "test_rows",
        ),
        "importance": literal_rows(spark, importance_rows, _IMPORTANCE_SCHEMA),
        **summaries,
    }
    registry = ModelRegistry(spark, model_path)
    registry.release(registry.add(model, reports))
    return model


def train_offer_models(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Run ``train_from_export`` on the archived export and return each model's test metrics.

    If ``work_dir`` is omitted, the model is saved to the path used by ``trained_model_path``.
    """
    model_path = work_dir or _default_model_path(spark, data_dir)
    train_from_export(spark, _unpacked_export(spark, data_dir), model_path)
    return ModelRegistry(spark, model_path).report("metrics")


def trained_model_path(spark: SparkSession, data_dir: str) -> str:
    """Return the model path for this export, running ``train_offer_models`` first if needed.

    A model is reused only if this Spark application trained it on the same files.
    """
    model_path = _default_model_path(spark, data_dir)
    if ModelRegistry(spark, model_path).serving_version() is None:
        train_offer_models(spark, data_dir)
    return model_path


def attribute_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the trained model's normalized feature importance per target and attribute."""
    return ModelRegistry(spark, trained_model_path(spark, data_dir)).report(
        "importance"
    )


def model_roundtrip(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Train, save and reload a model, then compare its predictions for all complete profiles.

    The new model supersedes the one in the registry at ``work_dir``, or else the deployed one. The
    in-memory model is compared with both saved formats: the MLlib pipeline and the serving model.
    """
    registry = _open_serving_registry(spark, data_dir, work_dir)
    trained_model = train_from_export(
        spark, _unpacked_export(spark, data_dir), registry.path
    )
    profiles = complete_profiles(read_table(spark, data_dir, "user_profiles"))
    serving_model, saved_pipeline = run_concurrently(
        spark, [registry.load, registry.load_stages]
    )
    compared = with_agreement(
        collect_ids_by_key(profiles, ATTRIBUTES, "id"),
        serving_model,
        [trained_model, saved_pipeline],
    )
    predictions_match = col("agreed").alias("same_after_load")
    return compared.select(explode("id").alias("id"), *PREDICTIONS, predictions_match)


def fit_offer_regressors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the payment and subscription length regressors and score the held-out users."""
    train, test = train_test_split(training_set(spark, data_dir))
    scored = fit_models(train, AMOUNTS).transform(test)
    return scored.select("user_id", *AMOUNT_COLUMNS.values(), *map(predicted, AMOUNTS))


def fit_function_classifiers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a usage classifier per app function and return probabilities for the held-out rows."""
    train, test = train_test_split(training_set(spark, data_dir))
    measures = {
        name: {
            "label": col(name),
            "probability": vector_to_array(probability_column_name(name))[1],
        }
        for name in FUNCTIONS
    }
    scored = fit_models(train, FUNCTIONS).transform(test)
    per_function = scored.select("user_id", stack_measures("target_name", measures))
    return per_function.withColumn(
        "prediction", (col("probability") > 0.5).cast("double")
    )


def tune_cost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cross-validate the cost model over two depths and two step sizes on the training split."""
    train, _ = train_test_split(training_set(spark, data_dir))
    return selection.cross_validate(
        train, "cost", depths=(4, 6), step_percents=(5, 10), folds=3
    )


def boost_early_stop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each regressor's tree count by early stopping, validating on 1/8 of training users."""
    train, _ = train_test_split(training_set(spark, data_dir))
    return selection.evaluate_early_stopping(
        train, first_validation_bucket=70, least_improvement=1e-4
    )


def retrain_and_promote(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Retrain on the newer history and promote the candidate only if it beats the serving model.

    An empty registry at ``work_dir`` is seeded with the deployed model. The candidate is registered
    as a new version, with the comparison as its ``metrics``, whether or not it is promoted.
    """
    registry = _open_serving_registry(spark, data_dir, work_dir)
    train, test = train_test_split(training_set(spark, data_dir))
    candidate = fit_models(train)
    metrics = compare_models(registry.load(), to_serving_model(candidate), test)
    version = registry.add(candidate, {"metrics": metrics})
    saved_metrics = registry.report("metrics", version)
    if saved_metrics.first()["promoted"]:
        registry.release(version)
    return saved_metrics


def _compute_summaries(history: DataFrame) -> dict[str, DataFrame]:
    """Materialize the profiling reports for the training data."""
    numeric_columns = profiling.columns_with_role(history, "numeric")
    categorical_columns = profiling.columns_with_role(history, "categorical")
    return {
        "null_counts": materialize(profiling.null_counts(history)),
        "numeric_summary": materialize(
            profiling.numeric_summary(history, numeric_columns)
        ),
        "text_summary": materialize(
            profiling.text_summary(history, categorical_columns)
        ),
    }


def _open_serving_registry(
    spark: SparkSession, data_dir: str, work_dir: str | None
) -> ModelRegistry:
    """Open the registry at ``work_dir``, seeding a new one with the deployed model, if any."""
    registry = ModelRegistry(spark, job_dir(spark, "models", work_dir))
    if registry.serving_version() is None and has_model_tables(spark, data_dir):
        registry.release(registry.add(load_model(spark, data_dir)))
    return registry


def _unpacked_export(spark: SparkSession, data_dir: str) -> str:
    export_dir = job_dir(spark, "export")
    unpack_export(read_table(spark, data_dir, "history_csv_lines"), export_dir)
    return export_dir


def _default_model_path(spark: SparkSession, data_dir: str) -> str:
    export = Folder(spark, table_path(data_dir, "history_csv_lines"))
    return f"{application_dir(spark)}/models-{export.fingerprint()}"
