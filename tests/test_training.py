"""Tests for the training jobs, run with production settings and evaluated on held-out data."""

import math
import random
from statistics import fmean

import numpy as np
import pytest
from pyspark.ml.evaluation import BinaryClassificationEvaluator, RegressionEvaluator
from pyspark.sql.functions import col

from offerloom.models.assessment import held_out_metrics
from offerloom.models.registry import ModelRegistry, load_model
from offerloom.operators.metrics import exact_auc
from offerloom.operators.offers import read_wording
from offerloom.operators.preparation import train_test_split
from offerloom.plans import scoring, training
from offerloom.plans.preparation import drop_incomplete_profiles, training_set
from offerloom.schema import (
    AMOUNT_COLUMNS,
    FUNCTIONS,
    LABEL_COLUMNS,
    PREDICTIONS,
    TARGETS,
    predicted,
)
from offerloom.sources.tables import read_table
from offerloom.stores.tables import SnapshotTable
from tests import samples
from tests.comparison import assert_same_rows, index_by_key, records, run_sql


@pytest.fixture(scope="module")
def sides(spark, larger_dir):
    return train_test_split(training_set(spark, larger_dir))


def mean_baseline_rmse(splits, column: str) -> float:
    train_values, test_values = (
        [row[column] for row in df.select(column).collect()] for df in splits
    )
    train_mean = fmean(train_values)
    return math.sqrt(fmean((value - train_mean) ** 2 for value in test_values))


def test_models_trained_on_csv_export_beat_baselines(spark, larger_dir):
    results = index_by_key(
        training.train_offer_models(spark, larger_dir), "target_name"
    )
    lines_sql = "FROM history_csv_lines WHERE line_text <> '' AND line_text NOT LIKE 'user_id,%'"
    row_count = len(run_sql(larger_dir, lines_sql))
    assert results.keys() == set(TARGETS)
    for target, result in results.items():
        assert result["input_rows"] == row_count
        assert result["test_rows"] == pytest.approx(
            row_count / 5, abs=2 * math.sqrt(row_count)
        )
        if target in FUNCTIONS:
            assert result["metric_value"] >= 0.55
        else:
            assert result["metric_value"] <= 0.95 * result["baseline"]

    registry = ModelRegistry(spark, training.trained_model_path(spark, larger_dir))
    report_names = ("null_counts", "numeric_summary", "text_summary")
    assert [registry.report(name).count() for name in report_names] == [18, 10, 7]


def test_held_out_metrics_match_mllib_evaluators(spark, sample_dir):
    model = load_model(spark, sample_dir)
    train_df, test_df = train_test_split(training_set(spark, sample_dir))
    results = index_by_key(held_out_metrics(model, train_df, test_df), "target_name")
    scored_df = model.transform(test_df)
    for target, label_col in LABEL_COLUMNS.items():
        prediction_col = predicted(target)
        if target in FUNCTIONS:
            evaluator = BinaryClassificationEvaluator(
                rawPredictionCol=prediction_col, labelCol=label_col
            )
        else:
            evaluator = RegressionEvaluator(
                predictionCol=prediction_col, labelCol=label_col
            )
        assert results[target]["metric_value"] == pytest.approx(
            evaluator.evaluate(scored_df)
        )


def test_feature_importances_sum_to_one_per_target(spark, larger_dir):
    importance_df = training.attribute_importance(spark, larger_dir)
    importances = index_by_key(importance_df, "target_name", "attribute_name")
    assert (
        len(importances) == 72
        and min(row["importance"] for row in importances.values()) >= 0
    )
    for target in TARGETS:
        total = sum(
            row["importance"]
            for row in importances.values()
            if row["target_name"] == target
        )
        assert total == pytest.approx(1)


def test_profiles_are_scored_and_described_with_saved_model(
    spark, larger_dir, tmp_path
):
    described_df = scoring.score_and_describe_profiles(spark, larger_dir, str(tmp_path))
    stages = ModelRegistry(
        spark, training.trained_model_path(spark, larger_dir)
    ).load_stages()
    expected_df = stages.transform(drop_incomplete_profiles(spark, larger_dir))
    assert_same_rows(
        described_df.select("id", *PREDICTIONS), expected_df.select("id", *PREDICTIONS)
    )

    offer_texts = read_wording(read_table(spark, larger_dir, "offer_texts"))
    rows = records(described_df)
    for row in rows:
        selected = ", ".join(
            offer_texts[name] for name in FUNCTIONS if row[predicted(name)] == 1
        )
        assert row["selected_functions"] == selected
        assert row["tariff_description"] == offer_texts["prefix"] + (
            selected or offer_texts["none"]
        )
    rejected_count = SnapshotTable(spark, tmp_path).read().count()
    assert (
        len(rows) + rejected_count
        == read_table(spark, larger_dir, "user_profiles").count()
    )


def test_model_saved_over_existing_predicts_same_after_reload(
    spark, awkward_dir, tmp_path
):
    result_pdf = training.model_roundtrip(spark, awkward_dir, str(tmp_path)).toPandas()
    assert len(result_pdf) == drop_incomplete_profiles(spark, awkward_dir).count()
    assert result_pdf["same_after_load"].all() and np.isfinite(
        result_pdf[list(PREDICTIONS)]
    ).all(axis=None)
    registry = ModelRegistry(spark, tmp_path)
    assert registry.versions()[1:] == [registry.serving_version()]


def test_regressors_beat_mean_baseline(spark, larger_dir, sides):
    scored_df = training.fit_offer_regressors(spark, larger_dir)
    id_and_label_cols = ["user_id", *AMOUNT_COLUMNS.values()]
    assert_same_rows(
        scored_df.select(id_and_label_cols), sides[1].select(id_and_label_cols)
    )
    for target, label_col in AMOUNT_COLUMNS.items():
        evaluator = RegressionEvaluator(
            predictionCol=predicted(target), labelCol=label_col
        )
        rmse = evaluator.evaluate(scored_df)
        assert rmse <= 0.95 * mean_baseline_rmse(sides, label_col)


def test_classifiers_meet_minimum_auc(spark, larger_dir, sides):
    scored_df = training.fit_function_classifiers(spark, larger_dir)
    auc_rows = records(
        exact_auc(scored_df.withColumn("score", col("probability")), ["target_name"])
    )
    assert (
        len(auc_rows) == len(FUNCTIONS) and min(row["auc"] for row in auc_rows) >= 0.65
    )
    rows = records(scored_df)
    assert len(rows) == len(FUNCTIONS) * sides[1].count()
    assert all(row["prediction"] == (row["probability"] > 0.5) for row in rows)


def test_classifiers_handle_edge_case_rows_and_all_null_counter(spark, tmp_path):
    history_rows = samples.make_history_rows(random.Random(3), 3000)
    data_dir = samples.add_rows(tmp_path, "user_history", history_rows)
    scored_df = training.fit_function_classifiers(spark, data_dir)
    # With fewer held-out rows, sampling noise in the AUC exceeds its margin over the threshold.
    assert scored_df.count() >= 500 * len(FUNCTIONS)
    auc_df = exact_auc(
        scored_df.withColumn("score", col("probability")), ["target_name"]
    )
    auc_by_target = {
        target: row["auc"]
        for target, row in index_by_key(auc_df, "target_name").items()
    }
    assert (
        auc_by_target.pop("function_sos_signal") is None
        and min(auc_by_target.values()) >= 0.65
    )
    assert scored_df.where(
        "target_name = 'function_sos_signal' AND prediction = 1"
    ).isEmpty()


def test_cross_validation_scores_every_row_and_selects_lowest_rmse(
    spark, larger_dir, sides
):
    trials = index_by_key(
        training.tune_cost_model(spark, larger_dir), "max_depth", "step_percent"
    )
    assert list(trials) == [(4, 5), (4, 10), (6, 5), (6, 10)]
    assert {trial["scored_rows"] for trial in trials.values()} == {sides[0].count()}
    (best_trial,) = (trial for trial in trials.values() if trial["chosen"])
    assert best_trial["cv_rmse"] == min(trial["cv_rmse"] for trial in trials.values())
    assert best_trial["cv_rmse"] < best_trial["baseline_rmse"]


def test_early_stopping_keeps_only_rounds_that_reduce_rmse(spark, larger_dir, sides):
    results = index_by_key(training.boost_early_stop(spark, larger_dir), "target_name")
    validation_count = sides[0].where("split_bucket BETWEEN 70 AND 79").count()
    assert results.keys() == AMOUNT_COLUMNS.keys()
    for row in results.values():
        assert row["validation_rows"] == validation_count
        assert row["fit_rows"] == sides[0].count() - validation_count
        assert 1 <= row["rounds_kept"] < 50
        assert (
            row["final_rmse"] <= row["first_rmse"]
            and row["final_rmse"] < row["baseline_rmse"]
        )


def test_retrained_model_is_promoted_only_if_it_beats_deployed_model(
    spark, awkward_dir, tmp_path
):
    registry = ModelRegistry(spark, tmp_path)
    first_run = records(training.retrain_and_promote(spark, awkward_dir, str(tmp_path)))
    assert all(
        row["improved"] == (row["new_error"] < row["deployed_error"])
        for row in first_run
    )
    assert sum(row["improved"] for row in first_run) > 4 and all(
        row["promoted"] for row in first_run
    )
    assert registry.serving_version() == registry.versions()[1]

    second_run = records(
        training.retrain_and_promote(spark, awkward_dir, str(tmp_path))
    )
    assert not any(row["promoted"] for row in second_run)
    assert (
        len(registry.versions()) == 3
        and registry.serving_version() == registry.versions()[1]
    )
