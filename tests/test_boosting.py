"""Check that training preserves its settings at any scale and sizes tasks for MLlib's memory use."""

import pytest
from pyspark.ml.feature import StandardScaler
from pyspark.sql.functions import col, lit, when

from offerloom.models import boosting, selection
from offerloom.models.boosting import BoostingSettings, Trainer, fit_models, task_count
from offerloom.models.encoder import RAW_FEATURES_COL, feature_count, fit_encoder
from offerloom.models.nodes import ModelTooLargeError
from offerloom.session import MODEL_BYTES, materialize
from tests.comparison import records
from tests.samples import DEFAULT_ATTRIBUTES


def users(spark, num_rows: int, platforms: int = 3):
    """Generate synthetic users whose payments correlate with their child's age."""
    row_id = col("id")
    default_cols = {name: lit(value) for name, value in DEFAULT_ATTRIBUTES.items()}
    derived_cols = {
        "platform": (row_id % platforms).cast("string"),
        "child_age": (row_id % 17).cast("int"),
        "total_payments_usd": row_id % 17 * 10.0 + row_id % 7,
        "subscription_days_amount": (row_id % 17 * 3 + row_id % 5).cast("int"),
        "function_map": (row_id % 17 > 8).cast("int"),
        "split_bucket": (row_id % 80).cast("int"),
    }
    return spark.range(num_rows).withColumns(default_cols | derived_cols)


def test_duplicate_rows_are_fitted_unweighted_with_production_settings(spark):
    model = fit_models(
        users(spark, 60_000), ("cost", "function_map"), BoostingSettings(trees=2)
    )
    for ensemble in model.stages[-2:]:
        assert not ensemble.isSet("weightCol")
        assert (ensemble.getMinInstancesPerNode(), ensemble.getSubsamplingRate()) == (
            5,
            0.8,
        )


def test_cross_validation_materializes_training_data_once(spark, monkeypatch):
    materialized = []
    monkeypatch.setattr(
        boosting, "materialize", lambda df: materialized.append(df) or materialize(df)
    )
    selection.cross_validate(
        users(spark, 500), "cost", [2], [5, 10], 2, BoostingSettings(trees=1)
    )
    assert len(materialized) == 1


def test_task_count_grows_with_feature_count(spark, monkeypatch):
    counts = [
        task_count(10**9, num_features, cores=8) for num_features in (10, 1_000, 10_000)
    ]
    assert counts == [4_000, 31_250, 312_500]

    monkeypatch.setattr(boosting, "_MOST_CELLS_PER_TASK", 20_000)
    trainers = [
        Trainer(users(spark, 1000, n), [], BoostingSettings(), 1) for n in (2, 92)
    ]
    assert [trainer.rows.rdd.getNumPartitions() for trainer in trainers] == [1, 5]


def test_category_count_is_limited_only_by_measured_model_size(spark, configure):
    high_cardinality_df = users(spark, 61_000, platforms=61_000)
    assert feature_count(fit_encoder(high_cardinality_df)) == 61_000 + 8
    configure({MODEL_BYTES: "1000000"})
    with pytest.raises(ModelTooLargeError, match=MODEL_BYTES):
        fit_encoder(high_cardinality_df)


def test_early_stopping_fits_and_validates_on_separate_rows(spark):
    df = users(spark, 1600)
    for row in records(
        selection.evaluate_early_stopping(df, 60, 1e-4, BoostingSettings(trees=4))
    ):
        assert (row["fit_rows"], row["validation_rows"]) == (1200, 400)
        assert row["final_rmse"] <= row["first_rmse"] < row["baseline_rmse"]


@pytest.mark.parametrize("count", [1, 3, 1000])
def test_scaler_matches_full_fit_without_vectorizing_every_row(
    spark, monkeypatch, count
):
    row_id = col("id")
    edge_case_cols = {
        "ip_country": when(row_id % 4 > 0, (row_id % 3).cast("string")),
        "device_country": when(row_id < 2, "Unknown").otherwise(row_id.cast("string")),
    }
    users_df = users(spark, count).withColumns(edge_case_cols)
    fit = StandardScaler.fit
    fit_inputs = []
    monkeypatch.setattr(
        StandardScaler, "fit", lambda self, df: fit_inputs.append(df) or fit(self, df)
    )
    encoder = fit_encoder(users_df, 5)
    assert [df.count() for df in fit_inputs] == [2]
    expected = fit(
        StandardScaler(inputCol=RAW_FEATURES_COL), encoder.transform(users_df)
    )
    assert encoder.stages[-1].std.toArray() == pytest.approx(
        expected.std.toArray(), rel=1e-12
    )
    assert encoder.stages[-1].mean.toArray() == pytest.approx(
        expected.mean.toArray(), rel=1e-12
    )
