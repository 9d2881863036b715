"""Tests that cross-validation fits each fold's hyperparameter grid in shared data passes."""

import pytest

from offerloom.models.boosting import BoostingSettings
from offerloom.models.selection import cross_validate
from tests.comparison import index_by_key
from tests.test_boosting import users
from tests.test_growing import count_jobs_per_round


def test_trials_share_spark_jobs_but_have_independent_rmse(spark):
    df, trials = users(spark, 500), {}

    def run_cross_validation(settings):
        results_df = cross_validate(df, "cost", [1], [5, 10], 2, settings)
        trials[settings.trees] = index_by_key(results_df, "step_percent")

    assert count_jobs_per_round(spark, run_cross_validation) < 3
    single_trial = cross_validate(
        df, "cost", [1], [10], 2, BoostingSettings(trees=11)
    ).first()
    assert trials[11][10]["cv_rmse"] == pytest.approx(single_trial["cv_rmse"])
    assert trials[11][5]["cv_rmse"] > single_trial["cv_rmse"]
