"""Check that on empty input, reports return their fixed rows and all other results are empty."""

import pytest

from offerloom.plans import (
    evaluation,
    features,
    history,
    lookups,
    scoring,
    storing,
    traffic,
    training,
    upkeep,
)
from offerloom.schema import TABLE_SCHEMAS
from offerloom.streaming import operations, rehearsal, serving
from tests import samples

EXPECTED_ROW_COUNTS = {
    history.infer_history_schema: 18,
    history.describe_text: 7,
    history.approx_history_quantiles: 310,
    features.feature_deviations: 2,
    evaluation.offer_rmse: 2,
    evaluation.model_auc_score: 6,
    evaluation.function_threshold_sweep: 114,
    evaluation.boosting_error_curve: 32,
    traffic.training_serving_drift: 9,
    traffic.approx_frequent_values: 0,
    lookups.lookup_offer_as_of: 0,
    storing.upsert_offer_cache: 0,
    serving.stream_score_to_cache: 0,
    operations.stream_restart_recovery: 0,
    rehearsal.feed_serve_and_verify: 0,
    history.vet_export_files: 0,
    scoring.explain_profile_offers: 0,
    upkeep.repair_stores: 0,
}


@pytest.fixture(scope="module")
def empty_dir(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("empty")
    for table_name in TABLE_SCHEMAS:
        samples.add_rows(data_dir, table_name, [])
    samples.add_offer_texts(data_dir)
    return samples.add_model(data_dir, trees=4)


@pytest.mark.parametrize("job", EXPECTED_ROW_COUNTS, ids=lambda job: job.__name__)
def test_jobs_succeed_on_empty_tables(spark, empty_dir, job):
    assert len(job(spark, empty_dir).collect()) == EXPECTED_ROW_COUNTS[job]


def test_training_raises_on_empty_input(spark, empty_dir):
    with pytest.raises(ValueError, match="no rows to train on"):
        training.fit_offer_regressors(spark, empty_dir)
