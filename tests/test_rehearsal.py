"""Tests for publishing synthetic profiles to a running serving job."""

from offerloom.stores.offers import OfferStores
from offerloom.streaming.operations import batch_reports
from offerloom.streaming.rehearsal import (
    NUM_CHUNKS,
    feed_serve_and_verify,
    get_user_outcomes,
)
from tests import samples
from tests.comparison import assert_same_rows


def test_single_job_serves_all_chunks_and_rerun_is_idempotent(spark, tmp_path):
    expected_outcomes = dict.fromkeys(range(20), "served") | {
        -1: "negative_id",
        2**31: "bad_field",
    }
    profiles = [
        samples.DEFAULT_ATTRIBUTES | {"id": user_id} for user_id in expected_outcomes
    ]
    data_dir = samples.add_model(
        samples.add_rows(tmp_path / "data", "user_profiles", profiles)
    )
    work_dir = str(tmp_path / "work")

    first_run_df = feed_serve_and_verify(spark, data_dir, work_dir)
    assert dict(first_run_df.select("id", "outcome").collect()) == expected_outcomes
    assert_same_rows(feed_serve_and_verify(spark, data_dir, work_dir), first_run_df)
    assert not spark.streams.active

    stores = OfferStores.existing(spark, work_dir)
    batches = batch_reports(stores.journal).collect()
    assert sorted(batch["batch_no"] for batch in batches) == list(range(NUM_CHUNKS))
    assert sum(batch["messages"] for batch in batches) == len(profiles)
    assert get_user_outcomes(spark.range(99, 100), stores).first()["outcome"] == "lost"
