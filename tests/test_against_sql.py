"""Check that every job with an exact result matches its DuckDB reference query."""

import pytest

from offerloom.plans import (
    evaluation,
    evaluation_sql,
    features,
    features_sql,
    history,
    history_sql,
    lookups,
    lookups_sql,
    preparation,
    preparation_sql,
    registrations,
    registrations_sql,
    rendering,
    rendering_sql,
    scoring,
    scoring_sql,
    storing,
    storing_sql,
    traffic,
    traffic_sql,
    upkeep,
    upkeep_sql,
)
from offerloom.streaming import (
    ingest,
    ingest_sql,
    monitors,
    monitors_sql,
    operations,
    rehearsal,
    rehearsal_sql,
    serving,
    serving_sql,
)
from tests.comparison import assert_matches_sql
from tests.query_plans import assert_scalable_plans, get_formatted_plan

JOBS = [
    (registrations.parse_registrations, registrations_sql.VALID_REGISTRATIONS),
    (registrations.reject_registrations, registrations_sql.REJECTED_MESSAGES),
    (registrations.count_envelope_variants, registrations_sql.ENVELOPE_VARIANTS),
    (registrations.audit_payload_fields, registrations_sql.PAYLOAD_FIELDS),
    (history.read_history_csv, history_sql.TYPED_EXPORT),
    (history.vet_export_files, history_sql.HEADER_VALIDATION),
    (history.infer_history_schema, history_sql.INFERRED_TYPES),
    (history.null_profile, history_sql.NULL_COUNTS),
    (history.describe_numeric, history_sql.NUMERIC_SUMMARY),
    (history.describe_text, history_sql.TEXT_SUMMARY),
    (
        preparation.drop_incomplete_profiles,
        preparation_sql.PROFILES_WITH_ALL_ATTRIBUTES,
    ),
    (preparation.impute_mean, preparation_sql.FILLED_NUMBERS),
    (preparation.impute_unknown, preparation_sql.FILLED_TEXTS),
    (preparation.function_label_balance, preparation_sql.LABEL_BALANCE),
    (preparation.split_keyed, preparation_sql.KEYED_SPLIT),
    (preparation.prepare_training_set, preparation_sql.PREPARED_ROWS),
    (features.index_categories, features_sql.VOCABULARY),
    (features.one_hot_profiles, features_sql.ONE_HOT_BLOCKS),
    (features.assemble_features, features_sql.FEATURE_VECTORS),
    (features.feature_deviations, features_sql.FEATURE_STDDEVS),
    (features.scale_features, features_sql.SCALED_FEATURES),
    (scoring.score_profiles_batch, scoring_sql.PROFILE_OFFERS),
    (scoring.score_by_stages, scoring_sql.STAGE_RESULTS),
    (scoring.explain_profile_offers, scoring_sql.ATTRIBUTE_CONTRIBUTIONS),
    (scoring.impute_at_serving, scoring_sql.FILLED_PROFILE_OFFERS),
    (scoring.rescore_offer_changes, scoring_sql.OFFER_CHANGES),
    (evaluation.offer_rmse, evaluation_sql.AMOUNT_ERRORS),
    (evaluation.offer_error_by_segment, evaluation_sql.SEGMENT_ERRORS),
    (evaluation.offer_auc_hard, evaluation_sql.FUNCTION_CONFUSION),
    (evaluation.model_auc_score, evaluation_sql.FUNCTION_AUC),
    (evaluation.function_threshold_sweep, evaluation_sql.THRESHOLD_SWEEP),
    (evaluation.function_calibration, evaluation_sql.CALIBRATION_BANDS),
    (evaluation.boosting_error_curve, evaluation_sql.ERROR_CURVE),
    (traffic.unseen_categories, traffic_sql.UNSEEN_CATEGORIES),
    (traffic.training_serving_drift, traffic_sql.ATTRIBUTE_DRIFT),
    (rendering.render_function_texts, rendering_sql.FUNCTION_SLOTS),
    (rendering.describe_offers, rendering_sql.DESCRIBED_OFFERS),
    (rendering.offer_bundle_mix, rendering_sql.BUNDLE_MIX),
    (storing.narrow_offers, storing_sql.DOWNCAST_OFFERS),
    (storing.upsert_offer_cache, storing_sql.MERGED_CACHE),
    (lookups.first_stored_offer, lookups_sql.FIRST_USERS_OFFER),
    (lookups.decode_cache_entries, lookups_sql.DECODED_ENTRIES),
    (lookups.lookup_cached_offers, lookups_sql.CACHED_ANSWERS),
    (lookups.explain_cache_misses, lookups_sql.DAILY_LOOKUP_OUTCOMES),
    (lookups.lookup_offer_as_of, lookups_sql.OFFERS_AS_OF_REQUESTS),
    (upkeep.compact_offer_table, upkeep_sql.DEDUPLICATED_OFFERS),
    (upkeep.rebuild_offer_cache, upkeep_sql.REBUILT_CACHE),
    (upkeep.reconcile_stores, upkeep_sql.STORE_RECONCILIATION),
    (upkeep.repair_stores, upkeep_sql.REPAIRED_STORES),
    (upkeep.backfill_missing_offers, upkeep_sql.BACKFILLED_OFFERS),
    (ingest.stream_read_registrations, ingest_sql.PARTITION_STATS),
    (ingest.stream_parse_registrations, ingest_sql.TIMED_REGISTRATIONS),
    (ingest.stream_dedupe_registrations, ingest_sql.DISTINCT_REGISTRATIONS),
    (monitors.stream_hourly_registrations, monitors_sql.HOURLY_REGISTRATIONS),
    (monitors.stream_reject_rates, monitors_sql.HOURLY_OUTCOMES),
    (monitors.stream_registration_bursts, monitors_sql.BURSTS),
    (serving.stream_score_to_cache, serving_sql.SERVED_CACHE),
    (serving.stream_score_filling_gaps, serving_sql.IMPUTED_OFFERS),
    (serving.stream_describe_offers, serving_sql.DESCRIBED_MESSAGES),
    (serving.store_offer_batches, serving_sql.STORED_BATCHES_PER_USER),
    (operations.stream_restart_recovery, serving_sql.SERVED_TABLE_WITH_CACHED_COST),
    (rehearsal.feed_serve_and_verify, rehearsal_sql.PROFILE_OUTCOMES),
]

parametrize_jobs = pytest.mark.parametrize(
    ("job", "sql"), JOBS, ids=[job.__name__ for job, _ in JOBS]
)


@parametrize_jobs
def test_matches_sql_on_sample_tables(spark, sample_dir, written_plans, job, sql):
    result_df = job(spark, sample_dir)
    assert_scalable_plans(get_formatted_plan(result_df), *written_plans)
    assert_matches_sql(result_df, sample_dir, sql)


@parametrize_jobs
def test_matches_sql_with_edge_case_tables_and_session(
    awkward_session, awkward_dir, job, sql
):
    assert_matches_sql(job(awkward_session, awkward_dir), awkward_dir, sql)
