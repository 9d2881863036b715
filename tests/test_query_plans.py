"""Tests for query plan properties that determine performance on large inputs."""

from offerloom.models.registry import load_model
from offerloom.operators.offers import latest_offers
from offerloom.operators.registrations import classify_messages, valid_registrations
from offerloom.plans import lookups, preparation
from offerloom.schema import ATTRIBUTES
from offerloom.sources.tables import read_table
from offerloom.streaming.serving import score_messages
from tests.query_plans import get_formatted_plan, get_plan_operators


def test_filters_do_not_duplicate_json_parsing(spark, sample_dir):
    log_df = read_table(spark, sample_dir, "registration_log")
    filtered_df = valid_registrations(log_df).where(
        "child_age > 3 AND platform <> ip_country"
    )
    parse_count = get_formatted_plan(classify_messages(log_df)).count("from_json")
    assert get_formatted_plan(filtered_df).count("from_json") == parse_count == 4
    assert "msg_key" not in get_formatted_plan(filtered_df)


def test_serving_scores_all_targets_in_one_udf_call_without_shuffle(spark, sample_dir):
    log_df = read_table(spark, sample_dir, "registration_log")
    scored_df = score_messages(classify_messages(log_df), load_model(spark, sample_dir))
    assert "Exchange" not in get_plan_operators(scored_df)
    assert get_formatted_plan(scored_df).count("tree_margins(") == 1


def test_scans_use_predicate_pushdown_and_column_pruning(spark, sample_dir):
    profiles_plan = get_formatted_plan(
        preparation.drop_incomplete_profiles(spark, sample_dir)
    )
    assert all(f"IsNotNull({name})" in profiles_plan for name in ATTRIBUTES)
    split_plan = get_formatted_plan(preparation.split_keyed(spark, sample_dir))
    assert "ReadSchema: struct<user_id:bigint>" in split_plan


def test_latest_offers_uses_partial_aggregation_before_single_shuffle(
    spark, sample_dir
):
    operators = get_plan_operators(
        latest_offers(read_table(spark, sample_dir, "stored_offers"))
    )
    assert operators.count("Exchange") == 1
    assert any(
        name.endswith("Aggregate") for name in operators[: operators.index("Exchange")]
    )


def test_first_stored_offer_avoids_global_sort(spark, sample_dir):
    operators = get_plan_operators(lookups.first_stored_offer(spark, sample_dir))
    assert "TakeOrderedAndProject" in operators and "Exchange" not in operators
