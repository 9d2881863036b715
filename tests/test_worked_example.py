"""Tests every deterministic job on a small synthetic dataset against hand-computed results.

The model has one split per target: platform ``bb`` gets 20 for amount targets and a margin of 0.5
for function targets. All other platforms get 10 and -0.5, respectively.
"""

import json
from math import exp, log, sqrt

import pytest

from offerloom.cli import discover_jobs
from offerloom.schema import (
    FUNCTION_COUNTERS,
    FUNCTIONS,
    HISTORY_SCHEMA,
    TARGETS,
    TEXT_ATTRIBUTES,
)
from tests import samples
from tests.comparison import records
from tests.samples import (
    NAN,
    DEFAULT_ATTRIBUTES,
    at,
    make_envelope,
    message,
    make_offer,
)
from tests.test_against_sql import JOBS

HIGH_PROBABILITY = 1 / (1 + exp(-1))
MAP_TEXT = "function_map, ★"
PLATFORM = "attribute_name = 'platform'"
MAP = "target_name = 'function_map'"


def naive_timestamp_at(minute: int):
    return at(minute).replace(tzinfo=None)


def _make_user(
    user_id, platform, child_age, usage_count, payments, subscription_days
) -> dict:
    overrides = {"user_id": user_id, "platform": platform, "child_age": child_age}
    labels = {
        "total_payments_usd": payments,
        "subscription_days_amount": subscription_days,
    }
    return (
        DEFAULT_ATTRIBUTES
        | overrides
        | labels
        | dict.fromkeys(FUNCTION_COUNTERS.values(), usage_count)
    )


def _make_cache_entry(user_id: int, cost: float, minute: int, **overrides) -> dict:
    offer = make_offer(
        user_id, cost, inserted_datetime=int(at(minute).timestamp()), **overrides
    )
    return {"cache_key": str(user_id), "cache_value": json.dumps(offer)}


def _make_pending_offer(
    offer_seq: int, batch_id: int, user_id: int, cost: float, map_score: float = 0.0
) -> dict:
    metadata = {"offer_seq": offer_seq, "batch_id": batch_id, "scored_at": at(0)}
    return make_offer(user_id, cost, predicted_function_map=map_score, **metadata)


def _tree(target_index: int, target: str) -> list[dict]:
    root_id = 3 * target_index
    common = {"target_name": target, "tree_no": 1}
    split = {
        "feature_id": 0,
        "threshold": 1.0,
        "left_id": root_id + 1,
        "right_id": root_id + 2,
    }
    leaves = enumerate(
        (-0.5, 0.5) if target in FUNCTIONS else (10.0, 20.0), root_id + 1
    )
    return [
        common | split | {"node_id": root_id, "node_depth": 0, "node_value": 0.0},
        *[
            common | {"node_id": n, "node_depth": 1, "node_value": value}
            for n, value in leaves
        ],
    ]


@pytest.fixture(scope="module")
def example_dir(tmp_path_factory):
    features = [("platform", "bb", 0.5), ("child_age", None, 2.0)]
    features += [(name, "aa", 0.0) for name in TEXT_ATTRIBUTES]
    csv_lines = [
        ",".join(HISTORY_SCHEMA),
        "1,aa" + ",1" * 16,
        "",
        '3000000000,"a,""b"' + ",0.5" * 6,
    ]
    lookups = [
        (1, "1", 5),
        (1, "1", 5),
        (2, "2", 9),
        (3, "3", 9),
        (4, "01", 9),
        (5, "-5", 9),
    ]
    tables = {
        "model_features": [
            {
                "feature_id": n,
                "attribute_name": name,
                "category": category,
                "std_dev": std_dev,
            }
            for n, (name, category, std_dev) in enumerate(features)
        ],
        "model_nodes": [
            node
            for indexed_target in enumerate(TARGETS)
            for node in _tree(*indexed_target)
        ],
        "history_csv_lines": [
            {"line_id": n, "file_name": "a.csv", "line_text": text}
            for n, text in enumerate(csv_lines)
        ],
        "user_history": [
            _make_user(1, "aa", 4, 0, 13.0, 10),
            _make_user(2, "bb", 9, 3, 16.0, 20),
            _make_user(8, "bb", None, None, NAN, 30),
            _make_user(None, None, 4, 1, 1.0, None),
        ],
        "user_profiles": [
            DEFAULT_ATTRIBUTES | {"id": n, "platform": platform, "child_age": age}
            for n, platform, age in [(1, "bb", 4), (2, "new", 0), (3, None, None)]
        ],
        "registration_log": [
            message(0, make_envelope(1, at(0)), 0, key="1"),
            message(1, make_envelope(1, at(0)), 30, key="1"),
            message(2, make_envelope(1, at(5), platform="bb"), 70, key="1"),
            message(3, make_envelope(3, platform="new"), 70, key="3"),
            message(5, b"{", 75),
            message(6, make_envelope(3, platform="bb", child_age=None), 80, key="3"),
        ],
        "stored_offers": [
            *[make_offer(1, 5.0, inserted_at=at(minute)) for minute in (0, 0, 5)],
            make_offer(1, 10.0, predicted_function_map=1.0, inserted_at=at(10)),
            make_offer(2, 20.0, inserted_at=at(10)),
            *[make_offer(user_id, 1.0, inserted_at=at(10)) for user_id in (4, 5, 6, 7)],
        ],
        "offer_cache": [
            _make_cache_entry(1, 10.0, 0, predicted_function_map=1.0),
            {"cache_key": "2", "cache_value": "{'user_id': 2, 'pre"},
            *[
                _make_cache_entry(user_id, 2.0, minute)
                for user_id, minute in [(4, 0), (5, 20), (6, 10), (9, 0)]
            ],
        ],
        "cache_lookups": [
            {"lookup_id": n, "cache_key": key, "requested_at": at(minute)}
            for n, key, minute in [*lookups, (6, "7", 10)]
        ],
        "pending_offers": [
            *[_make_pending_offer(1, 2, 1, 0.25, map_score=1.0)] * 2,
            _make_pending_offer(2, 1, 1, 7.0, map_score=0.5),
            _make_pending_offer(3, 1, -1, 1.0),
            _make_pending_offer(4, 1, 3, 1e39),
            _make_pending_offer(5, 1, 30, 3.0),
        ],
    }
    data_dir = tmp_path_factory.mktemp("example")
    for name, rows in tables.items():
        samples.add_rows(data_dir, name, rows)
    return samples.add_offer_texts(data_dir)


def expect(columns: str, *rows: tuple, where: str = "true") -> tuple:
    return columns.split(), where, rows


EXPECTED = {
    "parse_registrations": expect(
        "msg_offset user_id platform",
        (0, 1, "aa"),
        (1, 1, "aa"),
        (2, 1, "bb"),
        (3, 3, "new"),
    ),
    "reject_registrations": expect(
        "msg_offset reason field_name",
        (5, "bad_envelope", None),
        (6, "missing_field", "child_age"),
    ),
    "count_envelope_variants": expect(
        "readable schema_type schema_optional has_payload messages last_seen",
        (False, "", "", False, 1, naive_timestamp_at(75)),
        (True, "string", "false", True, 5, naive_timestamp_at(80)),
    ),
    "audit_payload_fields": expect(
        "field_name json_type messages declared",
        ("child_age", "null", 1, True),
        ("child_age", "number", 4, True),
        ("timestamp", "null", 2, False),
        ("timestamp", "string", 3, False),
        where="field_name IN ('child_age', 'timestamp')",
    ),
    "read_history_csv": expect(
        "line_id user_id ip_country is_organic malformed",
        (1, 1, "aa", 1, False),
        (3, 3_000_000_000, 'a,"b', None, True),
    ),
    "infer_history_schema": expect(
        "column_no inferred_type column_role",
        (1, "bigint", "ignored"),
        (2, "string", "categorical"),
        (8, "double", "numeric"),
        (9, "int", "numeric"),
        where="column_no IN (1, 2, 8, 9)",
    ),
    "null_profile": expect(
        "column_name total_rows null_rows nan_rows",
        ("platform", 4, 1, 0),
        ("total_payments_usd", 4, 0, 1),
        where="column_name IN ('platform', 'total_payments_usd')",
    ),
    "describe_numeric": expect(
        "value_count mean_value std_dev min_value max_value",
        (3, 10, sqrt((9 + 36 + 81) / 2), 1, 16),
        where="column_name = 'total_payments_usd'",
    ),
    "describe_text": expect(
        "value_count distinct_values min_value max_value",
        (3, 2, "aa", "bb"),
        where="column_name = 'platform'",
    ),
    "drop_incomplete_profiles": expect("id child_age", (1, 4), (2, 0)),
    "impute_mean": expect(
        "user_id child_age total_payments_usd",
        (None, 4, 1),
        (1, 4, 13),
        (2, 9, 16),
        (8, 5, 10),
    ),
    "impute_unknown": expect(
        "platform filled_fields", ("Unknown", 1), ("aa", 0), ("bb", 0), ("bb", 0)
    ),
    "function_label_balance": expect(
        "total_rows raw_positives filled_positives positive_share",
        (4, 2, 3, 0.75),
        where=MAP,
    ),
    "split_keyed": expect(
        "split_bucket split_name",
        (None, "train"),
        (5, "train"),
        (60, "train"),
        (93, "test"),
    ),
    "prepare_training_set": expect(
        "user_id platform subscription_days_amount function_map split_name",
        (None, "Unknown", 20, 1, "train"),
        (1, "aa", 10, 0, "train"),
        (2, "bb", 20, 1, "train"),
        (8, "bb", 30, 1, "test"),
    ),
    "index_categories": expect(
        "category_index category row_count",
        (0, "bb", 2),
        (1, "Unknown", 1),
        (2, "aa", 1),
        where=PLATFORM,
    ),
    "one_hot_profiles": expect(
        "id category_index hot_position",
        (1, 0, 0),
        (2, 3, None),
        (3, 3, None),
        where=PLATFORM,
    ),
    "assemble_features": expect(
        "id vector_size positions entries",
        (1, 11, [0, 1, 2, 3, 6, 7, 8, 9, 10], [1] * 8 + [4]),
        (2, 11, [0, 1, 2, 6, 7, 8, 9], [1] * 7),
    ),
    "feature_deviations": expect(
        "feature_position std_dev",
        (3, sqrt(1 / 3)),
        (4, 0.5),
        (5, 0.5),
        (10, sqrt(17 / 3)),
        where="std_dev > 0",
    ),
    "scale_features": expect(
        "id feature_position scaled_value", (1, 3, sqrt(3)), (1, 10, 4 / sqrt(17 / 3))
    ),
    "score_profiles_batch": expect(
        "user_id predicted_cost predicted_function_map", (1, 20, 1), (2, 10, 0)
    ),
    "score_by_stages": expect(
        "id known_categories scaled_sum margin probability prediction",
        (1, 7, 1 / 0.5 + 4 / 2, 0.5, HIGH_PROBABILITY, 1),
        (2, 6, 0, -0.5, 1 - HIGH_PROBABILITY, 0),
        where=MAP,
    ),
    "impute_at_serving": expect(
        "platform child_age filled_fields predicted_cost",
        ("Unknown", 5, 2, 10),
        where="id = 3",
    ),
    "rescore_offer_changes": expect(
        "user_id old_cost new_cost functions_added functions_removed", (1, 10, 20, 5, 0)
    ),
    "offer_rmse": expect(
        "target_name pairs rmse bias",
        ("cost", 2, sqrt((9 + 16) / 2), 0.5),
        ("subscription", 2, sqrt((100 + 400) / 2), -15),
    ),
    "offer_error_by_segment": expect(
        "category pairs rmse bias", ("aa", 1, 3, -3), ("bb", 1, 4, 4), where=PLATFORM
    ),
    "offer_auc_hard": expect(
        "true_pos false_pos true_neg false_neg auc", (0, 1, 0, 1, 0), where=MAP
    ),
    "model_auc_score": expect(
        "positives negatives auc", (3, 1, (1 + 1 + 0.5) / 3), where=MAP
    ),
    "function_threshold_sweep": expect(
        "cutoff_percent offered hits precision_value recall_value",
        (25, 4, 3, 0.75, 1),
        (50, 2, 2, 1, 2 / 3),
        (75, 0, 0, None, 0),
        where=f"{MAP} AND cutoff_percent % 25 = 0",
    ),
    "function_calibration": expect(
        "from_percent scored_rows mean_probability positive_share",
        (20, 2, 1 - HIGH_PROBABILITY, 0.5),
        (70, 2, HIGH_PROBABILITY, 1),
        where=MAP,
    ),
    "boosting_error_curve": expect(
        "metric_name metric_value",
        ("log_loss", -(3 * log(HIGH_PROBABILITY) + log(1 - HIGH_PROBABILITY)) / 4),
        ("rmse", sqrt((9 + 16 + 100 + 81) / 4)),
        where="round_no = 1 AND target_name IN ('cost', 'function_map')",
    ),
    "unseen_categories": expect(
        "attribute_name category messages users first_seen",
        ("platform", "new", 1, 1, naive_timestamp_at(70)),
    ),
    "training_serving_drift": expect(
        "class_count stability_index new_users",
        # Category proportions out of 24 (serving:training): bb 9:10, aa and Unknown 3:6 each, new 9:2.
        (4, (-1 * log(9 / 10) - 2 * 3 * log(3 / 6) + 7 * log(9 / 2)) / 24, 1),
        where=PLATFORM,
    ),
    "render_function_texts": expect(
        "offer_seq function_map selected_functions",
        (1, MAP_TEXT, MAP_TEXT + ", " * 5),
        (2, "", ", " * 5),
        where="user_id = 1",
    ),
    "describe_offers": expect(
        "offer_seq selected_functions tariff_description",
        (1, MAP_TEXT, f"For you: {MAP_TEXT}"),
        (2, "", "For you: nothing"),
        where="user_id = 1",
    ),
    "offer_bundle_mix": expect(
        "bundle users user_share mean_cost",
        ("000000", 5, 5 / 6, 4.8),
        ("100000", 1, 1 / 6, 10),
    ),
    "narrow_offers": expect(
        "offer_seq verdict predicted_cost",
        (1, "storable", 0.25),
        (2, "storable", 7),
        (3, "bad_id", None),
        (4, "bad_prediction", None),
        (5, "storable", 3),
    ),
    "upsert_offer_cache": expect(
        "cache_key outcome offer_seq predicted_cost kept_value",
        ("1", "replaced", 1, 0.25, None),
        ("2", "kept", None, None, "{'user_id': 2, 'pre"),
        ("30", "inserted", 5, 3, None),
        where="cache_key < '4'",
    ),
    "first_stored_offer": expect(
        "user_id predicted_cost inserted_at", (1, 10, naive_timestamp_at(10))
    ),
    "decode_cache_entries": expect(
        "cache_key readable user_id predicted_cost inserted_at",
        ("1", True, 1, 10, naive_timestamp_at(0)),
        ("2", False, None, None, None),
        where="cache_key < '4'",
    ),
    "lookup_cached_offers": expect(
        "lookup_id hit",
        (1, True),
        (2, True),
        (3, False),
        (4, False),
        (5, False),
        (6, False),
    ),
    "explain_cache_misses": expect(
        "outcome requests",
        ("bad_key", 2),
        ("hit", 1),
        ("lost_from_cache", 2),
        ("no_offer", 1),
    ),
    "lookup_offer_as_of": expect(
        "lookup_id predicted_cost inserted_at",
        (1, 5, naive_timestamp_at(5)),
        (6, 1, naive_timestamp_at(10)),
        where="hit",
    ),
    "compact_offer_table": expect(
        "predicted_cost copies first_inserted_at last_inserted_at",
        (5, 3, naive_timestamp_at(0), naive_timestamp_at(5)),
        (10, 1, naive_timestamp_at(10), naive_timestamp_at(10)),
        where="user_id = 1",
    ),
    "rebuild_offer_cache": expect(
        "cache_key predicted_cost",
        ("1", 10),
        ("2", 20),
        ("4", 1),
        ("5", 1),
        ("6", 1),
        ("7", 1),
    ),
    "reconcile_stores": expect(
        "cache_key verdict",
        ("1", "equal"),
        ("2", "unreadable"),
        ("4", "cache_behind"),
        ("5", "table_behind"),
        ("6", "conflict"),
        ("7", "table_only"),
        ("9", "cache_only"),
    ),
    "backfill_missing_offers": expect("user_id msg_offset predicted_cost", (3, 3, 10)),
    "stream_read_registrations": expect(
        "messages first_offset last_offset missing_offsets null_values", (6, 0, 6, 1, 0)
    ),
    "stream_parse_registrations": expect(
        "msg_offset sent_at",
        (0, naive_timestamp_at(0)),
        (1, naive_timestamp_at(0)),
        (2, naive_timestamp_at(5)),
        (3, None),
    ),
    "stream_dedupe_registrations": expect(
        "user_id platform", (1, "aa"), (1, "bb"), (3, "new")
    ),
    "stream_hourly_registrations": expect(
        "hour_start platform messages late_messages",
        (naive_timestamp_at(0), "aa", 2, 0),
        (naive_timestamp_at(0), "bb", 1, 1),
        (naive_timestamp_at(60), "new", 1, 0),
    ),
    "stream_reject_rates": expect(
        "hour_start outcome messages hour_share",
        (naive_timestamp_at(0), "valid", 2, 1),
        (naive_timestamp_at(60), "bad_envelope", 1, 0.25),
        (naive_timestamp_at(60), "missing_field", 1, 0.25),
        (naive_timestamp_at(60), "valid", 2, 0.5),
    ),
    "stream_registration_bursts": expect(
        "msg_key first_at last_at messages",
        ("1", naive_timestamp_at(0), naive_timestamp_at(30), 2),
        ("3", naive_timestamp_at(70), naive_timestamp_at(80), 2),
    ),
    "stream_score_to_cache": expect(
        "cache_key predicted_cost", ("1", 20), ("3", 10), where="written"
    ),
    "stream_score_filling_gaps": expect(
        "msg_offset predicted_cost", (0, 10), (1, 10), (2, 20), (3, 10), (6, 20)
    ),
    "stream_describe_offers": expect(
        "msg_offset tariff_description", (3, "For you: nothing"), where="user_id = 3"
    ),
    "store_offer_batches": expect(
        "user_id table_rows new_rows cached_cost",
        (1, 6, 2, 0.25),
        (2, 1, 0, None),
        (30, 1, 1, 3),
        where="user_id NOT BETWEEN 4 AND 7",
    ),
    "stream_restart_recovery": expect(
        "msg_offset predicted_cost cached_cost",
        (0, 10, 20),
        (1, 10, 20),
        (2, 20, 20),
        (3, 10, 10),
    ),
    "feed_serve_and_verify": expect(
        "id outcome table_rows cached predicted_cost cached_cost",
        (1, "served", 1, True, 20, 20),
        (2, "served", 1, True, 10, 10),
        (3, "missing_field", 0, False, None, None),
    ),
    "vet_export_files": expect(
        "file_name accepted missing_columns data_lines malformed_lines",
        ("a.csv", True, [], 2, 1),
    ),
    "explain_profile_offers": expect(
        "id base_value from_platform from_child_age margin",
        (1, 0, 0.5, 0, 0.5),
        (2, 0, -0.5, 0, -0.5),
        where=MAP,
    ),
    "repair_stores": expect(
        "cache_key verdict_before action verdict_after table_rows predicted_cost inserted_at",
        ("1", "equal", "none", "equal", 4, 10, naive_timestamp_at(10)),
        ("2", "unreadable", "cache_set", "equal", 1, 20, naive_timestamp_at(10)),
        ("4", "cache_behind", "cache_set", "equal", 1, 1, naive_timestamp_at(10)),
        ("5", "table_behind", "table_appended", "equal", 2, 2, naive_timestamp_at(20)),
        ("6", "conflict", "cache_set", "equal", 1, 1, naive_timestamp_at(10)),
        ("7", "table_only", "cache_set", "equal", 1, 1, naive_timestamp_at(10)),
        ("9", "cache_only", "table_appended", "equal", 1, 2, naive_timestamp_at(0)),
    ),
}


@pytest.mark.parametrize("name", [job.__name__ for job, _ in JOBS])
def test_job_matches_hand_computed_results(spark, example_dir, name):
    columns, predicate, expected_rows = EXPECTED[name]
    result_df = (
        discover_jobs()[name](spark, example_dir).where(predicate).select(columns)
    )
    actual_rows = sorted(
        records(result_df), key=lambda row: [(x is not None, x) for x in row.values()]
    )
    assert [tuple(row.values()) for row in actual_rows] == [
        tuple(pytest.approx(x) if isinstance(x, float) else x for x in row)
        for row in expected_rows
    ]
