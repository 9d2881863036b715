"""Check that approximate and randomized jobs stay within tolerance of the exact results."""

import bisect
import math
import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, when

from offerloom.operators import metrics, sketches
from offerloom.operators.reshaping import literal_rows
from offerloom.plans import (
    evaluation,
    evaluation_sql,
    history,
    preparation,
    traffic,
    traffic_sql,
)
from offerloom.schema import NUMERIC_COLUMNS
from offerloom.sources.tables import read_table
from tests.comparison import assert_same_rows, index_by_key, records, run_sql


@pytest.fixture(params=["larger_dir", "awkward_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_near_rank(values: list, estimate, quantile: float, tolerance: float) -> None:
    if not values:
        assert estimate is None
        return
    min_rank = bisect.bisect_left(values, estimate) + 1
    max_rank = bisect.bisect_right(values, estimate)
    max_error = tolerance * len(values) + 1
    assert (
        min_rank <= max_rank
        and min_rank - max_error <= quantile * len(values) <= max_rank + max_error
    )


def test_approx_quantiles_are_within_rank_tolerance(spark, data_dir):
    edges = index_by_key(
        history.approx_history_quantiles(spark, data_dir), "column_name", "cut_no"
    )
    rows = records(read_table(spark, data_dir, "user_history"))
    assert len(edges) == 31 * len(NUMERIC_COLUMNS)
    for name in NUMERIC_COLUMNS:
        values = sorted(
            r[name] for r in rows if r[name] is not None and not math.isnan(r[name])
        )
        for cut_no in range(1, 32):
            assert edges[name, cut_no]["value_count"] == len(values)
            assert_near_rank(
                values, edges[name, cut_no]["cut_value"], cut_no / 32, 0.002
            )


def test_bin_edges_are_within_rank_tolerance_when_input_exceeds_sketch_size(spark):
    num_rows = 1_000_003
    permuted_df = spark.range(num_rows, numPartitions=7).select(
        (col("id") * 7919 % num_rows).alias("n")
    )
    for edge in sketches.approx_bin_edges(permuted_df, ["n"], bins=32).collect():
        assert_near_rank(range(num_rows), edge["cut_value"], edge["cut_no"] / 32, 0.002)


def test_daily_and_weekly_user_counts_are_within_tolerance(spark, data_dir):
    estimated = index_by_key(
        traffic.approx_daily_users(spark, data_dir), "arrival_date"
    )
    exact = index_by_key(
        run_sql(data_dir, traffic_sql.EXACT_DAILY_USERS), "arrival_date"
    )
    assert estimated.keys() == exact.keys()
    for day, row in exact.items():
        assert estimated[day]["messages"] == row["messages"]
        for name in ("day_users", "week_users"):
            assert estimated[day][name] == pytest.approx(row[name], rel=0.05, abs=3)


def test_frequent_values_are_complete_and_within_tolerance(spark, data_dir):
    estimated = index_by_key(
        traffic.approx_frequent_values(spark, data_dir), "field_name", "field_value"
    )
    exact = index_by_key(
        run_sql(data_dir, traffic_sql.EXACT_VALUE_COUNTS), "field_name", "field_value"
    )
    total = sum(
        row["messages"] for row in exact.values() if row["field_name"] == "user_id"
    )
    assert {
        key for key, row in exact.items() if row["messages"] >= 0.01 * total
    } <= estimated.keys()
    for key, row in estimated.items():
        assert row["total_messages"] == total
        assert exact[key]["messages"] >= 0.005 * total
        assert row["est_messages"] == pytest.approx(
            exact[key]["messages"], abs=0.005 * total
        )


def test_frequent_values_are_found_in_long_tailed_data(spark):
    bucket = col("id") % 1000
    value = when(bucket < 10, -1).when(bucket < 14, -2).otherwise(col("id"))
    df = spark.range(400_000, numPartitions=7).select(value.alias("account"))
    (heavy_hitter,) = sketches.frequent_values(df, ["account"], share=0.01).collect()
    assert (heavy_hitter["value"], heavy_hitter["rows"]) == (
        "-1",
        pytest.approx(4000, abs=1000),
    )


def test_latency_percentiles_are_within_rank_tolerance(awkward_session, data_dir):
    estimated = index_by_key(
        traffic.approx_offer_latency(awkward_session, data_dir), "arrival_date"
    )
    exact = index_by_key(
        run_sql(data_dir, traffic_sql.EXACT_OFFER_LATENCY), "arrival_date"
    )
    assert estimated.keys() == exact.keys()
    for day, row in estimated.items():
        latencies = exact[day]["waits"]
        assert (row["users"], row["served_users"]) == (
            exact[day]["users"],
            len(latencies),
        )
        for percentile in (50, 95, 99):
            assert_near_rank(
                latencies, row[f"p{percentile}_seconds"], percentile / 100, 0.005
            )


def test_platform_auc_is_within_tolerance(spark, data_dir):
    key_cols = ("target_name", "platform")
    exact = index_by_key(
        run_sql(data_dir, evaluation_sql.EXACT_PLATFORM_AUC), *key_cols
    )
    expected = {
        k: row | {"auc": pytest.approx(row["auc"], abs=0.01)}
        for k, row in exact.items()
    }
    assert (
        index_by_key(evaluation.approx_model_auc(spark, data_dir), *key_cols)
        == expected
    )


def test_binned_auc_matches_exact_auc_when_scores_fall_in_one_bin(spark):
    rng = random.Random(3)
    rows = [
        {
            "model": model,
            "label": label,
            "score": 0.3 + spread * (rng.random() + label / 2),
        }
        for model, spread in (("wide", 0.4), ("crowded", 1e-9))
        for label in (0, 1) * 60
    ]
    scores_df = literal_rows(
        spark, rows, {"model": "string", "label": "int", "score": "double"}
    )
    estimated = index_by_key(
        metrics.binned_auc(scores_df, ["model"], tolerance=0.01), "model"
    )
    assert len(estimated) == 2
    for model, row in estimated.items():
        negatives, positives = (
            [r["score"] for r in rows if (r["model"], r["label"]) == (model, label)]
            for label in (0, 1)
        )
        concordant_pairs = sum(
            positive > negative for positive in positives for negative in negatives
        )
        assert row["auc"] == pytest.approx(concordant_pairs / 3600, abs=0.01)


def test_random_split_preserves_all_rows_and_is_reproducible(spark, data_dir):
    split_df = preparation.split_random(spark, data_dir)
    assert_same_rows(
        split_df.drop("split_name"), read_table(spark, data_dir, "user_history")
    )
    assert_same_rows(split_df, preparation.split_random(spark, data_dir))
    split_sizes = Counter(row["split_name"] for row in split_df.collect())
    assert abs(split_sizes["test"] - 0.2 * split_sizes.total()) <= 2 * math.sqrt(
        split_sizes.total()
    )
