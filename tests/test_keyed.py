"""Compare per-key operators with brute-force results on the default and hot-key code paths."""

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import (
    col,
    desc,
    greatest,
    lit,
    nullif,
    spark_partition_id,
    when,
)

from offerloom.operators import keyed
from offerloom.operators.reshaping import literal_rows
from offerloom.schema import uniform_schema
from offerloom.session import BROADCAST_BYTES, HOT_KEY_ROWS
from tests.comparison import index_by_key
from tests.query_plans import get_plan_operators


@pytest.fixture(params=["1000000", "20"], ids=["plain", "hot"])
def route(request, configure):
    configure({HOT_KEY_ROWS: request.param, "spark.sql.adaptive.enabled": "false"})


def table(spark, rows):
    return literal_rows(spark, rows, uniform_schema(rows[0], "int"))


def make_skewed_rows(num_rows: int, seed: int) -> list[dict]:
    rng = random.Random(seed)
    keys = [rng.choice([0, 0, None, *[rng.randrange(60)] * 3]) for _ in range(num_rows)]
    return [
        {"id": n, "key": key, "at": rng.randrange(30)} for n, key in enumerate(keys)
    ]


def max_partition_size(rows) -> int:
    return max(
        count for _, count in rows.groupBy(spark_partition_id()).count().collect()
    )


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_join_matches_dict_lookup_without_duplicating_rows(spark, route, how):
    rows = make_skewed_rows(400, 1)
    values = {key: 10 * key for key in range(0, 60, 2)}
    lookup_df = table(
        spark, [{"key": key, "value": value} for key, value in values.items()]
    )
    joined = index_by_key(
        keyed.lookup_join(table(spark, rows), lookup_df, ["key"], how), "id"
    )
    expected_rows = [row for row in rows if how == "left" or row["key"] in values]
    assert joined == {
        row["id"]: row | {"value": values.get(row["key"])} for row in expected_rows
    }


def test_lookup_join_distributes_hot_key_across_partitions(spark, configure):
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    skewed_df = spark.range(8000).withColumn("key", greatest(col("id") - 6000, lit(0)))
    lookup_df = spark.range(2000).toDF("key")
    assert max_partition_size(keyed.lookup_join(skewed_df, lookup_df, ["key"])) > 6000
    configure({HOT_KEY_ROWS: "50"})
    assert max_partition_size(keyed.lookup_join(skewed_df, lookup_df, ["key"])) < 2000


@pytest.mark.parametrize(("limit", "broadcast"), [("1000", True), ("10", False)])
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, configure, limit, broadcast
):
    configure({BROADCAST_BYTES: limit, "spark.sql.autoBroadcastJoinThreshold": "-1"})
    lookup_df = spark.range(2).withColumn("twice", 2 * col("id"))
    joined_df = keyed.size_aware_lookup_join(spark.range(3), lookup_df, ["id"])
    assert ("BroadcastExchange" in get_plan_operators(joined_df)) == broadcast
    assert sorted(joined_df.collect()) == [(0, 0), (1, 2), (2, None)]


def test_hot_key_task_count_is_proportional_to_row_count(spark, configure):
    configure({HOT_KEY_ROWS: "10000"})
    key = (
        when(col("id") < 300_000, -1).when(col("id") < 345_000, -2).otherwise(col("id"))
    )
    hot_keys = keyed.find_hot_keys(
        spark.range(900_000).select(key.alias("key")), ["key"]
    )
    assert sorted(hot_keys.tasks.values()) == pytest.approx([5, 30], abs=2)


def test_running_sum_matches_brute_force(spark, route):
    rows = make_skewed_rows(400, 2)
    order_by = [desc("at"), "id"]
    actual = index_by_key(
        keyed.running_sum(table(spark, rows), ["key"], order_by, col("at"), "sum"), "id"
    )
    assert len(actual) == len(rows)
    for key in {row["key"] for row in rows}:
        group = sorted(
            (row for row in rows if row["key"] == key), key=lambda row: -row["at"]
        )
        expected = list(accumulate(row["at"] for row in group))
        assert [actual[row["id"]]["sum"] for row in group] == expected


def test_as_of_join_matches_brute_force(spark, route):
    requests, versions = make_skewed_rows(300, 3), make_skewed_rows(300, 4)
    versions = [row for row in versions if row["key"] is not None]
    requests_df = table(spark, requests + requests[:50])
    versions_df = table(spark, versions + versions[:1] * 99)
    actual = index_by_key(
        keyed.as_of_join(requests_df, versions_df, "key", "at", ["at", "id"]), "id"
    )
    assert len(actual) == len(requests)
    for request in requests:
        candidates = [
            v
            for v in versions
            if v["key"] == request["key"] and v["at"] <= request["at"]
        ]
        expected = max(
            candidates, key=lambda version: (version["at"], version["id"]), default=None
        )
        assert actual[request["id"]]["found"] == expected


def test_latest_per_key_takes_all_columns_from_same_row(spark):
    rows = make_skewed_rows(300, 5)
    latest = index_by_key(
        keyed.latest_per_key(table(spark, rows), ["key"], ["at", "id"]), "key"
    )
    assert latest == {
        row["key"]: row for row in sorted(rows, key=lambda row: row["at"])
    }


def test_collect_ids_by_key_keeps_each_id_once_and_bounds_hot_key_arrays(
    spark, configure
):
    configure({HOT_KEY_ROWS: "20"})
    key = when(col("id") < 400, "hot").when(col("id") < 410, "plain")
    df = spark.range(415).select(nullif("id", lit(405)).alias("id"), key.alias("key"))
    groups = keyed.collect_ids_by_key(df, ["key"], "id").collect()
    exploded = [(row_id, key) for ids, key in groups for row_id in ids]
    assert sorted(exploded, key=str) == sorted(map(tuple, df.collect()), key=str)
    assert sorted(len(ids) for ids, key in groups if key != "hot") == [5, 10]
    assert max(len(ids) for ids, _ in groups) <= 40
