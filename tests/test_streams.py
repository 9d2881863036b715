"""Tests that streaming results do not depend on how input is split across batches and runs."""

import math
import random
from collections import Counter
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.ml import Pipeline
from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.ml.regression import DecisionTreeRegressor
from pyspark.sql.functions import col, lit

from offerloom.models.registry import load_model
from offerloom.operators import cache_entries
from offerloom.operators.registrations import latest_registrations, valid_registrations
from offerloom.operators.reshaping import literal_rows
from offerloom.plans.preparation import training_set
from offerloom.plans.training import trained_model_path
from offerloom.schema import (
    LABEL_COLUMNS,
    LOG_ORDER,
    MESSAGE_SCHEMA,
    MESSAGE_ID,
    PREDICTIONS,
    predicted,
)
from offerloom.session import BATCH_BYTES_PER_CORE, CHANGES_PER_COMPACTION
from offerloom.sources import topics
from offerloom.sources.tables import read_log
from offerloom.sources.topics import FolderTopic, KafkaTopic, open_registration_topic
from offerloom.stores.offers import REJECTED_MESSAGE_SCHEMA, OfferStores
from offerloom.stores.tables import AppendTable
from offerloom.streaming import (
    closing,
    ingest,
    ingest_sql,
    monitors,
    monitors_sql,
    operations,
    runner,
    serving,
    serving_sql,
)
from offerloom.streaming.backlog import read_rate_limited_stream
from tests.comparison import assert_matches_sql, assert_same_rows, index_by_key, records
from tests.query_plans import get_plan_operators
from tests.samples import add_rows, at, make_envelope, message

LOG_TABLE = "registration_log"

RESUMABLE_STREAMS = [
    (ingest.stream_read_registrations, LOG_TABLE, ingest_sql.PARTITION_STATS),
    (ingest.stream_parse_registrations, LOG_TABLE, ingest_sql.TIMED_REGISTRATIONS),
    (ingest.stream_dedupe_registrations, LOG_TABLE, ingest_sql.DISTINCT_REGISTRATIONS),
    (
        monitors.stream_hourly_registrations,
        LOG_TABLE,
        monitors_sql.HOURLY_REGISTRATIONS,
    ),
    (monitors.stream_reject_rates, LOG_TABLE, monitors_sql.HOURLY_OUTCOMES),
    (monitors.stream_registration_bursts, LOG_TABLE, monitors_sql.BURSTS),
    (serving.stream_score_to_cache, LOG_TABLE, serving_sql.SERVED_CACHE),
    (serving.stream_describe_offers, LOG_TABLE, serving_sql.DESCRIBED_MESSAGES),
    (
        serving.store_offer_batches,
        "pending_offers",
        serving_sql.STORED_BATCHES_PER_USER,
    ),
]


def prepare_tables_without(excluded_table, tables_dir, tmp_path):
    data_dir = tmp_path / "data"
    data_dir.mkdir()
    for table_path in Path(tables_dir).iterdir():
        if table_path.stem != excluded_table:
            (data_dir / table_path.name).symlink_to(table_path)
    return str(data_dir)


def score_offers_in_batch(spark, data_dir, model_path, data_type):
    registrations_df = valid_registrations(read_log(spark, data_dir)).where(
        "user_id >= 0"
    )
    prediction_cols = [col(name).cast(data_type) for name in PREDICTIONS]
    scored_df = load_model(spark, model_path).transform(registrations_df)
    return scored_df.select(*MESSAGE_ID, "user_id", *prediction_cols, "arrived_at")


@pytest.mark.parametrize(
    ("job", "source", "sql"),
    RESUMABLE_STREAMS,
    ids=[job.__name__ for job, *_ in RESUMABLE_STREAMS],
)
def test_out_of_order_input_across_runs_matches_sql(
    spark, awkward_dir, tmp_path, job, source, sql
):
    data_dir = prepare_tables_without(source, awkward_dir, tmp_path)
    work_dir = str(tmp_path / "work")
    rows = pq.read_table(f"{awkward_dir}/{source}.parquet").to_pylist()
    random.Random(8).shuffle(rows)
    for chunk in (rows[:60], rows[60:]):
        job(spark, add_rows(data_dir, source, chunk), work_dir)
    assert_matches_sql(job(spark, str(data_dir), work_dir), awkward_dir, sql)


def test_every_message_is_either_parsed_or_quarantined_unchanged(
    spark, awkward_dir, tmp_path
):
    parsed_df = ingest.stream_parse_registrations(spark, awkward_dir, str(tmp_path))
    parsed_by_id = index_by_key(parsed_df, *MESSAGE_ID)
    quarantine_df = AppendTable(
        spark, tmp_path / "quarantine", REJECTED_MESSAGE_SCHEMA
    ).read()
    messages_by_id = index_by_key(read_log(spark, awkward_dir), *MESSAGE_ID)
    rejected_by_id = {
        key: row for key, row in messages_by_id.items() if key not in parsed_by_id
    }
    assert (
        index_by_key(quarantine_df.select(*MESSAGE_SCHEMA), *MESSAGE_ID)
        == rejected_by_id
    )


def test_deduplication_state_survives_crash_after_write(spark, tmp_path):
    class CrashingTable(AppendTable):
        def write(self, df, write_id):
            super().write(df, write_id)
            raise ConnectionError

    def run_stream(table_class):
        table = table_class(spark, tmp_path / "table", {"user_id": "bigint"})
        users_df = valid_registrations(
            open_registration_topic(tmp_path).stream(spark)
        ).select("user_id")
        ingest.start_deduplicating(
            users_df, table, str(tmp_path / "state")
        ).awaitTermination()
        return sorted(user_id for (user_id,) in table.read().collect())

    add_rows(
        tmp_path,
        LOG_TABLE,
        [message(0, make_envelope(1)), message(1, make_envelope(1))],
    )
    with pytest.raises(StreamingQueryException):
        run_stream(CrashingTable)
    add_rows(
        tmp_path,
        LOG_TABLE,
        [message(2, make_envelope(1)), message(3, make_envelope(2))],
    )
    assert run_stream(AppendTable) == [1, 2]


@pytest.mark.parametrize(
    ("folder", "limit"), [("awkward_dir", None), ("larger_dir", 6100)]
)
def test_batches_respect_rate_limit_and_offset_order(spark, request, folder, limit):
    data_dir = request.getfixturevalue(folder)
    log_df = read_log(spark, data_dir).select(*MESSAGE_ID, "msg_key")
    delivered_df = ingest.stream_rate_limit(spark, data_dir, batch_limit=limit)
    assert_same_rows(delivered_df.drop("batch_no"), log_df)

    rows = [row for _, row in sorted(index_by_key(delivered_df, *MESSAGE_ID).items())]
    batch_sizes = Counter(row["batch_no"] for row in rows)
    assert sorted(batch_sizes) == list(range(len(batch_sizes)))
    assert max(batch_sizes.values()) <= (limit or math.ceil(len(rows) / 4))
    partition_batches = [(row["topic_partition"], row["batch_no"]) for row in rows]
    assert partition_batches == sorted(partition_batches)


def test_large_backlog_preserves_offset_order_across_interleaved_files(
    spark, configure, tmp_path
):
    configure({BATCH_BYTES_PER_CORE: "1"})
    for offsets in ((0, 2, 4, 6), (1, 3, 5, 7)):
        add_rows(tmp_path, LOG_TABLE, [message(offset, None) for offset in offsets])
    delivered_df = ingest.stream_rate_limit(spark, str(tmp_path)).orderBy("msg_offset")
    batch_numbers = [row["batch_no"] for row in delivered_df.collect()]
    assert len(batch_numbers) == 8 and batch_numbers == sorted(batch_numbers)


def test_running_totals_are_compacted_periodically(
    spark, configure, awkward_dir, tmp_path
):
    configure({BATCH_BYTES_PER_CORE: "1", CHANGES_PER_COMPACTION: "2"})
    totals_df = monitors.stream_hourly_registrations(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(totals_df, awkward_dir, monitors_sql.HOURLY_REGISTRATIONS)
    assert all("/snapshots/" in path for path in totals_df.inputFiles())
    assert (
        "RocksDBStateStoreProvider" in (tmp_path / "checkpoint/offsets/0").read_text()
    )


def test_parallelism_scales_with_batch_size(spark, sample_dir):
    assert "Exchange" not in get_plan_operators(
        open_registration_topic(sample_dir).stream(spark)
    )
    cores = spark.sparkContext.defaultParallelism
    for row_count, partitions, expected in (
        (10, 1, 1),
        (2_000 * cores, 1, cores),
        (10, 99, 99),
    ):
        batch_df = runner.repartition_for_parallelism(
            spark.range(row_count, numPartitions=partitions), ["id"]
        )
        assert batch_df.rdd.getNumPartitions() == expected


def test_cluster_keeps_default_state_partitions(
    spark, configure, tmp_path, monkeypatch
):
    configure({"spark.sql.shuffle.partitions": "8"})
    spark.conf.unset("spark.sql.shuffle.partitions")
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    messages_df = open_registration_topic(
        add_rows(tmp_path, LOG_TABLE, [message(0, None)])
    ).stream(spark)
    runner.start_foreach_batch(
        messages_df, lambda *_: None, str(tmp_path / "state")
    ).awaitTermination()
    assert (
        '"spark.sql.shuffle.partitions":"200"'
        in (tmp_path / "state/offsets/0").read_text()
    )


def test_rate_limited_stream_splits_backlog_without_shuffle(
    spark, configure, awkward_dir, tmp_path, written_plans
):
    configure({BATCH_BYTES_PER_CORE: "1"})
    read_rate_limited_stream(
        spark, open_registration_topic(awkward_dir), 50, str(tmp_path)
    )
    assert len(written_plans) == 2
    assert not any("Exchange" in plan or "Sort" in plan for plan in written_plans)


def test_batch_updates_only_affected_bursts(spark, tmp_path):
    def run_stream(*arrivals):
        rows = [message(0, None, minute, key=key) for key, minute in arrivals]
        bursts_df = monitors.stream_registration_bursts(
            spark, add_rows(tmp_path, LOG_TABLE, rows), work_dir
        )
        latest_changes_path = max(Path(work_dir, "table/changes").glob("*-*"))
        bursts = sorted(bursts_df.select("msg_key", "messages").collect())
        return bursts, spark.read.parquet(str(latest_changes_path)).count()

    work_dir = str(tmp_path / "work")
    assert run_stream(("a", 0), ("a", 30), ("a", 90), ("b", 60), ("b", 61)) == (
        [("a", 2), ("b", 2)],
        3,
    )
    assert run_stream(("a", 500)) == ([("a", 2), ("b", 2)], 1)
    assert run_stream(("a", 10), ("a", 60))[0] == [("a", 5), ("b", 2)]


def test_file_backlog_is_batched_by_cluster_size(
    spark, configure, awkward_dir, tmp_path
):
    configure({BATCH_BYTES_PER_CORE: "1"})
    cache_df = serving.stream_score_to_cache(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(cache_df, awkward_dir, serving_sql.SERVED_CACHE)
    assert OfferStores.existing(spark, tmp_path).journal.read().count() == 2


def test_serves_externally_trained_mllib_model(spark, awkward_dir, tmp_path):
    regressors = [
        DecisionTreeRegressor(
            labelCol=label, predictionCol=predicted(target), maxDepth=2
        )
        for target, label in LABEL_COLUMNS.items()
    ]
    feature_stages = [
        StringIndexer(
            inputCol="platform", outputCol="platform_no", handleInvalid="keep"
        ),
        VectorAssembler(inputCols=["platform_no", "child_age"], outputCol="features"),
    ]
    model_path = str(tmp_path / "model")
    Pipeline(stages=feature_stages + regressors).fit(
        training_set(spark, awkward_dir)
    ).save(model_path)

    stores = OfferStores.in_folder(spark, tmp_path / "stores")
    state_dir = str(tmp_path / "state")
    serving.serve(
        spark, open_registration_topic(awkward_dir), model_path, stores, state_dir
    ).awaitTermination()
    expected_df = score_offers_in_batch(spark, awkward_dir, model_path, "float").drop(
        "arrived_at"
    )
    assert_same_rows(stores.table.read().select(expected_df.columns), expected_df)


def test_resumed_stream_rejects_limit_below_segment_size(spark, awkward_dir, tmp_path):
    read_rate_limited_stream(
        spark, open_registration_topic(awkward_dir), 100, str(tmp_path)
    )
    with pytest.raises(ValueError, match="at least 100"):
        read_rate_limited_stream(
            spark, open_registration_topic(awkward_dir), 99, str(tmp_path)
        )


def test_serving_matches_batch_scoring_in_table_and_cache(spark, awkward_dir, tmp_path):
    offers_df = serving.stream_score_offers(
        spark, awkward_dir, str(tmp_path), batch_limit=90
    )
    model_path = trained_model_path(spark, awkward_dir)
    expected_df = score_offers_in_batch(spark, awkward_dir, model_path, "float")
    timestamped_df = offers_df.where("inserted_at IS NOT NULL")
    assert_same_rows(timestamped_df.drop("inserted_at"), expected_df.drop("arrived_at"))

    stores = OfferStores.existing(spark, tmp_path)
    log_df = read_log(spark, awkward_dir)
    latest_df = load_model(spark, model_path).transform(
        latest_registrations(log_df).where("user_id >= 0")
    )
    cache_df = cache_entries.decode_entries(stores.cache.read())
    assert_same_rows(
        cache_df.select("user_id", *PREDICTIONS),
        latest_df.select("user_id", *PREDICTIONS),
    )
    quarantine_df = stores.quarantine.read()
    assert quarantine_df.count() + offers_df.count() == log_df.count()
    assert not quarantine_df.where(
        "reason = 'bad_id' AND msg_value IS NOT NULL"
    ).isEmpty()


def test_restart_recovery_replays_failed_batch(spark, awkward_dir, tmp_path):
    operations.stream_restart_recovery(spark, awkward_dir, str(tmp_path))
    attempts_df = (
        OfferStores.existing(spark, tmp_path).journal.read().orderBy("started_ms")
    )
    assert attempts_df.select("cache_outcome", "table_outcome").collect() == [
        ("written", "written"),
        ("written", "failed"),
        ("already_written", "written"),
        ("written", "written"),
        ("written", "written"),
    ]


def test_rollout_scores_each_message_once_with_model_active_at_arrival(
    spark, awkward_dir
):
    cutover_at = at(1500)
    offers_df = operations.stream_model_rollout(
        spark, awkward_dir, switch_at=cutover_at
    )
    before_cutover = col("arrived_at") < lit(cutover_at)
    models = {"deployed": (awkward_dir, before_cutover)}
    models["retrained"] = (trained_model_path(spark, awkward_dir), ~before_cutover)
    assert {
        name for (name,) in offers_df.select("model_name").collect()
    } == models.keys()
    for name, (model_path, arrival_filter) in models.items():
        expected_df = score_offers_in_batch(
            spark, awkward_dir, model_path, "double"
        ).where(arrival_filter)
        served_df = offers_df.where(col("model_name") == name)
        assert_same_rows(served_df.drop("model_name"), expected_df.drop("arrived_at"))


def test_resumed_rollout_serves_new_messages_once(
    spark, awkward_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(operations, "trained_model_path", lambda *_: awkward_dir)
    data_dir = prepare_tables_without(LOG_TABLE, awkward_dir, tmp_path)
    work_dir = tmp_path / "work"

    def run_rollout(**arrivals):
        rows = [
            message(ord(user), make_envelope(ord(user)), minute)
            for user, minute in arrivals.items()
        ]
        offers_df = operations.stream_model_rollout(
            spark, add_rows(data_dir, LOG_TABLE, rows), str(work_dir)
        )
        return sorted(
            (chr(row["user_id"]), row["model_name"]) for row in offers_df.collect()
        )

    cutover_minute = 14 * 24 * 60
    first_run = run_rollout(a=0, b=cutover_minute)
    assert first_run == [("a", "deployed"), ("b", "retrained")]
    # A late-delivered message with an earlier arrival time does not move the cutover.
    second_run = run_rollout(c=-600, d=cutover_minute - 1, e=cutover_minute + 1)
    assert second_run == [
        *first_run,
        ("c", "deployed"),
        ("d", "deployed"),
        ("e", "retrained"),
    ]
    assert all(
        "msg_value" not in pq.read_schema(path).names
        for path in work_dir.rglob("*.parquet")
    )
    with pytest.raises(ValueError, match="already switches"):
        operations.stream_model_rollout(spark, data_dir, str(work_dir), at(5))


def test_rollout_persists_only_scored_batch(spark, awkward_dir, tmp_path, monkeypatch):
    add_rows(tmp_path, LOG_TABLE, [message(n, make_envelope(n), n) for n in range(2)])
    df_class, persisted_dfs = type(spark.range(0)), []
    original_persist = df_class.persist
    monkeypatch.setattr(
        df_class, "persist", lambda df: persisted_dfs.append(df) or original_persist(df)
    )
    stores = OfferStores.in_folder(spark, tmp_path / "stores")
    releases = [operations.Release(str(n), awkward_dir, at(n)) for n in range(2)]
    messages_df = open_registration_topic(tmp_path).stream(spark)
    operations.start_rollout(
        messages_df, releases, stores, str(tmp_path / "state")
    ).awaitTermination()
    assert dict(stores.table.read().select("user_id", "model_name").collect()) == {
        0: "0",
        1: "1",
    }
    assert [set(PREDICTIONS) <= set(df.columns) for df in persisted_dfs] == [True]


def test_rollout_validates_messages_once_for_all_models(
    spark, awkward_dir, tmp_path, monkeypatch
):
    add_rows(
        tmp_path,
        LOG_TABLE,
        [message(n, make_envelope(n, child_age=5 * n), n) for n in (1, 2)],
    )
    original_admit = operations.admit_messages
    calls = []
    monkeypatch.setattr(
        operations,
        "admit_messages",
        lambda *args: calls.append(args) or original_admit(*args),
    )
    stores = OfferStores.in_folder(spark, tmp_path / "stores")
    releases = [operations.Release(str(n), awkward_dir, at(n)) for n in range(3)]
    messages_df = open_registration_topic(tmp_path).stream(spark)
    operations.start_rollout(
        messages_df, releases, stores, str(tmp_path / "state")
    ).awaitTermination()
    assert dict(stores.table.read().select("user_id", "model_name").collect()) == {
        1: "1",
        2: "2",
    }
    assert len(calls) == 1


def test_batch_spanning_cutover_uses_both_models(spark, awkward_dir, tmp_path):
    arrivals = enumerate((9, 10, 8))
    add_rows(
        tmp_path,
        LOG_TABLE,
        [message(n, make_envelope(n), minute) for n, minute in arrivals],
    )
    stores = OfferStores.in_folder(spark, tmp_path / "stores")
    releases = [
        operations.Release("old", awkward_dir),
        operations.Release("new", awkward_dir, at(10)),
        operations.Release("not trained yet", str(tmp_path / "nowhere"), at(11)),
    ]
    messages_df = open_registration_topic(tmp_path).stream(spark)
    operations.start_rollout(
        messages_df, releases, stores, str(tmp_path / "state")
    ).awaitTermination()
    model_by_user = dict(stores.table.read().select("user_id", "model_name").collect())
    assert model_by_user == {0: "old", 1: "new", 2: "old"}


def test_progress_report_accounts_for_entire_backlog(spark, awkward_dir):
    batches = index_by_key(
        operations.stream_progress_report(spark, awkward_dir), "batch_no"
    )
    backlog = read_log(spark, awkward_dir).count()
    assert len(batches) >= 4
    for batch_no in range(len(batches)):
        batch = batches[batch_no]
        backlog -= batch["offers"] + batch["rejected"]
        assert (
            batch["backlog"] == backlog
            and batch["duration_ms"] >= batch["table_ms"] > 0
        )
        assert (batch["cache_outcome"], batch["table_outcome"]) == (
            "written",
            "written",
        )
    assert backlog == 0


def test_batch_backlog_excludes_messages_added_later(spark, awkward_dir, tmp_path):
    data_dir = prepare_tables_without(LOG_TABLE, awkward_dir, tmp_path)
    for offsets in (range(2), range(2, 6)):
        add_rows(data_dir, LOG_TABLE, [message(offset, None) for offset in offsets])
        report_df = operations.stream_progress_report(
            spark, data_dir, str(tmp_path / "work"), 2
        )
    assert [row["backlog"] for row in report_df.orderBy("batch_no").collect()] == [
        0,
        2,
        0,
    ]


def test_imputation_rejects_invalid_ids_but_accepts_missing_attributes(spark):
    values = [
        make_envelope("guest", platform=None),
        b'{"payload":{}}',
        b"{",
        make_envelope(1, platform=None),
    ]
    messages_df = literal_rows(
        spark, [message(*args) for args in enumerate(values)], MESSAGE_SCHEMA
    )
    validated_df = serving.admit_messages(
        messages_df, {"is_organic": 0, "child_age": 9}
    )
    assert validated_df.orderBy("msg_offset").select(
        "reason", "field_name"
    ).collect() == [
        ("bad_field", "user_id"),
        ("missing_field", "user_id"),
        ("bad_envelope", None),
        (None, None),
    ]


def test_parser_rejects_injected_end_marker(spark):
    # Synthetic injection payload that tries to close the parser's JSON wrapper early.
    forged_message = message(0, make_envelope(1) + b',{"_end_marker":""}]} junk')
    validated_df = serving.admit_messages(
        literal_rows(spark, [forged_message], MESSAGE_SCHEMA)
    )
    assert validated_df.first()["reason"] == "bad_envelope"


def test_endpoints_are_read_from_session_config(
    spark, configure, awkward_dir, tmp_path
):
    add_rows(
        tmp_path,
        LOG_TABLE,
        [message(0, make_envelope(1)), message(1, make_envelope(2)), message(2, b"{")],
    )
    configure({"spark.offerloom.topic": open_registration_topic(tmp_path).path})
    deliveries_df = operations.stream_broker_to_live_stores(spark, awkward_dir)
    counts_df = deliveries_df.select("store_name", "messages")
    assert dict(counts_df.collect()) == {"table": 2, "cache": 2, "quarantine": 1}


def test_late_messages_do_not_change_closed_window_count(spark, tmp_path):
    def run_stream(*event_and_arrival_minutes):
        first_offset = len(list(tmp_path.glob(f"{LOG_TABLE}.parquet/*"))) * 10
        rows = [
            message(
                first_offset + n, make_envelope(n, at(event_minute)), arrival_minute
            )
            for n, (event_minute, arrival_minute) in enumerate(
                event_and_arrival_minutes
            )
        ]
        data_dir = add_rows(tmp_path, LOG_TABLE, rows)
        work_dir = str(tmp_path / "work")
        report_df = closing.stream_late_cutoff(
            spark, data_dir, work_dir, timedelta(minutes=30)
        )
        return [tuple(row)[2:] for row in report_df.orderBy("hour_start").collect()]

    # The first hourly window closes at minute 90; a far-future event time does not close it early.
    assert run_stream((5, 5), (9000, 20), (50, 89)) == [(3, 0, False)]
    assert run_stream((59, 90), (95, 95)) == [(3, 1, True), (1, 0, False)]
    # A message that arrived on time but is delivered after its window closed also counts as late.
    assert run_stream((10, 10), (70, 96)) == [(3, 2, True), (2, 0, False)]


def test_late_cutoff_accounts_for_every_valid_message(spark, awkward_dir):
    report = records(closing.stream_late_cutoff(spark, awkward_dir))
    valid_count = (
        valid_registrations(read_log(spark, awkward_dir)).select(*LOG_ORDER).count()
    )
    assert sum(row["messages"] + row["late_messages"] for row in report) == valid_count
    assert len({row["hour_start"] for row in report if not row["closed"]}) <= 3


def test_topic_uri_parsing_and_kafka_read_options():
    assert topics.open_topic("hdfs://lake/topic") == FolderTopic("hdfs://lake/topic")
    topic = topics.open_topic("kafka://one.invalid:1,two.invalid:2/signups")
    assert topic == KafkaTopic("one.invalid:1,two.invalid:2", "signups")
    assert topic.read_options(tasks=16, batch_limit=500) == {
        "kafka.bootstrap.servers": "one.invalid:1,two.invalid:2",
        "subscribe": "signups",
        "startingOffsets": "earliest",
        "minPartitions": "16",
        "maxOffsetsPerTrigger": "500",
    }
    with pytest.raises(ValueError, match="kafka://servers/topic"):
        topics.open_topic("kafka://one.invalid:1")


def test_kafka_record_conversion_round_trips(spark):
    schema = {"key": "binary", "value": "binary", "topic": "string", "partition": "int"}
    schema |= {"offset": "bigint", "timestamp": "timestamp"}
    record = dict(zip(schema, (b"1", make_envelope(1), "signups", 2, 30, at(0))))
    messages_df = topics.from_kafka_records(literal_rows(spark, [record], schema))
    assert_same_rows(
        messages_df,
        literal_rows(spark, [message(30, make_envelope(1), 0, 2, "1")], MESSAGE_SCHEMA),
    )
    assert records(topics.to_kafka_records(messages_df)) == [
        {"key": "1", "value": make_envelope(1)}
    ]
