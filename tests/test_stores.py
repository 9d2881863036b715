"""Tests for the stores: atomic writes, idempotent replays, and the jobs that populate them."""

import json
import time
import uuid
from dataclasses import replace
from datetime import UTC
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import assert_true, col, lit, unix_seconds

from offerloom.operators import cache_entries
from offerloom.operators.reshaping import literal_rows
from offerloom.plans import storing, storing_sql, upkeep, upkeep_sql
from offerloom.schema import (
    CACHE_ENTRY_SCHEMA,
    MESSAGE_ID,
    PENDING_OFFER_SCHEMA,
    PREDICTIONS,
    STORED_OFFER_SCHEMA,
)
from offerloom.session import CHANGES_PER_COMPACTION
from offerloom.sources.topics import FolderTopic, open_registration_topic
from offerloom.stores.external import (
    JdbcOfferTable,
    KeyValueCache,
    open_external_stores,
)
from offerloom.stores.folder import Folder
from offerloom.stores.offers import OFFER_ROW_SCHEMA, REJECTED_OFFER_SCHEMA, OfferStores
from offerloom.stores.tables import AppendTable, KeyedTable, SnapshotTable
from offerloom.streaming.serving import serve
from tests import samples
from tests.comparison import assert_matches_sql, index_by_key, records

ID_SCHEMA = {"id": "bigint"}


def inject_failure(df):
    return df.where(assert_true(col("id") < 0, "disk trouble").isNull())


def ids(df) -> list[int]:
    return sorted(row["id"] for row in df.collect())


def make_pending_offers(spark, *offers):
    rows = [{"batch_id": 0, "scored_at": samples.START} | offer for offer in offers]
    return literal_rows(spark, rows, PENDING_OFFER_SCHEMA)


@pytest.fixture
def opened(monkeypatch):
    """Record the paths passed to AppendTable.read_paths."""
    opened_paths = []
    original_read_paths = AppendTable.read_paths

    def spy_read_paths(table, paths):
        opened_paths.extend(paths)
        return original_read_paths(table, paths)

    monkeypatch.setattr(AppendTable, "read_paths", spy_read_paths)
    return opened_paths


def make_recording_client(requests_dir: Path):
    """Return a fake client class that saves each mset to a file and serves reads from the files."""
    requests_dir.mkdir()

    class RecordingClient:
        @staticmethod
        def requests():
            return [
                json.loads(file.read_text())
                for file in sorted(requests_dir.glob("*.json"))
            ]

        def transaction(self, func, *watched_keys):
            func(self)

        def mget(self, keys):
            stored = {
                key: value
                for request in self.requests()
                for key, value in request.items()
            }
            return [stored.get(key) for key in keys]

        def mset(self, entries):
            temp_file = requests_dir / f"{time.time_ns()}-{uuid.uuid4().hex}"
            temp_file.write_text(json.dumps(entries))
            temp_file.rename(temp_file.with_suffix(".json"))

        multi = close = staticmethod(lambda: None)

    return RecordingClient


def test_write_note_does_not_overwrite_existing_file(spark, tmp_path):
    folder = Folder(spark, tmp_path)
    folder.write_note("note", "first ★")
    with pytest.raises(FileExistsError):
        folder.write_note("note", "second")
    assert (folder.names(), folder.read_note("note")) == (["note"], "first ★")


def test_failed_replace_preserves_previous_snapshot(spark, tmp_path):
    table = SnapshotTable(spark, tmp_path)
    previous_df = table.replace(spark.range(2))
    with pytest.raises(Exception, match="disk trouble"):
        table.replace(inject_failure(spark.range(3)))
    assert ids(table.read()) == [0, 1]
    table.replace(spark.range(5, 6))
    assert (ids(table.read()), ids(previous_df)) == ([5], [0, 1])


def test_append_is_atomic_and_idempotent(spark, tmp_path):
    table = AppendTable(spark, tmp_path, ID_SCHEMA)
    assert ids(table.read()) == []
    with pytest.raises(Exception, match="disk trouble"):
        table.write(inject_failure(spark.range(3)), "first")
    assert table.write(spark.range(2), "first")
    reopened = AppendTable(spark, tmp_path, ID_SCHEMA)
    assert not reopened.write(spark.range(2), "first")
    assert reopened.write(spark.range(1), "second")
    assert ids(table.read()) == [0, 0, 1]


def test_opening_existing_table_with_different_schema_raises(spark, tmp_path):
    AppendTable(spark, tmp_path, ID_SCHEMA)
    with pytest.raises(ValueError, match="different table"):
        AppendTable(spark, tmp_path, {"id": "string"})


def test_upsert_keeps_highest_version_across_writes_and_compactions(spark, tmp_path):
    schema = {"id": "bigint", "text": "string"}
    spark.range(3).withColumn("text", lit("base")).write.parquet(str(tmp_path / "base"))
    table = KeyedTable(
        spark, tmp_path / "table", schema, ["id"], str(tmp_path / "base")
    )

    def upsert(key, *version):
        row = {"id": key, "text": str(version), "version": list(version)}
        change_df = literal_rows(spark, [row], schema | {"version": "array<bigint>"})
        table.write(change_df, uuid.uuid4().hex)

    upsert(0, 2, 1)
    upsert(0, 1, 9)
    upsert(1, -5)
    table.compact()
    upsert(0, 2, 0)
    upsert(7, 1)
    expected = {0: "(2, 1)", 1: "(-5,)", 2: "base", 7: "(1,)"}
    assert {
        key: row["text"] for key, row in index_by_key(table.read(), "id").items()
    } == expected
    table.compact()
    assert {
        key: row["text"] for key, row in index_by_key(table.read(), "id").items()
    } == expected


def test_compaction_bounds_paths_listed_and_read_by_keyed_table(
    spark, configure, tmp_path, opened
):
    configure({CHANGES_PER_COMPACTION: "2"})
    table = KeyedTable(spark, tmp_path, ID_SCHEMA, ["id"])
    read_counts = []
    for i in range(7):
        table.write(spark.range(i, i + 1).withColumn("version", lit([0])), str(i))
        opened.clear()
        table.read()
        read_counts.append(len(opened))
    assert read_counts == [1, 1, 2, 1, 2, 1, 2] and ids(table.read()) == list(range(7))
    assert Folder(spark, tmp_path / "changes").names() == ["4", "5", "6"]
    assert not table.write(spark.range(9), "0")


def test_batch_reads_only_writes_with_overlapping_sequence_ranges(
    spark, tmp_path, opened
):
    stores = replace(
        OfferStores.in_folder(spark, tmp_path, rejects=REJECTED_OFFER_SCHEMA),
        cache=None,
    )

    def write_batch(write_id, *offer_seqs):
        opened.clear()
        offers = [samples.make_offer(1, offer_seq=seq) for seq in offer_seqs]
        stores.write_pending(make_pending_offers(spark, *offers), write_id)
        return [Path(path).name for path in opened]

    assert (
        write_batch("a", -5, 2)
        == write_batch("b_1", 3, 5)
        == write_batch("c", 8, 9)
        == []
    )
    assert write_batch("d", 4, 5) == ["b_1"]
    assert sorted(index_by_key(stores.table.read(), "offer_seq")) == [
        -5,
        2,
        3,
        4,
        5,
        8,
        9,
    ]


def test_publish_reads_only_last_write_and_assigns_increasing_offsets(
    spark, tmp_path, opened
):
    topic = FolderTopic(str(tmp_path))
    for key, num_rows in enumerate((2, 0, 0, 3, 1)):
        opened.clear()
        topic.publish(spark.range(num_rows).select(lit(str(key)).alias("msg_key")))
    assert [Path(path).parent for path in opened] == [tmp_path]
    by_offset = index_by_key(topic.table(spark).read(), "msg_offset")
    assert [by_offset[offset]["msg_key"] for offset in sorted(by_offset)] == list(
        "003334"
    )


def test_empty_or_redelivered_batch_writes_nothing(spark, tmp_path):
    stores = OfferStores.in_folder(spark, tmp_path, rejects=REJECTED_OFFER_SCHEMA)
    stores.write_pending(make_pending_offers(spark), "empty")
    assert not list(tmp_path.rglob("*.parquet"))

    batch_df = make_pending_offers(
        spark, samples.make_offer(1, offer_seq=1), samples.make_offer(-1, offer_seq=2)
    )
    stores.write_pending(batch_df, "first")
    files_before = set(tmp_path.rglob("*.parquet"))
    stores.write_pending(batch_df, "again")
    assert set(tmp_path.rglob("*.parquet")) == files_before
    assert [row["reason"] for row in stores.quarantine.read().collect()] == ["bad_id"]


def test_retry_completes_partially_written_batch(spark, tmp_path):
    class UnreachableTable:
        def __getattr__(self, name):
            return getattr(stores.table, name)

        def write(self, df, write_id):
            raise ConnectionError

    stores = OfferStores.in_folder(spark, tmp_path, rejects=REJECTED_OFFER_SCHEMA)
    batch_df = make_pending_offers(
        spark,
        samples.make_offer(1, 2.5, offer_seq=2),
        samples.make_offer(1, 1.5, offer_seq=1),
    )
    with pytest.raises(ConnectionError):
        replace(stores, table=UnreachableTable()).write_pending(batch_df, "batch")
    assert (stores.cache.read().count(), stores.table.read().count()) == (1, 0)
    stores.write_pending(batch_df, "batch")

    assert stores.table.read().count() == 2
    assert (
        cache_entries.classify_cache_changes(stores.cache.read()).first()[
            "predicted_cost"
        ]
        == 2.5
    )
    attempts_df = (
        stores.journal.read()
        .orderBy("started_ms")
        .select("cache_outcome", "table_outcome")
    )
    assert attempts_df.collect() == [
        ("written", "failed"),
        ("already_written", "written"),
    ]


def test_append_offer_table_is_idempotent(spark, awkward_dir, tmp_path):
    start_time = int(time.time())
    storing.append_offer_table(spark, awkward_dir, str(tmp_path))
    table_df = storing.append_offer_table(spark, awkward_dir, str(tmp_path))
    no_timestamp_df = table_df.drop("inserted_at")
    assert_matches_sql(
        no_timestamp_df, awkward_dir, storing_sql.APPENDED_TABLE_WITHOUT_TIMES
    )
    for row in records(table_df.where("batch_id IS NOT NULL")):
        seconds = row["inserted_at"].replace(tzinfo=UTC).timestamp()
        assert seconds.is_integer() and start_time <= seconds <= time.time()

    part_files = sorted((tmp_path / "offers").rglob("*.parquet"))
    user_ids = [
        user_id
        for file in part_files
        for user_id in pq.read_table(file)["user_id"].to_pylist()
    ]
    assert user_ids == sorted(user_ids)
    rejected_df = storing.narrow_offers(spark, awkward_dir).where(
        "verdict != 'storable'"
    )
    quarantined_df = OfferStores.existing(spark, tmp_path).quarantine.read()
    reasons = index_by_key(quarantined_df, "offer_seq", "reason")
    assert reasons.keys() == index_by_key(rejected_df, "offer_seq", "verdict").keys()


def test_small_append_writes_one_file_regardless_of_shuffle_partitions(
    spark, configure, awkward_dir, tmp_path
):
    configure({"spark.sql.shuffle.partitions": "200"})
    storing.append_offer_table(spark, awkward_dir, str(tmp_path))
    assert len(list((tmp_path / "offers").rglob("*.parquet"))) == 1


def test_table_normalizes_base_path(spark, tmp_path):
    spark.range(2).write.parquet(str(tmp_path / "base"))
    for base_path in (f"{tmp_path}/base", f"file://{tmp_path}/table/../base/"):
        assert ids(
            AppendTable(spark, tmp_path / "table", ID_SCHEMA, base_path).read()
        ) == [0, 1]


def test_upsert_offer_cache_is_idempotent(spark, awkward_dir, tmp_path):
    storing.upsert_offer_cache(spark, awkward_dir, str(tmp_path))
    merged_df = storing.upsert_offer_cache(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(merged_df, awkward_dir, storing_sql.MERGED_CACHE)


def test_rebuild_overwrites_existing_cache(spark, awkward_dir, tmp_path):
    storing.upsert_offer_cache(spark, awkward_dir, str(tmp_path))
    rebuilt_df = upkeep.rebuild_offer_cache(spark, awkward_dir, str(tmp_path))
    assert_matches_sql(rebuilt_df, awkward_dir, upkeep_sql.REBUILT_CACHE)


def test_backfill_writes_to_both_stores_and_is_idempotent(spark, awkward_dir, tmp_path):
    added = index_by_key(
        upkeep.backfill_missing_offers(spark, awkward_dir, str(tmp_path)), "user_id"
    )
    cache_df = cache_entries.classify_cache_changes(
        OfferStores.existing(spark, tmp_path).cache.read()
    )
    assert added and index_by_key(cache_df.where("written"), "cache_key").keys() == set(
        map(str, added)
    )
    assert upkeep.backfill_missing_offers(spark, awkward_dir, str(tmp_path)).isEmpty()


def test_cache_entries_are_flat_json_at_full_precision(spark, awkward_dir):
    start_time = int(time.time())
    entries_df = storing.encode_cache_entries(spark, awkward_dir)
    assert_matches_sql(
        entries_df.drop("cache_value"), awkward_dir, storing_sql.KEYED_OFFERS
    )
    for row in records(entries_df):
        payload = json.loads(row["cache_value"])
        assert start_time <= payload.pop("inserted_datetime") <= time.time()
        assert payload == {name: row[name] for name in ("user_id", *PREDICTIONS)}


def test_only_complete_numeric_entries_are_readable(spark):
    valid_offer = samples.make_offer(1, inserted_datetime=5)
    # Deliberately invalid field values.
    overrides = [
        {"predicted_cost": samples.NAN},
        {"predicted_cost": "NaN"},
        {"predicted_cost": "1.5"},
        {"predicted_cost": None},
        {"user_id": 1.0},
        {"inserted_datetime": True},
        {"inserted_datetime": 2**62},
    ]
    values = [
        valid_offer,
        valid_offer | {"predicted_cost": 3},
        *[valid_offer | override for override in overrides],
    ]
    rows = [
        {"cache_key": str(n), "cache_value": json.dumps(v)}
        for n, v in enumerate(values)
    ]
    decoded_df = cache_entries.decode_entries(
        literal_rows(spark, rows, CACHE_ENTRY_SCHEMA)
    )
    assert index_by_key(decoded_df.where("readable"), "cache_key").keys() == {"0", "1"}


def test_entries_are_readable_across_full_timestamp_range(spark):
    timestamps = [
        1_741_471_200_000,
        -70_000_000_000,
        2**63 // 10**6,
        2**63 // 10**6 + 1,
    ]
    values = [
        json.dumps(samples.make_offer(1, inserted_datetime=seconds))
        for seconds in timestamps
    ]
    rows = [
        {"cache_key": str(n), "cache_value": value} for n, value in enumerate(values)
    ]
    decoded_df = cache_entries.decode_entries(
        literal_rows(spark, rows, CACHE_ENTRY_SCHEMA)
    )
    actual = (
        decoded_df.orderBy("cache_key")
        .select("readable", unix_seconds("inserted_at"))
        .collect()
    )
    assert actual == [*[(True, seconds) for seconds in timestamps[:3]], (False, None)]


def test_executors_write_same_entries_to_external_and_folder_caches(
    spark, awkward_dir, tmp_path
):
    client_cls = make_recording_client(tmp_path / "requests")

    def run_serving_job(stores, name):
        state_dir = str(tmp_path / name)
        serve(
            spark, open_registration_topic(awkward_dir), awkward_dir, stores, state_dir
        ).awaitTermination()

    stores = OfferStores.in_folder(spark, tmp_path / "stores")
    run_serving_job(stores, "to-folder")
    external_cache = KeyValueCache(Folder(spark, tmp_path / "receipts"), client_cls, 5)
    run_serving_job(replace(stores, cache=external_cache), "to-client")

    def mask_timestamp(value):
        return json.loads(value) | {"inserted_datetime": None}

    sent_batches = [
        {k: v for k, v in request.items() if k.isdigit()}
        for request in client_cls.requests()
    ]
    assert max(map(len, sent_batches)) == 5
    received = [
        (key, mask_timestamp(value))
        for batch in sent_batches
        for key, value in batch.items()
    ]
    assert sorted(received) == sorted(
        (key, mask_timestamp(value)) for key, value, _ in stores.cache.read().collect()
    )


def test_external_cache_ignores_stale_offer_in_later_batch(spark, tmp_path):
    client_cls = make_recording_client(tmp_path / "requests")
    cache = KeyValueCache(Folder(spark, tmp_path / "receipts"), client_cls)

    def write_offer(write_id, cost, *version):
        offer = samples.make_offer(
            1, cost, inserted_at=samples.START, version=list(version)
        )
        df = literal_rows(
            spark, [offer], STORED_OFFER_SCHEMA | {"version": "array<bigint>"}
        )
        return (
            cache.write(df, write_id),
            json.loads(*client_cls().mget(["1"]))["predicted_cost"],
        )

    assert write_offer("first", 2.0, 10, 0) == (True, 2.0)
    assert write_offer("older", 1.0, 9, 99) == (True, 2.0)
    assert write_offer("newer", 3.0, 10, 1) == (True, 3.0)
    assert write_offer("first", 4.0, 11, 0) == (False, 3.0)


def test_committed_jdbc_write_is_not_resent(spark, tmp_path):
    attempts = []

    class FailOnceTable(JdbcOfferTable):
        def _send(self, df):
            attempts.append(df)
            if len(attempts) == 1:
                raise ConnectionError

    table = FailOnceTable(
        Folder(spark, tmp_path), "jdbc:postgresql://db.invalid/shop", "offers"
    )
    with pytest.raises(ConnectionError):
        table.write(spark.range(1), "batch")
    assert [table.write(spark.range(1), "batch") for _ in range(2)] == [True, False]
    assert len(attempts) == 2


def test_jdbc_table_is_created_on_open_with_narrow_types(spark, tmp_path, monkeypatch):
    ddl_statements = []
    monkeypatch.setattr(
        JdbcOfferTable,
        "create",
        lambda table, _: ddl_statements.append(table.definition()),
    )
    folder_stores = OfferStores.in_folder(spark, tmp_path)
    stores = open_external_stores(
        folder_stores, table_url="jdbc:clickhouse://db.invalid/shop"
    )
    assert stores.cache is folder_stores.cache
    assert stores.table.write_options()["dbtable"] == "offers"
    assert (
        "user_id UInt32" in ddl_statements[0]
        and "ReplacingMergeTree" in ddl_statements[0]
    )

    url = "jdbc:postgresql://db.invalid/shop"
    postgres_table = JdbcOfferTable(
        Folder(spark, tmp_path), url, "sold", {"batchsize": "7"}
    )
    with duckdb.connect() as conn:
        conn.execute(f"{postgres_table.definition()}; {postgres_table.definition()}")
        assert conn.table("sold").types[:2] == ["BIGINT", "FLOAT"]
    assert postgres_table.write_options() == {
        "url": postgres_table.url,
        "dbtable": "sold",
        "batchsize": "7",
    }

    offers_df = literal_rows(spark, [], OFFER_ROW_SCHEMA | {"predicted_cost": "double"})
    expected_dtypes = [
        *STORED_OFFER_SCHEMA.items(),
        *[(name, OFFER_ROW_SCHEMA[name]) for name in MESSAGE_ID],
    ]
    assert JdbcOfferTable.table_rows(offers_df).dtypes == expected_dtypes
