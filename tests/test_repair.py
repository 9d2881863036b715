"""Tests for store repair. All offers and corrupt cache entries are synthetic."""

import json

import pytest

from offerloom.operators.cache_entries import decode_entries
from offerloom.operators.reshaping import literal_rows
from offerloom.plans.upkeep import repair_stores
from offerloom.schema import STORED_OFFER_SCHEMA
from offerloom.stores.offers import OfferCache, OfferStores
from offerloom.stores.repair import repair
from tests import samples
from tests.comparison import assert_same_rows, index_by_key
from tests.samples import NAN, at, make_offer


def entry(
    key: str, user_id: int, cost: float, epoch_seconds: int = 1_900_000_000
) -> dict:
    value = json.dumps(make_offer(user_id, cost, inserted_datetime=epoch_seconds))
    return {"cache_key": key, "cache_value": value}


def test_repair_copies_only_storable_offers_with_matching_keys(spark, tmp_path):
    stored_offers = [
        make_offer(1, NAN, inserted_at=at(0)),
        make_offer(2, inserted_at=at(0)),
    ]
    invalid_entries = [
        entry("2", 3, 7.0),
        entry("04", 4, 7.0),
        entry("-5", -5, 7.0),
        entry("6", 6, 1e39),
    ]
    invalid_entries.append({"cache_key": "probe", "cache_value": "ok"})
    extreme_time_entries = [
        entry("7", 7, 0.1, 1_900_000_000_000),
        entry("8", 8, 0.1, -20_000_000_000),
    ]
    samples.add_rows(tmp_path, "stored_offers", stored_offers)
    data_dir = samples.add_rows(
        tmp_path, "offer_cache", invalid_entries + extreme_time_entries
    )

    columns = ("cache_key", "action", "verdict_after", "table_rows")
    assert sorted(repair_stores(spark, data_dir).select(*columns).collect()) == [
        ("-5", "unresolved", "cache_only", 0),
        ("04", "unresolved", "cache_only", 0),
        ("1", "unresolved", "table_only", 1),
        ("2", "unresolved", "table_behind", 1),
        ("6", "unresolved", "cache_only", 0),
        ("7", "table_appended", "equal", 1),
        ("8", "table_appended", "equal", 1),
        ("probe", "unresolved", "unreadable", 0),
    ]


def test_repair_is_resumable_and_idempotent(spark, tmp_path, monkeypatch):
    stored_offers = [make_offer(user_id, inserted_at=at(0)) for user_id in (1, 1, 2)]
    data_dir = samples.add_rows(tmp_path, "stored_offers", stored_offers)
    work_dir = tmp_path / "work"
    samples.add_rows(data_dir, "offer_cache", [entry("1", 1, 7.0), entry("3", 3, 7.0)])

    def fail_write(*_):
        raise ConnectionError("the cache is down")

    with monkeypatch.context() as patch, pytest.raises(ConnectionError):
        patch.setattr(OfferCache, "write", fail_write)
        repair_stores(spark, data_dir, str(work_dir))
    assert list(work_dir.glob("offers/repair-*"))

    resumed_df, uninterrupted_df = (
        repair_stores(spark, data_dir, path) for path in (str(work_dir), None)
    )
    assert_same_rows(
        *(df.drop("verdict_before", "action") for df in (resumed_df, uninterrupted_df))
    )

    files_before = set(work_dir.rglob("*"))
    rerun_rows = index_by_key(
        repair_stores(spark, data_dir, str(work_dir)), "cache_key"
    )
    assert {row["action"] for row in rerun_rows.values()} == {"none"}
    assert set(work_dir.rglob("*")) == files_before


def test_repair_overwrites_stale_cache_entry_without_blocking_newer_writes(
    spark, tmp_path
):
    stores = OfferStores.in_folder(spark, str(tmp_path))

    def write_offer(store, cost: float, seq: int) -> None:
        row = make_offer(1, cost, inserted_at=at(seq), version=[9, 0, seq])
        df = literal_rows(
            spark, [row], STORED_OFFER_SCHEMA | {"version": "array<bigint>"}
        )
        store.write(df, f"batch-{seq}")

    def get_cached_cost() -> float:
        return decode_entries(stores.cache.read()).first()["predicted_cost"]

    write_offer(stores.cache, 10.0, 1)
    write_offer(stores.table, 20.0, 2)
    repair(stores.table, stores.cache)
    assert get_cached_cost() == 20
    write_offer(stores.cache, 30.0, 3)
    assert get_cached_cost() == 30
