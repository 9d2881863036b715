"""End-to-end CLI tests, from reading a CSV export to looking up offers."""

import json
import random

import pytest

from offerloom.cli import discover_jobs, main
from offerloom.plans.preparation import drop_incomplete_profiles
from offerloom.stores.offers import OfferStores
from tests import samples


@pytest.fixture
def run(spark, capsys):
    def run_command(*args, **options) -> str:
        flags = [
            f"--{name.replace('_', '-')}={value}" for name, value in options.items()
        ]
        main([*args, *flags])
        return capsys.readouterr().out

    return run_command


@pytest.fixture
def export(tmp_path):
    lines = samples.make_export_lines(samples.make_history_rows(random.Random(6), 200))
    (tmp_path / "export.csv").write_text("\r\n".join(lines))
    return tmp_path / "export.csv"


def test_train_publish_serve_and_look_up(spark, run, export, awkward_dir, tmp_path):
    models, topic, stores = (tmp_path / name for name in ("models", "topic", "stores"))
    assert "function_map" in run("train", export=export, models=models, trees=2)
    run("release", "v00000001", models=models)
    run("publish", profiles=f"{awkward_dir}/user_profiles.parquet", topic=topic)
    run(
        "feed",
        topic=topic,
        row=json.dumps(samples.DEFAULT_ATTRIBUTES),
        users=3,
        per_second=2,
    )
    run("serve", topic=topic, model=models, stores=stores, batch_limit=40)
    run("compact-cache", stores=stores)

    expected_count = (
        drop_incomplete_profiles(spark, awkward_dir).where("id >= 0").count() + 3
    )
    assert f"|{expected_count} " in run(
        "sql", "SELECT count(*) FROM offers", stores=stores
    )
    assert '{"user_id":3,"predicted_cost":' in run("get", "3", stores=stores)

    row_json = json.dumps(samples.DEFAULT_ATTRIBUTES)
    texts_path = f"{awkward_dir}/offer_texts.parquet"
    output = run("describe", "--stages", model=models, texts=texts_path, row=row_json)
    assert (
        output.index("platform_index")
        < output.index("scaled_features")
        < output.index("GBT")
    )
    assert "category_indexes" in run("trace", model=models, row=row_json)
    assert run("explain", model=models, row=row_json).count("from_platform_store") == 8
    run("repair", stores=stores, output=tmp_path / "repairs")
    assert (
        spark.read.parquet(str(tmp_path / "repairs"))
        .where("verdict_after <> 'equal'")
        .isEmpty()
    )


def test_vet_command_accepts_valid_export(run, export, tmp_path):
    assert "export.csv|true" in run("vet", export=export, into=tmp_path / "vetted")


def test_restart_can_switch_model_and_impute_missing_values(
    spark, run, awkward_dir, tmp_path
):
    new_model_dir = samples.add_model(tmp_path / "newer", seed=1)
    paths = {
        "topic": tmp_path / "registration_log.parquet",
        "stores": tmp_path / "stores",
    }

    def register_user(user_id: int, minute: int, **overrides) -> None:
        message = samples.message(
            user_id, samples.make_envelope(user_id, **overrides), minute
        )
        samples.add_rows(tmp_path, "registration_log", [message])

    register_user(1, 0)
    register_user(2, 0, child_age=None)
    run("serve", model=awkward_dir, **paths)
    register_user(3, 9, platform=None)
    register_user(4, 10, child_age=None)
    switch_args = ("--switch", samples.at(10).isoformat(), new_model_dir)
    run("serve", *switch_args, model=awkward_dir, fill_gaps='{"child_age": 8}', **paths)

    offers_df = OfferStores.existing(spark, paths["stores"]).table.read()
    served = sorted(offers_df.select("user_id", "model_name").collect())
    assert served == [(1, None), (3, awkward_dir), (4, new_model_dir)]


def test_describe_literal_rows(spark, run, awkward_dir, tmp_path):
    rows = [{"id": 12, **samples.DEFAULT_ATTRIBUTES}, {"id": 13, "platform": "aa"}]
    output = run(
        "describe",
        *[f"--row={json.dumps(row)}" for row in rows],
        model=awkward_dir,
        texts=f"{awkward_dir}/offer_texts.parquet",
        set_aside=tmp_path / "aside",
    )
    assert output.count("For you: ") == 1
    assert [
        row["id"] for row in spark.read.parquet(str(tmp_path / "aside")).collect()
    ] == [13]


def test_profile_arbitrary_csv(run, export):
    output = run("profile", csv=export)
    assert "total_payments_usd: double" in output and "distinct_values" in output


def test_run_job_by_name(spark, run, awkward_dir, tmp_path):
    assert {"null_profile", "stream_score_offers"} <= discover_jobs().keys()
    run("run", "null_profile", data=awkward_dir, output=tmp_path / "nulls")
    assert spark.read.parquet(str(tmp_path / "nulls")).count() == 18


def test_lookup_in_missing_stores_raises_without_creating_them(run, tmp_path):
    with pytest.raises(FileNotFoundError):
        run("get", "1", stores=tmp_path / "typo")
    assert not (tmp_path / "typo").exists()
