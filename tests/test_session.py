"""Tests that intermediate results go to shared cluster storage, never to node-local disk."""

from pathlib import Path

import pytest

from offerloom.session import default_settings, job_dir, materialize, shared_dir


def test_job_dir_is_under_shared_dir_unless_overridden(spark):
    first_dir = job_dir(spark, "job")
    second_dir = job_dir(spark, "job")
    assert first_dir != second_dir and first_dir.startswith(shared_dir(spark))
    assert job_dir(spark, "job", "chosen") == "chosen"


def test_materialize_writes_checkpoint_files(spark):
    df = materialize(spark.range(5))
    checkpoint_dir = Path(spark.sparkContext.getCheckpointDir().removeprefix("file:"))
    assert df.count() == 5 and any(checkpoint_dir.glob("rdd-*/part-*"))


def test_shared_dir_requires_checkpoint_dir_on_cluster(spark, monkeypatch):
    monkeypatch.setattr(spark.conf, "get", lambda key, default: default)
    monkeypatch.setattr(spark.sparkContext, "getCheckpointDir", lambda: None)
    monkeypatch.setattr(spark.sparkContext, "master", "yarn")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_dir(spark)


def test_default_settings_preserve_existing_config_and_are_unset_on_exit(
    spark, configure
):
    configure({"spark.offerloom.chosen": "mine"})
    keys = ("spark.offerloom.chosen", "spark.offerloom.open")
    with default_settings(spark, dict.fromkeys(keys, "default")):
        assert [spark.conf.get(key) for key in keys] == ["mine", "default"]
    assert [spark.conf.get(key, None) for key in keys] == ["mine", None]
