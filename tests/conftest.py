import os
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter

from offerloom.session import BROADCAST_BYTES, HOT_KEY_ROWS, build_session
from tests import samples
from tests.query_plans import get_formatted_plan


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        # The tests run thousands of tiny jobs; large buffers and UI history slow them down.
        "spark.broadcast.blockSize": "256k",
        "spark.buffer.pageSize": "1m",
        "spark.sql.ui.retainedExecutions": "20",
        "spark.ui.retainedJobs": "100",
        "spark.ui.retainedStages": "100",
        "spark.driver.extraJavaOptions": "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
    }
    session = build_session("offerloom-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configure(spark):
    """Override session settings for the duration of a test."""
    original_settings = {}

    def override_settings(settings):
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name, None))
            spark.conf.set(name, value)

    yield override_settings
    for name, value in original_settings.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def awkward_session(spark, configure):
    """Return a session with an unusual time zone, ANSI off and large-data code paths forced on."""
    configure(
        {
            "spark.sql.session.timeZone": "America/St_Johns",
            "spark.sql.ansi.enabled": "false",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "3",
            HOT_KEY_ROWS: "4",
            BROADCAST_BYTES: "0",
        }
    )
    return spark


@pytest.fixture
def written_plans(spark, monkeypatch):
    """Capture the query plan of each DataFrame written to Parquet or checkpointed in a test."""
    plans, df_class = [], type(spark.range(0))
    original_write = DataFrameWriter.parquet
    original_checkpoint = df_class.checkpoint

    def write_spy(writer, *args, **kwargs):
        plans.append(get_formatted_plan(writer._df))
        return original_write(writer, *args, **kwargs)

    def checkpoint_spy(df):
        plans.append(get_formatted_plan(df))
        return original_checkpoint(df)

    monkeypatch.setattr(DataFrameWriter, "parquet", write_spy)
    monkeypatch.setattr(df_class, "checkpoint", checkpoint_spy)
    return plans


def get_data_dir(name):
    if not os.environ.get("TEST_DATA_DIR"):
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def sample_dir():
    return get_data_dir("sf0.001")


@pytest.fixture(scope="session")
def larger_dir():
    """Return the path to a dataset large enough to evaluate models and estimates."""
    return get_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return samples.write_edge_case_tables(tmp_path_factory.mktemp("awkward"))
