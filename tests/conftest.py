import contextlib
import os
from pathlib import Path

import pytest

from ledgersift.session import build_session
from tests.awkward import make_edge_case_tables, write_data_dir
from tests.support import LARGE_INPUT_SETTINGS, configured, get_physical_plan

SESSION_SETTINGS = {
    "spark.driver.memory": "6g",
    "spark.sql.shuffle.partitions": "8",
    "spark.sql.session.timeZone": "America/New_York",
    "spark.sql.crossJoin.enabled": "false",
}


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Provide a SparkSession in a time zone with daylight saving, which must not affect any result.

    It starts outside the repository, so that its Python workers cannot import the package, as on a cluster.
    """
    shared_dir = tmp_path_factory.mktemp("shared")
    with contextlib.chdir(shared_dir):
        session = build_session(
            "local[*]", {**SESSION_SETTINGS, "spark.checkpoint.dir": str(shared_dir)}
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def as_if_large(spark):
    with configured(spark, LARGE_INPUT_SETTINGS):
        yield


@pytest.fixture
def stored_plans(spark, monkeypatch):
    """Capture the physical plan of each DataFrame that a job checkpoints."""
    plans, df_class = [], type(spark.range(0))
    original_checkpoint = df_class.checkpoint
    monkeypatch.setattr(
        df_class,
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    return plans


@pytest.fixture(scope="session")
def sample_tables():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytest.ExitCode.USAGE_ERROR,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_dir(sample_tables):
    return str(sample_tables / "sf0.001")


@pytest.fixture(scope="session")
def medium_dir(sample_tables):
    return str(sample_tables / "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory):
    return write_data_dir(tmp_path_factory.mktemp("awkward"), make_edge_case_tables())


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return write_data_dir(
        tmp_path_factory.mktemp("empty"), dict.fromkeys(make_edge_case_tables(), [])
    )
