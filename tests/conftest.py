"""Shared pytest fixtures."""

import contextlib
import os
from pathlib import Path

import pytest

from sectorsift.operators.lookups import BROADCAST_SETTING
from sectorsift.session import build_session, settings
from tests import awkward_tables


def pytest_addoption(parser):
    parser.addoption(
        "--tables", help="a folder in TEST_DATA_DIR to test on, slow jobs included"
    )


def pytest_generate_tests(metafunc):
    if "data_dir" in metafunc.fixturenames:
        is_slow = metafunc.definition.get_closest_marker("slow_job")
        dataset_fixtures = ["awkward_dir"]
        if metafunc.config.getoption("--tables", None) or not is_slow:
            dataset_fixtures.append("sample_dir")
        metafunc.parametrize("data_dir", dataset_fixtures, indirect=True)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    options = {
        "spark.master": "local[*]",
        "spark.driver.memory": "8g",
        "spark.sql.shuffle.partitions": "8",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.ui.showConsoleProgress": "false",
    }
    # Start Spark outside the repository so workers cannot import the library, as on a cluster.
    with contextlib.chdir(tmp_path_factory.mktemp("executors")):
        session = build_session("sectorsift-tests", options)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sample_dir(request) -> str:
    """Return the folder of realistic sample tables."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.skip("TEST_DATA_DIR does not name a folder of sample tables")
    dataset_name = request.config.getoption("--tables", None) or "sf0.01"
    return str(Path(os.environ["TEST_DATA_DIR"], dataset_name))


@pytest.fixture(scope="session")
def tokenizer_dir() -> Path:
    """Return the folder of public tokenizers."""
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("TOKENIZER_DIR does not name a folder of tokenizers")
    return Path(os.environ["TOKENIZER_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    """Write the small edge-case tables and return their folder."""
    return awkward_tables.write(tmp_path_factory.mktemp("awkward"))


@pytest.fixture
def data_dir(request) -> str:
    """Return the edge-case or sample data folder, depending on the test parameter."""
    return request.getfixturevalue(request.param)


@pytest.fixture
def without_broadcasts(spark):
    """Treat every lookup table as too large to broadcast."""
    with settings(
        spark, {BROADCAST_SETTING: "-1", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield
