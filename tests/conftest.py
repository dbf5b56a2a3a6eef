"""Fixtures shared by all tests."""

import os
from pathlib import Path

import pytest

from reqsift.session import build_session
from tests.traffic import add_rows, make_edge_case_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        # Retry failed tasks, as a cluster would.
        "local[*,2]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            # Tests run many short queries, which the optimising JIT compiler only slows down.
            "spark.driver.extraJavaOptions": (
                "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=768m "
                "-XX:+UseParallelGC -XX:+UseTransparentHugePages"
            ),
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.ui.explainMode": "simple",
            # Use a non-UTC session time zone to catch jobs that assume UTC.
            "spark.sql.session.timeZone": "Asia/Kathmandu",
        },
    )
    if session.conf.get("spark.checkpoint.dir", None) is None:
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


def _sample_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"Set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _sample_folder("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _sample_folder("sf0.01")


@pytest.fixture(scope="session")
def odd_data(tmp_path_factory) -> str:
    return add_rows(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def no_traffic(tmp_path_factory) -> str:
    """Return a data directory with populated config tables and no requests."""
    config_tables = ("saved_scaler", "site_rules", "site_signatures", "engine_profiles")
    tables = {
        name: rows if name in config_tables else []
        for name, rows in make_edge_case_tables().items()
    }
    return add_rows(tmp_path_factory.mktemp("no_traffic"), **tables)


@pytest.fixture(scope="session")
def no_site_settings(tmp_path_factory) -> str:
    """Return a data directory with traffic but no site rules or site signatures."""
    tables = make_edge_case_tables() | {"site_rules": [], "site_signatures": []}
    return add_rows(tmp_path_factory.mktemp("no_site_settings"), **tables)


@pytest.fixture
def session_options(spark):
    """Override Spark session options for the duration of one test."""
    original_values = {}

    def set_options(options):
        for option, value in options.items():
            original_values.setdefault(option, spark.conf.get(option, None))
            spark.conf.set(option, value)

    yield set_options
    for option, value in original_values.items():
        if value is None:
            spark.conf.unset(option)
        else:
            spark.conf.set(option, value)
