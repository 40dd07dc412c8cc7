"""Shared fixtures for the Spark session and test data directories."""

import os
from contextlib import contextmanager
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import awkward
from tests.support import INPUT_TABLES, create_arrow_table, write_input_rows
from wardstar.operators.joins import BROADCAST_LIMIT_SETTING
from wardstar.session import get_spark_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        # Use a large UTC offset to verify that no result depends on the session time zone.
        "spark.sql.session.timeZone": "Pacific/Auckland",
    }
    session = get_spark_session("wardstar-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture
def configured(spark):
    """Return a context manager that temporarily overrides Spark session settings."""

    @contextmanager
    def override_settings(settings: dict[str, str]):
        original_settings = {key: spark.conf.get(key, None) for key in settings}
        for key, value in settings.items():
            spark.conf.set(key, value)
        try:
            yield
        finally:
            for key, value in original_settings.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)

    return override_settings


@pytest.fixture
def no_broadcasts(configured):
    """Disable broadcast joins for the duration of a test."""
    with configured(
        {BROADCAST_LIMIT_SETTING: "0", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        yield


def _get_test_data_dir(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"Set TEST_DATA_DIR to the folder that holds {name}.", pytrace=False
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / name)


@pytest.fixture(scope="session")
def small_data() -> str:
    return _get_test_data_dir("sf0.001")


@pytest.fixture(scope="session")
def sample_data() -> str:
    return _get_test_data_dir("sf0.01")


@pytest.fixture(scope="session")
def awkward_data(sample_data, tmp_path_factory) -> str:
    """Return a directory with the sample tables plus the edge-case rows from `tests.awkward`."""
    data_dir = tmp_path_factory.mktemp("awkward")
    for table in INPUT_TABLES:
        edge_cases = create_arrow_table(table, awkward.EDGE_CASE_ROWS[table])
        write_input_rows(
            data_dir,
            table,
            pq.read_table(table.path(sample_data)).cast(edge_cases.schema),
        )
        write_input_rows(data_dir, table, edge_cases)
    return str(data_dir)
