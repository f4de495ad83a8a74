import os
from pathlib import Path

import pytest

from platemart.catalog import discover_jobs
from platemart.session import build_session
from tests.awkward_data import awkward_tables
from tests.support import write_input_tables, to_sorted_tuples


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
            # Use a zone far from UTC with daylight saving time to verify that no result depends on the time zone.
            "spark.sql.session.timeZone": "America/Santiago",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_root) -> str:
    return str(data_root / "sf0.001")


@pytest.fixture(scope="session")
def medium(data_root) -> str:
    """Path to a dataset large enough for accuracy tests. Set TEST_ACCURACY_FOLDER to use another test data folder."""
    return str(data_root / os.environ.get("TEST_ACCURACY_FOLDER", "sf0.01"))


@pytest.fixture
def setting(spark):
    """Override Spark session config for the duration of one test."""
    original_values = {}

    def set_conf(name: str, value) -> None:
        original_values.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_values.items():
        spark.conf.unset(name) if value is None else spark.conf.set(name, value)


@pytest.fixture(scope="session")
def awkward(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("awkward"), **awkward_tables())


@pytest.fixture(scope="session")
def empty(tmp_path_factory) -> str:
    return write_input_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def run(spark, tmp_path_factory):
    """Run a job on hand-written rows and return the given columns (all by default), sorted and rounded."""

    def run_job(job: str, columns: str = "", **tables: list[dict]) -> list[tuple]:
        result = discover_jobs()[job](
            spark, write_input_tables(tmp_path_factory.mktemp(job), **tables)
        )
        rows = to_sorted_tuples(result, *columns.split())
        return [
            tuple(
                round(value, 6) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    return run_job
