"""Tests that every job with a reference SQL query matches it on both typical and edge-case data."""

import os
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from platemart.catalog import discover_jobs
from platemart.errors import InputError
from platemart.statements import statement_files
from tests.awkward_data import awkward_tables
from tests.support import assert_matches_sql, write_input_tables

JOBS_WITH_SQL = {
    name: job for name, job in discover_jobs().items() if name in statement_files()
}

DATASET_BUILDERS = {
    "awkward": awkward_tables,
    "dense": lambda: awkward_tables(
        seed=2, size=3000, first=date(2023, 10, 5), last=date(2024, 3, 9)
    ),
    "sparse": lambda: awkward_tables(
        seed=3, size=14, first=date(2017, 1, 1), last=date(2025, 8, 1)
    ),
    "one_month": lambda: awkward_tables(
        seed=4, size=60, first=date(2025, 3, 2), last=date(2025, 3, 4)
    ),
    "empty": dict,
}

# Names of generated datasets or test data directories, e.g. TEST_FOLDERS="sparse dense one_month sf0.1".
FOLDERS = os.environ.get("TEST_FOLDERS", "sf0.01 awkward empty").split()

JOBS_REJECTING_EMPTY_INPUT = {
    "annual_upload_comparison",
    "annual_upload_merge",
    "clean_yearly_files",
    "full_refresh_run",
    "market_upload_comparison",
    "prepare_daily_features",
    "scenario_report",
}


@pytest.fixture(scope="module")
def comparisons(spark, data_root, tmp_path_factory, request):
    """Yield futures for the selected comparisons, run concurrently because small jobs leave most cores idle."""
    paths = {name: data_root / name for name in FOLDERS}
    for name in paths.keys() & DATASET_BUILDERS.keys():
        paths[name] = write_input_tables(
            tmp_path_factory.mktemp(name), **DATASET_BUILDERS[name]()
        )

    def compare(name: str, folder: str) -> None:
        assert_matches_sql(
            JOBS_WITH_SQL[name](spark, str(paths[folder])), paths[folder], name
        )

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["folder"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", JOBS_WITH_SQL)
def test_job_matches_reference_sql(comparisons, name, folder):
    if folder == "empty" and name in JOBS_REJECTING_EMPTY_INPUT:
        with pytest.raises(InputError):
            comparisons[name, folder].result()
    else:
        comparisons[name, folder].result()
