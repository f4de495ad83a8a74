"""Tests for registration deduplication: source table scans and edge cases."""

from datetime import date

import pyarrow as pa
import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from platemart.operators.lookups import BROADCAST_CONFIG_KEY
from platemart.plans.intake import register
from platemart.plans.intake.register import register_deduplication
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import REGISTRATION_SCHEMA
from tests.support import (
    make_input_table,
    write_input_tables,
    report,
    sale,
    sold,
    read_arrow_table,
    to_sorted_tuples,
    spy_on,
)

DAY = date(2025, 3, 1)


@pytest.fixture(params=[0, 1 << 20])
def deduplicate(request, spark, tmp_path, setting):
    """Run the job with and without broadcast joins. The runner returns the kept ids, removed ids and report."""
    setting(BROADCAST_CONFIG_KEY, request.param)

    def run_job(rows: list[dict] | pa.Table) -> tuple[list, list, dict]:
        data_dir = write_input_tables(tmp_path / "data", registrations=rows)
        output_dir = str(tmp_path / "out")
        kept_rows = to_sorted_tuples(
            register_deduplication(spark, data_dir, output_dir), "reg_id", "n_entries"
        )
        removed_rows = to_sorted_tuples(
            OutputFolder(spark, output_dir).read("removed_registrations"),
            "reg_id",
            "counted_reg_id",
        )
        return kept_rows, removed_rows, report(output_dir, "deduplication")

    return run_job


def reads_register(df: DataFrame) -> bool:
    return any(path.endswith("/data/registrations.parquet") for path in df.inputFiles())


def test_stages_only_duplicate_candidates_and_avoids_extra_scans(
    spark, tmp_path, monkeypatch
):
    rows = [sale(DAY, ptac=float(i)) for i in range(1000)] + sold(3, DAY, ville="TUNIS")
    data_dir = write_input_tables(tmp_path / "data", registrations=rows)
    output_dir = str(tmp_path / "out")
    stage_calls = spy_on(monkeypatch, register, "stage")
    write_calls = spy_on(monkeypatch, OutputFolder, "write")
    count_calls = spy_on(monkeypatch, type(spark.range(1)), "count")
    register_deduplication(spark, data_dir, output_dir)

    assert not [
        path for (df,) in count_calls for path in df.inputFiles() if "/out/" in path
    ]
    assert [name for _, name, df, *_ in write_calls if reads_register(df)] == [
        "registrations"
    ]
    assert all(df.count() < 50 for (df,) in stage_calls)
    removed_table = read_arrow_table(output_dir, "removed_registrations")
    assert removed_table.column_names == [*REGISTRATION_SCHEMA, "counted_reg_id"]
    assert sorted(removed_table["reg_id"].to_pylist()) == [1002, 1003]


def test_hash_collisions_are_not_treated_as_duplicates(deduplicate, monkeypatch):
    monkeypatch.setattr(register, "_entry_hash", lambda columns: xxhash64("datv"))
    rows = [sale(DAY, ville="A"), sale(DAY, ville="a"), sale(DAY, ville="A")]
    assert deduplicate(rows) == (
        [(1, 2), (2, 1)],
        [(3, 1)],
        {"kept_rows": 2, "removed_rows": 1},
    )


def test_empty_input_produces_empty_output(deduplicate):
    assert deduplicate([]) == ([], [], {"kept_rows": 0, "removed_rows": 0})


def test_comparison_is_null_safe_per_column_and_keeps_rows_with_null_id(deduplicate):
    rows = [
        {},
        {},
        {"reg_id": None},
        {"ville": "A"},
        {"societe": "A"},
        {"ville": ""},
        *[{"cyl": float("nan")}] * 2,
    ]
    expected_kept = [(None, 1), (1, 3), (4, 1), (5, 1), (6, 1), (7, 2)]
    assert deduplicate(rows) == (
        expected_kept,
        [(2, 1), (8, 7)],
        {"kept_rows": 6, "removed_rows": 2},
    )


def test_row_sharing_an_id_with_a_removed_duplicate_is_also_removed(deduplicate):
    rows = [*sold(2, DAY), sale(DAY, reg_id=2, ville="SFAX"), sale(DAY, ville="TUNIS")]
    assert deduplicate(rows) == (
        [(1, 2), (4, 1)],
        [(2, 1), (2, 1)],
        {"kept_rows": 2, "removed_rows": 2},
    )


def test_extra_columns_of_any_type_are_included_in_comparison(deduplicate):
    options = pa.array(
        [[("roof", "open")], [("roof", "open")], None],
        pa.map_(pa.string(), pa.string()),
    )
    table = make_input_table("registrations", sold(3, DAY)).append_column(
        "options", options
    )
    assert deduplicate(table) == (
        [(1, 2), (3, 1)],
        [(2, 1)],
        {"kept_rows": 2, "removed_rows": 1},
    )
