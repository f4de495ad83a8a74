"""Tests that year-partitioned writes stream rows to their files without a sort or shuffle that spills to disk."""

import re
from datetime import date, datetime
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from platemart.plans.intake.uploads import annual_upload_merge
from platemart.sources.csv_files import read_csv, write_csv
from platemart.sources.outputs import OutputFolder
from platemart.sources.partitions import (
    MAX_OPEN_FILES,
    MAX_OPEN_FILES_SETTING,
    open_partitions,
)
from tests.support import (
    get_query_plan,
    write_input_tables,
    sale,
    to_sorted_tuples,
    spy_on,
)


def make_rows_with_file_counts(spark, output_dir: Path) -> DataFrame:
    """Return a single-partition DataFrame whose rows alternate between two years.

    ``n_files`` is the number of part files in ``output_dir`` when the row's batch was generated.
    """

    def add_file_count_and_year(batches):
        for batch in batches:
            yield batch.assign(
                n_files=len(list(output_dir.rglob("part-*"))), annee=2024 + batch.id % 2
            )

    # Generate more rows than the buffers between Python and the writer can hold.
    return spark.range(1_000_000, numPartitions=1).mapInPandas(
        add_file_count_and_year, "id long, n_files long, annee int"
    )


def assert_written_without_buffering(df: DataFrame) -> None:
    assert tuple(df.selectExpr("count(*)", "max(n_files)").first()) == (1_000_000, 2)


def test_table_write_and_partition_overwrite_do_not_buffer_rows(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    df = make_rows_with_file_counts(spark, tmp_path / "_drafts")
    assert_written_without_buffering(output.write("years", df, ["annee"]))
    assert_written_without_buffering(
        output.replace_partitions("years", df, "annee", {2024, 2025})
    )


def test_no_rows_are_lost_when_partitions_exceed_max_open_files(spark, tmp_path):
    df = spark.range(300, numPartitions=1).selectExpr(
        "id", f"nullifzero(int(id % {MAX_OPEN_FILES + 5})) AS annee"
    )
    assert to_sorted_tuples(
        OutputFolder(spark, str(tmp_path)).write("years", df, ["annee"])
    ) == to_sorted_tuples(df)


def test_session_config_is_restored_after_last_write_exits(spark, setting):
    with pytest.raises(RuntimeError), open_partitions(spark):
        with open_partitions(spark):
            pass
        assert spark.conf.get(MAX_OPEN_FILES_SETTING) == str(MAX_OPEN_FILES)
        raise RuntimeError("stopped for the test")
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) is None
    setting(MAX_OPEN_FILES_SETTING, 0)
    with open_partitions(spark):
        assert spark.conf.get(MAX_OPEN_FILES_SETTING) == "0"
    assert spark.conf.get(MAX_OPEN_FILES_SETTING, None) == "0"


def test_upsert_flags_updated_rows_without_extra_shuffle(
    spark, tmp_path, setting, monkeypatch
):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    feed = [
        sale(date(2026, 1, 1), reg_id=reg_id, received_at=datetime(2026, 1, 2))
        for reg_id in (2, 3)
    ]
    data_dir = write_input_tables(
        tmp_path, registrations=[sale(date(2025, 1, 1))] * 2, registration_feed=feed
    )
    refresh_calls = spy_on(monkeypatch, OutputFolder, "refresh")
    merged_df = annual_upload_merge(spark, data_dir)
    assert to_sorted_tuples(merged_df, "reg_id", "change_kind") == [
        (1, "kept"),
        (2, "updated"),
        (3, "inserted"),
    ]
    assert not re.search(r"\bExchange\b", get_query_plan(refresh_calls[0][2]))


def test_partitioned_csv_write_does_not_buffer_rows(spark, tmp_path):
    df = make_rows_with_file_counts(spark, tmp_path)
    export_dir = str(tmp_path / "export")
    write_csv(df, export_dir, ["annee"])
    assert_written_without_buffering(read_csv(spark, export_dir, df.schema))


@pytest.mark.parametrize("n_years", [3, MAX_OPEN_FILES + 5])
def test_csv_files_keep_header_and_row_limit_with_interleaved_years(
    spark, tmp_path, monkeypatch, n_years
):
    monkeypatch.setattr("platemart.sources.csv_files.ROWS_PER_FILE", 4)
    df = spark.range(6 * n_years, numPartitions=1).selectExpr(
        "id", f"int(id % {n_years}) AS annee"
    )
    write_csv(df, str(tmp_path / "export"), ["annee"])
    lines_per_file = [
        path.read_text().splitlines() for path in tmp_path.glob("export/annee=*/part-*")
    ]
    assert {(lines[0], len(lines)) for lines in lines_per_file} == {
        ("id", 5),
        ("id", 3),
    }
    assert to_sorted_tuples(
        read_csv(spark, str(tmp_path / "export"), df.schema)
    ) == to_sorted_tuples(df)
