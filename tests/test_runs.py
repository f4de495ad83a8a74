"""Tests that multi-stage pipelines resume after a failure and never reuse partially written output."""

from datetime import date
from pathlib import Path

import pyarrow as pa
import pytest

from platemart.errors import InputError
from platemart.plans import runs
from platemart.sources.outputs import OutputFolder
from tests.awkward_data import awkward_tables
from tests.support import (
    assert_matches_sql,
    to_pandas_df,
    write_input_tables,
    report,
    stated,
    read_pandas_table,
    read_arrow_table,
)


def must_not_run(*arguments):
    raise AssertionError("a finished stage ran again")


def stop(*arguments):
    raise RuntimeError("stopped for the test")


def test_refresh_resumes_after_last_completed_stage(
    spark, awkward, tmp_path, monkeypatch
):
    def fail_after_partial_write(registrations_df, lookups, output):
        output.write("enriched_registrations", registrations_df.limit(1))
        stop()

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(runs, "publish_enriched", fail_after_partial_write)
        runs.full_refresh_run(spark, awkward, str(tmp_path))
    monkeypatch.setattr(runs, "publish_cleaned", must_not_run)
    assert_matches_sql(
        runs.full_refresh_run(spark, awkward, str(tmp_path)),
        awkward,
        "full_refresh_run",
    )


def test_refresh_restarts_on_new_input_and_deduplicates_copied_files(
    spark, small, tmp_path
):
    data_dir = write_input_tables(tmp_path / "in", like=small)
    output = tmp_path / "out"
    runs.full_refresh_run(spark, data_dir, str(output))
    metrics_before = report(output / "cleaning", "cleaning")

    rows = read_arrow_table(small, "workbook_rows")
    duplicates = [
        row
        | {"row_id": row["row_id"] + 10**6, "file_name": f"copy of {row['file_name']}"}
        for row in rows.to_pylist()
    ]
    write_input_tables(
        Path(data_dir),
        like=small,
        workbook_rows=pa.concat_tables(
            [rows, pa.Table.from_pylist(duplicates, rows.schema)]
        ),
    )
    assert_matches_sql(
        runs.full_refresh_run(spark, data_dir, str(output)), small, "full_refresh_run"
    )
    assert (
        report(output / "cleaning", "cleaning")["rows_read"]
        == 2 * metrics_before["rows_read"]
    )


def test_read_rejects_table_missing_success_marker_or_columns(spark, tmp_path):
    output = OutputFolder(spark, str(tmp_path))
    output.write("done", spark.range(1))
    (tmp_path / "unfinished.parquet").mkdir()
    with pytest.raises(InputError, match="unfinished"):
        output.read("unfinished")
    with pytest.raises(InputError, match="lacks columns: datv"):
        output.read("done", ["id", "datv"])


def test_full_study_resumes_with_consistent_stage_outputs(
    spark, small, tmp_path, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        patch.setattr(runs, "publish_scenario_report", stop)
        runs.full_study_run(spark, small, str(tmp_path))
    for completed_stage in (
        "publish_cleaned",
        "publish_enriched",
        "publish_modelling_tables",
        "publish_scenario_runs",
    ):
        monkeypatch.setattr(runs, completed_stage, must_not_run)

    tables = to_pandas_df(runs.full_study_run(spark, small, str(tmp_path)))
    assert set(tables.stage) == {
        "cleaning",
        "enrichment",
        "exploration",
        "features",
        "readiness",
        "market_forecast",
        "daily_forecast",
        "scenarios",
        "scenario_report",
        "clusters",
        "rules",
    }
    assert tables.skipped_because.isna().all()
    for table in tables.itertuples():
        assert (
            table.n_rows
            == read_arrow_table(tmp_path / table.stage, table.table_name).num_rows
        )
    history = read_pandas_table(tmp_path / "market_forecast", "focus_history")
    assert history.total.sum() == stated(small, "full_refresh_run").ventes.sum()
    forecast = read_pandas_table(tmp_path / "scenarios", "scenario_forecast").astype(
        {"scenario": str}
    )
    summary = read_pandas_table(tmp_path / "scenario_report", "scenario_summary")
    assert dict(zip(summary.scenario, summary.s1_total)) == dict(
        forecast.groupby("scenario").prev_total.sum().round()
    )


def test_full_study_reports_stages_skipped_for_insufficient_data(spark, tmp_path):
    tables = awkward_tables(last=date(2024, 12, 31)) | {"macro_rows": []}
    result = to_pandas_df(
        runs.full_study_run(spark, write_input_tables(tmp_path, **tables))
    )
    assert dict(result.set_index("stage").skipped_because.dropna()) == {
        "market_forecast": "forecasting needs sales both before and in 2025",
        "scenarios": "no macro sheet is named as a scenario",
    }
    assert {"rules", "clusters", "daily_forecast"} <= set(
        result.stage[result.n_rows > 0]
    )
