"""Test the CLI and the import of spreadsheets exported as CSV."""

from datetime import date

import pytest

from platemart import cli
from platemart.catalog import discover_jobs
from platemart.plans.intake.importing import import_sheets
from platemart.plans.intake.yearly_files import clean_yearly_files
from platemart.sources.csv_files import read_sheet_files
from platemart.sources.csv_folder import LINE_BITS, MAX_CELLS
from tests.support import (
    assert_matches_sql,
    write_input_tables,
    append_csv_rows,
    read_pandas_table,
    read_arrow_table,
    to_sorted_tuples,
)


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_all_jobs(capsys):
    assert cli.main(["list"]) == 0
    assert [
        line.partition(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == sorted(discover_jobs())


def test_run_applies_settings_and_writes_shows_and_exports_report(
    small, tmp_path, capsys
):
    args = [
        "run",
        "focus_brand_monthly",
        "--data",
        small,
        "--output",
        str(tmp_path),
        "--csv",
        "--show",
        "2",
    ]
    assert cli.main([*args, "--set", "focus_brands=['ORVANTE']"]) == 0
    assert set(read_pandas_table(tmp_path, "focus_brand_monthly").marque) == {"ORVANTE"}
    assert capsys.readouterr().out.count("ORVANTE") == 2 and list(
        tmp_path.glob("focus_brand_monthly_csv/*.csv")
    )


def test_publishing_job_writes_its_own_tables(small, tmp_path):
    assert (
        cli.main(
            [
                "run",
                "city_watch",
                "--data",
                small,
                "--output",
                str(tmp_path),
                "--set",
                "test_year=2023",
            ]
        )
        == 0
    )
    assert "ventes_s1_2022" in read_pandas_table(tmp_path, "city_watch").columns


def test_unknown_setting_or_missing_table_exits_with_error(small, tmp_path, capsys):
    assert cli.main(["run", "top_groups", "--data", small, "--set", "tpo=3"]) == 2
    assert "has no setting tpo; it has: top" in capsys.readouterr().err
    for job in ("enrich_registrations", "top_groups"):
        assert cli.main(["run", job, "--data", str(tmp_path)]) == 2
        assert "table registrations is absent" in capsys.readouterr().err


def test_yearly_files_imported_from_csv_match_original_after_cleaning(
    spark, small, tmp_path
):
    for row in read_arrow_table(small, "workbook_rows").sort_by("row_id").to_pylist():
        append_csv_rows(
            tmp_path
            / "in/workbook_rows"
            / row["file_name"]
            / f"{row['sheet_name']}.csv",
            [row["cells"] or []],
        )
    assert cli.main(["import", str(tmp_path / "in"), "--output", str(tmp_path)]) == 0
    imported_df, original_df = (
        clean_yearly_files(spark, data_dir).drop("reg_id")
        for data_dir in (str(tmp_path), small)
    )
    assert (
        imported_df.exceptAll(original_df).isEmpty()
        and original_df.exceptAll(imported_df).isEmpty()
    )
    assert_matches_sql(
        clean_yearly_files(spark, str(tmp_path)), tmp_path, "clean_yearly_files"
    )


def test_import_detects_header_below_title_rows(tmp_path):
    source_dir = tmp_path / "in put+"
    periods = [
        ["Periods"],
        [],
        ["Date fin", "kind", "x", "DATE_DEBUT"],
        ["2025-03-29", "ramadan", "", "2025-02-28"],
        ["", ""],
    ]
    append_csv_rows(source_dir / "calendar_periods/2025.csv", periods, delimiter=";")
    append_csv_rows(
        source_dir / "macro_rows/Scénario a+b.CSV",
        [["DATE", "PIB_INDEX"], ["2026-01-01", "101,5"]],
        delimiter=";",
    )
    assert (
        cli.main(
            ["import", str(source_dir), "--output", str(tmp_path), "--separator", ";"]
        )
        == 0
    )
    assert read_pandas_table(tmp_path, "calendar_periods").values[:, 1:].tolist() == [
        ["ramadan", date(2025, 2, 28), date(2025, 3, 29)]
    ]
    assert read_pandas_table(tmp_path, "macro_rows").values[:, 1:6].tolist() == [
        ["Scénario a+b", "2026-01-01", None, None, "101,5"]
    ]


def test_reads_wide_rows_and_skips_malformed_files(spark, tmp_path, caplog):
    wide_row = ["line\nbreak", 'a "quote", a comma', *map(str, range(20_000))]
    append_csv_rows(tmp_path / "wide.csv", [["short"], wide_row])
    # Synthetic bytes that simulate a binary workbook saved with a .csv extension.
    (tmp_path / "binary.csv").write_bytes(b"PK\x03\x04\xff\xfe,\x00\x9c")
    append_csv_rows(tmp_path / "endless.csv", [["x"] * (MAX_CELLS + 1)])
    assert to_sorted_tuples(
        read_sheet_files(spark, str(tmp_path)), "row_id", "file_name", "cells"
    ) == [
        (2 << LINE_BITS, "wide.csv", ["short"]),
        ((2 << LINE_BITS) + 1, "wide.csv", wide_row),
    ]
    assert (
        "binary.csv is skipped" in caplog.text
        and "endless.csv is skipped" in caplog.text
    )


SUBMISSION_HEADER = [
    "societe",
    "scenario",
    "model_name",
    "marche",
    "month_start",
    "prevision",
]


def test_later_file_supersedes_earlier_submission_regardless_of_size(spark, tmp_path):
    submission_key = ["S", "baseline", "trend", "VP", "2026-01-01"]
    append_csv_rows(
        tmp_path / "in/filed_forecasts/1_january.csv",
        [SUBMISSION_HEADER, [*submission_key, 100]],
    )
    append_csv_rows(
        tmp_path / "in/filed_forecasts/2_february.csv",
        [SUBMISSION_HEADER, *[[*submission_key, 150]] * 50, [*submission_key, 200]],
    )
    import_sheets(spark, str(tmp_path / "in"), str(tmp_path))
    assert to_sorted_tuples(
        discover_jobs()["scenario_report"](spark, str(tmp_path)), "s1_total"
    ) == [(200,)]


def test_manual_upload_with_volumes_is_imported_and_compared_to_forecasts(
    spark, tmp_path, caplog
):
    header = ["DATV", "MARQUE", "CD_TYP_CONS", "CD_GENRE", "VENTES"]
    sales = [
        ("2026-01-05", 30),
        ("2026-01-20", "n/d"),
        ("2026-01-20", 2),
        ("2026-02-01", 50),
        ("soon", 7),
    ]
    append_csv_rows(
        tmp_path / "in/registration_feed/2026.csv",
        [header, *([day, "A", "K1", 12, volume] for day, volume in sales)],
    )
    append_csv_rows(
        tmp_path / "in/registration_feed/partial.csv",
        [header[:3], ["2026-01-05", "A", "K1"]],
    )
    submissions = [
        [company, "baseline", "trend", "VP", "2026-01-01", 20] for company in "ST"
    ]
    append_csv_rows(
        tmp_path / "in/filed_forecasts/plans.csv", [SUBMISSION_HEADER, *submissions]
    )
    import_sheets(spark, str(tmp_path / "in"), str(tmp_path))
    assert "partial.csv is skipped: it lacks columns: cd_genre" in caplog.text
    assert to_sorted_tuples(
        discover_jobs()["market_upload_comparison"](spark, str(tmp_path))
    ) == [
        (date(2026, 1, 1), 32, 40, 8, 2, 22.5, -1),
        (date(2026, 2, 1), 50, 40, -10, 1, 22.5, -1),
    ]


def test_upload_import_and_merge_are_idempotent(spark, tmp_path, caplog):
    header = ["DATV", "MARQUE", "CD_TYP_CONS", "CD_GENRE", "VENTES"]
    data_dir = str(tmp_path)
    append_csv_rows(
        tmp_path / "in/registrations/old.csv",
        [header, ["2025-01-05", "A", "K", 1, 2], ["never", "A", "K", 1, 9]],
    )
    append_csv_rows(
        tmp_path / "in/registration_feed/new.csv",
        [header, ["2026-01-05", "A", "K", 1, 3]],
    )
    for _ in range(2):
        import_sheets(spark, str(tmp_path / "in"), data_dir)
        merged_df = discover_jobs()["annual_upload_merge"](
            spark, data_dir, str(tmp_path / "out")
        )
        assert to_sorted_tuples(merged_df.groupBy("change_kind").sum("ventes")) == [
            ("inserted", 3),
            ("kept", 2),
        ]
    assert "1 rows without a valid date" in caplog.text


def test_missing_column_exits_with_column_name_in_error(small, tmp_path, capsys):
    write_input_tables(
        tmp_path,
        registrations=read_arrow_table(small, "registrations").drop_columns("energie"),
    )
    assert cli.main(["run", "energy_mix_monthly", "--data", str(tmp_path)]) == 2
    assert "lacks the column `energie`" in capsys.readouterr().err
