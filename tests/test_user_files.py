"""Tests for importing and comparing user-supplied files and deduplicating registrations."""

import csv
import io
import random
from datetime import date, timedelta

import pytest
from pytest import approx

from platemart.errors import InputError
from platemart.operators.lookups import BROADCAST_CONFIG_KEY
from platemart.plans.forecasts.upload_gaps import upload_file_comparison
from platemart.plans.intake.importing import import_sheets
from platemart.plans.intake.register import register_deduplication
from platemart.settings import Study
from platemart.sources.csv_files import read_sheet_files, read_raw_csv_table
from tests.support import (
    write_input_tables,
    report,
    sale,
    append_csv_rows,
    read_pandas_table,
    to_sorted_tuples,
)

HEADER = ["DATV", "MARQUE", "CD_TYP_CONS", "CD_GENRE"]
DAY = date(2025, 3, 1)


def test_import_preserves_cells_across_line_endings_and_numbers_rows_by_file_name(
    spark, tmp_path
):
    # The Unicode replacement character is deliberate test data simulating corrupted text.
    cells = ["one\r\ntwo\rthree\nfour", " ", None, "\ufffd", "NULL"]
    for workbook, line_ending in (("a b", "\r\n"), ("a", "\n"), ("B", "\r")):
        path = tmp_path / f"in/workbook_rows/{workbook}/sheet.csv"
        append_csv_rows(
            path,
            [[*cells, ""], ["", ""], ["last"]],
            lineterminator=line_ending,
            quoting=csv.QUOTE_ALL,
        )
    append_csv_rows(
        tmp_path / "in/brand_groups/groups.csv",
        [["marque", "groupe"], ["A", "G"], [], ["A", "G"]],
    )
    records_df = import_sheets(spark, str(tmp_path / "in"), str(tmp_path))
    expected_sheet_rows = [
        (name, "sheet", record)
        for name in ("B", "a", "a b")
        for record in (cells, ["last"])
    ]
    assert to_sorted_tuples(records_df) == [
        *(("brand_groups", row_id, None, None, ["A", "G"]) for row_id in (1, 2)),
        *(
            ("workbook_rows", row_id, *row)
            for row_id, row in enumerate(expected_sheet_rows, 1)
        ),
    ]
    assert sorted(read_pandas_table(tmp_path, "workbook_rows").row_id) == [
        1,
        2,
        3,
        4,
        5,
        6,
    ]

    append_csv_rows(tmp_path / "blank/brand_groups/groups.csv", [[]])
    with pytest.raises(InputError, match="no data file"):
        import_sheets(spark, str(tmp_path / "blank"), str(tmp_path))
    assert sorted(read_pandas_table(tmp_path, "brand_groups").entry_id) == [1, 2]


def test_manifest_lists_every_file_and_records_skip_reasons(spark, tmp_path, caplog):
    table_dir = tmp_path / "in [1]/brand_groups"
    for name in (
        "_2024.csv",
        "_old/a b%.csv",
        "plain.csv",
        "._plain.csv",
        "_temporary/0.csv",
    ):
        append_csv_rows(table_dir / name, [["marque", "groupe"], [name, "G"]])
    append_csv_rows(table_dir / "notes.csv", [["no", "header"]])
    (table_dir / "empty.csv").touch()
    # Synthetic bytes simulating a file that is not UTF-8 encoded.
    (table_dir / "latin.csv").write_bytes(b"marque,groupe\nCitro\xebn,G\n")
    import_sheets(spark, str(table_dir.parent), str(tmp_path))
    assert sorted(read_pandas_table(tmp_path, "brand_groups").marque) == [
        "_2024.csv",
        "_old/a b%.csv",
        "plain.csv",
    ]
    manifest = read_pandas_table(tmp_path, "import_manifest")
    assert len(manifest) == 8 and dict(
        manifest[["path", "skipped_because"]].dropna().values
    ) == {
        "._plain.csv": "it is a hidden or temporary file",
        "_temporary/0.csv": "it is a hidden or temporary file",
        "empty.csv": "it is empty or cannot be opened",
        "latin.csv": "it is no UTF-8 text",
        "notes.csv": "it has no header",
    }
    assert caplog.text.count("is skipped") == 5


def test_random_csv_files_round_trip_across_dialects(spark, tmp_path):
    rng, expected = random.Random(0), []

    def generate_cell() -> str:
        # Generate a short synthetic string from characters that CSV parsers treat specially.
        return "".join(rng.choices('",;\r\n a\\é', k=rng.randint(1, 4)))

    for file_index in range(300):
        rows = [
            [generate_cell() for _ in range(rng.randint(1, 3))]
            for _ in range(rng.randint(1, 4))
        ]
        line_ending = rng.choice(["\n", "\r\n", "\r"])
        buffer = io.StringIO()
        csv.writer(
            buffer,
            lineterminator=line_ending,
            quoting=rng.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        ).writerows(rows)
        content = buffer.getvalue().removesuffix(rng.choice(["", line_ending]))
        (tmp_path / f"{file_index:03}.csv").write_bytes(
            content.encode(rng.choice(["utf-8", "utf-8-sig"]))
        )
        expected += [(f"{file_index:03}", row) for row in rows]
    actual = to_sorted_tuples(
        read_sheet_files(spark, str(tmp_path)), "row_id", "sheet_name", "cells"
    )
    assert [row[1:] for row in actual] == expected


def test_part_files_are_read_as_one_sheet_with_a_single_header(spark, tmp_path):
    for part in range(3):
        append_csv_rows(
            tmp_path / f"sales.csv/part-{part}.csv", [["A", "B"], [part, "x"]]
        )
    rows = to_sorted_tuples(
        read_sheet_files(spark, str(tmp_path)), "row_id", "sheet_name", "cells"
    )
    assert [row[1:] for row in rows] == [
        ("sales", cells) for cells in (["A", "B"], ["0", "x"], ["1", "x"], ["2", "x"])
    ]


def test_large_file_without_multiline_fields_is_split_into_partitions(
    spark, tmp_path, setting
):
    setting("spark.sql.files.maxPartitionBytes", 4096)
    append_csv_rows(
        tmp_path / "long.csv", [["A", "B"], *([i, "x,y"] for i in range(2000))]
    )
    lines_df = read_raw_csv_table(spark, str(tmp_path / "long.csv")).lines
    assert lines_df.rdd.getNumPartitions() > 3 and to_sorted_tuples(lines_df) == sorted(
        (str(i), "x,y") for i in range(2000)
    )


def test_comparison_weights_by_volume_and_includes_months_outside_forecast_year(
    spark, tmp_path
):
    data_dir = write_input_tables(
        tmp_path,
        registrations=[sale(date(2025, 1, 1) + timedelta(day)) for day in range(365)],
    )
    upload_rows = [
        ("2025-12-31", 4),
        ("2026-01-02 10:00", 10.5),
        ("2026-01-02 10:00", 10.5),
        ("2027-05-01", "?"),
        ("", 9),
    ]
    append_csv_rows(
        tmp_path / "uploads/mine [1].csv",
        [
            ["VENTES", *HEADER],
            *([volume, day, "A", "K", 1] for day, volume in upload_rows),
        ],
    )
    result_df = upload_file_comparison(
        spark, data_dir, str(tmp_path / "out"), Study(daily_trees=5)
    )
    columns = "month_start upload actual forecast gap_rank bias mape".split()
    assert to_sorted_tuples(result_df.where("model_name = 'boosted'"), *columns) == [
        (date(2025, 12, 1), "mine [1]", 4, 0, 3, approx(37 / 3), None),
        (date(2026, 1, 1), "mine [1]", 21, approx(31), 2, approx(37 / 3), None),
        (date(2027, 5, 1), "mine [1]", 0, approx(31), 1, approx(37 / 3), None),
    ]
    assert len(read_pandas_table(tmp_path / "out", "file_largest_gaps")) == 4 * 3


@pytest.mark.parametrize(
    "rows, message",
    [
        ([], "is empty and lacks"),
        ([HEADER], "is empty$"),
        ([HEADER[1:3], ["A", "K"]], "lacks columns: DATV, CD_GENRE"),
    ],
)
def test_rejects_upload_with_no_rows_or_missing_columns(spark, tmp_path, rows, message):
    append_csv_rows(tmp_path / "uploads/mine.csv", rows)
    with pytest.raises(InputError, match=message):
        upload_file_comparison(spark, str(tmp_path))


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_deduplication_keeps_first_row_and_records_removed_duplicates(
    spark, tmp_path, setting, broadcast_bytes
):
    setting(BROADCAST_CONFIG_KEY, broadcast_bytes)
    registrations = [
        sale(DAY, ptac=0.0),
        sale(DAY, ptac=0.0, ville=""),
        sale(DAY, ptac=-0.0),
        sale(DAY, ptac=0.0),
    ]
    data_dir = write_input_tables(tmp_path / "data", registrations=registrations)
    output_dir = str(tmp_path / "out")
    assert to_sorted_tuples(
        register_deduplication(spark, data_dir, output_dir), "reg_id", "n_entries"
    ) == [(1, 3), (2, 1)]
    assert dict(
        read_pandas_table(output_dir, "removed_registrations")[
            ["reg_id", "counted_reg_id"]
        ].values
    ) == {3: 1, 4: 1}
    assert read_pandas_table(output_dir, "restated_sales").values.tolist() == [
        [DAY, "VP", 4, 2]
    ]
    assert report(output_dir, "deduplication") == {"kept_rows": 2, "removed_rows": 2}
    assert to_sorted_tuples(
        register_deduplication(spark, output_dir), "reg_id", "n_entries"
    ) == [(1, 1), (2, 1)]
    with pytest.raises(InputError, match="in place"):
        register_deduplication(spark, output_dir, output_dir)
