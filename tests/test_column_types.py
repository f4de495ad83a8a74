"""Test that column types are inferred from all values, across sheets with different layouts."""

from platemart.plans.intake.column_types import sheet_column_types
from platemart.sources.csv_files import read_inferred_csv
from tests.support import append_csv_rows, to_sorted_tuples


def test_text_in_last_row_widens_column_to_string_and_is_reported(spark, tmp_path):
    rows = [["2026-01-05", 7, "1e3", "TRUE", 12, "n/a"]] * 50
    append_csv_rows(
        tmp_path / "a.csv",
        [
            ["Date V", "qty", "cyl", "flag", "kind", "note"],
            *rows,
            ["soon", "7 CV", 2, "", " 3 "],
        ],
    )
    append_csv_rows(tmp_path / "b.csv", [["qty"], [2.5, "beyond the header"]])
    column_types_df = sheet_column_types(spark, str(tmp_path), upload_dir=str(tmp_path))
    columns = to_sorted_tuples(
        column_types_df,
        "sheet_name",
        "col_no",
        "raw_name",
        "n_values",
        "inferred_type",
        "main_type",
        "n_misfits",
    )
    assert [column[2:] for column in columns] == [
        ("Date V", 51, "date", "date", 1),
        ("qty", 51, "string", "bigint", 1),
        ("cyl", 51, "double", "double", 0),
        ("flag", 50, "boolean", "boolean", 0),
        ("kind", 51, "bigint", "bigint", 0),
        ("note", 0, "string", "string", 0),
        ("qty", 1, "double", "double", 0),
        (None, 1, "string", "string", 0),
    ]
    typed_df = read_inferred_csv(spark, str(tmp_path / "a.csv"), ["Date V"])
    assert [dtype for _, dtype in typed_df.dtypes] == [
        column[4] for column in columns[:6]
    ]
