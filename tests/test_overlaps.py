"""Tests that registrations are deduplicated across overlapping sheets with different names."""

import random
from collections import Counter
from datetime import date
from itertools import count

import pytest

from platemart.plans.intake.appending import upload_file_append
from platemart.plans.intake.overlaps import upload_file_top_up, upload_overlaps
from platemart.plans.intake.restating import upload_file_restatement
from platemart.sources.growing import GrowingTable
from platemart.sources.outputs import OutputFolder
from tests.support import (
    write_input_tables,
    sale,
    append_csv_rows,
    read_pandas_table,
    to_sorted_tuples,
)
from tests.test_uploads import get_data_file_mtimes, run_with_injected_failure

HEADER = ["DATV", "MARQUE", "CD_TYP_CONS", "CD_GENRE", "VENTES"]
DAY = date(2026, 1, 1)


def line(brand: str, volume: float = 1) -> list:
    return [DAY, brand, "K", 1, volume]


@pytest.fixture
def data(tmp_path, setting) -> str:
    """Return an input directory with a single registration matching ``line("OLD")``."""
    setting("spark.sql.shuffle.partitions", 2)
    registrations = [
        sale(DAY, reg_id=40, marque="OLD", cd_typ_cons="K", cd_genre="1", ville="")
    ]
    genre_markets = [{"cd_genre_num": "1", "march_type": "VP"}]
    return write_input_tables(
        tmp_path / "data", registrations=registrations, genre_markets=genre_markets
    )


@pytest.fixture
def upload(tmp_path):
    """Return a factory that writes named sheets as CSV files to a new directory and returns its path."""
    upload_ids = count()

    def write_upload(**sheets: list) -> str:
        upload_dir = tmp_path / str(next(upload_ids))
        for name, rows in sheets.items():
            append_csv_rows(upload_dir / f"{name}.csv", [HEADER, *rows])
        return str(upload_dir)

    return write_upload


def test_reports_overlaps_and_appends_only_new_volume_across_retries(
    spark, data, upload, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    north_rows = [line("A"), line("A"), line("B", -3), line("C", 0.1), line("C", 0.2)]
    upload_file_append(spark, data, str(output_dir), upload(north=north_rows))
    mtimes_before = get_data_file_mtimes(output_dir / "registrations.parquet")
    second_upload_dir = upload(
        copy=[line("C", 0.3), line("B", -3)],
        more=[line("A", 5), line("OLD"), line("B", 1), line("D", 3e9)],
        tail=[line("D", 2), line("E", 0), line("F", 6)],
        void=[],
    )
    overlaps_df = upload_overlaps(spark, data, second_upload_dir, str(output_dir))
    assert to_sorted_tuples(
        overlaps_df, "sheet_name", "first_sheet_name", "n_lines", "held", "is_resent"
    ) == [
        ("copy", "north", 2, 3.3, True),
        ("more", None, 1, 1, False),
        ("more", "north", 1, 2, False),
        ("tail", "more", 1, 2, False),
    ]

    def run_top_up():
        return upload_file_top_up(spark, data, str(output_dir), second_upload_dir)

    assert run_with_injected_failure(monkeypatch, GrowingTable, "add", 0, run_top_up)
    assert run_with_injected_failure(monkeypatch, OutputFolder, "report", 0, run_top_up)
    outcomes = (
        read_pandas_table(output_dir, "upload_sheets")
        .set_index("sheet_name")
        .outcome.to_dict()
    )
    assert outcomes == {
        "copy": "already applied",
        "more": "topped up",
        "tail": "topped up",
        "void": "refused",
    }
    assert to_sorted_tuples(
        run_top_up().where("reg_id > 45"), "reg_id", "marque", "ventes"
    ) == [
        (46, "A", 3),
        (47, "B", 1),
        (48, "D", 3e9),
        (49, "F", 6),
    ]
    assert (
        mtimes_before.items()
        < get_data_file_mtimes(output_dir / "registrations.parquet").items()
    )


def test_rows_retracted_by_restatement_do_not_count_as_overlaps(
    spark, data, upload, tmp_path
):
    output_dir = str(tmp_path / "out")
    for brands in ("AB", "B"):
        upload_file_restatement(
            spark, data, output_dir, upload(north=list(map(line, brands)))
        )
    overlaps_df = upload_overlaps(
        spark,
        data,
        upload(south=[line("A", 3), line("B")], west=[line("A", -1)]),
        output_dir,
    )
    assert to_sorted_tuples(
        overlaps_df, "sheet_name", "first_sheet_name", "held", "share"
    ) == [("south", "north", 1, 0.25)]


def test_registrations_equal_multiset_union_of_sheets_regardless_of_batching(
    spark, data, upload, tmp_path
):
    rng = random.Random(3)
    output_dir = tmp_path / "out"
    brands_by_sheet = {
        name: rng.choices([*"ABCDEFG", "OLD", ""], k=15)
        for name in ("east", "north", "south", "west")
    }
    expected_counts = Counter(["OLD"])
    for sheet_names in (["south", "west", "north"], ["east", "west"]):
        upload_file_top_up(
            spark,
            data,
            str(output_dir),
            upload(
                **{name: list(map(line, brands_by_sheet[name])) for name in sheet_names}
            ),
        )
        for name in sheet_names:
            expected_counts |= Counter(brands_by_sheet[name])
        assert (
            read_pandas_table(output_dir, "registrations")
            .fillna({"marque": ""})
            .groupby("marque")
            .ventes.sum()
            .to_dict()
            == expected_counts
        )
        assert (
            read_pandas_table(output_dir, "market_volumes").ventes.sum()
            == expected_counts.total()
        )
