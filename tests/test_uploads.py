"""Uploads are applied to the registrations table exactly once, even after failures, and reach downstream metrics."""

from datetime import UTC, date, datetime
from functools import partial
from itertools import count
from pathlib import Path

import pytest

from platemart.errors import InputError
from platemart.plans.forecasts.upload_refresh import upload_market_refresh
from platemart.plans.intake.appending import upload_file_append
from platemart.plans.intake.importing import import_sheets
from platemart.plans.intake.uploads import annual_upload_merge
from platemart.plans.monthly.panels import monthly_market_panel
from platemart.sources.growing import GrowingTable
from platemart.sources.location import Location
from platemart.sources.outputs import OutputFolder
from tests.support import (
    write_input_tables,
    sale,
    append_csv_rows,
    read_pandas_table,
    to_sorted_tuples,
)

HEADER = ["DATV", "MARQUE", "CD_TYP_CONS", "CD_GENRE"]
SAMPLE_ROW = ["2026-01-05", "A", "K", "12.0"]
DAY = date(2025, 12, 1)


@pytest.fixture
def data(tmp_path) -> str:
    genres = [
        {"cd_genre_num": "12", "march_type": "VU"},
        {"cd_genre_num": "1", "march_type": "VP"},
    ]
    return write_input_tables(
        tmp_path / "data", registrations=[sale(DAY, reg_id=40)], genre_markets=genres
    )


def run_with_injected_failure(
    monkeypatch, owner: type, method: str, call_index: int, func
) -> bool:
    """Run ``func``, failing just before call ``call_index`` (0-based) to ``method``. Return whether it failed."""
    original = getattr(owner, method)
    call_counter = count()

    def fail_or_delegate(*args, **kwargs):
        if next(call_counter) >= call_index:
            raise InterruptedError
        return original(*args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(owner, method, fail_or_delegate)
        try:
            func()
        except InterruptedError:
            return True
    return False


def get_data_file_mtimes(table_path: Path) -> dict[Path, int]:
    return {path: path.stat().st_mtime_ns for path in table_path.rglob("part-*")}


def test_uploads_are_appended_exactly_once_after_failures(
    spark, data, tmp_path, monkeypatch
):
    output_dir = tmp_path / "out"
    append_csv_rows(
        tmp_path / "in/a.csv",
        [HEADER, SAMPLE_ROW, SAMPLE_ROW, ["soon", *SAMPLE_ROW[1:]]],
    )
    append_csv_rows(
        tmp_path / "in/b.csv",
        [
            [*HEADER, "VENTES", "VENTES"],
            [*SAMPLE_ROW, " 7 ", 1],
            [*SAMPLE_ROW, "many", 1],
        ],
    )
    append_csv_rows(tmp_path / "in/c.csv", [HEADER[:2], SAMPLE_ROW])

    def run_append() -> list[tuple]:
        result_df = upload_file_append(
            spark, data, str(output_dir), str(tmp_path / "in")
        )
        return to_sorted_tuples(
            result_df, "reg_id", "type_marche", "ventes", "sheet_name"
        )

    assert run_with_injected_failure(monkeypatch, Location, "move_to", 1, run_append)
    assert run_with_injected_failure(monkeypatch, GrowingTable, "add", 0, run_append)
    assert run_with_injected_failure(monkeypatch, GrowingTable, "add", 2, run_append)
    append_csv_rows(tmp_path / "in/0.csv", [HEADER, SAMPLE_ROW])
    assert run_append() == [
        (40, "VP", 1, None),
        (41, "VU", 1, "a"),
        (42, "VU", 1, "a"),
        (43, "VU", 7, "b"),
        (44, "VU", 0, "b"),
        (45, "VU", 1, "0"),
    ]
    sheets = read_pandas_table(output_dir, "upload_sheets").sort_values("sheet_name")
    assert list(sheets.outcome) == [
        "appended",
        "already applied",
        "already applied",
        "refused",
    ]
    assert sheets.missing_columns.iloc[-1] == "CD_TYP_CONS, CD_GENRE"
    assert dict(
        read_pandas_table(output_dir, "market_volumes")[
            ["type_marche", "ventes"]
        ].values
    ) == {"VP": 1, "VU": 10}


def test_reused_file_name_appends_new_rows_without_rewriting_existing_files(
    spark, data, tmp_path, caplog
):
    output_dir = tmp_path / "out"
    february_row = ["2026-02-01", "B", "K", "1"]
    for folder, rows in (
        ("one", [SAMPLE_ROW, february_row]),
        ("two", [february_row] * 5),
        ("sorted", [february_row, SAMPLE_ROW]),
    ):
        append_csv_rows(tmp_path / folder / "ventes.csv", [HEADER, *rows])
    assert (
        upload_file_append(spark, data, str(output_dir), str(tmp_path / "one")).count()
        == 3
    )
    before = get_data_file_mtimes(output_dir / "registrations.parquet")
    assert to_sorted_tuples(
        upload_file_append(spark, data, str(output_dir), str(tmp_path / "two")),
        "reg_id",
    )[-1] == (47,)
    after = get_data_file_mtimes(output_dir / "registrations.parquet")
    assert (
        before.items() < after.items()
        and "differ from earlier ones of their name" in caplog.text
    )
    assert (
        upload_file_append(
            spark, data, str(output_dir), str(tmp_path / "sorted")
        ).count()
        == 8
    )
    assert get_data_file_mtimes(
        output_dir / "registrations.parquet"
    ) == after and not list(output_dir.glob("_replaced/*/registrations*"))


def test_unreadable_upload_is_rejected_and_missing_upload_raises(spark, data, tmp_path):
    # Synthetic bytes simulating an Excel workbook saved with a .csv extension.
    (tmp_path / "_book.csv").write_bytes(b"PK\x03\x04\xff")
    assert (
        upload_file_append(
            spark, data, str(tmp_path / "out"), str(tmp_path / "_book.csv")
        ).count()
        == 1
    )
    assert dict(
        read_pandas_table(tmp_path / "out", "upload_sheets")[
            ["sheet_name", "outcome"]
        ].values
    ) == {"_book": "refused"}
    with pytest.raises(InputError, match="no CSV file"):
        upload_file_append(spark, data, upload_dir=str(tmp_path / "misspelt"))


def test_batch_write_is_atomic_and_never_overwrites(spark, tmp_path):
    table = GrowingTable(Location(spark, str(tmp_path)))
    df = spark.range(0, 99, 1, 4)
    table.add(0, df.limit(2))
    with pytest.raises(Exception, match="stopped for the test"):
        table.add(
            1,
            df.selectExpr("IF(id < 98, id, raise_error('stopped for the test')) AS id"),
        )
    with pytest.raises(FileExistsError):
        table.add(0, df)
    assert table.batches() == [0] and to_sorted_tuples(table.read(df.schema)) == [
        (0, 0),
        (1, 0),
    ]


def test_upload_appends_to_imported_registrations_in_place(spark, tmp_path):
    append_csv_rows(
        tmp_path / "in/registrations/old.csv", [[*HEADER, "reg_id"], [*SAMPLE_ROW, 7]]
    )
    append_csv_rows(
        tmp_path / "in/genre_markets/kinds.csv",
        [["cd_genre_num", "march_type"], [12, "VU"]],
    )
    append_csv_rows(tmp_path / "new.csv", [HEADER, SAMPLE_ROW])
    import_sheets(spark, str(tmp_path / "in"), str(tmp_path))
    result_df = upload_file_append(
        spark, str(tmp_path), str(tmp_path), str(tmp_path / "new.csv")
    )
    assert to_sorted_tuples(result_df, "reg_id", "ventes", "sheet_name") == [
        (7, 1, None),
        (8, 1, "new"),
    ]


def test_failure_at_any_rename_leaves_tables_and_partitions_intact(
    spark, tmp_path, monkeypatch
):
    output = OutputFolder(spark, str(tmp_path))

    def make_df(version: int):
        return spark.range(2).selectExpr(f"{version} AS version", "int(id) AS part")

    for call_index in range(3):
        output.write("table", make_df(0), ["part"])
        assert run_with_injected_failure(
            monkeypatch,
            Location,
            "move_to",
            call_index,
            lambda: output.write("table", make_df(1), ["part"]),
        )
        assert to_sorted_tuples(output.read("table")) == [
            (call_index // 2, 0),
            (call_index // 2, 1),
        ]
    for call_index in range(6):
        refresh = partial(output.refresh, "table", make_df(2 + call_index), "part")
        assert run_with_injected_failure(
            monkeypatch, Location, "move_to", call_index, refresh
        )
        assert to_sorted_tuples(output.read("table"), "part") == [(0,), (1,)]


def make_delivery(reg_id: int, **fields) -> dict:
    return {
        "delivery_id": reg_id,
        "received_at": datetime(2026, 3, 1, tzinfo=UTC),
    } | sale(DAY, reg_id=reg_id, **fields)


def test_merge_interrupted_between_renames_preserves_previous_upload(
    spark, tmp_path, monkeypatch
):
    def run_merge(reg_id: int):
        data_dir = write_input_tables(
            tmp_path / str(reg_id), registration_feed=[make_delivery(reg_id)]
        )
        return annual_upload_merge(spark, data_dir, str(tmp_path / "out"))

    def move_then_fail(
        source: Location, target: Location, original_move=Location.move_to
    ) -> None:
        original_move(source, target)
        if source.name == "latest_deliveries.parquet":
            raise InterruptedError

    run_merge(1)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Location, "move_to", move_then_fail)
        run_merge(2)
    assert to_sorted_tuples(run_merge(2), "reg_id") == [(1,), (2,)]


def test_merge_publishes_updated_registration_row(spark, tmp_path):
    for fields in ({"marque": "A"}, {"marque": "B"}, {"cd_typ_cons": "B"}):
        data_dir = write_input_tables(
            tmp_path,
            registrations=[sale(DAY, **fields)],
            registration_feed=[make_delivery(2)],
        )
        merged_df = annual_upload_merge(spark, data_dir, str(tmp_path / "out")).where(
            "reg_id = 1"
        )
        assert to_sorted_tuples(merged_df, "marque", "cd_typ_cons") == [
            (fields.get("marque"), fields.get("cd_typ_cons"))
        ]


def test_uploaded_volumes_propagate_to_panel_daily_features_and_forecast(
    spark, data, tmp_path
):
    volume_rows = [
        ("2026-02-01", "velmora ", 1, 10),
        ("2026-02-02", "B", 1, -3),
        ("2026-02-03", "B", 12, 2.5),
        ("2026-03-01", "B", 1, 0.1),
        ("2026-03-01", "B", 1, 0.2),
        ("2026-03-01", "A", 1, 0.3),
        ("2026-03-02", "0", 12, -1),
        ("2026-05-01", "nan", 1, 3_000_000_000),
        ("2026-05-02", "C", 12, "n/d"),
        ("2026-05-03", "D", 99, 5),
    ]
    append_csv_rows(tmp_path / "a/ventes.csv", [HEADER, *[SAMPLE_ROW] * 7])
    append_csv_rows(
        tmp_path / "b/ventes.csv",
        [
            [*HEADER, "VENTES"],
            *((day, brand, "K", *rest) for day, brand, *rest in volume_rows),
        ],
    )
    output_dir = tmp_path / "out"
    panel_df = upload_market_refresh(
        spark, data, str(output_dir), uploads=[str(tmp_path / name) for name in "bab"]
    )
    metrics = to_sorted_tuples(
        panel_df,
        "month_start",
        "total",
        "part_vp",
        "focus_share",
        "n_lines",
        "top_marque",
    )
    assert [row[1:] for row in metrics] == [
        (1, 1, 0, 1, None),
        (7, 0, 0, 7, "A"),
        (9.5, 7 / 9.5, 10 / 9.5, 3, "VELMORA"),
        (pytest.approx(-0.4), 0.5, 0, 4, "A"),
        (0, 0.5, 0, 0, None),
        (3e9, 1, 0, 2, "C"),
    ]
    expected_totals = pytest.approx([row[1] for row in metrics])
    assert list(
        read_pandas_table(output_dir, "upload_sheets").sort_values("upload_no").outcome
    ) == ["appended"] * 2 + ["already applied"]
    assert (
        list(
            read_pandas_table(output_dir, "refreshed_forecast")
            .groupby("month_start")
            .ventes.sum()[:6]
        )
        == expected_totals
    )
    assert (
        read_pandas_table(output_dir, "refreshed_forecast")
        .prevision.dropna()
        .ge(0)
        .sum()
        == 12
    )
    monthly_volumes = (
        read_pandas_table(output_dir, "market_volumes")
        .query("type_marche != 'AUTRE'")
        .groupby("month_start")
        .ventes.sum()
    )
    assert [monthly_volumes.get(row[0], 0) for row in metrics] == expected_totals
    assert read_pandas_table(
        output_dir, "daily_features"
    ).ventes_ma7.max() == pytest.approx(3e9 / 7)
    OutputFolder(spark, str(output_dir)).write(
        "calendar_periods", spark.read.parquet(f"{data}/calendar_periods.parquet")
    )
    assert [
        total
        for _, total in to_sorted_tuples(
            monthly_market_panel(spark, str(output_dir)), "month_start", "total"
        )
    ] == expected_totals
