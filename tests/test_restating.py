"""Tests that a re-uploaded sheet supersedes its earlier version in the append-only registrations table."""

import random
from collections import Counter
from datetime import date
from itertools import count

import pytest

from platemart.plans.intake.appending import upload_file_append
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
JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def line(day: date, brand: str, volume: float = 1) -> list:
    return [day, brand, "K", 1, volume]


@pytest.fixture
def send(spark, tmp_path, setting):
    """Return a function that uploads named sheets to the registrations table in ``tmp_path / "out"``."""
    setting("spark.sql.shuffle.partitions", 2)
    genres = [{"cd_genre_num": "1", "march_type": "VP"}]
    registrations = [sale(JANUARY, reg_id=40, marque="A")]
    data_dir = write_input_tables(
        tmp_path / "data", registrations=registrations, genre_markets=genres
    )
    upload_ids = count()

    def upload(job=upload_file_restatement, **sheets: list):
        upload_dir = tmp_path / str(next(upload_ids))
        for name, rows in sheets.items():
            append_csv_rows(upload_dir / f"{name}.csv", [HEADER, *rows])
        return job(spark, data_dir, str(tmp_path / "out"), str(upload_dir))

    return upload


def test_restatement_appends_only_the_delta_exactly_once(send, tmp_path, monkeypatch):
    output_dir = tmp_path / "out"
    unchanged = [line(JANUARY, "", 0.1), line(JANUARY, "", 0.2)]
    original = [line(JANUARY, "A"), line(JANUARY, "B", 3e9), *unchanged]
    restated = [
        line(JANUARY, "", 0.3),
        line(FEBRUARY, "A"),
        line(JANUARY, "B", 3e9 - 2.5),
    ]
    send(upload_file_append, north=original, south=[line(JANUARY, "A")])
    mtimes_before = get_data_file_mtimes(output_dir / "registrations.parquet")
    assert run_with_injected_failure(
        monkeypatch, GrowingTable, "add", 0, lambda: send(north=restated)
    )
    assert run_with_injected_failure(
        monkeypatch,
        OutputFolder,
        "write",
        0,
        lambda: send(north=restated, west=[line(JANUARY, "C", 0)]),
    )
    history = send(north=restated[::-1])
    assert list(read_pandas_table(output_dir, "upload_sheets").outcome) == [
        "already applied"
    ]
    assert (
        mtimes_before.items()
        < get_data_file_mtimes(output_dir / "registrations.parquet").items()
    )
    appended = (
        read_pandas_table(output_dir, "registrations")
        .query("reg_id > 45")
        .sort_values("reg_id")
    )
    assert appended[["reg_id", "marque", "ventes"]].values.tolist() == [
        [46, "C", 0],
        [47, "A", -1],
        [48, "A", 1],
        [49, "B", -2.5],
    ]
    assert to_sorted_tuples(
        history.where("batch_no = 2 AND sheet_name = 'north'"),
        "month_start",
        "added",
        "withdrawn",
    ) == [
        (JANUARY, 0, 3.5),
        (FEBRUARY, 1, 0),
    ]


def test_registration_totals_match_latest_accepted_version(send, tmp_path):
    rng = random.Random(1)
    output_dir = tmp_path / "out"
    version_a, version_b = (
        [
            line(
                rng.choice([JANUARY, FEBRUARY]),
                rng.choice("ABCDE"),
                rng.randint(-2, 6) / 2,
            )
            for _ in range(12)
        ]
        for _ in range(2)
    )

    def assert_totals_match(rows: list, outcome: str) -> None:
        residuals = Counter({(JANUARY, "A"): 1})
        for day, brand, _, _, volume in rows:
            residuals[day, brand] += volume
        assert read_pandas_table(output_dir, "market_volumes").ventes.sum() == sum(
            residuals.values()
        )
        residuals.subtract(
            read_pandas_table(output_dir, "registrations")
            .groupby(["datv", "marque"])
            .ventes.sum()
            .to_dict()
        )
        assert not any(residuals.values()) and list(
            read_pandas_table(output_dir, "upload_sheets").outcome
        ) == [outcome]

    zero_volume = [line(JANUARY, "A", 0)]
    for rows, outcome in (
        (version_a, "appended"),
        (version_b, "restated"),
        (zero_volume, "restated"),
        (version_a, "restated"),
    ):
        send(north=rows)
        assert_totals_match(rows, outcome)
    send(north=[])
    assert_totals_match(version_a, "refused")
