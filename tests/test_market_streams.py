"""Tests that streams bootstrapped from a registrations snapshot match batch results for the snapshot plus updates."""

from datetime import UTC, date, datetime

import pyarrow.parquet as pq
import pytest
from platemart.streaming.changes import InitialState
from platemart.streaming.market import stream_market_panel
from tests.support import make_input_table, sale, to_sorted_tuples
from tests.test_streaming import Landing

DECEMBER = date(2025, 12, 1)
JANUARY = date(2026, 1, 1)


@pytest.fixture
def folder(spark, awkward, tmp_path, setting) -> Landing:
    setting("spark.sql.shuffle.partitions", 2)
    return Landing(spark, tmp_path, awkward, "registration_feed")


def test_snapshot_row_is_retracted_once_and_snapshot_is_recomputed_only_on_change(
    folder, monkeypatch
):
    recorded_deltas = []
    original_postings = InitialState.postings

    def postings_spy(*args, **kwargs):
        deltas_df = original_postings(*args, **kwargs)
        recorded_deltas.append(to_sorted_tuples(deltas_df, "reg_id", "sign"))
        return deltas_df

    def write_snapshot(*volumes: float) -> None:
        registrations = make_input_table(
            "registrations", [sale(DECEMBER)] * len(volumes)
        ).append_column("ventes", [volumes])
        pq.write_table(registrations, f"{folder.data}/registrations.parquet")

    def run_stream(*deliveries: tuple[int, int, date]) -> list[tuple]:
        for hour, reg_id, day in deliveries:
            metadata = {
                "delivery_id": hour,
                "received_at": datetime(2026, 3, 1, hour, tzinfo=UTC),
                "reg_id": reg_id,
            }
            folder.deliver(
                make_input_table("registration_feed", [metadata | sale(day)])
            )
        return to_sorted_tuples(folder.run(stream_market_panel), "month_start", "total")

    monkeypatch.setattr(InitialState, "postings", postings_spy)
    write_snapshot(10.0, 2.5)
    assert run_stream() == [(DECEMBER, 12.5)]
    assert run_stream((1, 9, JANUARY)) == [(DECEMBER, 12.5), (JANUARY, 1)]
    assert run_stream((2, 1, JANUARY)) == [(DECEMBER, 2.5), (JANUARY, 2)]
    assert run_stream((3, 1, DECEMBER)) == [(DECEMBER, 3.5), (JANUARY, 1)]
    write_snapshot(10.0, 2.5, 100)
    assert run_stream() == [(DECEMBER, 103.5), (JANUARY, 1)]
    assert recorded_deltas[1:] == [[(1, 1), (2, 1)], [(1, -1)], [], [(2, 1), (3, 1)]]
