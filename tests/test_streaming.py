"""Streaming jobs match the batch result regardless of batch boundaries, ordering, duplicates or restarts."""

from datetime import UTC, date, datetime
from functools import partial
from pathlib import Path

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from platemart.operators.lookups import BROADCAST_CONFIG_KEY
from platemart.sources.growing import GrowingTable
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import SCHEMAS
from platemart.streaming import deliveries
from platemart.streaming.changes import Changes
from platemart.streaming.copies import deduplicate_locally
from platemart.streaming.deliveries import (
    stream_quality_monitor,
    stream_register_upsert,
)
from platemart.streaming.job import StreamJob
from platemart.streaming.sales import (
    stream_daily_sales,
    stream_forecast_monitor,
    stream_segment_sales,
    stream_trailing_week,
)
from platemart.streaming.state import (
    RETAINED_BATCHES_SETTING,
    STATE_STORE_DEFAULTS,
    State,
)
from platemart.streaming.yearly_files import stream_yearly_file_intake
from tests.support import (
    make_input_table,
    assert_matches_sql,
    sale,
    stated,
    read_pandas_table,
    read_arrow_table,
    to_sorted_tuples,
    spy_on,
)


class Landing:
    """An input directory where one table's files arrive incrementally; other tables are copied from ``like``."""

    def __init__(self, spark, base_dir: Path, like: str, table: str):
        self.spark = spark
        self.data = str(base_dir)
        self.output = str(base_dir / "output")
        self._arrivals = base_dir / f"{table}.parquet"
        self._arrivals.mkdir()
        for name in set(SCHEMAS) - {table}:
            pq.write_table(read_arrow_table(like, name), base_dir / f"{name}.parquet")

    def deliver(self, *batches: pa.Table) -> None:
        for batch in batches:
            pq.write_table(
                batch, self._arrivals / f"{len(list(self._arrivals.iterdir()))}.parquet"
            )

    def run(self, job):
        return job(self.spark, self.data, self.output, files_per_batch=1)

    def forget_last_commits(self) -> None:
        """Delete each checkpoint's latest commit to simulate a crash between processing a batch and committing it."""
        for commits_dir in Path(self.output).glob("**/commits"):
            last_batch_id = max(
                int(commit.name) for commit in commits_dir.glob("[0-9]*")
            )
            for name in (str(last_batch_id), f".{last_batch_id}.crc"):
                (commits_dir / name).unlink()


@pytest.fixture
def landing(spark, awkward, tmp_path):
    return partial(Landing, spark, tmp_path, awkward)


def inject_failure_after(monkeypatch, owner: type, method: str) -> None:
    """Patch ``method`` to raise a RuntimeError right after the original call completes."""
    original = getattr(owner, method)

    def call_then_fail(*args, **kwargs):
        original(*args, **kwargs)
        raise RuntimeError("stopped for the test")

    monkeypatch.setattr(owner, method, call_then_fail)


@pytest.mark.parametrize(
    ("job", "owner", "method"),
    [
        (stream_daily_sales, OutputFolder, "write"),
        (stream_trailing_week, GrowingTable, "add"),
        (stream_segment_sales, Changes, "totals"),
        (stream_forecast_monitor, State, "__init__"),
        (stream_quality_monitor, OutputFolder, "write"),
        (stream_register_upsert, OutputFolder, "_switch"),
    ],
)
def test_overlapping_batches_match_sql_after_failure_recovery(
    landing, awkward, monkeypatch, job, owner, method
):
    feed = read_arrow_table(awkward, "registration_feed")
    zone = landing("registration_feed")
    zone.deliver(feed[200:])
    zone.run(job)
    zone.deliver(feed[100:200], feed[:100])
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        inject_failure_after(patch, owner, method)
        zone.run(job)
    zone.forget_last_commits()
    assert_matches_sql(zone.run(job), awkward, job.__name__)


def test_corrections_update_or_retract_sales_and_stale_versions_are_ignored(landing):
    zone = landing("registration_feed")

    def deliver_and_run(hour: int, day: date | None, **fields) -> list[tuple]:
        metadata = {
            "delivery_id": hour,
            "received_at": datetime(2026, 3, 1, hour, tzinfo=UTC),
            "reg_id": 1,
        }
        zone.deliver(
            make_input_table("registration_feed", [metadata | sale(day, **fields)])
        )
        return to_sorted_tuples(zone.run(stream_daily_sales))

    assert to_sorted_tuples(zone.run(stream_daily_sales)) == []
    assert deliver_and_run(5, date(2026, 1, 1)) == [(date(2026, 1, 1), "VP", 1)]
    assert deliver_and_run(7, date(2026, 1, 2), march="vu") == [
        (date(2026, 1, 2), "VU", 1)
    ]
    assert (
        deliver_and_run(6, date(2026, 1, 3))
        == deliver_and_run(9, None)
        == [(date(2026, 1, 2), "VU", 1)]
    )
    assert deliver_and_run(8, date(2026, 1, 2), im_ri=20) == []


def test_upsert_handles_empty_source_and_quarantines_undated_rows(landing, awkward):
    feed = read_arrow_table(awkward, "registration_feed")
    zone = landing("registration_feed")
    assert zone.run(stream_register_upsert).isEmpty()
    zone.deliver(feed)
    assert_matches_sql(
        zone.run(stream_register_upsert), awkward, "stream_register_upsert"
    )
    undated_ids = feed.filter(pc.field("datv").is_null())["delivery_id"].to_pylist()
    assert sorted(
        read_pandas_table(zone.output, "undated_arrivals").delivery_id
    ) == sorted(set(undated_ids))


def test_correction_rewrites_only_affected_month_partitions(landing, awkward):
    feed = read_arrow_table(awkward, "registration_feed")
    zone = landing("registration_feed")
    table = Path(zone.output, "current_registrations.parquet")

    def upsert_and_list_files(
        version: int, day: date, *extra_batches: pa.Table
    ) -> set[Path]:
        row = {
            "delivery_id": 10**12 + version,
            "received_at": datetime(2026, 3, version, tzinfo=UTC),
            "reg_id": 10**15,
        }
        zone.deliver(
            make_input_table("registration_feed", [row | sale(day)]), *extra_batches
        )
        zone.run(stream_register_upsert)
        return set(table.glob("*/part-*"))

    before = upsert_and_list_files(1, date(2001, 1, 5), feed)
    after = upsert_and_list_files(2, date(2002, 2, 5))
    assert {path.parent.name for path in before ^ after} == {
        "month_start=2001-01-01",
        "month_start=2002-02-01",
    }
    assert len({path.parent for path in after}) > 3


@pytest.mark.parametrize(
    ("job", "table"),
    [
        (stream_daily_sales, "daily_sales"),
        (stream_register_upsert, "current_registrations"),
    ],
)
def test_missing_output_is_rebuilt_from_state(landing, awkward, job, table):
    zone = landing("registration_feed")
    zone.deliver(read_arrow_table(awkward, "registration_feed"))
    zone.run(job)
    Path(zone.output, f"{table}.parquet").rename(Path(zone.output, "lost"))
    assert_matches_sql(zone.run(job), awkward, job.__name__)


def overlapping_delivery(number: int) -> pa.Table:
    """Build ten sales dated January ``number``, five of which update records from the previous delivery."""
    base_row = {"received_at": datetime(2026, 3, 1, tzinfo=UTC)} | sale(
        date(2026, 1, number)
    )
    ids = (
        {"reg_id": 5 * number + n, "delivery_id": 10 * number + n} for n in range(10)
    )
    return make_input_table(
        "registration_feed", [base_row | id_fields for id_fields in ids]
    )


def expected_sales_after(number: int) -> list[tuple]:
    return [
        (date(2026, 1, day), "VP", 10 if day == number else 5)
        for day in range(1, number + 1)
    ]


def test_upsert_deduplicates_corrections_but_not_new_registrations(
    landing, setting, monkeypatch
):
    setting("spark.sql.shuffle.partitions", 1)
    zone = landing("registration_feed")
    dedup_calls = spy_on(monkeypatch, deliveries, "last_per_key")
    for number in (1, 2):
        zone.deliver(overlapping_delivery(number))
        assert_matches_sql(
            zone.run(stream_register_upsert), zone.data, "stream_register_upsert"
        )
    assert [df.count() for df, *_ in dedup_calls] == [0, 5]


def test_table_rebuilt_after_multiple_runs_has_one_row_per_id_including_null(
    landing, setting
):
    setting("spark.sql.shuffle.partitions", 2)
    zone = landing("registration_feed")

    def deliver_and_run(month: int, *reg_ids: int | None, **fields) -> None:
        base_row = {"received_at": datetime(2026, 6, month, tzinfo=UTC)} | sale(
            date(2026, month, 1), **fields
        )
        rows = [
            base_row | {"reg_id": reg_id, "delivery_id": 10 * month + (reg_id or 0)}
            for reg_id in reg_ids
        ]
        zone.deliver(make_input_table("registration_feed", rows))
        zone.run(stream_register_upsert)

    deliver_and_run(1, None, 1, 2, 2, 3, ville="SFAX")
    deliver_and_run(2, 2, 3, ville="")
    deliver_and_run(3, None, 3, 4, 4)
    Path(zone.output, "current_registrations.parquet").rename(Path(zone.output, "lost"))
    assert to_sorted_tuples(
        zone.run(stream_register_upsert), "reg_id", "delivery_id", "ville", "n_versions"
    ) == [
        (None, 30, None, 2),
        (1, 11, "SFAX", 1),
        (2, 22, "", 2),
        (3, 33, None, 3),
        (4, 34, None, 1),
    ]


def test_incremental_runs_read_only_changed_ids(spark, landing, setting, monkeypatch):
    setting("spark.sql.shuffle.partitions", 1)
    zone = landing("registration_feed")
    touched_since = State.touched_since
    rows_read = []

    def record_rows_read(state: State, first_batch: int):
        rows_read.append(touched_since(state, first_batch).count())
        return touched_since(state, first_batch)

    monkeypatch.setattr(State, "touched_since", record_rows_read)
    for number in range(1, 31):
        zone.deliver(overlapping_delivery(number))
        assert to_sorted_tuples(zone.run(stream_daily_sales)) == expected_sales_after(
            number
        )
    assert rows_read == [10] + [15] * 29
    assert (
        "RocksDB" in Path(zone.output, "_checkpoints/daily_sales/offsets/0").read_text()
    )
    assert [spark.conf.get(name, None) for name in STATE_STORE_DEFAULTS] == [None, None]


def test_falls_back_to_full_state_when_batches_exceed_retention(landing, setting):
    setting("spark.sql.shuffle.partitions", 1)
    setting(RETAINED_BATCHES_SETTING, 3)
    zone = landing("registration_feed")
    zone.deliver(overlapping_delivery(1))
    zone.run(stream_daily_sales)
    zone.deliver(*map(overlapping_delivery, range(2, 7)))
    assert (
        to_sorted_tuples(zone.run(stream_daily_sales))
        == to_sorted_tuples(zone.run(stream_daily_sales))
        == expected_sales_after(6)
    )


def test_corrected_volume_replaces_previous_value(landing, setting):
    setting("spark.sql.shuffle.partitions", 1)
    zone = landing("registration_feed")
    day = date(2026, 1, 1)
    for hour, volume in enumerate([3e9, -2.5]):
        row = {
            "delivery_id": hour,
            "received_at": datetime(2026, 3, 1, hour, tzinfo=UTC),
            "reg_id": 1,
        } | sale(day)
        zone.deliver(
            make_input_table("registration_feed", [row]).append_column(
                "ventes", [[volume]]
            )
        )
        assert to_sorted_tuples(zone.run(stream_daily_sales)) == [(day, "VP", volume)]


def test_heavily_duplicated_row_is_deduplicated_before_shuffle(spark):
    df = spark.range(0, 30_000, 1, 3).selectExpr(
        "IF(id % 3 = 0, NULL, id) AS key", "timestamp_seconds(5) AS at"
    )
    deduped_df = deduplicate_locally(df, ["key"])
    assert (deduped_df.count(), deduped_df.where("key IS NULL").count()) == (
        20_003,
        3,
    ) and df.subtract(deduped_df).isEmpty()


def test_yearly_intake_handles_out_of_order_and_duplicate_files(
    landing, awkward, monkeypatch
):
    rows = read_arrow_table(awkward, "workbook_rows")
    zone = landing("workbook_rows")

    def select_files(*file_names: str) -> pa.Table:
        return rows.filter(pc.field("file_name").isin(file_names))

    zone.deliver(select_files("again.xlsx", "SEGMENTATION.xlsx"))
    zone.run(stream_yearly_file_intake)
    zone.deliver(
        select_files("year1.xlsx", "year0.xlsx", "blank.xlsx"),
        select_files("year0.xlsx"),
    )
    with monkeypatch.context() as patch, pytest.raises(
        RuntimeError, match="stopped for the test"
    ):
        inject_failure_after(patch, OutputFolder, "write")
        zone.run(stream_yearly_file_intake)
    zone.forget_last_commits()
    assert_matches_sql(
        zone.run(stream_yearly_file_intake), awkward, "stream_yearly_file_intake"
    )
    assert len(read_pandas_table(zone.output, "cleaned_arrivals")) == len(
        stated(awkward, "clean_yearly_files")
    )
    assert sorted(read_pandas_table(zone.output, "skipped_arrivals").sheet_name) == [
        "null header",
        "sheet3",
    ]


def test_sheet_redelivered_mid_run_is_parsed_with_its_new_header(
    landing, monkeypatch, setting
):
    setting("spark.sql.shuffle.partitions", 2)
    zone = landing("workbook_rows")
    original_land = StreamJob.land

    def deliver_sheet(*rows: list[str]) -> None:
        sheet = {"file_name": "year.xlsx", "sheet_name": "sales"}
        zone.deliver(
            make_input_table(
                "workbook_rows",
                [sheet | {"row_id": n, "cells": row} for n, row in enumerate(rows)],
            )
        )

    def land_then_redeliver(*args):
        result = original_land(*args)
        deliver_sheet(["MARQUE", "DATV"], ["KIA", "2025-01-05"], ["KIA", "2025-01-09"])
        return result

    assert to_sorted_tuples(zone.run(stream_yearly_file_intake)) == []
    deliver_sheet(["DATV", "MARQUE"], ["2025-01-05", "KIA"])
    with monkeypatch.context() as patch:
        patch.setattr(StreamJob, "land", land_then_redeliver)
        assert to_sorted_tuples(
            zone.run(stream_yearly_file_intake), "n_rows", "last_day"
        ) == [(1, date(2025, 1, 5))]
    setting(BROADCAST_CONFIG_KEY, 0)
    assert to_sorted_tuples(
        zone.run(stream_yearly_file_intake), "n_rows", "last_day"
    ) == [(2, date(2025, 1, 9))]
