"""Tests for point-in-time sales revisions and the nowcast of late-arriving sales."""

from datetime import UTC, date, datetime, time, timedelta

from pytest import approx

from platemart.plans.market.revisions import late_sales_nowcast
from tests.support import (
    make_input_table,
    to_pandas_df,
    write_input_tables,
    sale,
    stated,
    to_sorted_tuples,
)

JANUARY = date(2026, 1, 1)
FEBRUARY = date(2026, 2, 1)


def day(offset: int) -> date:
    return JANUARY + timedelta(offset)


def make_delivery(
    reg_id: int, received_offset: int, sale_date: date | None, **fields
) -> dict:
    return sale(
        sale_date,
        reg_id=reg_id,
        received_at=datetime.combine(day(received_offset), time(0, 30), UTC),
        **fields
    )


def test_correction_retracts_sale_on_arrival_date(run):
    feed = [
        make_delivery(1, 40, JANUARY),
        make_delivery(2, 40, FEBRUARY),
        make_delivery(2, 40, JANUARY),
        make_delivery(1, 41, None),
        make_delivery(1, 42, FEBRUARY),
        make_delivery(2, 43, JANUARY, im_ri=20),
    ]
    assert run(
        "sales_revisions",
        "month_start known_on added withdrawn ventes",
        registration_feed=feed,
    ) == [
        (JANUARY, day(40), 2, 0, 2),
        (JANUARY, day(42), 0, 1, 1),
        (JANUARY, day(43), 0, 1, 0),
        (FEBRUARY, day(42), 1, 0, 1),
    ]


def test_nowcast_corrects_stable_delay_exactly_using_point_in_time_data(
    spark, tmp_path
):
    # A quarter of each day's volume arrives the same day, half the next day and the rest the day after.
    arrivals = [
        (sale_day, delay, share)
        for sale_day in range(12)
        for delay, share in enumerate([0.25, 0.5, 0.25])
    ]
    rows = [
        make_delivery(reg_id, sale_day + delay, day(sale_day))
        for reg_id, (sale_day, delay, _) in enumerate(arrivals)
    ]
    volumes = [10 * sale_day * share for sale_day, _, share in arrivals]
    feed = make_input_table("registration_feed", rows).append_column(
        "ventes", [volumes]
    )
    data_dir = write_input_tables(tmp_path, registration_feed=feed)
    assert to_sorted_tuples(
        late_sales_nowcast(spark, data_dir, day(8), 3),
        "jour",
        "ventes",
        "completeness",
        "estimate",
    ) == [
        (day(6), 60, 1, 60),
        (day(7), 52.5, 0.75, 70),
        (day(8), 20, 0.25, 80),
    ]
    assert to_sorted_tuples(
        late_sales_nowcast(spark, data_dir, day(1), 3), "jour", "estimate"
    ) == [(day(0), None), (day(1), None)]


def test_nowcast_is_more_accurate_than_observed_sales(spark, medium):
    final = stated(medium, "stream_daily_sales").rename(columns={"ventes": "final"})
    daily = to_pandas_df(late_sales_nowcast(spark, medium, date(2026, 6, 17))).merge(
        final, "left", ["jour", "marche"]
    )
    observed, estimate, final = daily[["ventes", "estimate", "final"]].sum()
    assert abs(estimate - final) < abs(observed - final) and estimate == approx(
        final, rel=0.03
    )
