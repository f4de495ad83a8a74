"""End-to-end tests for forecasting from macroeconomic CSV files with arbitrary headers."""

import math
from datetime import date

import pyarrow as pa
import pytest
from pytest import approx

from platemart.functions.dates import month_range
from platemart.plans.forecasts.own_indicators import macro_file_forecast
from tests.support import (
    to_pandas_df,
    append_csv_rows,
    read_pandas_table,
    read_arrow_table,
)

MONTHS = month_range(date(2019, 1, 1), date(2026, 6, 1))
HEADERS = [" zinc", "3M_rate", "نمو", "سعر", "or.`fin`", "pib_index", "argent"]


def values(step: int) -> list[str]:
    """Return seven synthetic, time-varying indicator values for ``step``, with the sixth centered on 100."""
    return [
        f"{(100 if col_index == 5 else col_index) + math.sin(step * (col_index + 1) / 7):.3f}"
        for col_index in range(7)
    ]


def make_macro_table(sheet_name: str, headers: list[str]) -> pa.Table:
    date_columns = {
        "date_txt": list(map(str, MONTHS)),
        "annee": [""] * len(MONTHS),
        "mois": [""] * len(MONTHS),
    }
    indicator_columns = zip(headers, zip(*map(values, range(len(MONTHS)))))
    return pa.table(
        {
            "entry_id": range(len(MONTHS)),
            "sheet_name": [sheet_name] * len(MONTHS),
            **date_columns,
            **dict(indicator_columns),
        }
    )


@pytest.fixture(scope="module")
def published(spark, small, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("macro")
    rows = [["x", month, *values(step)] for step, month in enumerate(MONTHS)]
    append_csv_rows(
        output_dir / "in/baseline.csv",
        [["Last update", "today"], ["note", "Date obs", *HEADERS], *rows],
    )
    renamed_headers = ["note", "date", "a", "a", "end date", "total", "", "PIB_INDEX"]
    append_csv_rows(
        output_dir / "in/_prudent.csv", [renamed_headers, *(row[:-1] for row in rows)]
    )
    append_csv_rows(
        output_dir / "in/optimiste.csv",
        [["note", "DATE", *"abcdef", "PIB_INDEX"], *rows],
    )
    append_csv_rows(
        output_dir / "in/scenario in words.csv",
        [["DATE", "outlook"], ["2026-01-01", "fair"]],
    )
    append_csv_rows(
        output_dir / "in/scenario undated.csv", [["zinc", "argent"], [1, 2]]
    )
    forecast_df = macro_file_forecast(
        spark, small, str(output_dir), macro_dir=str(output_dir / "in")
    )
    return output_dir, to_pandas_df(
        forecast_df, "scenario", "place", "month_start"
    ).set_index("scenario")


def test_first_six_numeric_columns_keep_names_and_order(published):
    _, forecast = published
    assert set(forecast.index) == {"baseline", "_prudent", "optimiste"}
    june_forecast = forecast[forecast.month_start == MONTHS[-1]]
    assert list(june_forecast.indicator["baseline"]) == [
        "ZINC",
        "3M_RATE",
        "نمو",
        "سعر",
        "OR.`FIN`",
        "PIB_INDEX",
    ]
    assert list(june_forecast.indicator["_prudent"]) == [
        "A",
        "A",
        "END DATE",
        "TOTAL",
        "",
        "PIB_INDEX",
    ]
    assert list(june_forecast.indicator_value["baseline"]) == list(
        map(float, values(len(MONTHS) - 1)[:6])
    )


def test_forecast_is_independent_of_column_names_except_gdp_index(published):
    _, forecast = published
    assert list(forecast.prev_total["baseline"]) == list(
        forecast.prev_total["_prudent"]
    )
    assert list(forecast.base_total["baseline"]) == list(
        forecast.prev_total["optimiste"]
    )
    assert set(forecast.multiplier["baseline"]) == {
        float(values(len(MONTHS) - 1)[5]) / 100
    }


def test_all_columns_are_stored_and_exclusions_are_reported(published):
    output_dir, _ = published
    first_row = next(
        row
        for row in read_arrow_table(output_dir, "macro_rows").to_pylist()
        if row["sheet_name"] == "baseline"
    )
    assert [
        (cell["position"], cell["header"]) for cell in first_row["sheet_columns"]
    ] == list(enumerate(["note", "Date obs", *HEADERS], 1))
    exclusion_reasons = (
        read_pandas_table(output_dir, "indicator_choices")
        .dropna()
        .set_index(["sheet_name", "indicator"])
        .left_out_because
    )
    assert (
        exclusion_reasons["baseline", "ARGENT"]
        == "the sheet has enough indicators before it"
    )
    assert (
        exclusion_reasons["baseline", "NOTE"]
        == exclusion_reasons["scenario in words", "OUTLOOK"]
        == "no number in a dated row"
    )
    assert exclusion_reasons["scenario undated", "ZINC"] == "the sheet has no dated row"
