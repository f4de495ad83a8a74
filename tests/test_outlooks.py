"""Tests for walk-forward forecast evaluation and custom indicator backtests."""

from datetime import date

import numpy as np
import pytest
from pytest import approx
from platemart.functions.dates import month_range
from platemart.plans.forecasts.own_indicators import custom_indicator_backtest
from platemart.plans.forecasts.walk_forward import walk_forward_evaluation
from platemart.settings import Study
from tests.support import (
    make_input_table,
    to_pandas_df,
    write_input_tables,
    sale,
    sold,
    read_pandas_table,
    to_sorted_tuples,
)

MONTHS = month_range(date(2021, 1, 1), date(2025, 12, 1))
CONSTANT_SALES = [row for month in MONTHS for row in sold(10, month, societe="S")]
SMALL_FOREST_STUDY = Study(share_trees=5)


def make_gdp_row(sheet_name: str, month: str, gdp_index: int) -> dict:
    return {
        "sheet_name": sheet_name,
        "date_txt": f"{month}-01",
        "pib_index": str(gdp_index),
    }


def test_walk_forward_does_not_leak_data_from_origin_month_onward(spark, tmp_path):
    july = date(2025, 7, 1)
    forecast_key = {
        "societe": "S",
        "scenario": "baseline",
        "marche": "VP",
        "month_start": july,
    }
    model_predictions = (
        ("trend", 1.0),
        ("trend", 20.0),
        ("trend", None),
        ("boosted", 40.0),
    )
    filed_forecasts = [
        {**forecast_key, "model_name": model, "prevision": prediction}
        for model, prediction in model_predictions
    ]
    registrations = [
        *CONSTANT_SALES,
        *sold(500, july, societe="S"),
        sale(date(2025, 4, 1), societe="late"),
        sale(july),
    ]
    data_dir = write_input_tables(
        tmp_path, registrations=registrations, filed_forecasts=filed_forecasts
    )
    result = to_pandas_df(walk_forward_evaluation(spark, data_dir))
    company_result = result.query("societe == 'S'")
    assert list(company_result.predicted) == approx([10] * 7 * 6)
    assert (
        company_result.dropna()[
            ["month_start", "actual", "last_year", "filed"]
        ].values.tolist()
        == [[july, 510, 10, 30]] * 2
    )
    assert list(result.query("societe != 'S'").origin_month) == [july] * 6


def test_walk_forward_uses_mean_for_short_history_and_handles_empty_input(
    spark, tmp_path, empty
):
    data_dir = write_input_tables(
        tmp_path, registrations=sold(4, date(2025, 5, 9), societe="S")
    )
    assert (
        to_sorted_tuples(
            walk_forward_evaluation(spark, data_dir), "actual", "predicted"
        )
        == [(0, 2)] * 6
    )
    assert walk_forward_evaluation(spark, empty).isEmpty()


def test_walk_forward_beats_seasonal_naive_and_is_close_to_filed_forecasts(
    spark, data_root, tmp_path
):
    result = to_pandas_df(
        walk_forward_evaluation(spark, str(data_root / "sf0.1"), str(tmp_path))
    ).dropna()
    abs_errors = (
        result[["predicted", "filed", "last_year"]]
        .sub(result.actual, axis=0)
        .abs()
        .sum()
    )
    assert abs_errors.predicted <= min(abs_errors.last_year, 1.5 * abs_errors.filed)
    assert len(read_pandas_table(tmp_path, "origin_scores")) == 7 * 3


def test_selects_first_numeric_columns_of_each_sheet_as_indicators(spark, tmp_path):
    rates = np.random.default_rng(0).choice([1, 2], len(MONTHS)).tolist()
    registrations = [
        row for month, rate in zip(MONTHS, rates) for row in sold(20 * rate, month)
    ]
    dated_rows = [{"sheet_name": "mine", "date_txt": str(month)} for month in MONTHS]
    macro_table = make_input_table("macro_rows", [*dated_rows, {"sheet_name": "notes"}])
    for name, values in (
        ("source", ["typed"] * 61),
        ("€/$ rate", [*map(str, rates), "1"]),
        ("total", [5] * 61),
    ):
        macro_table = macro_table.append_column(name, [values])
    data_dir = write_input_tables(
        tmp_path, registrations=registrations, macro_rows=macro_table
    )
    output_dir = tmp_path / "out"
    result = to_pandas_df(
        custom_indicator_backtest(spark, data_dir, str(output_dir), max_indicators=1),
        "month_start",
    )
    assert (
        set(result.indicator) == {"€/$ RATE"}
        and list(result.indicator_value) == rates[-12:]
    )
    assert list(result.predicted) == approx(list(result.total), abs=3)
    exclusion_reasons = (
        read_pandas_table(output_dir, "indicator_choices")
        .set_index(["sheet_name", "indicator"])
        .left_out_because
    )
    assert (
        "no number" in exclusion_reasons["mine", "SOURCE"]
        and "enough indicators" in exclusion_reasons["mine", "TOTAL"]
    )
    assert (
        set(exclusion_reasons["notes"]) == {"the sheet has no dated row"}
        and len(read_pandas_table(output_dir, "indicator_scores")) == 3
    )
