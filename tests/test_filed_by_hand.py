"""Tests for jobs on submitted forecasts, using hand-computed values that cover ties and thresholds."""

from datetime import date

from tests.support import sold

JAN, FEB, MAR, APR = (date(2025, month, 1) for month in (1, 2, 3, 4))
NEXT_JAN, NEXT_FEB, NEXT_MAR, NEXT_APR = (
    date(2026, month, 1) for month in (1, 2, 3, 4)
)


def make_submission(
    month: date, value: float | None, model: str = "trend", **overrides
) -> dict:
    defaults = {"societe": "S", "scenario": "baseline", "marche": "VP"}
    return (
        defaults
        | {"model_name": model, "month_start": month, "prevision": value}
        | overrides
    )


def test_error_metrics_use_latest_valid_submission_and_skip_zero_denominators(run):
    submissions = [
        make_submission(JAN, 99),
        make_submission(JAN, 7),
        make_submission(JAN, None),
        make_submission(FEB, 4),
        make_submission(MAR, 0),
        make_submission(APR, 0),
    ]
    result = run(
        "forecast_error_metrics",
        filed_forecasts=submissions,
        registrations=sold(10, JAN, societe="S"),
    )
    assert result == [
        ("S", "trend", "VP", 4, 1.75, 2.5, 0.25, round(100 * (6 / 17 + 2) / 2, 6), 30)
    ]


def test_error_bands_change_at_exactly_ten_and_fifteen_percent(run):
    submissions = [
        make_submission(JAN, 21),
        make_submission(FEB, 20),
        make_submission(FEB, 24, "boosted"),
        make_submission(MAR, 20),
        make_submission(MAR, 3, marche="VU"),
    ]
    registrations = [
        row for month in (JAN, FEB, MAR) for row in sold(20, month, societe="S")
    ]
    columns = "month_start pred_boosted pred_ensemble rel_error error_band"
    assert run(
        "backtest_table",
        columns,
        filed_forecasts=[*submissions, make_submission(APR, 1)],
        registrations=registrations,
    ) == [
        (JAN, None, 21, 0.05, "good"),
        (FEB, 24, 22, 0.1, "fair"),
        (MAR, None, 23, 0.15, "poor"),
        (APR, None, 1, None, None),
    ]


def test_status_changes_at_mape_fifteen_and_twenty_and_ensemble_is_never_marked_missed(
    run,
):
    submissions = [
        make_submission(JAN, value, model)
        for model, value in zip("abcd", (22, 23, 24, 31))
    ]
    registrations = sold(20, JAN, societe="S") + sold(1, date(2024, 5, 1), societe="S")
    columns = "model_name mape_val mape_test status"
    assert run(
        "model_comparison",
        columns,
        filed_forecasts=submissions,
        registrations=registrations,
    ) == [
        ("a", 100, 10, "reached"),
        ("b", 100, 15, "close"),
        ("c", 100, 20, "missed"),
        ("d", 100, 55, "missed"),
        ("ensemble", 100, 25, "close"),
    ]


def test_blend_falls_back_to_single_model_then_seven_year_average(run):
    submissions = [
        make_submission(NEXT_JAN, 10, "seasonal_ar"),
        make_submission(NEXT_JAN, 20),
        make_submission(NEXT_FEB, -5),
    ]
    tables = {
        "filed_forecasts": [*submissions, make_submission(NEXT_MAR, 9, "boosted")],
        "registrations": sold(14, MAR, societe="S"),
    }
    assert run("forecast_blend", "month_start blended basis", **tables) == [
        (NEXT_JAN, 14, "both"),
        (NEXT_FEB, 0, "trend"),
        (NEXT_MAR, 2, "history"),
    ]


def test_prediction_intervals_scale_with_past_errors_and_are_clipped_at_zero(run):
    submissions = [
        make_submission(JAN, 10),
        make_submission(FEB, 30),
        make_submission(NEXT_JAN, 15),
        make_submission(NEXT_JAN, 5, societe="T"),
    ]
    assert run("forecast_bands", filed_forecasts=submissions) == [
        ("S", NEXT_JAN, 15, 10, 2.2, 27.8, 0, 34.6),
        ("T", NEXT_JAN, 5, 1, 3.72, 6.28, 3.04, 6.96),
    ]


def test_chart_table_has_all_history_months_and_fixed_percentage_intervals(run):
    submissions = [
        make_submission(NEXT_JAN, 8),
        make_submission(NEXT_JAN, 12, "boosted"),
        make_submission(NEXT_MAR, -1),
    ]
    columns = "month_start phase ventes lower80 upper95"
    rows = run(
        "history_and_forecast_table",
        columns,
        filed_forecasts=submissions,
        registrations=sold(3, JAN, societe="S"),
    )
    assert rows[71:73] == [
        (date(2024, 12, 1), "validation", 0, None, None),
        (JAN, "test", 3, None, None),
    ]
    assert rows[84:] == [
        (NEXT_JAN, "forecast", 10, 9, 12),
        (NEXT_MAR, "forecast", 0, 0, 0),
    ]


def test_top_city_tie_break_prefers_non_null_growth(run):
    submissions = [
        make_submission(NEXT_JAN, 5),
        make_submission(NEXT_FEB, 6),
        make_submission(date(2026, 7, 1), 99),
        make_submission(NEXT_JAN, 1, societe="T"),
    ]
    registrations = sold(3, JAN, societe="S", ville="a") + sold(
        3, JAN, societe="S", ville="b"
    )
    registrations += sold(4, date(2024, 6, 30), societe="S", ville="B ")
    assert run(
        "home_headline_kpis", filed_forecasts=submissions, registrations=registrations
    ) == [("S", 11, 11, 0, "B", 3, -25), ("T", 1, 1, 0, None, None, None)]


def test_envelope_forward_fills_scenarios_and_ignores_missing_ones(run):
    submissions = [
        make_submission(NEXT_JAN, 10),
        make_submission(NEXT_FEB, -2, scenario="prudent"),
    ]
    assert run("scenario_monthly_envelope", filed_forecasts=submissions) == [
        ("S", NEXT_JAN, 10, None, 0, 0, 10),
        ("S", NEXT_FEB, 10, None, -2, -2, 10),
    ]


def test_multiplier_uses_latest_index_before_forecast_year(run):
    indices = [
        ("2025-10-01", "90"),
        ("2025-11-01", "110,0"),
        ("2025-12-01", "n/d"),
        ("2026-01-01", "500"),
    ]
    macro_rows = [
        {"sheet_name": "Optimiste", "date_txt": day, "pib_index": index}
        for day, index in indices
    ]
    macro_rows += [
        {"sheet_name": name, "annee": "2025"} for name in ("prudent", "notes")
    ]
    assert run(
        "scenario_index_adjustment",
        filed_forecasts=[make_submission(NEXT_JAN, 100)],
        macro_rows=macro_rows,
    ) == [
        ("S", "Optimiste", NEXT_JAN, 1.1, 110, 85.8, 24.2),
        ("S", "prudent", NEXT_JAN, 1, 100, 78, 22),
    ]


def test_seasonal_naive_forecast_repeats_previous_year_then_averages_calendar_months(
    run,
):
    registrations = sold(22, date(2024, 2, 1), societe="S") + sold(8, FEB, societe="S")
    rows = run(
        "seasonal_naive_forecast",
        "month_start phase actual predicted",
        registrations=registrations,
    )
    assert rows[:2] == [(JAN, "backtest", 0, 2), (FEB, "backtest", 8, 22)]
    assert rows[12:14] == [
        (NEXT_JAN, "future", None, 0),
        (NEXT_FEB, "future", None, 15),
    ]
