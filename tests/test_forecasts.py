"""Tests for forecasting models: holdout accuracy, data leakage, fallbacks and published outputs."""

from datetime import date

import numpy as np
import pandas as pd
import pyarrow.compute as pc
import pytest
from pytest import approx
from platemart.functions.dates import month_range
from platemart.operators.daily_forecasting import (
    forecast_with_fallback,
    select_shared_features,
)
from platemart.plans.forecasts.daily_models import (
    daily_calendar_forecast,
    daily_forecast_bundle,
    daily_forecast_chart,
)
from platemart.plans.forecasts.many_series import (
    city_seasonal_ar_forecast,
    company_blend_forecast,
    type_code_trend_season_forecast,
)
from platemart.plans.forecasts.pooled_shares import type_code_share_backtest
from platemart.settings import Study
from tests.support import (
    to_pandas_df,
    write_input_tables,
    sale,
    stated,
    read_pandas_table,
    read_arrow_table,
)

TEST_MONTHS = month_range(date(2025, 1, 1), date(2025, 12, 1))
PREVIOUS_YEAR_MONTHS = month_range(date(2024, 1, 1), date(2024, 12, 1))
HORIZON = month_range(date(2026, 1, 1), date(2026, 6, 1))
CATEGORY_KEYS = ["dimension", "category"]


@pytest.fixture(scope="module")
def market(medium) -> pd.DataFrame:
    return stated(medium, "monthly_market_panel").set_index("month_start").sort_index()


@pytest.fixture(scope="module")
def thinned(medium, tmp_path_factory) -> str:
    """Copy the medium dataset, dropping utility vehicles and the top brand from July of the test year onward."""
    is_after_cutoff = pc.field("datv") >= date(2025, 7, 1)
    is_excluded = pc.field("march").isin(["Marché VU"]) | pc.field("marque").isin(
        ["VELMORA"]
    )
    registrations = read_arrow_table(medium, "registrations").filter(
        ~(is_after_cutoff & is_excluded)
    )
    return write_input_tables(
        tmp_path_factory.mktemp("thinned"), like=medium, registrations=registrations
    )


def write_short_history(data_dir, start_month: date, **tables) -> str:
    """Write input tables in which sales grow by one each month from ``start_month`` to the end of the test year."""
    months = month_range(start_month, date(2025, 12, 1))
    vehicle = {"ville": "a", "cd_typ_cons": "c", "societe": "S"}
    registrations = [
        sale(month, **vehicle)
        for count, month in enumerate(months, 1)
        for _ in range(count)
    ]
    return write_input_tables(data_dir, registrations=registrations, **tables)


@pytest.mark.parametrize(
    ("job", "keys"),
    [
        (city_seasonal_ar_forecast, {"ville_label": "ville", "marche": "marche"}),
        (type_code_trend_season_forecast, {"cd_typ_cons_label": "cd_typ_cons"}),
        (company_blend_forecast, {"societe": "societe", "marche": "marche"}),
    ],
)
def test_per_series_forecasts_are_accurate_and_free_of_leakage(
    spark, medium, thinned, job, keys
):
    key_columns = list(keys.values())
    counts = (
        stated(medium, "sales")
        .groupby([*keys, "month_start"])
        .size()
        .unstack(fill_value=0)
    )
    if job is not company_blend_forecast:
        counts = counts[counts.drop(columns=TEST_MONTHS).any(axis=1)]
    result = to_pandas_df(job(spark, medium))
    actual, predicted = (
        result.pivot(index=key_columns, columns="month_start", values=name)
        for name in ("actual", "predicted")
    )

    assert (
        list(predicted.index) == list(counts.index)
        and list(predicted.columns) == TEST_MONTHS + HORIZON
    )
    assert (actual[TEST_MONTHS].values == counts[TEST_MONTHS].values).all() and actual[
        HORIZON
    ].isna().all(axis=None)
    assert np.isfinite(predicted.values).all() and predicted.values.min() >= 0
    seasonal_naive_error = abs(
        counts[TEST_MONTHS].values - counts[PREVIOUS_YEAR_MONTHS].values
    ).sum()
    assert abs(predicted - actual).sum().sum() <= 1.25 * seasonal_naive_error

    comparison = (
        to_pandas_df(job(spark, thinned))
        .merge(result, on=[*key_columns, "month_start"])
        .dropna()
    )
    assert comparison.predicted_x.values == approx(
        comparison.predicted_y.values, abs=1e-9
    )


@pytest.mark.parametrize(
    "job", [city_seasonal_ar_forecast, type_code_trend_season_forecast]
)
def test_short_series_uses_seasonal_fallback(spark, tmp_path, job):
    result = to_pandas_df(
        job(spark, write_short_history(tmp_path, date(2024, 10, 1))), "month_start"
    )
    assert list(result.predicted[:12]) == [2.0] * 9 + [1.0, 2.0, 3.0]
    assert result.predicted[12:].between(0, 30).all()


def test_pooled_share_model_beats_previous_month_baseline(spark, medium):
    features = stated(medium, "share_training_frame")
    result = to_pandas_df(type_code_share_backtest(spark, medium)).merge(
        features, on=["cd_typ_cons", "month_start"]
    )
    assert (
        len(result) == features.month_start.isin(TEST_MONTHS).sum()
        and result.predicted_share.between(0, 1).all()
    )
    assert (
        abs(result.predicted_share - result.share).sum()
        < abs(result.share_lag1 - result.share).sum()
    )


def test_daily_calendar_model_beats_mean_baseline(spark, medium):
    result = to_pandas_df(daily_calendar_forecast(spark, medium))
    assert len(result) == 2 * 730 and result.predicted.min() >= 0
    for market, daily_features in stated(medium, "prepare_daily_features").groupby(
        "marche"
    ):
        test_rows = (
            result[result.marche == market].dropna().merge(daily_features, on="jour")
        )
        assert len(test_rows) == (
            daily_features.split_name == "test"
        ).sum() and test_rows.actual.values == approx(test_rows.ventes.values)
        training_mean = daily_features.ventes[
            daily_features.split_name != "test"
        ].mean()
        assert (
            abs(test_rows.predicted - test_rows.actual).mean()
            <= 0.8 * abs(training_mean - test_rows.actual).mean()
        )


def test_daily_bundle_meets_accuracy_target_and_publishes_prediction_intervals(
    spark, medium, tmp_path
):
    result = to_pandas_df(daily_forecast_bundle(spark, medium, str(tmp_path)))
    pivoted = result.pivot(
        index=["marche", "month_start"], columns="model_name", values="predicted"
    )
    assert pivoted.shape == (72, 4) and pivoted.ensemble.values == approx(
        pivoted.drop(columns="ensemble").mean(axis=1).values
    )
    assert list(result.actual.isna()) == list(result.fold == "future")

    test_totals = (
        result[result.fold == "test"]
        .groupby(["model_name", "month_start"])[["actual", "predicted"]]
        .sum()
    )
    mape = (
        100
        * abs(test_totals.predicted / test_totals.actual - 1)
        .groupby("model_name")
        .mean()
    )
    scores = (
        read_pandas_table(tmp_path, "daily_scores").set_index("model_name").sort_index()
    )
    assert (
        scores.mape_test.values == approx(mape.values)
        and scores.status["ensemble"] == "reached"
    )
    intervals = read_pandas_table(tmp_path, "daily_bands").query(
        "model_name == 'trend'"
    )
    sigma = (test_totals.actual - test_totals.predicted)["trend"].std(ddof=0)
    assert len(intervals) == 12 and (
        intervals.upper95 - intervals.predicted
    ).values == approx(1.96 * sigma)


def test_forecast_chart_combines_history_and_prediction_intervals_per_scope(
    spark, small
):
    chart = to_pandas_df(
        daily_forecast_chart(spark, small, model="trend"), "marche", "month_start"
    )
    pivoted = chart.pivot(index="month_start", columns="marche", values="ventes")
    assert pivoted.Tous.values == approx((pivoted.VP + pivoted.VU).values)
    assert (
        list(chart.phase[:96])
        == ["history"] * 60 + ["validation"] * 12 + ["test"] * 12 + ["forecast"] * 12
    )
    assert pivoted.Tous[:84].sum() == approx(
        stated(small, "prepare_daily_features").ventes.sum()
    )
    assert list(chart.upper80.notna()) == list(chart.phase == "forecast")
    overall, passenger = (
        chart[chart.marche == scope].dropna() for scope in ("Tous", "VP")
    )
    assert passenger.upper95.values == approx(1.2 * passenger.ventes.values)
    assert (
        (overall.upper95 - overall.ventes) / (overall.upper80 - overall.ventes)
    ).values == approx(1.96 / 1.28)


def test_daily_bundle_sums_predictions_only_over_days_with_actuals(spark, tmp_path):
    days = pd.date_range("2023-11-01", "2024-01-11").date
    result_df = daily_forecast_bundle(
        spark, write_input_tables(tmp_path, registrations=list(map(sale, days)))
    )
    monthly = to_pandas_df(
        result_df.where("model_name = 'ensemble' AND marche = 'VP'"), "month_start"
    )
    assert monthly.actual[0] == 10 and monthly.actual[1:].isna().all()
    assert list(monthly.predicted[:26]) == approx([10] + [0] * 23 + [31, 28])


def test_failing_daily_model_falls_back_to_training_mean():
    def failing_model(sales, calendar):
        raise np.linalg.LinAlgError

    for model in (failing_model, lambda sales, calendar: np.full(3, np.nan)):
        assert list(
            forecast_with_fallback(model, np.array([1.0, 5.0]), np.zeros((5, 1)))
        ) == [3, 3, 3]


def test_daily_models_use_only_numeric_features_shared_by_both_tables(spark):
    history_df = spark.range(1).selectExpr(
        "1 AS annee", "'x' AS mois", "1 AS js_0", "true AS est_vu", "1 AS ventes"
    )
    template_df = spark.range(1).selectExpr(
        "1 AS annee", "1 AS mois", "1 AS est_vu", "1 AS ventes"
    )
    assert select_shared_features(
        ["annee", "mois", "js_0", "est_vu"], history_df, template_df
    ) == ["annee", "est_vu"]


@pytest.mark.parametrize(
    ("job", "prediction", "rows_without_data"),
    [
        (city_seasonal_ar_forecast, "predicted", 0),
        (type_code_trend_season_forecast, "predicted", 0),
        (type_code_share_backtest, "predicted_share", 0),
        (daily_forecast_bundle, "predicted", 288),
    ],
)
def test_forecasts_handle_edge_case_and_empty_data(
    spark, awkward, empty, job, prediction, rows_without_data
):
    predicted = to_pandas_df(job(spark, awkward))[prediction]
    assert len(predicted) and np.isfinite(predicted).all() and predicted.min() >= 0
    assert len(job(spark, empty).collect()) == rows_without_data


def test_pooled_model_sampling_is_independent_of_shuffle_partition_count(
    spark, small, setting
):
    def predict_shares(num_partitions: int) -> list[float]:
        setting("spark.sql.shuffle.partitions", num_partitions)
        backtest_df = type_code_share_backtest(spark, small, Study(share_trees=4))
        return list(
            to_pandas_df(backtest_df, "cd_typ_cons", "month_start").predicted_share
        )

    assert predict_shares(8) == approx(predict_shares(13), rel=1e-9)
