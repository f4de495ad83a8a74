"""Daily sales forecasts per market and their monthly aggregates."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, explode, expr, lit

from platemart.functions.dates import chart_phase, in_years, month_start, split_name
from platemart.operators.accuracy import (
    ENSEMBLE,
    compare_models,
    fixed_interval_columns,
    with_prediction_intervals,
    with_ensemble,
)
from platemart.operators.daily_forecasting import DAILY_MODELS, predict_days
from platemart.operators.sales import sum_by
from platemart.plans.daily.calendar import (
    CALENDAR_FEATURES,
    build_market_calendar,
    with_calendar_features,
)
from platemart.plans.daily.series import build_market_features
from platemart.settings import DEFAULT_STUDY, FILTER_ALL, Study
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_tables
from platemart.sources.workspace import materialize


def _predict(
    history: DataFrame,
    periods: DataFrame,
    study: Study,
    models: Sequence[str],
    first_prediction_year: int,
) -> DataFrame:
    market_calendar = build_market_calendar(
        periods, study.first_year, study.forecast_year
    )
    years = range(first_prediction_year, study.forecast_year + 1)
    return predict_days(
        history, market_calendar, CALENDAR_FEATURES, models, years, study.daily_trees
    )


def daily_calendar_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Predict daily sales per market for the test and forecast years with boosted trees on calendar features only."""
    register, periods = read_tables(
        spark, data_dir, "registrations", "calendar_periods"
    )
    history = with_calendar_features(build_market_features(register), periods)
    return _predict(history, periods, study, ["boosted"], study.test_year).drop(
        "model_name"
    )


def _build_monthly_forecasts(
    history: DataFrame, periods: DataFrame, study: Study
) -> DataFrame:
    """Aggregate predictions by month for each model and the ensemble. Past months only include days with actuals."""
    fold = coalesce(split_name("jour", study), lit("future")).alias("fold")
    day_filter = f"actual IS NOT NULL OR year(jour) = {study.forecast_year}"
    monthly = (
        _predict(history, periods, study, list(DAILY_MODELS), study.validation_year)
        .groupBy("model_name", "marche", month_start("jour").alias("month_start"), fold)
        .agg(
            expr("sum(actual) AS actual"),
            expr(f"sum(IF({day_filter}, predicted, 0)) AS predicted"),
        )
    )
    return with_ensemble(
        monthly, ["marche", "month_start", "fold"], actual=F.max("actual")
    ).select(*monthly.columns)


def _aggregate_total_market(monthly_forecasts: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("actual", "predicted"))
    return monthly_forecasts.groupBy("model_name", "month_start", "fold").agg(*sums)


def forecast_next_year_totals(
    register: DataFrame, periods: DataFrame, study: Study
) -> DataFrame:
    """Return the monthly total-market ``forecast`` of each daily model and the ensemble for the forecast year."""
    history = with_calendar_features(build_market_features(register), periods)
    daily_predictions = _predict(
        history, periods, study, list(DAILY_MODELS), study.forecast_year
    )
    by_month = daily_predictions.groupBy(
        "model_name", month_start("jour").alias("month_start")
    )
    totals = with_ensemble(
        by_month.agg(F.sum("predicted").alias("predicted")), ["month_start"]
    )
    return totals.withColumnRenamed("predicted", "forecast")


def _compute_forecast_intervals(market_totals: DataFrame) -> DataFrame:
    intervals = with_prediction_intervals(
        market_totals,
        "predicted",
        expr("IF(fold = 'test', actual - predicted, NULL)"),
        ["model_name"],
    )
    return intervals.filter("fold = 'future'").drop("fold", "actual")


def publish_monthly_forecasts(
    history: DataFrame, periods: DataFrame, output: OutputFolder, study: Study
) -> DataFrame:
    """Write monthly forecasts, scores and prediction intervals for all daily models and their ensemble."""
    monthly_forecasts = output.write(
        "daily_bundle", _build_monthly_forecasts(history, periods, study)
    )
    market_totals = _aggregate_total_market(monthly_forecasts)
    output.write_all(
        daily_scores=compare_models(market_totals),
        daily_bands=_compute_forecast_intervals(market_totals),
    )
    return monthly_forecasts


def daily_forecast_bundle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Refit three daily models per market on expanding windows and publish monthly forecasts, scores and intervals."""
    register, periods = read_tables(
        spark, data_dir, "registrations", "calendar_periods"
    )
    history = with_calendar_features(build_market_features(register), periods)
    return publish_monthly_forecasts(
        history, periods, OutputFolder(spark, output_dir), study
    )


def daily_forecast_chart(
    spark: SparkSession,
    data_dir: str,
    study: Study = DEFAULT_STUDY,
    model: str = ENSEMBLE,
) -> DataFrame:
    """Union monthly history with one daily model's forecast and prediction intervals, per market and in total.

    Total-market intervals are derived from test residuals; per-market intervals use fixed percentages.
    """
    if model not in (*DAILY_MODELS, ENSEMBLE):
        raise ValueError(
            f"unknown model {model!r}; choose from {', '.join((*DAILY_MODELS, ENSEMBLE))}"
        )
    register, periods = read_tables(
        spark, data_dir, "registrations", "calendar_periods"
    )
    daily = materialize(
        build_market_features(register).filter(
            in_years("jour", study.first_year, study.test_year)
        )
    )
    forecasts = materialize(
        _build_monthly_forecasts(
            with_calendar_features(daily, periods), periods, study
        ).filter(col("model_name") == model)
    )

    daily_with_total = daily.withColumn(
        "marche", explode(array("marche", lit(FILTER_ALL)))
    )
    history = sum_by(
        daily_with_total, "marche", month_start("jour").alias("month_start")
    )
    interval_cols = fixed_interval_columns("predicted")
    per_market = (
        forecasts.filter("fold = 'future'")
        .select("marche", "month_start", "predicted")
        .withColumns(interval_cols)
    )
    total_market = (
        _compute_forecast_intervals(_aggregate_total_market(forecasts))
        .withColumn("marche", lit(FILTER_ALL))
        .select(*per_market.columns)
    )
    future = per_market.union(total_market).withColumnRenamed("predicted", "ventes")
    return history.unionByName(future, allowMissingColumns=True).select(
        "marche",
        "month_start",
        chart_phase("month_start", study).alias("phase"),
        "ventes",
        *interval_cols,
    )
