"""Per-series forecasts for each company, city and type code."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col

from platemart.operators.accuracy import blend_forecasts
from platemart.operators.forecasting import (
    MONTHLY_MODELS,
    Timeline,
    forecast_series,
    build_histories,
)
from platemart.operators.sales import count_by, sales
from platemart.operators.series import get_time_range
from platemart.session import repartition_by_keys
from platemart.settings import DEFAULT_STUDY, Study
from platemart.sources.tables import read_table
from platemart.sources.workspace import materialize


def build_full_timeline(counts: DataFrame, study: Study) -> Timeline:
    """Build a timeline from the first month of ``counts`` through the full test year and the forecast horizon."""
    first_month = get_time_range(counts, "month_start")[0] or study.last_history_month
    return Timeline(
        first_month,
        study.test_start,
        study.last_history_month,
        study.last_forecast_month,
    )


def filter_historical_sales(register: DataFrame, study: Study) -> DataFrame:
    """Return the sales available for training: those dated before the forecast start."""
    return sales(register.filter(col("datv") < study.forecast_start))


def build_sales_series(
    register: DataFrame, keys: Sequence[str], labels: Sequence[str], study: Study
) -> tuple[DataFrame, Timeline]:
    """Return the monthly ``history`` for each combination of ``keys`` and ``labels``, and their shared timeline."""
    counts = materialize(
        count_by(
            filter_historical_sales(register, study),
            *keys,
            "month_start",
            labels=labels,
        )
    )
    timeline = build_full_timeline(counts, study)
    series_keys = [*labels, *keys]
    return (
        build_histories(
            repartition_by_keys(counts.dropna(subset=series_keys), *series_keys),
            series_keys,
            timeline,
        ),
        timeline,
    )


def _fit_per_series(
    spark: SparkSession,
    data_dir: str,
    model: str,
    keys: Sequence[str],
    labels: Sequence[str],
    study: Study,
) -> DataFrame:
    """Backtest and forecast each series with sales before the test year. Use seasonal naive if it cannot be fitted."""
    series, timeline = build_sales_series(
        read_table(spark, data_dir, "registrations"), keys, labels, study
    )
    trainable_series = series.filter(
        f"array_max(slice(history, 1, {timeline.n_train})) > 0"
    )
    forecasts = forecast_series(
        trainable_series,
        timeline,
        [model],
        read_table(spark, data_dir, "calendar_periods"),
    )
    return forecasts.select(
        *labels,
        *keys,
        "month_start",
        "actual",
        coalesce(model, "seasonal_naive").alias("predicted"),
    )


def city_seasonal_ar_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Backtest and forecast monthly sales with one seasonal autoregressive model per city and market."""
    return _fit_per_series(spark, data_dir, "seasonal_ar", ["marche"], ["ville"], study)


def type_code_trend_season_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Backtest and forecast each type code's monthly sales from its trend, yearly seasonality and Ramadan effect."""
    return _fit_per_series(spark, data_dir, "trend", [], ["cd_typ_cons"], study)


def company_blend_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Backtest and forecast each company and market with both models and their blend, to benchmark its submissions."""
    series, timeline = build_sales_series(
        read_table(spark, data_dir, "registrations"), ["societe", "marche"], [], study
    )
    forecasts = forecast_series(
        series,
        timeline,
        list(MONTHLY_MODELS),
        read_table(spark, data_dir, "calendar_periods"),
    )
    predicted = blend_forecasts("seasonal_naive").alias("predicted")
    return forecasts.select(
        "societe", "marche", "month_start", "actual", *MONTHLY_MODELS, predicted
    )


def seasonal_naive_forecast(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Forecast each company and market naively: a 12-month lag for the backtest, calendar-month means for the future."""
    series, timeline = build_sales_series(
        read_table(spark, data_dir, "registrations"), ["societe", "marche"], [], study
    )
    return forecast_series(series, timeline).selectExpr(
        "societe",
        "marche",
        "month_start",
        "IF(actual IS NULL, 'future', 'backtest') AS phase",
        "actual",
        "seasonal_naive AS predicted",
    )
