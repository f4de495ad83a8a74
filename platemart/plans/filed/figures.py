"""Deduplicate and aggregate filed forecasts, and join them to actual sales."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, expr, lit

from platemart.operators.sales import count_by, sales
from platemart.operators.series import forward_fill, series_window
from platemart.settings import BASELINE
from platemart.sources.tables import read_table

MODELS = ("seasonal_ar", "trend", "boosted")


def get_latest_filed_forecasts(filed_forecasts: DataFrame) -> DataFrame:
    """Return the latest non-null ``prevision`` per company, scenario, model, market and month.

    Refiled forecasts are deduplicated first. The remaining data per company is small, so it is repartitioned by
    company once for all downstream steps.
    """
    grouped = filed_forecasts.filter("prevision IS NOT NULL").groupBy(
        "societe", "scenario", "model_name", "marche", "month_start"
    )
    return grouped.agg(expr("max_by(prevision, forecast_id) AS prevision")).repartition(
        "societe"
    )


def read_baseline(
    spark: SparkSession, folder: str, month_filter: Column | None = None
) -> DataFrame:
    """Read the latest baseline forecasts from ``folder``, optionally restricted by ``month_filter``."""
    filed_forecasts = read_table(spark, folder, "filed_forecasts").filter(
        f"scenario = '{BASELINE}'"
    )
    return get_latest_filed_forecasts(
        filed_forecasts
        if month_filter is None
        else filed_forecasts.filter(month_filter)
    )


def aggregate_market_forecasts(model_forecasts: DataFrame) -> DataFrame:
    """Average the available models into one ``forecast`` per company, scenario, market and month."""
    return model_forecasts.groupBy("societe", "scenario", "marche", "month_start").agg(
        expr("avg(prevision) AS forecast")
    )


def aggregate_company_forecasts(model_forecasts: DataFrame) -> DataFrame:
    """Sum :func:`aggregate_market_forecasts` across markets into one ``forecast`` per company, scenario and month."""
    market_forecasts = aggregate_market_forecasts(model_forecasts)
    return market_forecasts.groupBy("societe", "scenario", "month_start").agg(
        expr("sum(forecast) AS forecast")
    )


def forward_filled_forecast(*keys: str) -> Column:
    """Forward-fill ``forecast`` by month within each series, using 0 where there is no earlier value."""
    return coalesce(
        forward_fill("forecast", series_window(keys, "month_start")), lit(0.0)
    )


def aggregate_company_sales(registrations: DataFrame, *keys: str) -> DataFrame:
    """Aggregate ``actual`` sales by company, month and ``keys``."""
    counts = count_by(
        sales(registrations).filter("societe IS NOT NULL"),
        "societe",
        "month_start",
        *keys,
    )
    return counts.withColumnRenamed("ventes", "actual")


def with_actual(
    forecasts: DataFrame, registrations: DataFrame, *keys: str
) -> DataFrame:
    """Left join ``actual`` sales on company, month and ``keys``, defaulting to 0."""
    joined_df = forecasts.join(
        aggregate_company_sales(registrations, *keys),
        ["societe", "month_start", *keys],
        "left",
    )
    return joined_df.fillna(0, ["actual"])
