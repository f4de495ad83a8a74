"""Build each company's outlook for the forecast year from its filed model forecasts."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, expr, lit, month, when

from platemart.functions.dates import chart_phase, in_years
from platemart.functions.numeric import at_least, snap, snap_columns
from platemart.operators.accuracy import (
    BLEND_WEIGHTS,
    blend_forecasts,
    fixed_interval_columns,
    with_prediction_intervals,
)
from platemart.operators.sales import count_by, sales
from platemart.operators.series import fill_missing_months
from platemart.plans.filed.figures import (
    aggregate_company_forecasts,
    aggregate_company_sales,
    get_latest_filed_forecasts,
    aggregate_market_forecasts,
    read_baseline,
    with_actual,
)
from platemart.plans.market.rankings import city_rank, aggregate_first_half_city_sales
from platemart.settings import DEFAULT_STUDY, Study
from platemart.sources.tables import read_table


def forecast_blend(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Blend the two filed time-series models, falling back to whichever is available and then to the seasonal mean."""
    filed_forecasts = read_table(spark, data_dir, "filed_forecasts").filter(
        in_years("month_start", study.forecast_year)
    )
    keys = ("societe", "scenario", "marche", "month_start")
    model_exprs = (
        expr(f"max(prevision) FILTER (WHERE model_name = '{model}') AS {model}")
        for model in BLEND_WEIGHTS
    )
    monthly_df = (
        get_latest_filed_forecasts(filed_forecasts)
        .groupBy(*keys)
        .agg(*model_exprs)
        .withColumn("mois", month("month_start"))
    )

    registrations = read_table(spark, data_dir, "registrations").filter(
        in_years("datv", study.first_year, study.test_year)
    )
    history_df = count_by(
        sales(registrations).withColumn("mois", month("datv")),
        "societe",
        "marche",
        "mois",
    )
    basis_sql = """CASE WHEN seasonal_ar IS NOT NULL THEN IF(trend IS NOT NULL, 'both', 'seasonal_ar')
                    ELSE IF(trend IS NOT NULL, 'trend', 'history') END AS basis"""
    blended = snap(
        at_least(blend_forecasts(f"coalesce(ventes, 0) / {len(study.history_years)}"))
    )
    return monthly_df.join(history_df, ["societe", "marche", "mois"], "left").select(
        *keys, blended.alias("blended"), expr(basis_sql)
    )


def forecast_bands(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Add 80% and 95% prediction intervals to each company's baseline, based on its test-year residuals."""
    baseline_df = read_baseline(
        spark, data_dir, in_years("month_start", study.test_year, study.forecast_year)
    )
    registrations = read_table(spark, data_dir, "registrations").filter(
        in_years("datv", study.test_year)
    )
    monthly_df = with_actual(aggregate_company_forecasts(baseline_df), registrations)
    is_backtest = in_years("month_start", study.test_year)
    intervals_df = with_prediction_intervals(
        monthly_df,
        "forecast",
        when(is_backtest, expr("actual - forecast")),
        ["societe"],
    )
    return (
        intervals_df.filter(~is_backtest)
        .drop("scenario", "actual")
        .withColumns(snap_columns("forecast"))
    )


def history_and_forecast_table(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Union monthly sales history and baseline forecasts with fixed intervals, per company and market, for charting."""
    series_keys = ["societe", "marche"]
    forecasts = aggregate_market_forecasts(
        read_baseline(spark, data_dir, in_years("month_start", study.forecast_year))
    )
    registrations = read_table(spark, data_dir, "registrations").filter(
        in_years("datv", study.first_year, study.test_year)
    )

    sales_df = (
        forecasts.select(*series_keys)
        .distinct()
        .join(aggregate_company_sales(registrations, "marche"), series_keys, "left")
    )
    sales_df = sales_df.withColumn(
        "month_start", coalesce("month_start", lit(study.history_start))
    )
    keys = (
        *series_keys,
        "month_start",
        chart_phase("month_start", study).alias("phase"),
    )
    monthly_df = fill_missing_months(
        sales_df, series_keys, study.history_start, study.last_history_month
    )
    history_df = monthly_df.select(*keys, expr("double(coalesce(actual, 0)) AS ventes"))
    future_df = forecasts.select(
        *keys, snap(at_least("forecast")).alias("ventes")
    ).withColumns(fixed_interval_columns("ventes"))
    return history_df.unionByName(future_df, allowMissingColumns=True)


def home_headline_kpis(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute each company's home page KPIs: the next half-year's forecast by market and its top city by sales."""
    in_horizon = col("month_start").between(
        study.forecast_start, study.last_forecast_month
    )
    market_filters = {
        "prev_total": "marche IN ('VP', 'VU')",
        "prev_vp": "marche = 'VP'",
        "prev_vu": "marche = 'VU'",
    }
    sum_exprs = (
        snap(f"coalesce(sum(forecast) FILTER (WHERE {condition}), 0)").alias(name)
        for name, condition in market_filters.items()
    )
    kpis_df = (
        aggregate_market_forecasts(read_baseline(spark, data_dir, in_horizon))
        .groupBy("societe")
        .agg(*sum_exprs)
    )

    city_sales = aggregate_first_half_city_sales(
        read_table(spark, data_dir, "registrations"), study, ["societe"]
    )
    top_cities = (
        city_sales.filter("current > 0")
        .withColumn("rank_no", city_rank(["societe"]))
        .filter("rank_no = 1")
    )
    top_city_exprs = (
        "ville AS top_city",
        "current AS top_city_sales",
        "croissance_pct AS top_city_growth_pct",
    )
    return kpis_df.join(
        top_cities.selectExpr("societe", *top_city_exprs), "societe", "left"
    )
