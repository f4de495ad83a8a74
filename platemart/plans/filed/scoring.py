"""Evaluate company-submitted forecasts against actual sales."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, desc, expr, lit, row_number

from platemart.functions.dates import in_years, split_name
from platemart.functions.formats import error_band
from platemart.functions.numeric import ratio, snap, snap_columns
from platemart.operators.accuracy import (
    ENSEMBLE,
    compare_models,
    error_metrics,
    with_ensemble,
    with_forecast_errors,
)
from platemart.operators.deliveries import get_latest_registrations
from platemart.operators.sales import count_by, new_vehicles
from platemart.operators.series import fill_missing_months
from platemart.plans.filed.figures import (
    MODELS,
    aggregate_company_forecasts,
    aggregate_company_sales,
    read_baseline,
    forward_filled_forecast,
    with_actual,
)
from platemart.plans.intake.uploads import read_validated_feed
from platemart.settings import DEFAULT_STUDY, FILTER_ALL, Study
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_table

RECENT_MONTHS = 6
TOP_DEVIATIONS = 3


def _read_baseline_and_register(
    spark: SparkSession, data_dir: str, first_year: int, last_year: int
) -> tuple[DataFrame, DataFrame]:
    register = read_table(spark, data_dir, "registrations").filter(
        in_years("datv", first_year, last_year)
    )
    return (
        read_baseline(spark, data_dir, in_years("month_start", first_year, last_year)),
        register,
    )


def forecast_error_metrics(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute test-year error metrics for each submitted model, per company and market."""
    baseline, register = _read_baseline_and_register(
        spark, data_dir, study.test_year, study.test_year
    )
    metrics = (
        metric.alias(name)
        for name, metric in error_metrics("actual", "prevision").items()
    )
    by_model = with_actual(baseline, register, "marche").groupBy(
        "societe", "model_name", "marche"
    )
    return by_model.agg(count("*").alias("n_months"), *metrics)


def backtest_table(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compare each company's monthly test-year sales with its submitted forecasts, bucketed by ensemble error."""
    baseline, register = _read_baseline_and_register(
        spark, data_dir, study.test_year, study.test_year
    )
    by_model = baseline.filter(col("model_name").isin(*MODELS)).groupBy(
        "societe", "month_start", "model_name"
    )
    monthly_predictions = (
        by_model.agg(F.sum("prevision").alias("predicted"))
        .groupBy("societe", "month_start")
        .agg(
            *(
                expr(
                    f"sum(predicted) FILTER (WHERE model_name = '{model}') AS pred_{model}"
                )
                for model in MODELS
            ),
            avg("predicted").alias("pred_ensemble"),
        )
    )
    prediction_cols = [f"pred_{model}" for model in (*MODELS, ENSEMBLE)]
    recency_window = Window.partitionBy("societe").orderBy(desc("month_start"))
    return (
        with_actual(monthly_predictions, register)
        .select("societe", "month_start", "actual", *prediction_cols)
        .withColumns(
            {
                **snap_columns(*prediction_cols),
                "rel_error": F.round(ratio("abs(pred_ensemble - actual)", "actual"), 9),
            }
        )
        .withColumn("error_band", error_band("rel_error"))
        .withColumn("is_recent", row_number().over(recency_window) <= RECENT_MONTHS)
    )


def model_comparison(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Evaluate each company's models and ensemble against the accuracy target. Missing forecasts default to 0."""
    baseline, register = _read_baseline_and_register(
        spark, data_dir, study.validation_year, study.test_year
    )
    submitted = baseline.groupBy("societe", "model_name", "month_start").agg(
        F.sum("prevision").alias("predicted")
    )
    gap_filled = fill_missing_months(
        submitted,
        ["societe", "model_name"],
        study.validation_start,
        study.last_history_month,
    )
    monthly = with_actual(
        with_ensemble(gap_filled.fillna(0, ["predicted"]), ["societe", "month_start"]),
        register,
    )
    return compare_models(
        monthly.withColumn("fold", split_name("month_start", study)), ["societe"]
    )


def _publish_deviations(
    actuals: DataFrame, forecasts: DataFrame, output: OutputFolder, prefix: str = ""
) -> DataFrame:
    """Write each company's monthly deviations between ``actual`` and ``forecast``, plus a table of the largest."""
    monthly = actuals.join(forecasts, ["societe", "month_start"], "left").select(
        "societe",
        "month_start",
        "actual",
        snap(forward_filled_forecast("societe")).alias("forecast"),
    )
    comparison = output.write(
        f"{prefix}upload_comparison", with_forecast_errors(monthly, ["societe"])
    )
    output.write(
        f"{prefix}largest_gaps", comparison.filter(col("gap_rank") <= TOP_DEVIATIONS)
    )
    return comparison


def annual_upload_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare the new year's uploaded sales with each company's baseline and publish the largest deviations."""
    output = OutputFolder(spark, output_dir)
    fields = ("datv", "im_ri", "march", "societe")
    registrations = get_latest_registrations(
        read_validated_feed(spark, data_dir, output, fields), *fields
    )
    return _publish_deviations(
        aggregate_company_sales(registrations),
        aggregate_company_forecasts(read_baseline(spark, data_dir)),
        output,
    )


def market_upload_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare total uploaded sales with the sum of all company baselines, for uploads without company data.

    A new vehicle is included if its market label maps to a known market or is null.
    """
    output = OutputFolder(spark, output_dir)
    fields = ("datv", "im_ri", "march")
    registrations = new_vehicles(
        get_latest_registrations(
            read_validated_feed(spark, data_dir, output, fields), *fields
        )
    )
    actuals = count_by(
        registrations.filter("marche IS NOT NULL OR march IS NULL"), "month_start"
    )
    forecasts_by_month = aggregate_company_forecasts(
        read_baseline(spark, data_dir)
    ).groupBy("month_start")
    join_inputs = actuals.withColumnRenamed("ventes", "actual"), forecasts_by_month.agg(
        F.sum("forecast").alias("forecast")
    )
    market_totals = (df.withColumn("societe", lit(FILTER_ALL)) for df in join_inputs)
    return _publish_deviations(*market_totals, output, "market_").drop("societe")
