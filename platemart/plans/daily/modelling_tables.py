"""Training and inference tables for the daily models."""

import logging
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr

from platemart.errors import InputError
from platemart.functions.dates import season, split_name
from platemart.functions.markets import market_of
from platemart.operators.lookups import Lookup
from platemart.operators.sales import SALES_COLUMNS, sales
from platemart.operators.statistics import quartile_label, z_score_columns
from platemart.operators.volumes import VOLUME
from platemart.plans.daily.calendar import (
    CALENDAR_FEATURES,
    build_market_calendar,
    with_calendar_features,
)
from platemart.plans.daily.series import (
    MOVING_AVERAGE_WINDOWS,
    GAP_WARNING_PCT,
    LAG_COLUMNS,
    MEASURES,
    build_market_features,
)
from platemart.session import run_concurrently
from platemart.settings import DEFAULT_STUDY, Study
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_checked, read_table
from platemart.sources.workspace import materialize

log = logging.getLogger(__name__)

SPLITS = ("train", "validation", "test")
COLUMNS_TO_SCALE = ("ventes", *LAG_COLUMNS, *MOVING_AVERAGE_WINDOWS)
SCALED_COLUMNS = tuple(f"{name}_norm" for name in COLUMNS_TO_SCALE)

# Columns of the published daily table, in output order.
DAILY_COLUMNS = (
    "jour",
    "marche",
    *MEASURES,
    "split_name",
    *CALENDAR_FEATURES,
    *SCALED_COLUMNS,
)
TRANSACTION_COLUMNS = (
    "reg_id",
    "datv",
    "im_ri",
    "marque",
    "ville",
    "marche",
    *MEASURES,
)

# Labels for the daily sales quartiles, in ascending order.
SALES_LEVELS = ("faible", "moyen", "eleve", "tres_eleve")


def with_scaled_measures(daily_df: DataFrame, study: Study) -> DataFrame:
    """Add ``split_name`` and the ``_norm`` columns. Scaling is fitted on the training split only, to avoid data leakage."""
    daily_df = daily_df.withColumn("split_name", split_name("jour", study))
    z_scores = z_score_columns(
        daily_df.filter("split_name = 'train'"), COLUMNS_TO_SCALE
    )
    return daily_df.withColumns(dict(zip(SCALED_COLUMNS, z_scores.values())))


def with_sales_level(daily_df: DataFrame) -> DataFrame:
    """Add the season and the sales quartile, computed across all days of both markets."""
    return daily_df.withColumns(
        {
            "saison": season("jour"),
            "ventes_niveau": quartile_label(daily_df, "ventes", SALES_LEVELS),
        }
    )


def _report_imputations(daily_df: DataFrame, output: OutputFolder) -> None:
    n_rows, n_gaps, n_outliers = daily_df.selectExpr(
        "count(*)", "count_if(is_gap)", "count_if(is_outlier)"
    ).first()
    if 100 * n_gaps > GAP_WARNING_PCT * n_rows:
        log.warning("%d of %d market days had no sales and were filled", n_gaps, n_rows)
    output.report(
        "daily_features", rows=n_rows, filled_gaps=n_gaps, replaced_outliers=n_outliers
    )


def publish_daily(
    daily_df: DataFrame, periods: DataFrame, output: OutputFolder, study: Study
) -> DataFrame:
    """Write ``daily_features`` and its three splits from the materialized result of :func:`build_market_features`."""
    features_df, _ = run_concurrently(
        output.spark,
        lambda: with_calendar_features(
            with_scaled_measures(daily_df, study), periods
        ).select(*DAILY_COLUMNS),
        lambda: _report_imputations(daily_df, output),
    )
    splits = {
        f"daily_{name}": features_df.filter(col("split_name") == name)
        for name in SPLITS
    }
    return output.write_all(daily_features=features_df, **splits)["daily_features"]


def publish_transactions(
    registrations: DataFrame, daily_df: DataFrame, output: OutputFolder
) -> DataFrame:
    """Write ``transaction_features``: registrations joined to the daily measures on day and market.

    In the output, ``ventes`` is the daily value and the row-level volume is renamed to ``row_ventes``.
    """
    registrations = registrations.withColumnRenamed(VOLUME, "row_ventes")
    feature_lookup = Lookup(
        daily_df.select("jour", "marche", *MEASURES), "jour", "marche"
    )
    enriched_df = feature_lookup.attach(
        registrations.withColumn("marche", market_of("march")),
        col("datv"),
        col("marche"),
    )
    published_df = output.write("transaction_features", enriched_df)
    output.report("transaction_features", rows=published_df.count())
    return published_df


def publish_forecast_template(
    periods: DataFrame, output: OutputFolder, study: Study
) -> DataFrame:
    """Write ``daily_future``: the forecast year with the daily table's schema and null measures."""
    null_columns = dict.fromkeys((*MEASURES, *SCALED_COLUMNS), expr("double(NULL)")) | {
        "split_name": expr("string(NULL)")
    }
    template = build_market_calendar(
        periods, study.forecast_year, study.forecast_year
    ).withColumns(null_columns)
    output.report(
        "daily_future",
        empty_columns=[name for name in DAILY_COLUMNS if name in null_columns],
    )
    return output.write("daily_future", template.select(*DAILY_COLUMNS))


def prepare_daily_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    gap_strategy: str = "zero_filled",
    fit_until: date | None = None,
) -> DataFrame:
    """Publish gap-filled daily sales for both markets with moving averages, lags, next-day target and time splits."""
    registrations = read_checked(spark, data_dir, "registrations", SALES_COLUMNS)
    daily_df, periods = run_concurrently(
        spark,
        lambda: materialize(
            build_market_features(registrations, gap_strategy, fit_until)
        ),
        lambda: read_checked(spark, data_dir, "calendar_periods"),
    )
    if daily_df.isEmpty() and sales(registrations).isEmpty():
        raise InputError("the register has no new passenger or utility vehicle")
    published_df = publish_daily(
        daily_df, periods, OutputFolder(spark, output_dir), study
    )
    return published_df.select("jour", "marche", *MEASURES, "est_ramadan", "split_name")


def attach_daily_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish every registration, new or used, with the daily features of its day and market."""
    registrations = read_checked(spark, data_dir, "registrations")
    published_df = publish_transactions(
        registrations,
        build_market_features(registrations),
        OutputFolder(spark, output_dir),
    )
    return published_df.select(*TRANSACTION_COLUMNS)


def future_daily_template(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish calendar features per day and market for the forecast year, as a template for predictions and actuals."""
    published_df = publish_forecast_template(
        read_table(spark, data_dir, "calendar_periods"),
        OutputFolder(spark, output_dir),
        study,
    )
    return published_df.select("jour", "marche", *CALENDAR_FEATURES, "ventes")


def scaled_daily_features(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Standardise the daily measures with the mean and standard deviation of the training years."""
    daily_df = materialize(
        build_market_features(read_table(spark, data_dir, "registrations"))
    )
    return with_scaled_measures(daily_df, study).select(
        "jour", "marche", "split_name", *SCALED_COLUMNS
    )


def daily_sales_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label each day and market with its season and sales quartile, used as items in association rule mining."""
    daily_df = build_market_features(
        read_table(spark, data_dir, "registrations")
    ).select("jour", "marche", "ventes")
    return with_sales_level(materialize(daily_df))
