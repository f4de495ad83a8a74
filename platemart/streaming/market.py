"""Incremental updates to the market-wide modelling tables, including history, as deliveries arrive.

The stored register is aggregated once, as the initial state. A registration's first delivery retracts its stored row,
if any, and each later delivery retracts the previous one. The totals therefore match the register merged with all
deliveries, without rewriting or re-aggregating the register.
"""

from pyspark.sql import DataFrame, SparkSession

from platemart.operators.periods import with_ramadan_days
from platemart.plans.daily.modelling_tables import publish_daily
from platemart.plans.daily.series import MEASURES, build_market_features
from platemart.plans.monthly.panels import market_panel, roll_up_markets
from platemart.settings import DEFAULT_STUDY, NEW_VEHICLE_CODE, Study
from platemart.sources.tables import read_checked
from platemart.sources.workspace import materialize
from platemart.streaming.job import StreamJob
from platemart.streaming.sales import aggregate_current_sales


def stream_daily_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Update the daily modelling tables from the register and its deliveries, including corrections to old rows.

    These are the same tables that ``prepare_daily_features`` writes. Averages, outlier bounds and lags are recomputed
    from the daily totals, whose size is bounded by the number of calendar days.
    """
    job = StreamJob(spark, "daily_features", data_dir, output_dir, files_per_batch)
    totals = aggregate_current_sales(job, "jour", "marche", with_register=True)
    daily_sales = totals.selectExpr(
        "jour AS datv", f"{NEW_VEHICLE_CODE} AS im_ri", "marche AS march", "ventes"
    )
    periods = read_checked(spark, data_dir, "calendar_periods")
    features = publish_daily(
        materialize(build_market_features(daily_sales)), periods, job.output, study
    )
    return features.select("jour", "marche", *MEASURES, "est_ramadan", "split_name")


def stream_market_panel(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Update the monthly market table from the register and its deliveries, including corrections to old rows.

    Totals are stored per brand, so the focus brands can change between runs.
    """
    job = StreamJob(spark, "market_panel", data_dir, output_dir, files_per_batch)
    totals = aggregate_current_sales(
        job, "month_start", "marche", labels=["marque"], with_register=True
    )
    panel = market_panel(roll_up_markets(totals, study))
    return job.output.write(
        job.name,
        with_ramadan_days(panel, read_checked(spark, data_dir, "calendar_periods")),
    )
