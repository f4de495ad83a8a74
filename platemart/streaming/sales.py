"""Sales aggregates maintained incrementally from deliveries and their corrections.

The state holds only the fields an aggregate needs from each registration's latest version. Each run retracts the
previous contribution of the changed registrations and adds their current one. A correction therefore moves or retracts
its sale even if it arrives late or out of order, and no run re-aggregates the history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_add, explode, isnotnull, sequence

from platemart.functions.dates import in_years
from platemart.functions.numeric import ratio, snap
from platemart.functions.text import label
from platemart.operators.deliveries import filter_dated_deliveries
from platemart.operators.sales import TYPE_CODE_COLUMN, SALES_COLUMNS, sales, sum_by
from platemart.operators.series import series_window
from platemart.operators.volumes import row_volume_sql
from platemart.plans.enrichment.segments import with_segment_labels
from platemart.plans.filed.figures import aggregate_company_forecasts, read_baseline
from platemart.settings import DEFAULT_STUDY, Study
from platemart.sources.tables import REGISTRATION_SCHEMA, read_table
from platemart.streaming.job import StreamJob

DAYS_PER_WEEK = 7

# A company is flagged when its year-to-date sales and forecast differ by at least this fraction of the sales.
ALERT_GAP_THRESHOLD = 0.15


def aggregate_current_sales(
    job: StreamJob, *keys: str, labels: Sequence[str] = (), with_register: bool = False
) -> DataFrame:
    """Sum ``ventes`` over each registration's latest version, by ``keys`` and the normalised ``labels`` columns.

    ``with_register`` also includes the stored registrations that no delivery has replaced.
    """
    group_cols = [*labels, *keys]

    def compute_sales_deltas(changed: DataFrame) -> DataFrame:
        sales_df = sales(changed.select("sign", "newest.*")).withColumns(
            {name: label(name) for name in labels}
        )
        return sales_df.selectExpr(
            *group_cols, "sign", f"sign * {row_volume_sql(sales_df)} AS ventes"
        )

    fields = [
        *SALES_COLUMNS,
        *(name for name in group_cols if name in REGISTRATION_SCHEMA),
    ]
    initial_state = job.stored_versions(fields) if with_register else None
    tracker = job.follow_versions(
        filter_dated_deliveries(job.source("registration_feed")), fields
    )
    return tracker.totals(compute_sales_deltas, group_cols, opening=initial_state).drop(
        "sign"
    )


def stream_daily_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update daily sales per market as deliveries, duplicates and corrections arrive."""
    job = StreamJob(spark, "daily_sales", data_dir, output_dir, files_per_batch)
    return job.output.write(job.name, aggregate_current_sales(job, "jour", "marche"))


def stream_trailing_week(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Update each city's seven-day rolling sales and moving average as deliveries arrive."""
    job = StreamJob(spark, "trailing_week", data_dir, output_dir, files_per_batch)
    daily_sales = aggregate_current_sales(job, "jour", labels=["ville"]).filter(
        "ville IS NOT NULL"
    )
    window_end = explode(sequence("jour", date_add("jour", DAYS_PER_WEEK - 1)))
    sums = sum_by(daily_sales.withColumn("jour", window_end), "ville", "jour")
    rolling_sales = sums.selectExpr(
        "ville",
        "jour",
        "ventes AS ventes_7d",
        f"ventes / {DAYS_PER_WEEK} AS ventes_ma7",
    )
    return job.output.write(job.name, rolling_sales)


def stream_segment_sales(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Enrich incoming sales with their segment and update the monthly segment volumes and shares."""
    job = StreamJob(spark, "segment_sales", data_dir, output_dir, files_per_batch)
    code_sales = aggregate_current_sales(job, "month_start", labels=[TYPE_CODE_COLUMN])
    totals = sum_by(
        with_segment_labels(code_sales, read_table(spark, data_dir, "type_codes")),
        "month_start",
        "segment",
    )
    share = ratio(
        "ventes", F.sum("ventes").over(Window.partitionBy("month_start"))
    ).alias("share")
    return job.output.write(
        job.name,
        totals.select("month_start", "segment", col("ventes").alias("vol"), share),
    )


def stream_forecast_monitor(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Track each company's year-to-date sales against its baseline as deliveries arrive, and raise alerts."""
    job = StreamJob(spark, "forecast_monitor", data_dir, output_dir, files_per_batch)
    in_forecast_year = in_years("month_start", study.forecast_year)
    keys = ["societe", "month_start"]
    forecasts = aggregate_company_forecasts(
        read_baseline(spark, data_dir, in_forecast_year)
    )
    actuals = aggregate_current_sales(job, *keys).filter(
        in_forecast_year & isnotnull("societe")
    )

    ytd_window = series_window(["societe"], "month_start")
    ytd_cols = {
        "ytd_actual": F.sum("ventes").over(ytd_window),
        "ytd_forecast": snap(F.sum("forecast").over(ytd_window)),
    }
    alert_expr = f"round(abs(try_divide(ytd_forecast - ytd_actual, ytd_actual)), 9) >= {ALERT_GAP_THRESHOLD} AS alert"
    monthly = (
        actuals.join(forecasts, keys, "full")
        .withColumns(ytd_cols)
        .filter("ventes IS NOT NULL")
    )
    return job.output.write(job.name, monthly.selectExpr(*keys, *ytd_cols, alert_expr))
