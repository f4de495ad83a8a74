"""Compare user-uploaded sales CSV files with the daily models' forecasts."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit

from platemart.errors import InputError
from platemart.functions.dates import month_start
from platemart.functions.numeric import snap
from platemart.functions.parsing import parse_date
from platemart.operators.accuracy import ENSEMBLE, with_forecast_errors
from platemart.operators.daily_forecasting import DAILY_MODELS
from platemart.plans.filed.figures import forward_filled_forecast
from platemart.plans.filed.scoring import TOP_DEVIATIONS
from platemart.plans.forecasts.daily_models import forecast_next_year_totals
from platemart.plans.intake.uploads import UPLOAD_HEADERS, VOLUME_HEADER, parse_volume
from platemart.settings import DEFAULT_STUDY, Study
from platemart.sources.csv_files import list_csv_entries, read_raw_csv_table
from platemart.sources.location import Location
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_tables


def _aggregate_monthly_actuals(upload: Location, separator: str) -> DataFrame:
    """Sum the ``actual`` volume by month. Raise ``InputError`` if the upload is empty or lacks a required column."""
    table = read_raw_csv_table(upload.spark, upload.path, separator)
    errors = ["is empty"] if table.lines.isEmpty() else []
    if missing := [name for name in UPLOAD_HEADERS if name not in table.header]:
        errors.append(f"lacks columns: {', '.join(missing)}")
    if errors:
        raise InputError(f"the upload {upload.name} {' and '.join(errors)}")

    volume = (
        parse_volume(table.column(VOLUME_HEADER))
        if table.find(VOLUME_HEADER)
        else lit(1.0)
    )
    month = month_start(parse_date(table.column("DATV"))).alias("month_start")
    monthly = table.lines.groupBy(month).agg(F.sum(volume).alias("actual"))
    return monthly.filter("month_start IS NOT NULL").withColumn(
        "upload", lit(upload.name.rpartition(".")[0])
    )


def upload_file_comparison(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    upload_dir: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Compare per-vehicle or aggregated CSV uploads with each daily model's forecast and publish the top deviations.

    An upload is a file ``<name>.csv``, or a directory of part files with that name, in ``upload_dir`` (default:
    ``<data_dir>/uploads``). IDs are not required, so rows are not deduplicated. Undated rows are dropped. For months
    outside the forecast year, the forecast is forward-filled from the upload's previous month, defaulting to 0.
    """
    uploads = list_csv_entries(spark, upload_dir or f"{data_dir}/uploads")
    actuals = reduce(
        DataFrame.union,
        (_aggregate_monthly_actuals(upload, separator) for upload in uploads),
    )

    register, periods = read_tables(
        spark, data_dir, "registrations", "calendar_periods"
    )
    output = OutputFolder(spark, output_dir)
    keys = ("upload", "model_name")
    monthly = (
        actuals.withColumn("model_name", explode(lit([*DAILY_MODELS, ENSEMBLE])))
        .join(
            forecast_next_year_totals(register, periods, study),
            ["model_name", "month_start"],
            "left",
        )
        .withColumn("forecast", snap(forward_filled_forecast(*keys)))
    )
    deviations = with_forecast_errors(monthly, keys).select(
        *keys, "month_start", "actual", "forecast", "gap", "gap_rank", "bias", "mape"
    )
    comparison = output.write("file_comparison", deviations)
    output.write(
        "file_largest_gaps", comparison.filter(col("gap_rank") <= TOP_DEVIATIONS)
    )
    return comparison
