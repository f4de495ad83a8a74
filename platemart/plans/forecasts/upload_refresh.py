"""Ingest uploaded files and refresh the downstream tables."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, lit

from platemart.functions.text import label
from platemart.operators.periods import with_ramadan_days
from platemart.operators.picking import weighted_mode
from platemart.operators.sales import sales, sum_by
from platemart.plans.daily.modelling_tables import publish_daily
from platemart.plans.daily.series import build_market_features
from platemart.plans.forecasts.total_market import refit_markets
from platemart.plans.intake.appending import ExtendedRegister, read_uploads
from platemart.plans.monthly.panels import market_panel, roll_up_markets
from platemart.session import run_concurrently
from platemart.settings import DEFAULT_STUDY, Study
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_checked
from platemart.sources.workspace import materialize


def _build_restated_panel(
    counts: DataFrame, periods: DataFrame, study: Study
) -> DataFrame:
    """Build the monthly market panel with each month's row count (``n_lines``) and top brand (``top_marque``)."""
    brand_totals = counts.groupBy("month_start", "marque").sum("ventes", "n_lines")
    top_brands = brand_totals.toDF(
        "month_start", "marque", "ventes", "n_lines"
    ).groupBy("month_start")
    top_brands = top_brands.agg(
        F.sum("n_lines").alias("n_lines"),
        weighted_mode("marque", "ventes").alias("top_marque"),
    )
    panel = with_ramadan_days(market_panel(roll_up_markets(counts, study)), periods)
    return panel.join(top_brands, "month_start", "left").fillna(0, ["n_lines"])


def upload_market_refresh(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
    uploads: Sequence[str] = (),
    known_months: int = 6,
    separator: str = ",",
) -> DataFrame:
    """Append CSV uploads sequentially, then rebuild the monthly market panel and daily table and refit the forecast.

    Each entry in ``uploads`` is a file or a directory of files (default: ``<data_dir>/uploads``). Sales are weighted
    by their reported volume. ``upload_sheets`` records whether each sheet was appended, already applied or refused.
    """
    output = OutputFolder(spark, output_dir)
    periods = read_checked(spark, data_dir, "calendar_periods")
    extended_register = ExtendedRegister(output, data_dir)
    outcomes = []
    for upload_no, path in enumerate(
        [uploads] if isinstance(uploads, str) else uploads or [f"{data_dir}/uploads"], 1
    ):
        sheets = extended_register.append(read_uploads(spark, path, separator))
        outcomes.append(sheets.withColumn("upload_no", lit(upload_no)))

    register = extended_register.rows()
    grouped_sales = sales(register).groupBy(
        "marche", "month_start", label("marque").alias("marque")
    )
    counts = materialize(
        grouped_sales.agg(F.sum("ventes").alias("ventes"), count("*").alias("n_lines"))
    )
    market_sales = sum_by(counts, "marche", "month_start")
    panel, *_ = run_concurrently(
        spark,
        lambda: output.write(
            "market_panel", _build_restated_panel(counts, periods, study)
        ),
        lambda: output.write(
            "refreshed_forecast",
            refit_markets(market_sales, periods, study, known_months),
        ),
        lambda: output.write("upload_sheets", reduce(DataFrame.union, outcomes)),
        lambda: publish_daily(
            materialize(build_market_features(register)), periods, output, study
        ),
        extended_register.publish_volumes,
    )
    return panel
