"""Gap-filled monthly panels of the market and its segments."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, row_number

from platemart.functions.numeric import share
from platemart.functions.text import normalize_key
from platemart.operators.periods import with_ramadan_days
from platemart.operators.sales import count_by, sales, sum_by, sum_where
from platemart.operators.series import fill_missing_months, get_time_range
from platemart.plans.enrichment.segments import with_segment_labels
from platemart.plans.intake.macro import (
    aligned_indicators,
    indicator_names,
    monthly_indicators,
)
from platemart.plans.market.rankings import aggregate_by_segment_level
from platemart.settings import DEFAULT_STUDY, Study
from platemart.sources.tables import read_table, read_tables
from platemart.sources.workspace import materialize

CATEGORY_KEYS = ("dimension", "category")


def build_market_panel(register: DataFrame, study: Study) -> DataFrame:
    """Aggregate passenger, utility, total and focus-brand sales for each month that has sales."""
    return roll_up_markets(
        count_by(sales(register), "month_start", "marche", "marque"), study
    )


def roll_up_markets(counts: DataFrame, study: Study) -> DataFrame:
    """Roll up ``ventes`` per month, market and brand into the output of :func:`build_market_panel`."""
    return counts.groupBy("month_start").agg(
        sum_where("marche = 'VP'").alias("vp"),
        sum_where("marche = 'VU'").alias("vu"),
        F.sum("ventes").alias("total"),
        sum_where(normalize_key("marque").isin(*study.focus_brands)).alias("focus_vol"),
    )


def market_panel(monthly_sales: DataFrame) -> DataFrame:
    """Gap-fill the output of :func:`build_market_panel` and add shares. Months without sales get a 50/50 market split."""
    part_vp = share("vp", "total", default=0.5)
    return (
        fill_missing_months(monthly_sales, [])
        .fillna(0)
        .select(
            "month_start",
            "vp",
            "vu",
            "total",
            part_vp.alias("part_vp"),
            (1 - part_vp).alias("part_vu"),
            "focus_vol",
            share("focus_vol", "total", default=0).alias("focus_share"),
        )
    )


def monthly_market_panel(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Build the gap-filled monthly table of volumes, shares and Ramadan days used as input to monthly forecasts."""
    panel = market_panel(
        build_market_panel(read_table(spark, data_dir, "registrations"), study)
    )
    return with_ramadan_days(panel, read_table(spark, data_dir, "calendar_periods"))


def monthly_totals(counts: DataFrame) -> DataFrame:
    """Return the ``total`` for every month in the date range of ``counts``, filling missing months with 0."""
    return fill_missing_months(sum_by(counts, "month_start"), []).selectExpr(
        "month_start", "coalesce(ventes, 0) AS total"
    )


def count_sales_by_segment(register: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Count monthly sales per type code and add each code's segment and sub-segment."""
    return with_segment_labels(
        count_by(sales(register), "month_start", labels=["cd_typ_cons"]), type_codes
    )


def build_segment_panel(counts: DataFrame) -> DataFrame:
    """Return the monthly volume and share of every segment and sub-segment, ranked within its level by total sales."""
    category_sales = materialize(aggregate_by_segment_level(counts, "month_start"))
    month_window = Window.partitionBy("dimension", "month_start")
    return (
        fill_missing_months(
            category_sales,
            CATEGORY_KEYS,
            *get_time_range(category_sales, "month_start")
        )
        .withColumn("overall", F.sum("ventes").over(Window.partitionBy(*CATEGORY_KEYS)))
        .withColumn("vol", expr("coalesce(ventes, 0)"))
        .withColumn("total", F.sum("vol").over(month_window))
        .withColumn("share", share("vol", "total", default=0))
        .withColumn(
            "category_rank",
            row_number().over(month_window.orderBy(desc("overall"), "category")),
        )
        .drop("ventes", "overall")
    )


def segment_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build complete month-by-category panels of volume and share for segments and sub-segments."""
    register, type_codes = read_tables(spark, data_dir, "registrations", "type_codes")
    return build_segment_panel(count_sales_by_segment(register, type_codes))


def monthly_regressor_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each macro sheet's indicators to the monthly sales, filling the sheet's gaps from neighbouring values."""
    counts = materialize(
        count_by(sales(read_table(spark, data_dir, "registrations")), "month_start")
    )
    indicators = monthly_indicators(read_table(spark, data_dir, "macro_rows"))
    aligned_df = aligned_indicators(indicators, *get_time_range(counts, "month_start"))
    panel = aligned_df.join(monthly_totals(counts), "month_start")
    return panel.select(
        "sheet_name", "month_start", "total", *indicator_names(indicators)
    )
