"""Volume time series: monthly and yearly trends, seasonality, outliers and missing months."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    avg,
    col,
    count,
    create_map,
    desc,
    explode,
    first,
    lit,
    month,
    row_number,
    year,
)

from platemart.functions.dates import month_start
from platemart.functions.numeric import percent, percent_change, ratio, snap
from platemart.operators.sales import (
    count_by,
    new_vehicles,
    sales,
    sum_by,
    sum_where,
    sum_by_calendar_month,
    partial_count_by,
)
from platemart.operators.series import (
    fill_missing_months,
    series_window,
    with_outlier_flag,
)
from platemart.settings import (
    DEFAULT_STUDY,
    FILTER_ALL,
    NEW_VEHICLE_CODE,
    USED_VEHICLE_CODE,
    Study,
)
from platemart.sources.tables import read_table

SERIES_KEYS = ("series_kind", "series_name")

# Maps each output column to its fuel label.
FUELS = {
    "essence": "ESSENCE",
    "gasoil": "GASOIL",
    "hybride": "HYBRIDE",
    "electrique": "ÉLECTRIQUE",
}


def aggregate_new_vs_used(counts: DataFrame) -> DataFrame:
    """Sum new, used and other registrations per month, from counts by ``month_start`` and ``im_ri``."""
    return counts.groupBy("month_start").agg(
        sum_where(f"im_ri = {NEW_VEHICLE_CODE}").alias("n_new"),
        sum_where(f"im_ri = {USED_VEHICLE_CODE}").alias("n_used"),
        sum_where(
            f"im_ri IS NULL OR im_ri NOT IN ({NEW_VEHICLE_CODE}, {USED_VEHICLE_CODE})"
        ).alias("n_other"),
    )


def new_vs_used_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly counts of new versus used registrations."""
    registrations = read_table(spark, data_dir, "registrations").withColumn(
        "month_start", month_start("datv")
    )
    return aggregate_new_vs_used(count_by(registrations, "month_start", "im_ri"))


def compute_yearly_trend(counts: DataFrame) -> DataFrame:
    """Compute yearly volumes, passenger vehicle share and growth, from counts by ``annee`` and ``marche``."""
    yearly = counts.groupBy("annee").agg(
        sum_where("marche = 'VP'").alias("vp"),
        sum_where("marche = 'VU'").alias("vu"),
        sum_where("marche IS NULL").alias("autre"),
        F.sum("ventes").alias("total"),
    )
    year_window = Window.orderBy("annee")
    return yearly.withColumn("vp_pct", percent("vp", "vp + vu")).withColumns(
        {
            "vp_delta_points": snap(
                col("vp_pct") - first("vp_pct").over(year_window.rangeBetween(-1, -1))
            ),
            "growth_pct": percent_change("total", first("total").over(year_window)),
        }
    )


def yearly_market_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return yearly new-vehicle counts by market, the passenger share and its change, and growth since the first year."""
    return compute_yearly_trend(
        count_by(
            new_vehicles(read_table(spark, data_dir, "registrations")),
            "annee",
            "marche",
        )
    )


def year_month_heatmap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot sales into a year-by-month grid for each market and for both combined."""
    counts = count_by(
        sales(read_table(spark, data_dir, "registrations")), "month_start", "marche"
    )
    exploded = counts.withColumn("marche", explode(array("marche", lit(FILTER_ALL))))
    return exploded.groupBy("marche", year("month_start").alias("annee")).agg(
        *sum_by_calendar_month("month(month_start)"), F.sum("ventes").alias("total")
    )


def seasonality(counts: DataFrame) -> DataFrame:
    """Compute mean volume per calendar month for each brand and overall, from counts by brand label and month."""
    exploded = counts.withColumn(
        "marque", explode(array_compact(array("marque", lit(FILTER_ALL))))
    )
    monthly_means = (
        sum_by(exploded, "marque", "month_start")
        .repartition("marque")
        .groupBy("marque", month("month_start").alias("mois"))
        .agg(count("*").alias("n_years"), avg("ventes").alias("mean_ventes"))
    )
    brand_window = Window.partitionBy("marque")
    return monthly_means.withColumns(
        {
            "is_peak": row_number().over(
                brand_window.orderBy(desc("mean_ventes"), "mois")
            )
            == 1,
            "is_low": row_number().over(brand_window.orderBy("mean_ventes", "mois"))
            == 1,
        }
    )


def seasonality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seasonal profile of the market and of each brand, flagging the peak and low calendar months."""
    vehicles = new_vehicles(read_table(spark, data_dir, "registrations"))
    return seasonality(partial_count_by(vehicles, "month_start", labels=["marque"]))


def energy_mix_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Break down monthly sales by fuel type: petrol, diesel, hybrid, electric, other and unknown."""
    counts = partial_count_by(
        sales(read_table(spark, data_dir, "registrations")),
        "month_start",
        labels=["energie"],
    )
    known_fuels_sql = ", ".join(f"'{fuel}'" for fuel in FUELS.values())
    return counts.groupBy("month_start").agg(
        *(sum_where(f"energie = '{fuel}'").alias(name) for name, fuel in FUELS.items()),
        sum_where(f"energie NOT IN ({known_fuels_sql})").alias("autre"),
        sum_where("energie IS NULL").alias("inconnu"),
        F.sum("ventes").alias("total"),
    )


def focus_brands_by_month(counts: DataFrame, study: Study) -> DataFrame:
    """Compute each focus brand's volume and share for months with sales, from counts by brand label and month."""
    map_args = (
        column
        for brand in set(study.focus_brands)
        for column in (lit(brand), sum_where(col("marque") == brand))
    )
    return (
        counts.groupBy("month_start")
        .agg(create_map(*map_args).alias("brands"), F.sum("ventes").alias("total"))
        .selectExpr("month_start", "total", "explode(brands) AS (marque, ventes)")
        .filter("ventes > 0")
        .select(
            "marque",
            "month_start",
            "ventes",
            "total",
            ratio("ventes", "total").alias("share"),
        )
    )


def focus_brand_monthly(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Return each focus brand's monthly volume and its share of all new vehicles."""
    vehicles = new_vehicles(read_table(spark, data_dir, "registrations"))
    return focus_brands_by_month(
        partial_count_by(vehicles, "month_start", labels=["marque"]), study
    )


def _build_market_and_company_series(registrations: DataFrame) -> DataFrame:
    """Build monthly new-vehicle series for the whole market and for each company, in long format."""
    counts = count_by(new_vehicles(registrations), "societe", "month_start")
    stack_expr = f"stack(2, 'market', '{FILTER_ALL}', 'societe', societe) AS (series_kind, series_name)"
    series = counts.selectExpr(stack_expr, "month_start", "ventes").filter(
        "series_name IS NOT NULL"
    )
    return sum_by(series, *SERIES_KEYS, "month_start")


def flag_outlier_months(monthly: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Add outlier fences and an outlier flag to each month of each series."""
    return with_outlier_flag(monthly, "ventes", series_window(keys, "month_start"))


def find_missing_months(monthly: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Return the months missing within each series' date range, setting ``whole_year`` if their year has no data."""
    is_year_missing = (
        count("ventes").over(Window.partitionBy(*keys, year("month_start"))) == 0
    )
    return (
        fill_missing_months(monthly, keys)
        .withColumn("whole_year", is_year_missing)
        .filter("ventes IS NULL")
        .drop("ventes")
    )


def monthly_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag months with unusually low or high volume for the market and for each company."""
    return flag_outlier_months(
        _build_market_and_company_series(read_table(spark, data_dir, "registrations")),
        SERIES_KEYS,
    )


def missing_months(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find months in which the market or a company has no new vehicles, which suggests missing source data."""
    return find_missing_months(
        _build_market_and_company_series(read_table(spark, data_dir, "registrations")),
        SERIES_KEYS,
    )
