"""KPIs and sales breakdowns for the market dashboard."""

from collections.abc import Sequence
from functools import reduce
from itertools import product
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    when,
)

from platemart.functions.dates import in_years
from platemart.functions.formats import compact_text
from platemart.functions.numeric import percent
from platemart.functions.text import label
from platemart.operators.lookups import Lookup
from platemart.operators.picking import weighted_mode
from platemart.operators.ranking import rank_with_shares
from platemart.operators.sales import (
    TYPE_CODE_COLUMN,
    sales,
    sum_by,
    sum_where,
    partial_count_by,
    partial_count_by_dimension,
)
from platemart.plans.enrichment.brands import continents, with_continent
from platemart.plans.enrichment.segments import with_segment_labels
from platemart.settings import DEFAULT_STUDY, FILTER_ALL, MARKETS, Study
from platemart.sources.literals import create_literal_df
from platemart.sources.tables import read_table, read_tables

CONTINENTS = ("AFRIQUE", "AMÉRIQUE", "ASIE", "EUROPE")
BREAKDOWNS = ("marche", "marque", "ville", "energie", "continent", "segment")
FILTERS = ("year_filter", "market_filter", "continent_filter")


def _recent_years_label(study: Study) -> str:
    return f"{study.validation_year}-{study.test_year}"


def build_filter_combinations(spark: SparkSession, study: Study) -> DataFrame:
    """Return every combination of the year, market and continent filter values."""
    combinations = product(
        (FILTER_ALL, _recent_years_label(study)),
        (FILTER_ALL, *MARKETS),
        (FILTER_ALL, *CONTINENTS),
    )
    return create_literal_df(
        spark, combinations, ", ".join(f"{name} string" for name in FILTERS)
    )


def explode_by_filters(counts: DataFrame, study: Study) -> DataFrame:
    """Explode each row into one row per matching filter combination, at most eight."""
    filter_values = (
        when(
            F.year("month_start").isin(study.validation_year, study.test_year),
            _recent_years_label(study),
        ),
        col("marche"),
        when(col("continent").isin(*CONTINENTS), col("continent")),
    )
    for name, value in zip(FILTERS, filter_values):
        counts = counts.withColumn(
            name, explode(array_compact(array(lit(FILTER_ALL), value)))
        )
    return counts


def dashboard_market_kpis(
    spark: SparkSession, data_dir: str, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Compute total sales, brand count, peak month and passenger vehicle share for each filter combination."""
    counts = partial_count_by(
        sales(read_table(spark, data_dir, "registrations")),
        "month_start",
        "marche",
        labels=["marque"],
    )
    exploded = explode_by_filters(
        with_continent(counts, read_table(spark, data_dir, "brand_origins")), study
    )
    month_and_brand_totals = exploded.groupingSets(
        [(*FILTERS, "month_start"), (*FILTERS, "marque")],
        *FILTERS,
        "month_start",
        "marque",
    ).agg(F.sum("ventes").alias("ventes"), sum_where("marche = 'VP'").alias("vp"))

    def vp_pct(condition: str, default: float | None = None) -> Column:
        return percent(
            f"sum(vp) FILTER (WHERE {condition})", sum_where(condition), default
        )

    is_month_row = "month_start IS NOT NULL"
    is_current_year, is_previous_year = (
        f"year(month_start) = {year}"
        for year in (study.test_year, study.validation_year)
    )
    kpis = (
        month_and_brand_totals.unionByName(
            build_filter_combinations(spark, study), allowMissingColumns=True
        )
        .groupBy(*FILTERS)
        .agg(
            sum_where(is_month_row).alias("total"),
            count("marque").alias("n_brands"),
            weighted_mode("month_start", "ventes").alias("peak_month"),
            expr(f"max(ventes) FILTER (WHERE {is_month_row}) AS peak_sales"),
            vp_pct(is_month_row).alias("vp_pct"),
            (vp_pct(is_current_year, 0) - vp_pct(is_previous_year, 0)).alias(
                "vp_delta_points"
            ),
        )
    )
    grand_total = greatest(F.max("total").over(Window.partitionBy()), lit(1))
    return kpis.select(
        *FILTERS,
        "total",
        compact_text("total").alias("total_text"),
        (percent("total", grand_total) - 100).alias("vs_base_pct"),
        "n_brands",
        "peak_month",
        "peak_sales",
        "vp_pct",
        "vp_delta_points",
    )


def filter_sales(
    sales_df: DataFrame, years: Sequence[int], market: str, continent: str
) -> DataFrame:
    """Filter sales by year, market and continent. Empty ``years`` or a value of ``Tous`` disables that filter."""
    if years:
        sales_df = sales_df.filter(
            reduce(or_, (in_years("datv", year) for year in years))
        )
    if market != FILTER_ALL:
        if market.upper() not in MARKETS:
            raise ValueError(
                f"unknown market {market!r}; choose from {', '.join((FILTER_ALL, *MARKETS))}"
            )
        sales_df = sales_df.filter(col("marche") == market.upper())
    return (
        sales_df
        if continent == FILTER_ALL
        else sales_df.filter(col("continent") == continent.upper())
    )


def selection_breakdown(
    spark: SparkSession,
    data_dir: str,
    years: Sequence[int] = (),
    market: str = FILTER_ALL,
    continent: str = FILTER_ALL,
) -> DataFrame:
    """Rank markets, brands, cities, fuel types, continents and segments by sales under the given filters."""
    registrations, brand_origins, type_codes = read_tables(
        spark, data_dir, "registrations", "brand_origins", "type_codes"
    )
    sales_df = Lookup(continents(brand_origins), "marque").attach(
        sales(registrations), label("marque")
    )
    # Aggregate by type code before resolving segments, so the large lookup is never joined to row-level data.
    filtered = filter_sales(sales_df, years, market, continent).withColumnRenamed(
        TYPE_CODE_COLUMN, "segment"
    )
    counts = partial_count_by_dimension(filtered, BREAKDOWNS)
    is_type_code = col("dimension") == "segment"
    segmented = with_segment_labels(
        counts.withColumn(TYPE_CODE_COLUMN, when(is_type_code, col("label"))),
        type_codes,
    )
    resolved_label = (
        when(is_type_code, label("segment")).otherwise(col("label")).alias("label")
    )
    ranked = rank_with_shares(
        sum_by(segmented, "dimension", resolved_label), "label", ["dimension"]
    )
    return ranked.select("dimension", "rank_no", "label", "ventes", "share_pct")
