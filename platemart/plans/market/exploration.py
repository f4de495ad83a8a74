"""Exploratory analysis of the new-vehicle market."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from platemart.functions.markets import is_new_vehicle
from platemart.functions.numeric import percent_change
from platemart.functions.text import category, label
from platemart.operators.picking import weighted_mode
from platemart.operators.ranking import rank_with_shares, with_share
from platemart.operators.sales import (
    count_by,
    new_vehicles,
    sum_by,
    sum_where,
    with_dimensions,
)
from platemart.operators.volumes import vehicle_count
from platemart.plans.enrichment.brands import with_continent
from platemart.plans.enrichment.market_types import OTHER_MARKET
from platemart.plans.enrichment.segments import SEGMENT_LEVELS, with_segment_labels
from platemart.plans.market.rankings import (
    aggregate_by_segment_level,
    get_top_groups,
    shares_by_continent,
    with_group,
)
from platemart.plans.market.volumes import (
    find_missing_months,
    focus_brands_by_month,
    aggregate_new_vs_used,
    flag_outlier_months,
    seasonality,
    compute_yearly_trend,
)
from platemart.session import run_concurrently
from platemart.settings import (
    DEFAULT_STUDY,
    FILTER_ALL,
    NEW_VEHICLE_CODE,
    USED_VEHICLE_CODE,
    Study,
)
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_checked
from platemart.sources.workspace import materialize

log = logging.getLogger(__name__)

REQUIRED_COLUMNS = ("datv", "im_ri", "march", "marque", "cd_typ_cons")


def _build_market_cube(registrations: DataFrame, *extra_dimensions: str) -> DataFrame:
    """Aggregate registrations in one pass into the cube from which most report tables are rolled up."""
    grouped = with_dimensions(registrations).groupBy(
        "month_start", "annee", "im_ri", "marche", "marque", *extra_dimensions
    )
    date_bounds = F.min("datv").alias("first_day"), F.max("datv").alias("last_day")
    return materialize(
        grouped.agg(vehicle_count(registrations).alias("ventes"), *date_bounds)
    )


def _compute_key_metrics(cube: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Compute a single row of key metrics from the cube and the published tables."""
    growth = percent_change("max_by(total, annee)", "min_by(total, annee)")
    metric_dfs = [
        cube.select(
            sum_where("true").alias("n_rows"),
            sum_where(f"im_ri = {NEW_VEHICLE_CODE}").alias("n_new"),
            sum_where(f"im_ri = {USED_VEHICLE_CODE}").alias("n_used"),
            expr(
                f"min(first_day) FILTER (WHERE im_ri = {NEW_VEHICLE_CODE}) AS first_day"
            ),
            expr(
                f"max(last_day) FILTER (WHERE im_ri = {NEW_VEHICLE_CODE}) AS last_day"
            ),
        ),
        tables["brands"].selectExpr(
            "count(*) AS n_brands",
            "min_by(marque, rank_no) AS top_brand",
            "max(share_pct) AS top_brand_pct",
            "sum(share_pct) FILTER (WHERE rank_no <= 3) AS top3_pct",
        ),
        tables["years"].select(when(count("*") > 1, growth).alias("trend_pct")),
        tables["months"].selectExpr(
            "avg(ventes) AS monthly_mean",
            "stddev_samp(ventes) AS monthly_std",
            "min(ventes) AS monthly_min",
            "max(ventes) AS monthly_max",
        ),
        tables["seasonality"]
        .filter(col("marque") == FILTER_ALL)
        .select(
            weighted_mode("mois", "mean_ventes").alias("peak_mois"),
            weighted_mode("mois", "-mean_ventes").alias("low_mois"),
        ),
    ]
    subqueries = {
        f"part{index}": df.select(struct("*")).scalar()
        for index, df in enumerate(metric_dfs[1:])
    }
    return (
        metric_dfs[0]
        .withColumns(subqueries)
        .select(*metric_dfs[0].columns, *(f"{name}.*" for name in subqueries))
    )


def _report_anomalies(
    tables: dict[str, DataFrame], output: OutputFolder, study: Study
) -> None:
    months = tables["months"].select("month_start", "is_outlier").collect()
    missing_months = sorted(
        row.month_start for row in tables["missing_months"].collect()
    )
    missing_years = sorted(
        set(study.history_years) - {row.month_start.year for row in months}
    )
    if missing_months:
        log.warning(
            "no new vehicles in %d months, the first being %s",
            len(missing_months),
            missing_months[0],
        )
    if missing_years:
        log.warning("no new vehicles in the years %s", missing_years)
    outliers = sorted(row.month_start for row in months if row.is_outlier)
    output.report(
        "exploration",
        outlier_months=outliers,
        missing_months=missing_months,
        missing_years=missing_years,
    )


def _publish_study(
    cube: DataFrame,
    segment_counts: DataFrame,
    continent_counts: DataFrame,
    group_counts: DataFrame,
    output: OutputFolder,
    study: Study,
) -> DataFrame:
    """Write the report tables from the cube and from new-vehicle counts by segment, continent and group."""
    new_counts = cube.filter(is_new_vehicle())
    brand_months = new_counts.withColumn("marque", label("marque"))
    monthly = sum_by(new_counts, "month_start")
    tables = output.write_all(
        new_vs_used=aggregate_new_vs_used(cube),
        months=flag_outlier_months(monthly, ()),
        missing_months=find_missing_months(monthly, ()),
        years=compute_yearly_trend(new_counts),
        seasonality=seasonality(brand_months),
        brands=rank_with_shares(sum_by(brand_months, "marque"), "marque"),
        focus_brands=focus_brands_by_month(brand_months, study),
        segments=rank_with_shares(
            aggregate_by_segment_level(segment_counts), "category", ("dimension",)
        ),
        markets=with_share(
            sum_by(new_counts.fillna(OTHER_MARKET, ["marche"]), "marche")
        ),
        continents=shares_by_continent(continent_counts),
        groups=get_top_groups(group_counts),
    )
    key_metrics, _ = run_concurrently(
        output.spark,
        lambda: output.write("key_figures", _compute_key_metrics(cube, tables)),
        lambda: _report_anomalies(tables, output, study),
    )
    return key_metrics


def explore_enriched(
    enriched: DataFrame, output: OutputFolder, study: Study
) -> DataFrame:
    """Publish the report for registrations already enriched with segment, continent and group."""
    cube = _build_market_cube(enriched, *SEGMENT_LEVELS, "continent", "groupe")
    new_counts = cube.filter(is_new_vehicle())
    segment_counts = new_counts.withColumns(
        {level: category(level) for level in SEGMENT_LEVELS}
    )
    return _publish_study(
        cube,
        segment_counts,
        new_counts.withColumn("continent", label("continent")),
        new_counts,
        output,
        study,
    )


def market_exploration_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Publish the new-vehicle market's summary tables, warn about missing periods and return one row of key metrics."""
    registrations = read_checked(spark, data_dir, "registrations", REQUIRED_COLUMNS)
    cube, type_codes, brand_groups, brand_origins = run_concurrently(
        spark,
        lambda: _build_market_cube(registrations),
        lambda: read_checked(spark, data_dir, "type_codes"),
        lambda: read_checked(spark, data_dir, "brand_groups"),
        lambda: read_checked(spark, data_dir, "brand_origins"),
    )
    brand_counts = cube.groupBy("marque").agg(
        F.sum("ventes").alias("n_vehicles"), sum_where(is_new_vehicle()).alias("ventes")
    )
    return _publish_study(
        cube,
        with_segment_labels(
            count_by(new_vehicles(registrations), labels=["cd_typ_cons"]), type_codes
        ),
        with_continent(
            brand_counts.filter("ventes != 0").withColumn("marque", label("marque")),
            brand_origins,
        ),
        with_group(brand_counts, brand_groups),
        OutputFolder(spark, output_dir),
        study,
    )
