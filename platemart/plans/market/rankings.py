"""Sales rankings and market shares by brand, city, distributor group, segment and continent."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    desc_nulls_last,
    isnotnull,
    row_number,
    when,
)

from platemart.functions.numeric import percent, percent_change
from platemart.functions.text import normalize_key, without_remark
from platemart.operators.ranking import bucket_top_categories, leaders, with_share
from platemart.operators.sales import (
    count_by,
    filter_valid_labels,
    new_vehicles,
    sales,
    sum_by,
    sum_where,
    partial_count_by,
    partial_count_by_dimension,
)
from platemart.operators.volumes import vehicle_count
from platemart.plans.enrichment.brands import (
    resolve_generic_groups,
    with_continent,
    with_fallback_group,
)
from platemart.plans.enrichment.segments import SEGMENT_LEVELS, with_segment_labels
from platemart.settings import DEFAULT_STUDY, NEW_VEHICLE_CODE, Study
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_table
from platemart.sources.workspace import materialize


def top_brands_and_cities(
    spark: SparkSession, data_dir: str, top_n: int = 15
) -> DataFrame:
    """Rank the top brands and cities by sales, with a cumulative share to show market concentration."""
    counts = partial_count_by_dimension(
        sales(read_table(spark, data_dir, "registrations")), ["marque", "ville"]
    )
    ranked = leaders(counts, "label", top_n, within=["dimension"])
    cumulative_share = F.sum("share_pct").over(
        Window.partitionBy("dimension").orderBy("rank_no")
    )
    return ranked.select(
        "dimension",
        "rank_no",
        "label",
        "ventes",
        "share_pct",
        cumulative_share.alias("cumulative_pct"),
    )


def get_top_groups(counts: DataFrame, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` groups with their display names, from counts by ``groupe``."""
    ranked = leaders(counts.filter("ventes != 0"), "groupe", top_n)
    return ranked.select(
        "rank_no",
        "groupe",
        without_remark("groupe").alias("short_name"),
        "ventes",
        "share_pct",
    )


def with_group(brand_counts: DataFrame, brand_groups: DataFrame) -> DataFrame:
    """Add ``groupe`` to ``brand_counts``, whose ``n_vehicles`` must count all registrations per raw ``marque``."""
    groups = resolve_generic_groups(brand_groups, brand_counts)
    return with_fallback_group(
        brand_counts.withColumn("brand", normalize_key("marque")).join(
            groups, "brand", "left"
        )
    )


def top_groups(spark: SparkSession, data_dir: str, top_n: int = 10) -> DataFrame:
    """Rank the top distributor groups by new-vehicle count."""
    registrations = read_table(spark, data_dir, "registrations")
    brand_counts = registrations.groupBy("marque").agg(
        vehicle_count(registrations).alias("n_vehicles"),
        vehicle_count(registrations, f"im_ri = {NEW_VEHICLE_CODE}").alias("ventes"),
    )
    return get_top_groups(
        with_group(
            materialize(brand_counts), read_table(spark, data_dir, "brand_groups")
        ),
        top_n,
    )


def aggregate_by_segment_level(counts: DataFrame, *keys: str) -> DataFrame:
    """Unpivot the segment and sub-segment columns, then sum sales by ``dimension``, ``category`` and ``keys``."""
    return sum_by(
        counts.unpivot([*keys, "ventes"], SEGMENT_LEVELS, "dimension", "category"),
        "dimension",
        "category",
        *keys,
    )


def segment_mix(spark: SparkSession, data_dir: str, max_slices: int = 6) -> DataFrame:
    """Compute sales shares by segment and by sub-segment, merging the smallest categories into one bucket."""
    code_counts = count_by(
        sales(read_table(spark, data_dir, "registrations")), labels=["cd_typ_cons"]
    )
    category_counts = aggregate_by_segment_level(
        with_segment_labels(code_counts, read_table(spark, data_dir, "type_codes"))
    )
    return with_share(
        bucket_top_categories(category_counts, "category", max_slices, ["dimension"]),
        ["dimension"],
    )


def shares_by_continent(counts: DataFrame) -> DataFrame:
    """Compute each continent's share of the vehicles with a known continent, from counts by ``continent`` label."""
    global_window = Window.partitionBy()
    matched_total = F.sum(when(isnotnull("continent"), col("ventes"))).over(
        global_window
    )
    shares = {
        "share_pct": percent("ventes", matched_total),
        "coverage_pct": percent(matched_total, F.sum("ventes").over(global_window)),
    }
    return (
        sum_by(counts, "continent").withColumns(shares).filter("continent IS NOT NULL")
    )


def continent_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute new-vehicle shares by the brand's continent of origin, along with the lookup's coverage."""
    brand_counts = partial_count_by(
        new_vehicles(read_table(spark, data_dir, "registrations")), labels=["marque"]
    )
    return shares_by_continent(
        with_continent(brand_counts, read_table(spark, data_dir, "brand_origins"))
    )


def aggregate_first_half_city_sales(
    registrations: DataFrame, study: Study, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum January-to-June sales per city for the test year (``current``) and the year before (``previous``)."""
    first_half_filter = " OR ".join(
        f"datv BETWEEN DATE'{year}-01-01' AND DATE'{year}-06-30'"
        for year in (study.validation_year, study.test_year)
    )
    counts = partial_count_by(
        filter_valid_labels(sales(registrations.filter(first_half_filter)), "ville"),
        *keys,
        "annee",
        labels=["ville"],
    )
    city_sales = counts.groupBy(*keys, "ville").agg(
        sum_where(f"annee = {study.test_year}").alias("current"),
        sum_where(f"annee = {study.validation_year}").alias("previous"),
    )
    return city_sales.withColumn(
        "croissance_pct", percent_change("current", "previous")
    )


def city_rank(keys: Sequence[str] = ()) -> Column:
    """Rank the rows of :func:`aggregate_first_half_city_sales` by current sales, then growth, then city name."""
    sort_order = (desc("current"), desc_nulls_last("croissance_pct"), "ville")
    return row_number().over(Window.partitionBy(*keys).orderBy(*sort_order))


def build_city_ranking(registrations: DataFrame, study: Study) -> DataFrame:
    """Build the ``city_watch`` ranking, with each sales column named after its year."""
    column_mapping = {
        "current": f"ventes_s1_{study.test_year}",
        "previous": f"ventes_s1_{study.validation_year}",
    }
    return (
        aggregate_first_half_city_sales(registrations, study)
        .withColumn("rank_no", city_rank())
        .withColumnsRenamed(column_mapping)
    )


def city_watch(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Compare each city's first-half sales year over year and publish the ranking."""
    registrations = read_table(spark, data_dir, "registrations")
    return OutputFolder(spark, output_dir).write(
        "city_watch", build_city_ranking(registrations, study)
    )
