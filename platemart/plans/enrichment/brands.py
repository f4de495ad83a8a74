"""Enrich brands with their parent group, distributor and origin."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat, expr, lit, nullif, when

from platemart.functions.text import (
    WHITESPACE_PATTERN,
    identifier,
    label,
    normalize_key,
)
from platemart.operators.lookups import Lookup
from platemart.operators.picking import get_first_row_per_key
from platemart.operators.statistics import count_rows_by
from platemart.sources.tables import read_tables

GROUP_COLUMNS = ("groupe", "distributeur")
ORIGIN_COLUMNS = ("pays_dorigine", "continent")

# Generic placeholder values that do not identify a real group.
GENERIC_GROUPS = ("DIVERS", "DIVER", "DIVERS.")


def get_first_entry_per_brand(lookup_df: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by normalised brand key, keeping ``columns`` from the row with the lowest ``entry_id``."""
    entries = lookup_df.filter("marque IS NOT NULL").select(
        normalize_key("marque").alias("brand"), "entry_id", *columns
    )
    return get_first_row_per_key(entries, ["brand"], ["entry_id"]).drop("entry_id")


def continents(brand_origins: DataFrame) -> DataFrame:
    """Return the ``continent`` label from the first entry per ``marque``, even if that entry has no continent."""
    origins = get_first_entry_per_brand(brand_origins, "continent")
    return origins.select(
        col("brand").alias("marque"), label("continent").alias("continent")
    )


def with_continent(counts: DataFrame, brand_origins: DataFrame) -> DataFrame:
    """Add the ``continent`` label to counts keyed by brand label."""
    return counts.join(continents(brand_origins), "marque", "left")


def resolve_generic_groups(brand_groups: DataFrame, brand_rows: DataFrame) -> DataFrame:
    """Return the group and distributor per brand, replacing generic groups with a specific one, or null if there is none.

    The replacement is the specific group with the most vehicles at the same distributor. ``brand_rows`` provides
    ``n_vehicles`` per ``marque``.
    """
    weights = brand_rows.groupBy(normalize_key("marque").alias("brand")).agg(
        F.sum("n_vehicles").alias("n_vehicles")
    )
    is_generic = normalize_key("groupe").isin(*GENERIC_GROUPS)
    groups = (
        get_first_entry_per_brand(brand_groups, *GROUP_COLUMNS)
        .join(weights, "brand", "left")
        .repartition("distributeur")
    )
    groups = groups.withColumn(
        "n_vehicles", F.sum("n_vehicles").over(Window.partitionBy(*GROUP_COLUMNS))
    )
    is_eligible = ~is_generic & expr("n_vehicles > 0 AND distributeur IS NOT NULL")
    top_group = F.min(when(is_eligible, expr("struct(-n_vehicles, groupe)"))).over(
        Window.partitionBy("distributeur")
    )
    resolved_df = groups.withColumn(
        "groupe", when(is_generic, top_group["groupe"]).otherwise(col("groupe"))
    )
    return resolved_df.select("brand", *GROUP_COLUMNS)


def with_fallback_group(df: DataFrame) -> DataFrame:
    """Fill null ``groupe`` values with a name derived from the brand."""
    brand_name = coalesce(
        nullif(identifier("marque", f"{WHITESPACE_PATTERN}+"), lit("")), lit("AUTRE")
    )
    return df.withColumn(
        "groupe", coalesce("groupe", concat(lit("GROUPE_"), brand_name))
    )


def brand_lookup(
    brand_groups: DataFrame, brand_origins: DataFrame, brand_rows: DataFrame
) -> Lookup:
    """Build a single lookup of group, distributor and origin, keyed by brand."""
    origins = get_first_entry_per_brand(brand_origins, *ORIGIN_COLUMNS)
    return Lookup(
        resolve_generic_groups(brand_groups, brand_rows).join(origins, "brand", "full"),
        "brand",
    )


def with_brand_details(
    df: DataFrame, brands: Lookup, counts: DataFrame | None = None
) -> DataFrame:
    """Add group, distributor, country and continent. The group is never null or generic."""
    return with_fallback_group(
        brands.attach(df, normalize_key("marque"), counts=counts)
    )


def brand_group_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each registration with group, distributor and origin, replacing generic groups with specific ones."""
    registrations, groups, origins = read_tables(
        spark, data_dir, "registrations", "brand_groups", "brand_origins"
    )
    enriched_df = with_brand_details(
        registrations,
        brand_lookup(groups, origins, count_rows_by(registrations, "marque")),
    )
    return enriched_df.select("reg_id", *GROUP_COLUMNS, *ORIGIN_COLUMNS)
