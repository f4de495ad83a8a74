"""Resolve each registration's market type from the highest-priority source available."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, isnull, lit, upper, when

from platemart.functions.markets import market_of
from platemart.functions.text import code_key
from platemart.operators.lookups import Lookup
from platemart.operators.picking import get_first_row_per_key
from platemart.sources.tables import read_table

OTHER_MARKET = "AUTRE"

# Keywords in a vehicle's declared usage that identify its market.
UTILITY_USAGE_PATTERN = "UTILIT|CAMION|REMORQ|FOURG"
PASSENGER_USAGE_PATTERN = "PARTICUL"


def build_genre_lookup(genre_markets: DataFrame) -> Lookup:
    """Build a lookup from vehicle category code to market label, keeping the first entry per code."""
    entries = genre_markets.select(
        code_key("cd_genre_num").alias("code"), "entry_id", "march_type"
    )
    return Lookup(
        get_first_row_per_key(entries, ["code"], ["entry_id"]).drop("entry_id"), "code"
    )


def with_market_type(
    df: DataFrame, genre_lookup: Lookup, counts: DataFrame | None = None
) -> DataFrame:
    """Add ``type_marche`` and ``label_source``, using the row's label, then its vehicle category, then its usage."""
    usage = upper("usage_veh")
    candidates = {
        "march": col("march"),
        "genre": col("march_type"),
        "usage": when(usage.rlike(UTILITY_USAGE_PATTERN), "VU").when(
            usage.rlike(PASSENGER_USAGE_PATTERN), "VP"
        ),
        "default": lit(OTHER_MARKET),
    }
    market = coalesce(
        market_of("evidence"),
        when(upper("evidence").contains(OTHER_MARKET), OTHER_MARKET),
    )
    source = coalesce(
        *(when(value.isNotNull(), name) for name, value in candidates.items())
    )
    return (
        genre_lookup.attach(
            df, when(isnull("march"), code_key("cd_genre")), counts=counts
        )
        .withColumns(
            {"evidence": coalesce(*candidates.values()), "label_source": source}
        )
        .withColumn("type_marche", market)
        .drop("march_type", "evidence")
    )


def market_type_resolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each registration's market from its label, falling back to vehicle category and then declared usage."""
    genre_lookup = build_genre_lookup(read_table(spark, data_dir, "genre_markets"))
    resolved_df = with_market_type(
        read_table(spark, data_dir, "registrations"), genre_lookup
    )
    return resolved_df.select("reg_id", "type_marche", "label_source")
