"""Look up a vehicle's segment (e.g. ``SUV``) and sub-segment (e.g. ``SUV-B``)."""

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    isnull,
    lit,
    when,
)

from platemart.functions.text import category, normalize_key
from platemart.operators.lookups import Lookup
from platemart.operators.picking import get_first_row_per_key
from platemart.operators.sales import filter_valid_labels
from platemart.session import run_concurrently
from platemart.sources.tables import read_table

SEGMENT_LEVELS = ("segment", "sous_segment")

# Prefixes of the broad body style labels.
BODY_STYLE_PATTERN = "SUV|HATCH|BERL|PICK|BREAK|MONO|CROSS|COUPE|CABRIO|ROAD|FOURG|VAN|BUS|CAMION|TRACT|QUAD|MOTO|AUTRE"

# The levels count as swapped when the wrong column's share of detailed or broad labels is higher by over this margin.
DETAIL_MARGIN = Fraction("0.2")
BROAD_MARGIN = Fraction("0.25")


def has_swapped_levels(lookup: DataFrame) -> bool:
    """Return True if ``lookup`` has its detailed labels in ``segment`` and its broad labels in ``sous_segment``."""
    labels = lookup.unpivot([], SEGMENT_LEVELS, "level", "text").select(
        "level", normalize_key("text").alias("text")
    )
    level_counts = (
        labels.filter("text != ''")
        .groupBy("level")
        .agg(
            count("*"),
            count_if(col("text").rlike(f"^(?:{BODY_STYLE_PATTERN})")),
            count_if(col("text").contains("-")),
        )
    )
    broad_share_diff = Fraction(0)
    detailed_share_diff = Fraction(0)
    for level, n_values, n_broad, n_detailed in level_counts.collect():
        sign = 1 if level == "sous_segment" else -1
        broad_share_diff += sign * Fraction(n_broad, n_values)
        detailed_share_diff += sign * Fraction(n_detailed, n_values)
    return broad_share_diff > BROAD_MARGIN or (
        broad_share_diff >= 0 and detailed_share_diff < -DETAIL_MARGIN
    )


def repair_hierarchy(lookup: DataFrame) -> DataFrame:
    """Swap the two segment columns of ``lookup`` if they are reversed, and add a ``swapped`` flag."""
    swapped = has_swapped_levels(lookup)
    source_columns = reversed(SEGMENT_LEVELS) if swapped else SEGMENT_LEVELS
    return lookup.withColumns(
        {**dict(zip(SEGMENT_LEVELS, map(col, source_columns))), "swapped": lit(swapped)}
    )


def deduplicate_type_codes(type_codes: DataFrame) -> DataFrame:
    """Keep one row per type code: the first with a segment, or the first overall if none has one."""
    entries = type_codes.filter("cd_typ_cons IS NOT NULL").withColumn(
        "cd_typ_cons", normalize_key("cd_typ_cons")
    )
    return get_first_row_per_key(
        entries, ["cd_typ_cons"], [isnull("segment"), "entry_id"], n_entries=count("*")
    )


def _segments_by_code(type_codes: DataFrame, *extra_columns: str) -> DataFrame:
    entries = type_codes.filter("segment IS NOT NULL").select(
        "cd_typ_cons", "entry_id", *SEGMENT_LEVELS, *extra_columns
    )
    return deduplicate_type_codes(entries).select(
        "cd_typ_cons", *SEGMENT_LEVELS, *extra_columns
    )


def with_segment_labels(counts: DataFrame, type_codes: DataFrame) -> DataFrame:
    """Join segment and sub-segment labels onto counts keyed by normalized type code, defaulting to ``UNKNOWN``."""
    joined_df = counts.join(_segments_by_code(type_codes), "cd_typ_cons", "left")
    return joined_df.withColumns({level: category(level) for level in SEGMENT_LEVELS})


def build_segment_label_lookup(type_codes: DataFrame) -> Lookup:
    """Build a lookup from valid type code to segment, for use on unaggregated rows."""
    return Lookup(
        _segments_by_code(filter_valid_labels(type_codes, "cd_typ_cons")).drop(
            "sous_segment"
        ),
        "cd_typ_cons",
    )


@dataclass(frozen=True)
class SegmentLookups:
    """Segment lookup by type code, with a fallback lookup by brand and model for unmatched codes."""

    by_code: Lookup
    by_model: Lookup

    @classmethod
    def prepare(
        cls, type_codes: DataFrame, brand_models: DataFrame, *extra_columns: str
    ) -> "SegmentLookups":
        """Build both lookups. ``extra_columns`` are additional ``type_codes`` columns to add to rows matched by code."""

        def build_code_lookup() -> Lookup:
            entries = _segments_by_code(repair_hierarchy(type_codes), *extra_columns)
            return Lookup(
                entries.toDF(
                    "code", "code_segment", "code_sous_segment", *extra_columns
                ),
                "code",
            )

        def build_model_lookup() -> Lookup:
            keys = [
                normalize_key("marque").alias("brand"),
                normalize_key("modele").alias("model"),
            ]
            entries = repair_hierarchy(brand_models).select(
                *keys, "entry_id", *SEGMENT_LEVELS
            )
            return Lookup(
                get_first_row_per_key(entries, ["brand", "model"], ["entry_id"]).drop(
                    "entry_id"
                ),
                "brand",
                "model",
            )

        return cls(
            *run_concurrently(
                type_codes.sparkSession, build_code_lookup, build_model_lookup
            )
        )

    def attach(self, df: DataFrame, counts: DataFrame | None = None) -> DataFrame:
        """Add both segment levels from the same entry, and ``matched_pass`` (1: by code, 2: by model, 0: unmatched)."""
        is_code_unmatched = isnull("code_segment")
        model_keys = (
            when(is_code_unmatched, normalize_key(name))
            for name in ("marque", "typ_com")
        )
        df = self.by_code.attach(df, normalize_key("cd_typ_cons"), counts=counts)
        counts = counts and self.by_code.attach(counts, normalize_key("cd_typ_cons"))
        df = self.by_model.attach(df, *model_keys, counts=counts)
        return df.withColumns(
            {
                **{level: coalesce(f"code_{level}", level) for level in SEGMENT_LEVELS},
                "matched_pass": when(~is_code_unmatched, 1)
                .when(isnotnull("segment"), 2)
                .otherwise(0),
            }
        ).drop("code_segment", "code_sous_segment")


def read_segment_lookups(spark: SparkSession, folder: str) -> SegmentLookups:
    """Build the segment lookups from the tables in ``folder``."""
    return SegmentLookups.prepare(
        read_table(spark, folder, "type_codes"),
        read_table(spark, folder, "brand_models"),
    )


def master_type_code_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the combined type-code sheets to one entry per code, preferring entries that have a segment."""
    return deduplicate_type_codes(
        read_table(spark, data_dir, "type_codes").drop("sheet_name")
    )


def segment_hierarchy_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the union of both segment lookups with any swapped segment and sub-segment columns corrected."""

    def read_and_repair(table_name: str) -> DataFrame:
        lookup = repair_hierarchy(read_table(spark, data_dir, table_name))
        return lookup.select(
            lit(table_name).alias("lookup_name"), "entry_id", *SEGMENT_LEVELS, "swapped"
        )

    by_code, by_model = run_concurrently(
        spark,
        lambda: read_and_repair("type_codes"),
        lambda: read_and_repair("brand_models"),
    )
    return by_code.unionByName(by_model)


def segment_two_pass_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each registration's segment by type code, falling back to brand and model."""
    resolved_df = read_segment_lookups(spark, data_dir).attach(
        read_table(spark, data_dir, "registrations")
    )
    return resolved_df.select("reg_id", *SEGMENT_LEVELS, "matched_pass")
