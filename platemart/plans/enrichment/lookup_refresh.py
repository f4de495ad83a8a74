"""Merge proposals from the segmentation sheets into the type-code lookup and report the affected registrations."""

import logging

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, count_if, expr

from platemart.errors import InputError
from platemart.operators.numbering import with_row_number
from platemart.plans.enrichment.segments import SegmentLookups
from platemart.plans.intake.lookup_sheets import (
    find_headerless_sheets,
    extract_proposed_entries,
)
from platemart.session import run_concurrently
from platemart.sources.location import Location
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_checked, read_tables
from platemart.sources.workspace import stage

log = logging.getLogger(__name__)

# Maps each output column of the two-pass lookup to the column holding its pre-refresh value.
_OLD_COLUMN_RENAMES = {
    "segment": "old_segment",
    "sous_segment": "old_sous_segment",
    "matched_pass": "old_pass",
}


def append_proposals(type_codes: DataFrame, proposals: DataFrame) -> DataFrame:
    """Append all ``proposals`` to ``type_codes`` in source order, keeping each ``row_id`` as ``proposal_row_id``."""
    max_entry_id = type_codes.selectExpr("coalesce(max(entry_id), 0)").first()[0]
    numbered_df = with_row_number(stage(proposals), "row_id", "entry_id").withColumn(
        "entry_id", col("entry_id") + max_entry_id
    )
    new_entries = numbered_df.select(
        *type_codes.columns, col("row_id").alias("proposal_row_id")
    )
    return type_codes.unionByName(new_entries, allowMissingColumns=True)


def segment_lookup_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the proposed type-code entries into the lookup, recompute all segments, and return the changed rows.

    Each code keeps its first entry with a segment, so a proposal only applies to a code that had none. However,
    proposals can change whether the lookup's segment levels are detected as swapped. The extended lookup is written
    as ``type_codes`` in ``output_dir``, which must differ from ``data_dir``. The old and new lookups are applied in a
    single scan of the registrations, and ``restated_segments`` is partitioned by ``is_changed``.
    """
    output = OutputFolder(spark, output_dir)
    if output.root.qualified == Location(spark, data_dir).qualified:
        raise InputError(
            "the lookup is not refreshed in place; choose another output folder"
        )
    registrations, sheets, brand_models = read_tables(
        spark, data_dir, "registrations", "workbook_rows", "brand_models"
    )
    type_codes = read_checked(spark, data_dir, "type_codes")

    def refresh_lookups() -> SegmentLookups:
        written_df = output.write(
            "type_codes", append_proposals(type_codes, extract_proposed_entries(sheets))
        )
        return SegmentLookups.prepare(written_df, brand_models, "proposal_row_id")

    old_lookups, new_lookups, n_skipped = run_concurrently(
        spark,
        lambda: SegmentLookups.prepare(type_codes, brand_models),
        refresh_lookups,
        lambda: output.write(
            "skipped_proposal_sheets", find_headerless_sheets(sheets)
        ).count(),
    )
    if n_skipped:
        log.warning(
            "%d segmentation sheets have no header; they are listed in skipped_proposal_sheets",
            n_skipped,
        )

    restated_df = new_lookups.attach(
        old_lookups.attach(registrations).withColumnsRenamed(_OLD_COLUMN_RENAMES)
    )
    restated_df = restated_df.select(
        "reg_id",
        "datv",
        "cd_typ_cons",
        *_OLD_COLUMN_RENAMES.values(),
        *_OLD_COLUMN_RENAMES,
        "proposal_row_id",
    )
    is_changed = expr(
        " OR ".join(f"NOT {new} <=> {old}" for new, old in _OLD_COLUMN_RENAMES.items())
    )
    coverage = Observation()
    coverage_exprs = (
        expr(
            f"100 * avg(int({pass_column} BETWEEN 1 AND {max_pass})) AS {version}_segment_pct_after_{step}"
        )
        for version, pass_column in (("old", "old_pass"), ("new", "matched_pass"))
        for max_pass, step in enumerate(("type_codes", "models"), 1)
    )
    flagged_df = restated_df.withColumn("is_changed", is_changed)
    flagged_df = flagged_df.observe(
        coverage,
        count("*").alias("rows"),
        count_if("is_changed").alias("changed"),
        *coverage_exprs,
    )
    written_df = output.write("restated_segments", flagged_df, ["is_changed"])
    output.report("lookup_refresh", skipped_sheets=n_skipped, **coverage.get)
    return written_df.filter("is_changed").drop("is_changed")
