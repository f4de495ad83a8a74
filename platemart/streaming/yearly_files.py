"""Streaming ingestion and cleaning of yearly files."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, current_timestamp

from platemart.functions.dates import month_start
from platemart.functions.text import row_digest
from platemart.operators.sheets import SHEET_KEYS, fetch_header_rows, extract_data_rows
from platemart.plans.intake.yearly_files import (
    FIELDS,
    dedup_key_columns,
    skipped_sheets,
    parse_rows,
    resolve_yearly_layouts,
    filter_yearly_rows,
)
from platemart.streaming.copies import deduplicate_stream
from platemart.streaming.job import StreamJob
from platemart.streaming.state import State

log = logging.getLogger(__name__)

# A re-sent sheet may have different columns. The arrival time is constant within a micro-batch and stable on replay.
_SHEET_ARRIVAL_KEYS = ("arrived_at", *SHEET_KEYS)


def _detect_sheet_layouts(job: StreamJob, staged: DataFrame) -> DataFrame:
    """Return the layout of every sheet so far. Headers are located on narrow columns, then fetched, to avoid a sort."""
    sheets = staged.groupBy(*_SHEET_ARRIVAL_KEYS).agg(
        F.min("row_id").alias("row_id"), count("*").alias("n_rows")
    )
    header_ids = State(sheets, job.checkpoint).rows()
    headers = fetch_header_rows(
        staged, header_ids.withColumn("n_rows", col("n_rows") - 1), _SHEET_ARRIVAL_KEYS
    )
    return resolve_yearly_layouts(job.append("arrived_headers", headers).distinct())


def stream_yearly_file_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append new rows from incoming yearly files to the cleaned table, and update its monthly summary.

    A workbook must arrive within one micro-batch. Each sheet is parsed with the header it arrived with, and the digests
    of all rows seen are kept as deduplication state. Sheets without a usable header are listed in ``skipped_arrivals``.
    """
    job = StreamJob(spark, "intake_months", data_dir, output_dir, files_per_batch)
    incoming = filter_yearly_rows(job.source("workbook_rows")).withColumn(
        "arrived_at", current_timestamp()
    )
    staged = job.land("arrived_rows", incoming)
    layouts = _detect_sheet_layouts(job, staged)
    if n_skipped := job.output.write(
        "skipped_arrivals", skipped_sheets(layouts).distinct()
    ).count():
        log.warning(
            "%d sheets have no usable header; they are listed in skipped_arrivals",
            n_skipped,
        )

    raw_rows = extract_data_rows(staged, layouts, FIELDS, _SHEET_ARRIVAL_KEYS).select(
        *dedup_key_columns()
    )
    new_rows = deduplicate_stream(
        parse_rows(raw_rows.select(row_digest(*FIELDS).alias("digest"), *FIELDS)),
        ["digest"],
    )
    monthly = job.land("cleaned_arrivals", new_rows, ["annee"]).groupBy(
        month_start("datv").alias("month_start")
    )
    monthly = monthly.agg(
        count("*").alias("n_rows"),
        F.min("datv").alias("first_day"),
        F.max("datv").alias("last_day"),
    )
    # The summary's checkpoint is stored inside its source table, so both are rebuilt if that table is lost.
    return job.output.write(
        job.name,
        State(monthly, job.output.table("cleaned_arrivals") / "_summary").rows(),
    )
