"""Ingest and clean the local offices' yearly registration files, whose schemas vary from file to file."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    expr,
    lit,
    nullif,
    posexplode,
    row_number,
    transform,
    when,
)

from platemart.errors import InputError
from platemart.functions.dates import period_columns
from platemart.functions.parsing import parse_code, parse_date, parse_number
from platemart.functions.text import identifier
from platemart.operators.numbering import with_row_number
from platemart.operators.sheets import (
    SHEET_KEYS,
    extract_data_rows,
    extract_sheet_headers,
    resolve_sheet_layouts,
)
from platemart.session import run_concurrently
from platemart.settings import DEFAULT_STUDY, Study
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import REGISTRATION_SCHEMA, read_checked, read_table
from platemart.sources.workspace import materialize, stage

log = logging.getLogger(__name__)

# Fields of the registrations table. Only these are extracted, which excludes pivot, unnamed and chassis columns.
FIELDS = tuple(name for name in REGISTRATION_SCHEMA if name != "reg_id")

# Normalized headers that map to a differently named field, and the variants of the registration date header.
RENAMED_HEADERS = {"POSITIONS": "GPS_COORDS", "DMC": "DATE_MEC", "SOCIT": "SOCIETE"}
DATE_HEADER_PATTERN = "DATV|DAT_V|DATE_V"
_FIELD_TO_HEADER = {
    final.lower(): header for header, final in RENAMED_HEADERS.items()
} | {"usage_veh": "USAGE"}

# Normalized headers of pivot table artifacts, duplicate columns and chassis numbers.
DISCARDED_HEADERS = (
    *(f"VENTES_{year}" for year in range(2019, 2026)),
    "TOUS",
    "TOTAL",
    "MOIS",
    "MOIS_11",
    "DAT1",
    "MARQUE1",
    "MARQUE_1",
    "DMC1",
    "DAT_IMMATR",
    "CHA",
    "SSIS",
    "CHASSIS",
    "MODLES",
    "MODLE_POPULAIRE",
)
UNNAMED_PREFIX = "UNNAMED_"


def is_lookup_file() -> Column:
    """Return a predicate matching rows from type code lookup workbooks, which contain no registrations."""
    return col("file_name").rlike("(?i)segmentation")


def filter_yearly_rows(workbook_rows: DataFrame) -> DataFrame:
    """Keep only the rows from yearly registration files."""
    return workbook_rows.filter(~is_lookup_file())


def resolve_yearly_layouts(headers: DataFrame) -> DataFrame:
    """Resolve the field positions for each sheet header, marking it ``usable`` if it has a date column."""
    normalized_names = transform(
        transform("header", lambda cell: identifier(cell)),
        lambda name: when(name.rlike(DATE_HEADER_PATTERN), "DATV").otherwise(name),
    )
    expected_headers = [_FIELD_TO_HEADER.get(field, field.upper()) for field in FIELDS]
    layouts = resolve_sheet_layouts(headers, normalized_names, expected_headers)
    return materialize(
        layouts.withColumn("usable", col("positions")[FIELDS.index("datv")] >= 0)
    )


def dedup_key_columns() -> list[Column]:
    """Return the deduplication key columns, treating empty strings as null."""
    return [expr(f"nullif({field}, '') AS {field}") for field in FIELDS]


def deduplicate_rows(rows: DataFrame, layouts: DataFrame) -> DataFrame:
    """Deduplicate rows on their raw values, keeping the first occurrence's ``row_id`` and sheet (``header_id``)."""
    data_rows = extract_data_rows(rows, layouts, FIELDS)
    return data_rows.groupBy(*dedup_key_columns()).agg(
        expr("min(row_id) AS row_id"), expr("min_by(header_id, row_id) AS header_id")
    )


def parse_rows(raw_rows: DataFrame) -> DataFrame:
    """Keep rows with a valid registration date, parse their numeric fields and add the period columns."""
    numeric_columns = {
        field: parse_number(field)
        for field in FIELDS
        if REGISTRATION_SCHEMA[field] == "double"
    }
    parsed = raw_rows.withColumns(
        {"datv": parse_date("datv"), **numeric_columns}
    ).filter("datv IS NOT NULL")
    return parsed.withColumns(period_columns("datv"))


def to_register_schema(cleaned: DataFrame, *extra_columns: str) -> DataFrame:
    """Conform cleaned rows to the schema of the registrations table, also keeping ``extra_columns``."""
    parsed = cleaned.withColumns(
        {"im_ri": parse_code("im_ri"), "date_mec": parse_date("date_mec")}
    )
    return parsed.select(*REGISTRATION_SCHEMA, *extra_columns)


def skipped_sheets(layouts: DataFrame) -> DataFrame:
    """Return the sheets that are skipped because they have no date column."""
    return layouts.filter("NOT usable").select(*SHEET_KEYS, "n_rows")


def publish_cleaned(
    workbook_rows: DataFrame, output: OutputFolder, study: Study = DEFAULT_STUDY
) -> DataFrame:
    """Write ``cleaned_registrations`` and ``skipped_sheets``, and report counts of skipped sheets and dropped rows."""
    rows = filter_yearly_rows(workbook_rows)
    layouts = resolve_yearly_layouts(extract_sheet_headers(rows))
    n_sheets, n_skipped, n_read = layouts.selectExpr(
        "count(*)",
        "count_if(NOT usable)",
        "coalesce(sum(n_rows) FILTER (WHERE usable), 0)",
    ).first()
    if not n_sheets:
        raise InputError("there is no yearly registration file among the workbooks")
    if n_skipped:
        log.warning(
            "%d sheets have no usable header; they are listed in skipped_sheets",
            n_skipped,
        )

    deduplicated = stage(deduplicate_rows(rows, layouts.filter("usable")))
    numbered = with_row_number(parse_rows(deduplicated), "row_id", "reg_id").select(
        *REGISTRATION_SCHEMA, "annee", "mois", "annee_mois"
    )
    cleaned, _, rows_per_year = run_concurrently(
        output.spark,
        lambda: output.write("cleaned_registrations", numbered),
        lambda: output.write("skipped_sheets", skipped_sheets(layouts)),
        lambda: dict(
            deduplicated.groupBy(F.year(parse_date("datv"))).count().collect()
        ),
    )

    n_distinct = sum(rows_per_year.values())
    n_undated = rows_per_year.get(None, 0)
    empty_years = [year for year in study.history_years if year not in rows_per_year]
    if empty_years:
        log.warning("no registrations for the years %s", empty_years)
    output.report(
        "cleaning",
        sheets=n_sheets,
        skipped_sheets=n_skipped,
        rows_read=n_read,
        repeated_rows=n_read - n_distinct,
        undated_rows=n_undated,
        kept_rows=n_distinct - n_undated,
        empty_years=empty_years,
    )
    return cleaned


def clean_yearly_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    study: Study = DEFAULT_STUDY,
) -> DataFrame:
    """Combine the yearly files into one typed table without duplicate or undated rows, numbered in read order."""
    return publish_cleaned(
        read_checked(spark, data_dir, "workbook_rows"),
        OutputFolder(spark, output_dir),
        study,
    )


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each yearly sheet's row count into duplicate, undated and kept rows.

    The first occurrence of a row counts as the original, so a re-sent file shows up as duplicates.
    """
    rows = filter_yearly_rows(read_table(spark, data_dir, "workbook_rows"))
    layouts = resolve_yearly_layouts(extract_sheet_headers(rows))
    sheet_stats = (
        deduplicate_rows(rows, layouts)
        .select("header_id", parse_date("datv").alias("day"))
        .groupBy("header_id")
        .agg(
            count("*").alias("n_original"),
            count("day").alias("n_kept"),
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
        )
    )
    return (
        layouts.join(sheet_stats, "header_id", "left")
        .fillna(0, ["n_original", "n_kept"])
        .withColumns(
            {
                "n_repeated": expr("n_rows - n_original"),
                "n_undated": expr("n_original - n_kept"),
            }
        )
        .select(
            *SHEET_KEYS,
            "n_rows",
            "n_repeated",
            "n_undated",
            "n_kept",
            "first_day",
            "last_day",
        )
    )


def header_name_mapping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Show how each source header is normalized, renamed or dropped, to expose schema drift between files."""
    headers = extract_sheet_headers(
        filter_yearly_rows(read_table(spark, data_dir, "workbook_rows"))
    )
    header_cells = headers.select(
        *SHEET_KEYS, posexplode("header").alias("offset", "raw_name")
    )
    base_name = coalesce(
        identifier("raw_name"),
        concat(lit(UNNAMED_PREFIX), col("offset").cast("string")),
    )
    duplicate_index = (
        row_number().over(Window.partitionBy(*SHEET_KEYS, "base").orderBy("offset")) - 1
    )
    normalized = header_cells.withColumn("base", base_name).withColumn(
        "clean_name",
        concat_ws("_", "base", nullif(duplicate_index, lit(0)).cast("string")),
    )

    clean_name = col("clean_name")
    is_retained = ~(
        clean_name.startswith(UNNAMED_PREFIX) | clean_name.isin(*DISCARDED_HEADERS)
    )
    date_offset = F.min(
        when(is_retained & clean_name.rlike(DATE_HEADER_PATTERN), col("offset"))
    ).over(Window.partitionBy(*SHEET_KEYS))
    final_name = when(col("offset") == date_offset, "DATV").when(
        is_retained, clean_name
    )
    return normalized.select(
        *SHEET_KEYS,
        expr("offset + 1 AS col_no"),
        "raw_name",
        clean_name,
        final_name.alias("final_name"),
    ).replace(RENAMED_HEADERS, subset=["final_name"])
