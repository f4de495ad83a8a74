"""Infer the column types of each uploaded sheet from a full scan of its values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, lit, posexplode

from platemart.functions.text import identifier
from platemart.operators.inference import count_type_matches, with_inferred_types
from platemart.operators.sheets import (
    SHEET_KEYS,
    extract_data_rows,
    extract_sheet_headers,
)
from platemart.plans.intake.appending import load_upload_rows
from platemart.plans.intake.yearly_files import DATE_HEADER_PATTERN
from platemart.sources.workspace import materialize

# Matches the normalized headers of the registration date and the date of first use.
DATE_COLUMN_PATTERN = f"{DATE_HEADER_PATTERN}|^DMC$"


def column_types(rows: DataFrame, date_headers: str = DATE_COLUMN_PATTERN) -> DataFrame:
    """Return the ``raw_name`` and the statistics from :func:`with_inferred_types` per sheet and ``col_no``.

    A column is parsed as dates if its normalized header matches ``date_headers``. Cells beyond the last header become
    unnamed columns. All sheets are processed in one scan regardless of layout, and only their counts are shuffled.
    """
    column_keys = [*SHEET_KEYS, "offset"]
    headers = materialize(extract_sheet_headers(rows))
    data_rows = extract_data_rows(
        rows, headers.withColumn("positions", array(lit(-1))), [], keep=["cells"]
    )
    match_counts = count_type_matches(
        data_rows.select(
            "row_id", *SHEET_KEYS, posexplode("cells").alias("offset", "text")
        ),
        column_keys,
    )
    column_stats = headers.select(
        *SHEET_KEYS, posexplode("header").alias("offset", "raw_name")
    ).join(match_counts, column_keys, "full")
    inferred_types = with_inferred_types(
        column_stats, identifier("raw_name").rlike(date_headers)
    )
    return inferred_types.withColumn("offset", col("offset") + 1).withColumnRenamed(
        "offset", "col_no"
    )


def sheet_column_types(
    spark: SparkSession,
    data_dir: str,
    upload_dir: str | None = None,
    separator: str = ",",
    date_headers: str = DATE_COLUMN_PATTERN,
) -> DataFrame:
    """Infer the type of every column in every sheet, and report values that fail to parse in numeric or date columns.

    Reads the CSV files in ``upload_dir`` if given, otherwise the yearly files in ``data_dir``.
    """
    return column_types(
        load_upload_rows(spark, data_dir, upload_dir, separator), date_headers
    )
