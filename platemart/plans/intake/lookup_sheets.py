"""Extract the type-code entries proposed in the segmentation workbooks."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import count, count_if, get

from platemart.functions.text import normalize_key
from platemart.operators.sheets import SHEET_KEYS, parse_titled_sheets
from platemart.plans.intake.yearly_files import is_lookup_file
from platemart.sources.tables import read_table

ENTRY_FIELDS = (
    "cd_typ_cons",
    "marque",
    "modele",
    "segment",
    "sous_segment",
    "modele_pop",
)


def _first_cell() -> Column:
    return get("cells", 0)


def _is_header() -> Column:
    return normalize_key(_first_cell()) == "CD_TYP_CONS"


def extract_proposed_entries(workbook_rows: DataFrame) -> DataFrame:
    """Return the entries below the header of each segmentation sheet, with their ``row_id`` and sheet keys."""
    return parse_titled_sheets(
        workbook_rows.filter(is_lookup_file()),
        _is_header(),
        _first_cell() != "",
        ENTRY_FIELDS,
    )


def find_headerless_sheets(workbook_rows: DataFrame) -> DataFrame:
    """Return the segmentation sheets that have no header, and therefore no entries, with their ``n_rows``."""
    rows_by_sheet = workbook_rows.filter(is_lookup_file()).groupBy(*SHEET_KEYS)
    sheet_counts = rows_by_sheet.agg(
        count("*").alias("n_rows"), count_if(_is_header()).alias("n_headers")
    )
    return sheet_counts.filter("n_headers = 0").drop("n_headers")


def titled_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the proposed type-code entries, regardless of each sheet's title rows and column order.

    A sheet's header starts with ``CD_TYP_CONS``. Rows with an empty first cell are skipped.
    """
    return extract_proposed_entries(read_table(spark, data_dir, "workbook_rows"))
