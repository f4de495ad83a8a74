"""Import the input tables from spreadsheets saved as CSV."""

import logging
import time
from collections.abc import Sequence
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_intersect,
    arrays_overlap,
    coalesce,
    col,
    concat_ws,
    count,
    current_timestamp,
    expr,
    lit,
    size,
    struct,
    transform,
    upper,
    when,
)

from platemart.errors import InputError
from platemart.functions.parsing import parse_code, parse_date, parse_number
from platemart.operators.deliveries import filter_dated_deliveries, undated
from platemart.operators.numbering import with_row_number
from platemart.operators.sheets import (
    SHEET_KEYS,
    fetch_header_rows,
    normalize_field_names,
    normalize_headers,
    extract_data_rows,
    extract_sheet_headers,
    resolve_sheet_layouts,
)
from platemart.operators.volumes import VOLUME
from platemart.plans.intake.macro import SHEET_COLUMNS
from platemart.plans.intake.uploads import UPLOAD_COLUMNS
from platemart.session import run_concurrently
from platemart.settings import NEW_VEHICLE_CODE
from platemart.sources.csv_files import parse_sheet_rows
from platemart.sources.csv_folder import CsvFolder
from platemart.sources.location import Location
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import SCHEMAS
from platemart.sources.workspace import materialize, stage

log = logging.getLogger(__name__)


class ConvertedTable(NamedTuple):
    """A table in its target schema, plus the source ``records`` with their sheet keys, ``cells`` and ``row_no``.

    ``refused`` lists the rejected sheets, with the reason in ``refusal``. It is None if the converter never rejects.
    """

    table: DataFrame
    records: DataFrame
    refused: DataFrame | None = None


class ImportResult(NamedTuple):
    """The file manifest of a table's folder and the imported ``records``, which is None if there was no data."""

    manifest: DataFrame
    records: DataFrame | None


def _with_row_numbers(rows: DataFrame) -> DataFrame:
    return stage(with_row_number(rows, "row_id", "row_no"))


def _typed(column: str, data_type: str) -> Column:
    parsers = {
        "date": parse_date,
        "int": parse_code,
        "double": lambda name: parse_number(name, decimal_comma=True),
    }
    return parsers.get(data_type, lambda name: col(name).try_cast(data_type))(
        column
    ).alias(column)


def _is_header(fields: Sequence[str]) -> Column:
    """True if a row contains at least two of ``fields``, or a date field and at least one other cell."""
    matches = array_intersect(
        normalize_headers("cells"), lit(normalize_field_names(fields))
    )
    return (size(matches) >= 2) | (
        arrays_overlap(matches, lit(["DATETXT", "ANNEE"])) & (size("cells") >= 2)
    )


def _detect_headers(
    rows: DataFrame, fields: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Return the first header-like row of each sheet, and the sheets rejected for having no header."""
    headers = materialize(extract_sheet_headers(rows.filter(_is_header(fields))))
    headerless_sheets = (
        rows.select(*SHEET_KEYS).distinct().join(headers, [*SHEET_KEYS], "left_anti")
    )
    return headers, headerless_sheets.withColumn("refusal", lit("it has no header"))


def _entries(
    rows: DataFrame, headers: DataFrame, fields: Sequence[str], *extra_columns: str
) -> DataFrame:
    """Return the numbered data rows below ``headers``, with their raw ``cells`` and one column per field."""
    layouts = resolve_sheet_layouts(
        headers, normalize_headers("header"), normalize_field_names(fields)
    )
    return _with_row_numbers(
        extract_data_rows(rows, layouts, fields, keep=["cells", *extra_columns])
    )


def _get_source_fields(name: str) -> list[str]:
    return [column for column in list(SCHEMAS[name])[1:] if column != "sheet_name"]


def _cast_to_schema(records: DataFrame, name: str, *extra_columns: Column) -> DataFrame:
    (id_column, _), *columns = SCHEMAS[name].items()
    return records.select(
        col("row_no").alias(id_column),
        *(_typed(*column) for column in columns),
        *extra_columns,
    )


def workbooks_from_sheets(rows: DataFrame, name: str) -> ConvertedTable:
    """Convert the yearly files without parsing them, keeping their header rows."""
    records = _with_row_numbers(rows)
    return ConvertedTable(
        records.withColumn("row_id", col("row_no")).select(*SCHEMAS[name]), records
    )


def table_from_sheets(rows: DataFrame, name: str) -> ConvertedTable:
    """Build the manually maintained table ``name`` from sheets with arbitrary title rows and column order.

    Ids follow the read order. Missing columns are null, and a sheet without a header is rejected.
    """
    headers, rejected_sheets = _detect_headers(rows, _get_source_fields(name))
    records = _entries(rows, headers, _get_source_fields(name))
    return ConvertedTable(_cast_to_schema(records, name), records, rejected_sheets)


def macro_from_sheets(rows: DataFrame, name: str) -> ConvertedTable:
    """Build the macro table, in which each row also keeps all its cells with their header and position.

    The leftmost header containing ``DATE`` is the date column. If no row names a known column, the header falls back
    to the first row with a word starting with ``DATE``, then to the first row with two cells, so no sheet is rejected.
    """
    fields = _get_source_fields(name)
    is_single_cell = size("cells") < 2
    has_date_label = concat_ws(" ", "cells").rlike(r"(?i)(?<!\p{L})DATE")
    header_id = F.min(
        struct(~_is_header(fields), is_single_cell, ~has_date_label, "row_id")
    )["row_id"]
    headers = fetch_header_rows(
        rows,
        rows.groupBy(*SHEET_KEYS).agg(
            header_id.alias("row_id"), count("*").alias("n_rows")
        ),
    )
    renamed_header = transform(
        "header",
        lambda cell: when(upper(cell).contains("DATE"), "date_txt").otherwise(cell),
    )
    records = _entries(
        rows,
        headers.withColumns({"written": col("header"), "header": renamed_header}),
        fields,
        "written",
    )
    columns_sql = """transform(arrays_zip(written, cells), (cell, place) ->
                   named_struct('position', place + 1, 'header', coalesce(cell.written, ''), 'value', cell.cells))"""
    return ConvertedTable(
        _cast_to_schema(records, name, expr(columns_sql).alias(SHEET_COLUMNS)), records
    )


def vehicles_from_sheets(rows: DataFrame, name: str) -> ConvertedTable:
    """Build the register or the delivery feed from sheets that have all the required upload columns.

    A missing ``im_ri`` defaults to the new-vehicle code. A row's volume is its ``ventes``, 0 if that is not numeric, or
    1 if the sheet has no such column. A missing ``reg_id`` defaults to a negative hash of the file, line and content,
    so re-importing a file adds nothing to a register. Missing delivery fields default to the current time, with ids in
    read order.
    """
    schema = SCHEMAS[name] | {VOLUME: "double"}
    headers, headerless_sheets = _detect_headers(rows, list(schema))
    missing_columns = (
        when(
            ~coalesce(
                array_contains(normalize_headers("header"), normalized_name), lit(False)
            ),
            column,
        )
        for column, normalized_name in zip(
            UPLOAD_COLUMNS, normalize_field_names(UPLOAD_COLUMNS)
        )
    )
    headers = headers.withColumn("lacking", concat_ws(", ", *missing_columns))
    incomplete_sheets = headers.filter("lacking != ''").selectExpr(
        *SHEET_KEYS, "'it lacks columns: ' || lacking AS refusal"
    )
    valid_headers = headers.filter("lacking = ''")
    if valid_headers.isEmpty():
        raise InputError(
            f"no file for {name} has the columns {', '.join(UPLOAD_COLUMNS)}"
        )

    records = _entries(rows, valid_headers, list(schema), "positions")
    id_sql = f"xxhash64(file_name, sheet_name, row_id - header_id, {', '.join(UPLOAD_COLUMNS)}) | (1L << 63) AS own_id"
    defaults = {
        "delivery_id": time.time_ns() + col("row_no"),
        "received_at": current_timestamp(),
        "reg_id": col("own_id"),
        "im_ri": lit(NEW_VEHICLE_CODE),
        VOLUME: expr("IF(element_at(positions, -1) < 0, 1D, 0D)"),
    }
    typed = records.selectExpr("*", id_sql).withColumns(
        {field: _typed(field, data_type) for field, data_type in schema.items()}
    )
    fill_exprs = {
        column: coalesce(column, default)
        for column, default in defaults.items()
        if column in schema
    }
    vehicles = typed.withColumns(fill_exprs).select(*schema)
    if name == "registrations" and (n_undated := undated(vehicles).count()):
        log.warning(
            "%d rows without a valid date are left out of the register", n_undated
        )
        vehicles = filter_dated_deliveries(vehicles)
    return ConvertedTable(vehicles, records, headerless_sheets.union(incomplete_sheets))


_CONVERTERS = {
    "workbook_rows": workbooks_from_sheets,
    "macro_rows": macro_from_sheets,
    "registrations": vehicles_from_sheets,
    "registration_feed": vehicles_from_sheets,
}


def _build_manifest(
    files: CsvFolder, name: str, rejected_sheets: DataFrame | None = None
) -> DataFrame:
    """List each source file of the table ``name`` with the reason, if any, that it or its sheet was skipped."""
    manifest = files.manifest.withColumn("table_name", lit(name))
    if rejected_sheets:
        manifest = materialize(manifest.join(rejected_sheets, [*SHEET_KEYS], "left"))
        for path, reason in (
            manifest.dropna(subset="refusal")
            .select("path", "refusal")
            .sort("path")
            .toLocalIterator()
        ):
            log.warning("in %s, %s is skipped: %s", name, path, reason)
        manifest = manifest.withColumn(
            "skipped_because", coalesce("skipped_because", "refusal")
        )
    return manifest.select(
        "table_name", "path", *SHEET_KEYS, "file_size", "line_ending", "skipped_because"
    )


def import_folder(
    folder: str, name: str, output: OutputFolder, separator: str = ","
) -> ImportResult:
    """Write the input table ``name`` from the CSV files under ``folder``, or leave it unchanged if there is no data."""
    files = CsvFolder(output.spark, folder, separator)
    rows = parse_sheet_rows(files).filter("size(cells) > 0")
    if rows.isEmpty():
        log.warning(
            "%s has no data file, so the table %s is left as it is", folder, name
        )
        return ImportResult(_build_manifest(files, name), None)
    table, records, rejected_sheets = _CONVERTERS.get(name, table_from_sheets)(
        rows, name
    )
    log.info("imported %d rows into %s", output.write(name, table).count(), name)
    sheet_keys = (
        column if column in SCHEMAS[name] else lit(None).cast("string").alias(column)
        for column in SHEET_KEYS
    )
    imported_records = records.select(
        lit(name).alias("table_name"), "row_no", *sheet_keys, "cells"
    )
    return ImportResult(_build_manifest(files, name, rejected_sheets), imported_records)


def import_sheets(
    spark: SparkSession,
    source_dir: str,
    output_dir: str | None = None,
    separator: str = ",",
) -> DataFrame:
    """Import each subfolder of CSV files in ``source_dir`` into the input table of the same name.

    Returns every non-empty imported record with its ``table_name``, its sheet keys if the table stores them, and its
    raw ``cells``. ``row_no`` numbers a table's records from 1 in read order and is the stored table's id, except in
    the vehicle tables. ``workbook_rows`` stores the yearly files unparsed. ``import_manifest`` lists every file, with
    the reason for each one that was skipped.
    """
    folders = [
        folder
        for folder in Location(spark, source_dir).children()
        if folder.name in SCHEMAS
    ]
    output = OutputFolder(spark, output_dir)
    results = run_concurrently(
        spark,
        *(
            partial(import_folder, folder.path, folder.name, output, separator)
            for folder in folders
        ),
    )
    imported_records = [
        result.records for result in results if result.records is not None
    ]
    if not imported_records:
        raise InputError(
            f"{source_dir} has no data file in a subfolder named {', '.join(SCHEMAS)}"
        )
    output.write(
        "import_manifest",
        reduce(DataFrame.union, (result.manifest for result in results)),
    )
    return reduce(DataFrame.union, imported_records)
