"""CSV readers and writers for round-trippable exports, spreadsheets saved as CSV, and tables with a header row."""

import re
from collections.abc import Collection, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    coalesce,
    col,
    concat,
    lit,
    ltrim,
    regexp_extract,
    regexp_extract_all,
    replace,
    split,
    transform,
    when,
)
from pyspark.sql.types import StructType

from platemart.errors import InputError
from platemart.operators.inference import infer_types, parse_as_type
from platemart.operators.lookups import Lookup
from platemart.sources.csv_folder import CSV_OPTIONS, LINE_BITS, CsvFolder
from platemart.sources.location import Location
from platemart.sources.partitions import open_partitions
from platemart.sources.workspace import stage

# An explicit lineSep stops Spark from normalizing line breaks inside values.
_EXPORT_OPTIONS = {**CSV_OPTIONS, "header": "true", "lineSep": "\n"}

# Multiline CSV files are not splittable (one task reads each), so cap the number of rows per file.
ROWS_PER_FILE = 1_000_000


def write_csv(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Write ``rows`` as CSV to a new directory. Nulls and empty strings are both written as empty fields."""
    writer = rows.write.options(
        **_EXPORT_OPTIONS, emptyValue="", maxRecordsPerFile=ROWS_PER_FILE
    )
    with open_partitions(rows.sparkSession):
        writer.partitionBy(*partition_by).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read files written by :func:`write_csv`, failing on any row that does not match ``schema``."""
    return (
        spark.read.schema(schema)
        .options(**_EXPORT_OPTIONS, multiLine="true", mode="FAILFAST")
        .csv(path)
    )


def _split_record(record: Column, separator: str) -> Column:
    """Split a raw CSV record into an array of unquoted cells."""
    sep_pattern = re.escape(separator)
    content_pattern = '(?:[^"]++|"")*+'
    cell_pattern = f'{sep_pattern}((?:"{content_pattern}")?+[^{sep_pattern}]*+)'
    quoted_pattern = rf'\A"({content_pattern})"\s*+\z'
    raw_cells = regexp_extract_all(concat(lit(separator), record), lit(cell_pattern))

    def unquote_cell(cell: Column) -> Column:
        content = replace(regexp_extract(cell, quoted_pattern, 1), lit('""'), lit('"'))
        return when(cell.rlike(quoted_pattern), content).otherwise(cell)

    return when(record.contains('"'), transform(raw_cells, unquote_cell)).otherwise(
        split(record, sep_pattern)
    )


def _parse_cells(csv_folder: CsvFolder) -> DataFrame:
    """Parse each record into ``line``, ``file_path`` and a variable-length ``cells`` array.

    Empty cells become null, and trailing nulls are dropped.
    """
    # With a one-field schema, any wider record is malformed, so its raw text lands in the corrupt record column.
    records = csv_folder.records(
        "only_cell string, record string",
        in_order=True,
        columnNameOfCorruptRecord="record",
    )
    cells = coalesce(
        _split_record(ltrim("record", lit("\r\n")), csv_folder.separator),
        array("only_cell"),
    )
    records = records.withColumn(
        "cells", transform(cells, lambda cell: when(cell != "", cell))
    )
    trimmed_length = array_max(
        transform("cells", lambda cell, i: when(cell.isNotNull(), i + 1).otherwise(0))
    )
    return records.select(
        "line", "file_path", F.slice("cells", 1, trimmed_length).alias("cells")
    )


def parse_sheet_rows(csv_folder: CsvFolder) -> DataFrame:
    """Parse each readable file once into a sheet of ``workbook_rows``, regardless of its columns.

    Supported layouts are ``<workbook>/<sheet>.csv``, a standalone ``<sheet>.csv``, and Spark partition directories
    for ``file_name`` and ``sheet_name``. ``<sheet>.csv`` may be a directory of ``part-`` files that each repeat the
    header. ``row_id`` increases by workbook, then by sheet, then by position within the sheet.
    """
    records = stage(_parse_cells(csv_folder))
    first_lines = records.groupBy("file_path").agg(F.min("line").alias("first_line"))
    file_metadata = csv_folder.readable().select(
        "file_path", "file_no", "file_name", "sheet_name", "continues"
    )
    enriched_df = Lookup(
        file_metadata.join(first_lines, "file_path"), "file_path"
    ).attach(records, col("file_path"))
    return enriched_df.filter("line > first_line OR NOT continues").selectExpr(
        f"shiftleft(file_no, {LINE_BITS}) + line - first_line AS row_id",
        "file_name",
        "sheet_name",
        "cells",
    )


def read_sheet_files(
    spark: SparkSession, folder: str, separator: str = ","
) -> DataFrame:
    """Read the CSV files under ``folder`` with :func:`parse_sheet_rows`. Unreadable files are logged and skipped."""
    return parse_sheet_rows(CsvFolder(spark, folder, separator))


def list_csv_entries(spark: SparkSession, folder: str) -> list[Location]:
    """List the ``*.csv`` files and part-file directories directly under ``folder``. Raise if there are none."""
    entries = [
        entry
        for entry in Location(spark, folder).children()
        if entry.name.lower().endswith(".csv")
    ]
    if not (
        visible_entries := [
            entry for entry in entries if not entry.name.startswith(".")
        ]
    ):
        raise InputError(f"there is no CSV file in {folder}")
    return visible_entries


class RawCsvTable(NamedTuple):
    """A CSV table with string columns. ``lines`` uses positional column names, so ``header`` may hold any names."""

    header: list[str]
    lines: DataFrame

    def find(self, *candidates: str) -> str | None:
        """Return the first of ``candidates`` that exactly matches a header name, or None."""
        return next((name for name in candidates if name in self.header), None)

    def column(self, name: str) -> str:
        """Return the column of ``lines`` for the first occurrence of ``name`` in the header."""
        return self.lines.columns[self.header.index(name)]

    def types(self, date_columns: Collection[str] = ()) -> dict[str, str]:
        """Infer the type of each column of ``lines``, treating the headers in ``date_columns`` as dates."""
        raw_date_columns = [
            column
            for name, column in zip(self.header, self.lines.columns)
            if name in date_columns
        ]
        return infer_types(self.lines, raw_date_columns)


def read_raw_csv_table(
    spark: SparkSession, path: str, separator: str = ","
) -> RawCsvTable:
    """Read a CSV file with a header row, or a directory of files that share the same header.

    Raises ``InputError`` if a non-empty file cannot be read.
    """
    csv_folder = CsvFolder(spark, path, separator)
    if csv_folder.manifest.isEmpty():
        raise InputError(f"there is no CSV file at {path}")
    if unreadable_file := csv_folder.skipped().filter("file_size > 0").first():
        raise InputError(
            f"{unreadable_file.path} cannot be read: {unreadable_file.skipped_because}"
        )
    header_row = _parse_cells(csv_folder).first()
    header = [name or "" for name in (header_row and header_row.cells) or [""]]
    columns = [f"cell{i}" for i in range(len(header))]
    lines = csv_folder.records(
        ", ".join(f"{name} string" for name in columns), in_order=False, header="true"
    )
    return RawCsvTable(header, lines.select(*columns))


def read_inferred_csv(
    spark: SparkSession,
    path: str,
    date_columns: Collection[str] = (),
    separator: str = ",",
) -> DataFrame:
    """Read a CSV with a header, inferring each column's type from all its values. ``date_columns`` become dates."""
    table = read_raw_csv_table(spark, path, separator)
    return table.lines.select(
        *(parse_as_type(*column) for column in table.types(date_columns).items())
    ).toDF(*table.header)
