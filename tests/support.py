"""Test helpers for building input directories and comparing results."""

import csv
import io
import json
import math
from contextlib import redirect_stdout
from datetime import date
from pathlib import Path

import duckdb
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from platemart.sources.tables import SCHEMAS
from platemart.statements import build_query

ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    "array<string>": pa.list_(pa.string()),
}


def make_input_table(name: str, rows: list[dict]) -> pa.Table:
    """Build an input table from partial rows. Omitted columns are null; an omitted id is the 1-based row number."""
    schema = pa.schema(
        {column: ARROW_TYPES[dtype] for column, dtype in SCHEMAS[name].items()}
    )
    assert all(set(row) <= set(schema.names) for row in rows)
    return pa.Table.from_pylist(
        [
            {schema.names[0]: row_number, **row}
            for row_number, row in enumerate(rows, 1)
        ],
        schema,
    )


def sale(day: date, **fields) -> dict:
    """Build a sale record for a new passenger vehicle, with ``fields`` overriding the defaults."""
    return {"datv": day, "im_ri": 10, "march": "VP", **fields}


def sold(count: int, day: date, **fields) -> list[dict]:
    """Return ``count`` identical sale records."""
    return [sale(day, **fields)] * count


def append_csv_rows(path: Path, rows: list, **dialect) -> None:
    """Append rows to a CSV file in spreadsheet export format (UTF-8 with BOM)."""
    path.parent.mkdir(parents=True, exist_ok=True)
    with path.open("a", newline="", encoding="utf-8-sig") as file:
        csv.writer(file, **dialect).writerows(rows)


def read_arrow_table(data_dir: str | Path, name: str) -> pa.Table:
    return pq.read_table(f"{data_dir}/{name}.parquet")


def read_pandas_table(data_dir: str | Path, name: str) -> pd.DataFrame:
    return read_arrow_table(data_dir, name).to_pandas()


def write_input_tables(
    data_dir: Path, like: str | None = None, **tables: list[dict] | pa.Table
) -> str:
    """Write all input tables. Those not provided are copied from the ``like`` directory, or empty if it is unset."""
    data_dir.mkdir(parents=True, exist_ok=True)
    for name in SCHEMAS:
        table = (
            tables[name]
            if name in tables
            else read_arrow_table(like, name) if like else []
        )
        pq.write_table(
            make_input_table(name, table) if isinstance(table, list) else table,
            data_dir / f"{name}.parquet",
        )
    return str(data_dir)


def connect_duckdb(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each table in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(
            str(path / "**/*.parquet" if path.is_dir() else path)
        ).create_view(path.stem)
    return connection


def stated(data_dir: str | Path, name: str) -> pd.DataFrame:
    """Run the named SQL query in DuckDB against the tables in ``data_dir`` and return the result."""
    return connect_duckdb(data_dir).sql(build_query(name)).to_arrow_table().to_pandas()


def to_pandas_df(df: DataFrame, *sort_columns: str) -> pd.DataFrame:
    pdf = df.toArrow().to_pandas()
    return (
        pdf.sort_values(list(sort_columns), ignore_index=True) if sort_columns else pdf
    )


def to_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples, sorted by all selected columns with nulls first."""
    selected_df = df.select(*columns) if columns else df
    return [tuple(row) for row in selected_df.orderBy(*selected_df.columns).collect()]


def get_query_plan(df: DataFrame, mode: str = "simple") -> str:
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


def spy_on(monkeypatch, target: object, name: str) -> list[tuple]:
    """Patch a function and return a list that records each call's positional arguments. The original still runs."""
    calls, original = [], getattr(target, name)

    def wrapper(*args, **kwargs):
        calls.append(args)
        return original(*args, **kwargs)

    monkeypatch.setattr(target, name, wrapper)
    return calls


def report(output_dir: str | Path, name: str) -> dict:
    return json.loads(Path(output_dir, f"{name}.json").read_text())


def _sort_rows(table: pa.Table) -> list[tuple]:
    non_float_indices = [
        i
        for i, field in enumerate(table.schema)
        if not pa.types.is_floating(field.type)
    ]
    rows = zip(*(column.to_pylist() for column in table.columns))
    return sorted(
        rows, key=lambda row: [(row[i] is not None, row[i]) for i in non_float_indices]
    )


def _values_equal(one, other) -> bool:
    if isinstance(one, float) and isinstance(other, float):
        return math.isclose(one, other, rel_tol=1e-9, abs_tol=2e-9)
    return one == other


def _types(table: pa.Table) -> list[pa.DataType]:
    """Return the column types, ignoring the nullability of list elements."""
    return [
        pa.list_(dtype.value_type) if pa.types.is_list(dtype) else dtype
        for dtype in table.schema.types
    ]


def assert_same_rows(actual: DataFrame, expected: DataFrame | pa.Table) -> None:
    """Assert that column names, types and rows match, ignoring row order."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert _types(actual) == _types(expected)
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    for actual_row, expected_row in zip(_sort_rows(actual), _sort_rows(expected)):
        assert actual_row == expected_row or all(
            map(_values_equal, actual_row, expected_row)
        ), f"{actual_row} instead of {expected_row}"


def assert_matches_sql(actual: DataFrame, data_dir: str | Path, name: str) -> None:
    assert_same_rows(
        actual, connect_duckdb(data_dir).sql(build_query(name)).to_arrow_table()
    )
