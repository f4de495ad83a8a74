"""Data quality checks that fail a job before it publishes invalid data."""

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, count_distinct, explode, expr

from platemart.errors import InputError
from platemart.functions.numeric import percent

# Minimum fraction of rows in which a required column must be non-null.
MIN_COVERAGE = 0.5


def missing_columns(rows: DataFrame, required: Iterable[str]) -> list[str]:
    """Return the required columns missing from ``rows``. Names are case-insensitive, as in Spark."""
    present = {name.lower() for name in rows.columns}
    return [name for name in required if name.lower() not in present]


def require_columns(
    rows: DataFrame, required: Iterable[str], dataset_name: str
) -> DataFrame:
    """Return ``rows``, or raise ``InputError`` listing the missing and available columns."""
    missing = missing_columns(rows, required)
    if missing:
        raise InputError(
            f"{dataset_name} lacks columns: {', '.join(missing)}; available: {', '.join(rows.columns)}"
        )
    return rows


def detect_column(rows: DataFrame, candidates: Sequence[str]) -> str | None:
    """Return the first of ``candidates`` that is a column of ``rows``, or None."""
    missing = missing_columns(rows, candidates)
    return next((name for name in candidates if name not in missing), None)


def compute_coverage(
    rows: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``n_filled`` (non-null) and ``coverage_pct`` per ``by`` group and column in one pass."""
    non_null_counts_sql = ", ".join(f"'{name}', count(`{name}`)" for name in columns)
    return (
        rows.groupBy(*by)
        .agg(count("*").alias("n_rows"), expr(f"map({non_null_counts_sql}) AS filled"))
        .select(*by, "n_rows", explode("filled").alias("column_name", "n_filled"))
        .select(
            *by,
            "column_name",
            "n_rows",
            "n_filled",
            percent("n_filled", "n_rows").alias("coverage_pct"),
        )
    )


def require_coverage(
    rows: DataFrame,
    required: Sequence[str],
    dataset_name: str,
    min_coverage: float = MIN_COVERAGE,
) -> DataFrame:
    """Return ``rows``, or raise ``InputError`` if it is empty or a required column is missing or too sparse."""
    coverage = compute_coverage(
        require_columns(rows, required, dataset_name), required
    ).collect()
    if not coverage[0].n_rows:
        raise InputError(f"{dataset_name} has no rows")
    sparse_columns = [
        f"{row.column_name} ({row.coverage_pct:.1f}%)"
        for row in coverage
        if row.n_filled < min_coverage * row.n_rows
    ]
    if sparse_columns:
        raise InputError(
            f"{dataset_name} has columns under {min_coverage:.0%} filled: {', '.join(sparse_columns)}"
        )
    return rows


def repeated_ids(rows: DataFrame, id_column: str) -> int:
    """Count the rows with a duplicate id, excluding the first occurrence of each id."""
    return rows.select(count(id_column) - count_distinct(id_column)).first()[0]
