"""Schema inference for string columns, using a single pass over all their values."""

from collections.abc import Collection, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count,
    expr,
    isnull,
    least,
    lit,
    lower,
    struct,
    when,
)

from platemart.functions.parsing import parse_date, parse_scientific
from platemart.functions.text import WHITESPACE_PATTERN, trimmed

# Common placeholders for missing values. These are compatible with any type.
NULL_MARKERS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "NULL", "null", "None")


def _parse_bigint(text: Column) -> Column:
    return when(text.rlike(r"\A[+-]?[0-9]++\z"), text).try_cast("bigint")


def _parse_boolean(text: Column) -> Column:
    return when(lower(text).isin("true", "false"), lower(text) == "true")


# Parser for each type, narrowest first.
_PARSERS = {
    "boolean": _parse_boolean,
    "bigint": _parse_bigint,
    "double": parse_scientific,
}

# Values that need no trimming or casting to infer: plain numbers, and text too long to be a boolean or null marker.
_FAST_PATH_PATTERNS = {
    "bigint": r"\A-?[0-9]{1,18}+\z",
    "double": r"\A-?[0-9]{1,18}+\.[0-9]++\z",
    "string": rf"\A\p{{L}}.{{4}}{WHITESPACE_PATTERN}*+.",
}


def _infer_type_fast_path(text: Column) -> Column:
    return coalesce(
        *(
            when(text.rlike(pattern), dtype)
            for dtype, pattern in _FAST_PATH_PATTERNS.items()
        )
    )


def _infer_cell_type(text: Column) -> Column:
    """Return a trimmed cell's narrowest type, or null if missing. Short-circuits on the first parser that succeeds."""
    cell_type = when(text.isNull() | text.isin(*NULL_MARKERS), None)
    for dtype, parse in _PARSERS.items():
        cell_type = cell_type.when(parse(text).isNotNull(), dtype)
    return cell_type.otherwise("string")


def _narrowest_common_type(dtypes: list[str]) -> str:
    """Return the narrowest type that covers all the distinct ``dtypes``. Only integers also parse as a second type."""
    if len(dtypes) == 1:
        return dtypes[0]
    return "double" if set(dtypes) == {"bigint", "double"} else "string"


def infer_types(df: DataFrame, date_columns: Collection[str] = ()) -> dict[str, str]:
    """Infer each column's type as the narrowest of boolean, bigint, double and string that holds all its values.

    ``date_columns`` are always dates, and a column with no values is a string. There is no sampling, so a single
    word in the last row is enough to keep a column as a string.
    """
    columns_to_infer = [name for name in df.columns if name not in date_columns]
    inferred_types = {}
    if columns_to_infer:
        cells = df.unpivot([], columns_to_infer, "name", "text").withColumn(
            "kind", _infer_type_fast_path(col("text"))
        )
        cells = cells.withColumn("text", when(isnull("kind"), trimmed("text")))
        cell_types = cells.select(
            "name", coalesce("kind", _infer_cell_type(col("text"))).alias("kind")
        ).distinct()
        inferred_types = {
            name: _narrowest_common_type(dtypes)
            for name, dtypes in cell_types.groupBy("name")
            .agg(collect_list("kind"))
            .collect()
        }
    return {
        name: "date" if name in date_columns else inferred_types.get(name, "string")
        for name in df.columns
    }


def parse_as_type(text: str, dtype: str) -> Column:
    """Parse the string column ``text`` as a type returned by :func:`infer_types`. Strings are left unchanged."""
    return (
        col(text)
        if dtype == "string"
        else (_PARSERS | {"date": parse_date})[dtype](trimmed(text))
    )


def count_type_matches(cells: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``n_values`` and ``fits`` for any number of columns in long format (``keys``, ``row_id``, ``text``).

    For each type, ``fits`` holds the number of values that fail to parse and the row id of the first failure.
    """
    parsers = _PARSERS | {"date": parse_date}
    values = cells.withColumn("text", trimmed("text")).filter(
        ~col("text").isin(*NULL_MARKERS)
    )
    failed_row_ids = (
        when(parse(col("text")).isNull(), col("row_id")).alias(dtype)
        for dtype, parse in parsers.items()
    )
    stats_template = "struct('{0}' AS main_type, count(`{0}`) AS n_misfits, min(`{0}`) AS first_misfit_id)"
    type_stats = struct(
        *(expr(stats_template.format(dtype)).alias(dtype) for dtype in parsers)
    )
    return (
        values.select(*keys, *failed_row_ids)
        .groupBy(*keys)
        .agg(count("*").alias("n_values"), type_stats.alias("fits"))
    )


def with_inferred_types(column_stats: DataFrame, is_date: Column) -> DataFrame:
    """Replace ``fits`` from :func:`count_type_matches`, which may be null for an empty column, with inferred types.

    ``inferred_type`` matches :func:`infer_types`. ``main_type`` is the narrowest of the types that parse the most
    values, provided they parse more than half, and otherwise string. ``n_misfits`` counts the values that fail to
    parse as ``main_type``, and ``first_misfit_id`` is the row id of the first.
    """
    column_stats = column_stats.fillna(0, ["n_values"])
    min_failures = least(*(col("fits")[dtype]["n_misfits"] for dtype in _PARSERS))
    best_match = coalesce(
        *(
            when(col("fits")[dtype]["n_misfits"] == min_failures, col("fits")[dtype])
            for dtype in _PARSERS
        )
    )
    main_stats = when(is_date, col("fits.date")).when(
        2 * min_failures < col("n_values"), best_match
    )
    main_type = when(is_date, "date").otherwise(
        coalesce("main.main_type", lit("string"))
    )
    type_columns = {
        "inferred_type": when(
            is_date | (col("main.n_misfits") == 0), main_type
        ).otherwise("string"),
        "main_type": main_type,
        "n_misfits": coalesce("main.n_misfits", lit(0)),
        "first_misfit_id": col("main.first_misfit_id"),
    }
    return (
        column_stats.withColumn("main", main_stats)
        .withColumns(type_columns)
        .drop("fits", "main")
    )
