"""Parse spreadsheets stored as rows of cells: detect each sheet's header and extract cells by header name.

Headers are treated as data, so a single query plan handles any number of files with different layouts.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    expr,
    lit,
    map_from_arrays,
    sha2,
    to_json,
    transform,
    try_element_at,
)

from platemart.functions.text import loose_key
from platemart.operators.lookups import Lookup

SHEET_KEYS = ("file_name", "sheet_name")

# Maps alternative headers found in manually maintained sheets to their canonical names.
HEADER_SYNONYMS = {"SEGMENT+": "SOUSSEGMENT", "DATE": "DATETXT"}


def normalize_headers(cells_col: str) -> Column:
    """Normalize the case of header cells, strip spaces and underscores, and map synonyms to canonical names."""
    synonym_map = map_from_arrays(
        lit(list(HEADER_SYNONYMS)), lit(list(HEADER_SYNONYMS.values()))
    )
    normalized_names = transform(cells_col, lambda cell: loose_key(cell))
    return transform(
        normalized_names, lambda name: coalesce(try_element_at(synonym_map, name), name)
    )


def extract_sheet_headers(df: DataFrame) -> DataFrame:
    """Return each sheet's first row as ``header_id`` and ``header``, with the remaining row count as ``n_rows``."""
    header_ids_df = df.groupBy(*SHEET_KEYS).agg(
        F.min("row_id").alias("row_id"), expr("count(*) - 1 AS n_rows")
    )
    return fetch_header_rows(df, header_ids_df).distinct()


def fetch_header_rows(
    df: DataFrame, header_ids_df: DataFrame, sheet_keys: Sequence[str] = SHEET_KEYS
) -> DataFrame:
    """Fetch each sheet's header row from a batch or streaming ``df``, using the ``row_id`` in ``header_ids_df``."""
    join_keys = ("row_id", *sheet_keys)
    # A stream cannot be scanned for hot keys, and row ids are not skewed anyway.
    counts = header_ids_df.limit(0) if df.isStreaming else None
    joined_df = Lookup(header_ids_df, *join_keys).attach(
        df.select(*join_keys, "cells"), *map(col, join_keys), counts=counts
    )
    return joined_df.filter("n_rows IS NOT NULL").selectExpr(
        *sheet_keys, "row_id AS header_id", "cells AS header", "n_rows"
    )


def compute_sheet_digests(df: DataFrame) -> DataFrame:
    """Compute a ``sheet_digest`` per sheet that matches for sheets with the same header and rows, in any row order.

    Each row's SHA-256 is summed in four chunks, so sheets of any size are hashed without shuffling their rows.
    """
    hashed_df = df.select(
        *SHEET_KEYS, "row_id", sha2(to_json(array("cells")), 256).alias("hash")
    )
    chunk_exprs = [
        f"bigint(conv(substr(hash, {1 + 15 * i}, 15), 16, 10))" for i in range(4)
    ]
    sum_exprs = [f"sum(CAST({chunk} AS decimal(19, 0)))" for chunk in chunk_exprs]
    digest_input_sql = ", ".join(
        f"string({agg_expr})"
        for agg_expr in (f"min_by({chunk_exprs[0]}, row_id)", *sum_exprs)
    )
    return hashed_df.groupBy(*SHEET_KEYS).agg(
        expr(f"sha2(concat_ws(' ', {digest_input_sql}), 256) AS sheet_digest")
    )


def resolve_sheet_layouts(
    headers_df: DataFrame, header_names: Column, expected_names: Sequence[str]
) -> DataFrame:
    """Add ``positions``, the index of each expected name's first match in ``header_names``, or -1 if it is absent."""
    return (
        headers_df.withColumn("_names", coalesce(header_names, array()))
        .withColumn(
            "positions",
            transform(
                lit(list(expected_names)),
                lambda name: (array_position("_names", name) - 1).cast("int"),
            ),
        )
        .drop("_names", "header")
    )


def extract_data_rows(
    df: DataFrame,
    layouts_df: DataFrame,
    output_cols: Sequence[str],
    sheet_keys: Sequence[str] = SHEET_KEYS,
    keep: Sequence[str] = (),
) -> DataFrame:
    """Return the rows below each sheet's header, mapping the cells at the layout's positions to ``output_cols``.

    Cells missing from a sheet or a short row are null. Sheets without a layout are dropped. ``df`` may be a stream.
    ``keep`` lists extra columns to retain, which can be ``cells`` or any column of ``layouts_df``.
    """
    layout_cols = dict.fromkeys(
        ("header_id", "positions", *(name for name in keep if name != "cells"))
    )
    lookup = Lookup(layouts_df.select(*sheet_keys, *layout_cols), *sheet_keys)
    counts = layouts_df if df.isStreaming else None
    joined_df = lookup.attach(
        df.select("row_id", *sheet_keys, "cells"), *map(col, sheet_keys), counts=counts
    )
    cell_exprs = (
        f"get(cells, positions[{index}]) AS {name}"
        for index, name in enumerate(output_cols)
    )
    return joined_df.filter("row_id > header_id").selectExpr(
        "row_id", *sheet_keys, "header_id", *cell_exprs, *keep
    )


def normalize_field_names(fields: Sequence[str]) -> list[str]:
    """Normalize column names to match the output of :func:`normalize_headers`."""
    return [field.upper().replace("_", "") for field in fields]


def parse_titled_sheets(
    df: DataFrame, is_header: Column, is_data_row: Column, fields: Sequence[str]
) -> DataFrame:
    """Extract ``fields`` from the data rows of sheets that may have title rows above the header.

    The header is each sheet's first row that satisfies ``is_header``, matched using :func:`normalize_headers`.
    """
    layouts_df = resolve_sheet_layouts(
        extract_sheet_headers(df.filter(is_header)),
        normalize_headers("header"),
        normalize_field_names(fields),
    )
    return extract_data_rows(df.filter(is_data_row), layouts_df, fields).drop(
        "header_id"
    )
