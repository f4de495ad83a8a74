"""Select one row or value per key using aggregates, so hot keys are partially aggregated before the shuffle."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, isnotnull, max_by, min_by, struct, when


def _select_one_per_key(
    agg_func: Callable,
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str],
    aggs: dict[str, Column],
) -> DataFrame:
    value_cols = [name for name in df.columns if name not in keys and name not in aggs]
    selected_row = agg_func(struct(*value_cols), struct(*order_by)).alias("picked")
    aggregated_df = df.groupBy(*keys).agg(
        selected_row, *(agg_expr.alias(name) for name, agg_expr in aggs.items())
    )
    return aggregated_df.select(*keys, "picked.*", *aggs)


def get_first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], **aggs: Column
) -> DataFrame:
    """Return the first row per key by ``order_by``, with ``aggs`` computed over all rows of that key."""
    return _select_one_per_key(min_by, df, keys, order_by, aggs)


def last_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], **aggs: Column
) -> DataFrame:
    """Return the last row per key by ``order_by``, with ``aggs`` computed over all rows of that key."""
    return _select_one_per_key(max_by, df, keys, order_by, aggs)


def weighted_mode(
    value_col: str, weight_col: str, condition: Column | None = None
) -> Column:
    """Return an aggregate for the non-null value with the highest weight among rows that match ``condition``.

    Ties go to the smallest value. Weights are rounded to nine decimals so that floating-point summation order does
    not affect tie-breaking.
    """
    is_eligible = (
        isnotnull(value_col) if condition is None else isnotnull(value_col) & condition
    )
    return F.min(
        when(
            is_eligible,
            expr(f"struct(-round({weight_col}, 9) AS lightness, {value_col} AS value)"),
        )
    )["value"]
