"""Helpers for the optional volume column: the number of vehicles that a register or feed row represents.

Volumes are row weights. Rows are never exploded, so zeros, fractions, negative corrections and very large values all
count as given and take a single row. A null volume counts as 0; without a volume column, every row counts as 1.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr, lit

from platemart.operators.checks import detect_column

VOLUME = "ventes"


def volume_column(df: DataFrame) -> list[str]:
    """Return ``[VOLUME]`` if ``df`` has a volume column, else ``[]``, for projections that must preserve it."""
    return [VOLUME] if detect_column(df, [VOLUME]) else []


def row_volume_sql(df: DataFrame) -> str:
    """Return the SQL expression for the number of vehicles that a row of ``df`` represents."""
    return VOLUME if volume_column(df) else "1L"


def vehicle_count(df: DataFrame, condition: str = "true") -> Column:
    """Return an aggregate counting vehicles in rows matching ``condition``. It is an integer unless ``df`` has volumes."""
    aggregate_sql = f"sum({VOLUME})" if volume_column(df) else "count(*)"
    return expr(f"coalesce({aggregate_sql} FILTER (WHERE {condition}), 0)")


def with_volume(df: DataFrame) -> DataFrame:
    """Add a volume column with a default of 1 if ``df`` has none."""
    return df if volume_column(df) else df.withColumn(VOLUME, lit(1.0))


def union_with_volumes(left_df: DataFrame, right_df: DataFrame) -> DataFrame:
    """Union by name, allowing missing columns. If only one side has volumes, the other side's default to 1."""
    if volume_column(left_df) or volume_column(right_df):
        left_df = with_volume(left_df)
        right_df = with_volume(right_df)
    return left_df.unionByName(right_df, allowMissingColumns=True)
