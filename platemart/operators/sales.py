"""Aggregate register rows into sales counts. Most jobs start with this single scan of the register."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when, year

from platemart.functions.dates import month_start
from platemart.functions.markets import is_new_vehicle, is_sale, market_of
from platemart.functions.text import is_missing, label
from platemart.operators.volumes import vehicle_count, volume_column

TYPE_CODE_COLUMN = "cd_typ_cons"
SALES_COLUMNS = ("datv", "im_ri", "march")
CALENDAR_MONTH_COLUMNS = tuple(f"mois_{month}" for month in range(1, 13))


def with_dimensions(register_df: DataFrame) -> DataFrame:
    """Add the market (``marche``), day (``jour``), ``month_start`` and year (``annee``) of each registration."""
    return register_df.withColumns(
        {
            "marche": market_of("march"),
            "jour": col("datv"),
            "month_start": month_start("datv"),
            "annee": year("datv"),
        }
    )


def new_vehicles(register_df: DataFrame) -> DataFrame:
    """Return registrations of new vehicles in any market."""
    return with_dimensions(register_df.filter(is_new_vehicle()))


def sales(register_df: DataFrame) -> DataFrame:
    """Return registrations of new passenger and utility vehicles."""
    return with_dimensions(register_df.filter(is_sale()))


def filter_valid_labels(df: DataFrame, column: str) -> DataFrame:
    """Keep the rows whose free-text ``column`` has a non-missing value."""
    return df.filter(~is_missing(column))


def partial_count_by(df: DataFrame, *keys: str, labels: Sequence[str]) -> DataFrame:
    """Compute partial counts (``ventes``) by ``keys`` and the free-text columns ``labels``, to be summed downstream.

    Raw values are counted first, so text is normalized once per spelling instead of once per row. Spellings that
    normalize to the same label remain separate rows.
    """
    return count_by(df, *labels, *keys).withColumns(
        {name: label(name) for name in labels}
    )


def count_by(df: DataFrame, *keys: str, labels: Sequence[str] = ()) -> DataFrame:
    """Count vehicles as ``ventes``, grouped by ``keys`` and the normalized free-text columns ``labels``."""
    return df.groupBy(*(label(name).alias(name) for name in labels), *keys).agg(
        vehicle_count(df).alias("ventes")
    )


def partial_count_by_dimension(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot free-text ``columns`` to ``dimension`` and ``label``, then apply :func:`partial_count_by` in one pass."""
    return partial_count_by(
        df.unpivot(volume_column(df), columns, "dimension", "label"),
        "dimension",
        labels=["label"],
    )


def sum_by(counts_df: DataFrame, *keys: Column | str) -> DataFrame:
    """Roll up finer-grained ``ventes`` counts to ``keys``."""
    return counts_df.groupBy(*keys).agg(expr("sum(ventes) AS ventes"))


def sum_where(condition: Column | str) -> Column:
    """Return an aggregate that sums ``ventes`` over rows matching ``condition``, or 0 if none match."""
    if isinstance(condition, str):
        return expr(f"coalesce(sum(ventes) FILTER (WHERE {condition}), 0)")
    return coalesce(F.sum(when(condition, col("ventes"))), lit(0))


def sum_by_calendar_month(month_expr: str) -> list[Column]:
    """Return aggregates that pivot ``ventes`` on ``month_expr`` into the columns ``mois_1`` to ``mois_12``."""
    return [
        sum_where(f"{month_expr} = {month}").alias(name)
        for month, name in enumerate(CALENDAR_MONTH_COLUMNS, 1)
    ]
