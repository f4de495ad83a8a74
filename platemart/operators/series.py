"""Gap filling and window functions for time series.

Inputs are already aggregated to one row per series and period. Series length is therefore bounded by the date
range, regardless of the number of underlying registrations, and there is no key skew.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    date_sub,
    explode,
    expr,
    first,
    lag,
    last,
    lead,
    least,
    lit,
    percentile,
    row_number,
    sequence,
    when,
)

from platemart.functions.dates import month_index, month_from_index, month_index_of_date
from platemart.functions.numeric import outlier_fences

# Gap-filling strategies for daily series, matching the output columns of fill_missing_days.
GAP_STRATEGIES = ("zero_filled", "forward_filled", "interpolated")


def series_window(keys: Sequence[str], time_col: str) -> WindowSpec:
    """Return a window partitioned by ``keys`` and ordered by ``time_col``."""
    return Window.partitionBy(*keys).orderBy(time_col)


def get_time_range(df: DataFrame, time_col: str) -> tuple[date | None, date | None]:
    """Return the minimum and maximum of ``time_col``, or ``(None, None)`` if ``df`` is empty."""
    return tuple(df.selectExpr(f"min({time_col})", f"max({time_col})").collect()[0])


def fill_missing_months(
    df: DataFrame,
    keys: Sequence[str],
    start_date: date | None = None,
    end_date: date | None = None,
) -> DataFrame:
    """Add a row with null measures for every missing ``month_start`` in each series.

    A series spans its own first to last month unless extended by ``start_date`` and ``end_date``, which must enclose
    all rows. Each row is exploded into the months up to the next row, which avoids a join to a calendar table.
    """
    measure_cols = [name for name in df.columns if name not in (*keys, "month_start")]
    window = series_window(keys, "month_start")
    current_month = month_index("month_start")
    range_start = (
        current_month
        if start_date is None
        else when(
            row_number().over(window) == 1, month_index_of_date(start_date)
        ).otherwise(current_month)
    )
    range_end = coalesce(
        lead(current_month).over(window) - 1,
        current_month if end_date is None else lit(month_index_of_date(end_date)),
    )
    return (
        df.withColumns(
            {"_now": current_month, "_start": range_start, "_stop": range_end}
        )
        .withColumn("_month", expr("explode(sequence(_start, _stop))"))
        .select(
            *keys,
            month_from_index("_month").alias("month_start"),
            *(
                expr(f"IF(_month = _now, `{name}`, NULL) AS `{name}`")
                for name in measure_cols
            ),
        )
    )


def fill_missing_days(
    counts_df: DataFrame,
    keys: Sequence[str],
    start_date: date | Column | None = None,
    end_date: date | Column | None = None,
) -> DataFrame:
    """Expand each ``ventes`` series to one row per ``jour``, with ``observed`` and a column per gap-filling strategy.

    The date range is determined as in :func:`fill_missing_months`. Every strategy returns 0 before a series' first
    sale, and interpolation holds the last value after its final sale.
    """
    window = series_window(keys, "jour")
    current_day = col("jour")
    range_start = (
        current_day
        if start_date is None
        else when(row_number().over(window) == 1, start_date).otherwise(current_day)
    )
    next_observed_day = lead("jour").over(window)
    intervals_df = counts_df.select(
        *keys,
        "ventes",
        current_day.alias("seen"),
        next_observed_day.alias("next_seen"),
        lead("ventes").over(window).alias("next_ventes"),
        range_start.alias("start"),
        coalesce(
            date_sub(next_observed_day, 1),
            current_day if end_date is None else lit(end_date),
        ).alias("stop"),
    )
    interpolation_sql = "ventes + (next_ventes - ventes) * datediff(jour, seen) / datediff(next_seen, seen)"
    return intervals_df.withColumn(
        "jour", explode(sequence("start", "stop"))
    ).selectExpr(
        *keys,
        "jour",
        "IF(jour = seen, ventes, NULL) AS observed",
        "IF(jour = seen, ventes, 0) AS zero_filled",
        "IF(jour < seen, 0, ventes) AS forward_filled",
        f"IF(jour < seen, 0D, coalesce({interpolation_sql}, ventes)) AS interpolated",
    )


def monthly_array(months: Sequence[date], value_col: str = "ventes") -> Column:
    """Return an aggregate that collects ``value_col`` into an array aligned with ``months``, with 0 for gaps."""
    months_sql = ", ".join(f"DATE'{month}'" for month in months)
    return expr(f"""transform(
              array(map_from_entries(collect_list(struct(month_start, {value_col})))),
              seen -> transform(CAST(array({months_sql}) AS array<date>), month -> coalesce(try_element_at(seen, month), 0))
            )[0]""")


def lag_columns(
    column: str, offsets: Sequence[int], window: WindowSpec
) -> dict[str, Column]:
    """Build ``<column>_lagN`` columns holding the value N rows earlier."""
    return {
        f"{column}_lag{offset}": lag(column, offset).over(window) for offset in offsets
    }


def lagged_mean_columns(
    column: str, window_sizes: Sequence[int], window: WindowSpec
) -> dict[str, Column]:
    """Build ``<column>_maN`` moving averages of the previous N rows, excluding the current row to avoid leakage."""
    return {
        f"{column}_ma{size}": avg(column).over(window.rowsBetween(-size, -1))
        for size in window_sizes
    }


def with_trailing_means(
    df: DataFrame, column: str, window_sizes: dict[str, int], window: WindowSpec
) -> DataFrame:
    """Add a moving average ending at the current row for each output column name and size in ``window_sizes``.

    Fewer rows are averaged at the start of a series. Averages are computed from differences of one cumulative sum,
    so the cost does not depend on the window size.
    """
    cumulative_window = window.rowsBetween(Window.unboundedPreceding, 0)
    cumulative_df = df.withColumns(
        {
            "_sum": F.sum(column).over(cumulative_window),
            "_count": row_number().over(window),
        }
    )
    mean_exprs = {
        name: (col("_sum") - lag("_sum", size, 0).over(window))
        / least("_count", lit(size))
        for name, size in window_sizes.items()
    }
    return cumulative_df.withColumns(mean_exprs).drop("_sum", "_count")


def forward_fill(column: str, window: WindowSpec) -> Column:
    """Return the latest non-null value up to and including the current row."""
    return last(column, ignorenulls=True).over(
        window.rowsBetween(Window.unboundedPreceding, 0)
    )


def forward_backward_fill(column: str, window: WindowSpec) -> Column:
    """Apply :func:`forward_fill`, then backfill leading nulls with the series' first non-null value."""
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return coalesce(
        forward_fill(column, window), first(column, ignorenulls=True).over(full_window)
    )


def with_outlier_flag(
    df: DataFrame, column: str, window: WindowSpec, fit_condition: Column | None = None
) -> DataFrame:
    """Add each series' ``lower_fence`` and ``upper_fence``, and flag rows strictly outside them as ``is_outlier``.

    The fences use exact quartiles of the whole series or, if given, of the rows that match ``fit_condition``.
    """
    fit_values = (
        col(column) if fit_condition is None else when(fit_condition, col(column))
    )
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return (
        df.withColumn(
            "_quartiles",
            percentile(fit_values, expr("array(0.25D, 0.75D)")).over(full_window),
        )
        .withColumns(outlier_fences("_quartiles[0]", "_quartiles[1]"))
        .withColumn(
            "is_outlier",
            expr(f"coalesce({column} < lower_fence OR {column} > upper_fence, false)"),
        )
        .drop("_quartiles")
    )
