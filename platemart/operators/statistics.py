"""Exact column statistics. Only a bounded summary of each column is collected to the driver."""

import math
from bisect import bisect_right
from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, get, lit, size

from platemart.functions.numeric import EPSILON, double_array, snap
from platemart.operators.picking import weighted_mode
from platemart.operators.volumes import vehicle_count
from platemart.sources.workspace import materialize

# Histograms with more distinct values than this are bucketed instead of being collected in full.
MAX_FETCHED_VALUES = 10_000
_NUM_BUCKETS = 128


def _count_aggregates(df: DataFrame) -> list[Column]:
    return [F.count("*").alias("n_rows"), vehicle_count(df).alias("n_vehicles")]


def count_rows_by(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Count rows (``n_rows``) and vehicles (``n_vehicles``) grouped by ``keys``, without normalising the keys."""
    return df.groupBy(*keys).agg(*_count_aggregates(df))


def count_rows_by_grouping_sets(
    df: DataFrame, *grouping_sets: Sequence[str]
) -> list[DataFrame]:
    """Compute :func:`count_rows_by` for each grouping set in a single pass over ``df``."""
    keys = list(dict.fromkeys(key for key_set in grouping_sets for key in key_set))
    grouped = df.groupingSets([list(key_set) for key_set in grouping_sets], *keys)
    counts = materialize(
        grouped.agg(*_count_aggregates(df), F.grouping_id().alias("left_out"))
    )
    grouping_ids = (
        sum(1 << bit for bit, key in enumerate(reversed(keys)) if key not in key_set)
        for key_set in grouping_sets
    )
    return [
        counts.filter(col("left_out") == grouping_id).select(
            *key_set, "n_rows", "n_vehicles"
        )
        for key_set, grouping_id in zip(grouping_sets, grouping_ids)
    ]


def value_counts(df: DataFrame, columns: Sequence[str], weight: str = "1") -> DataFrame:
    """Return the total ``weight`` (``n``) per ``column_name`` and ``value``. All columns must have the same type."""
    unpivoted_df = df.selectExpr(f"{weight} AS n", *columns).unpivot(
        "n", columns, "column_name", "value"
    )
    return unpivoted_df.groupBy("column_name", "value").agg(F.sum("n").alias("n"))


def compute_modes(counts: DataFrame, is_valid: Column) -> dict:
    """Return each column's mode from the output of :func:`value_counts`, among values that satisfy ``is_valid``.

    Ties go to the smallest value. Columns without a valid value are omitted.
    """
    modes_df = counts.groupBy("column_name").agg(weighted_mode("value", "n", is_valid))
    return {name: value for name, value in modes_df.collect() if value is not None}


def _bucket_histogram(histogram: DataFrame, limit: int) -> tuple[DataFrame, list]:
    """Return the histogram and its sorted (min, max, count) buckets, one per value if it has at most ``limit`` values."""
    values = histogram.orderBy("value").limit(limit + 1).collect()
    if len(values) <= limit:
        return histogram, [(value, value, n) for value, n in values]
    histogram = materialize(histogram)
    edges = histogram.approxQuantile(
        "value",
        [step / _NUM_BUCKETS for step in range(_NUM_BUCKETS + 1)],
        0.1 / _NUM_BUCKETS,
    )
    bucket_index = size(
        F.filter(double_array(edges), lambda edge: edge <= col("value"))
    )
    buckets = (
        histogram.groupBy(bucket_index)
        .agg(F.min("value"), F.max("value"), F.sum("n"))
        .collect()
    )
    return histogram, sorted(row[1:] for row in buckets)


def _find_value_at_rank(
    histogram: DataFrame, buckets: list, rank: int, limit: int
) -> float:
    """Return the value at the zero-based ``rank`` by repeatedly subdividing the bucket that contains it."""
    while True:
        cumulative_counts = list(accumulate(count for _, _, count in buckets))
        index = min(bisect_right(cumulative_counts, rank), len(cumulative_counts) - 1)
        min_value, max_value, count = buckets[index]
        if min_value == max_value:
            return min_value
        rank -= cumulative_counts[index] - count
        histogram, buckets = _bucket_histogram(
            histogram.filter(col("value").between(min_value, max_value)), limit
        )


def exact_quantiles(
    df: DataFrame,
    column: str,
    probabilities: Sequence[float],
    limit: int = MAX_FETCHED_VALUES,
    weight: str = "1",
) -> list[float] | None:
    """Return exact, linearly interpolated quantiles of the non-null values, or None if there are none.

    Uses a distributed histogram because Spark's ``percentile`` collects every distinct value in one task.
    Rows are weighted by ``weight``, and values whose total weight is not positive are excluded.
    """
    values = df.selectExpr(f"double({column}) AS value", f"{weight} AS n").filter(
        "value IS NOT NULL"
    )
    histogram = (
        values.groupBy("value").agg(F.sum("n").alias("n")).filter(col("n") >= EPSILON)
    )
    histogram, buckets = _bucket_histogram(histogram, limit)
    total = sum(count for _, _, count in buckets)
    if not total:
        return None
    quantiles = []
    for position in (probability * max(total - 1, 0) for probability in probabilities):
        lower = _find_value_at_rank(histogram, buckets, math.floor(position), limit)
        upper = (
            _find_value_at_rank(histogram, buckets, math.ceil(position), limit)
            if position % 1
            else lower
        )
        quantiles.append(
            lower
            if lower == upper
            else lower * (1 - position % 1) + upper * (position % 1)
        )
    return quantiles


def z_score_columns(fit_df: DataFrame, columns: Sequence[str]) -> dict[str, Column]:
    """Return expressions that standardise each column by its mean and population standard deviation in ``fit_df``.

    A constant column is only centred, and a column with no values in ``fit_df`` becomes null.
    """
    moments = fit_df.selectExpr(
        *(f"array(avg({name}), stddev_pop({name}))" for name in columns)
    ).first()
    return {
        name: snap(
            (col(name) - lit(mean)) / (stddev if stddev and stddev >= EPSILON else 1.0)
        )
        for name, (mean, stddev) in zip(columns, moments)
    }


def quartile_label(df: DataFrame, column: str, labels: Sequence[str]) -> Column:
    """Return an expression that labels each value with its quartile in ``df``. Upper bounds are inclusive.

    The label is null for every row if the values do not form four distinct quartiles.
    """
    edges = exact_quantiles(df, column, (0, 0.25, 0.5, 0.75, 1)) or []
    if len(set(edges)) < 5 or df.select(count_distinct(column)).first()[0] < 4:
        return lit(None).cast("string")
    return get(
        lit(list(labels)), sum((col(column) > edge).cast("int") for edge in edges[1:4])
    )
