"""Rank categories by sales. Inputs have one row per category, with its count in ``ventes``."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    first,
    grouping,
    isnotnull,
    least,
    lit,
    row_number,
    when,
)

from platemart.functions.numeric import percent
from platemart.operators.sales import sum_by

OTHERS_LABEL = "Autres"


def rank_by_sales(category_col: str, within: Sequence[str] = ()) -> Column:
    """Return the 1-based rank by ``ventes`` descending, breaking ties by ``category_col``."""
    return row_number().over(
        Window.partitionBy(*within).orderBy(desc("ventes"), category_col)
    )


def with_share(counts_df: DataFrame, within: Sequence[str] = ()) -> DataFrame:
    """Add ``share_pct``, each row's percentage of its group's total ``ventes``."""
    return counts_df.withColumn(
        "share_pct",
        percent("ventes", F.sum("ventes").over(Window.partitionBy(*within))),
    )


def rank_with_shares(
    counts_df: DataFrame, category_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add ``share_pct`` and ``rank_no``. Null categories are dropped but still count towards the total."""
    return (
        with_share(counts_df, within)
        .filter(isnotnull(category_col))
        .withColumn("rank_no", rank_by_sales(category_col, within))
    )


def leaders(
    counts_df: DataFrame, category_col: str, top_n: int, within: Sequence[str] = ()
) -> DataFrame:
    """Return the ``top_n`` categories per group as in :func:`rank_with_shares`, from counts of any finer grain.

    The group total is ranked as a separate row, so each task only needs to emit its top rows.
    """
    rank_window = Window.partitionBy(*within).orderBy(
        desc("is_total"), desc("ventes"), category_col
    )
    return (
        counts_df.groupingSets(
            [(*within, category_col), tuple(within)], *within, category_col
        )
        .agg(F.sum("ventes").alias("ventes"), grouping(category_col).alias("is_total"))
        .filter(f"is_total = 1 OR {category_col} IS NOT NULL")
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n + 1)
        .withColumn("share_pct", percent("ventes", first("ventes").over(rank_window)))
        .filter("is_total = 0")
        .selectExpr(
            *within, category_col, "ventes", "share_pct", "place - 1 AS rank_no"
        )
    )


def bucket_top_categories(
    counts_df: DataFrame,
    category_col: str,
    max_buckets: int,
    within: Sequence[str] = (),
) -> DataFrame:
    """Return at most ``max_buckets`` rows per group, numbered by ``slice_no``.

    If a group has more categories, its last row sums the remaining ones under ``OTHERS_LABEL``.
    """
    ranked_df = counts_df.withColumns(
        {
            "rank_no": rank_by_sales(category_col, within),
            "n_categories": count("*").over(Window.partitionBy(*within)),
        }
    )
    is_other = expr(f"n_categories > {max_buckets} AND rank_no >= {max_buckets}")
    slice_no = least("rank_no", lit(max_buckets)).alias("slice_no")
    return sum_by(
        ranked_df,
        *within,
        slice_no,
        when(is_other, OTHERS_LABEL).otherwise(col(category_col)).alias(category_col),
    )
