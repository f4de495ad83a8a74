"""Consecutive row numbering without a single-partition sort."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, row_number, shiftright

# An id's lowest 14 bits are its offset in a block; the next 25 are the block's offset in a superblock (``_shelf``).
_BLOCK_BITS = 14
_SUPERBLOCK_BITS = 25


def _count_preceding_rows(order_col: str, *partition_cols: str) -> Column:
    preceding_window = (
        Window.partitionBy(*partition_cols)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum("_size").over(preceding_window), lit(0))


def with_row_number(df: DataFrame, id_col: str, output_col: str) -> DataFrame:
    """Add ``output_col``, numbering the rows 1..n in order of the unique integer column ``id_col``.

    A row's number is its position in its block plus the row count of all preceding blocks and superblocks. Ids are
    unique, so no window partition exceeds 2**25 rows regardless of their distribution, and the result is
    deterministic across task retries. ``df`` is read twice and should be materialized.
    """
    blocked_df = df.withColumn("_block", shiftright(id_col, _BLOCK_BITS))
    block_sizes_df = blocked_df.groupBy("_block").agg(count("*").alias("_size"))
    block_sizes_df = block_sizes_df.withColumn(
        "_shelf", shiftright("_block", _SUPERBLOCK_BITS)
    )
    superblock_sizes_df = block_sizes_df.groupBy("_shelf").agg(
        F.sum("_size").alias("_size")
    )
    offsets_df = (
        block_sizes_df.withColumn(
            "_in_shelf", _count_preceding_rows("_block", "_shelf")
        )
        .join(
            superblock_sizes_df.select(
                "_shelf", _count_preceding_rows("_shelf").alias("_before_shelf")
            ),
            "_shelf",
        )
        .selectExpr("_block", "_before_shelf + _in_shelf AS _offset")
    )
    return (
        blocked_df.withColumn(
            output_col, row_number().over(Window.partitionBy("_block").orderBy(id_col))
        )
        .join(offsets_df, "_block", "left")
        .withColumn(output_col, col(output_col) + col("_offset"))
        .drop("_block", "_offset")
    )
