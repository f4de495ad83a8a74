"""Skew handling: distribute the pairwise comparisons within an oversized cell (bucket) across many tasks."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    count_if,
    explode,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
)

from platemart.sources.workspace import stage


def tile_cells(
    df: DataFrame,
    cell_cols: Sequence[str],
    block_rows: Column | int,
    is_probe: Column | None = None,
    probe_block_rows: Column | int | None = None,
) -> DataFrame:
    """Hash each cell's rows by ``node`` into blocks of about ``block_rows``, and replicate them to their tiles.

    A tile is identified by a cell and a pair of blocks, ``low`` and ``high``; ``block`` is the row's own block. Any two
    rows of a cell share the tile of their blocks, except that this is not guaranteed for two probe rows (``is_probe``).
    A cell that is not skewed has one block and one tile, so its rows are not replicated. ``probe_block_rows`` sets a
    separate block size for probe rows, and either size may vary by cell.
    """
    cell_cols = list(cell_cols)
    is_probe = lit(False) if is_probe is None else is_probe
    probe_block_rows = block_rows if probe_block_rows is None else probe_block_rows
    block_count_exprs = {
        "resident_blocks": count_if(~is_probe) / block_rows,
        "visitor_blocks": count_if(is_probe) / probe_block_rows,
    }
    block_counts = df.groupBy(*cell_cols).agg(
        *(
            ceil(expr).cast("int").alias(name)
            for name, expr in block_count_exprs.items()
        )
    )
    skewed_cells = block_counts.filter(greatest(*block_count_exprs) > 1)
    n_build_blocks = coalesce("resident_blocks", lit(1))
    n_probe_blocks = coalesce("visitor_blocks", lit(0))
    in_probe_block = is_probe & (n_probe_blocks > 0)
    block = when(
        in_probe_block, n_build_blocks + pmod(F.hash("node"), n_probe_blocks)
    ).otherwise(pmod(F.hash("node"), n_build_blocks))
    n_replicas = when(in_probe_block, n_build_blocks).otherwise(
        n_build_blocks + n_probe_blocks
    )
    return (
        df.join(stage(skewed_cells), cell_cols, "left")
        .filter(n_build_blocks > 0)
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), n_replicas - 1)))
        .withColumns(
            {"low": least("block", "partner"), "high": greatest("block", "partner")}
        )
        .drop(*block_count_exprs, "partner")
    )
