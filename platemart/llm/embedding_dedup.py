"""Near-duplicate embedding detection using an exact range join partitioned by the Voronoi cells of sampled pivots.

On unit vectors, a cosine threshold is equivalent to a Euclidean radius. The segment between two vectors in different
cells crosses the hyperplane bisecting their pivots, so by the triangle inequality one of any two linked vectors lies
within half the radius of that hyperplane. Each vector is therefore assigned to a home cell and replicated to the cells
whose hyperplane is within that distance (its ``visits``), and each cell is joined independently.

More pivots mean fewer comparisons but more replication. The replication factor depends on the data distribution, so it
is estimated from a sample, and each label uses the pivot count with the lowest estimated cost.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    array_prepend,
    array_size,
    ceil,
    col,
    count,
    exists,
    explode,
    expr,
    forall,
    isnotnull,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    when,
    xxhash64,
)
from pyspark.sql.types import StructType

from platemart.llm.batches import (
    to_list_array,
    flatten,
    lengths_to_offsets,
    offsets_to_parent_indices,
)
from platemart.llm.components import UnionFind, with_component_minimum
from platemart.llm.tiles import tile_cells
from platemart.session import repartition_by_keys
from platemart.sources.workspace import materialize, stage

_VECTOR_SPACE_KEYS = ["label", "dimensions"]
_TILE_KEYS = [*_VECTOR_SPACE_KEYS, "cell", "low", "high"]
_LINKS_SCHEMA = "node long, parent long, n_links long"

# Rows and columns per matrix multiplication, and vector elements per tile block. These bound task memory.
_STRIP_ROWS = 256
_STRIP_COLUMNS = 2048
_BLOCK_VALUES = 1 << 22

# Replicas (visitors) are not compared with each other, so their blocks can be larger by this factor.
_VISITOR_FACTOR = 8

# Sample size for estimating replication, and the minimum cell count for a large enough label. The minimum applies
# regardless of cost, to preserve parallelism.
_PROBES, _FEWEST_CELLS = 512, 4

# Well above the floating-point error of a margin, so rounding can add a replica but never drop one.
_DISTANCE_TOLERANCE = 1e-6


def _is_valid_embedding() -> Column:
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    return (
        isnotnull("label") & is_finite & exists("embedding", lambda value: value != 0)
    )


def _digest() -> Column:
    """Return a 128-bit hash of the label and vector, used as a join key to avoid shuffling the vectors again."""
    return struct(
        *(
            xxhash64(lit(half), "label", "embedding").alias(half)
            for half in ("high", "low")
        )
    )


def _normalize_vectors(vectors: pa.Array) -> np.ndarray:
    """Convert same-dimension vectors to an L2-normalised matrix, scaling first to avoid overflow and underflow."""
    matrix = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    matrix /= np.abs(matrix).max(axis=1, keepdims=True)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _sample_vectors(nodes: DataFrame, total: int, sample_size: int) -> np.ndarray:
    """Sample up to ``sample_size`` vectors by hash. Any pivots yield the same links; sampling balances the cells."""
    bucket = pmod(xxhash64("label", "embedding"), lit(max(total, 1)))
    sample = (
        nodes.filter(bucket < 2 * sample_size + 32)
        .orderBy(bucket)
        .limit(sample_size)
        .select("embedding")
        .toArrow()["embedding"]
    )
    unit_vectors = np.zeros((max(len(sample), 1), max(map(len, sample), default=1)))
    for row, vector in zip(unit_vectors, sample):
        row[: len(vector)] = _normalize_vectors(pa.array([vector]))
    return unit_vectors


def _assign_cells(
    unit_vectors: np.ndarray, cells: np.ndarray, pivots: np.ndarray, margin: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return each vector's home cell among its first ``cells`` pivots, and a mask of the cells to replicate it to.

    A vector is replicated to every other cell whose bisecting hyperplane is within ``margin``.
    """
    dimensions = min(unit_vectors.shape[1], pivots.shape[1])
    pivots = pivots[: cells.max(), :dimensions]
    squared_norms = (pivots**2).sum(axis=1)
    similarity = unit_vectors[:, :dimensions] @ pivots.T - squared_norms / 2
    similarity[np.arange(len(pivots)) >= cells[:, None]] = -np.inf
    home = similarity.argmax(axis=1)
    pivot_distance = np.sqrt(
        np.maximum(
            squared_norms[home, None] + squared_norms - 2 * pivots[home] @ pivots.T, 0
        )
    )
    replica_mask = (
        similarity.max(axis=1, keepdims=True) - similarity
        <= margin * pivot_distance + _DISTANCE_TOLERANCE
    )
    replica_mask[np.arange(len(unit_vectors)), home] = False
    return home, replica_mask


def _place(
    batch: pa.RecordBatch, pivots: np.ndarray, margin: float
) -> Iterator[pa.RecordBatch]:
    """Append the ``home`` cell and replica cells (``visits``) to a batch of same-dimension vectors."""
    for start in range(0, len(batch), _STRIP_ROWS):
        strip = batch.slice(start, _STRIP_ROWS)
        home, replica_mask = _assign_cells(
            _normalize_vectors(strip["embedding"]),
            strip["cells"].to_numpy(),
            pivots,
            margin,
        )
        replica_cells = to_list_array(
            pa.array(replica_mask.nonzero()[1], pa.int32()),
            lengths_to_offsets(replica_mask.sum(axis=1)),
        )
        yield strip.append_column("home", pa.array(home, pa.int32())).append_column(
            "visits", replica_cells
        )


def _capped_block_rows(rows: int) -> Column:
    return least(lit(rows), ceil(_BLOCK_VALUES / col("dimensions")))


def _choose_cell_count(
    sample: np.ndarray,
    pivots: np.ndarray,
    margin: float,
    block_rows: int,
    copy_cost: float,
) -> Column:
    """Choose the cell count, up to ``most_cells``, that minimises a label's estimated shuffle and comparison cost."""
    candidates = []
    for exponent in range(len(pivots).bit_length() + 1):
        n_pivots = min(max(2**exponent, _FEWEST_CELLS), len(pivots))
        _, replica_mask = _assign_cells(
            sample, np.full(len(sample), n_pivots), pivots, margin
        )
        cells = least(lit(n_pivots), "most_cells")
        mean_cell_size = col("vectors") / cells
        cost_per_copy = mean_cell_size + copy_cost * ceil(
            mean_cell_size / _capped_block_rows(block_rows)
        )
        candidates.append(
            struct(
                (cost_per_copy * float(1 + replica_mask.sum() / len(sample))).alias(
                    "cost"
                ),
                cells.alias("cells"),
            )
        )
    return array_min(array(*candidates))["cells"]


def _assign_tiles(
    nodes: DataFrame,
    min_cosine: float,
    cell_rows: int,
    max_pivots: int,
    block_rows: int,
    copy_cost: float,
) -> DataFrame:
    """Return one row per vector and tile, covering the vector's home ``cell`` and every cell it is replicated to."""
    max_cells = least(ceil(count("*") / cell_rows), lit(max_pivots)).alias("most_cells")
    space_stats = stage(
        nodes.groupBy(*_VECTOR_SPACE_KEYS).agg(count("*").alias("vectors"), max_cells)
    )
    total, n_pivots = space_stats.selectExpr(
        "coalesce(sum(vectors), 0)", "coalesce(max(most_cells), 1)"
    ).first()
    sample = _sample_vectors(nodes, total, n_pivots + _PROBES)
    margin = math.sqrt(max(2 - 2 * min_cosine, 0)) / 2
    pivots = sample[:n_pivots]
    space_stats = space_stats.withColumn(
        "cells",
        _choose_cell_count(sample[-_PROBES:], pivots, margin, block_rows, copy_cost),
    )

    def add_cell_columns(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch["dimensions"].to_numpy()
            for length in np.unique(lengths):
                yield from _place(batch.filter(lengths == length), pivots, margin)

    with_cell_counts = nodes.join(space_stats, _VECTOR_SPACE_KEYS).select(
        *_VECTOR_SPACE_KEYS, "node", "copies", "embedding", "cells"
    )
    schema = StructType(
        [
            *with_cell_counts.schema.toNullable(),
            *StructType.fromDDL("home int, visits array<int>"),
        ]
    )
    assignments = (
        with_cell_counts.mapInArrow(add_cell_columns, schema)
        .withColumn("cell", explode(array_prepend("visits", col("home"))))
        .withColumn("visits", when(col("cell") == col("home"), col("visits")))
        .drop("cells")
    )
    is_replica = col("cell") != col("home")
    replica_block_rows = _capped_block_rows(_VISITOR_FACTOR * block_rows)
    return tile_cells(
        assignments,
        [*_VECTOR_SPACE_KEYS, "cell"],
        _capped_block_rows(block_rows),
        is_replica,
        replica_block_rows,
    )


def _find_similar_pairs(
    vectors: np.ndarray,
    home_idx: np.ndarray,
    candidate_idx: np.ndarray,
    min_cosine: float,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield the pairs of home and candidate vectors that meet ``min_cosine``, one strip of rows at a time.

    Each result holds the home vectors that passed the prefilter and, per pair, a position in that array and the index
    of the matching vector. The float32 prefilter allows for worst-case rounding error and eliminates most vectors; the
    rest are verified in float64.
    """
    vectors_f32 = vectors.astype(np.float32)
    prefilter_threshold = min_cosine - (vectors.shape[1] + 4) * 2.0**-23
    for column_start in range(0, len(candidate_idx), _STRIP_COLUMNS):
        columns = candidate_idx[column_start : column_start + _STRIP_COLUMNS]
        columns_f32 = vectors_f32[columns].T
        for row_start in range(0, len(home_idx), _STRIP_ROWS):
            strip = home_idx[row_start : row_start + _STRIP_ROWS]
            is_candidate = vectors_f32[strip] @ columns_f32 >= prefilter_threshold
            _, *self_pairs = np.intersect1d(
                strip, columns, assume_unique=True, return_indices=True
            )
            is_candidate[tuple(self_pairs)] = False
            if is_candidate.any():
                strip = strip[is_candidate.any(axis=1)]
                neighbors = columns[is_candidate.any(axis=0)]
                row, column = np.nonzero(
                    vectors[strip] @ vectors[neighbors].T >= min_cosine
                )
                yield strip, row, neighbors[column]


def _join_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Compare a tile's home vectors with its other rows. Return link counts and a spanning forest, not the pairs."""
    cell, low, high = (tile[name][0].as_py() for name in ("cell", "low", "high"))
    nodes, copies, home, block = (
        tile[name].to_numpy() for name in ("node", "copies", "home", "block")
    )
    vectors = _normalize_vectors(tile["embedding"].combine_chunks())
    replica_cells = tile["visits"].combine_chunks()
    n_links = np.zeros(len(nodes), np.int64)
    union_find = UnionFind(nodes)
    for left_block, right_block in {(low, high), (high, low)}:
        home_idx = np.flatnonzero((block == left_block) & (home == cell))
        candidate_idx = np.flatnonzero(block == right_block)
        for strip, row, right in _find_similar_pairs(
            vectors, home_idx, candidate_idx, min_cosine
        ):
            left = strip[row]
            strip_cells, offsets = flatten(replica_cells.take(strip))
            # Vectors replicated to each other's cells match twice; count the pair only in the lower-numbered cell.
            is_duplicate = np.isin(
                home[right] * _STRIP_ROWS + row,
                strip_cells.to_numpy() * _STRIP_ROWS
                + offsets_to_parent_indices(offsets),
            )
            should_count = np.where(
                home[right] == cell,
                nodes[left] < nodes[right],
                ~is_duplicate | (cell < home[right]),
            )
            left = left[should_count]
            right = right[should_count]
            np.add.at(n_links, left, copies[right])
            np.add.at(n_links, right, copies[left])
            union_find.link(left, right)
    return pa.table(
        {"node": nodes, "parent": union_find.roots(), "n_links": n_links}
    ).filter(n_links > 0)


def find_near_duplicate_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    cell_rows: int = 512,
    max_pivots: int = 4096,
    block_rows: int = 8192,
    copy_cost: float = 8192,
) -> DataFrame:
    """Cluster near-duplicates, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` for each input row.

    Two rows are linked if they have the same ``label`` and their cosine similarity, in double precision, is at least
    ``min_cosine``. ``n_links`` is a row's number of direct links, ``component_id`` is the smallest id in its connected
    component, and ``kept`` is true for rows with that id. Exact duplicates are collapsed first, so they are processed
    as a single vector.

    The remaining parameters only affect performance. ``cell_rows`` is the minimum mean cell size, ``max_pivots`` limits
    the data sent to every task, and ``block_rows`` sets the tile size for oversized cells. ``copy_cost`` is the cost of
    shuffling one vector, measured in comparisons; increase it for network-bound jobs.

    A row has no links if its label or vector is null, or if the vector is empty, all zeros, or contains a null or
    non-finite value. Vectors of different dimensions are never linked. Duplicate rows are all returned and are linked
    to each other. A row with a null id is linked as usual but is never ``kept``. Other columns are ignored, and empty
    input produces empty output.
    """
    rows = embeddings.select(
        col("vec_id").cast("long").alias("vec_id"), "label", "embedding"
    )
    nodes = rows.filter(_is_valid_embedding()).groupBy("label", "embedding")
    nodes = nodes.agg(count("*").alias("copies"), F.min("vec_id").alias("first_id"))
    nodes = stage(
        nodes.withColumns(
            {
                "node": monotonically_increasing_id(),
                "digest": _digest(),
                "dimensions": array_size("embedding"),
            }
        )
    )

    tiles = _assign_tiles(
        nodes, min_cosine, cell_rows, max_pivots, block_rows, copy_cost
    )
    matches = repartition_by_keys(tiles, *_TILE_KEYS).groupBy(*_TILE_KEYS)
    matches = materialize(
        matches.applyInArrow(lambda tile: _join_tile(tile, min_cosine), _LINKS_SCHEMA)
    )

    links = matches.filter("parent < node").select("node", "parent")
    components = with_component_minimum(
        nodes.select("node", "digest", "copies", "first_id"), links, "first_id"
    )
    components = components.join(
        matches.groupBy("node").agg(F.sum("n_links").alias("n_links")), "node", "left"
    )
    # Give invalid rows a digest derived from their id to avoid skew on a null join key.
    fallback_digest = struct(
        xxhash64("vec_id").alias("high"), lit(None).cast("long").alias("low")
    )
    return (
        rows.select(
            "vec_id",
            when(_is_valid_embedding(), _digest())
            .otherwise(fallback_digest)
            .alias("digest"),
        )
        .join(components, "digest", "left")
        .selectExpr(
            "vec_id",
            "coalesce(copies - 1, 0) + coalesce(n_links, 0) AS n_links",
            "coalesce(first_id, vec_id) AS component_id",
        )
        .withColumn("kept", expr("coalesce(vec_id = component_id, false)"))
    )
