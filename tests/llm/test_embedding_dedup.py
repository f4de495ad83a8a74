import math

import numpy as np
import pyarrow as pa
import pytest

from platemart.llm import embedding_dedup
from platemart.llm.embedding_dedup import find_near_duplicate_vectors
from platemart.llm.queries import embedding_duplicates
from platemart.llm.tiles import tile_cells
from platemart.sources.literals import create_literal_df
from tests.llm.samples import (
    collect_sorted,
    reference_connected_components,
    add_conflicting_columns,
)
from tests.support import read_arrow_table

SCHEMA = "vec_id long, embedding array<double>, label int"
EDGE_CASE_ROWS = [
    (901, None, 0),
    (902, [], 0),
    (903, [0.0, 0.0, 0.0], 0),
    (904, [0.0, 0.0, 0.0], 0),
    (905, [1.0, None, 0.0], 0),
    (906, [1.0, math.nan, 0.0], 0),
    (907, [math.inf, 0.0, 0.0], 0),
    (908, [1.0, 0.0, 0.0], None),
    (909, [1.0, 0.0, 0.0], None),
    (910, [1e200, 0.0, 0.0], 0),
    (911, [1e-200, 0.0, 0.0], 0),
    (911, [1e-200, 0.0, 0.0], 0),
    (911, [0.0, 0.0, -1.0], 0),
    (None, [1.0, 0.01, 0.0], 0),
    (None, [1.0, 2.0], 5),
    (912, [1.0] * 3000, 0),
    (913, [1.0] * 2999 + [2.0], 0),
]


def reference_embedding_dedup(rows):
    def normalize(vector, label):
        if (
            label is not None
            and vector
            and None not in vector
            and np.isfinite(vector).all()
            and any(vector)
        ):
            return np.array(vector) / math.hypot(*vector)

    ids = [row[0] for row in rows]
    unit_vectors = [normalize(*row[1:]) for row in rows]

    def is_near_duplicate(i, j):
        comparable = (
            unit_vectors[i] is not None
            and unit_vectors[j] is not None
            and len(unit_vectors[i]) == len(unit_vectors[j])
        )
        return bool(
            i != j
            and rows[i][2] == rows[j][2]
            and comparable
            and unit_vectors[i] @ unit_vectors[j] >= 0.98
        )

    degrees = [
        sum(is_near_duplicate(i, j) for j in range(len(rows))) for i in range(len(rows))
    ]
    components = reference_connected_components(ids, is_near_duplicate)
    return [
        (vec_id, degree, component_id, vec_id is not None and vec_id == component_id)
        for vec_id, degree, component_id in zip(ids, degrees, components)
    ]


def make_dense_sphere_points():
    """Generate points covering a sphere, so many edges cross cell boundaries, plus a tight cluster and exact duplicates."""
    rng = np.random.default_rng(3)
    vectors = [
        *rng.normal(size=(500, 3)),
        *rng.normal([3, 1, 0], 0.2, (120, 3)),
        *np.ones((60, 3)),
    ]
    return [
        (int(vec_id), vector.tolist(), int(vec_id % 7 == 0))
        for vec_id, vector in zip(rng.permutation(680), vectors)
    ]


@pytest.mark.parametrize(
    "sizes",
    [
        {},
        {"cell_rows": 10},
        {"cell_rows": 10, "max_pivots": 5, "block_rows": 40},
        {"cell_rows": 10, "copy_cost": 0},
        {"cell_rows": 10, "copy_cost": 0, "block_rows": 6},
    ],
)
def test_edges_and_components_match_brute_force_for_any_partitioning(spark, sizes):
    rows = make_dense_sphere_points() + EDGE_CASE_ROWS
    result_df = find_near_duplicate_vectors(
        add_conflicting_columns(create_literal_df(spark, rows, SCHEMA).repartition(3)),
        **sizes,
    )
    assert collect_sorted(result_df) == collect_sorted(reference_embedding_dedup(rows))


def test_similarity_threshold_uses_double_precision(spark):
    cosines = {2: 0.98 + 1e-12, 4: 0.98 - 1e-12}
    rows = [
        (vec_id, [cosine, math.sqrt(1 - cosine**2)], vec_id)
        for vec_id, cosine in cosines.items()
    ]
    result_df = find_near_duplicate_vectors(
        create_literal_df(
            spark, [(1, [1.0, 0.0], 2), (3, [1.0, 0.0], 4), *rows], SCHEMA
        )
    )
    assert collect_sorted(result_df) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
        (3, 0, 3, True),
        (4, 0, 4, True),
    ]


def test_copy_cost_reduces_shuffle_of_unclustered_vectors_without_losing_edges(
    spark, monkeypatch
):
    rng = np.random.default_rng(5)
    n = 20_000
    tile_stats = []
    vectors = rng.normal(size=(n, 64))
    vectors[-50:] = vectors[:50] + rng.normal(0, 0.05, (50, 64))
    embeddings_df = spark.createDataFrame(
        pa.table({"vec_id": range(n), "embedding": list(vectors), "label": [0] * n})
    )

    def tile_cells_spy(*args):
        tiles_df = tile_cells(*args)
        tile_stats.append(
            tiles_df.selectExpr(
                "count(DISTINCT cell) AS cells", f"count(*) / {n} AS copies"
            ).first()
        )
        return tiles_df

    def collect_duplicates(**options) -> list[tuple]:
        result_df = find_near_duplicate_vectors(embeddings_df, **options)
        return collect_sorted(
            result_df.filter("n_links > 0").select("vec_id", "component_id")
        )

    monkeypatch.setattr(embedding_dedup, "tile_cells", tile_cells_spy)
    expected = [
        (vec_id + offset, vec_id) for vec_id in range(50) for offset in (0, n - 50)
    ]
    assert (
        collect_duplicates()
        == collect_duplicates(copy_cost=0)
        == collect_sorted(expected)
    )
    default_stats, zero_cost_stats = tile_stats
    assert (
        default_stats.copies < 3 < 6 < zero_cost_stats.copies
        and default_stats.cells < zero_cost_stats.cells
    )


def test_empty_table(spark):
    assert (
        find_near_duplicate_vectors(create_literal_df(spark, [], SCHEMA)).count() == 0
    )


def test_query_matches_brute_force(spark, small):
    rows = [
        tuple(row.values()) for row in read_arrow_table(small, "embeddings").to_pylist()
    ]
    assert collect_sorted(embedding_duplicates(spark, small)) == collect_sorted(
        reference_embedding_dedup(rows)
    )
