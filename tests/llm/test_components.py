import random

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from platemart.llm.batches import split_batches_by_bytes, rebatch_by_key
from platemart.llm.components import find_connected_components
from platemart.llm.tiles import tile_cells
from platemart.sources.literals import create_literal_df
from tests.llm.samples import collect_sorted


@pytest.mark.parametrize("shuffled", [False, True])
def test_finds_components_of_path_and_star_graphs_across_partitions(
    spark, setting, shuffled
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    path = random.Random(1).sample(range(200), 200) if shuffled else list(range(200))
    edges = [(max(pair), min(pair)) for pair in zip(path, path[1:])] + [
        (2000, leaf) for leaf in range(1000, 1100)
    ]
    components_df = find_connected_components(
        create_literal_df(spark, edges * 2, "node long, parent long").repartition(4)
    )
    expected = [(node, 0) for node in range(1, 200)] + [
        (node, 1000) for node in [*range(1001, 1100), 2000]
    ]
    assert collect_sorted(components_df) == collect_sorted(expected)


def test_splits_skewed_cell_into_bounded_tiles_covering_all_pairs(spark):
    nodes_df = spark.range(330).selectExpr("id AS node", "if(id < 300, 0, id) AS cell")
    tiles = (
        tile_cells(nodes_df, ["cell"], 50)
        .groupBy("cell", "low", "high")
        .agg({"node": "collect_list"})
        .collect()
    )
    assert (
        max(len(tile[3]) for tile in tiles) < 150
        and sum(tile.cell > 0 for tile in tiles) == 30
    )
    assert (
        len({(a, b) for tile in tiles for a in tile[3] for b in tile[3] if a < b})
        == 300 * 299 // 2
    )


def test_probe_rows_are_not_replicated_when_cell_has_few_members(spark):
    nodes_df = spark.range(520).selectExpr(
        "id AS node", "0 AS cell", "id >= 20 AS visits"
    )
    counts_df = (
        tile_cells(nodes_df, ["cell"], 50, col("visits")).groupBy("visits").count()
    )
    assert collect_sorted(counts_df) == [(False, 20 * 11), (True, 500)]


def test_rebatch_never_splits_a_key_across_batches():
    keys = [1, 1, 1, 1, 1, 2, 3, 3, 4, 4, 4, 4, 5]
    tables = list(rebatch_by_key(pa.table({"key": keys}).to_batches(3), "key", rows=2))
    assert [table["key"].to_pylist() for table in tables] == [
        [1] * 5,
        [2, 3, 3],
        [4, 4, 4, 4, 5],
    ]


def test_split_by_bytes_preserves_all_rows():
    texts = ["x" * 1_500_000, "", "y" * 5_000_000, "z"]
    batches = list(split_batches_by_bytes([pa.record_batch({"text": texts})]))
    assert (
        len(batches) == 2
        and [text for batch in batches for text in batch["text"].to_pylist()] == texts
    )
