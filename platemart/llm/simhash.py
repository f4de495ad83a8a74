"""Near-duplicate detection with SimHash, using the pigeonring principle (Qin and Xiao, 2018).

Split two fingerprints with a Hamming distance of at most ``d`` into a ring of ``d + 1`` segments. Then some segment
starts a chain whose first ``k`` segments differ in at most ``k * d / (d + 1)`` bits, that is ``k - 1``, for every
``k``. The chain's prefix provides the join keys that generate candidate pairs, the rest of the chain prunes them, and
the remaining candidates are verified against the full Hamming distance.
"""

import math
from collections.abc import Iterator
from functools import partial
from itertools import accumulate, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, isnull, lit, posexplode, struct, xxhash64

from platemart.errors import InputError
from platemart.llm.batches import (
    lengths_to_offsets,
    offsets_to_parent_indices,
    to_byte_buffer,
    split_words,
    split_batches_by_bytes,
    rebatch_by_key,
)
from platemart.llm.components import UnionFind, with_component_minimum
from platemart.llm.corpus import select_keyed_rows, select_keyed_texts
from platemart.llm.tiles import tile_cells
from platemart.session import repartition_by_keys
from platemart.sources.workspace import materialize

FINGERPRINT_BITS = 64
HASH_SEED = 42
_MAX_KEY_CHAIN_LENGTH = 5
_TARGET_COLLISIONS_PER_BUCKET = 4


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words, word_offsets = split_words(texts)
    buffer, byte_offsets = to_byte_buffer(words, after=b" ")
    n_words = np.diff(word_offsets)
    n_shingles = np.maximum(n_words - shingle_words + 1, n_words > 0)
    shingle_offsets = lengths_to_offsets(n_shingles)
    text_indices = offsets_to_parent_indices(shingle_offsets)
    begin = (
        np.arange(len(text_indices))
        - shingle_offsets[text_indices]
        + word_offsets[text_indices]
    )
    end = np.minimum(begin + shingle_words, word_offsets[text_indices + 1])
    shingles = map(
        buffer.tobytes().__getitem__,
        map(slice, byte_offsets[begin].tolist(), (byte_offsets[end] - 1).tolist()),
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(HASH_SEED)),
        np.uint64,
        len(text_indices),
    )

    fingerprints = np.zeros(len(texts), np.uint64)
    has_shingles = n_shingles > 0
    starts = shingle_offsets[:-1][has_shingles]
    majority_threshold = n_shingles[has_shingles] // 2
    for bit in np.arange(FINGERPRINT_BITS, dtype=np.uint64):
        fingerprints[has_shingles] |= (
            np.add.reduceat((hashes >> bit) & 1, starts) > majority_threshold
        ).astype(np.uint64) << bit
    return fingerprints.view(np.int64)


def fingerprint_documents(docs: DataFrame, shingle_words: int = 4) -> DataFrame:
    """Return each ``doc`` with its 64-bit ``fingerprint``: the bits set in more than half of its XXH64 shingle hashes.

    A text shorter than a shingle is treated as one shingle. A text without words has fingerprint zero.
    """

    def fingerprint_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "fingerprint": _compute_fingerprints(batch["text"], shingle_words),
                }
            )

    return select_keyed_texts(docs).mapInArrow(
        fingerprint_partition,
        "doc struct<doc_id: long, text_hash: long>, fingerprint long",
    )


def _ring_segment_masks(max_distance: int, start: int) -> list[int]:
    """Return the bitmasks of both halves of every segment, in ring order from segment ``start``."""
    n_halves = 2 * (max_distance + 1)
    masks = [
        (1 << (FINGERPRINT_BITS * (half + 1) // n_halves))
        - (1 << (FINGERPRINT_BITS * half // n_halves))
        for half in range(n_halves)
    ]
    return masks[2 * start :] + masks[: 2 * start]


def build_chain_keys(max_distance: int, chain_length: int) -> list[tuple[int, int]]:
    """Return ``(start, mask)`` pairs such that two near-duplicates match under some mask of their chain's start.

    In a chain that satisfies the distance bound, the first segment is equal and the ``k``-th differing bit lies at
    least ``k`` segments later. Each mask covers ``chain_length`` segments, excluding one admissible combination of the
    half segments that contain those bits.
    """
    choices = combinations(range(2 * chain_length), chain_length - 1)
    admissible = [
        halves
        for halves in choices
        if all(half >= 2 * k for k, half in enumerate(halves, 1))
    ]
    rings = [
        _ring_segment_masks(max_distance, start)[: 2 * chain_length]
        for start in range(max_distance + 1)
    ]
    return [
        (start, sum(ring) - sum(ring[half] for half in halves))
        for start, ring in enumerate(rings)
        for halves in admissible
    ]


def _choose_chain_length(n_fingerprints: int, max_distance: int) -> int:
    """Return the shortest chain length whose keys are long enough to put unrelated fingerprints in separate buckets."""
    key_bits = math.log2(max(n_fingerprints / _TARGET_COLLISIONS_PER_BUCKET, 1))
    chain_length = math.ceil(2 * key_bits * (max_distance + 1) / FINGERPRINT_BITS) - 1
    return max(1, min(chain_length, max_distance + 1, _MAX_KEY_CHAIN_LENGTH))


def _link_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each row with the later rows of its tile, and emit a spanning forest instead of all matching pairs."""
    n_segments = max_distance + 1
    prefix_masks = np.array(
        [
            list(accumulate(_ring_segment_masks(max_distance, start)))[1::2]
            for start in range(n_segments)
        ],
        np.uint64,
    )
    for batch in rebatch_by_key(batches, "tile"):
        tile, start, nodes = (
            batch[name].to_numpy() for name in ("tile", "start", "node")
        )
        bits = nodes.view(np.uint64)
        forest = UnionFind(nodes)
        active = np.arange(len(nodes))
        n_later_rows = np.searchsorted(tile, tile, "right") - active - 1
        for offset in range(1, n_later_rows.max(initial=0) + 1):
            left = active = active[n_later_rows[active] >= offset]
            diff_bits = bits[left] ^ bits[left + offset]
            for length in range(1, n_segments):
                prefix_distance = np.bitwise_count(
                    diff_bits & prefix_masks[start[left], length - 1]
                )
                viable = prefix_distance <= length * max_distance // n_segments
                left, diff_bits = left[viable], diff_bits[viable]
            left = left[np.bitwise_count(diff_bits) <= max_distance]
            forest.link(left, left + offset)
        yield pa.record_batch(forest.stars())


def link_fingerprints(
    nodes: DataFrame,
    max_distance: int = 4,
    chain_length: int | None = None,
    block_rows: int = 2048,
) -> DataFrame:
    """Return edges that form the same connected components as linking all pairs within ``max_distance``.

    The ``node`` column holds distinct fingerprints. ``chain_length`` is the number of segments in the join keys and by
    default grows with the input. Like ``block_rows``, it affects only performance, never the components.
    """
    if not 0 <= max_distance < FINGERPRINT_BITS // 2:
        raise InputError(f"max_distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    keys = build_chain_keys(
        max_distance, chain_length or _choose_chain_length(nodes.count(), max_distance)
    )
    masks = np.array([mask for _, mask in keys], np.uint64).view(np.int64).tolist()
    keyed = nodes.select(
        "node", posexplode(lit(masks).cast("array<long>")).alias("key", "mask")
    )
    bucketed = keyed.select(
        "node", "key", col("node").bitwiseAND(col("mask")).alias("shared_bits")
    )
    tiles = tile_cells(bucketed, ["key", "shared_bits"], block_rows).select(
        xxhash64("key", "shared_bits", "low", "high").alias("tile"),
        get(lit([start for start, _ in keys]), "key").alias("start"),
        "node",
    )
    link_partition = partial(_link_tiles, max_distance=max_distance)
    return (
        repartition_by_keys(tiles, "tile")
        .sortWithinPartitions("tile")
        .mapInArrow(link_partition, "node long, parent long")
    )


def _find_group_representatives(
    fingerprinted: DataFrame, max_distance: int
) -> DataFrame:
    """Map each distinct fingerprint to its group's first ``doc``. Duplicate fingerprints are compared only once."""
    first_doc = F.min(struct(isnull("doc.doc_id").alias("without_id"), "doc")).alias(
        "first"
    )
    nodes = materialize(
        fingerprinted.groupBy(col("fingerprint").alias("node")).agg(first_doc)
    )
    grouped = with_component_minimum(
        nodes, materialize(link_fingerprints(nodes, max_distance)), "first"
    )
    return grouped.selectExpr("node AS fingerprint", "first.doc AS leader")


def find_simhash_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the connected component) per row.

    Fingerprints are linked if their Hamming distance is at most ``max_distance``. Null, empty and blank texts have
    fingerprint zero and are linked like any other. Texts are never truncated, and duplicate rows are preserved. A
    document with a null id is linked as usual, and ``component_id`` is null only if every id in the component is null.
    Other columns are ignored, and empty input produces empty output.
    """
    fingerprinted = materialize(fingerprint_documents(docs, shingle_words))
    grouped = fingerprinted.join(
        _find_group_representatives(fingerprinted, max_distance), "fingerprint"
    )
    return grouped.selectExpr(
        "doc.doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Keep the row with the smallest id in each group from :func:`find_simhash_groups`, with all its columns.

    Ties on the id are broken by the text hash, and only one of any duplicate rows is kept.
    """
    representatives = _find_group_representatives(
        fingerprint_documents(docs, shingle_words), max_distance
    ).selectExpr("leader AS doc")
    # Match the join key types exactly. Even a nullability mismatch would add a cast and shuffle the texts again.
    keyed_rows = select_keyed_rows(docs).withColumn(
        "doc", col("doc").cast(representatives.schema["doc"].dataType)
    )
    return (
        keyed_rows.dropDuplicates(["doc"])
        .join(representatives.distinct(), "doc", "left_semi")
        .select("row.*")
    )
