"""Exact top-k BM25 retrieval for a set of queries, using MaxScore with precomputed upper bounds for term pairs.

A single scan converts the corpus into segments of posting lists, which also provide the corpus statistics. A pass over
the segments stores intersection lists and joint maximum scores for terms that co-occur in queries. Each task then
searches its segments, carrying each query's score threshold from one to the next. Only the top hits of each task are
shuffled.
"""

from collections.abc import Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    collect_set,
    desc,
    explode,
    lit,
    pmod,
    regexp_extract_all,
    row_number,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from platemart.errors import InputError
from platemart.llm.batches import lengths_to_offsets, offsets_to_parent_indices
from platemart.llm.corpus import ascii_lower
from platemart.llm.postings import (
    SEGMENT,
    TERM_PATTERN,
    CorpusStatistics,
    build_segments,
    compute_corpus_statistics,
    add_pair_intersections,
    iter_stored_segments,
)
from platemart.operators.checks import require_columns
from platemart.sources.literals import create_literal_df
from platemart.sources.workspace import stage

BLOCK_BYTES = 1 << 22
SEGMENT_SIZE = 1 << 20

# Number of salt buckets for the first top-k merge, so that no single task receives all hits for one query.
_MERGE_PARTS = 16


class _QueryBlock:
    """A batch of query items sent to the executors together, along with their distinct ``terms``."""

    def __init__(self, terms_by_item: dict[object, list[str]]) -> None:
        term_ids = {
            term: term_id
            for term_id, term in enumerate(sorted(set().union(*terms_by_item.values())))
        }
        self.item_ids = list(terms_by_item)
        self.terms = pa.array(list(term_ids), pa.string())
        self._queries = [
            [term_ids[term] for term in terms] for terms in terms_by_item.values()
        ]

    def queries(self, statistics: CorpusStatistics) -> list[list[int]]:
        """Return each item's term ids with non-zero weight, rarest first."""
        weights = statistics.weights.tolist()
        weighted_queries = (
            [term for term in terms if weights[term]] for terms in self._queries
        )
        return [
            sorted(terms, key=lambda term: (-weights[term], term))
            for terms in weighted_queries
        ]

    def pairs(self, statistics: CorpusStatistics) -> set[tuple[int, int]]:
        """Return pairs of similarly weighted terms from each query. These tighten the bounds most, by up to half."""
        return {pair for terms in self.queries(statistics) for pair in pairwise(terms)}


def _query_blocks(items: DataFrame, block_bytes: int) -> Iterator[_QueryBlock]:
    """Yield the items that have at least one term, starting a new block once the current one reaches ``block_bytes``."""
    terms = items.select(
        "item_id",
        explode(regexp_extract_all(ascii_lower(col("text")), lit(TERM_PATTERN), 0)),
    )
    block, size_bytes = {}, 0
    for item_id, item_terms in stage(
        terms.groupBy("item_id").agg(collect_set("col").alias("terms"))
    ).toLocalIterator():
        block[item_id] = item_terms
        size_bytes += sum(len(term.encode()) + 8 for term in item_terms)
        if size_bytes >= block_bytes:
            yield _QueryBlock(block)
            block, size_bytes = {}, 0
    if block:
        yield _QueryBlock(block)


def _top_k_per_task(
    index: DataFrame,
    block: _QueryBlock,
    statistics: CorpusStatistics,
    schema: StructType,
    k: int,
) -> DataFrame:
    """Return each task's top ``k`` documents for every query in ``block``."""
    queries = block.queries(statistics)
    item_ids = block.item_ids

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Each hit is the negated score followed by the document's sort key, so ascending order is rank order.
        top_hits = [np.zeros((0, 3), np.int64)] * len(queries)
        for stored_segment in iter_stored_segments(batches, statistics):
            segment = stored_segment.open()
            sort_keys = stored_segment.sort_keys()
            for query_idx, (terms, hits) in enumerate(zip(queries, top_hits)):
                doc_idx, scores = segment.search(
                    terms, k, -hits[-1, 0] if len(hits) == k else 1
                )
                hits = np.concatenate(
                    [hits, np.column_stack([-scores, sort_keys[doc_idx]])]
                )
                top_hits[query_idx] = hits[np.lexsort(hits.T[::-1])[:k]]
        hits = np.concatenate(top_hits)
        arrow_schema = to_arrow_schema(schema)
        hit_item_ids = pa.array(item_ids, arrow_schema[0].type).take(
            offsets_to_parent_indices(lengths_to_offsets(list(map(len, top_hits))))
        )
        yield pa.record_batch(
            [hit_item_ids, pa.array(hits[:, 2], mask=hits[:, 1] > 0), -hits[:, 0]],
            schema=arrow_schema,
        )

    return index.mapInArrow(search_partition, schema)


def _rank_hits(
    items: DataFrame,
    searches: Iterable[tuple[DataFrame, _QueryBlock, CorpusStatistics]],
    k: int,
) -> DataFrame:
    if k < 1:
        raise InputError("k must be at least 1")
    schema = StructType(
        [
            *items.select("item_id").schema.toNullable(),
            *StructType.fromDDL("doc_id long, score long"),
        ]
    )
    block_hits = (_top_k_per_task(*search, schema, k) for search in searches)
    hits = reduce(
        DataFrame.union,
        block_hits,
        create_literal_df(items.sparkSession, [], schema.toDDL()),
    )
    for salt_cols in ([pmod(xxhash64("doc_id"), lit(_MERGE_PARTS))], []):
        rank_window = Window.partitionBy("item_id", *salt_cols).orderBy(
            desc("score"), asc_nulls_last("doc_id")
        )
        hits = hits.withColumn("rank", row_number().over(rank_window)).where(
            col("rank") <= k
        )
    return hits.select("item_id", "rank", "doc_id", "score")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 50,
    block_bytes: int = BLOCK_BYTES,
    segment_size: int = SEGMENT_SIZE,
) -> DataFrame:
    """Return each item's top ``k`` documents with a positive score, as ``item_id``, ``rank``, ``doc_id`` and ``score``.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased. The score is the sum of
    :meth:`CorpusStatistics.impacts` over the item's distinct terms, each weighted by
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``. Items are sent to the executors in blocks of about ``block_bytes``, and
    each block gets an index of its own terms and term pairs. To search the same corpus repeatedly, use
    :func:`build_index` and :func:`search_index`.

    Null and empty texts have no terms, so they never match, either as queries or as documents. Texts are never
    truncated. Ties are broken by ascending ``doc_id``, nulls last. Duplicate rows in ``docs`` are separate documents,
    while rows that share an ``item_id`` are merged into one query with all their terms. Other columns are ignored, and
    empty input produces empty output.
    """

    def index_block(
        block: _QueryBlock,
    ) -> tuple[DataFrame, _QueryBlock, CorpusStatistics]:
        segments = build_segments(docs, segment_size, block.terms)
        statistics = compute_corpus_statistics(segments, block.terms)
        return (
            add_pair_intersections(segments, statistics, block.pairs(statistics)),
            block,
            statistics,
        )

    return _rank_hits(items, map(index_block, _query_blocks(items, block_bytes)), k)


def build_index(
    docs: DataFrame,
    query_log: DataFrame | None = None,
    segment_size: int = SEGMENT_SIZE,
) -> DataFrame:
    """Build an inverted index of ``docs``, with term-pair bounds from ``query_log``, for storage as Parquet.

    The union of two indexes is the index of the combined corpus, so new documents can be added by appending their
    segments without rewriting existing ones. Nulls and duplicates are handled as in :func:`rank_documents`.
    """
    segments = build_segments(docs, segment_size)
    return segments if query_log is None else with_pair_bounds(segments, query_log)


def with_pair_bounds(
    index: DataFrame, query_log: DataFrame, log_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add intersection lists to the index for the term pairs in about ``log_bytes`` of representative queries.

    Bounds only improve pruning and never change search results. They remain exact when segments are added or removed,
    so they only need to be recomputed if the query distribution changes.
    """
    if (block := next(_query_blocks(query_log, log_bytes), None)) is None:
        return index
    statistics = compute_corpus_statistics(
        require_columns(index, SEGMENT.names, "index"), block.terms
    )
    return add_pair_intersections(index, statistics, block.pairs(statistics))


def search_index(
    index: DataFrame, items: DataFrame, k: int = 50, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Search a prebuilt index for any items, matching :func:`rank_documents` without reading the documents."""
    index = require_columns(index, SEGMENT.names, "index").select(*SEGMENT.names)
    blocks = _query_blocks(items, block_bytes)
    return _rank_hits(
        items,
        (
            (index, block, compute_corpus_statistics(index, block.terms))
            for block in blocks
        ),
        k,
    )
