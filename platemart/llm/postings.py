"""An inverted index stored as a table: each row is a segment with the posting lists of a few thousand documents.

The index is partitioned by document, so building it needs no shuffle and a frequent term has only a short posting
list in each segment.
"""

import math
import string
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode
from pyspark.sql.pandas.types import from_arrow_schema

from platemart.llm.batches import (
    dictionary_encode_terms,
    lengths_to_offsets,
    offsets_to_parent_indices,
    lookup_indices,
    split_batches_by_bytes,
)
from platemart.llm.corpus import null_to_empty
from platemart.llm.max_score import Segment, build_intersection_list
from platemart.sources.workspace import stage

TERM_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
_ASCII_TERM_CHARS = string.ascii_lowercase + string.digits

# Postings are packed int32 arrays, ordered by term. ``sizes`` holds each term's entry count in ``docs`` and
# ``occurrences``.
_POSTINGS_FIELDS = {
    **dict.fromkeys(("doc_ids", "lengths"), pa.list_(pa.int64())),
    "terms": pa.list_(pa.string()),
    "sizes": pa.list_(pa.int32()),
    **dict.fromkeys(("docs", "occurrences"), pa.binary()),
}
# Each pair has two indices into ``terms`` and an intersection list of ``pair_sizes`` entries, each three int32 values.
# ``pair_weights`` and ``corpus_size`` record the statistics used to compute its joint maximum.
_PAIR_FIELDS = {
    **dict.fromkeys(
        ("pair_terms", "pair_sizes", "joint_maxima", "pair_weights", "corpus_size"),
        pa.list_(pa.int64()),
    ),
    "intersections": pa.binary(),
}
_EMPTY_PAIR_VALUES = [[], [], [], [], [], b""]
SEGMENT = pa.schema(_POSTINGS_FIELDS | _PAIR_FIELDS)


class CorpusStatistics(NamedTuple):
    """The number of documents with at least one term, the total term count, and the IDF ``weights`` of ``terms``."""

    n_documents: int
    n_terms: int
    terms: pa.Array
    weights: np.ndarray

    @property
    def corpus_size(self) -> list[int]:
        return [self.n_documents, self.n_terms]

    def impacts(
        self,
        term_ids: np.ndarray,
        term_freqs: np.ndarray,
        doc_lengths: list[int],
        doc_indices: np.ndarray,
    ) -> np.ndarray:
        """Compute BM25 (k1 = 2, b = 0.5) in integer arithmetic, so scores and ties are the same on any machine."""
        norms = np.array(
            [
                50 + 50 * length * self.n_documents // self.n_terms
                for length in doc_lengths
            ],
            np.int64,
        )
        return self.weights[term_ids] * (
            10**9 * term_freqs // (1000 * term_freqs + 20 * norms[doc_indices])
        )


def _to_single_row_arrays(
    values: list, field_types: dict[str, pa.DataType]
) -> list[pa.Array]:
    return [
        pa.array([value]).cast(dtype)
        for value, dtype in zip(values, field_types.values(), strict=True)
    ]


def _to_segment_batch(
    chunks: list[tuple[pa.Array, np.ndarray, pa.Array, np.ndarray]],
) -> pa.RecordBatch:
    doc_ids, doc_lengths, terms, postings = zip(*chunks)
    encoded_terms = pa.concat_arrays(terms).dictionary_encode()
    codes, doc_indices, term_freqs = np.concatenate(postings, axis=1)
    codes = encoded_terms.indices.to_numpy()[codes]
    order = np.argsort(codes, kind="stable")
    values = [
        pa.concat_arrays(doc_ids).to_pylist(),
        np.concatenate(doc_lengths),
        encoded_terms.dictionary.to_pylist(),
    ]
    values += [
        np.bincount(codes),
        doc_indices[order].tobytes(),
        term_freqs[order].tobytes(),
    ]
    return pa.record_batch(
        _to_single_row_arrays(values, _POSTINGS_FIELDS)
        + _to_single_row_arrays(_EMPTY_PAIR_VALUES, _PAIR_FIELDS),
        SEGMENT,
    )


def build_segments(
    docs: DataFrame, segment_size: int, vocabulary: pa.Array | None = None
) -> DataFrame:
    """Build and stage segments of about ``segment_size`` entries, indexing all terms or only ``vocabulary``."""

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks, n_terms, n_docs, n_entries = [], 0, 0, 0
        for batch in split_batches_by_bytes(batches):
            terms, codes, offsets = dictionary_encode_terms(
                batch["text"], _ASCII_TERM_CHARS
            )
            in_vocabulary = (
                np.ones(len(terms), bool)
                if vocabulary is None
                else lookup_indices(terms, vocabulary) >= 0
            )
            term_doc_keys = (np.cumsum(in_vocabulary) - 1)[codes] * len(
                batch
            ) + offsets_to_parent_indices(offsets)
            term_doc_keys, term_freqs = np.unique(
                term_doc_keys[in_vocabulary[codes]], return_counts=True
            )
            postings = np.array(
                [
                    term_doc_keys // len(batch) + n_terms,
                    term_doc_keys % len(batch) + n_docs,
                    term_freqs,
                ],
                np.int32,
            )
            chunks.append(
                (
                    batch["doc_id"],
                    np.diff(offsets),
                    terms.filter(in_vocabulary),
                    postings,
                )
            )
            n_terms = n_terms + in_vocabulary.sum()
            n_docs = n_docs + len(batch)
            n_entries = n_entries + len(batch) + len(term_doc_keys)
            if n_entries >= segment_size:
                yield _to_segment_batch(chunks)
                chunks, n_terms, n_docs, n_entries = [], 0, 0, 0
        if chunks:
            yield _to_segment_batch(chunks)

    texts = docs.select(col("doc_id").cast("long"), null_to_empty("text").alias("text"))
    return stage(texts.mapInArrow(index_partition, from_arrow_schema(SEGMENT)))


def compute_corpus_statistics(segments: DataFrame, terms: pa.Array) -> CorpusStatistics:
    """Aggregate statistics for ``terms`` over all ``segments``. Reads only lengths and dictionaries, not postings."""

    def extract_doc_freqs(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            term_ids = lookup_indices(batch["terms"].flatten(), terms)
            yield pa.record_batch(
                {"term": term_ids, "df": batch["sizes"].flatten()}
            ).filter(term_ids >= 0)

    doc_lengths = segments.select(explode("lengths").alias("n"))
    n_documents, n_terms = doc_lengths.selectExpr(
        "count_if(n > 0)", "greatest(sum(n), 1)"
    ).first()
    doc_freqs = segments.select("terms", "sizes").mapInArrow(
        extract_doc_freqs, "term int, df int"
    )
    weights = [0] * len(terms)
    for term_id, doc_freq in doc_freqs.groupBy("term").sum("df").collect():
        weights[term_id] = math.floor(
            1000 * math.log((2 * n_documents + 2) / (2 * doc_freq + 1))
        )
    return CorpusStatistics(n_documents, n_terms, terms, np.array(weights, np.int64))


class StoredSegment:
    """A view of one index row, restricted to ``statistics.terms``. Term ids are indices into that array."""

    def __init__(self, row: pa.RecordBatch, statistics: CorpusStatistics) -> None:
        self._row, self._statistics = row, statistics
        self._numbers = lookup_indices(row["terms"].flatten(), statistics.terms)
        self._places = np.full(len(statistics.terms), -1)
        self._places[self._numbers[self._numbers >= 0]] = np.flatnonzero(
            self._numbers >= 0
        )

    def _list(self, name: str) -> np.ndarray:
        return self._row[name].flatten().to_numpy()

    def _packed(self, name: str) -> np.ndarray:
        return np.frombuffer(self._row[name][0].as_buffer(), np.int32)

    def sort_keys(self) -> np.ndarray:
        """Return an ``(id is null, id)`` sort key for each document."""
        ids = self._row["doc_ids"].flatten()
        return np.column_stack(
            [ids.is_null().to_numpy(zero_copy_only=False), ids.fill_null(0).to_numpy()]
        )

    def _score_pairs(
        self, pairs: np.ndarray, sizes: np.ndarray, intersections: np.ndarray
    ) -> np.ndarray:
        """Return the maximum summed impact in each of the concatenated intersection lists, or 0 for an empty list."""
        pair_indices = offsets_to_parent_indices(lengths_to_offsets(sizes))
        doc_lengths = self._list("lengths").tolist()
        entries = intersections.reshape(-1, 3).astype(np.int64)
        maxima = np.zeros(len(pairs), np.int64)
        impacts = self._statistics.impacts(
            pairs[pair_indices], entries[:, 1:], doc_lengths, entries[:, :1]
        )
        np.maximum.at(maxima, pair_indices, impacts.sum(axis=1))
        return maxima

    def joint_maxima(self) -> dict[tuple[int, int], int]:
        """Return the stored joint maxima, or recompute them from the intersection lists if the corpus has changed."""
        pairs = self._numbers[self._list("pair_terms")].reshape(-1, 2)
        maxima = self._list("joint_maxima")
        is_requested = (pairs >= 0).all(axis=1)
        weight_changed = self._statistics.weights[pairs] != self._list(
            "pair_weights"
        ).reshape(-1, 2)
        if (
            weight_changed[is_requested].any()
            or self._list("corpus_size").tolist() != self._statistics.corpus_size
        ):
            maxima = self._score_pairs(
                pairs, self._list("pair_sizes"), self._packed("intersections")
            )
        return dict(
            zip(map(tuple, pairs[is_requested].tolist()), maxima[is_requested].tolist())
        )

    def open(self) -> Segment:
        """Decode the posting lists and compute their impacts, returning a searchable segment."""
        # A term missing from the segment has index -1, which selects the empty list appended here.
        sizes = np.append(self._list("sizes"), 0)
        offsets = lengths_to_offsets(sizes[self._places])
        doc_lengths = self._list("lengths").tolist()
        term_ids = offsets_to_parent_indices(offsets)
        posting_indices = (
            np.arange(offsets[-1])
            + (lengths_to_offsets(sizes)[self._places] - offsets[:-1])[term_ids]
        )
        doc_indices, term_freqs = (
            self._packed(name)[posting_indices].astype(np.int64)
            for name in ("docs", "occurrences")
        )
        impacts = self._statistics.impacts(
            term_ids, term_freqs, doc_lengths, doc_indices
        )
        return Segment(
            len(doc_lengths), offsets, doc_indices, impacts, self.joint_maxima()
        )

    def with_pairs(self, pairs: np.ndarray) -> pa.RecordBatch:
        """Return the row with its intersection lists and joint maxima replaced by those of ``pairs``.

        Pairs with a term missing from this segment are skipped.
        """
        pairs = pairs[(self._places[pairs] >= 0).all(axis=1)]
        postings = np.array([self._packed("docs"), self._packed("occurrences")])
        doc_lengths = self._list("lengths")
        offsets = lengths_to_offsets(self._list("sizes")).tolist()
        local_term_ids = self._places[pairs]
        intersections = [
            build_intersection_list(
                *(
                    postings[:, offsets[local_id] : offsets[local_id + 1]]
                    for local_id in pair
                ),
                doc_lengths
            )
            for pair in local_term_ids.tolist()
        ]
        sizes = np.array(list(map(len, intersections)), np.int64)
        entries = np.vstack([np.zeros((0, 3), np.int32), *intersections])
        values = [
            local_term_ids.ravel(),
            sizes,
            self._score_pairs(pairs, sizes, entries),
        ]
        values += [
            self._statistics.weights[pairs.ravel()],
            self._statistics.corpus_size,
            entries.tobytes(),
        ]
        return pa.record_batch(
            [
                *self._row.select(list(_POSTINGS_FIELDS)).columns,
                *_to_single_row_arrays(values, _PAIR_FIELDS),
            ],
            SEGMENT,
        )


def iter_stored_segments(
    batches: Iterator[pa.RecordBatch], statistics: CorpusStatistics
) -> Iterator[StoredSegment]:
    """Iterate lazily over the segments of a partition."""
    return (
        StoredSegment(batch.slice(row, 1), statistics)
        for batch in batches
        for row in range(len(batch))
    )


def add_pair_intersections(
    segments: DataFrame, statistics: CorpusStatistics, pairs: set[tuple[int, int]]
) -> DataFrame:
    """Intersect the posting lists of ``pairs`` in every segment, and stage them with their maximum joint impacts."""
    sorted_pairs = np.array(sorted(pairs), np.int64).reshape(-1, 2)

    def intersect_postings(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return (
            segment.with_pairs(sorted_pairs)
            for segment in iter_stored_segments(batches, statistics)
        )

    return stage(
        segments.select(*SEGMENT.names).mapInArrow(
            intersect_postings, from_arrow_schema(SEGMENT)
        )
    )
