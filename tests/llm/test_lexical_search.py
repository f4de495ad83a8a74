import math
import re
from collections import Counter
from itertools import combinations, pairwise

import numpy as np
import pyarrow as pa
import pytest

from platemart.errors import InputError
from platemart.llm.batches import lengths_to_offsets
from platemart.llm.lexical_search import (
    build_index,
    rank_documents,
    search_index,
    with_pair_bounds,
)
from platemart.llm.max_score import Segment, build_intersection_list
from platemart.llm.postings import (
    TERM_PATTERN,
    compute_corpus_statistics,
    iter_stored_segments,
)
from platemart.llm.queries import benchmark_search_results
from platemart.sources.literals import create_literal_df
from tests.llm.samples import (
    documents,
    collect_sorted,
    lower,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql


def items(spark, rows):
    return add_conflicting_columns(
        create_literal_df(spark, rows, "item_id string, text string")
    )


def segment(impacts: np.ndarray, pairs) -> Segment:
    """Build a segment from a dense impact matrix with one row per term."""
    terms, docs = impacts.nonzero()
    postings = (
        impacts.shape[1],
        lengths_to_offsets((impacts > 0).sum(axis=1)),
        docs,
        impacts[terms, docs],
    )
    impacts_by_pair = {
        pair: impacts[list(pair)]
        for pair in pairs
        if impacts[list(pair)].any(axis=1).all()
    }
    return Segment(
        *postings,
        {
            pair: int((pair_impacts.sum(axis=0) * pair_impacts.all(axis=0)).max())
            for pair, pair_impacts in impacts_by_pair.items()
        },
    )


def joint_maxima(index_df, *terms: str) -> dict[tuple[str, str], int]:
    """Return the highest joint maximum in ``index_df`` for each pair of ``terms`` with a stored intersection list."""
    segments = iter_stored_segments(
        index_df.toArrow().to_batches(),
        compute_corpus_statistics(index_df, pa.array(terms)),
    )
    pair_maxima = (
        (pair, value)
        for stored_segment in segments
        for pair, value in stored_segment.joint_maxima().items()
    )
    return dict(
        sorted(
            (tuple(sorted(terms[term_id] for term_id in pair)), value)
            for pair, value in pair_maxima
        )
    )


def reference_ranking(docs: list[tuple], queries: dict, k: int):
    doc_term_freqs = [
        (doc_id, Counter(re.findall(TERM_PATTERN, lower(text))))
        for doc_id, text in docs
    ]
    n_documents = sum(bool(tf) for _, tf in doc_term_freqs)
    n_terms = sum(tf.total() for _, tf in doc_term_freqs)
    doc_freq = Counter(term for _, tf in doc_term_freqs for term in tf)

    def compute_impact(term: str, tf: Counter) -> int:
        length_norm = 50 + 50 * tf.total() * n_documents // n_terms
        idf = math.floor(
            1000 * math.log((2 * n_documents + 2) / (2 * doc_freq[term] + 1))
        )
        return idf * (10**9 * tf[term] // (1000 * tf[term] + 20 * length_norm))

    for item_id, text in queries.items():
        terms = set(re.findall(TERM_PATTERN, lower(text)))
        scored_docs = [
            (doc_id, sum(compute_impact(term, tf) for term in terms & tf.keys()))
            for doc_id, tf in doc_term_freqs
        ]
        top_k = sorted(
            (hit for hit in scored_docs if hit[1]),
            key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0),
        )[:k]
        yield from ((item_id, rank, *hit) for rank, hit in enumerate(top_k, 1))


def test_pair_bound_is_tighter_when_term_maxima_are_in_different_documents():
    impacts = np.array([[10, 0, 0, 0], [0, 6, 1, 0], [0, 0, 2, 6]])
    assert segment(impacts, []).bounds([0, 1, 2]) == [22, 12, 6, 0]
    assert segment(impacts, [(0, 1), (1, 2)]).bounds([0, 1, 2]) == [16, 6, 6, 0]


def test_pair_bound_applies_to_non_adjacent_query_terms():
    impacts = np.array([[10, 0, 0, 0], [0, 6, 1, 0], [0, 0, 2, 6]])
    assert segment(impacts, [(2, 0)]).bounds([0, 1, 2]) == [16, 12, 6, 0]


@pytest.mark.parametrize(
    "pairs", [list(pairwise(range(9))), list(combinations(range(9), 2))]
)
@pytest.mark.parametrize("seed", range(20))
def test_pair_bounds_are_valid_and_never_prune_top_k_documents(seed, pairs):
    rng = np.random.default_rng(seed)
    terms = list(range(9))
    impacts = rng.geometric(0.3, (9, 300)) * (
        rng.random((9, 300)) < np.linspace(0, 0.5, 9)[:, None]
    )
    impacts *= np.arange(9, 0, -1)[:, None]
    segment_with_pairs = segment(impacts, pairs)
    total_scores = impacts.sum(axis=0)
    true_bounds = [impacts[start:].sum(axis=0).max() for start in range(10)]
    assert np.all(
        np.diff(
            [
                true_bounds,
                segment_with_pairs.bounds(terms),
                segment(impacts, []).bounds(terms),
            ],
            axis=0,
        )
        >= 0
    )
    docs, scores = segment_with_pairs.search(terms, 5, 1)
    assert list(scores) == list(total_scores[docs]) and len(docs) < 100
    assert set(np.flatnonzero(total_scores >= np.sort(total_scores)[-5])) <= set(docs)


@pytest.mark.parametrize("options", [{}, {"block_bytes": 600, "segment_size": 1}])
def test_ranking_matches_brute_force_for_any_block_and_segment_size(
    spark, setting, options
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 17)
    docs = [
        (i, generate_text(i % 150, 20 + i % 150)) for i in range(200)
    ] + make_edge_case_documents()
    docs += [(-i, "Tied R2D2 text") for i in range(1, 30)] + [(None, "tied r2d2 text")]
    queries = {
        str(seed): generate_text(seed, 12) for seed in (3, 60, 904, 905, 907, 908)
    }
    queries |= {
        None: "r2d2, R2D2!",
        "odd": "É İ 🙂",
        "unknown": "zzz",
        "blank": " ",
        "null": None,
    }
    query_rows = [
        *queries.items(),
        ("3", queries["3"]),
        ("twice", "tied"),
        ("twice", "ba"),
    ]
    result_df = rank_documents(
        documents(spark, docs), items(spark, query_rows), k=7, **options
    )
    assert collect_sorted(result_df) == collect_sorted(
        reference_ranking(docs, queries | {"twice": "tied ba"}, 7)
    )


def test_persisted_index_serves_logged_and_unseen_queries(spark, setting, tmp_path):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", 7)
    docs = [
        (i, generate_text(i, 20 + i)) for i in range(120)
    ] + make_edge_case_documents()
    logged_queries = {str(seed): generate_text(seed, 12) for seed in (3, 60)}
    index_df = build_index(
        documents(spark, docs),
        items(spark, list(logged_queries.items())),
        segment_size=900,
    )
    index_df.write.parquet(str(tmp_path / "index"))
    queries = logged_queries | {
        "mixed": f"{generate_text(3, 9)} {generate_text(77, 9)}",
        "odd": "É İ 🙂",
        "unknown": "zzz",
        "null": None,
    }
    result_df = search_index(
        spark.read.parquet(str(tmp_path / "index")),
        items(spark, list(queries.items())),
        k=5,
    )
    assert collect_sorted(result_df) == collect_sorted(
        reference_ranking(docs, queries, 5)
    )


@pytest.mark.parametrize("seed", range(20))
def test_intersection_list_equals_pareto_frontier(seed):
    rng = np.random.default_rng(seed)
    term_freqs = rng.geometric(0.5, (2, 400)) * (rng.random((2, 400)) < 0.6)
    lengths = rng.integers(30, 60, 400)
    intersection_list = build_intersection_list(
        *(np.array([np.flatnonzero(row), row[row > 0]]) for row in term_freqs), lengths
    )
    candidates = {
        (tf_a, tf_b, -length)
        for tf_a, tf_b, length in zip(*term_freqs, lengths)
        if tf_a and tf_b
    }
    pareto_frontier = [
        entry
        for entry in candidates
        if sum(all(np.greater_equal(other, entry)) for other in candidates) == 1
    ]
    assert sorted(
        (tf_a, tf_b, -lengths[doc]) for doc, tf_a, tf_b in intersection_list
    ) == sorted(pareto_frontier)
    assert (term_freqs[:, intersection_list[:, 0]].T == intersection_list[:, 1:]).all()


def test_pair_bounds_stay_exact_when_documents_are_added(spark):
    rng = np.random.default_rng(0)
    old_docs = [
        (i, "ash elm " + " ".join(rng.choice(["ash", "elm", "oak"], i)))
        for i in range(40)
    ]
    old_docs += [(i, "fir") for i in range(40, 50)]
    new_docs = [(50, "oak " * 40_000), (51, "yew")]
    query_log_df = items(spark, [("trees", "ash elm"), ("apart", "fir ash")])
    base_index_df = build_index(documents(spark, old_docs), query_log_df)
    merged_index_df = base_index_df.union(build_index(documents(spark, new_docs)))
    for index_df, docs in (
        (base_index_df, old_docs),
        (merged_index_df, old_docs + new_docs),
        (with_pair_bounds(merged_index_df, query_log_df), old_docs + new_docs),
    ):
        expected = list(
            reference_ranking(docs, {"trees": "ash elm", "apart": "fir ash"}, 2)
        )
        assert joint_maxima(index_df, "ash", "elm", "fir") == {
            ("ash", "elm"): expected[0][-1],
            ("ash", "fir"): 0,
        }
        assert collect_sorted(
            search_index(index_df, query_log_df, 2)
        ) == collect_sorted(expected)


def test_search_accepts_empty_index_and_rejects_invalid_schema(spark):
    queries_df = items(spark, [("a", "x")])
    assert (
        search_index(
            build_index(documents(spark, []), items(spark, [])), queries_df
        ).collect()
        == []
    )
    with pytest.raises(InputError, match="doc_ids"):
        search_index(documents(spark, []), queries_df)


def test_term_with_zero_idf_returns_no_results(spark):
    docs_df = documents(spark, [(i, "same") for i in range(600)])
    assert rank_documents(docs_df, items(spark, [("a", "same")])).collect() == []


@pytest.mark.parametrize(
    ("docs", "queries"),
    [([], [("a", "x")]), ([(1, "x")], []), ([(None, None)], [("a", "x")])],
)
def test_empty_corpus_or_queries_return_no_results(spark, docs, queries):
    assert rank_documents(documents(spark, docs), items(spark, queries)).collect() == []


def test_query_matches_reference_sql(spark, medium):
    assert_matches_sql(
        benchmark_search_results(spark, medium), medium, "benchmark_search_results"
    )
