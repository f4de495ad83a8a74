import random
import re
from collections import Counter

import pytest

from platemart.errors import InputError
from platemart.llm.divergence import (
    deduplicate_texts,
    compute_divergence_from_counts,
    compute_source_divergence,
    compute_term_counts,
)
from platemart.llm.queries import source_divergence_report
from platemart.operators.lookups import BROADCAST_CONFIG_KEY
from platemart.sources.literals import create_literal_df
from tests.llm.samples import (
    collect_sorted,
    lower,
    make_edge_case_documents,
    generate_text,
    add_conflicting_columns,
)
from tests.support import assert_matches_sql

SCHEMA = "lang string, source string, text string"


def corpus(spark, rows):
    conflicting_columns = (
        "0 AS hash",
        "0 AS term",
        "0 AS n",
        "0 AS origins",
        "0 AS may_repeat",
    )
    return add_conflicting_columns(
        create_literal_df(spark, rows, SCHEMA).repartition(3)
    ).selectExpr("*", *conflicting_columns)


def reference_divergence(
    rows: list[tuple], min_documents: int, smoothing: int, top_terms: int
):
    """Compute divergence densely over every source and vocabulary term, without deduplicating documents."""

    def distance(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    for lang in {row[0] or "" for row in rows}:
        docs = [
            (source or "", lower(text))
            for row_lang, source, text in rows
            if (row_lang or "") == lang
        ]
        docs = [
            (source, re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text))
            for source, text in docs
        ]
        vocab = [
            term
            for term, n in Counter(t for _, terms in docs for t in set(terms)).items()
            if n >= min_documents
        ]
        counts = {
            name: Counter(t for source, terms in docs if source == name for t in terms)
            for name, _ in docs
        }

        def smoothed_distribution(term_counts: Counter) -> dict[str, int]:
            total = sum(term_counts[term] + smoothing for term in vocab)
            return {
                term: 1 + 10**9 * (term_counts[term] + smoothing) // total
                for term in vocab
            }

        p, q = {
            name: smoothed_distribution(term_counts)
            for name, term_counts in counts.items()
        }, smoothed_distribution(sum(counts.values(), Counter()))
        for name in counts:
            pair_distances = {
                other: sum(distance(p[name][t], p[other][t]) for t in vocab)
                for other in counts
                if other != name
            }
            term_distances = {
                t: distance(p[name][t], q[t])
                for t in vocab
                if counts[name][t] and p[name][t] > q[t]
            }
            for part, distances, limit in (
                ("pair", pair_distances, None),
                ("term", term_distances, top_terms),
            ):
                ranked = sorted(
                    distances, key=lambda item: (-distances[item], item.encode())
                )[:limit]
                yield from (
                    (lang, name, part, item, distances[item], rank)
                    for rank, item in enumerate(ranked, 1)
                )


@pytest.mark.parametrize(("broadcast_bytes", "smoothing"), [(1 << 20, 2), (0, 10**12)])
def test_sparse_deduplicated_divergence_matches_dense_reference(
    spark, setting, broadcast_bytes, smoothing
):
    setting(BROADCAST_CONFIG_KEY, broadcast_bytes)
    rng = random.Random(0)
    texts = [
        f"{generate_text(seed, 30)} Ba2ba_É {generate_text(seed, 5).upper()}"
        for seed in range(40)
    ]
    rows = [
        tuple(map(rng.choice, (["de", "fr", None], ["a", "B", "é", None], texts)))
        for _ in range(150)
    ]
    rows += [("fr", "odd", text) for _, text in make_edge_case_documents()] + [
        ("fr", "hot", texts[0])
    ] * 300
    rows += [
        ("fr", "silent", None),
        ("fr", "mute", "42"),
        ("", "", texts[1]),
        ("xx", "a", "once"),
        ("xx", "b", ""),
    ]
    result_df = compute_source_divergence(
        corpus(spark, rows), min_documents=3, smoothing=smoothing, top_terms=4
    )
    assert collect_sorted(result_df) == collect_sorted(
        reference_divergence(rows, 3, smoothing, 4)
    )


def test_deduplicates_per_language_and_keeps_source_counts(spark):
    rows = [("de", "a", "x")] * 3 + [
        ("de", "b", "x"),
        ("fr", "a", "x"),
        ("de", "a", "y"),
    ]
    deduped_rows = deduplicate_texts(create_literal_df(spark, rows, SCHEMA)).collect()
    assert sorted(
        (lang, text, sorted(map(tuple, origins)))
        for lang, text, origins in deduped_rows
    ) == [
        ("de", "x", [("a", 3), ("b", 1)]),
        ("de", "y", [("a", 1)]),
        ("fr", "x", [("a", 1)]),
    ]


def test_divergence_from_appended_counts_matches_full_recompute(spark, tmp_path):
    first_crawl = [
        ("de", "ab"[seed % 2], generate_text(seed % 5, 30)) for seed in range(12)
    ] + [("de", "a", "seldom")] * 2
    second_crawl = [
        ("de", "c", f"{generate_text(1, 30)} seldom"),
        ("de", "a", generate_text(7, 30)),
        ("de", "mute", None),
        (None, None, "x"),
    ]
    for crawl in (first_crawl, second_crawl):
        compute_term_counts(corpus(spark, crawl)).write.parquet(
            str(tmp_path / "counts"), mode="append"
        )
    result_df = compute_divergence_from_counts(
        spark.read.parquet(str(tmp_path / "counts")), min_documents=3
    )
    assert collect_sorted(result_df) == collect_sorted(
        reference_divergence(first_crawl + second_crawl, 3, 2, 10)
    )
    with pytest.raises(InputError, match="n_documents"):
        compute_divergence_from_counts(corpus(spark, first_crawl))


def test_empty_table(spark):
    assert compute_source_divergence(corpus(spark, [])).collect() == []
    assert (
        compute_divergence_from_counts(compute_term_counts(corpus(spark, []))).collect()
        == []
    )


def test_query_matches_reference_sql(spark, medium):
    assert_matches_sql(
        source_divergence_report(spark, medium), medium, "source_divergence_report"
    )
