import math
import re

import pytest

from platemart.llm.decontamination import (
    WORD_PATTERN,
    find_benchmark_overlap,
    drop_contaminated,
)
from platemart.llm.queries import contamination_report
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

BENCHMARK_WORDS = generate_text(1, 30).split()

# Synthetic benchmark items: long, short, repetitive, empty, duplicated and with a null ID.
BENCHMARK_ITEMS = [
    (10, " ".join(BENCHMARK_WORDS)),
    (9, " ".join(BENCHMARK_WORDS[5:25]).upper()),
    (2, "Two, WORDS"),
    (3, "lonely"),
    (4, "one two three four five six seven"),
    (5, "echo " * 15),
    (6, None),
    (7, "?!"),
    (3, "lonely"),
    (None, "no id here"),
]
DOCS = [
    (
        1,
        f"{generate_text(11, 20)} {', '.join(BENCHMARK_WORDS)}!\n{generate_text(12, 20)}",
    ),
    (2, " ".join(BENCHMARK_WORDS[3:15])),
    (3, f"{' '.join(BENCHMARK_WORDS[:13])} {generate_text(13, 247)}"),
    (4, f"{generate_text(14, 248)} {' '.join(BENCHMARK_WORDS[-13:])}"),
    (5, "lonely two-words two lonely; words two words"),
    (6, "ECHO " * 40 + "one two three four five six seven no id here"),
    (7, " ".join(reversed(BENCHMARK_WORDS))),
    (8, " ".join([*BENCHMARK_WORDS[:11], "changed", BENCHMARK_WORDS[12]])),
    (
        1,
        f"{generate_text(11, 20)} {', '.join(BENCHMARK_WORDS)}!\n{generate_text(12, 20)}",
    ),
    (None, " ".join(BENCHMARK_WORDS)),
    *make_edge_case_documents(),
]


def benchmark(spark, items=BENCHMARK_ITEMS):
    return add_conflicting_columns(
        create_literal_df(spark, items, "item_id long, text string")
    )


def reference_contamination(doc_id, text, min_containment=1.0):
    words = re.findall(WORD_PATTERN, lower(text))
    matched_positions = set()
    matched_item_ids = set()
    for item_id, item in BENCHMARK_ITEMS:
        item = re.findall(WORD_PATTERN, lower(item))
        window_size, ngram_size = min(len(item), 13), min(len(item), 5)
        offsets = range(window_size - ngram_size + 1)
        for window in (
            item[start : start + window_size]
            for start in range(len(item) - window_size + 1)
            if item
        ):
            for start in range(len(words) - window_size + 1):
                n_matches = sum(
                    words[start + k : start + k + ngram_size]
                    == window[k : k + ngram_size]
                    for k in offsets
                )
                if n_matches >= math.ceil(min_containment * len(offsets)):
                    matched_positions.update(range(start, start + window_size))
                    matched_item_ids.add(item_id)
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(matched_positions),
        sorted(matched_item_ids - {None}),
        bool(matched_positions) and 20 * len(matched_positions) >= len(words),
    )


@pytest.mark.parametrize("min_containment", [1.0, 0.7])
def test_overlap_matches_brute_force(spark, min_containment):
    overlap_rows = find_benchmark_overlap(
        documents(spark, DOCS), benchmark(spark), min_containment=min_containment
    ).collect()
    expanded_rows = [
        (*row[:3], [pos for span in row.spans for pos in range(*span)], *row[4:])
        for row in overlap_rows
    ]
    assert collect_sorted(expanded_rows) == collect_sorted(
        reference_contamination(*doc, min_containment) for doc in DOCS
    )


def test_drops_documents_at_five_percent_overlap_and_preserves_columns(spark, setting):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    docs_df = documents(spark, DOCS)
    clean_df = drop_contaminated(docs_df, benchmark(spark))
    assert clean_df.columns == docs_df.columns
    expected = [DOCS[i] for i in (1, 3, 6, 7)] + make_edge_case_documents()
    assert collect_sorted(clean_df.select("doc_id", "text")) == collect_sorted(expected)


def test_empty_tables(spark):
    assert find_benchmark_overlap(documents(spark, []), benchmark(spark)).count() == 0
    overlap_df = find_benchmark_overlap(
        documents(spark, DOCS[:2]), benchmark(spark, [])
    )
    assert collect_sorted(overlap_df) == [
        (1, 70, 0, [], [], False),
        (2, 12, 0, [], [], False),
    ]


def test_report_matches_reference_sql(spark, small):
    assert_matches_sql(
        contamination_report(spark, small), small, "contamination_report"
    )
