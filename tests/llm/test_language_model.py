import math
import zlib
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, lit

from platemart.llm.language_model import score_documents
from platemart.llm.queries import language_model_scores
from platemart.statements import build_query
from tests.llm.samples import (
    documents,
    collect_sorted,
    make_edge_case_documents,
    generate_text,
    split_words,
)
from tests.support import assert_same_rows, connect_duckdb, to_pandas_df


def get_bit_contexts(text, depth):
    """Yield ``(path, bit)`` for each bit of ``text``, where ``path`` lists the nodes from the root to the deepest context."""
    data = b"\xff" * depth + " ".join(split_words(text)).encode() + b"\xff"
    for pos in range(depth, len(data)):
        bits = f"{data[pos]:08b}"
        for bit_index in range(8):
            yield [
                (bits[:bit_index], data[pos - order : pos])
                for order in range(depth + 1)
            ], int(bits[bit_index])


class SequentialContextTree:
    """Reference context-tree weighting (CTW) as published: updates bit by bit and predicts from a ratio of root probabilities."""

    def __init__(self):
        self.nodes = defaultdict(
            lambda: {
                "counts": [0, 0],
                "estimate": 0.0,
                "children": 0.0,
                "weighted": 0.0,
            }
        )

    def step(self, path, bit, learn):
        log_ratio = None
        for node in (self.nodes[key] for key in reversed(path)):
            estimate = node["estimate"] + math.log(
                (node["counts"][bit] + 0.5) / (sum(node["counts"]) + 1)
            )
            children = estimate if log_ratio is None else node["children"] + log_ratio
            weighted = max(estimate, children) + math.log(
                (1 + math.exp(-abs(estimate - children))) / 2
            )
            log_ratio = weighted - node["weighted"]
            if learn:
                node.update(estimate=estimate, children=children, weighted=weighted)
                node["counts"][bit] += 1
        return log_ratio


def reference_scores(rows, depth):
    def is_held_out(doc_id):
        return doc_id is not None and doc_id % 2 == 0

    train_texts = [text for doc_id, text in rows if not is_held_out(doc_id)]
    tree = SequentialContextTree()
    for path, bit in (
        bit_context
        for text in train_texts
        for bit_context in get_bit_contexts(text, depth)
    ):
        tree.step(path, bit, learn=True)
    train_counts = Counter(
        token for text in train_texts for token in [*split_words(text), None]
    )
    for doc_id, text in rows:
        token_freqs = [train_counts[token] for token in [*split_words(text), None]]
        base_score = sum(
            math.log10((count + 1) / (train_counts.total() + len(train_counts) + 1))
            for count in token_freqs
        )
        context_counts = Counter(
            (tuple(path), bit) for path, bit in get_bit_contexts(text, depth)
        )
        score = sum(
            n * tree.step(path, bit, learn=False)
            for (path, bit), n in context_counts.items()
        ) / math.log(10)
        yield doc_id, is_held_out(doc_id), len(token_freqs), sum(
            map(bool, token_freqs)
        ), train_counts.total(), base_score, score


@pytest.mark.parametrize(("depth", "broadcast_units"), [(4, 1 << 20), (2, 40), (0, 0)])
def test_scores_match_sequential_reference(spark, depth, broadcast_units):
    rows = (
        [(doc_id, generate_text(doc_id, 60).title()) for doc_id in range(12)]
        + [(20, "Qq xw\nqq")]
        + make_edge_case_documents()
    )
    scores_df = score_documents(
        documents(spark, rows), col("doc_id") % 2 == 0, depth, broadcast_units
    )
    for actual, expected in zip(
        collect_sorted(scores_df),
        collect_sorted(reference_scores(rows, depth)),
        strict=True,
    ):
        assert actual[:5] == expected[:5] and actual[5:7] == pytest.approx(
            expected[5:], rel=1e-8
        )


def test_untrained_model_scores_eight_bits_per_byte(spark):
    (row,) = score_documents(
        documents(spark, [(1, " ab  é")]), lit(True), depth=1
    ).collect()
    assert (row.n_bytes, row.n_known, row.base_score) == (
        6,
        0,
        0,
    ) and row.bits_per_byte == pytest.approx(8)


def test_empty_table(spark):
    assert score_documents(documents(spark, []), depth=1).count() == 0


def test_query_matches_baseline_sql_and_compresses_held_out_text(spark, small):
    scores_df = language_model_scores(spark, small)
    connection = connect_duckdb(small)
    connection.create_function(
        "crc32", lambda text: zlib.crc32(text.encode()), ["VARCHAR"], "BIGINT"
    )
    expected = connection.sql(build_query("word_frequency_scores")).to_arrow_table()
    assert_same_rows(scores_df.select(expected.column_names), expected)
    assert to_pandas_df(scores_df.where("held_out")).bits_per_byte.median() < 2.6
