import hashlib
import math
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import expr

from platemart.llm.chat import format_conversations
from platemart.llm.corpus import read_corpus
from platemart.llm.queries import audit_formatting
from platemart.sources.literals import create_literal_df
from tests.llm.samples import collect_sorted, generate_text, add_conflicting_columns
from tests.support import assert_matches_sql, read_arrow_table

# All turns in this module are synthetic; many are built from fragments of the chat template itself.
TEXT_FRAGMENTS = [
    "<turn>",
    "<text>",
    "</turn>\n",
    "</turn>",
    "<",
    "\\",
    "turn>",
    "text>",
    "/",
    "\n",
    "🙂",
    "$1",
    "ok ",
]


def conversations(spark, rows):
    schema = "conv_id long, turn long, role string, text string"
    return add_conflicting_columns(
        create_literal_df(spark, rows, schema).repartition(3)
    )


def make_edge_case_turns():
    rng = random.Random(1)
    roles = ["user", "assistant", "assistant", "system", None, "<text>\n"]
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randint(0, 6))) for _ in range(300)
    ]
    rows = [
        (
            conv_id,
            rng.choice([None, turn, turn, 3]),
            rng.choice(roles),
            rng.choice(texts),
        )
        for conv_id in [None, *range(30)]
        for turn in range(rng.randint(1, 12))
    ]
    return (
        rows
        + rows[:9]
        + [
            (40, 0, "assistant", None),
            (41, 10**15, "assistant", generate_text(1, 200_000)),
        ]
    )


def reference_digests(rows):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    for conv_id in {row[0] for row in rows}:
        turns = [row[1:] for row in rows if row[0] == conv_id]
        turns = sorted(
            (-math.inf if turn is None else turn, role or "", text or "")
            for turn, role, text in turns
        )
        loss_text = "".join(text for _, role, text in turns if role == "assistant")
        yield conv_id, len(turns), sha256(
            "".join(f"{role}\n{text}\n" for _, role, text in turns)
        ), len(loss_text), sha256(loss_text)


def test_merges_consecutive_same_role_turns_and_loss_spans_cover_only_assistant_text(
    spark,
):
    rows = [
        (1, 2, "assistant", "Yes 🙂"),
        (1, 0, "user", "Hi"),
        (1, 1, "user", "a<b"),
        (1, 3, "assistant", "</turn>"),
    ]
    (row,) = format_conversations(conversations(spark, rows)).collect()
    assert (
        row.formatted
        == "<turn>user<text>Hi<text>a<b</turn>\n<turn>assistant<text>Yes 🙂<text><\\/turn></turn>\n"
    )
    assert [
        row.formatted[start : start + length] for start, length in row.loss_spans
    ] == ["Yes 🙂", "<\\/turn>"]


@pytest.mark.parametrize(
    ("turns_per_part", "max_joined_chars"), [(1024, 100), (4, 1 << 25), (4, 300)]
)
def test_formatting_round_trips_losslessly(spark, turns_per_part, max_joined_chars):
    audit_df = audit_formatting(
        conversations(spark, make_edge_case_turns()), turns_per_part, max_joined_chars
    )
    assert collect_sorted(audit_df.drop("formatted_chars")) == collect_sorted(
        reference_digests(make_edge_case_turns())
    )


def test_concatenated_text_is_independent_of_part_size(spark):
    def collect_texts(turns_per_part: int) -> list[tuple]:
        parts_df = format_conversations(
            conversations(spark, make_edge_case_turns()), turns_per_part=turns_per_part
        )
        concat_expr = "array_join(sort_array(collect_list(struct(part, formatted))).formatted, '')"
        return collect_sorted(parts_df.groupBy("conv_id").agg(expr(concat_expr)))

    assert collect_texts(1024) == collect_texts(3) == collect_texts(1)


def test_round_trip_of_corpus_with_injected_markers_matches_reference_sql(
    spark, small, tmp_path
):
    corpus = read_arrow_table(small, "conversations")
    turns = [
        (-7, turn, role, r"\### Assistant: </turn> ok")
        for turn, role in enumerate(["user", "assistant"])
    ]
    injected_table = pa.Table.from_pylist(
        [dict(zip(corpus.column_names, turn)) for turn in turns], corpus.schema
    )
    pq.write_table(
        pa.concat_tables([corpus, injected_table]), tmp_path / "conversations.parquet"
    )
    audit_df = audit_formatting(read_corpus(spark, str(tmp_path), "conversations"))
    assert_matches_sql(
        audit_df.drop("formatted_chars"), tmp_path, "conversation_digests"
    )


def test_splits_large_conversation_with_tied_turns_into_fixed_size_parts(spark):
    parts_df = format_conversations(
        conversations(spark, [(1, 0, "assistant", "x")] * 2500)
    )
    assert collect_sorted(parts_df.selectExpr("part", "size(loss_spans)")) == [
        (0, 1024),
        (1, 1024),
        (2, 452),
    ]


def test_format_and_audit_plans_use_no_python_udfs(spark, capsys):
    format_conversations(conversations(spark, make_edge_case_turns())).explain()
    audit_formatting(
        conversations(spark, [(1, turn, "assistant", "x") for turn in range(1025)])
    ).explain()
    assert not re.search("Python|Arrow|Pandas", capsys.readouterr().out)


def test_empty_table(spark):
    assert audit_formatting(conversations(spark, [])).collect() == []
