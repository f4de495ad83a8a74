import math
import random

import pytest

from platemart.llm.line_dedup import drop_duplicate_lines, build_keep_bitmaps
from platemart.llm.queries import repeated_line_report
from tests.llm.samples import (
    documents,
    collect_sorted,
    lower,
    make_edge_case_documents,
    generate_text,
)
from tests.support import assert_matches_sql

HOT_LINE = "A line that is everywhere"


def reference_line_dedup(rows):
    def normalize(line):
        return lower(line).strip(" \t\n\x0b\x0c\r")

    first_doc_by_line = {}
    for doc_id, text in sorted(
        rows, key=lambda row: math.inf if row[0] is None else row[0]
    ):
        for line in (text or "").split("\n"):
            first_doc_by_line.setdefault(normalize(line), doc_id)
    for doc_id, text in rows:
        lines = (text or "").split("\n")
        kept_lines = [
            line
            for line in lines
            if len(normalize(line)) < 10 or first_doc_by_line[normalize(line)] == doc_id
        ]
        yield doc_id, text and "\n".join(kept_lines), len(lines) - len(kept_lines)


@pytest.mark.parametrize(("ranges", "batch_rows"), [(1, 10_000), (23, 7)])
def test_dedup_matches_brute_force_across_partition_and_batch_boundaries(
    spark, setting, ranges, batch_rows
):
    setting("spark.sql.shuffle.partitions", ranges)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    rng = random.Random(7)
    line_pool = [HOT_LINE] * 20 + [
        f" \t{HOT_LINE.upper()}\r",
        "",
        "é" * 9,
        "é" * 10,
        "É" * 10,
        " " + "é" * 10,
    ]
    line_pool += [generate_text(seed, 5) for seed in range(40)]
    rows = [
        (doc_id, "\n".join(rng.choices(line_pool, k=8)))
        for doc_id in [*range(-5, 80), -5, 3, None, None]
    ]
    rows += rows[:3] + [
        (950, "\n".join([HOT_LINE, "x"] * 2000)),
        (None, "only without id"),
        (None, "ONLY without id"),
    ]
    docs_df = documents(spark, rows + make_edge_case_documents())
    deduped_df = drop_duplicate_lines(docs_df, count_as="n_dropped")
    assert deduped_df.columns == [*docs_df.columns, "n_dropped"]
    assert collect_sorted(
        deduped_df.select("doc_id", "text", "n_dropped")
    ) == collect_sorted(reference_line_dedup(rows + make_edge_case_documents()))


def test_keep_bitmaps_are_run_length_encoded(spark):
    rows = [
        (1, f"{HOT_LINE}\n{HOT_LINE}"),
        (2, f"a\nb\n{HOT_LINE}\n{HOT_LINE}\nc"),
        (3, HOT_LINE),
    ]
    bitmaps_df = build_keep_bitmaps(documents(spark, rows)).select(
        "doc.doc_id", "n_dropped", "keep"
    )
    assert collect_sorted(bitmaps_df) == [(2, 2, [(0, 2), (4, 1)]), (3, 1, [])]


def test_empty_table(spark):
    assert drop_duplicate_lines(documents(spark, [])).collect() == []


def test_report_matches_reference_sql(spark, medium):
    assert_matches_sql(
        repeated_line_report(spark, medium), medium, "repeated_line_report"
    )
