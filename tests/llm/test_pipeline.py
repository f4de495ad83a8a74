import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from platemart.llm.pieces import load_vocabulary
from platemart.sources.workspace import stage
from tests.llm.samples import documents, make_edge_case_documents, generate_text

SHARED_LINE = generate_text(1000, 60)
BENCHMARK_ITEM = generate_text(1001, 30)

# Synthetic corpus in which "grxvolt" stands in for a toxic term.
CLEAN_DOCS = [(i, generate_text(i, 60)) for i in range(40)]
TOXIC_DOCS = [(100 + i, f"{generate_text(100 + i, 60)} grxvolt") for i in range(25)]
EDGE_CASE_DOCS = [
    (200, f"{generate_text(200, 40)}\n{SHARED_LINE}"),
    (201, f"{SHARED_LINE}\n{generate_text(201, 40)}"),
    (202, generate_text(202, 3000)),
    (203, generate_text(202, 3001)),
    (204, f"{generate_text(204, 100)} {BENCHMARK_ITEM}"),
]


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    rows = [
        {"doc_id": id_, "text": text, "n_chars": len(text)}
        for id_, text in CLEAN_DOCS + TOXIC_DOCS + EDGE_CASE_DOCS
    ]
    labels = [
        {"doc_id": id_, "toxic": int(id_ >= 100)}
        for id_, _ in CLEAN_DOCS[:30] + TOXIC_DOCS[:20]
    ]
    tables = {
        "documents": rows,
        "labels": labels,
        "benchmark": [{"item_id": 1, "text": BENCHMARK_ITEM}],
    }
    for name, table in tables.items():
        pq.write_table(pa.Table.from_pylist(table), data_dir / f"{name}.parquet")
    return str(data_dir)


def test_removes_toxic_duplicate_and_contaminated_text_and_preserves_clean_documents(
    spark, folder
):
    encoded = corpus_pipeline.run(spark, folder).toArrow()
    texts = load_vocabulary().spell(encoded["ids"].combine_chunks()).to_pylist()
    expected = [
        *CLEAN_DOCS,
        EDGE_CASE_DOCS[0],
        (201, generate_text(201, 40)),
        EDGE_CASE_DOCS[2],
    ]
    assert sorted(zip(encoded["doc_id"].to_pylist(), texts)) == expected


@pytest.mark.parametrize(
    ("rows", "counts"),
    [
        (make_edge_case_documents() + EDGE_CASE_DOCS, [16, 16, 11, 10, 10]),
        ([], [0] * 5),
    ],
)
def test_stages_handle_edge_cases_and_preserve_schema(spark, folder, rows, counts):
    df = documents(spark, rows).selectExpr("*", "bigint(length(text)) AS n_chars")
    for (stage_name, stage_fn), expected_count in zip(
        corpus_pipeline.STAGES, counts, strict=True
    ):
        input_df = df
        df = stage(stage_fn(spark, df, folder))
        assert df.count() == expected_count, stage_name
        if stage_fn is not corpus_pipeline.as_pieces:
            assert (
                df.dtypes == input_df.dtypes
                and df.filter("NOT n_chars <=> length(text)").isEmpty()
            ), stage_name
