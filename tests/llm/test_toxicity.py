import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from platemart.llm.corpus import read_corpus
from platemart.llm.ordinal import SparseMatrix, fit_cumulative_link
from platemart.llm.queries import toxicity_scores
from platemart.llm.toxicity import (
    STEM_LENGTHS,
    SeverityModel,
    drop_toxic,
    fit_severity,
    score_severity,
)
from platemart.sources.literals import create_literal_df
from tests.llm.samples import (
    documents,
    collect_sorted,
    make_edge_case_documents,
    generate_text,
)
from tests.support import to_pandas_df, read_pandas_table

# Synthetic toxic terms for severity grades 1 and 2.
INSULTS = {0: [], 1: ["blorpish", "snarfle"], 2: ["grxvolt", "QUÄZZAK"]}


def example(doc_id: int) -> str:
    words = generate_text(doc_id, 50).split() + [
        f"«{word}»!" for word in INSULTS[doc_id % 3]
    ]
    return " ".join(random.Random(doc_id).sample(words, len(words)))


def grades(spark, rows):
    return create_literal_df(spark, rows, "doc_id long, grade int")


@pytest.fixture(scope="module")
def docs(spark):
    return documents(
        spark,
        [(doc_id, example(doc_id)) for doc_id in range(180)]
        + make_edge_case_documents(),
    )


@pytest.fixture(scope="module")
def labelled(spark):
    edge_case_labels = [
        (None, 1),
        (3, None),
        (2, 0),
        (1, 1),
        (901, 2),
        (905, 0),
        (5000, 2),
    ]
    return grades(
        spark, [(doc_id, doc_id % 3) for doc_id in range(150)] + edge_case_labels
    )


@pytest.fixture(scope="module")
def model(docs, labelled):
    return fit_severity(docs, labelled)


def test_fit_recovers_known_weights_and_thresholds():
    rng = np.random.default_rng(0)
    features = rng.normal(size=(20_000, 3))
    weights = np.array([1.5, -1.0, 0.0])
    thresholds = np.array([-1.0, 0.5, 2.5])
    levels = np.searchsorted(
        thresholds, features @ weights + rng.logistic(size=len(features))
    )
    fitted = fit_cumulative_link(
        SparseMatrix(*features.nonzero(), features.ravel(), features.shape),
        levels,
        penalty=0.0,
    )
    assert fitted[0] == pytest.approx(weights, abs=0.06) and fitted[1] == pytest.approx(
        thresholds, abs=0.06
    )


def reference_term_counts(text: str) -> tuple[Counter, int]:
    words = [word.strip("«»").lower() for word in text.replace("!", " ").split()]
    return Counter(
        words
        + [f"{word[:n]}-" for word in words for n in STEM_LENGTHS if len(word) >= n]
    ), len(words)


def test_fit_and_scores_match_dense_reference_implementation(spark):
    rng = random.Random(0)
    texts = [example(doc_id) for doc_id in range(240)]
    labels = np.array(
        [
            doc_id % 3 if rng.random() < 0.9 else rng.randrange(3)
            for doc_id in range(240)
        ]
    )
    doc_counts = [reference_term_counts(text) for text in texts]
    log_ratios = {}
    class_sizes = np.array([(labels > 0).sum(), (labels == 0).sum()])
    for term in set().union(*(term_counts for term_counts, _ in doc_counts)):
        has_term = np.array([term in term_counts for term_counts, _ in doc_counts])
        observed = np.array([has_term[labels > 0].sum(), has_term[labels == 0].sum()])
        g_statistic = 2 * sum(
            n * np.log(n / expected)
            for n, expected in zip(observed, has_term.mean() * class_sizes)
            if n
        )
        if (
            ratio := np.divide(*(observed / class_sizes + 1 / 240))
        ) >= 2 and g_statistic >= 15.1:
            log_ratios[term] = np.log(ratio)
    features = np.array(
        [
            [
                term_counts[term] ** 0.5 / n**0.25 * ratio
                for term, ratio in log_ratios.items()
            ]
            for term_counts, n in doc_counts
        ]
    )

    def predict_proba(params: np.ndarray) -> np.ndarray:
        return np.diff(
            1 / (1 + np.exp((features @ params[2:])[:, None] - params[:2])),
            prepend=0,
            append=1,
        )

    def loss(params: np.ndarray) -> float:
        return (
            -np.log(predict_proba(params)[np.arange(240), labels]).sum()
            + 0.3 * params[2:] @ params[2:] / 2
        )

    def numerical_gradient(func, params: np.ndarray) -> np.ndarray:
        return (
            np.array(
                [
                    func(params + step) - func(params - step)
                    for step in 1e-4 * np.eye(len(params))
                ]
            )
            / 2e-4
        )

    params = np.r_[-1.0, 1.0, np.zeros(len(log_ratios))]
    for _ in range(12):
        params -= np.linalg.solve(
            numerical_gradient(lambda x: numerical_gradient(loss, x), params),
            numerical_gradient(loss, params),
        )
    docs_df = documents(spark, list(enumerate(texts)))
    scores = to_pandas_df(
        score_severity(
            docs_df,
            fit_severity(docs_df, grades(spark, list(enumerate(labels.tolist())))),
        ),
        "doc_id",
    )
    assert len(log_ratios) > 4 and scores.severity.values == pytest.approx(
        predict_proba(params) @ [0, 1, 2], abs=1e-3
    )


def test_large_toxic_vocabulary_is_not_truncated(spark):
    rng = random.Random(1)
    # 150 groups of 20 synthetic toxic terms each.
    term_groups = [
        " ".join("".join(rng.choices("bcdfgjklmqwxyz", k=9)) for _ in range(20))
        for _ in range(150)
    ]
    texts = [
        generate_text(doc_id, 30) + doc_id % 2 * f" {term_groups[doc_id // 2 % 150]}"
        for doc_id in range(6000)
    ]
    docs_df = documents(spark, list(enumerate(texts)))
    model = fit_severity(
        docs_df, grades(spark, [(doc_id, doc_id % 2) for doc_id in range(6000)])
    )
    scores = to_pandas_df(score_severity(docs_df, model))
    assert len(model.terms) > 8000 and (scores.toxic == scores.doc_id % 2).all()


def test_probability_at_threshold_is_not_toxic(docs):
    constant_model = SeverityModel(
        pa.array([], pa.int32()), np.zeros(0), np.zeros(1), np.array([0, 1])
    )
    scores_df = score_severity(docs, constant_model)
    assert collect_sorted(
        scores_df.select("toxic_probability", "toxic").distinct()
    ) == [(0.5, False)]
    assert drop_toxic(docs, constant_model).count() == docs.count()


def test_predicts_grade_of_held_out_documents(docs, model):
    scores = to_pandas_df(
        score_severity(docs.where("doc_id BETWEEN 150 AND 179"), model)
    )
    assert (scores.grade == scores.doc_id % 3).all() and (
        scores.toxic == (scores.grade > 0)
    ).all()
    assert (scores.severity - scores.grade).abs().max() < 0.25


def test_long_text_is_not_truncated(spark, model):
    (row,) = score_severity(
        documents(spark, [(1, generate_text(1, 400_000) + " quäzzak" * 2000)]), model
    ).collect()
    assert row.toxic


def test_drop_toxic_preserves_columns_and_non_toxic_rows(docs, model):
    filtered_df = drop_toxic(docs, model)
    expected = [
        (doc_id, example(doc_id)) for doc_id in range(0, 180, 3)
    ] + make_edge_case_documents()
    assert filtered_df.columns == docs.columns and collect_sorted(
        filtered_df.select("doc_id", "text")
    ) == collect_sorted(expected)


def test_training_sample_is_bounded_and_independent_of_partitioning(
    docs, labelled, model
):
    model_a, model_b = (
        fit_severity(docs.repartition(n), labelled.repartition(n), rows_per_grade=30)
        for n in (1, 5)
    )
    assert np.array_equal(model_a.weights, model_b.weights) and not np.array_equal(
        model_a.thresholds, model.thresholds
    )


@pytest.mark.parametrize(
    ("rows", "grade"),
    [([], 0), ([(0, 0), (3, 0)], 0), ([(2, 2)], 2), ([(0, 0), (3, 0), (1, 1)], 0)],
)
def test_too_few_labels_produce_constant_model(spark, docs, rows, grade):
    scores = to_pandas_df(
        score_severity(
            docs, fit_severity(docs, grades(spark, rows), split_worst_into=3)
        )
    )
    assert len(scores) == docs.count() and set(scores.grade) == {grade}


def test_empty_table(spark, labelled):
    empty_df = documents(spark, [])
    assert score_severity(empty_df, fit_severity(empty_df, labelled)).collect() == []


def test_held_out_accuracy_on_corpus(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    docs_df = read_corpus(spark, data_dir, "documents")
    labels_df = read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    model = fit_severity(
        docs_df, labels_df.where("doc_id % 4 != 0"), split_worst_into=3
    )
    scores = to_pandas_df(score_severity(docs_df.where("doc_id % 4 = 0"), model)).merge(
        to_pandas_df(labels_df), on="doc_id"
    )
    assert (
        scores.toxic[scores.grade_y == 1].mean() > 0.9
        and scores.toxic[scores.grade_y == 0].mean() < 0.005
    )


def test_query_scores_every_document_on_four_grades(spark, medium):
    scores = to_pandas_df(toxicity_scores(spark, medium))
    assert sorted(scores.doc_id) == sorted(
        read_pandas_table(medium, "documents").doc_id
    ) and set(scores.grade) == {0, 1, 2, 3}
