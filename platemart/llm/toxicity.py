"""Toxicity severity scoring by ordinal regression on word and stem features selected from labelled examples."""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col, log, when, xxhash64

from platemart.llm.batches import (
    to_binary_array,
    to_list_array,
    flatten,
    offsets_to_parent_indices,
    lookup_indices,
    to_byte_buffer,
    split_words,
    split_batches_by_bytes,
)
from platemart.llm.corpus import null_to_empty
from platemart.llm.ordinal import SparseMatrix, fit_cumulative_link, sigmoid
from platemart.sources.workspace import materialize

# Stems let a word's inflections share a feature. A trailing hyphen, which no word contains, keeps them distinct
# from whole words.
STEM_LENGTHS = (5, 7)
_NON_ASCII_PUNCTUATION = "¡«»¿–—‘’‚“”„…‹›、。！，？"
_PUNCTUATION_TO_SPACE = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else 32 for byte in range(256)], np.uint8
)

# Feature hashing to this many bits bounds the model size for any vocabulary without dropping terms.
TERM_HASH_BITS = 24

# Critical value of the likelihood-ratio statistic at p = 0.0001.
_MIN_EVIDENCE = 15.1

# A selected term must be at least twice as common in toxic documents. This excludes everyday words and keeps the
# features sparse.
_MIN_LOG_RATIO = math.log(2)


def _hash_terms(terms: pa.Array) -> pa.Array:
    term_bytes = terms.cast(pa.binary()).fill_null(b"").to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh32_intdigest, term_bytes), np.uint32, len(terms)
    ) >> (32 - TERM_HASH_BITS)
    return pc.if_else(terms.is_valid(), hashes.astype(np.int32), None)


def _extract_terms(texts: pa.Array) -> tuple[list[pa.Array], np.ndarray, np.ndarray]:
    """Return the hashes of the distinct words and their stems, each token's dictionary code, and per-text offsets."""
    data, offsets = to_byte_buffer(texts)
    words, offsets = split_words(
        to_binary_array(_PUNCTUATION_TO_SPACE[data], offsets).view(pa.string())
    )
    encoded = words.dictionary_encode()
    distinct_words = pc.utf8_lower(
        pc.utf8_trim(encoded.dictionary, _NON_ASCII_PUNCTUATION)
    )
    lengths = pc.utf8_length(distinct_words)
    word_forms = [distinct_words]
    for length in STEM_LENGTHS:
        stems = pc.binary_join_element_wise(
            pc.utf8_slice_codeunits(distinct_words, 0, length), "", "-"
        )
        word_forms.append(pc.if_else(pc.greater_equal(lengths, length), stems, None))
    return list(map(_hash_terms, word_forms)), encoded.indices.to_numpy(), offsets


def _count_terms(
    texts: pa.Array, vocabulary: pa.Array | None
) -> tuple[SparseMatrix, pa.Array, np.ndarray]:
    """Return the document-term matrix for ``vocabulary`` (all terms if None), the terms, and per-text word counts."""
    hashed_forms, codes, offsets = _extract_terms(texts)
    if vocabulary is None:
        vocabulary = pa.concat_arrays(hashed_forms).drop_null().unique()
    text_indices = offsets_to_parent_indices(offsets).astype(np.int64)
    flat_indices = []
    n_columns = max(len(vocabulary), 1)
    for hashes in hashed_forms:
        column_indices = lookup_indices(hashes, vocabulary)[codes]
        matched = np.flatnonzero(column_indices >= 0)
        flat_indices.append(text_indices[matched] * n_columns + column_indices[matched])
    flat_indices, counts = np.unique(np.concatenate(flat_indices), return_counts=True)
    return (
        SparseMatrix(
            *np.divmod(flat_indices, n_columns), counts, (len(texts), len(vocabulary))
        ),
        vocabulary,
        np.diff(offsets),
    )


def _build_features(texts: pa.Array, vocabulary: pa.Array) -> SparseMatrix:
    """Return sublinear term frequencies, length-normalized so that chance matches do not accumulate in long texts."""
    counts, _, n_words = _count_terms(texts, vocabulary)
    return counts._replace(value=np.sqrt(counts.value) / n_words[counts.row] ** 0.25)


@dataclass(frozen=True)
class SeverityModel:
    """An ordinal model with one weight per hashed term and one threshold between adjacent ascending ``grades``."""

    terms: pa.Array
    weights: np.ndarray
    thresholds: np.ndarray
    grades: np.ndarray

    def _predict(self, texts: pa.Array) -> pa.StructArray:
        exceedance_probs = sigmoid(
            _build_features(texts, self.terms).times(self.weights)[:, None]
            - self.thresholds
        )
        grade_probs = -np.diff(exceedance_probs, axis=1, prepend=1, append=0)
        median = self.grades[(exceedance_probs >= 0.5).sum(axis=1)]
        fields = [
            grade_probs @ self.grades,
            median.astype(np.int32),
            grade_probs @ (self.grades > 0),
        ]
        return pa.StructArray.from_arrays(
            list(map(pa.array, fields)), ["severity", "grade", "toxic_probability"]
        )

    def assess(self, text: Column | str) -> Column:
        """Return a struct of the expected ``severity``, median ``grade`` and ``toxic_probability``, P(grade > 0)."""

        @arrow_udf("severity double, grade int, toxic_probability double")
        def assess_severity(texts: pa.Array) -> pa.Array:
            batches = split_batches_by_bytes([pa.record_batch({"text": texts})])
            return pa.concat_arrays([self._predict(batch["text"]) for batch in batches])

        return assess_severity(null_to_empty(text))


def _sample_training_data(
    docs: DataFrame, grades: DataFrame, rows_per_grade: int
) -> DataFrame:
    """Return the ``text`` and ``grade`` of up to ``rows_per_grade`` documents per grade, sampled by id hash."""
    labels = (
        grades.groupBy("doc_id")
        .agg(F.max(col("grade").cast("int")).alias("grade"))
        .dropna()
    )
    labels = materialize(labels.withColumn("draw", xxhash64("doc_id") / 2.0**64 + 0.5))
    sampled_labels = labels.limit(0)
    for grade, n_rows in labels.groupBy("grade").count().collect():
        candidates = labels.filter(
            (col("grade") == grade)
            & (col("draw") <= (2 * rows_per_grade + 32) / n_rows)
        )
        sampled_labels = sampled_labels.unionByName(
            candidates.orderBy("draw", "doc_id").limit(rows_per_grade)
        )
    sample = (
        docs.select("doc_id", "text")
        .filter("text != ''")
        .join(broadcast(sampled_labels), "doc_id")
    )
    return sample.groupBy("doc_id", "grade").agg(F.min("text").alias("text"))


def _select_toxic_terms(sample: DataFrame, n_clean: int, n_toxic: int) -> pa.Table:
    """Select terms with a significantly higher document rate in toxic than clean texts, with the log rate ``ratio``."""

    def count_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            counts, terms, _ = _count_terms(batch["text"], None)
            is_toxic = batch["grade"].to_numpy()[counts.row] > 0
            doc_freqs = [
                np.bincount(counts.column[mask], minlength=len(terms))
                for mask in (is_toxic, ~is_toxic)
            ]
            yield pa.record_batch([terms, *doc_freqs], ["term", "in_toxic", "in_clean"])

    def deviance(observed: Column, expected: Column) -> Column:
        return when(observed > 0, 2 * observed * log(observed / expected)).otherwise(
            0.0
        )

    term_counts = sample.mapInArrow(
        count_documents, "term int, in_toxic long, in_clean long"
    ).groupBy("term")
    term_counts = term_counts.agg(
        F.sum("in_toxic").alias("in_toxic"), F.sum("in_clean").alias("in_clean")
    )
    in_toxic = col("in_toxic")
    in_clean = col("in_clean")
    pooled_rate = (in_toxic + in_clean) / (n_toxic + n_clean)
    log_ratio = log(
        (in_toxic / n_toxic + 1 / (n_toxic + n_clean))
        / (in_clean / n_clean + 1 / (n_toxic + n_clean))
    )
    g_statistic = deviance(in_toxic, pooled_rate * n_toxic) + deviance(
        in_clean, pooled_rate * n_clean
    )
    scored = term_counts.withColumns({"ratio": log_ratio, "evidence": g_statistic})
    toxic_terms = scored.filter(
        (col("ratio") >= _MIN_LOG_RATIO) & (col("evidence") >= _MIN_EVIDENCE)
    )
    return toxic_terms.select("term", "ratio").toArrow().sort_by("term")


def _split_worst_grade(
    grades: np.ndarray, scores: np.ndarray, n_bins: int
) -> np.ndarray:
    """Split the highest grade into ``n_bins`` consecutive grades, starting at itself, by quantiles of ``scores``."""
    is_worst = grades == grades.max()
    return grades + is_worst * np.searchsorted(
        np.quantile(scores[is_worst], np.arange(1, n_bins) / n_bins), scores
    )


def fit_severity(
    docs: DataFrame,
    grades: DataFrame,
    split_worst_into: int = 1,
    rows_per_grade: int = 20_000,
    penalty: float = 0.3,
) -> SeverityModel:
    """Fit a model to ``grades``, which maps ``doc_id`` to an integer ``grade``: 0 for clean, higher for more severe.

    For binary labels, ``split_worst_into`` bins the toxic documents into that many grades by their weighted toxic term
    frequencies.

    The model is fitted on at most ``rows_per_grade`` documents per grade, using every toxic term selected from them.
    Sampling, feature selection and feature extraction run in Spark, so only the sparse feature matrix is collected.

    Labels with a null id or grade, no matching document or an empty text are ignored. For duplicate ids, the highest
    grade and the first text in sort order are used. If all examples have the same grade, the model always predicts
    that grade; with no examples it always predicts clean.
    """
    sample = materialize(_sample_training_data(docs, grades, rows_per_grade))
    grade_counts = dict(sample.groupBy("grade").count().collect())
    distinct_grades = np.array(sorted(grade_counts) or [0])
    if len(distinct_grades) == 1:
        return SeverityModel(
            pa.array([], pa.int32()), np.zeros(0), np.zeros(0), distinct_grades
        )
    n_lowest_grade = grade_counts[min(grade_counts)]
    zero_based_sample = sample.withColumn("grade", col("grade") - min(grade_counts))
    toxic_terms = _select_toxic_terms(
        zero_based_sample, n_lowest_grade, sum(grade_counts.values()) - n_lowest_grade
    )
    terms = toxic_terms["term"].combine_chunks()
    log_ratios = toxic_terms["ratio"].to_numpy()

    def extract_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            features = _build_features(batch["text"], terms)
            offsets = np.searchsorted(features.row, np.arange(len(batch) + 1))
            flat_arrays = [
                pa.array(features.column, pa.int32()),
                pa.array(features.value.astype(np.float32)),
            ]
            list_arrays = [to_list_array(array, offsets) for array in flat_arrays]
            yield pa.record_batch(
                [batch["doc_id"], batch["grade"], *list_arrays],
                ["doc_id", "grade", "columns", "values"],
            )

    schema = f"doc_id {dict(sample.dtypes)['doc_id']}, grade int, columns array<int>, values array<float>"
    examples = sample.mapInArrow(extract_features, schema).toArrow().sort_by("doc_id")
    (columns, offsets), (values, _) = (
        flatten(examples[name].combine_chunks()) for name in ("columns", "values")
    )
    # Scaling each term by its log ratio weakens regularization for terms that are rare in clean documents.
    scaled_values = values.to_numpy() * log_ratios[columns.to_numpy()]
    features = SparseMatrix(
        offsets_to_parent_indices(offsets),
        columns.to_numpy(),
        scaled_values,
        (len(examples), len(terms)),
    )
    refined_grades = _split_worst_grade(
        examples["grade"].to_numpy(),
        features.times(np.ones(len(terms))),
        split_worst_into,
    )
    distinct_grades, levels = np.unique(refined_grades, return_inverse=True)
    weights, thresholds = fit_cumulative_link(features, levels, penalty)
    return SeverityModel(terms, weights * log_ratios, thresholds, distinct_grades)


def score_severity(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, the fields of :meth:`SeverityModel.assess` and a ``toxic`` flag for each row of ``docs``.

    A document is toxic if its ``toxic_probability`` exceeds ``max_probability``. Null and empty texts score like any
    text without toxic terms, and texts are never truncated. Duplicate rows are preserved, with or without an id. Other
    columns are ignored, and empty input produces empty output. No shuffle is required.
    """
    scored = docs.select("doc_id", model.assess("text").alias("assessment")).select(
        "doc_id", "assessment.*"
    )
    return scored.withColumn("toxic", col("toxic_probability") > max_probability)


def drop_toxic(
    docs: DataFrame, model: SeverityModel, max_probability: float = 0.5
) -> DataFrame:
    """Filter out the rows of ``docs`` that :func:`score_severity` flags as toxic, keeping all columns.

    Rows with a probability equal to ``max_probability`` are kept. Null and empty texts score like any text without
    toxic terms, texts are never truncated, and duplicate rows are all kept or all dropped. Empty input produces empty
    output.
    """
    return docs.filter(model.assess("text")["toxic_probability"] <= max_probability)
