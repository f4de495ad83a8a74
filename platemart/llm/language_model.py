"""Document likelihood scoring with a context-tree language model of the corpus and a unigram baseline."""

import math
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from platemart.errors import InputError
from platemart.llm.batches import to_list_array, flatten, split_words
from platemart.llm.context_tree import (
    MAX_DEPTH,
    extract_byte_ngrams,
    compute_ngram_code_lengths,
)
from platemart.llm.corpus import select_keyed_texts
from platemart.llm.units import DEFAULT_BROADCAST_UNITS, count_units, sum_weights
from platemart.sources.workspace import materialize


def _tokenize(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Split texts into words. An appended space produces a final empty token, which is the end-of-text marker."""
    terminated = pc.binary_join_element_wise(pc.ascii_lower(texts), "", " ")
    return flatten(pc.ascii_split_whitespace(pc.ascii_ltrim_whitespace(terminated)))


def _extract_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    return extract_byte_ngrams(
        pc.binary_join(to_list_array(*split_words(texts)), " "), depth
    )


def _score_with_context_tree(
    texts: DataFrame, depth: int, broadcast_units: int
) -> DataFrame:
    tokenizer = partial(_extract_ngrams, depth=depth)
    code_lengths = materialize(
        compute_ngram_code_lengths(
            materialize(count_units(texts, tokenizer, "long")), depth
        )
    )
    return sum_weights(
        texts, tokenizer, code_lengths, ["bits"], broadcast_units
    ).select(
        "doc",
        (-math.log10(2) * col("bits")).alias("score"),
        col("n_units").alias("n_bytes"),
        (col("bits") / col("n_units")).alias("bits_per_byte"),
    )


def _score_with_unigrams(texts: DataFrame, broadcast_units: int) -> DataFrame:
    counts = materialize(count_units(texts, _tokenize, "string"))
    train_tokens, vocab_size = counts.selectExpr(
        "coalesce(sum(count), 0)", "count_if(count > 0)"
    ).first()
    weights = counts.selectExpr(
        "*", "log10(count + 1) AS log_count", "double(count > 0) AS known"
    )
    return sum_weights(
        texts, _tokenize, weights, ["log_count", "known"], broadcast_units
    ).select(
        "doc",
        (~col("training")).alias("held_out"),
        col("n_units").alias("n_tokens"),
        F.round("known").cast("long").alias("n_known"),
        lit(train_tokens).cast("long").alias("train_tokens"),
        (
            col("log_count")
            - col("n_units") * math.log10(train_tokens + vocab_size + 1)
        ).alias("base_score"),
    )


def score_documents(
    docs: DataFrame,
    held_out: Column | None = None,
    depth: int = 4,
    broadcast_units: int = DEFAULT_BROADCAST_UNITS,
) -> DataFrame:
    """Train on the documents where ``held_out`` is not true, and score every row.

    Both models treat a text as its words, with A-Z lowercased, followed by an end-of-text marker, so their scores are
    comparable.

    - ``score`` is the log10 probability under context-tree weighting with up to ``depth`` bytes of context.
      ``bits_per_byte`` is the code length divided by ``n_bytes``, which covers the words, single spaces and the marker.
    - ``base_score`` is the log10 probability of the ``n_tokens`` tokens under a unigram model with add-one smoothing.
      ``n_known`` of them occur in the training data, which has ``train_tokens`` tokens.

    A null, empty or blank text consists of the marker only. Texts are never truncated. Duplicate rows all count in
    training and are all returned, with or without a ``doc_id``. With no training rows, every byte costs eight bits.
    Other columns are ignored, and empty input produces empty output.
    """
    if not 0 <= depth <= MAX_DEPTH:
        raise InputError(f"depth must be from 0 to {MAX_DEPTH}")
    is_training = lit(True) if held_out is None else ~held_out.eqNullSafe(True)
    texts = select_keyed_texts(docs, is_training.alias("training"))
    context_tree_scores = _score_with_context_tree(
        texts, depth, broadcast_units
    ).dropDuplicates(["doc"])
    scores = _score_with_unigrams(texts, broadcast_units).join(
        context_tree_scores, "doc"
    )
    return scores.select("doc.doc_id", *scores.drop("doc").columns)
