"""Vocabulary divergence between sources of the same language.

Identical texts are deduplicated and tokenised once, and their term counts are weighted by the number of copies in each
source. Sources are then compared only on the terms they contain. Every term missing from both sources contributes the
same amount, so a dense source-by-term table is never built.
"""

import string
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_if,
    desc,
    expr,
    first,
    greatest,
    least,
    lit,
    row_number,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from platemart.errors import InputError
from platemart.llm.batches import (
    dictionary_encode_terms,
    flatten,
    lengths_to_offsets,
    offsets_to_parent_indices,
    split_batches_by_bytes,
)
from platemart.llm.corpus import null_to_empty
from platemart.operators.bloom import with_bloom_flag
from platemart.operators.checks import require_columns
from platemart.operators.lookups import Lookup
from platemart.session import repartition_by_keys
from platemart.sources.workspace import materialize, stage

# Probabilities are fixed-point integers at this scale, so sums are exact and a squared probability fits in 64 bits.
FIXED_POINT_SCALE = 10**9

_GROUP_KEYS = ("lang", "source")
_COUNTS_SCHEMA = "lang string, source string, term string, n long, n_documents long"

# Number of partial counts a task buffers and pre-aggregates before emitting them to the shuffle.
_MAX_BUFFERED_COUNTS = 1 << 21


def deduplicate_texts(docs: DataFrame) -> DataFrame:
    """Return one row per ``lang`` and ``text``, with ``origins`` listing the number of ``copies`` in each ``source``.

    Duplicate candidates are detected by hash first, to avoid shuffling unique texts.
    """
    hashed = docs.withColumn("hash", xxhash64("lang", "text"))
    duplicate_hashes = materialize(hashed.groupBy("hash").count().filter("count > 1"))
    flagged = with_bloom_flag(
        hashed, duplicate_hashes, duplicate_hashes.count(), col("hash"), "may_repeat"
    )
    single_origin_sql = "array(struct(source, 1L AS copies)) AS origins"
    unique_texts = flagged.filter("NOT may_repeat").selectExpr(
        "lang", "text", single_origin_sql
    )
    copy_counts = (
        flagged.filter("may_repeat")
        .groupBy("lang", "text", "source")
        .agg(F.count("*").alias("copies"))
    )
    return unique_texts.union(
        copy_counts.groupBy("lang", "text").agg(
            collect_list(struct("source", "copies"))
        )
    )


def _compute_weighted_counts(
    batch: pa.RecordBatch, group_ids: dict[tuple[str, str], int]
) -> pa.Table:
    """Return partial occurrence and document counts by ``group`` and ``term``, weighted by the number of copies.

    ``group_ids`` maps each language and source to its ``group`` and is updated in place.
    """
    terms, codes, offsets = dictionary_encode_terms(
        batch["text"], string.ascii_lowercase
    )
    vocab_size = max(len(terms), 1)
    entries, occurrences = np.unique(
        offsets_to_parent_indices(offsets).astype(np.int64) * vocab_size + codes,
        return_counts=True,
    )
    entry_offsets = np.searchsorted(entries, np.arange(len(batch) + 1) * vocab_size)

    origins, origin_offsets = flatten(batch["origins"])
    text_idx = offsets_to_parent_indices(origin_offsets)
    group_keys = zip(
        batch["lang"].take(text_idx).to_pylist(), origins.field("source").to_pylist()
    )
    origin_groups = np.array(
        [group_ids.setdefault(key, len(group_ids)) for key in group_keys]
    )
    # Expand each origin to one row per (text, term) entry of its text.
    output_offsets = lengths_to_offsets(np.diff(entry_offsets)[text_idx])
    origin_idx = offsets_to_parent_indices(output_offsets)
    entry_idx = (
        np.arange(output_offsets[-1])
        + (entry_offsets[text_idx] - output_offsets[:-1])[origin_idx]
    )
    copies = origins.field("copies").to_numpy()[origin_idx]
    counts = {"n": occurrences[entry_idx] * copies, "n_documents": copies}
    return pa.table(
        {
            "group": origin_groups[origin_idx],
            "term": terms.take(entries[entry_idx] % vocab_size),
            **counts,
        }
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    group_ids, buffer = {}, []

    def flush() -> list[pa.RecordBatch]:
        aggregated = pa.concat_tables(buffer).group_by(
            ["group", "term"], use_threads=False
        )
        aggregated = aggregated.aggregate([("n", "sum"), ("n_documents", "sum")])
        buffer.clear()
        lang, source = (
            pa.array(key_values, pa.string()).take(aggregated["group"])
            for key_values in zip(*group_ids)
        )
        counts = {
            "term": aggregated["term"],
            "n": aggregated["n_sum"],
            "n_documents": aggregated["n_documents_sum"],
        }
        return pa.table({"lang": lang, "source": source, **counts}).to_batches(1 << 16)

    for batch in split_batches_by_bytes(batches):
        buffer.append(_compute_weighted_counts(batch, group_ids))
        if sum(map(len, buffer)) >= _MAX_BUFFERED_COUNTS:
            yield from flush()
    if buffer:
        yield from flush()


def _select_text_columns(docs: DataFrame) -> DataFrame:
    return docs.select(
        *(
            null_to_empty(col(name).cast("string")).alias(name)
            for name in (*_GROUP_KEYS, "text")
        )
    )


def _compute_partial_counts(docs: DataFrame) -> DataFrame:
    return deduplicate_texts(docs).mapInArrow(_count_terms, _COUNTS_SCHEMA)


def _aggregate_frequent_terms(
    partial_counts: DataFrame, min_documents: int
) -> DataFrame:
    """Count occurrences per group (``n``) and per language (``lang_n``) for terms that meet ``min_documents``.

    ``is_first`` flags one row per language and term. Both aggregations share a single shuffle by term.
    """
    by_term = repartition_by_keys(partial_counts, "lang", "term")
    counts = by_term.groupBy("term", *_GROUP_KEYS).agg(
        F.sum("n").alias("n"), F.sum("n_documents").alias("df")
    )
    term_window = Window.partitionBy("lang", "term")
    lang_stats = {
        "lang_n": F.sum("n").over(term_window),
        "is_first": col("source") == first("source").over(term_window),
        "df": F.sum("df").over(term_window),
    }
    return stage(
        counts.withColumns(lang_stats).filter(col("df") >= min_documents).drop("df")
    )


def _smoothed_probability_sql(count: str, total: str, smoothing: int) -> str:
    return f"1 + CAST({count} + {smoothing} AS decimal(19, 0)) * {FIXED_POINT_SCALE} DIV greatest({total}, 1)"


def _distance_sql(p: str, q: str) -> str:
    return f"(({p} - {q}) * ({p} - {q}) DIV ({p} + {q}))"


def _compute_group_stats(
    group_rows: DataFrame, counts: DataFrame, smoothing: int
) -> DataFrame:
    """Return each group's smoothed ``total`` and ``lang_total``, vocabulary size and unseen-term probability.

    ``n_terms`` is the vocabulary size of the language, and ``absent`` is the probability of a term the group lacks.
    """
    sums = counts.groupBy(*_GROUP_KEYS).agg(
        F.sum("n").alias("n"), count_if("is_first").alias("n_terms")
    )
    groups = (
        group_rows.select(*_GROUP_KEYS)
        .distinct()
        .join(sums, [*_GROUP_KEYS], "left")
        .fillna(0)
    )
    lang_window = Window.partitionBy("lang")
    pseudocounts = smoothing * F.sum("n_terms").over(lang_window)
    totals = {
        "total": col("n") + pseudocounts,
        "lang_total": F.sum("n").over(lang_window) + pseudocounts,
    }
    groups = groups.withColumns(
        totals | {"n_terms": F.sum("n_terms").over(lang_window)}
    ).drop("n")
    return materialize(
        groups.withColumn(
            "absent", expr(_smoothed_probability_sql("0", "total", smoothing))
        )
    )


def _compute_pairwise_distances(
    term_probs: DataFrame, group_stats: DataFrame
) -> DataFrame:
    """Return the distance from each ``source`` to every other source (``item``), summed over the vocabulary.

    The baseline assumes that both sources lack every term. A one-sided correction accounts for each source's terms as
    if the other lacked them, which only needs a histogram of term probabilities. A two-sided correction then accounts
    for the terms they share.
    """
    baseline = _distance_sql("absent", "item_absent")
    source_only = _distance_sql("p", "item_absent")
    item_only = _distance_sql("absent", "item_p")

    # Attach each language's sources as an array, since joining on the language alone would skew on a few hot keys.
    sources_by_lang = group_stats.groupBy("lang").agg(
        collect_list(struct("source", "absent")).alias("all")
    )
    source_lookup = Lookup(
        sources_by_lang.selectExpr(
            "lang", "all.source AS item", "all.absent AS item_absent"
        ),
        "lang",
    )
    histogram = term_probs.groupBy("p", *_GROUP_KEYS, "absent").agg(
        F.count("*").alias("n_terms")
    )
    histogram = materialize(
        histogram.unionByName(
            group_stats.select(*_GROUP_KEYS, "absent", "n_terms"),
            allowMissingColumns=True,
        )
    )
    one_sided = (
        source_lookup.attach(
            repartition_by_keys(histogram, "p", *_GROUP_KEYS), col("lang")
        )
        .selectExpr(*histogram.columns, "inline(arrays_zip(item, item_absent))")
        .filter("IF(p IS NULL, source < item, source != item)")
        .selectExpr(
            *_GROUP_KEYS,
            "item",
            f"n_terms * IF(p IS NULL, {baseline}, {source_only} - {baseline}) AS value",
        )
    )
    by_term = repartition_by_keys(
        term_probs.select(*_GROUP_KEYS, "term", "p", "absent"), "lang", "term"
    )
    item_probs = by_term.toDF("lang", "item", "term", "item_p", "item_absent").hint(
        "shuffle_hash"
    )
    two_sided = (
        by_term.join(item_probs, ["lang", "term"])
        .filter("source < item")
        .selectExpr(
            *_GROUP_KEYS,
            "item",
            f"{_distance_sql('p', 'item_p')} - {source_only} - {item_only} + {baseline} AS value",
        )
    )
    pair_keys = least("source", "item").alias("one"), greatest("source", "item").alias(
        "other"
    )
    distances = (
        one_sided.union(two_sided)
        .groupBy("lang", *pair_keys)
        .agg(F.sum("value").alias("value"))
    )
    return distances.selectExpr(
        "lang", "stack(2, one, other, other, one) AS (source, item)", "value"
    )


def _build_divergence_report(
    partial_counts: DataFrame,
    group_rows: DataFrame,
    min_documents: int,
    smoothing: int,
    top_terms: int,
) -> DataFrame:
    """Rank the source pairs and overrepresented terms of every group present in ``group_rows``."""
    if smoothing < 0:
        raise InputError("the smoothing must not be negative")
    counts = _aggregate_frequent_terms(partial_counts, min_documents)
    group_stats = _compute_group_stats(group_rows, counts, smoothing)
    term_probs = Lookup(group_stats, *_GROUP_KEYS).attach(
        counts.select("term", *_GROUP_KEYS, "n", "lang_n"), *map(col, _GROUP_KEYS)
    )
    term_probs = term_probs.withColumn(
        "p", expr(_smoothed_probability_sql("n", "total", smoothing))
    )
    overrepresented = term_probs.withColumn(
        "q", expr(_smoothed_probability_sql("lang_n", "lang_total", smoothing))
    ).filter("p > q")

    def add_rank(part: str, df: DataFrame) -> DataFrame:
        rank = row_number().over(
            Window.partitionBy(*_GROUP_KEYS).orderBy(desc("value"), "item")
        )
        return df.select(
            *_GROUP_KEYS, lit(part).alias("part"), "item", "value", rank.alias("rank")
        )

    terms = add_rank(
        "term",
        overrepresented.selectExpr(
            *_GROUP_KEYS, "term AS item", f"{_distance_sql('p', 'q')} AS value"
        ),
    )
    return add_rank("pair", _compute_pairwise_distances(term_probs, group_stats)).union(
        terms.filter(col("rank") <= top_terms)
    )


def compute_source_divergence(
    docs: DataFrame, min_documents: int = 10, smoothing: int = 2, top_terms: int = 10
) -> DataFrame:
    """Compute, per ``lang`` and ``source``, the distance to every other source and the most overrepresented terms.

    Terms are runs of letters and non-ASCII characters, with A-Z lowercased. A language's vocabulary is the ``V`` terms
    that appear in at least ``min_documents`` of its documents. A term that accounts for ``count`` of the ``N``
    in-vocabulary occurrences in a source or language has probability
    ``p = 1 + floor(FIXED_POINT_SCALE * (count + smoothing) / (N + smoothing * V))``. The distance between two
    probabilities is ``floor((p - q)**2 / (p + q))``.

    When ``part`` is ``pair``, ``item`` is another source and ``value`` is the distance summed over the vocabulary.
    When ``part`` is ``term``, ``item`` is a term that occurs in the source and is more probable there than in the
    language overall, and ``value`` is its distance; only the first ``top_terms`` are returned. ``rank`` orders by
    descending value, with ties broken by item.

    A null text, language or source is treated as an empty string. A source with no terms still gets its pair rows,
    whose value is 0 if the vocabulary is empty. Texts are never truncated, and duplicate rows are all counted. Other
    columns are ignored, and empty input produces empty output.
    """
    docs = _select_text_columns(docs)
    return _build_divergence_report(
        _compute_partial_counts(docs), docs, min_documents, smoothing, top_terms
    )


def compute_term_counts(docs: DataFrame) -> DataFrame:
    """Count occurrences (``n``) and ``n_documents`` per ``lang``, ``source`` and ``term``, for storage as Parquet.

    Each source also gets a row with a null term, so sources with no terms are preserved. Rare terms are not filtered
    out, so the union of two count tables represents the combined corpus. Nulls and duplicates are handled as in
    :func:`compute_source_divergence`.
    """
    docs = _select_text_columns(docs)
    sums = (F.sum(name).alias(name) for name in ("n", "n_documents"))
    counts = _compute_partial_counts(docs).groupBy(*_GROUP_KEYS, "term").agg(*sums)
    return counts.unionByName(
        docs.select(*_GROUP_KEYS).distinct(), allowMissingColumns=True
    )


def compute_divergence_from_counts(
    counts: DataFrame, min_documents: int = 10, smoothing: int = 2, top_terms: int = 10
) -> DataFrame:
    """Compute :func:`compute_source_divergence` from :func:`compute_term_counts` output, without reading documents."""
    counts = require_columns(
        counts, StructType.fromDDL(_COUNTS_SCHEMA).names, "term counts"
    )
    return _build_divergence_report(
        counts.filter("term IS NOT NULL"), counts, min_documents, smoothing, top_terms
    )
