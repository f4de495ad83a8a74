"""Queries that run the operators on the corpus tables in a data directory and return compact reports."""

import hashlib
from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    concat,
    crc32,
    expr,
    length,
    lit,
    lower,
    lpad,
    sha2,
    sort_array,
    split,
    transform,
)
from pyspark.sql.pandas.types import to_arrow_schema

from platemart.llm.boilerplate import extract_main_text
from platemart.llm.byte_bpe import encode_texts, load_tokenizer
from platemart.llm.chat import format_conversations, parse_turns, extract_loss_text
from platemart.llm.corpus import null_to_empty, read_corpus
from platemart.llm.decontamination import find_benchmark_overlap
from platemart.llm.divergence import compute_source_divergence
from platemart.llm.embedding_dedup import find_near_duplicate_vectors
from platemart.llm.language_model import score_documents
from platemart.llm.lexical_search import rank_documents
from platemart.llm.line_dedup import drop_duplicate_lines
from platemart.llm.pieces import encode_documents, load_vocabulary
from platemart.llm.simhash import find_simhash_groups
from platemart.llm.toxicity import SeverityModel, fit_severity, score_severity
from platemart.llm.url_filter import classify_urls
from platemart.sources.literals import create_literal_df
from platemart.sources.workspace import materialize, stage

# Static URL filter rules as (host, path, verdict).
URL_RULES = (
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
)

_AUDIT_COLUMNS = (
    "n_turns",
    "turns_sha256",
    "loss_chars",
    "loss_sha256",
    "formatted_chars",
)


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per document the number of words covered by benchmark 13-grams and a digest of the matched item ids."""
    overlap = find_benchmark_overlap(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
    )
    item_ids_csv = array_join(sort_array(col("item_ids").cast("array<string>")), ",")
    return overlap.select(
        "doc_id",
        "n_words",
        "n_hit",
        array_size("item_ids").cast("long").alias("n_items"),
        sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each vector's near-duplicate links and group within its label, at a cosine similarity of 0.98 or more."""
    return find_near_duplicate_vectors(
        read_corpus(spark, data_dir, "embeddings"), min_cosine=0.98
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's probability under models trained on six sevenths of the corpus, split by id hash."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_documents(read_corpus(spark, data_dir, "documents"), held_out)


def train_severity_model(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model on the labels table. Labels are binary, so toxic is split into mild, strong and severe."""
    grades = read_corpus(spark, data_dir, "labels").selectExpr(
        "doc_id", "toxic AS grade"
    )
    return fit_severity(
        read_corpus(spark, data_dir, "documents"), grades, split_worst_into=3
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's expected severity and toxicity flag with a model trained on the labelled documents."""
    return score_severity(
        read_corpus(spark, data_dir, "documents"), train_severity_model(spark, data_dir)
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract each web page's main text, with its length in code points and the removed word counts by reason."""
    texts = extract_main_text(read_corpus(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_template_words", "n_markup_words"
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by ``URL_RULES``, falling back to its host's position in the link graph."""
    rules = create_literal_df(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return classify_urls(read_corpus(spark, data_dir, "pages"), rules)


def repeated_line_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per document the number of lines seen in an earlier document and a digest of the deduplicated text."""
    n_lines = (
        array_size(split(null_to_empty("text"), "\n")).cast("long").alias("n_lines")
    )
    docs = read_corpus(spark, data_dir, "documents").select("doc_id", "text", n_lines)
    deduplicated = drop_duplicate_lines(docs, min_chars=10, count_as="n_dropped")
    return deduplicated.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(null_to_empty("text"), 256).alias("kept_sha256"),
    )


def simhash_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's hex SimHash of 4-word shingles and its group at a Hamming distance of up to 4."""
    groups = find_simhash_groups(
        read_corpus(spark, data_dir, "documents"), shingle_words=4, max_distance=4
    )
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def piece_encodings(
    spark: SparkSession, data_dir: str, model_file: str | None = None
) -> DataFrame:
    """Report each document's four best SentencePiece segmentations and whether the best round-trips to its text."""
    return encode_documents(
        read_corpus(spark, data_dir, "documents"), load_vocabulary(model_file), n_best=4
    )


def byte_encoding_report(
    spark: SparkSession, data_dir: str, rank_file: str | None = None
) -> DataFrame:
    """Report per document the byte-level BPE token count and digests of the token ids and the decoded bytes."""
    encoded = encode_texts(
        read_corpus(spark, data_dir, "documents"),
        load_tokenizer(rank_file),
        with_decoded=True,
    )
    return encoded.select(
        "doc_id",
        array_size("ids").cast("long").alias("n_tokens"),
        sha2(array_join(col("ids").cast("array<string>"), " "), 256).alias(
            "ids_sha256"
        ),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def source_divergence_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report per language and source the distance to every other source and the ten most overrepresented terms."""
    return compute_source_divergence(
        read_corpus(spark, data_dir, "documents"),
        min_documents=10,
        smoothing=2,
        top_terms=10,
    )


def benchmark_search_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents for each benchmark item."""
    return rank_documents(
        read_corpus(spark, data_dir, "documents"),
        read_corpus(spark, data_dir, "benchmark"),
        k=50,
    )


def _compute_incremental_digests(
    batches: Iterator[pa.RecordBatch], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Hash each conversation incrementally. SHA-256 is sequential, but needs only one part in memory at a time."""
    parts = (
        batch.slice(row, 1).to_pylist()[0]
        for batch in batches
        for row in range(len(batch))
    )
    for conv_id, conv_parts in groupby(parts, itemgetter("conv_id")):
        totals = dict.fromkeys(("n_turns", "loss_chars", "formatted_chars"), 0)
        digests = {"turns": hashlib.sha256(), "loss": hashlib.sha256()}
        for part in conv_parts:
            totals = {name: total + part[name] for name, total in totals.items()}
            for name, digest in digests.items():
                digest.update(part[name].encode())
        hex_digests = {
            f"{name}_sha256": digest.hexdigest() for name, digest in digests.items()
        }
        yield pa.RecordBatch.from_pylist(
            [{"conv_id": conv_id, **totals, **hex_digests}], schema
        )


def audit_formatting(
    turns: DataFrame, turns_per_part: int = 1024, max_joined_chars: int = 1 << 24
) -> DataFrame:
    """Format conversations, parse them back, and report round-trip counts and digests per conversation.

    ``turns_sha256`` hashes the role, a newline, the text and a newline for each of the ``n_turns`` turns.
    ``loss_sha256`` hashes the ``loss_chars`` code points under the loss mask. Both can be compared with the same
    digests of the source rows.

    Spark's SHA-256 needs its whole input in memory, so a multi-part conversation longer than ``max_joined_chars`` is
    hashed incrementally in Python. Neither ``turns_per_part`` nor ``max_joined_chars`` affects the results.
    """
    formatted = stage(format_conversations(turns, turns_per_part=turns_per_part))
    round_trip_cols = {
        "parsed": parse_turns(col("formatted"), col("role_before")),
        "loss": extract_loss_text(col("formatted"), col("loss_spans")),
    }
    serialized_turns = transform(
        "parsed", lambda turn: concat(turn["role"], lit("\n"), turn["text"], lit("\n"))
    )
    parts = formatted.withColumns(round_trip_cols).select(
        "conv_id",
        "part",
        array_size("parsed").cast("long").alias("n_turns"),
        array_join(serialized_turns, "").alias("turns"),
        length("loss").cast("long").alias("loss_chars"),
        "loss",
        length("formatted").cast("long").alias("formatted_chars"),
        expr("role_before IS NULL AND role_after IS NULL AS is_whole"),
    )

    def build_audit_columns(total_template: str, text_template: str) -> list[Column]:
        exprs = {
            name: total_template.format(name)
            for name in ("n_turns", "loss_chars", "formatted_chars")
        }
        exprs |= {
            f"{name}_sha256": f"sha2({text_template.format(name)}, 256)"
            for name in ("turns", "loss")
        }
        return [expr(exprs[name]).alias(name) for name in _AUDIT_COLUMNS]

    report = parts.where("is_whole").select("conv_id", *build_audit_columns("{}", "{}"))
    multipart = parts.where("NOT is_whole")
    sizes = multipart.groupBy(col("conv_id").alias("huge_id")).agg(
        F.sum("formatted_chars").alias("size")
    )
    if not (
        oversized := materialize(sizes.where(col("size") > max_joined_chars))
    ).isEmpty():
        join_condition = col("conv_id").eqNullSafe(col("huge_id"))
        schema = to_arrow_schema(report.schema)
        oversized_parts = (
            multipart.join(oversized, join_condition, "left_semi")
            .repartition("conv_id")
            .sortWithinPartitions("conv_id", "part")
        )
        report = report.union(
            oversized_parts.mapInArrow(
                lambda batches: _compute_incremental_digests(batches, schema),
                report.schema,
            )
        )
        multipart = multipart.join(oversized, join_condition, "left_anti")
    ordered_concat_template = (
        "array_join(sort_array(collect_list(struct(part, {0}))).{0}, '')"
    )
    return report.union(
        multipart.groupBy("conv_id").agg(
            *build_audit_columns("sum({})", ordered_concat_template)
        )
    )
