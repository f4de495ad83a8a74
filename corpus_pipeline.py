"""Corpus pipeline: filter toxic text, deduplicate lines and documents, decontaminate, then encode to token ids.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of the corpus tables. Each consumes the
full output of the previous stage, and all but the last preserve the schema of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from platemart.llm.corpus import read_corpus
from platemart.llm.decontamination import drop_contaminated
from platemart.llm.line_dedup import drop_duplicate_lines
from platemart.llm.pieces import encode_documents, load_vocabulary
from platemart.llm.queries import train_severity_model
from platemart.llm.simhash import drop_near_duplicates
from platemart.llm.toxicity import drop_toxic
from platemart.sources.workspace import stage


def without_toxic_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with a toxicity probability above 0.5, using a model trained on the labelled data in ``sf_dir``.

    Null and empty texts score like any text with no toxic terms, and duplicate rows get the same score. A row at
    exactly 0.5 is kept, as are all rows if there are no labels. Texts are never truncated. Extra columns pass through,
    and empty input returns an empty result.
    """
    return drop_toxic(docs, train_severity_model(spark, sf_dir))


def without_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines of ten or more characters, keeping each in its lowest ``doc_id``, and update ``n_chars``.

    No rows are dropped, including duplicates, null texts and documents that lose every line. Null ids sort last. Texts
    and lines are never truncated. Extra columns pass through, and empty input returns an empty result.
    """
    deduped_df = drop_duplicate_lines(docs, min_chars=10)
    if "n_chars" not in docs.columns:
        return deduped_df
    return deduped_df.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest ``doc_id`` in each cluster of SimHash fingerprints linked by Hamming distance <= 4.

    Texts with no words, including nulls, form one cluster, as do duplicate rows. Null ids sort last. Texts are never
    truncated. Extra columns pass through, and empty input returns an empty result.

    Line deduplication has already removed the lines a near-duplicate shares with an earlier document. Its remaining
    unique text is treated like any other document and is kept, however short.
    """
    return drop_near_duplicates(docs, shingle_words=4, max_distance=4)


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with at least 5% of their words covered by 13-grams from the benchmark in ``sf_dir``.

    Null and empty texts are kept, and duplicate rows are kept or dropped together. Texts are never truncated, and the
    threshold is inclusive. Extra columns pass through, and empty input returns an empty result.
    """
    return drop_contaminated(docs, read_corpus(spark, sf_dir, "benchmark"))


def as_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each row with the SentencePiece model in ``TOKENIZER_DIR``, returning the 4-best token id sequences.

    Null and empty texts produce no ids, duplicate rows are preserved, extra columns are dropped, and empty input
    returns an empty result. Texts are never truncated, and ties go to the segmentation with the shorter last piece.
    """
    return encode_documents(docs, load_vocabulary(), n_best=4)


STAGES = [
    ("toxicity", without_toxic_documents),
    ("line_dedup", without_repeated_lines),
    ("simhash_near_dedup", without_near_duplicates),
    ("benchmark_decontamination", without_benchmark_leaks),
    ("sentencepiece_encoding", as_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents`` in ``sf_dir``. Each result is written to the shared directory and read back."""
    docs = read_corpus(spark, sf_dir, "documents")
    for _, stage_fn in STAGES:
        docs = stage(stage_fn(spark, docs, sf_dir))
    return docs
