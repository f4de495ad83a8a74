"""Corpus table readers, and the join key that matches results back to documents without shuffling their text."""

import string

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    regexp_extract,
    struct,
    translate,
    xxhash64,
)

from platemart.operators.checks import require_columns
from platemart.session import is_local_mode, repartition_by_keys
from platemart.sources.tables import read_raw_table

# Required columns for each table, with the id column first.
CORPUS_COLUMNS = {
    "documents": ("doc_id", "text"),
    "benchmark": ("item_id", "text"),
    "labels": ("doc_id", "toxic"),
    "embeddings": ("vec_id", "embedding", "label"),
    "pages": ("page_id", "url", "html"),
    "conversations": ("conv_id", "turn", "role", "text"),
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with all its columns.

    In local mode, single-file text tables are repartitioned across cores, since each row group is read by one task.
    """
    df = require_columns(
        read_raw_table(spark, data_dir, name), CORPUS_COLUMNS[name], name
    )
    if (
        name in ("documents", "pages")
        and is_local_mode(spark)
        and len(df.inputFiles()) == 1
    ):
        return repartition_by_keys(df, CORPUS_COLUMNS[name][0])
    return df


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only, regardless of locale."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def document_key() -> Column:
    """Build the ``doc`` join key: a struct of the document id and a hash of the text.

    It is never null and distinguishes different texts with the same id, so joins neither drop nor mismatch rows.
    """
    return struct(
        col("doc_id").cast("long").alias("doc_id"), xxhash64("text").alias("text_hash")
    ).alias("doc")


def select_keyed_texts(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc``, a non-null ``text`` and ``extra_columns``. Other columns are dropped to avoid name collisions."""
    return docs.select(
        document_key(), null_to_empty("text").alias("text"), *extra_columns
    )


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``doc`` and the full input ``row`` as a struct, to unpack with ``select("row.*")`` after a join."""
    return docs.select(document_key(), struct("*").alias("row"))


def url_host(url: Column) -> Column:
    """Extract the lowercased host, from the first ``://`` up to ``/``, ``?`` or ``#``. Empty if there is none."""
    return ascii_lower(regexp_extract(null_to_empty(url), "://([^/?#]*)", 1))


def url_path(url: Column) -> Column:
    """Extract the path, from the end of the host up to ``?`` or ``#``. Empty if there is none."""
    return regexp_extract(null_to_empty(url), "://[^/?#]*([^?#]*)", 1)
