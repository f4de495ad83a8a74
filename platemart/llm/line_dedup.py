"""Cross-document line deduplication. Only line hashes are sorted; the texts are joined to compact keep bitmaps."""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    array_size,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    collect_set,
    isnull,
    lit,
    sort_array,
    spark_partition_id,
    split,
    struct,
    transform,
    when,
    zip_with,
)

from platemart.llm.batches import (
    flatten,
    offsets_to_parent_indices,
    run_start_mask,
    split_batches_by_bytes,
)
from platemart.llm.corpus import select_keyed_rows, select_keyed_texts
from platemart.sources.workspace import materialize, stage

_HASH_COLUMNS = ["hash_high", "hash_low"]
_LINE_SCHEMA = "hash_high long, hash_low long, doc_id long, text_hash long, position int, n_lines int"


def _hash_lines(
    batches: Iterator[pa.RecordBatch], min_chars: int
) -> Iterator[pa.RecordBatch]:
    """Hash each normalised line of at least ``min_chars`` code points, yielding one row per line.

    With 128-bit hashes, accidental collisions are negligible even for a trillion lines.
    """
    for batch in split_batches_by_bytes(batches):
        lines, offsets = flatten(pc.split_pattern(batch["text"], "\n"))
        normalised = pc.ascii_lower(pc.ascii_trim_whitespace(lines))
        line_indices = np.flatnonzero(
            pc.utf8_length(normalised).to_numpy() >= min_chars
        )
        digests = b"".join(
            map(
                xxhash.xxh3_128_digest,
                normalised.take(line_indices).cast(pa.binary()).to_pylist(),
            )
        )
        hashes = np.frombuffer(digests, "<i8")
        doc_indices = offsets_to_parent_indices(offsets)[line_indices]
        yield pa.record_batch(
            {
                "hash_high": hashes[0::2],
                "hash_low": hashes[1::2],
                "doc_id": batch["doc"].field("doc_id").take(doc_indices),
                "text_hash": batch["doc"].field("text_hash").take(doc_indices),
                "position": (line_indices - offsets[doc_indices]).astype(np.int32),
                "n_lines": np.diff(offsets)[doc_indices].astype(np.int32),
            }
        )


def _find_duplicate_lines(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield the lines of a sorted range partition whose hash already occurred in an earlier document.

    The partition's first and last hashes may extend into adjacent partitions, so their first occurrences are also
    emitted, flagged ``at_border``, to be resolved across partitions.
    """
    carry_row, in_first_run = None, True
    for batch in filter(len, batches):
        lines = batch if carry_row is None else pa.concat_batches([carry_row, batch])
        is_run_start = run_start_mask(lines["hash_high"].to_numpy()) | run_start_mask(
            lines["hash_low"].to_numpy()
        )
        run_starts = np.flatnonzero(is_run_start)[np.cumsum(is_run_start) - 1]
        doc_ids = lines["doc_id"].fill_null(0).to_numpy()
        has_id = np.asarray(lines["doc_id"].is_valid())
        is_duplicate = (doc_ids != doc_ids[run_starts]) | (has_id != has_id[run_starts])
        at_border = ~is_duplicate & (run_starts == 0) & in_first_run
        yield lines.append_column("at_border", pa.array(at_border)).filter(
            is_duplicate | at_border
        )
        carry_row = lines.slice(run_starts[-1], 1)
        in_first_run = in_first_run and run_starts[-1] == 0
    if carry_row is not None:
        yield carry_row.append_column("at_border", pa.array([True]))


def _encode_keep_runs(dropped_positions: Column, n_lines: Column) -> Column:
    """Run-length encode a bitmap of ``n_lines`` bits, all set except those at the sorted ``dropped_positions``."""
    runs = zip_with(
        array_prepend(dropped_positions, -1),
        array_append(dropped_positions, n_lines),
        lambda prev_pos, next_pos: struct(
            (prev_pos + 1).alias("start"), (next_pos - prev_pos - 1).alias("length")
        ),
    )
    return F.filter(runs, lambda run: run["length"] > 0)


def build_keep_bitmaps(docs: DataFrame, min_chars: int = 10) -> DataFrame:
    """Return ``doc``, ``n_dropped`` and ``keep`` (the runs of retained lines) for each document with lines to drop.

    Lines are compared after trimming whitespace and lowercasing ASCII letters. A line of at least ``min_chars`` code
    points is kept only in the document with the smallest ``doc_id`` that contains it, including any repeats within
    that document. Rows that share an id count as one document; rows with a null id count as one that sorts last.

    Range partitioning on hash, document and position avoids skew: even a line that makes up a third of the corpus is
    spread across many tasks.
    """
    sort_keys = [*_HASH_COLUMNS, asc_nulls_last("doc_id"), "text_hash", "position"]
    lines = materialize(
        select_keyed_texts(docs).mapInArrow(
            partial(_hash_lines, min_chars=min_chars), _LINE_SCHEMA
        )
    )
    # Use the source partition id as a tiebreaker, or duplicate rows would all land in the same range partition.
    partitioned = (
        lines.withColumn("source", spark_partition_id())
        .repartitionByRange(*sort_keys, "source")
        .drop("source")
    )
    candidates = materialize(
        partitioned.sortWithinPartitions(*sort_keys).mapInArrow(
            _find_duplicate_lines, f"{_LINE_SCHEMA}, at_border boolean"
        )
    )

    border_lines = candidates.filter("at_border")
    # Small enough to broadcast: at most two hashes per partition.
    first_doc_ids = border_lines.groupBy(*_HASH_COLUMNS).agg(
        F.min("doc_id").alias("first_id")
    )
    border_duplicates = (
        border_lines.join(broadcast(first_doc_ids), _HASH_COLUMNS)
        .filter("NOT doc_id <=> first_id")
        .drop("first_id")
    )
    dropped_by_doc = (
        candidates.filter("NOT at_border")
        .unionByName(border_duplicates)
        .groupBy("doc_id", "text_hash", "n_lines")
        .agg(sort_array(collect_set("position")).alias("dropped"))
    )
    return dropped_by_doc.select(
        struct("doc_id", "text_hash").alias("doc"),
        array_size("dropped").alias("n_dropped"),
        _encode_keep_runs(col("dropped"), col("n_lines")).alias("keep"),
    )


def drop_duplicate_lines(
    docs: DataFrame, min_chars: int = 10, count_as: str | None = None
) -> DataFrame:
    """Return every row of ``docs``, removing the duplicate lines found by :func:`build_keep_bitmaps` from ``text``.

    Null and empty texts are unchanged, and a text whose lines are all dropped becomes empty. Long texts are not
    truncated. Duplicate rows are preserved and processed identically. Other columns pass through regardless of their
    names. If ``count_as`` is given, that column is set to the number of lines dropped. Empty input gives empty output.
    """
    joined = select_keyed_rows(docs).join(
        stage(build_keep_bitmaps(docs, min_chars)), "doc", "left"
    )
    # Wrap the split in a single-element array so that it is evaluated once per row rather than once per run.
    kept_lines = transform(
        array(split("row.text", "\n")),
        lambda lines: F.flatten(
            transform(
                "keep", lambda run: F.slice(lines, run["start"] + 1, run["length"])
            )
        ),
    )[0]
    row = col("row").withField("text", col("kept_text"))
    if count_as:
        row = row.withField(count_as, coalesce("n_dropped", lit(0)).cast("long"))
    kept_text = when(isnull("keep"), col("row.text")).otherwise(
        array_join(kept_lines, "\n")
    )
    return (
        joined.withColumn("kept_text", kept_text)
        .select(row.alias("row"))
        .select("row.*")
    )
