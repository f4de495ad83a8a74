"""Streaming deduplication that tolerates heavily duplicated keys."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame


def deduplicate_locally(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate on ``keys`` within each Arrow batch of a few thousand rows, without a shuffle or state."""

    def deduplicate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            indexed_keys = pa.table(
                [*batch.select(keys).columns, np.arange(len(batch))], [*keys, "_place"]
            )
            first_indices = indexed_keys.group_by(keys, use_threads=False).aggregate(
                [("_place", "min")]
            )
            yield batch.take(first_indices["_place_min"].to_numpy())

    return df.mapInArrow(deduplicate_batches, df.schema)


def deduplicate_stream(df: DataFrame, keys: list[str]) -> DataFrame:
    """Deduplicate on ``keys`` over the lifetime of a stream.

    Streaming deduplication has no partial aggregation step and would shuffle all duplicates of a row to one task, so
    rows are deduplicated map-side first to limit skew.
    """
    return deduplicate_locally(df, keys).dropDuplicates(keys)
