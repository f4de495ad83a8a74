"""Count text units, such as words or byte contexts, and sum their weights per document.

Neither step shuffles one row per occurrence. Counts are pre-aggregated within each task. Frequent units, which are
also the hot keys, are looked up in a size-bounded broadcast table, and only rare units go through a join.
"""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_size,
    avg,
    col,
    explode,
    floor,
    log2,
    octet_length,
)

from platemart.llm.batches import to_list_array, lookup_indices, split_batches_by_bytes
from platemart.sources.workspace import stage

# Splits each text into one or more units. Returns the flattened units and the offsets that delimit each text.
Splitter = Callable[[pa.Array], tuple[pa.Array, np.ndarray]]

DEFAULT_BROADCAST_UNITS = 1 << 20
_MAX_BROADCAST_UNIT_LENGTH = 32


def count_units(texts: DataFrame, splitter: Splitter, unit_type: str) -> DataFrame:
    """Return each distinct ``unit`` of ``text`` with its total ``occurrences`` and ``count`` in ``training`` rows."""

    def count_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            units, offsets = splitter(batch["text"])
            encoded = units.dictionary_encode()
            codes = encoded.indices.to_numpy()
            is_training = np.repeat(np.asarray(batch["training"]), np.diff(offsets))
            occurrences = np.bincount(codes)
            held_out = np.bincount(codes[~is_training], minlength=len(occurrences))
            yield pa.record_batch(
                {
                    "unit": encoded.dictionary,
                    "occurrences": occurrences,
                    "held_out": held_out,
                }
            )

    batch_counts = texts.select("text", "training").mapInArrow(
        count_batches, f"unit {unit_type}, occurrences long, held_out long"
    )
    totals = batch_counts.groupBy("unit").agg(
        F.sum("occurrences").alias("occurrences"), F.sum("held_out").alias("held_out")
    )
    return totals.selectExpr("unit", "occurrences", "occurrences - held_out AS count")


def _collect_most_frequent(weights: DataFrame, limit: int) -> pa.Table:
    """Collect at most ``limit`` short units, taking whole frequency buckets in descending order."""
    short_units = weights.filter(
        octet_length(col("unit").cast("string")) <= _MAX_BROADCAST_UNIT_LENGTH
    )
    bucket = floor(4 * log2("occurrences"))
    bucket_counts = sorted(short_units.groupBy(bucket).count().collect(), reverse=True)
    top_buckets = [
        row[0]
        for row, total in zip(
            bucket_counts, np.cumsum([row[1] for row in bucket_counts])
        )
        if total <= limit
    ]
    return (
        short_units.filter(bucket.isin(top_buckets))
        .drop("occurrences")
        .toArrow()
        .combine_chunks()
    )


def sum_weights(
    texts: DataFrame,
    splitter: Splitter,
    weights: DataFrame,
    columns: Sequence[str],
    broadcast_units: int,
) -> DataFrame:
    """Sum the weight ``columns`` over the units of each text, returning them with ``doc``, ``training``, ``n_units``.

    ``weights`` is a materialized table with ``occurrences`` and ``columns`` for every ``unit`` in the texts.
    ``broadcast_units`` shifts work between the broadcast lookup and the join; it does not affect the sums.
    """
    weights = weights.select("unit", "occurrences", *columns)
    broadcast_weights = texts.sparkSession.sparkContext.broadcast(
        _collect_most_frequent(weights, broadcast_units)
    )

    def sum_frequent_weights(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches_by_bytes(batches):
            units, offsets = splitter(batch["text"])
            encoded = units.dictionary_encode()
            frequent = broadcast_weights.value
            codes = encoded.indices.to_numpy().astype(np.intp)
            frequent_codes = lookup_indices(frequent["unit"], encoded.dictionary)
            matched_indices = np.flatnonzero(frequent_codes >= 0)
            sums = {}
            for name in columns:
                weight_by_code = np.zeros(len(encoded.dictionary))
                weight_by_code[frequent_codes[matched_indices]] = frequent[
                    name
                ].to_numpy()[matched_indices]
                sums[name] = np.add.reduceat(weight_by_code[codes], offsets[:-1])
            is_rare = np.ones(len(encoded.dictionary), bool)
            is_rare[frequent_codes[matched_indices]] = False
            rare_indices = np.flatnonzero(is_rare[codes])
            unit_columns = {
                "n_units": np.diff(offsets),
                "rare": to_list_array(
                    units.take(rare_indices), np.searchsorted(rare_indices, offsets)
                ),
            }
            yield pa.record_batch(
                {
                    "doc": batch["doc"],
                    "training": batch["training"],
                    **sums,
                    **unit_columns,
                }
            )

    dtypes = dict(texts.dtypes) | dict(weights.dtypes)
    fields = [
        f"doc {dtypes['doc']}",
        "training boolean",
        *(f"{name} double" for name in columns),
    ]
    fields += ["n_units long", f"rare array<{dtypes['unit']}>"]
    partial_sums = stage(
        texts.mapInArrow(sum_frequent_weights, ", ".join(fields)).withColumn(
            "n_rare", array_size("rare")
        )
    )
    # Aggregate with a mean because, unlike a sum, it is unaffected by duplicate document rows.
    rare_means = (
        partial_sums.select("doc", explode("rare").alias("unit"))
        .join(weights, "unit")
        .groupBy("doc")
    )
    rare_means = rare_means.agg(*(avg(name).alias(f"mean_{name}") for name in columns))
    total_exprs = [
        f"{name} + coalesce(n_rare * mean_{name}, 0) AS {name}" for name in columns
    ]
    return partial_sums.join(rare_means, "doc", "left").selectExpr(
        "doc", "training", "n_units", *total_exprs
    )
