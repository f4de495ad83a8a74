"""Left joins from a very large table to a lookup table of any size, with handling for skewed join keys."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    isnull,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, BinaryType, StringType

from platemart.operators.bloom import with_bloom_flag
from platemart.session import get_parallelism
from platemart.sources.workspace import materialize

BROADCAST_CONFIG_KEY = "spark.platemart.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
_BYTES_PER_ID = 48

# Hot keys are salted so that each bucket holds at most about 1/N of an average task's rows.
_SALT_BUCKETS_PER_TASK = 4


def get_broadcast_limit(df: DataFrame) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(
        df.sparkSession.conf.get(BROADCAST_CONFIG_KEY, str(DEFAULT_BROADCAST_BYTES))
    )


def measure_size_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame of scalars, strings and arrays of those types."""
    size_exprs = [str(32 + 16 * len(df.columns))]
    for field in df.schema:
        if isinstance(field.dataType, StringType | BinaryType):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif isinstance(field.dataType, ArrayType):
            size_exprs.append(f"8 * coalesce(array_size(`{field.name}`), 0)")
            if isinstance(field.dataType.elementType, StringType):
                size_exprs.append(f"octet_length(concat_ws('', `{field.name}`))")
    return df.selectExpr(f"coalesce(sum({' + '.join(size_exprs)}), 0)").collect()[0][0]


def join_on_calendar(df: DataFrame, periods: DataFrame, time_col: str) -> DataFrame:
    """Left join to a small calendar table that has a few values per day or month.

    The broadcast hint is explicit because Spark underestimates exploded series and might broadcast those instead.
    """
    return df.join(broadcast(periods), time_col, "left")


def in_id_range(batch_df: DataFrame, id_col: str) -> Column:
    """Return a predicate for ids in the min/max range of ``batch_df``. Other rows cannot match and need no shuffle."""
    min_id, max_id = batch_df.select(F.min(id_col), F.max(id_col)).first()
    return lit(False) if min_id is None else col(id_col).between(min_id, max_id)


def anti_join_ids(df: DataFrame, ids_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` whose id is not in ``ids_df``, a materialized single-column table.

    The ids are broadcast if they fit within the limit. Otherwise only rows that pass a Bloom filter are shuffled.
    """
    (key,), n_ids = ids_df.columns, ids_df.count()
    if _BYTES_PER_ID * n_ids <= get_broadcast_limit(df):
        return df.join(broadcast(ids_df), key, "left_anti")
    flagged_df = with_bloom_flag(df, ids_df, n_ids, xxhash64(key), "_suspected")
    false_positives_df = flagged_df.filter("_suspected").join(ids_df, key, "left_anti")
    return (
        flagged_df.filter("NOT _suspected")
        .unionByName(false_positives_df)
        .drop("_suspected")
    )


def left_join_by_id(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Left join on a unique id to a materialized ``lookup_df`` that matches few rows of ``df``.

    As in :func:`anti_join_ids`, either the lookup is broadcast or only rows that pass a Bloom filter are shuffled.
    """
    if measure_size_bytes(lookup_df) <= get_broadcast_limit(df):
        return df.join(broadcast(lookup_df), key, "left")
    flagged_df = with_bloom_flag(
        df, lookup_df.select(key), lookup_df.count(), xxhash64(key), "_suspected"
    )
    joined_df = flagged_df.filter("_suspected").join(lookup_df, key, "left")
    return joined_df.unionByName(
        flagged_df.filter("NOT _suspected"), allowMissingColumns=True
    ).drop("_suspected")


class Lookup:
    """A materialized lookup table with one row per key, whose size determines the join strategy.

    It is broadcast if it is small enough. Otherwise a salted shuffle join spreads the rows of each hot key over
    several tasks and replicates the matching lookup row to each of them.
    """

    def __init__(self, lookup_df: DataFrame, *keys: str) -> None:
        self._keys = [f"_key{i}" for i in range(len(keys))]
        self._entries = materialize(
            lookup_df.dropna(subset=list(keys)).withColumnsRenamed(
                dict(zip(keys, self._keys))
            )
        )
        self.fits_in_memory = measure_size_bytes(self._entries) <= get_broadcast_limit(
            lookup_df
        )

    def attach(
        self, df: DataFrame, *keys: Column, counts: DataFrame | None = None
    ) -> DataFrame:
        """Left join the lookup's non-key columns to ``df`` on ``keys``, preserving the row count.

        The salt for hot keys is derived from the first column of ``df``, normally its id. Hot keys are detected by
        scanning ``df`` or, if given, ``counts``, which holds ``n_rows`` grouped by the columns that ``keys`` use.
        """
        keyed_df = df.withColumns(dict(zip(self._keys, keys, strict=True)))
        if self.fits_in_memory:
            return keyed_df.join(broadcast(self._entries), self._keys, "left").drop(
                *self._keys
            )
        counts = counts and counts.withColumns(dict(zip(self._keys, keys)))
        return salted_join(
            keyed_df, self._entries, self._keys, df.columns[0], counts
        ).drop(*self._keys)


def _find_hot_keys(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that exceed one salt bucket, with the number of buckets each needs as ``_slices``.

    The result is small: there are always fewer hot keys than buckets.
    """
    key_sizes_df = materialize(counts.groupBy(*keys).agg(F.sum("n_rows").alias("size")))
    total_rows = key_sizes_df.selectExpr("coalesce(sum(size), 0)").first()[0]
    bucket_size = (
        total_rows // (_SALT_BUCKETS_PER_TASK * get_parallelism(counts.sparkSession))
        + 1
    )
    return key_sizes_df.filter(col("size") > bucket_size).select(
        *keys, ceil(col("size") / bucket_size).alias("_slices")
    )


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    salt_source_col: str,
    counts: DataFrame | None = None,
) -> DataFrame:
    """Left join with a shuffle, salting hot keys and null keys to avoid partition skew."""
    keys = list(keys)
    hot_keys_df = broadcast(
        _find_hot_keys(counts or df.withColumn("n_rows", lit(1)), keys)
    )
    n_buckets = coalesce("_slices", lit(1))
    row_hash = xxhash64(salt_source_col)
    has_null_key = reduce(or_, map(isnull, keys))
    left_df = df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", when(has_null_key, row_hash).otherwise(pmod(row_hash, n_buckets))
    )
    right_df = lookup_df.join(hot_keys_df, keys, "left").withColumn(
        "_salt", explode(sequence(lit(0), n_buckets - 1))
    )
    return (
        left_df.drop("_slices")
        .join(right_df.drop("_slices"), [*keys, "_salt"], "left")
        .drop("_salt")
    )
