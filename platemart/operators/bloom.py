"""A Bloom filter in Spark SQL, used to avoid shuffling rows that cannot match in a join."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
)

# Cap the filter at 2**20 cells of 64 bits, which bounds the broadcast size regardless of the number of keys.
_MAX_CELL_BITS = 20
_NUM_PROBES = 4


def with_bloom_flag(
    df: DataFrame, keys: DataFrame, n_keys: int, key_hash: Column, flag_column: str
) -> DataFrame:
    """Flag rows whose 64-bit ``key_hash`` is among the ``n_keys`` hashes in ``keys``, with rare false positives."""
    cell_index = shiftrightunsigned(
        key_hash, 64 - min(max(n_keys.bit_length(), 1), _MAX_CELL_BITS)
    )
    bit_positions = (
        shiftright(key_hash, 6 * probe).bitwiseAND(63).cast("int")
        for probe in range(_NUM_PROBES)
    )
    bitmask = reduce(
        Column.bitwiseOR,
        (
            call_function("shiftleft", lit(1).cast("long"), position)
            for position in bit_positions
        ),
    )
    bloom_filter = keys.groupBy(cell_index.alias("_cell")).agg(
        bit_or(bitmask).alias("_bits")
    )
    joined = df.join(broadcast(bloom_filter), cell_index == col("_cell"), "left")
    return joined.withColumn(
        flag_column, col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    ).drop("_cell", "_bits")
