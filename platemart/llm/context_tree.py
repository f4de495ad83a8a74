"""Context-tree weighting (Willems, Shtarkov and Tjalkens, 1995) as aggregates and joins over byte counts.

Each byte is decomposed into eight binary decisions, and each of the 255 possible bit prefixes has its own context
tree over the preceding bytes. A node's Krichevsky-Trofimov probability depends only on its counts of zeros and ones,
not on their order, so the whole mixture can be computed from counts: one aggregation per level bottom-up and one
join per level top-down. A node has at most 256 children, so there is no key skew.

An n-gram is packed into an integer: the context bytes, oldest first, followed by the predicted byte. A node id packs
its context the same way, followed by a 1 bit and the already known bits of the predicted byte.
"""

import math
from functools import reduce
from itertools import pairwise
from operator import mul

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, lit, log, sequence

from platemart.llm.batches import to_byte_buffer
from platemart.sources.workspace import materialize

MAX_DEPTH = 6

# Sentinel that pads the start and end of every text. This byte never occurs in valid UTF-8.
BOUNDARY = b"\xff"

# Coefficients of Stirling's series for log-gamma, and the argument shift that makes it accurate to 1e-11.
_STIRLING_COEFFICIENTS = (1 / 12, -1 / 360, 1 / 1260, -1 / 1680)
_LOG_GAMMA_SHIFT = 8


def extract_byte_ngrams(texts: pa.Array, depth: int) -> tuple[pa.Array, np.ndarray]:
    """Return one n-gram per byte and one per end of text, along with the offsets of each text's n-grams."""
    data, offsets = to_byte_buffer(texts, BOUNDARY * depth, BOUNDARY)
    padded = np.concatenate([np.zeros(7, np.uint8), data])
    last_eight_bytes = np.ndarray(len(data), ">i8", padded, strides=(1,))
    ngrams = np.concatenate(
        [last_eight_bytes[start + depth : end] for start, end in pairwise(offsets)],
        dtype=np.int64,
    )
    ngrams &= (1 << 8 * (depth + 1)) - 1
    return pa.array(ngrams), offsets - depth * np.arange(len(offsets))


def _log_gamma(value: Column) -> Column:
    shifted = value + _LOG_GAMMA_SHIFT
    series = (
        reduce(
            lambda acc, coeff: coeff + acc / (shifted * shifted),
            reversed(_STIRLING_COEFFICIENTS),
        )
        / shifted
    )
    rising_factorial = reduce(mul, [value + step for step in range(_LOG_GAMMA_SHIFT)])
    return (
        (shifted - 0.5) * log(shifted)
        - shifted
        + math.log(2 * math.pi) / 2
        + series
        - log(rising_factorial)
    )


def _kt_log_probability() -> Column:
    """Return the Krichevsky-Trofimov log probability of a sequence with the given ``zeros`` and ``ones`` counts."""
    zeros = col("zeros").cast("double")
    ones = col("ones").cast("double")
    return (
        _log_gamma(zeros + 0.5)
        + _log_gamma(ones + 0.5)
        - _log_gamma(zeros + ones + 1)
        - math.log(math.pi)
    )


def _ancestor_node(depth: int) -> Column:
    return col("node").bitwiseAND((1 << 8 * (depth + 1)) - 1)


def _compute_weights_bottom_up(decisions: DataFrame, depth: int) -> list[DataFrame]:
    """Return the tree levels, root first. ``stop`` is the posterior probability that the context ends at a node."""
    count_exprs = [
        expr("sum(count * (1 - bit)) AS zeros"),
        expr("sum(count * bit) AS ones"),
    ]
    leaves = materialize(decisions.groupBy("node").agg(*count_exprs))
    levels = [leaves.withColumns({"weighted": _kt_log_probability(), "stop": lit(1.0)})]
    for level in reversed(range(depth)):
        nodes = levels[0].groupBy(_ancestor_node(level).alias("node"))
        nodes = nodes.agg(
            F.sum("zeros").alias("zeros"),
            F.sum("ones").alias("ones"),
            F.sum("weighted").alias("split"),
        )
        nodes = nodes.withColumn("own", _kt_log_probability()).selectExpr(
            "node",
            "zeros",
            "ones",
            "greatest(own, split) + log1p(exp(-abs(own - split))) - ln(2) AS weighted",
            "1 / (1 + exp(split - own)) AS stop",
        )
        levels.insert(0, materialize(nodes))
    return levels


def _mix_probabilities_top_down(levels: list[DataFrame]) -> DataFrame:
    """Compute each leaf's ``zero`` and ``one`` probabilities, mixed over the estimates of all its ancestors."""
    mixed = levels[0].withColumns(
        {"zero": lit(0.0), "one": lit(0.0), "deeper": lit(1.0)}
    )
    for depth, nodes in enumerate(levels):
        if depth:
            children = nodes.withColumn("parent", _ancestor_node(depth - 1))
            mixed = children.join(mixed.withColumnRenamed("node", "parent"), "parent")
        mixed = mixed.selectExpr(
            "node",
            "zero + deeper * stop * (zeros + 0.5D) / (zeros + ones + 1) AS zero",
            "one + deeper * stop * (ones + 0.5D) / (zeros + ones + 1) AS one",
            "deeper * (1 - stop) AS deeper",
        )
    return mixed


def compute_ngram_code_lengths(counts: DataFrame, depth: int) -> DataFrame:
    """Compute the code length in ``bits`` of each n-gram's last byte given its context, from the training ``count``.

    ``counts`` must be materialized, with the n-gram in ``unit``; its ``occurrences`` column is passed through.
    N-grams with a count of zero do not contribute to the model but are still scored.
    """
    decisions = counts.withColumn("step", explode(sequence(lit(0), lit(7)))).selectExpr(
        "unit",
        "occurrences",
        "count",
        "(unit & ~255L) | ((unit & 255 | 256) >> (8 - step)) AS node",
        "(unit >> (7 - step)) & 1 AS bit",
    )
    scored = decisions.join(
        _mix_probabilities_top_down(_compute_weights_bottom_up(decisions, depth)),
        "node",
    )
    return scored.groupBy("unit", "occurrences").agg(
        expr("-sum(log2(if(bit = 1, one, zero))) AS bits")
    )
