"""Approximate Euclidean silhouette scores within a verified tolerance, without computing all pairwise distances.

Spark's evaluator offers only squared distances. Here each cluster is represented by a weighted sample, drawn with
probability proportional to size (Altieri, Pietracaprina, Pucci and Vandin, 2021). By the triangle inequality, a member
at distance ``r`` from its centroid is at most ``1 + 2 r / mean(r)`` times as far from any point as the average
member. Sampling ``t`` points in that proportion bounds the relative variance of every mean distance by ``3 / t``,
for any data. The actual error is measured, and the sample size is increased until it is within the tolerance.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode_outer,
    expr,
    first,
    least,
    lit,
    pmod,
    sqrt,
    xxhash64,
    zeroifnull,
)

from platemart.operators.clustering import squared_distance, uniform_draw
from platemart.operators.lookups import Lookup, get_broadcast_limit
from platemart.session import repartition_by_keys
from platemart.sources.workspace import materialize

GROUP_KEYS = ["grouping", "member_of"]
INITIAL_SAMPLE_SIZE = 2048

# A cluster's score is accepted once this many standard errors fit within the tolerance.
_STANDARD_ERRORS = 4
_DISTANCES_PER_BLOCK = 1 << 19
_DISTANCE_COLUMNS = ("own", "own_variance", "other", "other_variance")


def _with_sampling_weights(points_df: DataFrame) -> DataFrame:
    """Deduplicate points per cluster, adding their count (``weight``) and share of the sample (``importance``)."""
    # Use explode_outer: a plain explode infers a filter that would evaluate ``groups`` a second time.
    members_df = points_df.select(
        "features", explode_outer("groups").alias(*GROUP_KEYS)
    )
    members_df = repartition_by_keys(
        members_df.withColumn("point", xxhash64("features")), "point"
    ).groupBy("point", *GROUP_KEYS)
    members_df = materialize(
        members_df.agg(first("features").alias("features"), count("*").alias("weight"))
    )
    centroid = vector_to_array(
        Summarizer.mean(array_to_vector("features"), col("weight").cast("double"))
    )
    centroid_lookup = Lookup(
        members_df.groupBy(*GROUP_KEYS).agg(
            centroid.alias("centre"), F.sum("weight").alias("size")
        ),
        *GROUP_KEYS,
    )
    radius_df = centroid_lookup.attach(members_df, *map(col, GROUP_KEYS)).withColumn(
        "radius", sqrt(squared_distance(col("centre")))
    )
    radius_sum_lookup = Lookup(
        radius_df.groupBy(*GROUP_KEYS).agg(expr("sum(weight * radius) AS radii")),
        *GROUP_KEYS,
    )
    importance_sql = "weight * (1 / size + 2 * coalesce(try_divide(radius, radii), 1 / size)) / 3 AS importance"
    return materialize(
        radius_sum_lookup.attach(radius_df, *map(col, GROUP_KEYS)).selectExpr(
            *members_df.columns, "size", importance_sql
        )
    )


def _compute_mean_distances(
    points_pdf: pd.DataFrame, sample_pdf: pd.DataFrame
) -> pd.DataFrame:
    """Estimate mean distances to the ``own`` and nearest ``other`` cluster, with variances, for one clustering."""
    sample_features = np.stack(sample_pdf.features)
    sample_weights = (sample_pdf.weight / sample_pdf.chance).to_numpy()
    cluster_ids, offsets, counts = np.unique(
        sample_pdf.member_of, return_index=True, return_counts=True
    )
    normalized_weights = sample_weights / np.repeat(
        np.add.reduceat(sample_weights, offsets), counts
    )
    variance_weights = (1 - sample_pdf.chance.to_numpy()) * normalized_weights**2
    squared_norms = (sample_features**2).sum(axis=1)
    block_rows = _DISTANCES_PER_BLOCK // len(sample_features) + 1
    features = np.stack(points_pdf.features)
    assignments = points_pdf.member_of.to_numpy()
    epsilon = 1e-13 * squared_norms
    # Append the squared norms as two extra dimensions so one matrix multiplication yields the squared distances.
    left = np.column_stack(
        [features, (features**2).sum(axis=1), np.ones(len(points_pdf))]
    )
    right = np.vstack(
        [-2 * sample_features.T, np.ones(len(sample_features)), squared_norms]
    )
    buffers = np.empty((2, block_rows, len(sample_features)))
    results = {name: np.empty(len(points_pdf)) for name in _DISTANCE_COLUMNS}

    def sum_by_cluster(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
        return np.add.reduceat(
            np.multiply(values, weights, out=buffers[1, : len(values)]), offsets, axis=1
        )

    for start in range(0, len(points_pdf), block_rows):
        block = slice(start, start + block_rows)
        squared_distances = np.matmul(
            left[block], right, out=buffers[0, : len(left[block])]
        )
        squared_distances[squared_distances <= epsilon] = 0
        second_moment = sum_by_cluster(squared_distances, variance_weights)
        distances = np.sqrt(squared_distances, out=squared_distances)
        mean = sum_by_cluster(distances, normalized_weights)
        first_moment = sum_by_cluster(distances, variance_weights)
        variance = np.maximum(
            second_moment
            - 2 * mean * first_moment
            + mean**2 * np.add.reduceat(variance_weights, offsets),
            0,
        )
        is_own_cluster = assignments[block, None] == cluster_ids
        for name, mask in (("own", is_own_cluster), ("other", ~is_own_cluster)):
            nearest_idx = np.arange(len(mean)), np.where(mask, mean, np.inf).argmin(
                axis=1
            )
            results[name][block] = np.where(
                mask[nearest_idx], mean[nearest_idx], np.nan
            )
            results[f"{name}_variance"][block] = variance[nearest_idx]
    return points_pdf.drop(columns="features").assign(**results)


def _one_pass(members_df: DataFrame, sample_df: DataFrame) -> DataFrame:
    """Compute each member's mean distances to the clusters in ``sample_df``, which must hold their full samples.

    The sample is broadcast, and the broadcast is destroyed once the result is materialized.
    """
    members_df = members_df.drop("importance")
    sorted_sample_pdf = (
        sample_df.toArrow()
        .sort_by([(name, "ascending") for name in (*GROUP_KEYS, "draw")])
        .to_pandas()
    )
    broadcast_samples = members_df.sparkSession.sparkContext.broadcast(
        dict(list(sorted_sample_pdf.groupby("grouping")))
    )

    def compute_batch_distances(
        batches: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for grouping, points_pdf in batch.groupby("grouping"):
                if grouping in broadcast_samples.value:
                    yield _compute_mean_distances(
                        points_pdf, broadcast_samples.value[grouping]
                    )

    distance_schema = ", ".join(f"{name} double" for name in _DISTANCE_COLUMNS)
    try:
        return materialize(
            members_df.mapInPandas(
                compute_batch_distances,
                f"{members_df.drop('features').schema.toDDL()}, {distance_schema}",
            )
        )
    finally:
        broadcast_samples.destroy()


def _estimate_silhouettes(
    pending_df: DataFrame, members_df: DataFrame, n_witnesses: float
) -> DataFrame:
    """Estimate the ``silhouette`` and mean per-point standard ``error`` of each cluster in ``pending_df``.

    Distances are measured against a sample drawn from all of ``members_df``.
    """
    inclusion_prob = least(col("importance") * n_witnesses, lit(1.0))
    candidates_df = members_df.withColumns(
        {"chance": inclusion_prob, "draw": uniform_draw()}
    )
    sample_df = candidates_df.where("draw <= chance").select(
        *GROUP_KEYS, "draw", "features", "weight", "chance"
    )
    n_rows, n_features = sample_df.selectExpr(
        "count(*)", "coalesce(max(size(features)), 0)"
    ).first()
    n_passes = (
        int(
            n_rows
            // max(
                n_witnesses, get_broadcast_limit(members_df) // (8 * n_features + 128)
            )
        )
        + 1
    )
    sample_chunks = (
        sample_df.where(pmod(xxhash64(*GROUP_KEYS), n_passes) == i)
        for i in range(n_passes)
    )
    distances_df = reduce(
        DataFrame.union, (_one_pass(pending_df, chunk_df) for chunk_df in sample_chunks)
    )
    if n_passes > 1:
        nearest_exprs = (
            f"min_by({name}, {name.removesuffix('_variance')}) AS {name}"
            for name in _DISTANCE_COLUMNS
        )
        distances_df = distances_df.groupBy(*GROUP_KEYS, "point", "weight", "size").agg(
            *map(expr, nearest_exprs)
        )
    scored_df = distances_df.selectExpr(
        *GROUP_KEYS,
        "weight",
        "try_divide(own * size, size - 1) AS a",
        "IF(other IS NULL, NULL, coalesce(try_divide(other - a, greatest(a, other)), 0)) AS score",
        *(
            f"coalesce(try_divide(sqrt({name}_variance), {name}), 0) AS {name}_error"
            for name in ("own", "other")
        ),
        "IF(size > 1, (1 - abs(score)) * hypot(own_error, other_error), 0) AS error",
    )
    mean_exprs = (
        "sum(weight * score) / sum(weight) AS silhouette",
        "sum(weight * error) / sum(weight) AS error",
    )
    return materialize(
        scored_df.groupBy(*GROUP_KEYS).agg(
            F.sum("weight").alias("n_points"), *map(expr, mean_exprs)
        )
    )


def compute_silhouettes(
    points_df: DataFrame,
    tolerance: float = 0.02,
    n_witnesses: float = INITIAL_SAMPLE_SIZE,
) -> DataFrame:
    """Return ``n_points`` and the mean ``silhouette`` per clustering (``grouping``) and cluster (``member_of``).

    Each input row has ``features`` and ``groups``, a map from each clustering to the point's cluster, so several
    clusterings of the same points are scored together. The silhouette is null if a clustering has only one cluster.

    Four standard errors of every score lie within ``tolerance``, even if the per-point errors are fully correlated.
    The result does not depend on row order or partitioning. ``n_witnesses`` is the initial sample size per cluster.
    Only clusters that exceed the tolerance are rescored with a larger sample, so retrying a small cluster costs only
    its own points.
    """
    members_df = pending_df = _with_sampling_weights(
        points_df.select("features", "groups")
    )
    exceeds_tolerance = _STANDARD_ERRORS * zeroifnull("error") / tolerance > 1
    converged_dfs = []
    while True:
        scores_df = _estimate_silhouettes(pending_df, members_df, n_witnesses)
        error_ratio = (
            _STANDARD_ERRORS
            * (scores_df.select(F.max("error")).first()[0] or 0)
            / tolerance
        )
        if error_ratio <= 1:
            return reduce(DataFrame.union, converged_dfs, scores_df).drop("error")
        converged_dfs.append(scores_df.where(~exceeds_tolerance))
        unconverged_lookup = Lookup(
            scores_df.where(exceeds_tolerance).select(*GROUP_KEYS, "error"), *GROUP_KEYS
        )
        pending_df = (
            unconverged_lookup.attach(members_df, *map(col, GROUP_KEYS))
            .where("error IS NOT NULL")
            .drop("error")
        )
        n_witnesses *= 2 ** math.ceil(2 * math.log2(error_ratio))
