"""Test clustering, PCA and silhouette scores against reference computations on the full matrix."""

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pytest import approx

from platemart.errors import InputError
from platemart.operators import silhouette
from platemart.operators.lookups import BROADCAST_CONFIG_KEY
from platemart.operators.silhouette import compute_silhouettes
from platemart.plans.mining.type_codes import (
    cluster_volume_labels,
    segment_silhouette,
    type_code_clusters,
)
from platemart.sources.literals import create_literal_df
from tests.support import (
    assert_same_rows,
    to_pandas_df,
    write_input_tables,
    report,
    sale,
    stated,
    read_arrow_table,
    to_sorted_tuples,
    spy_on,
)


def standardise(values) -> np.ndarray:
    values = np.array(values, dtype=float)
    return (values - values.mean(axis=0)) / np.where(
        values.std(axis=0) > 0, values.std(axis=0), 1
    )


def load_type_code_matrix(data_dir: str) -> np.ndarray:
    return standardise(
        np.stack(
            stated(data_dir, "type_code_monthly_profiles")
            .sort_values("cd_typ_cons")
            .profile
        )
    )


def distances_to_centroids(points: np.ndarray, labels: np.ndarray) -> np.ndarray:
    centroids = np.array(
        [points[labels == label].mean(axis=0) for label in np.unique(labels)]
    )
    return np.linalg.norm(points[:, None] - centroids, axis=2)


def exact_silhouettes(points: np.ndarray, labels) -> np.ndarray:
    cluster_ids = np.unique(labels, return_inverse=True)[1]
    sizes = np.bincount(cluster_ids)
    scores = np.zeros(len(points))
    for index, cluster_id in enumerate(cluster_ids):
        distance_sums = np.bincount(
            cluster_ids, np.linalg.norm(points - points[index], axis=1)
        )
        intra_dist = distance_sums[cluster_id] / max(1, sizes[cluster_id] - 1)
        inter_dist = np.delete(distance_sums / sizes, cluster_id).min()
        if sizes[cluster_id] > 1 and max(intra_dist, inter_dist) > 0:
            scores[index] = (inter_dist - intra_dist) / max(intra_dist, inter_dist)
    return scores


def write_reversed_register(data_dir, source_dir: str) -> str:
    return write_input_tables(
        data_dir,
        like=source_dir,
        registrations=read_arrow_table(source_dir, "registrations").sort_by(
            [("reg_id", "descending")]
        ),
    )


def test_type_code_clusters_are_valid_and_match_reported_silhouette(
    spark, medium, tmp_path
):
    result_df = type_code_clusters(spark, medium, str(tmp_path / "out"))
    clusters = to_pandas_df(result_df, "cd_typ_cons")
    points = load_type_code_matrix(medium)
    labels = clusters.cluster_id.values
    k = clusters.k[0]
    assert 2 <= k <= 6 and set(labels) == set(range(k))
    assert (
        distances_to_centroids(points, labels).argmin(axis=1) == labels
    ).mean() >= 0.99
    assert clusters.silhouette.values == approx(
        exact_silhouettes(points, labels).mean(), abs=0.01
    )
    assert report(tmp_path / "out", "type_code_clusters") == {
        "k": k,
        "silhouette": clusters.silhouette[0],
    }
    assert_same_rows(
        type_code_clusters(spark, write_reversed_register(tmp_path / "in", medium)),
        result_df,
    )


def test_finds_and_labels_three_well_separated_clusters(spark, tmp_path):
    volumes = {"A": {2023: 30}, "B": {2024: 12, 2025: 3}, "C": {2025: 16}}
    registrations = [
        sale(date(year, 1, 1), cd_typ_cons=f"{prefix}{i}")
        for prefix, yearly_counts in volumes.items()
        for i, (year, count) in product(range(3), yearly_counts.items())
        for _ in range(count + i)
    ]
    data_dir = write_input_tables(tmp_path, registrations=registrations)
    clusters = to_pandas_df(type_code_clusters(spark, data_dir), "cd_typ_cons")
    assert list(clusters.cluster_id) == [2, 2, 2, 1, 1, 1, 0, 0, 0]
    labels = to_pandas_df(cluster_volume_labels(spark, data_dir), "cluster_id", "annee")
    assert list(labels.mean_volume) == [0, 0, 17, 0, 13, 4, 31, 0, 0]
    assert list(labels.cluster_name[::3]) == [
        "Medium-Volume Stable →",
        "Low-Volume Volatile ↑",
        "High-Volume Stable →",
    ]


@pytest.mark.parametrize(
    ("months", "cluster_ids"), [([1], {0}), ([1, 2], {0, 1}), ([1, 1, 1], {0})]
)
def test_too_few_distinct_profiles_get_one_cluster_each(
    spark, tmp_path, months, cluster_ids
):
    registrations = [
        sale(date(2025, month, 1), cd_typ_cons=f"C{i}")
        for i, month in enumerate(months)
    ]
    clusters = to_pandas_df(
        type_code_clusters(
            spark, write_input_tables(tmp_path, registrations=registrations)
        )
    )
    assert set(clusters.cluster_id) == cluster_ids and set(clusters.k) == {
        len(cluster_ids)
    }
    assert clusters.silhouette.isna().all()


def test_clustering_raises_on_missing_type_column(spark, small, tmp_path):
    data_dir = write_input_tables(
        tmp_path,
        registrations=read_arrow_table(small, "registrations").drop_columns(
            "cd_typ_cons"
        ),
    )
    with pytest.raises(InputError, match="no type column"):
        type_code_clusters(spark, data_dir)


@pytest.mark.parametrize("data", ["medium", "awkward"])
def test_segment_silhouette_matches_exact_pairwise_scores(spark, request, data):
    data_dir = request.getfixturevalue(data)
    segments = (
        stated(data_dir, "segmented_sales").groupby("cd_typ_cons_label").segment.first()
    )
    expected = pd.Series(
        exact_silhouettes(load_type_code_matrix(data_dir), segments.values)
    ).groupby(segments.values)
    result = to_pandas_df(segment_silhouette(spark, data_dir), "segment")
    assert list(result.n_codes) == list(expected.size())
    assert result.silhouette.values == approx(expected.mean().values, abs=0.015)


def test_single_segment_has_null_silhouette(spark, tmp_path):
    registrations = [
        sale(date(2025, month, 1), cd_typ_cons=f"C{month}") for month in (1, 2)
    ]
    assert to_sorted_tuples(
        segment_silhouette(
            spark, write_input_tables(tmp_path, registrations=registrations)
        )
    ) == [("UNKNOWN", 2, None)]


@pytest.mark.parametrize("broadcast_bytes", [0, 10**8])
def test_silhouette_of_large_overlapping_clusters_across_broadcast_limits(
    spark, setting, broadcast_bytes
):
    setting(BROADCAST_CONFIG_KEY, broadcast_bytes)
    rng = np.random.default_rng(0)
    labels = np.repeat(range(5), [1024, 768, 256, 2, 1])
    points = (
        rng.poisson(
            rng.lognormal(0, 1, (len(labels), 1)) * rng.uniform(0, 2, (5, 12))[labels]
        )
        * 1.0
    )
    rows = [
        (index, list(point), [(0, label)])
        for index, (point, label) in enumerate(zip(points, labels))
    ]
    points_df = create_literal_df(
        spark, rows, "point int, features array<double>, groups map<int, int>"
    )
    result = to_pandas_df(compute_silhouettes(points_df, n_witnesses=64), "member_of")
    expected = pd.Series(exact_silhouettes(points, labels)).groupby(labels).mean()
    assert result.silhouette.values == approx(expected.values, abs=0.02)


@pytest.mark.parametrize("jitter", [0, 0.01])
def test_silhouette_of_small_adjacent_clusters_with_skewed_sizes(spark, jitter):
    values = np.repeat([1.0, 100, 108, 104, 96], [20_000, 232, 25, 232, 25])
    points = values[:, None] + np.random.default_rng(0).normal(
        0, jitter, (len(values), 1)
    )
    labels = np.repeat(range(3), [20_000, 257, 257])
    rows = [(list(point), [(0, label)]) for point, label in zip(points, labels)]
    result = to_pandas_df(
        compute_silhouettes(
            create_literal_df(
                spark, rows, "features array<double>, groups map<int, int>"
            )
        ),
        "member_of",
    )
    small_cluster_scores = (
        pd.Series(exact_silhouettes(points[20_000:], labels[20_000:]))
        .groupby(labels[20_000:])
        .mean()
    )
    assert list(result.silhouette) == approx([1, *small_cluster_scores], abs=0.002)


def test_rescores_only_clusters_outside_tolerance(spark, monkeypatch):
    labels = np.repeat(range(3), [2000, 200, 200])
    points = np.array([1000.0, 0, 1])[labels, None] + np.random.default_rng(0).normal(
        size=(len(labels), 2)
    )
    rows = [(list(point), [(0, label)]) for point, label in zip(points, labels)]
    calls = spy_on(monkeypatch, silhouette, "_one_pass")
    scores_df = compute_silhouettes(
        create_literal_df(spark, rows, "features array<double>, groups map<int, int>"),
        n_witnesses=64,
    )
    first_pass_count, *later_pass_counts = (
        members_df.count() for members_df, _ in calls
    )
    assert first_pass_count == 2400 and 0 < max(later_pass_counts) <= 400
    expected = pd.Series(exact_silhouettes(points, labels)).groupby(labels).mean()
    assert to_sorted_tuples(scores_df, "member_of", "n_points") == [
        (0, 2000),
        (1, 200),
        (2, 200),
    ]
    assert to_pandas_df(scores_df, "member_of").silhouette.values == approx(
        expected.values, abs=0.02
    )


def lowest_inertia(points: np.ndarray, k: int, n_init: int) -> float:
    """Return the lowest inertia from ``n_init`` runs of Lloyd's algorithm on the full matrix, seeded by k-means++."""
    rng = np.random.default_rng(k)
    best_inertia = np.inf
    for _ in range(n_init):
        centroids = points[rng.integers(len(points), size=1)]
        while len(centroids) < k:
            min_sq_distances = (
                ((points[:, None] - centroids) ** 2).sum(axis=2).min(axis=1)
            )
            centroids = np.vstack(
                [
                    centroids,
                    points[
                        rng.choice(
                            len(points), p=min_sq_distances / min_sq_distances.sum()
                        )
                    ],
                ]
            )
        distances = np.linalg.norm(points[:, None] - centroids, axis=2)
        for _ in range(15):
            distances = distances_to_centroids(points, distances.argmin(axis=1))
        best_inertia = min(best_inertia, (distances.min(axis=1) ** 2).sum())
    return best_inertia
