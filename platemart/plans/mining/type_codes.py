"""Clustering of type codes by monthly sales profile."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    avg,
    col,
    expr,
    format_string,
    lit,
    map_from_arrays,
    posexplode,
    stddev_pop,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from platemart.errors import InputError
from platemart.functions.numeric import EPSILON, double_array
from platemart.operators.checks import detect_column
from platemart.operators.clustering import fit_kmeans, nearest, point_counts
from platemart.operators.sales import TYPE_CODE_COLUMN, SALES_COLUMNS
from platemart.operators.silhouette import compute_silhouettes
from platemart.plans.enrichment.segments import with_segment_labels
from platemart.plans.monthly.type_codes import build_monthly_profiles
from platemart.sources.outputs import OutputFolder
from platemart.sources.tables import read_table, read_full_register
from platemart.sources.workspace import materialize

# Candidate names for the register's vehicle type column, most specific first.
TYPE_COLUMNS = ("cd_typ_cons", "type_marche", "type", "type_cons", "cd_type")

K_MIN = 2
K_MAX = 6

_SUM_LAMBDA_SQL = "(sum, sold) -> sum + sold"


def with_scaled_features(profiles: DataFrame) -> DataFrame:
    """Add ``features``: the ``profile`` with each period divided by its standard deviation across rows.

    Mean-centring is skipped because it does not affect distances.
    """
    profiles = materialize(profiles)
    exploded_df = profiles.select(posexplode("profile").alias("period", "sold"))
    stddevs = sorted(exploded_df.groupBy("period").agg(stddev_pop("sold")).collect())
    scales = double_array(
        1 / stddev if stddev >= EPSILON else 0 for _, stddev in stddevs
    )
    return profiles.withColumn(
        "features", zip_with("profile", scales, lambda volume, scale: volume * scale)
    )


@dataclass(frozen=True)
class CodeClusters:
    """Profiles with their ``cluster_id``, and the year of each period. ``silhouette`` is None if no k was scored."""

    codes: DataFrame
    years: list[int | None]
    k: int
    silhouette: float | None


def _cluster_identical_profiles(
    points: DataFrame, years: list[int | None]
) -> CodeClusters:
    """Assign each distinct profile its own cluster, as a fallback when there are too few for any candidate k."""
    feature_hash = xxhash64("features")
    distinct_hashes = sorted(
        row[0] for row in points.select(feature_hash).distinct().collect()
    )
    cluster_id = (
        array_position(lit(distinct_hashes).cast("array<bigint>"), feature_hash).cast(
            "int"
        )
        - 1
    )
    return CodeClusters(
        points.withColumn("cluster_id", cluster_id), years, len(distinct_hashes), None
    )


def cluster_codes(
    register: DataFrame, k_min: int = K_MIN, k_max: int = K_MAX
) -> CodeClusters:
    """Run :func:`cluster_profiles` on the monthly sales of the register's type codes."""
    profiles, months = build_monthly_profiles(register)
    return cluster_profiles(profiles, [month.year for month in months], k_min, k_max)


def cluster_profiles(
    profiles: DataFrame, years: list[int | None], k_min: int, k_max: int
) -> CodeClusters:
    """Cluster the profiles with k-means, choosing the k with the highest silhouette score."""
    if not 2 <= k_min <= k_max:
        raise ValueError(
            f"the range of k must start at 2 or more and not be empty: {k_min} to {k_max}"
        )
    points = with_scaled_features(profiles)
    n_codes, n_distinct = point_counts(points)
    centroids_by_k = fit_kmeans(
        points, range(k_min, min(k_max, n_codes - 1, n_distinct) + 1)
    )
    if not centroids_by_k:
        return _cluster_identical_profiles(points, years)

    cluster_id_by_k = map_from_arrays(
        lit(list(centroids_by_k)),
        array(
            *(nearest(centroids)["cluster_id"] for centroids in centroids_by_k.values())
        ),
    )
    silhouettes = compute_silhouettes(points.withColumn("groups", cluster_id_by_k))
    mean_silhouette = expr("round(sum(silhouette * n_points) / sum(n_points), 9)")
    scores = dict(silhouettes.groupBy("grouping").agg(mean_silhouette).collect())
    best_k = max(
        centroids_by_k, key=lambda k: scores[k] if len(centroids_by_k[k]) > 1 else -1
    )
    codes = points.withColumn(
        "cluster_id", nearest(centroids_by_k[best_k])["cluster_id"]
    )
    return CodeClusters(codes, years, len(centroids_by_k[best_k]), scores[best_k])


def publish_code_clusters(
    clusters: CodeClusters, output: OutputFolder, key: str = TYPE_CODE_COLUMN
) -> DataFrame:
    """Write ``type_code_clusters``, with one row per ``key``, and report the selected k."""
    output.report("type_code_clusters", k=clusters.k, silhouette=clusters.silhouette)
    model_columns = {
        "k": lit(clusters.k),
        "silhouette": lit(clusters.silhouette).cast("double"),
    }
    return output.write(
        "type_code_clusters",
        clusters.codes.select(key, "total", "cluster_id").withColumns(model_columns),
    )


def type_code_clusters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    k_min: int = K_MIN,
    k_max: int = K_MAX,
) -> DataFrame:
    """Cluster the type codes by monthly sales profile, choosing the number of clusters by silhouette score."""
    register = read_full_register(spark, data_dir, SALES_COLUMNS)
    type_column = detect_column(register, TYPE_COLUMNS)
    if type_column is None:
        raise InputError(
            f"no type column ({', '.join(TYPE_COLUMNS)}) among: {', '.join(register.columns)}"
        )
    clusters = cluster_codes(
        register.withColumn(TYPE_CODE_COLUMN, col(type_column).cast("string")),
        k_min,
        k_max,
    )
    return publish_code_clusters(clusters, OutputFolder(spark, output_dir))


def label_clusters_by_volume(clusters: CodeClusters) -> DataFrame:
    """Return each cluster's mean volume per code and year, with a name derived from the non-zero yearly volumes."""
    years = clusters.years
    year_structs_sql = (
        f"struct({year or 'NULL'}, aggregate(slice(profile, {years.index(year) + 1}, {years.count(year)}), 0D, {_SUM_LAMBDA_SQL}))"
        for year in dict.fromkeys(years)
    )
    yearly_volumes_sql = f"inline(CAST(array({', '.join(year_structs_sql)}) AS array<struct<annee: int, volume: double>>))"
    yearly_stats = (
        clusters.codes.selectExpr("cluster_id", yearly_volumes_sql)
        .groupBy("cluster_id", "annee")
        .agg(
            avg("volume").alias("mean_volume"),
            expr("count_if(volume != 0) AS n_active"),
            expr("sum(volume) AS sold"),
            expr("sum(pow(volume, 2)) AS squares"),
            expr("min(nullif(volume, 0)) AS lowest"),
            expr("max(volume) AS highest"),
        )
    )
    cluster_window = Window.partitionBy("cluster_id")
    global_window = Window.partitionBy()

    def nonzero_mean(column: str, window: WindowSpec) -> Column:
        return try_divide(F.sum(column).over(window), F.sum("n_active").over(window))

    cluster_mean = nonzero_mean("sold", cluster_window)
    global_mean = nonzero_mean("sold", global_window)
    volume_level = (
        when(cluster_mean > 1.2 * global_mean, "High")
        .when(cluster_mean < 0.8 * global_mean, "Low")
        .otherwise("Medium")
    )
    volatility = when(
        nonzero_mean("squares", cluster_window) - cluster_mean**2
        > (0.3 * cluster_mean) ** 2,
        "Volatile",
    ).otherwise("Stable")
    max_volume = F.max("highest").over(cluster_window)
    min_volume = F.min("lowest").over(cluster_window)
    arrow = (
        when(max_volume > 1.1 * cluster_mean, "↑")
        .when(min_volume < 0.9 * cluster_mean, "↓")
        .otherwise("→")
    )
    cluster_name = format_string("%s-Volume %s %s", volume_level, volatility, arrow)
    return yearly_stats.select(
        "cluster_id", "annee", "mean_volume", cluster_name.alias("cluster_name")
    )


def cluster_volume_labels(
    spark: SparkSession, data_dir: str, k_min: int = K_MIN, k_max: int = K_MAX
) -> DataFrame:
    """Return each type-code cluster's yearly volumes and a readable name such as ``High-Volume Stable ↑``."""
    return label_clusters_by_volume(
        cluster_codes(read_table(spark, data_dir, "registrations"), k_min, k_max)
    )


def segment_silhouette(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how well the official segments separate the type codes by monthly sales profile."""
    points = with_scaled_features(
        build_monthly_profiles(read_table(spark, data_dir, "registrations"))[0]
    )
    labelled_points = with_segment_labels(
        points, read_table(spark, data_dir, "type_codes")
    )
    assignments = labelled_points.selectExpr("features", "map(0, segment) AS groups")
    return compute_silhouettes(assignments, tolerance=0.03).selectExpr(
        "member_of AS segment", "n_points AS n_codes", "silhouette"
    )
