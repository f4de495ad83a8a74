"""Approximate aggregations using mergeable sketches, which need one scan and shuffle only fixed-size state.

Spark's quantile and top-k sketches do not support weights, so registrations with a volume column are grouped by value
and summed instead.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    isnotnull,
)

from platemart.functions.numeric import EPSILON, outlier_fences
from platemart.functions.text import label
from platemart.operators.lookups import join_on_calendar
from platemart.operators.sales import (
    count_by,
    filter_valid_labels,
    new_vehicles,
    sales,
    sum_by,
)
from platemart.operators.volumes import VOLUME, vehicle_count, volume_column
from platemart.sources.tables import read_table
from platemart.sources.workspace import materialize

# 2**14 HyperLogLog registers give a standard error of 0.8%.
HLL_BITS = 14

MEASURES = ("puissance", "ptac", "pvid", "cyl")
# Limits the relative rank error of the quantiles to 0.1%.
QUANTILE_ACCURACY = 1000
QUARTILES = {"q1": 0.25, "q2": 0.5, "q3": 0.75}


def approx_distinct_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct brands, type codes and companies per city and year."""
    metric_columns = {
        "n_brands": "marque",
        "n_type_codes": "cd_typ_cons",
        "n_companies": "societe",
    }
    vehicles = filter_valid_labels(
        new_vehicles(read_table(spark, data_dir, "registrations")), "ville"
    )
    normalized = vehicles.withColumns(
        {name: label(name) for name in ("ville", *metric_columns.values())}
    )
    sketches = normalized.groupBy("ville", "annee").agg(
        vehicle_count(vehicles).alias("ventes"),
        *(
            hll_sketch_agg(column, HLL_BITS).alias(name)
            for name, column in metric_columns.items()
        ),
    )
    # Union each sketch with itself: a merged sketch's estimate depends only on its registers, not on row order.
    return sketches.withColumns(
        {name: hll_sketch_estimate(hll_union(name, name)) for name in metric_columns}
    )


def _approx_quartiles(register: DataFrame) -> DataFrame:
    probabilities = ", ".join(map(str, QUARTILES.values()))
    summary_exprs = (
        f"""struct(count_if({name} != 0) AS n_values,
                   percentile_approx(nullif({name}, 0), array({probabilities}), {QUANTILE_ACCURACY}) AS q) AS {name}"""
        for name in MEASURES
    )
    quartile_exprs = (
        f"summary.q[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    )
    return (
        register.groupBy("marque")
        .agg(*map(expr, summary_exprs))
        .unpivot("marque", MEASURES, "measure_name", "summary")
        .filter("summary.n_values > 0")
        .selectExpr("marque", "measure_name", "summary.n_values", *quartile_exprs)
    )


def _weighted_quartiles(register: DataFrame) -> DataFrame:
    """Compute volume-weighted quartiles, binning to five significant digits to bound each brand's histogram size."""
    keys = ("marque", "measure_name")
    values = register.unpivot(
        ["marque", VOLUME], MEASURES, "measure_name", "value"
    ).filter("value != 0")
    bins = sum_by(values, *keys, "value").groupBy(*keys, format_string("%.4e", "value"))
    bins = bins.agg(F.min("value").alias("value"), F.sum(VOLUME).alias("n")).filter(
        col("n") >= EPSILON
    )
    window = Window.partitionBy(*keys)
    cumulative_share = F.sum("n").over(window.orderBy("value")) / F.sum("n").over(
        window
    )
    quartile_exprs = (
        expr(f"min(value) FILTER (WHERE reached >= {probability}) AS {name}")
        for name, probability in QUARTILES.items()
    )
    return (
        bins.withColumn("reached", cumulative_share)
        .groupBy(*keys)
        .agg(F.sum("n").alias("n_values"), *quartile_exprs)
    )


def approx_measure_fences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate per-brand quartiles and outlier fences for power, weights and engine size, treating zeros as missing."""
    registrations = filter_valid_labels(
        read_table(spark, data_dir, "registrations"), "marque"
    )
    compute_quartiles = (
        _weighted_quartiles if volume_column(registrations) else _approx_quartiles
    )
    return compute_quartiles(
        registrations.withColumn("marque", label("marque"))
    ).withColumns(outlier_fences("q1", "q3"))


def _approx_top_codes(sales_df: DataFrame, min_share: float) -> DataFrame:
    top_k = int(2 / min_share)
    max_items_tracked = int(50 / min_share)
    return (
        sales_df.select("annee", label("cd_typ_cons").alias("code"))
        .groupBy("annee")
        .agg(
            expr(f"approx_top_k(code, {top_k}, {max_items_tracked}) AS leaders"),
            count("*").alias("year_total"),
        )
        .select("annee", inline("leaders").alias("cd_typ_cons", "ventes"), "year_total")
    )


def _weighted_code_counts(sales_df: DataFrame) -> DataFrame:
    code_counts = materialize(count_by(sales_df, "annee", labels=["cd_typ_cons"]))
    return join_on_calendar(
        code_counts,
        sum_by(code_counts, "annee").withColumnRenamed("ventes", "year_total"),
        "annee",
    )


def approx_top_type_codes(
    spark: SparkSession, data_dir: str, min_share: float = 0.005
) -> DataFrame:
    """Find the type codes with at least ``min_share`` of each year's sales, without counting every code.

    The error is under a tenth of ``min_share``, and the threshold is lowered by that margin to avoid false negatives.
    """
    sales_df = sales(read_table(spark, data_dir, "registrations"))
    code_counts = (
        _weighted_code_counts(sales_df)
        if volume_column(sales_df)
        else _approx_top_codes(sales_df, min_share)
    )
    return code_counts.filter(
        isnotnull("cd_typ_cons")
        & (col("ventes") >= 0.9 * min_share * col("year_total"))
    )
