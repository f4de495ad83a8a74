"""Gap-filled daily sales series per market and per dealer."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, get, lead, weekday, year

from platemart.functions.numeric import percent
from platemart.operators.sales import count_by, sales
from platemart.operators.series import (
    GAP_STRATEGIES,
    fill_missing_days,
    series_window,
    lag_columns,
    get_time_range,
    with_outlier_flag,
    with_trailing_means,
)
from platemart.operators.volumes import vehicle_count
from platemart.session import repartition_by_keys
from platemart.settings import MARKETS
from platemart.sources.tables import read_table
from platemart.sources.workspace import materialize

MOVING_AVERAGE_WINDOWS = {"ventes_ma7": 7, "ventes_ma30": 30, "ventes_ma90": 90}
LAG_DAYS = (1, 7, 30, 90)
LAG_COLUMNS = tuple(f"ventes_lag{days}" for days in LAG_DAYS)
MEASURES = ("ventes", *MOVING_AVERAGE_WINDOWS, *LAG_COLUMNS, "ventes_jour_suivant")

# A series with a higher percentage of days without sales should be reviewed before modelling.
GAP_WARNING_PCT = 20


def build_daily_market_series(registrations: DataFrame) -> DataFrame:
    """Return daily sales for both markets from the first sale to the last, gap-filled by :func:`fill_missing_days`."""
    market_aggs = (
        vehicle_count(registrations, f"marche = '{market}'").alias(market)
        for market in MARKETS
    )
    counts = (
        sales(registrations)
        .groupBy("jour")
        .agg(*market_aggs)
        .unpivot("jour", MARKETS, "marche", "ventes")
    )
    market_window = Window.partitionBy("marche")
    counts_with_bounds = counts.withColumns(
        {
            "first_day": F.min("jour").over(market_window),
            "last_day": F.max("jour").over(market_window),
            "peak": F.max(F.abs("ventes")).over(market_window),
        }
    )
    # Keep the zero rows of a market with no sales so that it still has a series.
    return fill_missing_days(
        counts_with_bounds.filter("ventes != 0 OR peak = 0"),
        ["marche"],
        col("first_day"),
        col("last_day"),
    )


def with_series_features(
    daily_df: DataFrame,
    keys: Sequence[str],
    gap_strategy: str = "zero_filled",
    fit_until: date | None = None,
) -> DataFrame:
    """Add moving averages, outlier-corrected ``ventes``, lags and the next-day target to gap-filled series.

    Moving averages use the raw sales. Outliers are then replaced by the seven-day average, and the lags and target
    use the corrected series. Days after ``fit_until`` are excluded when fitting the outlier fences.
    """
    if gap_strategy not in GAP_STRATEGIES:
        raise ValueError(f"gap_strategy must be one of {', '.join(GAP_STRATEGIES)}")
    window = series_window(keys, "jour")
    raw_df = daily_df.selectExpr(
        *keys, "jour", "zero_filled = 0 AS is_gap", f"{gap_strategy} AS raw_ventes"
    )
    fit_filter = None if fit_until is None else col("jour") <= fit_until
    flagged_df = with_outlier_flag(
        with_trailing_means(raw_df, "raw_ventes", MOVING_AVERAGE_WINDOWS, window),
        "raw_ventes",
        window,
        fit_filter,
    )
    corrected_df = flagged_df.withColumn(
        "ventes", expr("IF(is_outlier, ventes_ma7, raw_ventes)")
    )
    shifted_columns = {
        **lag_columns("ventes", LAG_DAYS, window),
        "ventes_jour_suivant": lead("ventes").over(window),
    }
    return corrected_df.withColumns(shifted_columns).drop("lower_fence", "upper_fence")


def build_market_features(
    registrations: DataFrame,
    gap_strategy: str = "zero_filled",
    fit_until: date | None = None,
) -> DataFrame:
    """Build daily features for both markets, dropping the last day because its target is not yet known."""
    features_df = with_series_features(
        build_daily_market_series(registrations), ["marche"], gap_strategy, fit_until
    )
    return features_df.filter("ventes_jour_suivant IS NOT NULL")


def weekday_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise daily sales by market, year and weekday, including days without sales."""
    daily_df = build_daily_market_series(read_table(spark, data_dir, "registrations"))
    profile = daily_df.groupBy(
        "marche", year("jour").alias("annee"), weekday("jour").alias("jour_semaine")
    ).agg(
        count("*").alias("n_days"),
        avg("zero_filled").alias("mean_ventes"),
        expr("percentile(zero_filled, array(0.25D, 0.5D, 0.75D)) AS quartiles"),
    )
    quartiles = {
        name: get("quartiles", index)
        for index, name in enumerate(("q1", "median_ventes", "q3"))
    }
    return profile.withColumns(quartiles).drop("quartiles")


def dealer_daily_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build moving averages, outlier-corrected sales and lags for each dealer, from its first sale to its last."""
    counts = count_by(
        sales(read_table(spark, data_dir, "registrations")).filter(
            "societe IS NOT NULL"
        ),
        "societe",
        "jour",
    )
    return with_series_features(
        fill_missing_days(repartition_by_keys(counts, "societe"), ["societe"]),
        ["societe"],
    ).drop("is_gap")


def daily_gap_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps in each dealer's daily sales over the market's date range by zero fill, forward fill and interpolation."""
    counts = materialize(
        count_by(sales(read_table(spark, data_dir, "registrations")), "societe", "jour")
    )
    return fill_missing_days(
        repartition_by_keys(counts.filter("societe IS NOT NULL"), "societe"),
        ["societe"],
        *get_time_range(counts, "jour"),
    )


def daily_gap_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count days without sales per dealer and market, before gap filling."""
    daily_df = count_by(
        sales(read_table(spark, data_dir, "registrations")), "societe", "marche", "jour"
    )
    dealer_stats = materialize(
        daily_df.groupBy("societe").agg(
            F.min("jour").alias("first_day"),
            F.max("jour").alias("last_day"),
            *(
                expr(f"count_if(marche = '{market}' AND ventes != 0) AS {market}")
                for market in MARKETS
            ),
        )
    )
    n_days = dealer_stats.selectExpr(
        "bigint(datediff(max(last_day), min(first_day)) + 1)"
    ).scalar()
    gaps = (
        dealer_stats.filter("societe IS NOT NULL")
        .unpivot("societe", MARKETS, "marche", "n_active")
        .select(
            "societe",
            "marche",
            n_days.alias("n_days"),
            (n_days - col("n_active")).alias("n_missing"),
        )
    )
    return gaps.withColumns(
        {
            "missing_pct": percent("n_missing", "n_days"),
            "warning": expr(f"100 * n_missing > {GAP_WARNING_PCT} * n_days"),
        }
    )
