"""Monthly time series per type code. Codes have high cardinality, so the data stays partitioned by code."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    desc,
    expr,
    isnotnull,
    lit,
    try_divide,
    zip_with,
)

from platemart.functions.dates import month_index, month_index_of_date
from platemart.functions.numeric import share, snap
from platemart.operators.lookups import join_on_calendar
from platemart.operators.periods import ramadan_days
from platemart.operators.sales import (
    TYPE_CODE_COLUMN,
    count_by,
    filter_valid_labels,
    sales,
)
from platemart.operators.series import (
    fill_missing_months,
    monthly_array,
    get_time_range,
)
from platemart.operators.share_features import (
    SHARE_FEATURES,
    SHARE_WINDOWS,
    month_context,
    with_share_features,
)
from platemart.plans.monthly.panels import monthly_totals
from platemart.session import repartition_by_keys
from platemart.sources.tables import read_table
from platemart.sources.workspace import materialize


def count_monthly_sales_by_code(register: DataFrame) -> DataFrame:
    """Count sales per type-code label and month, and materialize the result. Sales without a code have a null label."""
    return materialize(
        count_by(sales(register), "month_start", labels=[TYPE_CODE_COLUMN])
    )


def build_monthly_profiles(register: DataFrame) -> tuple[DataFrame, list[date]]:
    """Return each code's sales profile over the months in which any code has sales, plus the list of those months."""
    counts = count_monthly_sales_by_code(
        filter_valid_labels(register, TYPE_CODE_COLUMN)
    )
    months = sorted(
        row.month_start for row in counts.select("month_start").distinct().collect()
    )
    profiles = (
        repartition_by_keys(counts, TYPE_CODE_COLUMN)
        .groupBy(TYPE_CODE_COLUMN)
        .agg(
            monthly_array(months).alias("profile"),
            F.sum("ventes").alias("total"),
            F.min("month_start").alias("first_month"),
            F.max("month_start").alias("last_month"),
        )
    )
    return profiles, months


def type_code_monthly_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the type-code by month sales matrix used as clustering input, with one array per code."""
    return build_monthly_profiles(read_table(spark, data_dir, "registrations"))[0]


def type_code_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear trend to every type code's monthly sales to identify growing and declining vehicles.

    Months without sales add nothing to the regression sums, so they are counted without generating rows for them.
    """
    counts = count_monthly_sales_by_code(read_table(spark, data_dir, "registrations"))
    first_index, last_index = (
        month_index_of_date(month or date.min)
        for month in get_time_range(counts, "month_start")
    )
    n_months = last_index - first_index + 1
    centred_index = month_index("month_start") - (first_index + last_index) / 2
    regression_sums = (
        counts.filter(isnotnull(TYPE_CODE_COLUMN))
        .groupBy(TYPE_CODE_COLUMN)
        .agg(
            F.sum("ventes").alias("total"),
            F.sum(centred_index * col("ventes")).alias("moment"),
        )
    )
    slope = try_divide("moment", lit(n_months * (n_months**2 - 1) / 12))
    intercept = col("total") / n_months - slope * (n_months + 1) / 2
    return regression_sums.select(
        TYPE_CODE_COLUMN,
        "total",
        snap(slope).alias("slope"),
        snap(intercept).alias("intercept"),
    )


def build_code_share_features(register: DataFrame, periods: DataFrame) -> DataFrame:
    """Return each code's monthly share and features, starting at the first month with a full year of history."""
    counts = count_monthly_sales_by_code(register)
    series = fill_missing_months(
        repartition_by_keys(
            counts.filter(isnotnull(TYPE_CODE_COLUMN)), TYPE_CODE_COLUMN
        ),
        [TYPE_CODE_COLUMN],
        *get_time_range(counts, "month_start"),
    )
    panel = join_on_calendar(
        series, month_context(monthly_totals(counts), periods), "month_start"
    )
    panel = panel.withColumn("share", share("coalesce(ventes, 0)", "total", default=0))
    return with_share_features(panel, [TYPE_CODE_COLUMN]).filter(
        "share_lag12 IS NOT NULL"
    )


def share_training_frame(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly training rows for every type code's market share, with features from earlier months only."""
    features_df = build_code_share_features(
        read_table(spark, data_dir, "registrations"),
        read_table(spark, data_dir, "calendar_periods"),
    )
    return features_df.select(TYPE_CODE_COLUMN, "month_start", "share", *SHARE_FEATURES)


def next_month_share_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each type code's latest and trailing mean shares as features for the first month after the history."""
    counts = count_monthly_sales_by_code(read_table(spark, data_dir, "registrations"))
    recent_rows = (
        monthly_totals(counts)
        .orderBy(desc("month_start"))
        .limit(max(SHARE_WINDOWS))
        .collect()
    )
    months = [row.month_start for row in recent_rows]
    totals = [row.total for row in recent_rows]

    shares = zip_with(
        monthly_array(months),
        lit(totals),
        lambda volume, total: share(volume, total, default=0),
    )
    code_shares = (
        counts.filter(isnotnull(TYPE_CODE_COLUMN))
        .groupBy(TYPE_CODE_COLUMN)
        .agg(shares.alias("shares"))
    )
    effective_window_sizes = {
        window_size: max(1, min(window_size, len(months)))
        for window_size in SHARE_WINDOWS
    }
    next_month = add_months(lit(max(months, default=None)), 1)
    ramadan_df = ramadan_days(read_table(spark, data_dir, "calendar_periods")).filter(
        col("month_start") == next_month
    )
    return code_shares.select(
        TYPE_CODE_COLUMN,
        next_month.alias("month_start"),
        expr("shares[0] AS share_last"),
        *(
            expr(
                f"aggregate(slice(shares, 1, {n}), 0D, (sum, share) -> sum + share) / {n} AS share_mean{window_size}"
            )
            for window_size, n in effective_window_sizes.items()
        ),
        lit(sum(totals[:1])).cast(counts.schema["ventes"].dataType).alias("total_last"),
        *(
            lit(sum(totals[:n]) / n).alias(f"total_mean{window_size}")
            for window_size, n in effective_window_sizes.items()
        ),
        coalesce(ramadan_df.select("ramadan_days").scalar(), lit(0)).alias(
            "ramadan_days"
        ),
    )
