"""Revision history of sales totals, and a nowcast that adjusts recent days for late-arriving data.

Each version of a registration adds its sale on the day it is received and retracts it when the next version arrives.
The running sum of these deltas through any day matches the streaming totals at the end of that day.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, date_sub, datediff, greatest, lead, lit, when

from platemart.errors import InputError
from platemart.functions.dates import utc_day
from platemart.functions.numeric import ratio
from platemart.operators.deliveries import VERSION_COLUMNS, filter_dated_deliveries
from platemart.operators.picking import last_per_key
from platemart.operators.sales import SALES_COLUMNS, sales, sum_by, sum_where
from platemart.operators.series import series_window
from platemart.operators.volumes import row_volume_sql, volume_column
from platemart.sources.tables import read_table
from platemart.sources.workspace import materialize

# Number of days after which a day's sales are considered final.
SETTLED_AFTER_DAYS = 60


def compute_daily_sales_deltas(feed: DataFrame) -> DataFrame:
    """Sum sales ``added`` and ``withdrawn`` by ``marche``, ``month_start``, ``jour`` and UTC date ``known_on``.

    Only the latest version of a registration per day is kept. Deduplicating before the shuffle limits its history to
    one row per day, however often it is redelivered.
    """
    deliveries = filter_dated_deliveries(feed).select(
        "reg_id", *VERSION_COLUMNS, *SALES_COLUMNS, *volume_column(feed)
    )
    versions = last_per_key(
        deliveries.withColumn("since", utc_day("received_at")),
        ["reg_id", "since"],
        VERSION_COLUMNS,
    )
    sales_df = sales(
        versions.withColumn(
            "until", lead("since").over(series_window(["reg_id"], "since"))
        )
    )
    keys = ["marche", "month_start", "jour"]
    volume_sql = row_volume_sql(sales_df)
    changes = sales_df.selectExpr(
        *keys,
        f"{volume_sql} AS ventes",
        "stack(2, since, true, until, false) AS (known_on, is_added)",
    )
    grouped = changes.filter("known_on IS NOT NULL").groupBy(*keys, "known_on")
    return grouped.agg(
        sum_where("is_added").alias("added"),
        sum_where("NOT is_added").alias("withdrawn"),
    )


def sales_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily additions and retractions to each month's sales per market, with the end-of-day running total."""
    series_keys = ["month_start", "marche"]
    grouped = compute_daily_sales_deltas(
        read_table(spark, data_dir, "registration_feed")
    ).groupBy(*series_keys, "known_on")
    deltas = grouped.agg(
        F.sum("added").alias("added"), F.sum("withdrawn").alias("withdrawn")
    )
    return deltas.withColumn(
        "ventes",
        F.sum(col("added") - col("withdrawn")).over(
            series_window(series_keys, "known_on")
        ),
    )


def late_sales_nowcast(
    spark: SparkSession,
    data_dir: str,
    as_of: date | None = None,
    settled_after: int = SETTLED_AFTER_DAYS,
) -> DataFrame:
    """Estimate each market's final sales for recent days, accounting for late-arriving records and corrections.

    ``completeness`` is the fraction of final sales that settled days had reported at the same ``age``, and
    ``estimate`` is the known ``ventes`` divided by it. Both are null until at least one day has settled. Only data
    received through ``as_of`` is used, which defaults to the latest sale date, ignoring future-dated records. Days
    before the first delivery are excluded because the feed contains only their corrections.
    """
    if settled_after < 1:
        raise InputError("sales take at least one day to settle")
    deltas = compute_daily_sales_deltas(
        read_table(spark, data_dir, "registration_feed")
    )
    deltas = materialize(deltas.withColumn("ventes", col("added") - col("withdrawn")))
    first_day, last_day = deltas.selectExpr(
        "min(known_on)", "max(jour) FILTER (WHERE jour <= known_on)"
    ).first()
    start_date, as_of_date = (
        lit(day).cast("date") for day in (first_day, as_of or last_day)
    )

    observed = deltas.filter(
        (col("known_on") <= as_of_date) & col("jour").between(start_date, as_of_date)
    )
    age = datediff(as_of_date, "jour")
    delay = greatest(datediff("known_on", "jour"), lit(0))
    # Group deltas by arrival delay for settled days, and by current age for recent days.
    observed = observed.withColumn("is_settled", age >= settled_after)
    counts = sum_by(
        observed,
        "marche",
        "is_settled",
        when(col("is_settled"), delay).otherwise(age).alias("age"),
    )
    age_spine = (
        observed.select("marche")
        .distinct()
        .selectExpr("marche", f"explode(sequence(0, {settled_after:d})) AS age")
    )
    sales_by_age = counts.unionByName(age_spine, allowMissingColumns=True).filter(
        col("age") <= settled_after
    )
    sales_by_age = sales_by_age.groupBy("marche", "age").agg(
        sum_where("NOT is_settled").alias("ventes"),
        sum_where("is_settled").alias("settled"),
    )

    cumulative_settled = F.sum("settled").over(series_window(["marche"], "age"))
    daily = sales_by_age.withColumn(
        "completeness",
        ratio(cumulative_settled, F.sum("settled").over(Window.partitionBy("marche"))),
    )
    daily = daily.select(
        date_sub(as_of_date, "age").alias("jour"),
        "marche",
        "age",
        "ventes",
        "completeness",
    )
    recent = daily.filter((col("age") < settled_after) & (col("jour") >= start_date))
    return recent.withColumn("estimate", ratio("ventes", "completeness"))
