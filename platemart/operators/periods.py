"""Calendar features for Ramadan and public holidays.

Periods are exploded into days, so they can be matched with an equi-join and overlapping days are counted once.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from platemart.functions.dates import month_start
from platemart.operators.lookups import join_on_calendar

# Flag column for each kind of period.
PERIOD_FLAGS = {"ramadan": "est_ramadan", "holiday": "est_fete_publique"}


def _explode_period_days(periods: DataFrame) -> DataFrame:
    """Explode each period into one row per day with its ``kind``, skipping open-ended and reversed date ranges."""
    return periods.filter("date_debut <= date_fin").selectExpr(
        "kind", "explode(sequence(date_debut, date_fin)) AS jour"
    )


def build_period_flags(periods: DataFrame) -> DataFrame:
    """Return one row per day (``jour``) covered by any period, with a 0/1 flag for each kind of period."""
    flag_exprs = (
        expr(f"max(CAST(kind = '{kind}' AS int)) AS {flag_col}")
        for kind, flag_col in PERIOD_FLAGS.items()
    )
    return _explode_period_days(periods).groupBy("jour").agg(*flag_exprs)


def with_period_flags(daily_df: DataFrame, periods: DataFrame) -> DataFrame:
    """Add the period flags to ``daily_df``, joining on ``jour``."""
    return join_on_calendar(daily_df, build_period_flags(periods), "jour").fillna(
        0, list(PERIOD_FLAGS.values())
    )


def ramadan_days(periods: DataFrame) -> DataFrame:
    """Count ``ramadan_days`` per ``month_start``, omitting months that have none."""
    grouped_by_month = _explode_period_days(periods.filter("kind = 'ramadan'")).groupBy(
        month_start("jour").alias("month_start")
    )
    return grouped_by_month.agg(expr("size(collect_set(jour)) AS ramadan_days"))


def with_ramadan_days(monthly_df: DataFrame, periods: DataFrame) -> DataFrame:
    """Add ``ramadan_days`` and the 0/1 flag ``est_ramadan`` to ``monthly_df``, joining on ``month_start``."""
    joined_df = join_on_calendar(
        monthly_df, ramadan_days(periods), "month_start"
    ).fillna(0, ["ramadan_days"])
    return joined_df.withColumn("est_ramadan", expr("CAST(ramadan_days > 0 AS int)"))
