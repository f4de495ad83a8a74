"""Calendar features for daily data."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, date_add, explode, expr, lit

from platemart.functions.dates import calendar_columns
from platemart.operators.periods import with_period_flags
from platemart.settings import MARKETS
from platemart.sources.tables import read_table

# Calendar features per day and market, in output column order.
BASE_FEATURES = (
    "annee",
    "mois",
    "trimestre",
    "jour_annee",
    "jour_semaine",
    "est_weekend",
    "est_jour_ouvrable",
    "est_vu",
    "est_vacances_scolaires",
    "est_fin_mois",
    "est_debut_mois",
    "est_debut_trimestre",
    "est_novembre_decembre",
    "est_janvier_fevrier",
    "est_ramadan",
    "est_fete_publique",
)
ONE_HOT_FEATURES = (
    *(f"est_t{quarter}" for quarter in range(1, 5)),
    *(f"mois_{month}" for month in range(1, 13)),
    *(f"js_{weekday}" for weekday in range(7)),
)
CALENDAR_FEATURES = (*BASE_FEATURES, *ONE_HOT_FEATURES)


def with_calendar_features(df: DataFrame, periods: DataFrame) -> DataFrame:
    """Add all calendar features to a DataFrame with ``jour`` and ``marche`` columns."""
    return with_period_flags(df, periods).withColumns(
        {**calendar_columns("jour"), "est_vu": expr("CAST(marche = 'VU' AS int)")}
    )


def build_market_calendar(
    periods: DataFrame, first_year: int, last_year: int
) -> DataFrame:
    """Return one row per day and market for the given years, with calendar features."""
    start_date = date(first_year, 1, 1)
    end_date = date(last_year, 12, 31)
    date_spine = periods.sparkSession.range(
        (end_date - start_date).days + 1, numPartitions=1
    ).select(
        date_add(lit(start_date), col("id").cast("int")).alias("jour"),
        explode(lit(list(MARKETS))).alias("marche"),
    )
    return with_calendar_features(date_spine, periods).select(
        "jour", "marche", *CALENDAR_FEATURES
    )


def registration_period_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag registrations that fall in Ramadan, on a public holiday or at a weekend."""
    registrations = read_table(spark, data_dir, "registrations").selectExpr(
        "reg_id", "datv", "datv AS jour"
    )
    flagged_df = with_period_flags(
        registrations, read_table(spark, data_dir, "calendar_periods")
    )
    return flagged_df.drop("jour").withColumns(
        calendar_columns("datv", ["est_weekend"])
    )
