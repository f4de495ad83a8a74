"""Date and calendar expressions."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, get, lit, nullif, trunc

from platemart.functions.numeric import snap
from platemart.settings import Study

# Meteorological seasons, starting with winter (December to February).
SEASONS = ("hiver", "printemps", "ete", "automne")


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(day, "month")


def month_index(day: str) -> Column:
    """Return the number of months since year 0, so that consecutive months differ by one."""
    return expr(f"year({day}) * 12 + month({day}) - 1")


def month_from_index(index: str) -> Column:
    """Convert a :func:`month_index` value to the first day of that month."""
    return expr(f"make_date(CAST({index} DIV 12 AS int), {index} % 12 + 1, 1)")


def month_index_of_date(day: date) -> int:
    """Return the :func:`month_index` of a Python date."""
    return day.year * 12 + day.month - 1


def shift_month(month: date, offset: int) -> date:
    """Return the first day of the month ``offset`` months after ``month``. The offset may be negative."""
    year, zero_based_month = divmod(month_index_of_date(month) + offset, 12)
    return date(year, zero_based_month + 1, 1)


def month_range(start: date, end: date) -> list[date]:
    """Return the first day of each month from ``start`` to ``end``, inclusive."""
    return [
        date(index // 12, index % 12 + 1, 1)
        for index in range(month_index_of_date(start), month_index_of_date(end) + 1)
    ]


def in_years(day: str, start_year: int, end_year: int | None = None) -> Column:
    """Match dates in ``start_year``, or from it through ``end_year``. Supports Parquet predicate pushdown."""
    return expr(
        f"{day} BETWEEN DATE'{start_year:d}-01-01' AND DATE'{end_year or start_year:d}-12-31'"
    )


def utc_day(timestamp: str) -> Column:
    """Return the UTC date of a timestamp, regardless of the session time zone."""
    return expr(
        f"date_from_unix_date(CAST(floor(unix_seconds({timestamp}) / 86400) AS int))"
    )


def period_columns(day: str) -> dict[str, Column]:
    """Return the year, month and ``yyyy-MM`` string columns for a date."""
    return {
        "annee": F.year(day),
        "mois": F.month(day),
        "annee_mois": expr(f"left(CAST({day} AS string), 7)"),
    }


def calendar_columns(day: str, names: Sequence[str] | None = None) -> dict[str, Column]:
    """Return calendar features: date parts, business flags and one-hot encoded quarter, month and weekday.

    Pass ``names`` to select a subset of the columns.
    """
    quarter = f"quarter({day})"
    month = f"month({day})"
    weekday = f"weekday({day})"
    expressions = {
        "annee": f"year({day})",
        "mois": month,
        "trimestre": quarter,
        "jour_annee": f"dayofyear({day})",
        "jour_semaine": weekday,
        "est_weekend": f"{weekday} >= 5",
        "est_jour_ouvrable": f"{weekday} < 5",
        "est_vacances_scolaires": f"{month} IN (7, 8, 9)",
        "est_fin_mois": f"day({day}) >= 25",
        "est_debut_mois": f"day({day}) <= 5",
        "est_debut_trimestre": f"{month} IN (1, 4, 7, 10)",
        "est_novembre_decembre": f"{month} IN (11, 12)",
        "est_janvier_fevrier": f"{month} IN (1, 2)",
        **{f"est_t{number}": f"{quarter} = {number}" for number in range(1, 5)},
        **{f"mois_{number}": f"{month} = {number}" for number in range(1, 13)},
        **{f"js_{number}": f"{weekday} = {number}" for number in range(7)},
    }
    return {
        name: expr(f"CAST({expressions[name]} AS int)") for name in names or expressions
    }


def season(day: str) -> Column:
    """Return the season name for a date."""
    return get(lit(list(SEASONS)), expr(f"CAST(month({day}) % 12 DIV 3 AS int)"))


def cyclical_month_features(day: str) -> dict[str, Column]:
    """Encode the month as sine and cosine features, so that December is adjacent to January."""
    angle = f"2 * pi() * month({day}) / 12"
    return {"month_sin": snap(f"sin({angle})"), "month_cos": snap(f"cos({angle})")}


def split_name(day: str, study: Study) -> Column:
    """Assign a date to the ``train``, ``validation`` or ``test`` split, or null outside the study's history."""
    return expr(
        f"""CASE WHEN year({day}) = {study.test_year} THEN 'test'
                 WHEN year({day}) = {study.validation_year} THEN 'validation'
                 WHEN year({day}) BETWEEN {study.first_year} AND {study.test_year} THEN 'train' END"""
    )


def chart_phase(day: str, study: Study) -> Column:
    """Label a date with its forecast chart phase: ``history``, ``validation``, ``test`` or ``forecast``."""
    holdout_split = nullif(split_name(day, study), lit("train"))
    return coalesce(
        holdout_split,
        expr(f"IF(year({day}) < {study.forecast_year}, 'history', 'forecast')"),
    )
