"""Arithmetic helpers that handle division by zero. Operands are columns or SQL expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, expr, lit, try_divide, when

# Magnitudes below this tolerance are treated as floating-point error.
EPSILON = 1e-9

# Values further than this many interquartile ranges outside the quartiles are outliers.
IQR_MULTIPLIER = 1.5


def as_column(value: Column | str) -> Column:
    """Convert a SQL expression string to a column. Columns are returned unchanged."""
    return expr(value) if isinstance(value, str) else value


def snap(value: Column | str) -> Column:
    """Replace values within ``EPSILON`` of zero with exactly 0."""
    if isinstance(value, str):
        return expr(f"IF(abs({value}) < {EPSILON}, 0D, {value})")
    return when(F.abs(value) < EPSILON, 0.0).otherwise(value)


def snap_columns(*names: str) -> dict[str, Column]:
    """Apply :func:`snap` to each named column, returning a mapping for ``withColumns``."""
    return {name: snap(name) for name in names}


def ratio(
    numerator: Column | str, denominator: Column | str, default: float | None = None
) -> Column:
    """Return ``numerator / denominator``, or ``default`` if the result is undefined."""
    quotient = try_divide(as_column(numerator), as_column(denominator))
    return quotient if default is None else coalesce(quotient, lit(float(default)))


def share(part: Column | str, total: Column | str, default: float) -> Column:
    """Return ``part / total`` if ``total`` is positive, otherwise ``default``."""
    return when(
        as_column(total) >= EPSILON, as_column(part) / as_column(total)
    ).otherwise(float(default))


def percent(
    part: Column | str, total: Column | str, default: float | None = None
) -> Column:
    """Return ``part`` as a percentage of ``total``, or ``default`` if the result is undefined."""
    return ratio(as_column(part) * 100.0, total, default)


def percent_change(current: Column | str, base: Column | str) -> Column:
    """Return the percentage change from ``base`` to ``current``, or null if ``base`` is 0."""
    return percent(as_column(current) - as_column(base), base)


def at_least(value: Column | str, floor: float = 0.0) -> Column:
    """Clamp ``value`` to a minimum of ``floor``, preserving nulls."""
    value = as_column(value)
    return when(value < floor, floor).otherwise(value)


def outlier_fences(q1: Column | str, q3: Column | str) -> dict[str, Column]:
    """Return the ``lower_fence`` and ``upper_fence`` IQR outlier bounds for the given quartiles."""
    q1, q3 = as_column(q1), as_column(q3)
    margin = (q3 - q1) * IQR_MULTIPLIER
    return {"lower_fence": q1 - margin, "upper_fence": q3 + margin}


def double_array(values: Iterable[float]) -> Column:
    """Build an ``array<double>`` literal. All values must be finite."""
    return expr(
        f"CAST(array({', '.join(f'{float(value)!r}D' for value in values)}) AS array<double>)"
    )
