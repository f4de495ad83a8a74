"""Display formatting and status labels for dashboard metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import format_string, when

from platemart.functions.numeric import as_column

# Exclusive MAPE upper bounds for a model to be rated "reached" or "close" against the accuracy target.
MAPE_TARGET_PCT = 15
MAPE_NEAR_TARGET_PCT = 20

# Exclusive relative error upper bounds for a monthly forecast to be rated "good" or "fair".
GOOD_ERROR_THRESHOLD = 0.10
FAIR_ERROR_THRESHOLD = 0.15


def compact_text(value: Column | str) -> Column:
    """Format a number as ``1.2M``, ``3.0K`` or ``950``, rounding half up."""
    value = as_column(value).cast("double")
    return (
        when(F.abs(value) >= 1e6, format_string("%.1fM", F.round(value / 1e6, 1)))
        .when(F.abs(value) >= 1e3, format_string("%.1fK", F.round(value / 1e3, 1)))
        .when(value.isNotNull(), format_string("%.0f", F.round(value)))
    )


def format_percent(value: Column | str, signed: bool = False) -> Column:
    """Format a percentage as ``12.3%``, or as ``+12.3%`` if ``signed``."""
    value = as_column(value).cast("double")
    return when(
        value.isNotNull(), format_string("%+.1f%%" if signed else "%.1f%%", value)
    )


def accuracy_status(mape: Column | str) -> Column:
    """Rate a MAPE against the accuracy target as ``reached``, ``close`` or ``missed``."""
    mape = F.round(as_column(mape), 6)
    return (
        when(mape < MAPE_TARGET_PCT, "reached")
        .when(mape < MAPE_NEAR_TARGET_PCT, "close")
        .when(mape.isNotNull(), "missed")
    )


def error_band(relative_error: Column | str) -> Column:
    """Bucket a relative error as ``good``, ``fair`` or ``poor``, or null if the error is undefined."""
    error = as_column(relative_error)
    return (
        when(error < GOOD_ERROR_THRESHOLD, "good")
        .when(error < FAIR_ERROR_THRESHOLD, "fair")
        .when(error.isNotNull(), "poor")
    )
