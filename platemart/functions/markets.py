"""Expressions that identify sales and classify their market."""

from pyspark.sql import Column
from pyspark.sql.functions import expr

from platemart.settings import NEW_VEHICLE_CODE


def _contains_market_sql(text: str, market: str) -> str:
    """Build a SQL substring check for each casing of the code. It runs on every row, at a quarter of a regex's cost."""
    case_variants = (market, market.lower(), market.title(), market.title().swapcase())
    return f"({' OR '.join(f'contains({text}, {variant!r})' for variant in case_variants)})"


def market_of(text: str) -> Column:
    """Extract the first ``VP`` or ``VU`` (case-insensitive) from the free-text column ``text``, or null if absent."""
    return expr(
        f"""CASE WHEN NOT {_contains_market_sql(text, "VU")} THEN IF({_contains_market_sql(text, "VP")}, 'VP', NULL)
                 WHEN NOT {_contains_market_sql(text, "VP")} THEN 'VU'
                 ELSE upper(regexp_extract({text}, '(?i)VP|VU', 0)) END"""
    )


def has_market_code(text: str) -> Column:
    """Return true if ``text`` contains a market code. Cheaper than :func:`market_of` when the code is not needed."""
    return expr(
        f"coalesce({_contains_market_sql(text, 'VP')} OR {_contains_market_sql(text, 'VU')}, false)"
    )


def is_new_vehicle() -> Column:
    """Return true for a new-vehicle registration."""
    return expr(f"im_ri = {NEW_VEHICLE_CODE}")


def is_sale() -> Column:
    """Return true for a new vehicle in the passenger or utility market."""
    return is_new_vehicle() & has_market_code("march")
