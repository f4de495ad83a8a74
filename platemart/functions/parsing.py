"""Strict parsers for numbers and dates in string columns. Invalid input returns null instead of raising."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    bround,
    get,
    lit,
    nullif,
    regexp_extract,
    translate,
)

from platemart.functions.text import WHITESPACE_PATTERN

_DECIMAL_PATTERN = r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"


def _extract_prefix(text: Column | str, pattern: str, followed_by: str = "") -> Column:
    """Extract a leading match of ``pattern``. Return null if there is none, to avoid the cost of a failed cast."""
    return nullif(
        regexp_extract(text, rf"\A{WHITESPACE_PATTERN}*+({pattern}){followed_by}", 1),
        lit(""),
    )


def _extract_full_match(text: Column | str, pattern: str) -> Column:
    return _extract_prefix(text, pattern, followed_by=rf"{WHITESPACE_PATTERN}*+\z")


def parse_number(text: Column | str, decimal_comma: bool = False) -> Column:
    """Parse a number with an optional sign and decimal separator. Units, exponents and ``NaN`` return null."""
    if decimal_comma:
        text = translate(text, ",", ".")
    return _extract_full_match(text, _DECIMAL_PATTERN).try_cast("double")


def parse_scientific(text: Column | str) -> Column:
    """Parse a finite number in decimal or scientific notation."""
    number = _extract_full_match(
        text, f"{_DECIMAL_PATTERN}(?:[eE][+-]?[0-9]++)?"
    ).try_cast("double")
    # Drop infinities with array_remove: a conditional would reference the number twice and re-evaluate the regex.
    return get(
        array_remove(array_remove(array(number), float("inf")), float("-inf")), 0
    )


def parse_digits(text: Column | str, width: int | None = None) -> Column:
    """Parse an unsigned integer, requiring exactly ``width`` digits if specified."""
    return _extract_full_match(
        text, f"[0-9]{{{width}}}" if width else "[0-9]++"
    ).try_cast("int")


def parse_code(text: Column | str) -> Column:
    """Parse a number as an integer code, rounding half to even."""
    return bround(parse_number(text)).try_cast("int")


def parse_date(text: Column | str) -> Column:
    """Parse a valid leading ``yyyy-MM-dd`` date, ignoring any trailing time component."""
    return _extract_prefix(text, "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}").try_cast("date")
