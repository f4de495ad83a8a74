"""Cleaning and normalization of manually entered text."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    btrim,
    coalesce,
    equal_null,
    expr,
    length,
    lit,
    octet_length,
    regexp_like,
    regexp_replace,
    translate,
    upper,
    when,
)

# Unicode whitespace, as a character list and as a regex. Spark's default trim removes only the space character.
_UNICODE_SPACE_CODE_POINTS = (
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
)
_ASCII_SPACES = " \t\n\v\f\r"
WHITESPACE_CHARS = _ASCII_SPACES + "".join(map(chr, _UNICODE_SPACE_CODE_POINTS))
WHITESPACE_PATTERN = r"\p{IsWhite_Space}"

# Placeholders that offices enter for missing values.
PLACEHOLDERS = ("", "NAN", "NONE", "NULL", "0", "0.0", "UNKNOWN", "VIDE", "(VIDE)")
UNKNOWN = "UNKNOWN"

_PLACEHOLDER_PATTERN = rf"\A{WHITESPACE_PATTERN}*+(?i:{'|'.join(map(re.escape, PLACEHOLDERS))}){WHITESPACE_PATTERN}*+\z"
_PLACEHOLDER_FIRST_CHARS = {
    char
    for word in (*PLACEHOLDERS, *WHITESPACE_CHARS)
    for char in (word[:1], word[:1].lower())
}


def trimmed(text: Column | str) -> Column:
    """Trim leading and trailing whitespace. ASCII text uses the shorter ASCII character list, which is much faster."""
    is_ascii = equal_null(octet_length(text), length(text))
    return btrim(text, when(is_ascii, _ASCII_SPACES).otherwise(WHITESPACE_CHARS))


def normalize_key(text: Column | str) -> Column:
    """Trim and uppercase ``text`` for use as a comparison or join key."""
    return upper(trimmed(text))


def code_key(text: Column | str) -> Column:
    """Normalize a numeric code, stripping the trailing ``.0`` that a spreadsheet may have added, as in ``12.0``."""
    return regexp_replace(normalize_key(text), r"\.0+\z", "")


def has_text(text: Column | str) -> Column:
    """Return true if ``text`` contains a non-whitespace character."""
    return regexp_like(text, lit(f"[^{WHITESPACE_PATTERN}]"))


def is_missing(text: str) -> Column:
    """Return true if the column ``text`` is null or a placeholder, ignoring case and surrounding whitespace.

    A first-character check short-circuits for most values, so the regex rarely runs.
    """
    first_chars_sql = ", ".join(
        f"'{char}'" for char in sorted(_PLACEHOLDER_FIRST_CHARS)
    )
    return expr(
        f"coalesce(left(`{text}`, 1) IN ({first_chars_sql}) AND `{text}` RLIKE r'{_PLACEHOLDER_PATTERN}', true)"
    )


def label(text: str) -> Column:
    """Return the normalized key, or null if the value is missing."""
    return when(~is_missing(text), normalize_key(text))


def category(text: str) -> Column:
    """Like :func:`label`, but map missing values to ``UNKNOWN``."""
    return coalesce(label(text), lit(UNKNOWN))


def identifier(text: Column | str, separator: str = " ") -> Column:
    """Build an uppercase ASCII name: replace ``separator`` matches with ``_``, drop symbols and accented letters."""
    return regexp_replace(
        regexp_replace(normalize_key(text), separator, "_"), "[^A-Z0-9_]", ""
    )


def loose_key(text: Column | str) -> Column:
    """Return the normalized key without spaces or underscores, for matching inconsistently typed headers."""
    return translate(normalize_key(text), " _", "")


def without_remark(text: Column | str) -> Column:
    """Strip the parenthesized remark from a display name."""
    return trimmed(regexp_replace(text, rf"(?s){WHITESPACE_PATTERN}*\(.*\)", ""))


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def row_digest(*columns: str) -> Column:
    """Return a SHA-256 row hash of ``columns``. Null hashes differently from any string."""
    values_sql = ", ".join(f"CAST({column} AS string)" for column in columns)
    return expr(f"unhex(sha2(to_json(array({values_sql})), 256))")
