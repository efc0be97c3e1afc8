"""SQL expressions for cleaning raw strings and parsing numbers, ids and categories."""

import re
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase

_WHITESPACE_PATTERN = r"[\x00-\x20]"
_PADDING_PATTERN = (
    rf"\A{_WHITESPACE_PATTERN}++|(?<!{_WHITESPACE_PATTERN}){_WHITESPACE_PATTERN}++\z"
)
_DECIMAL_PATTERN = r"[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?"


def literal(value: str) -> str:
    """Escape and quote a Python string as a SQL literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def identifier(name: str) -> str:
    """Quote a column name, which may contain spaces or dots, as a SQL identifier."""
    escaped = name.replace("`", "``")
    return f"`{escaped}`"


def is_one_of(text: str, values: Iterable[str]) -> str:
    """Check whether ``text`` is in ``values``; false for null."""
    return f"coalesce({text} IN ({', '.join(map(literal, values))}), false)"


def trimmed(text: str) -> str:
    """Trim leading and trailing spaces and control characters; null if the result is empty."""
    return (
        f"CASE WHEN {text} >= '!' AND {_last_byte(text)} >= binary('!') THEN {text} "
        f"ELSE nullif(regexp_replace({text}, r'{_PADDING_PATTERN}', ''), '') END"
    )


def ascii_lower(text: str) -> str:
    """Lowercase ASCII letters only. Spark's ``lower`` takes seconds to load its case mappings."""
    return f"translate({text}, '{ascii_uppercase}', '{ascii_lowercase}')"


def parse_category(text: str, categories: Sequence[str]) -> str:
    """Return the category matching ``text``, ignoring case and surrounding whitespace, or null."""
    branches = (
        f"WHEN {_matches_pattern(text, '(?i)' + re.escape(category))} THEN {literal(category)}"
        for category in categories
    )
    return (
        f"CASE WHEN {is_one_of(text, categories)} THEN {text} {' '.join(branches)} END"
    )


def number(text: str) -> str:
    """Parse an ASCII decimal or ``NaN`` as a double; anything else, including infinity, is null."""
    is_nan = _matches_pattern(text, "(?i)nan")
    return f"coalesce({finite_number(text)}, if({is_nan}, double('NaN'), NULL))"


def finite_number(text: str) -> str:
    """Like :func:`number`, but also return null for ``NaN``."""
    # Modulo infinity leaves finite values unchanged and turns an overflow into NaN.
    return f"nanvl({_parse_decimal(text)} % double('inf'), NULL)"


def location_id(text: str) -> str:
    """Parse an id such as ``581.0``, truncating to an integer; null if invalid or over 32 bits."""
    return f"try_cast({_parse_decimal(text)} AS INT)"


def _matches_pattern(text: str, pattern: str) -> str:
    return rf"{text} RLIKE r'\A{_WHITESPACE_PATTERN}*+(?:{pattern}){_WHITESPACE_PATTERN}*+\z'"


def _last_byte(text: str) -> str:
    return f"substring(binary({text}), -1)"


def _parse_decimal(text: str) -> str:
    # A bare cast would also accept "1d", "inf" and "0x1p3". A non-hexadecimal string that starts
    # and ends with a digit cannot be any of those, so typical values skip the regex.
    is_fast_path = (
        f"{text} >= '0' AND {text} < ':' "
        f"AND {_last_byte(text)} >= binary('0') AND {_last_byte(text)} <= binary('9') "
        f"AND NOT ({text} LIKE '0x%' OR {text} LIKE '0X%' OR {text} LIKE '%,%')"
    )
    return f"if(({is_fast_path}) OR {_matches_pattern(text, _DECIMAL_PATTERN)}, try_cast({text} AS DOUBLE), NULL)"
