"""Strict parsers for text from devices and spreadsheets. Malformed input yields null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    format_string,
    is_valid_utf8,
    lit,
    make_valid_utf8,
    replace,
    trim,
    when,
)

_NUMBER = r"\A[+-]?+(?:\d++\.?+\d*+|\.\d++)(?:[eE][+-]?+\d++)?\z"
_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_REPLACEMENT_CHARACTER = "\ufffd"


def number_from_text(text: Column) -> Column:
    """Parse a finite number, accepting a decimal point or comma: ``12,5``, ``.5``, ``2.5e1``.

    A plain cast would also accept ``nan``, ``inf`` and ``12f``.
    """
    cleaned = _replace(trim(text), {",": "."})
    number = cleaned.try_cast("double")
    return when(cleaned.rlike(_NUMBER) & (F.abs(number) < float("inf")), number)


def time_from_text(text: Column) -> Column:
    """A real date and time in exactly the form ``2025-07-01 08:05:00``."""
    cleaned = trim(text)
    return when(cleaned.rlike(_TIME), cleaned.try_cast("timestamp_ntz"))


def drop_invalid_utf8(raw: Column) -> Column:
    """Decode a binary or unvalidated string column as UTF-8, dropping invalid bytes.

    Spark can only turn such bytes into replacement characters, which are then removed. Replacement
    characters already in the input are temporarily escaped to preserve them.
    """
    text = raw.cast("string")
    escaped = _replace(text, {"?": "?0", _REPLACEMENT_CHARACTER: "?1"})
    replacements = {_REPLACEMENT_CHARACTER: "", "?1": _REPLACEMENT_CHARACTER, "?0": "?"}
    cleaned = _replace(make_valid_utf8(escaped), replacements)
    return when(is_valid_utf8(text), text).otherwise(cleaned)


def two_decimals(number: Column) -> Column:
    """Format a number with a decimal point, two decimal places and no thousands separator."""
    formatted = number.try_cast("decimal(18,2)").cast("string")
    return coalesce(formatted, format_string("%.2f", number))


def _replace(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text
