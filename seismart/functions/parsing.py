"""Parsers for manually entered text. Each returns null for invalid input instead of raising.

Spark's casts are lenient: they trim whitespace and accept ``2024-1-5`` or ``1d``. Each parser therefore
validates the full string against a regex first and relies on the cast only for calendar and range checks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Sentinel for unknown values in the source data.
UNKNOWN = "???"

DATE = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
CLOCK = "(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
INSTANT = rf"{DATE} {CLOCK}(?:\.[0-9]{{1,9}})?[+-][0-9]{{2}}:?[0-9]{{2}}"
INTEGER = "[+-]?[0-9]+"
NUMBER = rf"{INTEGER}(?:\.[0-9]+)?(?:[eE]{INTEGER})?"


def matches(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches the pattern. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def is_finite(number: Column) -> Column:
    """Check whether a number is finite. NaN fails too, because Spark orders it above infinity."""
    return F.abs(number) < float("inf")


def finite(number: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return F.when(is_finite(number), number)


def null_if_unknown(text: Column) -> Column:
    """Replace the ``UNKNOWN`` sentinel with null."""
    return F.when(text != UNKNOWN, text)


def read_instant(text: Column) -> Column:
    """Parse a timestamp like ``2024-03-05 00:00:04.2-03:00``, truncating to microseconds. The offset is required."""
    return F.when(matches(text, INSTANT), text.try_cast("timestamp"))


def read_date(text: Column) -> Column:
    """Parse a valid calendar date in ``YYYY-MM-DD`` format."""
    return F.when(matches(text, DATE), text.try_cast("date"))


def read_compact_date(value: Column) -> Column:
    """Parse a valid calendar date from an eight-digit ``YYYYMMDD`` number or string."""
    text = value.cast("string")
    iso_date = F.regexp_replace(text, "(....)(..)(..)", "$1-$2-$3")
    return F.when(matches(text, "[1-9][0-9]{7}"), iso_date.try_cast("date"))


def read_integer(text: Column) -> Column:
    """Parse an optionally signed integer that fits in 64 bits."""
    return F.when(matches(text, INTEGER), text.try_cast("bigint"))


def parse_number(text: Column) -> Column:
    """Parse a double from an integer part followed by an optional fraction and an optional exponent."""
    return F.when(matches(text, NUMBER), text.try_cast("double"))


def read_decimal_comma(text: Column) -> Column:
    """Parse a number with at most one decimal separator (comma or dot), so ``1.204,5`` is invalid."""
    normalized = F.translate(text, ",", ".")
    return F.when(
        matches(text, f"{INTEGER}(?:[,.][0-9]+)?"), normalized.try_cast("double")
    )


def normalize_text(text: Column) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return F.lower(F.trim(text))


def parse_boolean(
    text: Column,
    truthy: Sequence[str] = ("sim",),
    falsy: Sequence[str] = ("nao", "não"),
) -> Column:
    """Parse a yes/no word as a boolean, ignoring case and surrounding spaces."""
    normalized = normalize_text(text)
    return F.when(normalized.isin(*truthy), True).when(normalized.isin(*falsy), False)


def strip_white_space(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace; ``trim`` would leave tabs and non-breaking spaces."""
    return F.regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")


def split_place(text: Column) -> tuple[Column, Column]:
    """Split ``locality, city`` on the first comma. Text without a comma is returned unchanged as the city."""
    parts = F.split(text, ",", 2)
    locality = F.when(text.contains(","), strip_white_space(F.get(parts, 0)))
    return locality, F.coalesce(strip_white_space(F.get(parts, 1)), text)
