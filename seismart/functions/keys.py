"""Content-hash surrogate keys.

A surrogate key depends only on the natural key values. Fact tables can therefore derive foreign keys
without a dimension lookup, and keys are consistent across tables built separately or at different times.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from seismart.functions.lexical import instant_text

Hasher = Callable[[Column], Column]

SEPARATOR = "|"


def sha256(text: Column) -> Column:
    """Return the lowercase hex SHA-256 digest of the string's UTF-8 bytes."""
    return F.sha2(text, 256)


def concat_key_values(*values: Column, separator: str = SEPARATOR) -> Column:
    """Concatenate values as strings without escaping. Nulls count as empty; the result is null if all are empty.

    Strings, integers and dates can be passed directly. Format doubles with ``float_text`` and
    timestamps with ``instant_text``, because their string casts depend on the JVM and the time zone.
    """
    if not values:
        raise ValueError("a key needs at least one value")
    empty = F.lit("")
    joined = F.concat_ws(
        separator, *(F.coalesce(value.cast("string"), empty) for value in values)
    )
    return F.nullif(joined, F.lit(separator * (len(values) - 1)))


def surrogate_key(
    *values: Column, hasher: Hasher = sha256, separator: str = SEPARATOR
) -> Column:
    """Hash the result of ``concat_key_values``. ``hasher`` is any null-preserving column function, e.g. ``F.md5``."""
    return hasher(concat_key_values(*values, separator=separator))


def date_key(date: Column) -> Column:
    """Return the surrogate key for a date, shared across role-playing dimensions."""
    return sha256(date.cast("string"))


def instant_key(timestamp: Column) -> Column:
    """Return the surrogate key for a timestamp, shared across role-playing dimensions."""
    return sha256(instant_text(timestamp))
