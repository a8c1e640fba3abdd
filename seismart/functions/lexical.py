"""Canonical string representations of values, used for hash keys and XSD literals."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, TimestampType

from seismart.functions.parsing import (
    CLOCK,
    DATE,
    INTEGER,
    is_finite,
    matches,
    read_date,
)
from seismart.functions.utc import MICROS_PER_SECOND, to_utc_ntz

_SECOND_PRECISION_LENGTH = len("YYYY-MM-DD HH:MM:SS")
_MICROSECOND_PRECISION_LENGTH = len("YYYY-MM-DD HH:MM:SS.ffffff")
_XSD_ZONE = "Z|[+-](?:(?:0[0-9]|1[0-3]):[0-5][0-9]|14:00)"
# R2RML's natural mapping from SQL types to XSD types, keyed by Spark type name.
_NATURAL_DATATYPES = {
    **dict.fromkeys(("byte", "short", "integer", "long"), "integer"),
    **dict.fromkeys(("float", "double"), "double"),
    **dict.fromkeys(("timestamp", "timestamp_ntz"), "dateTime"),
    **{
        "decimal": "decimal",
        "boolean": "boolean",
        "date": "date",
        "binary": "hexBinary",
    },
}


def _to_shortest_scientific(magnitude: Column) -> Column:
    """Format a positive double as ``d.dddEn`` with the fewest digits that round-trip.

    Before Java 19, casting produces too many digits for some numbers, such as ``1.9999999999999998E23`` for
    2e23. Jackson, which is bundled with Spark, is exact but always prints at least two digits.
    """
    one_digit = F.format_string("%.0E", magnitude)
    exact = F.java_method(
        F.lit("com.fasterxml.jackson.core.io.NumberOutput"),
        F.lit("toString"),
        magnitude,
        F.lit(True),
    )
    return F.when(one_digit.cast("double") == magnitude, one_digit).otherwise(exact)


def _to_plain_decimal(scientific: Column) -> Column:
    digits = F.regexp_replace(scientific, r"\.|0*E.*", "")
    num_integer_digits = F.substring_index(scientific, "E", -1).cast("int") + 1
    fraction_only = F.concat(
        F.lit("0."), F.repeat(F.lit("0"), -num_integer_digits), digits
    )
    point_position = num_integer_digits + 1
    padded = F.rpad(digits, F.greatest(F.length(digits), point_position), "0")
    return F.when(num_integer_digits <= 0, fraction_only).otherwise(
        F.overlay(padded, F.lit("."), point_position, 0)
    )


def float_text(number: Column) -> Column:
    """Format a double as the shortest round-trip decimal without an exponent, e.g. ``612.0`` or ``-0.0005``.

    Returns null for NaN and infinities. A plain string cast is already correct when it has no exponent.
    """
    cast_text = (number + 0.0).cast("string")
    # Transform a one-element array so the expression is evaluated once, however often it is referenced.
    digits = F.transform(
        F.array(_to_shortest_scientific(F.abs(number))), _to_plain_decimal
    )[0]
    expanded = F.concat(F.when(number < 0, "-").otherwise(""), digits)
    return F.when(cast_text.contains("E"), expanded).when(is_finite(number), cast_text)


def _microsecond_of_second(instant: Column) -> Column:
    return F.pmod(F.unix_micros(instant), F.lit(MICROS_PER_SECOND))


def instant_text(instant: Column) -> Column:
    """Format a timestamp in UTC as ``YYYY-MM-DD HH:MM:SS.ffffff+00:00``, omitting the fraction if it is zero."""
    width = F.when(
        _microsecond_of_second(instant) == 0, _SECOND_PRECISION_LENGTH
    ).otherwise(_MICROSECOND_PRECISION_LENGTH)
    return F.concat(
        F.rpad(to_utc_ntz(instant).cast("string"), width, "0"), F.lit("+00:00")
    )


def date_time_text(instant: Column) -> Column:
    """``YYYY-MM-DDTHH:MM:SS.ffffffZ``, an ``xsd:dateTime`` that always has six fraction digits."""
    seconds = F.substring_index(to_utc_ntz(instant).cast("string"), ".", 1)
    fraction = F.lpad(_microsecond_of_second(instant).cast("string"), 6, "0")
    return F.concat(
        F.replace(seconds, F.lit(" "), F.lit("T")), F.lit("."), fraction, F.lit("Z")
    )


def to_xsd_lexical(value: Column, data_type: DataType) -> Column:
    """Return the XSD lexical form of a value of the given Spark type."""
    if isinstance(data_type, DoubleType):
        return float_text(value)
    if isinstance(data_type, TimestampType):
        return date_time_text(value)
    return value.cast("string")


def natural_datatype(data_type: DataType) -> str | None:
    """Return the local name of the XSD type that R2RML maps a Spark type to, or None for plain literals."""
    return _NATURAL_DATATYPES.get(data_type.typeName())


def to_natural_lexical(value: Column, data_type: DataType) -> Column:
    """Format a value in the lexical space of its ``natural_datatype``."""
    xsd_type = natural_datatype(data_type)
    if xsd_type == "double":
        return F.replace(value.cast("string"), F.lit("Infinity"), F.lit("INF"))
    if xsd_type == "hexBinary":
        return F.hex(value)
    text = to_xsd_lexical(value, data_type)
    return F.replace(text, F.lit(" "), F.lit("T")) if xsd_type == "dateTime" else text


def canonical_decimal(text: Column) -> Column:
    """Normalize a decimal string's sign and zero padding: ``+07.50`` becomes ``7.5`` and ``18`` becomes ``18.0``.

    The value is never cast to a numeric type, so no precision is lost. Returns null for invalid input.
    """
    with_fraction = F.when(text.contains("."), text).otherwise(
        F.concat(text, F.lit(".0"))
    )
    normalized = F.regexp_replace(
        with_fraction, r"\A\+?(-?)0*([0-9]+\.(?:[0-9]*[1-9]|0))0*\z", "$1$2"
    )
    return F.when(
        matches(text, rf"{INTEGER}(?:\.[0-9]+)?"),
        F.regexp_replace(normalized, r"\A-(?=0\.0\z)", ""),
    )


def _is_date_time(text: Column) -> Column:
    well_formed = matches(text, rf"{DATE}T{CLOCK}(?:\.[0-9]+)?(?:{_XSD_ZONE})?")
    return well_formed & read_date(F.substring_index(text, "T", 1)).isNotNull()


# Validators that check whether a string is in an XSD type's lexical space, keyed by the type's local name.
XSD_CHECKS: dict[str, Callable[[Column], Column]] = {
    "integer": lambda text: matches(text, INTEGER),
    "decimal": lambda text: matches(text, r"[+-]?(?:[0-9]++\.?[0-9]*+|\.[0-9]++)"),
    "boolean": lambda text: text.isin("true", "false", "1", "0"),
    "date": lambda text: read_date(text).isNotNull(),
    "dateTime": _is_date_time,
}
