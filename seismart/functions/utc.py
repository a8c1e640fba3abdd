"""UTC date and time parts of timestamps, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_DAY = 86_400 * MICROS_PER_SECOND

# Shifting the epoch to before year 1 keeps the dividend positive, so integer division rounds down.
_DAYS_BEFORE_1970 = 1_000_000


def _div(dividend: Column, divisor: int) -> Column:
    return F.call_function("div", dividend, F.lit(divisor))


def to_utc_ntz(instant: Column) -> Column:
    """Convert a timestamp to a ``TIMESTAMP_NTZ`` holding its UTC wall-clock time."""
    epoch = F.expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), epoch)


def utc_date(instant: Column) -> Column:
    """Return the UTC date of a timestamp."""
    days = _div(
        F.unix_micros(instant) + _DAYS_BEFORE_1970 * MICROS_PER_DAY, MICROS_PER_DAY
    )
    return F.date_from_unix_date((days - _DAYS_BEFORE_1970).cast("int"))


def date_parts(date: Column) -> dict[str, Column]:
    """Return the day of month, month and year, keyed by warehouse column name."""
    return {"dia": F.dayofmonth(date), "mes": F.month(date), "ano": F.year(date)}


def time_parts(instant: Column) -> dict[str, Column]:
    """Return the UTC hour, minute and whole second, keyed by warehouse column name."""
    seconds = _div(
        F.pmod(F.unix_micros(instant), F.lit(MICROS_PER_DAY)), MICROS_PER_SECOND
    )
    parts = {
        "hora": _div(seconds, 3600),
        "minuto": _div(seconds, 60) % 60,
        "segundo": seconds % 60,
    }
    return {name: part.cast("int") for name, part in parts.items()}
