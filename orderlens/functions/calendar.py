"""Calendar expressions that do not depend on the session time zone.

Timestamps are UTC instants; the UTC day and hour are computed from epoch
microseconds so results are the same whatever ``spark.sql.session.timeZone``
says.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column) -> Column:
    """Calendar date of an instant in UTC."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def day_start_micros(d: Column) -> Column:
    """Epoch microseconds of 00:00 UTC on date ``d``."""
    return F.unix_date(d).cast("long") * F.lit(MICROS_PER_DAY)


def month_start(d: Column) -> Column:
    """First day of the month of a date."""
    return F.trunc(d, "month")


def month_label(d: Column) -> Column:
    """'YYYY-MM' of a date."""
    return F.concat(F.year(d).cast("string"), F.lit("-"), F.lpad(F.month(d).cast("string"), 2, "0"))


def day_name(d: Column) -> Column:
    """English three-letter weekday: Mon ... Sun."""
    return F.dayname(d)


def weekday_number(d: Column) -> Column:
    """1 for Monday to 7 for Sunday."""
    return F.weekday(d) + F.lit(1)


def months_between_starts(start: Column, end: Column) -> Column:
    """Whole calendar months from the month of ``start`` to the month of ``end``."""
    return ((F.year(end) - F.year(start)) * 12 + (F.month(end) - F.month(start))).cast("int")


def whole_units(micros: Column, unit_micros: int) -> Column:
    """Whole units (rounded down) in a span of microseconds, in exact integer arithmetic."""
    return F.floor(micros.cast("decimal(20,0)") / F.lit(unit_micros)).cast("long")


def utc_timestamp(micros: int) -> Column:
    """Literal instant from epoch microseconds."""
    return F.timestamp_micros(F.lit(micros))
