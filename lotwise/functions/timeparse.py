"""Posting-time parsing that does not depend on the session time zone.

Adverts carry their posting time as ISO 8601 text: usually with an offset
(``-0500``, ``+00:00``, ``Z``), sometimes without one, which means UTC, and
sometimes as a bare date, which means midnight UTC.  The text is completed with
an explicit ``Z`` where it has no offset, so the parsed instant is the same in
every session.  Calendar parts are taken from the UTC day number, which is also
independent of the session zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000
_BARE_DATE = r"^\d{4}-\d{2}-\d{2}$"
_NO_OFFSET = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?$"


def parse_utc_instant(text: Column) -> Column:
    """Parse posting text to a timestamp (an instant); null stays null.

    Text that is not a date raises an error, as a bad export should be fixed
    rather than silently emptied.
    """
    trimmed = F.trim(text)
    completed = (
        F.when(trimmed.rlike(_BARE_DATE), F.concat(trimmed, F.lit("T00:00:00Z")))
        .when(trimmed.rlike(_NO_OFFSET), F.concat(trimmed, F.lit("Z")))
        .otherwise(trimmed)
    )
    return F.to_timestamp(completed)


def utc_date(instant: Column) -> Column:
    """The UTC calendar date of an instant."""
    day = F.floor(F.unix_micros(instant) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(day)


def utc_year(instant: Column) -> Column:
    """Year of the instant in UTC."""
    return F.year(utc_date(instant))


def utc_month(instant: Column) -> Column:
    """Month (1-12) of the instant in UTC."""
    return F.month(utc_date(instant))


def whole_minutes_between(start: Column, end: Column) -> Column:
    """Whole minutes from ``start`` to ``end``, rounded down; null if either is."""
    micros = F.unix_micros(end) - F.unix_micros(start)
    return F.floor(micros / F.lit(60_000_000)).cast("long")
