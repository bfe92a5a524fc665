"""Timestamp helpers. All timestamps are TIMESTAMP_NTZ (UTC wall clock), so no
session time zone can shift them."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = "TIMESTAMP_NTZ '1970-01-01 00:00:00'"

# English weekday names, indexed Sunday = 0 .. Saturday = 6.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")


def epoch_millis_to_timestamp(ms: Column) -> Column:
    """Epoch milliseconds (bigint) to a UTC wall-clock TIMESTAMP_NTZ.

    Adding milliseconds to the NTZ epoch keeps the value independent of the
    session time zone, unlike timestamp_millis.  NULL outside the years 1 to
    9999, which is what a timestamp can hold.
    """
    held = ms.between(-62_135_596_800_000, 253_402_300_799_999)
    return F.when(held, F.timestamp_add("MILLISECOND", F.when(held, ms), F.expr(_EPOCH)))


def weekday_sunday0(ts: Column) -> Column:
    """Weekday number with Sunday = 0 through Saturday = 6."""
    return (F.dayofweek(ts) - 1).cast("int")


def weekday_name(n: Column) -> Column:
    """Weekday number (Sunday = 0, or 7) to its English name."""
    expr = F.when(n == 7, F.lit("Sunday"))
    for i, name in enumerate(WEEKDAY_NAMES):
        expr = expr.when(n == i, F.lit(name))
    return expr


def calendar_parts(ts: Column) -> list[Column]:
    """hour, day, ISO week, month, calendar year and weekday (Sunday = 0) of ts."""
    return [
        F.hour(ts).cast("int").alias("hour"),
        F.dayofmonth(ts).cast("int").alias("day"),
        F.weekofyear(ts).cast("int").alias("week"),
        F.month(ts).cast("int").alias("month"),
        F.year(ts).cast("int").alias("year"),
        weekday_sunday0(ts).alias("weekday"),
    ]


def iso_week_start(ts: Column) -> Column:
    """The Monday date that starts the ISO week of ts, computed on the
    wall-clock date so no session time zone is involved."""
    day = F.to_date(ts)
    return F.date_sub(day, ((F.dayofweek(day) + 5) % 7).cast("int"))


def ntz_to_instant(ts: Column) -> Column:
    """UTC wall-clock TIMESTAMP_NTZ to the TIMESTAMP instant it denotes.

    Event-time watermarks and windows need TIMESTAMP; going through epoch
    microseconds keeps the conversion independent of the session time zone.
    """
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH), ts))


def instant_to_ntz(ts: Column) -> Column:
    """TIMESTAMP instant back to its UTC wall-clock TIMESTAMP_NTZ."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH))


def hour_start(ts: Column) -> Column:
    """The start of the UTC hour holding ts, computed on epoch seconds so no
    session time zone can shift it."""
    seconds = F.timestamp_diff("SECOND", F.expr(_EPOCH), ts)
    return F.timestamp_add("SECOND", F.floor(seconds / 3600) * 3600, F.expr(_EPOCH))
