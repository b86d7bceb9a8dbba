"""Time expressions that never depend on the session time zone.

Event times are wall-clock UTC values (``timestamp_ntz``); local times are computed
with ``convert_timezone`` from UTC to a per-row IANA zone, and minute arithmetic is
done on calendar dates and wall-clock fields, so the session's ``spark.sql.session.timeZone`` cannot
change any result.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Time-of-day names by local hour, as (first hour, last hour, name).
TIME_OF_DAY_BANDS = [
    (0, 2, "Late at night"),
    (3, 5, "Toward morning"),
    (6, 8, "Early morning"),
    (9, 10, "Mid-morning"),
    (11, 12, "Late morning"),
    (13, 14, "Early afternoon"),
    (15, 16, "Mid-afternoon"),
    (17, 18, "Late afternoon"),
    (19, 20, "Early evening"),
    (21, 23, "Late evening"),
]

EVENT_TIME_FORMAT = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}$"


def parse_event_time(text: Column) -> Column:
    """Text ``yyyy-MM-dd HH:mm:ss.SSS`` to ``timestamp_ntz`` (milliseconds kept);
    NULL when absent or not in that form or not a real date."""
    return F.when(text.rlike(EVENT_TIME_FORMAT), text.try_cast("timestamp_ntz"))


def utc_to_local(utc_ntz: Column, zone: Column) -> Column:
    """Wall-clock time in ``zone`` for a wall-clock UTC value (daylight saving applied)."""
    return F.convert_timezone(F.lit("UTC"), zone, utc_ntz)


def time_of_day_name(hour: Column) -> Column:
    """Name of the time-of-day band holding ``hour`` (0-23)."""
    expr = None
    for lo, hi, name in TIME_OF_DAY_BANDS:
        cond = hour.between(lo, hi)
        expr = F.when(cond, name) if expr is None else expr.when(cond, name)
    return expr


def time_of_day_lookup(spark):
    """The band table as 24 rows ``(hour, tod_name)`` for joins and reports."""
    rows = [(h, name) for lo, hi, name in TIME_OF_DAY_BANDS for h in range(lo, hi + 1)]
    return spark.createDataFrame(rows, "hour int, tod_name string")


def epoch_minute_of(name: str) -> Column:
    """Minutes since 1970-01-01 00:00 of the ``timestamp_ntz`` column ``name``, from its
    calendar date and wall-clock fields (no time zone is involved)."""
    c = F.col(name)
    return F.unix_date(F.to_date(c)).cast("bigint") * 1440 + F.hour(c) * 60 + F.minute(c)


def minutes_crossed(start_name: str, end_name: str) -> Column:
    """Whole minutes from ``start`` to ``end`` counted as minute boundaries crossed:
    both times are cut to the minute, then subtracted (10:00:59 to 10:01:01 is 1)."""
    return (epoch_minute_of(end_name) - epoch_minute_of(start_name)).cast("bigint")


def hour_chunk_of(name: str) -> Column:
    """Hours since the epoch of a ``timestamp_ntz`` column, for splitting long per-key
    sequences into ordered chunks."""
    c = F.col(name)
    return F.unix_date(F.to_date(c)).cast("bigint") * 24 + F.hour(c)


def wall_clock_text(time: Column, digits: int = 3) -> Column:
    """A time without zone as ``yyyy-MM-dd HH:mm:ss`` and ``digits`` of the second's fraction.

    Formatting functions would take it through the session's zone and shift times that
    do not exist there."""
    text = time.cast("string")
    whole = F.substring(text, 1, 19)
    return F.concat(whole, F.lit("."), F.rpad(F.split_part(text, F.lit("."), F.lit(2)), digits, "0")) if digits else whole
