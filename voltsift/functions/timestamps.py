"""Column expressions that turn day-first Date text and clock Time text into timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date: day and month of one or two digits, four-digit year.
DATE_PATTERN = r"^([0-9]{1,2})/([0-9]{1,2})/([0-9]{4})$"
# Clock time HH:mm:ss with hours 00-23, minutes and seconds 00-59.
TIME_PATTERN = r"^([01][0-9]|2[0-3]):([0-5][0-9]):([0-5][0-9])$"


def _as_col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _year_month_day(d: Column) -> list[Column]:
    """The numbers of `d/M/yyyy` text."""
    month = F.substring_index(F.substring_index(d, "/", 2), "/", -1)
    return [part.cast("int") for part in (F.substring_index(d, "/", -1), month, F.substring_index(d, "/", 1))]


def parse_day(date) -> Column:
    """Parse day-first `d/M/yyyy` text to a date; null when blank, malformed or impossible."""
    d = F.trim(_as_col(date))
    return F.when(
        d.rlike(DATE_PATTERN),
        F.try_make_timestamp_ntz(*_year_month_day(d), F.lit(0), F.lit(0), F.lit(0)).cast("date"),
    )


def reading_timestamp(date, time) -> Column:
    """Combine Date and Time text into a timestamp without zone.

    Both parts are trimmed first. The result is null when either part is
    blank or malformed, or the date does not exist (31/4, 29/2 of a common year),
    or the time is out of range (24:00:00, 12:61:00). Two pattern checks guard
    the parts; the numbers are then cut out by position and at the slashes, without
    further regular expressions.
    """
    d = F.trim(_as_col(date))
    t = F.trim(_as_col(time))
    ok = d.rlike(DATE_PATTERN) & t.rlike(TIME_PATTERN)

    def clock(pos):
        return F.substring(t, pos, 2).cast("int")

    return F.when(
        ok,
        F.try_make_timestamp_ntz(*_year_month_day(d), clock(1), clock(4), clock(7)),
    )


def time_of_day(time) -> Column:
    """Clock text HH:mm:ss from a Time column: trimmed text as is, or the clock part of a
    timestamp (databases hand a TIME column to Spark as a timestamp on 1970-01-01)."""
    c = _as_col(time)
    return F.when(c.isNull(), F.lit(None).cast("string")).otherwise(
        F.coalesce(F.date_format(F.try_to_timestamp(c.cast("string")), "HH:mm:ss"), F.trim(c.cast("string")))
    )
