"""Calendar attributes of instants, read in the session zone (pinned to UTC by the jobs)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _c(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def to_second(col: str | Column) -> Column:
    """Truncate an instant to its whole second."""
    return F.date_trunc("second", _c(col))


def quarter_name(col: str | Column) -> Column:
    """``Q1`` .. ``Q4``."""
    return F.concat(F.lit("Q"), F.quarter(_c(col)).cast("string"))


def month_name(col: str | Column) -> Column:
    """``Jan`` .. ``Dec``."""
    return F.date_format(_c(col), "MMM")


def weekday_name(col: str | Column) -> Column:
    """``Mon`` .. ``Sun``."""
    return F.date_format(_c(col), "E")


def weekday_type(col: str | Column) -> Column:
    """``weekend`` for Saturday and Sunday, ``weekday`` otherwise (a NULL instant too)."""
    return F.when(F.dayofweek(_c(col)).isin(1, 7), F.lit("weekend")).otherwise(F.lit("weekday"))


def year_month(col: str | Column) -> Column:
    """``year * 100 + month`` as an int, e.g. 201803."""
    c = _c(col)
    return (F.year(c) * 100 + F.month(c)).cast("int")


def year_month_text(col: str | Column) -> Column:
    """``yyyyMM`` text."""
    return F.date_format(_c(col), "yyyyMM")


def year_text(col: str | Column) -> Column:
    """``yyyy`` text."""
    return F.date_format(_c(col), "yyyy")


def month_start(col: str | Column) -> Column:
    """First instant of the instant's month."""
    return F.date_trunc("month", _c(col))


def calendar_year_week(col: str | Column) -> Column:
    """Calendar year digits followed by the unpadded ISO week number.

    Week 5 of 2018 is 20185 and 2017-01-01 (ISO week 52 of 2016) is 201752.
    The value mixes the calendar year with the ISO week, so it is a label and
    must not be used for ordering; ``iso_year_week`` is the ordered form.
    """
    c = _c(col)
    return F.concat(F.year(c).cast("string"), F.weekofyear(c).cast("string")).cast("int")


def sunday_week_start(col: str | Column) -> Column:
    """Six days before the first Sunday strictly after the instant's date.

    Monday to Saturday map to the Monday of their week; a Sunday maps to the
    following Monday.
    """
    return F.date_sub(F.next_day(F.to_date(_c(col)), "Sun"), 6)


def iso_year_week(col: str | Column) -> Column:
    """ISO week-based year * 100 + ISO week (2017-01-01 gives 201652)."""
    c = _c(col)
    week = F.weekofyear(c)
    year = F.year(c)
    month = F.month(c)
    iso_year = (
        F.when((month == 1) & (week >= 52), year - 1)
        .when((month == 12) & (week == 1), year + 1)
        .otherwise(year)
    )
    return (iso_year * 100 + week).cast("int")


def iso_week_start(col: str | Column) -> Column:
    """The Monday on or before the instant's date."""
    return F.date_trunc("week", _c(col)).cast("date")


def time_of_day(col: str | Column) -> Column:
    """Bucket of the clock time by minute, both ends inclusive.

    00:01-05:00 Dawn, 05:01-11:59 Morning, 12:00-18:00 Afternoon,
    18:01-23:59 Night.  The minute 00:00 falls in no bucket and gives NULL.
    """
    c = _c(col)
    minute = F.hour(c) * 60 + F.minute(c)
    return (
        F.when(minute.between(1, 300), F.lit("Dawn"))
        .when(minute.between(301, 719), F.lit("Morning"))
        .when(minute.between(720, 1080), F.lit("Afternoon"))
        .when(minute.between(1081, 1439), F.lit("Night"))
    )


def zone_name(col: str | Column) -> Column:
    """Short name of the session zone at the instant (``UTC`` in the jobs)."""
    return F.date_format(_c(col), "z")


def day_difference(end: str | Column, start: str | Column) -> Column:
    """Calendar days from ``start`` to ``end``; clock times are ignored."""
    return F.datediff(_c(end), _c(start))


# Crawl times are text such as "2016-06-22 20:21:10 +0000"; the zone part is optional.
CRAWL_TIME_FORMAT = "yyyy-MM-dd HH:mm:ss[ Z]"


def parse_crawl_time(col: str | Column) -> Column:
    """Read crawl time text as an instant; invalid text (day 32, NULL) gives NULL."""
    return F.try_to_timestamp(_c(col), F.lit(CRAWL_TIME_FORMAT))
