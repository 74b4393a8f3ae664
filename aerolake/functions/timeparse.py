"""Date and hour parsing for source rows, and calendar helpers.

Source rows give a date text and an hour 1..24 where hour h covers the
interval ending at h:00, stored as the hour starting at (h-1):00 of the same
day, so hour 24 is 23:00 and never the next day. Dirty texts never raise:
ANSI mode stays on and every parse uses a `try_*` form.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

BAD_DATE = "bad_date"
BAD_HOUR = "bad_hour"

DMY_DASHED = r"^([0-9]{2})-([0-9]{2})-([0-9]{4})$"
WHOLE_HOUR = r"^[0-9]+(\.0+)?$"


def _int(c: Column) -> Column:
    return c.try_cast("int")


def date_start(year: Column, month: Column, day: Column) -> Column:
    """Midnight of a calendar date, null when the date does not exist."""
    return F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0))


def dmy_dashed_start(raw: Column) -> Column:
    """Midnight of a `DD-MM-YYYY` text (two-digit day and month), else null."""
    ok = raw.rlike(DMY_DASHED)
    d = _int(F.regexp_extract(raw, DMY_DASHED, 1))
    m = _int(F.regexp_extract(raw, DMY_DASHED, 2))
    y = _int(F.regexp_extract(raw, DMY_DASHED, 3))
    return F.when(ok, date_start(y, m, d))


def source_hour(raw: Column) -> Column:
    """Hour 1..24 written as a whole number ('7' or '7.0'), else null."""
    h = F.when(raw.rlike(WHOLE_HOUR), F.regexp_extract(raw, r"^[0-9]+", 0).try_cast("int"))
    return F.when(h.between(1, 24), h)


def shift_hour(day_start: Column, hour: Column) -> Column:
    """Day start plus (hour - 1) hours: hour 1 is 00:00, hour 24 is 23:00."""
    return F.timestamp_add("HOUR", hour - 1, day_start)


def time_outcome(day_start: Column, hour: Column) -> Column:
    """bad_date before bad_hour; null when both parse."""
    return F.when(day_start.isNull(), F.lit(BAD_DATE)).when(hour.isNull(), F.lit(BAD_HOUR))


def mixed_date_layout(raw: Column) -> Column:
    """'ymd' when the first '-' part has four characters, else 'dmy'."""
    first = F.split(raw, "-", -1).getItem(0)
    return F.when(F.length(first) == 4, F.lit("ymd")).otherwise(F.lit("dmy"))


def mixed_date(raw: Column) -> Column:
    """Date of a year-first or day-first dashed text; null unless valid.

    Three integer parts, month 1..12, day 1..31, year above 1900 and a real
    calendar date.
    """
    parts = F.split(raw, "-", -1)
    p0, p1, p2 = F.get(parts, 0), F.get(parts, 1), F.get(parts, 2)
    digits = p0.rlike("^[0-9]+$") & p1.rlike("^[0-9]+$") & p2.rlike("^[0-9]+$")
    ymd = F.length(p0) == 4
    y = F.when(ymd, _int(p0)).otherwise(_int(p2))
    m = _int(p1)
    d = F.when(ymd, _int(p2)).otherwise(_int(p0))
    valid = (F.size(parts) == 3) & digits & m.between(1, 12) & d.between(1, 31) & (y > 1900)
    return F.when(valid, F.to_date(date_start(y, m, d)))


def month_start(ts: Column) -> Column:
    """First instant of the month as `timestamp_ntz`, independent of the
    session time zone."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.lit(1), F.lit(0), F.lit(0), F.lit(0))


def hours_label(hours: Column) -> Column:
    """'<d>d' when hours is a multiple of 24, else '<h>h'."""
    return F.when(hours % 24 == 0, F.concat((hours / 24).cast("bigint").cast("string"), F.lit("d"))) \
        .otherwise(F.concat(hours.cast("string"), F.lit("h")))


def zero_pad(n: Column) -> Column:
    """Two-digit zero padding that never cuts longer numbers."""
    return F.format_string("%02d", n)


def floor_hours_between(start: Column, end: Column) -> Column:
    """Whole hours from start to end, rounded down (negative when end is earlier)."""
    micros = F.timestamp_diff("MICROSECOND", start, end)
    return F.floor(micros / F.lit(3_600_000_000)).cast("bigint")
