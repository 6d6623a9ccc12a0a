"""Date expressions: ages, age bands, academic years, validity periods."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from .text import ColumnOrName, _col


def age_years(birth: ColumnOrName, as_of: dt.date) -> Column:
    """Whole 365.25-day years from ``birth`` to ``as_of`` (negative for future births).

    This is not calendar age: it can be one short on a birthday.
    """
    return F.floor(F.datediff(F.lit(as_of), _col(birth)) / F.lit(365.25)).cast("int")


def age_band(age: ColumnOrName) -> Column:
    """'0-6', '7-10', '11-16', or '16+' for 17 to 80; NULL otherwise."""
    a = _col(age)
    return (
        F.when(a.between(0, 6), F.lit("0-6"))
        .when(a.between(7, 10), F.lit("7-10"))
        .when(a.between(11, 16), F.lit("11-16"))
        .when(a.between(17, 80), F.lit("16+"))
    )


def academic_year_start(as_of: dt.date) -> dt.date:
    """1 July of the reference year from July on, else of the year before."""
    return dt.date(as_of.year if as_of.month >= 7 else as_of.year - 1, 7, 1)


def parse_event_time(c: ColumnOrName) -> Column:
    """Local timestamp from ``yyyy-MM-ddTHH:mm:ss`` or ``yyyy-MM-dd`` (midnight); else NULL."""
    s = _col(c)
    return F.coalesce(
        F.when(s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}$"),
               F.try_to_timestamp(s, F.lit("yyyy-MM-dd'T'HH:mm:ss"))),
        F.when(s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(s, F.lit("yyyy-MM-dd"))),
    )


def open_end_date(start: ColumnOrName, end: ColumnOrName, sentinel: dt.date = dt.date(3999, 1, 1)) -> Column:
    """NULL without a start; otherwise the end, or the far-future sentinel when open."""
    return F.when(_col(start).isNotNull(), F.coalesce(_col(end), F.lit(sentinel)))


def valid_on(start: ColumnOrName, end: ColumnOrName, day: dt.date) -> Column:
    """Row valid on ``day``: both bounds inclusive, a NULL end is open."""
    d = F.lit(day)
    return (_col(start) <= d) & (_col(end).isNull() | (_col(end) >= d))


def text_to_int(c: ColumnOrName) -> Column:
    """Text to int: blank gives 0, junk gives NULL."""
    s = _col(c)
    return F.when(F.trim(s) == "", F.lit(0)).otherwise(s.try_cast("int"))


def text_to_date(c: ColumnOrName) -> Column:
    """Text to date: blank gives 1900-01-01, a valid ``yyyy-MM-dd`` its day, anything else NULL."""
    s = F.trim(_col(c))
    valid = F.when(s.rlike("^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), s.try_cast("date"))
    return F.when(s == "", F.lit(dt.date(1900, 1, 1))).otherwise(valid)
