"""Time axis expressions: UTC days, 'days since' numbers, the 365-day model calendar.

Days are computed from the absolute microsecond count of a timestamp, so the result
does not depend on the session time zone.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from nunatak.functions.cols import as_col

_MICROS_PER_DAY = 86_400_000_000

# Days before each month in a year of 365 days (January .. December).
DAYS_BEFORE_MONTH_365 = [0, 31, 59, 90, 120, 151, 181, 212, 243, 273, 304, 334]


def utc_day(ts) -> Column:
    """Calendar date (UTC) of a timestamp."""
    days = F.floor(F.unix_micros(as_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int")
    return F.date_from_unix_date(days)


def utc_midnight(day: dt.date | str) -> Column:
    """Timestamp literal of 00:00 UTC on ``day``; comparisons with it push down to Parquet."""
    d = dt.date.fromisoformat(day) if isinstance(day, str) else day
    micros = (d - dt.date(1970, 1, 1)).days * _MICROS_PER_DAY
    return F.timestamp_micros(F.lit(micros))


def to_date_lit(day: dt.date | str) -> Column:
    d = day.isoformat() if isinstance(day, dt.date) else day
    return F.to_date(F.lit(d))


def days_since(day, ref: str) -> Column:
    """Ordinary (Gregorian) day count from ``ref`` to ``day``."""
    return F.datediff(as_col(day), to_date_lit(ref))


def from_days_since(n, ref: str) -> Column:
    """Date ``n`` days after ``ref``."""
    return F.date_add(to_date_lit(ref), as_col(n).cast("int"))


def parse_days_since_units(units) -> Column:
    """Reference date of a CF units text such as 'days since 1980-1-1'."""
    u = F.trim(as_col(units))
    ymd = F.split(F.split(u, " ").getItem(2), "-")
    return F.make_date(ymd.getItem(0).cast("int"), ymd.getItem(1).cast("int"), F.substring(ymd.getItem(2), 1, 2).cast("int"))


def _cum_days() -> Column:
    return F.array(*[F.lit(v) for v in DAYS_BEFORE_MONTH_365])


def encode_365_day(day, ref_year: int = 1980) -> Column:
    """Day number of ``day`` in the 365-day calendar counted from 1 January ``ref_year``.

    29 February has no number in that calendar and gives null.
    """
    d = as_col(day)
    num = (
        F.lit(365) * (F.year(d) - F.lit(ref_year))
        + F.element_at(_cum_days(), F.month(d))
        + F.dayofmonth(d)
        - F.lit(1)
    )
    leap_day = (F.month(d) == 2) & (F.dayofmonth(d) == 29)
    return F.when(leap_day, F.lit(None).cast("int")).otherwise(num.cast("int"))


def decode_365_day(n, ref_year: int = 1980) -> Column:
    """Date of 365-day number ``n`` counted from 1 January ``ref_year``."""
    x = as_col(n).cast("int")
    year = F.floor(x / F.lit(365)).cast("int") + F.lit(ref_year)
    doy = x - (year - F.lit(ref_year)) * F.lit(365)
    month = F.size(F.filter(_cum_days(), lambda c: c <= doy))
    dom = doy - F.element_at(_cum_days(), month) + F.lit(1)
    return F.make_date(year, month, dom)


def two_digit_year(code, pivot: int = 50) -> Column:
    """Four-digit year of a two-digit code: above ``pivot`` is 19xx, else 20xx."""
    yy = F.trim(as_col(code)).cast("int")
    return F.when(yy > F.lit(pivot), F.lit(1900) + yy).otherwise(F.lit(2000) + yy).cast("int")


def first_of_year(year) -> Column:
    return F.make_date(as_col(year).cast("int"), F.lit(1), F.lit(1))
