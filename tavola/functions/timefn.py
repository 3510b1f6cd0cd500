"""Calendar arithmetic with explicit, time-zone-free semantics."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def minute_index(t: Column | str) -> Column:
    """Whole minutes since 1970-01-01 00:00 of a zone-less timestamp."""
    t = _col(t)
    return (
        F.datediff(F.to_date(t), F.lit("1970-01-01").cast("date")).cast("long") * 1440
        + F.hour(t).cast("long") * 60
        + F.minute(t).cast("long")
    )


def minute_boundaries(start: Column | str, end: Column | str) -> Column:
    """Minute boundaries crossed from ``start`` to ``end`` (both cut to the minute).

    10:00:59 to 10:01:00 is 1; negative when ``end`` is earlier.
    """
    return minute_index(end) - minute_index(start)


def weekday_name(t: Column | str) -> Column:
    """English full day name ('Monday' .. 'Sunday')."""
    return F.date_format(_col(t), "EEEE")


# Spark's dayofweek numbering: Sunday = 1 ... Saturday = 7.
DAY_NUMBERS = {"sunday": 1, "monday": 2, "tuesday": 3, "wednesday": 4, "thursday": 5, "friday": 6, "saturday": 7}


def week_number(d: Column | str, first_day: str = "friday") -> Column:
    """Week of the year where week 1 holds 1 January and weeks start on ``first_day``.

    The year is not part of the number: 2021-01-08 and 2024-01-05 are both week 2.
    """
    d = _col(d)
    jan1 = F.trunc(d, "year")
    offset = F.pmod(F.dayofweek(jan1) - F.lit(DAY_NUMBERS[first_day.lower()]), F.lit(7))
    return (F.floor((F.dayofyear(d) - 1 + offset) / 7) + 1).cast("int")
