"""Calendar arithmetic: strict date parsing, month boundaries and calendar attributes."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F



def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_iso_date(c: Column | str) -> Column:
    """Date text trimmed of spaces, if it is a real calendar date written
    ``yyyy-MM-dd``; anything else (``2024-02-30``, ``2025``, ``15/03/2024``) is NULL.

    The date cast also takes shorter and longer forms (``2024-5-1``, ``2024-05-1T``).
    With the length, the dashes and a digit at either end given, only the full form is
    left. That is several times cheaper than a pattern match or writing the date back.
    """
    t = F.trim(_col(c))
    shaped = (
        (F.length(t) == 10)
        & (F.substring(t, 5, 1) == F.lit("-"))
        & (F.substring(t, 8, 1) == F.lit("-"))
        & F.substring(t, 1, 1).between("0", "9")
        & F.substring(t, 10, 1).between("0", "9")
    )
    return F.when(shaped, t.try_cast("date"))


def parse_date(c: Column | str, formats: tuple[str, ...] = ("yyyy-MM-dd",)) -> Column:
    """Date text trimmed of spaces, read with the first of ``formats`` that fits
    it exactly; NULL when none does. ``yyyy-MM-dd`` alone takes the fast path
    of :func:`parse_iso_date`."""
    if tuple(formats) == ("yyyy-MM-dd",):
        return parse_iso_date(c)
    t = F.trim(_col(c))
    return F.coalesce(
        *[
            parse_iso_date(t) if fmt == "yyyy-MM-dd" else F.try_to_date(t, fmt)
            for fmt in formats
        ]
    )


def month_diff(start: Column | str, end: Column | str) -> Column:
    """Month boundaries crossed from ``start`` to ``end``:
    ``12 * (year(end) - year(start)) + month(end) - month(start)``.

    31 January to 1 February counts 1, unlike ``months_between``.
    """
    s, e = _col(start), _col(end)
    return (F.lit(12) * (F.year(e) - F.year(s)) + F.month(e) - F.month(s)).cast("int")


def calendar_attributes(d: Column | str) -> list[Column]:
    """Calendar columns of a date, in the calendar dimension's column order."""
    x = _col(d)
    quarter = F.quarter(x)
    return [
        F.year(x).alias("year"),
        quarter.alias("quarter_number"),
        F.concat(F.lit("Q"), quarter.cast("string")).alias("quarter_name"),
        F.month(x).alias("month_number"),
        F.date_format(x, "MMMM").alias("month_name"),
        F.date_format(x, "yyyy-MM").alias("year_month"),
        (F.year(x) * 100 + F.month(x)).alias("year_month_number"),
        F.dayofmonth(x).alias("day_number"),
        F.date_format(x, "EEEE").alias("day_name"),
        (F.weekday(x) + 1).alias("day_of_week_number"),
        F.weekofyear(x).alias("week_number"),
        (F.weekday(x) >= 5).alias("is_weekend"),
    ]


def timestamp_literal(ts: dt.datetime) -> Column:
    """A timestamp literal for a run stamp. A naive ``ts`` is taken as UTC, so the
    stamp does not depend on the time zone of the Python process."""
    if ts.tzinfo is None:
        ts = ts.replace(tzinfo=dt.timezone.utc)
    return F.lit(ts).cast("timestamp")
