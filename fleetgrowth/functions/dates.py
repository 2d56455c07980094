"""Calendar helpers for month-grained reports.

Bounds are computed as typed date literals whenever the anchor is known, so
the filter reaches the Parquet scan (and partition pruning) instead of
comparing formatted text.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_of_month(d: dt.date) -> dt.date:
    return d.replace(day=1)


def add_months(d: dt.date, months: int) -> dt.date:
    """``d`` moved by whole calendar months, clamped to the month's last day."""
    total = d.year * 12 + (d.month - 1) + months
    year, month = divmod(total, 12)
    month += 1
    for day in (d.day, 30, 29, 28):
        try:
            return dt.date(year, month, day)
        except ValueError:
            continue
    raise ValueError(d)


def trailing_start(as_of: dt.date | None, months: int = 3) -> Column:
    """First day of the month ``months - 1`` before ``as_of`` (today when None).

    With three months and an as-of date in November the period starts on the
    first of September; any day of November gives the same start.
    """
    if as_of is None:
        return F.trunc(F.add_months(F.current_date(), 1 - months), "month")
    return F.lit(first_of_month(add_months(as_of, 1 - months)))


def month_start(c: Column | str) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    col = F.col(c) if isinstance(c, str) else c
    return F.trunc(col.cast("date"), "month")


def month_text(c: Column | str) -> Column:
    """The month of a date as text ``yyyy-MM-01``."""
    return F.date_format(month_start(c), "yyyy-MM-01")


def timestamp_text(c: Column | str) -> Column:
    """A timestamp as text ``yyyy-MM-dd HH:mm:ss``."""
    col = F.col(c) if isinstance(c, str) else c
    return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
