"""Call durations stored as timestamp-shaped text, e.g. ``1900-01-01 02:05:30.000``.

Parsing reads fixed character positions (1-based): hours 12-13, minutes
15-16, seconds 18-19 and the fraction 21-23 divided by 1000.  Any part that
is missing or not a number makes the result NULL, so a duration without a
fraction is NULL and ``.5`` reads as 5 ms.  Formatting writes whole minutes
and the remaining seconds, each forced to two characters (left-padded with
``0`` or cut), joined by a colon: 67 s is ``01:7.`` and 7530 s is ``12:30``.
The clock form writes whole minutes and whole seconds zero-padded instead:
67 s is ``01:07`` and 7530 s is ``125:30``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _part(c: Column, pos: int, length: int) -> Column:
    return F.substring(c, pos, length).try_cast("int")


def duration_seconds(c: Column | str) -> Column:
    """Seconds encoded in a timestamp-shaped duration text, as a double."""
    col = F.col(c) if isinstance(c, str) else c
    hours = _part(col, 12, 2)
    minutes = _part(col, 15, 2)
    seconds = _part(col, 18, 2)
    fraction = _part(col, 21, 3)
    whole = hours * 3600 + minutes * 60 + seconds
    return (whole.cast("double") + fraction.cast("double") / F.lit(1000.0)).cast("double")


def duration_text(seconds: Column | str) -> Column:
    """Minutes and seconds text of a duration in seconds; NULL stays NULL."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    minutes = F.floor(s / F.lit(60.0)).cast("bigint").cast("string")
    rest = (s % F.lit(60.0)).cast("double").cast("string")
    text = F.concat(F.lpad(minutes, 2, "0"), F.lit(":"), F.lpad(rest, 2, "0"))
    return F.when(s.isNotNull(), text)


def duration_clock_text(seconds: Column | str) -> Column:
    """Whole minutes and whole seconds as ``MM:SS`` (minutes may run past two digits); NULL stays NULL."""
    s = F.col(seconds) if isinstance(seconds, str) else seconds
    minutes = F.floor(s / F.lit(60.0)).cast("bigint")
    rest = F.floor(s % F.lit(60.0)).cast("bigint")
    return F.when(s.isNotNull(), F.format_string("%02d:%02d", minutes, rest))
