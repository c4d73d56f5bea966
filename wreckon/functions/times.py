"""Expressions for wall-clock timestamps. All are timezone-naive, so the session time zone cannot affect results."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_NAMES = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Inclusive hour range of each time-of-day bucket; all other hours are night.
DAY_PARTS = {"Morning": (6, 11), "Afternoon": (12, 16), "Evening": (17, 20)}
NIGHT = "Night"

_TIMESTAMP_PATTERN = r"\A(?!0000)\d\d\d\d-\d\d-\d\d \d\d:\d\d:\d\d(?:\.\d{1,9})?\z"


def parse_time(text: Column) -> Column:
    """Parse a ``YYYY-MM-DD HH:MM:SS[.fraction]`` timestamp; return null for anything else.

    Spark's cast rejects invalid dates but accepts many looser formats, hence the regex check.
    """
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def day_name(timestamp: Column) -> Column:
    """Return the full English name of the weekday."""
    return F.get(F.lit(list(DAY_NAMES)), F.weekday(timestamp))


def is_weekend(timestamp: Column) -> Column:
    """Return 1 for Saturday and Sunday, and 0 for other days or a null timestamp."""
    return F.when(F.weekday(timestamp) >= DAY_NAMES.index("Saturday"), 1).otherwise(0)


def time_of_day(hour: Column) -> Column:
    """Map an hour to its time-of-day bucket; a null hour maps to night."""
    buckets = [
        F.when(hour.between(first, last), name)
        for name, (first, last) in DAY_PARTS.items()
    ]
    return F.coalesce(*buckets, F.lit(NIGHT))


def minutes_between(start: Column, end: Column) -> Column:
    """Return the signed, fractional wall-clock minutes from ``start`` to ``end``."""
    return (end - start).cast("decimal(18,6)").cast("double") / 60


def duration_minutes(start: Column, end: Column) -> Column:
    """Return the minutes from ``start`` to ``end``, clamping negative values to 0; null if either is null."""
    return F.when(end < start, 0.0).otherwise(minutes_between(start, end))
