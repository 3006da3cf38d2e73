"""Calendar expressions, all in UTC and all built-in Spark functions.

Weeks start on Sunday, as the host's weekly statistics do; Spark's
``date_trunc('week')`` starts on Monday, so it is not used here.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: English weekday names, index 0 is Sunday and 6 is Saturday.
WEEKDAY_NAMES = ("Sunday", "Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday")

SECONDS_PER_WEEK = 7 * 24 * 3600


def as_col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def year_of(ts: Column | str) -> Column:
    """Calendar year of a timestamp as BIGINT."""
    return F.year(as_col(ts)).cast("bigint")


def year_month_label(ts: Column | str) -> Column:
    """``YYYY-MM`` of a timestamp's UTC date."""
    return F.date_format(F.to_date(as_col(ts)), "yyyy-MM")


def day_label(d: Column | str) -> Column:
    """``YYYY-MM-DD`` of a date or timestamp."""
    return F.date_format(as_col(d), "yyyy-MM-dd")


def weekday_index(ts: Column | str) -> Column:
    """0 for Sunday through 6 for Saturday, as BIGINT."""
    return (F.dayofweek(as_col(ts)) - 1).cast("bigint")


def week_start_date(ts: Column | str) -> Column:
    """The Sunday on or before the timestamp's UTC date."""
    d = F.to_date(as_col(ts))
    return F.date_sub(d, F.dayofweek(d) - 1)


def week_start_label(ts: Column | str) -> Column:
    """``YYYY-MM-DD`` of the Sunday that starts the timestamp's week."""
    return day_label(week_start_date(ts))


def epoch_day_label(epoch_seconds: Column | str) -> Column:
    """UTC calendar date of an epoch second as ``YYYY-MM-DD``."""
    return day_label(F.timestamp_seconds(as_col(epoch_seconds)))


def weekday_name(index: Column | str) -> Column:
    """Weekday name for an index 0..6 (Sunday first); null for any other value."""
    idx = as_col(index)
    names = F.array(*[F.lit(n) for n in WEEKDAY_NAMES])
    in_range = idx.between(0, 6)
    return F.when(in_range, F.get(names, idx.cast("int")))


def month_start(ts: Column | str) -> Column:
    """First day of the timestamp's UTC month, as a date."""
    return F.trunc(F.to_date(as_col(ts)), "month")
