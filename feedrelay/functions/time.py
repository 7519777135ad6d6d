"""Time arithmetic on timestamp_ntz values that does not depend on the session time zone.

The tables store local wall-clock times without zone. Differences and truncations are computed
on the wall-clock fields directly, so a session set to a zone with daylight-saving changes gives
the same results as one set to UTC.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def ntz(text: str) -> Column:
    """A timestamp_ntz literal from 'yyyy-MM-dd HH:mm:ss' text."""
    return F.to_timestamp_ntz(F.lit(text))


def micros_between(start: Column, end: Column) -> Column:
    return F.timestamp_diff("MICROSECOND", start, end)


def seconds_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(1e6)


def hours_between(start: Column, end: Column) -> Column:
    return micros_between(start, end) / F.lit(3.6e9)


def hour_start(ts: Column) -> Column:
    """The timestamp truncated to its hour."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def week_start(ts: Column) -> Column:
    """Monday of the timestamp's week, as a date."""
    return F.date_sub(F.to_date(ts), (F.dayofweek(ts) + 5) % 7)


def month_start(ts: Column) -> Column:
    """First day of the timestamp's month, as a date."""
    return F.trunc(F.to_date(ts), "month")
