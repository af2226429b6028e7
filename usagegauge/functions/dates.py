"""Calendar expressions on UTC timestamps (the session zone is UTC)."""

from __future__ import annotations

from pyspark.sql import Column, functions as F


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def utc_date(ts) -> Column:
    return F.to_date(_col(ts))


def utc_hour(ts) -> Column:
    return F.hour(_col(ts))


def day_of_week(ts) -> Column:
    """0 = Sunday ... 6 = Saturday."""
    return (F.dayofweek(_col(ts)) - 1).cast("int")


def week_start(ts) -> Column:
    """The Monday that starts the ISO week of the timestamp's UTC date."""
    return F.date_trunc("week", _col(ts)).cast("date")


def minutes_between(start, end) -> Column:
    """end - start in minutes, with fractions of seconds kept (microseconds)."""
    return (F.unix_micros(_col(end)) - F.unix_micros(_col(start))) / F.lit(60_000_000.0)
