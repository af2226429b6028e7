"""Shared measures, the date-range filter and the roster join."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, functions as F

from usagegauge.config import MAX_BROADCAST_ROWS




def total_tokens() -> Column:
    """Input plus output tokens; cache tokens never count."""
    return F.sum(F.col("input_tokens") + F.col("output_tokens")).cast("bigint")


def total_cost() -> Column:
    return F.sum("cost_usd").cast("double")


def request_count() -> Column:
    return F.count(F.lit(1)).cast("bigint")


def avg_latency() -> Column:
    return F.avg("duration_ms").cast("double")


def _as_date(value) -> dt.date | None:
    if value is None:
        return None
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def filter_date_range(df: DataFrame, start_date=None, end_date=None,
                      column: str = "timestamp") -> DataFrame:
    """Rows whose UTC date of ``column`` lies in ``[start_date, end_date]``.

    Both bounds are inclusive and optional.  The bounds become a half-open
    timestamp range (``>= start 00:00``, ``< end + 1 day 00:00``), which
    Parquet receives as pushed filters.  A table read from the warehouse also
    carries its ``event_date`` partition column (the UTC date of the same
    time column); the bounds then prune whole date folders as well.
    """
    start, end = _as_date(start_date), _as_date(end_date)
    ts = F.col(column)
    partitioned = "event_date" in df.columns
    if start is not None:
        df = df.filter(ts >= _utc_literal(dt.datetime.combine(start, dt.time())))
        if partitioned:
            df = df.filter(F.col("event_date") >= F.lit(start))
    if end is not None:
        upper = dt.datetime.combine(end + dt.timedelta(days=1), dt.time())
        df = df.filter(ts < _utc_literal(upper))
        if partitioned:
            df = df.filter(F.col("event_date") <= F.lit(end))
    return df


def _utc_literal(value: dt.datetime) -> Column:
    return F.lit(value.strftime("%Y-%m-%dT%H:%M:%SZ")).cast("timestamp")


_BROADCAST_DECISIONS: dict = {}


def roster_fits_broadcast(employees: DataFrame, max_rows: int = MAX_BROADCAST_ROWS) -> bool:
    """Whether the roster is small enough to broadcast (a bounded count).

    The count reads at most ``max_rows + 1`` rows, and its answer is kept
    for the lifetime of the DataFrame, so a batch of reports over the same
    roster runs it once.
    """
    key = (id(employees), max_rows)
    known = _BROADCAST_DECISIONS.get(key)
    if known is None or known[0] is not employees:
        known = (employees, employees.limit(max_rows + 1).count() <= max_rows)
        _BROADCAST_DECISIONS[key] = known
    return known[1]


def match_employees(facts: DataFrame, employees: DataFrame,
                    columns: tuple = ("full_name", "practice", "level", "location"),
                    max_broadcast_rows: int = MAX_BROADCAST_ROWS) -> DataFrame:
    """Left join of rows to the roster on exact e-mail equality.

    Adds ``emp_email`` (the roster's e-mail, NULL when unmatched) and the
    requested roster columns.  Callers join per-e-mail aggregates, not raw
    fact rows: partial aggregation shrinks a hot account to one row per
    task before any shuffle, and the join then meets one row per user (and
    report key).  The roster is broadcast only after a bounded count proves
    it small; a larger roster falls back to a shuffle join of those
    aggregates, which adaptive execution may still convert.
    """
    emp = employees.select(F.col("email").alias("emp_email"), *columns)
    if roster_fits_broadcast(employees, max_broadcast_rows):
        emp = F.broadcast(emp)
    return facts.join(emp, facts["email"] == emp["emp_email"], "left")


def usage_per_email(api_requests: DataFrame, *keys) -> DataFrame:
    """Per request e-mail (and ``keys``): summed tokens, cost and requests.

    The partial sums re-add exactly: ``total_tokens``, ``total_cost`` and
    ``request_count`` of a group are the sums of these columns over its rows.
    """
    return (api_requests.groupBy("email", *keys)
            .agg(total_tokens().alias("_tokens"), total_cost().alias("_cost"),
                 request_count().alias("_requests")))


def resum_usage() -> list:
    """Aggregates that combine :func:`usage_per_email` rows."""
    return [F.sum("_tokens").cast("bigint").alias("total_tokens"),
            F.sum("_cost").cast("double").alias("total_cost"),
            F.sum("_requests").cast("bigint").alias("request_count")]
