"""Routing of passed events and projection into typed rows.

All projections are map lookups and casts on one row, so they are narrow
and run inside whole-stage code generation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, functions as F

from usagegauge.config import (
    DEFAULT_EVENT_PREFIX, EVENT_TABLES, REQUIRED_COLUMNS, body_of)
from usagegauge.functions.numbers import finite_number, whole_number
from usagegauge.functions.timestamps import parse_event_time

KEY_COLUMNS = ["line_id", "item_pos"]
COMMON_COLUMNS = ["session_id", "user_id", "email", "timestamp"]


def _attr(key: str) -> Column:
    return F.col("attributes")[key]


def _res(key: str) -> Column:
    return F.col("resource")[key]


def _has(key: str) -> Column:
    return F.map_contains_key(F.col("attributes"), F.lit(key))


def whole_or_default(key: str, default: int) -> Column:
    """Whole number of an attribute; ``default`` when absent, NULL when not one."""
    return F.when(~_has(key), F.lit(default).cast("bigint")).otherwise(whole_number(_attr(key)))


def event_time() -> Column:
    return parse_event_time(_attr("event.timestamp"))


def parse_event_times(events: DataFrame) -> DataFrame:
    """Events holding ``event.timestamp``: ``raw`` text and UTC ``event_time``."""
    return (events.filter(_has("event.timestamp"))
            .select("line_id", "item_pos", _attr("event.timestamp").alias("raw"),
                    event_time().alias("event_time")))


def target_table(prefix: str = DEFAULT_EVENT_PREFIX) -> Column:
    """Fact table of the event's exact body, NULL for any other body."""
    expr = None
    for event_type, table in EVENT_TABLES.items():
        cond = F.col("body") == F.lit(body_of(event_type, prefix))
        expr = F.when(cond, F.lit(table)) if expr is None else expr.when(cond, F.lit(table))
    return expr


def route_events(passed: DataFrame, prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    """``line_id, item_pos, body, target`` for every passed event."""
    return passed.select("line_id", "item_pos", "body", target_table(prefix).alias("target"))


def _common() -> list:
    return [("session_id", _attr("session.id")), ("user_id", _attr("user.id")),
            ("email", _attr("user.email")), ("timestamp", event_time())]


def _typed(table: str) -> list:
    """``(column, expression)`` pairs of a fact table's own columns."""
    if table == "api_requests":
        return [("model", _attr("model")),
                ("input_tokens", whole_or_default("input_tokens", 0)),
                ("output_tokens", whole_or_default("output_tokens", 0)),
                ("cache_creation_tokens", whole_or_default("cache_creation_tokens", 0)),
                ("cache_read_tokens", whole_or_default("cache_read_tokens", 0)),
                ("cost_usd", F.when(~_has("cost_usd"), F.lit(0.0)).otherwise(
                    finite_number(_attr("cost_usd")))),
                ("duration_ms", whole_or_default("duration_ms", 0))]
    if table == "tool_decisions":
        return [("tool_name", _attr("tool_name")), ("decision", _attr("decision")),
                ("source", _attr("source"))]
    if table == "tool_results":
        size = _attr("tool_result_size_bytes")
        return [("tool_name", _attr("tool_name")),
                ("success", F.coalesce(F.lower(_attr("success")) == F.lit("true"),
                                       F.lit(False))),
                ("duration_ms", whole_or_default("duration_ms", 0)),
                ("decision_source", _attr("decision_source")),
                ("decision_type", _attr("decision_type")),
                ("result_size_bytes", F.when(size.isNull() | (size == ""),
                                             F.lit(None).cast("bigint"))
                 .otherwise(whole_number(size)))]
    if table == "user_prompts":
        return [("prompt_length", whole_or_default("prompt_length", 0))]
    if table == "api_errors":
        return [("model", _attr("model")), ("error_message", _attr("error")),
                ("status_code", _attr("status_code")),
                ("attempt", whole_or_default("attempt", 1)),
                ("duration_ms", whole_or_default("duration_ms", 0))]
    raise ValueError(f"unknown fact table {table!r}")


def typed_columns(table: str) -> dict:
    """Column name -> typed expression of one fact table, over an event row."""
    return dict(_common() + _typed(table))


_TABLE_TYPES = {table: event_type for event_type, table in EVENT_TABLES.items()}


def extract_rows(passed: DataFrame, table: str, prefix: str = DEFAULT_EVENT_PREFIX,
                 keys: list | None = None) -> DataFrame:
    """Typed rows of one fact table from the passed events of its type.

    ``keys`` are carried in front (default ``line_id, item_pos``).  Rows with
    NULL in a required column are kept; :func:`loadable` separates them.
    """
    keys = KEY_COLUMNS if keys is None else keys
    body = body_of(_TABLE_TYPES[table], prefix)
    return (passed.filter(F.col("body") == F.lit(body))
            .select(*keys, *[e.alias(c) for c, e in typed_columns(table).items()]))


def required_null(table: str) -> Column:
    """True when a column the table requires is NULL."""
    return reduce(lambda a, b: a | b, [F.col(c).isNull() for c in REQUIRED_COLUMNS[table]])


def loadable(rows: DataFrame, table: str) -> DataFrame:
    """Rows that satisfy the table's NOT NULL columns."""
    return rows.filter(~required_null(table))


def not_loadable(rows: DataFrame, table: str) -> DataFrame:
    return rows.filter(required_null(table))


def extract_session_info(passed: DataFrame, keys: list | None = None) -> DataFrame:
    """Session descriptors of every passed event (all types)."""
    keys = KEY_COLUMNS if keys is None else keys
    return passed.select(
        *keys,
        _attr("session.id").alias("session_id"), _attr("user.id").alias("user_id"),
        _attr("user.email").alias("email"),
        _attr("organization.id").alias("organization_id"),
        _attr("terminal.type").alias("terminal_type"),
        _res("os.type").alias("os_type"), _res("os.version").alias("os_version"),
        _res("host.arch").alias("host_arch"), _res("host.name").alias("host_name"),
        _res("service.version").alias("service_version"))


def not_loadable_event(prefix: str = DEFAULT_EVENT_PREFIX) -> Column:
    """Whether an event belongs to a fact table but lacks a value its rows require."""
    found = F.lit(False)
    for table, event_type in _TABLE_TYPES.items():
        typed = typed_columns(table)
        lacks = reduce(lambda a, b: a | b, [typed[c].isNull() for c in REQUIRED_COLUMNS[table]])
        found = F.when(F.col("body") == F.lit(body_of(event_type, prefix)), lacks).otherwise(found)
    return found
