"""Schemas of the seven typed tables and their column defaults."""

from __future__ import annotations

from pyspark.sql import types as T

S, L, D, B, TS = T.StringType(), T.LongType(), T.DoubleType(), T.BooleanType(), T.TimestampType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(n, t) for n, t in fields])


_COMMON = [("session_id", S), ("user_id", S), ("email", S), ("timestamp", TS)]

TABLE_SCHEMAS = {
    "employees": _schema(("email", S), ("full_name", S), ("practice", S), ("level", S),
                         ("location", S), ("created_at", TS)),
    "sessions": _schema(("session_id", S), ("user_id", S), ("email", S),
                        ("organization_id", S), ("terminal_type", S), ("os_type", S),
                        ("os_version", S), ("host_arch", S), ("host_name", S),
                        ("service_version", S), ("started_at", TS), ("ended_at", TS),
                        ("event_count", L)),
    "api_requests": _schema(*_COMMON, ("model", S), ("input_tokens", L), ("output_tokens", L),
                            ("cache_creation_tokens", L), ("cache_read_tokens", L),
                            ("cost_usd", D), ("duration_ms", L)),
    "tool_decisions": _schema(*_COMMON, ("tool_name", S), ("decision", S), ("source", S)),
    "tool_results": _schema(*_COMMON, ("tool_name", S), ("success", B), ("duration_ms", L),
                            ("decision_source", S), ("decision_type", S),
                            ("result_size_bytes", L)),
    "user_prompts": _schema(*_COMMON, ("prompt_length", L)),
    "api_errors": _schema(*_COMMON, ("model", S), ("error_message", S), ("status_code", S),
                          ("attempt", L), ("duration_ms", L)),
}

# Value a column takes when a write omits it (all others default to NULL).
COLUMN_DEFAULTS = {
    ("api_requests", "cache_creation_tokens"): 0,
    ("api_requests", "cache_read_tokens"): 0,
    ("sessions", "event_count"): 0,
}

# Time column of each table, used for date partitions and date filters.
TIME_COLUMNS = {
    "sessions": "started_at",
    "api_requests": "timestamp", "tool_decisions": "timestamp", "tool_results": "timestamp",
    "user_prompts": "timestamp", "api_errors": "timestamp",
}

# Mergeable state of a session: what its first event says, its time bounds and its events.
SESSION_STATE = _schema(
    ("session_id", S),
    ("first_rank", _schema(("untimed", B), ("t", TS), ("k0", S), ("k1", L), ("k2", T.IntegerType()))),
    ("first", T.StructType(TABLE_SCHEMAS["sessions"].fields[1:10])),
    ("started_at", TS), ("ended_at", TS), ("event_count", L))

_TEXTS = T.MapType(S, S)

# Whole events held back from the fact tables; ``counted`` if their session counts them.
QUARANTINE = _schema(
    ("line_id", L), ("item_pos", T.IntegerType()), ("file_path", S), ("log_event_id", S), ("kind", S),
    ("body", S), ("attributes", _TEXTS), ("scope", _TEXTS), ("resource", _TEXTS), ("errors", T.ArrayType(S)),
    ("warnings", T.ArrayType(S)), ("is_valid", B), ("event_time", TS), ("counted", B))

PARSE_ERRORS = _schema(("line_id", L), ("item_pos", T.IntegerType()), ("file_path", S), ("stage", S), ("raw", S))

# What tells further deliveries of an event: stored beside the fact rows, but no column of the typed tables.
_DELIVERY = (("log_event_id", S), ("content_hash", L))

FACT_FILES = {t: T.StructType([*TABLE_SCHEMAS[t].fields, *_schema(*_DELIVERY, ("event_date", T.DateType())).fields])
              for t in ("api_requests", "tool_decisions", "tool_results", "user_prompts", "api_errors")}

# Events that count in their session but have no fact row.
OTHER_EVENTS = _schema(("session_id", S), ("user_id", S), ("email", S), *_DELIVERY)
