"""Names and constants of the telemetry data model."""

from __future__ import annotations

# Default prefix of an event's ``body``; the type name follows it after a dot.
DEFAULT_EVENT_PREFIX = "code_assistant"

# Event type -> typed fact table it loads into.
EVENT_TABLES = {
    "api_request": "api_requests",
    "tool_decision": "tool_decisions",
    "tool_result": "tool_results",
    "user_prompt": "user_prompts",
    "api_error": "api_errors",
}

FACT_TABLES = tuple(EVENT_TABLES.values())
ALL_TABLES = ("employees", "sessions") + FACT_TABLES

# Attribute keys an event of each type must carry (presence only), in order.
REQUIRED_ATTRIBUTES = {
    "api_request": ["session.id", "user.id", "event.timestamp", "model",
                    "input_tokens", "output_tokens", "cost_usd", "duration_ms"],
    "tool_decision": ["session.id", "user.id", "event.timestamp",
                      "tool_name", "decision"],
    "tool_result": ["session.id", "user.id", "event.timestamp",
                    "tool_name", "success", "duration_ms"],
    "user_prompt": ["session.id", "user.id", "event.timestamp", "prompt_length"],
    "api_error": ["session.id", "user.id", "event.timestamp", "error"],
}

# Attributes that must hold a number whenever present, on any event type.
NUMERIC_ATTRIBUTES = ["input_tokens", "output_tokens", "cache_creation_tokens",
                      "cache_read_tokens", "duration_ms", "cost_usd",
                      "prompt_length", "attempt", "tool_result_size_bytes"]

# Numeric attributes whose negative values are not worth a warning.
NEGATIVE_ALLOWED = {"cost_usd"}

# Allowed values of the categorical attributes (case-sensitive).
CATEGORICAL_VALUES = {
    "decision": ["accept", "reject"],
    "success": ["true", "false"],
}

# Columns that must not be NULL for a row to be loaded into each table.
REQUIRED_COLUMNS = {
    "employees": ["email", "full_name", "practice", "level", "location"],
    "sessions": ["session_id", "user_id"],
    "api_requests": ["session_id", "user_id", "timestamp", "model",
                     "input_tokens", "output_tokens", "cost_usd", "duration_ms"],
    "tool_decisions": ["session_id", "user_id", "timestamp", "tool_name", "decision"],
    "tool_results": ["session_id", "user_id", "timestamp", "tool_name",
                     "success", "duration_ms"],
    "user_prompts": ["session_id", "user_id", "timestamp", "prompt_length"],
    "api_errors": ["session_id", "user_id", "timestamp"],
}

# Seniority levels in their natural order.
LEVEL_ORDER = ["L1", "L2", "L3", "L4", "L5", "L6", "L7", "L8", "L9", "L10"]

# Day names, Sunday first (day_of_week 0 = Sunday).
DAY_NAMES = ["Sunday", "Monday", "Tuesday", "Wednesday", "Thursday",
             "Friday", "Saturday"]

# Day names in the dashboard's order, Monday first.
WEEK_ORDER = ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday", "Saturday",
              "Sunday"]

# Percentiles reported by the percentile helpers, as fractions.
DEFAULT_PERCENTILES = [0.50, 0.75, 0.90, 0.95, 0.99]

# Largest employees table joined by broadcast (at about 200 bytes a row,
# some 50 MB); larger rosters shuffle.
MAX_BROADCAST_ROWS = 250_000


def body_of(event_type: str, prefix: str = DEFAULT_EVENT_PREFIX) -> str:
    """The ``body`` text of an event type under a prefix."""
    return f"{prefix}.{event_type}"
