"""DuckDB statements of what the jobs return, kept as an independent test.

Each job in :mod:`usagegauge.plans.jobs` whose result can be stated exactly
has a statement here, written from the job's definition rather than from its
Spark code: decoding with DuckDB's JSON functions, validation with regular
expressions and list functions, reports as plain SQL.  The tests run both
over the same tables and compare the rows.

A statement is three parts from ``sql/``: the source (``log_events.sql`` over
the view ``log_lines``, or ``bus_events.sql`` over ``bus_messages``), the
shared validation and typed tables (``typed_tables.sql``, which also reads
``staff_roster``), and the query's own file.  Jobs with parameters are stated
at their defaults (``filter_date_range`` at 2026-02-01 to 2026-02-28,
``adhoc_sql`` with its daily users and cost question from 2026-01-01).
"""

from __future__ import annotations

from functools import lru_cache
from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Job name -> (source, file of its final query).
STATEMENTS = {
    "scan_log_batches": ("log_events", "scan_log_batches"),
    "explode_log_events": ("log_events", "explode_log_events"),
    "decode_messages": ("log_events", "decode_messages"),
    "parse_event_time": ("log_events", "parse_event_time"),
    "route_events": ("log_events", "route_events"),
    "event_type_distribution": ("log_events", "event_type_distribution"),
    "parse_report": ("log_events", "parse_report"),
    "parse_error_list": ("log_events", "parse_error_list"),
    "extract_session_info": ("log_events", "extract_session_info"),
    "build_sessions": ("log_events", "build_sessions"),
    "extract_api_requests": ("log_events", "extract_api_requests"),
    "extract_tool_decisions": ("log_events", "extract_tool_decisions"),
    "extract_tool_results": ("log_events", "extract_tool_results"),
    "extract_user_prompts": ("log_events", "extract_user_prompts"),
    "extract_api_errors": ("log_events", "extract_api_errors"),
    "check_required_fields": ("log_events", "check_required_fields"),
    "check_timestamp_format": ("log_events", "check_timestamp_format"),
    "check_numeric_fields": ("log_events", "check_numeric_fields"),
    "check_categorical_fields": ("log_events", "check_categorical_fields"),
    "validate_events": ("log_events", "validate_events"),
    "validation_summary": ("log_events", "validation_summary"),
    "validation_errors_by_type": ("log_events", "validation_errors_by_type"),
    "check_constraints": ("log_events", "check_constraints"),
    "match_users_to_roster": ("log_events", "match_users_to_roster"),
    "usage_seasonality": ("log_events", "usage_seasonality"),
    "retention_by_cohort": ("log_events", "retention_by_cohort"),
    "prompt_turns": ("log_events", "prompt_turns"),
    "prompt_to_request_latency": ("log_events", "prompt_to_request_latency"),
    "monthly_chargeback": ("log_events", "monthly_chargeback"),
    "peak_concurrent_requests": ("log_events", "peak_concurrent_requests"),
    "ingest_telemetry": ("log_events", "loaded_table_counts"),
    "ingest_incremental": ("log_events", "loaded_table_counts"),
    "table_stats": ("log_events", "loaded_table_counts"),
    "write_table": ("log_events", "write_table"),
    "stream_ingest_events": ("bus_events", "stream_table_counts"),
    "stream_session_upsert": ("bus_events", "build_sessions"),
    "stream_daily_usage": ("bus_events", "stream_daily_usage"),
    "stream_cost_alerts": ("bus_events", "stream_cost_alerts"),
    "compact_tables": ("bus_events", "compact_tables"),
    "filter_date_range": ("log_events", "filter_date_range"),
    "overview_metrics": ("log_events", "overview_metrics"),
    "tokens_by_practice": ("log_events", "tokens_by_practice"),
    "tokens_by_level": ("log_events", "tokens_by_level"),
    "tokens_by_location": ("log_events", "tokens_by_location"),
    "tokens_by_model": ("log_events", "tokens_by_model"),
    "daily_token_usage": ("log_events", "daily_token_usage"),
    "hourly_usage_pattern": ("log_events", "hourly_usage_pattern"),
    "weekday_usage_pattern": ("log_events", "weekday_usage_pattern"),
    "usage_heatmap": ("log_events", "usage_heatmap"),
    "session_statistics": ("log_events", "session_statistics"),
    "sessions_per_user": ("log_events", "sessions_per_user"),
    "tool_usage_summary": ("log_events", "tool_usage_summary"),
    "tool_usage_by_practice": ("log_events", "tool_usage_by_practice"),
    "top_users_by_tokens": ("log_events", "top_users_by_tokens"),
    "top_users_by_cost": ("log_events", "top_users_by_cost"),
    "token_efficiency": ("log_events", "token_efficiency"),
    "error_summary": ("log_events", "error_summary"),
    "error_rate_by_day": ("log_events", "error_rate_by_day"),
    "date_range": ("log_events", "date_range"),
    "adhoc_sql": ("log_events", "daily_users_and_cost"),
    "token_metrics": ("log_events", "token_metrics"),
    "session_metrics": ("log_events", "session_metrics"),
    "tool_metrics": ("log_events", "tool_metrics"),
    "latency_percentiles": ("log_events", "latency_percentiles"),
    "daily_cost_growth": ("log_events", "daily_cost_growth"),
    "moving_average_daily_tokens": ("log_events", "moving_average_daily_tokens"),
    "daily_token_anomalies": ("log_events", "daily_token_anomalies"),
    "trailing_days": ("log_events", "trailing_days"),
    "heatmap_pivot": ("log_events", "heatmap_pivot"),
    "ordinal_order": ("log_events", "ordinal_order"),
    "token_share_by_practice": ("log_events", "token_share_by_practice"),
    "practice_tool_rollup": ("log_events", "practice_tool_rollup"),
    "top_tools": ("log_events", "top_tools"),
    "tool_success_rates": ("log_events", "tool_success_rates"),
    "weekly_cost_by_practice": ("log_events", "weekly_cost_by_practice"),
    "latency_trend_by_model": ("log_events", "latency_trend_by_model"),
    "error_rate_by_model": ("log_events", "error_rate_by_model"),
    "user_token_anomalies": ("log_events", "user_token_anomalies"),
    "model_daily_growth": ("log_events", "model_daily_growth"),
    "session_duration_percentiles": ("log_events", "session_duration_percentiles"),
    "prompt_length_percentiles": ("log_events", "prompt_length_percentiles"),
    "weekday_usage_ordered": ("log_events", "weekday_usage_ordered"),
    "error_retry_profile": ("log_events", "error_retry_profile"),
    "cache_token_share": ("log_events", "cache_token_share"),
    "session_length_by_practice": ("log_events", "session_length_by_practice"),
    "tool_rejections_by_source": ("log_events", "tool_rejections_by_source"),
    "weekly_adoption_by_practice": ("log_events", "weekly_adoption_by_practice"),
}

# Approximate jobs have no fixed result; these exact statements give what
# their bounds are checked against: the latency values per model, and the
# exact event and distinct user counts per day.
EXACT_COUNTERPARTS = {
    "approx_latency_percentiles": ("log_events", "latency_values"),
    "approx_daily_active_users": ("log_events", "exact_daily_active_users"),
}


@lru_cache(maxsize=None)
def _part(name: str) -> str:
    return (SQL_DIR / f"{name}.sql").read_text()


def _strip_comments(text: str) -> str:
    lines = text.splitlines()
    while lines and (not lines[0].strip() or lines[0].lstrip().startswith("--")):
        lines.pop(0)
    return "\n".join(lines)


def statement(name: str) -> str:
    """The full DuckDB statement of a job (raw tables as views by name)."""
    source, final = STATEMENTS[name] if name in STATEMENTS else EXACT_COUNTERPARTS[name]
    head = _part(source).rstrip() + "\n" + _part("typed_tables").rstrip()
    tail = _strip_comments(_part(final))
    if tail[:4].upper() == "WITH":
        return head + "\n," + tail[4:]
    return head + "\n" + tail
