"""All dashboard reports, computed from a warehouse and stored in it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from usagegauge.operators import reports as R
from usagegauge.plans.pipeline import TelemetryTables
from usagegauge.plans.warehouse import Warehouse

# Users listed by the report of the heaviest users.
TOP_USERS = 15

# The column that counts a report's items, where it is not request_count.
ITEM_COLUMNS = {"overview_metrics": "total_requests", "tool_usage_summary": "total_executions",
                "tool_usage_by_practice": "usage_count", "error_summary": "error_count"}


def dashboard_reports(t: TelemetryTables, start_date=None, end_date=None) -> dict:
    """The fifteen reports of the dashboard by name, limited to a date range if given."""
    span = (start_date, end_date)
    return {
        "overview_metrics": R.overview_metrics(t.api_requests, *span),
        "daily_token_usage": R.daily_token_usage(t.api_requests, *span),
        "tokens_by_practice": R.tokens_by_practice(t.api_requests, t.employees, *span),
        "tokens_by_model": R.tokens_by_model(t.api_requests, *span),
        "hourly_usage_pattern": R.hourly_usage_pattern(t.api_requests, *span),
        "weekday_usage_pattern": R.weekday_usage_pattern(t.api_requests, *span),
        "usage_heatmap": R.usage_heatmap(t.api_requests, *span),
        "tokens_by_level": R.tokens_by_level(t.api_requests, t.employees, *span),
        "tokens_by_location": R.tokens_by_location(t.api_requests, t.employees, *span),
        "top_users_by_tokens": R.top_users_by_tokens(t.api_requests, t.employees, TOP_USERS, *span),
        "tool_usage_summary": R.tool_usage_summary(t.tool_decisions, t.tool_results, *span),
        "tool_usage_by_practice": R.tool_usage_by_practice(t.tool_results, t.employees, *span),
        "token_efficiency": R.token_efficiency(t.api_requests, *span),
        "error_summary": R.error_summary(t.api_errors, *span),
        "error_rate_by_day": R.error_rate_by_day(t.api_requests, t.api_errors, *span),
    }


def refresh_dashboard(warehouse: Warehouse, start_date=None, end_date=None) -> DataFrame:
    """Replaces every stored report; returns their rows and counted items.

    All reports read one state of the tables and become visible together.  With
    a date range, only the days in it are read.
    """
    reports = dashboard_reports(warehouse.tables(), start_date, end_date)
    warehouse.store_reports(reports)
    return reduce(DataFrame.unionByName, [
        warehouse.read_report(name).agg(
            F.count(F.lit(1)).cast("bigint").alias("row_count"),
            F.coalesce(F.sum(ITEM_COLUMNS.get(name, "request_count")), F.lit(0)).cast("bigint").alias("item_count"))
        .select(F.lit(name).alias("report"), "row_count", "item_count") for name in reports])
