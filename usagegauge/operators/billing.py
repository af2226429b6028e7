"""Charges for API requests, each counted once however often it was delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from usagegauge.operators.common import match_employees
from usagegauge.operators.series import running_sum
from usagegauge.schemas import TABLE_SCHEMAS


def with_deliveries(requests: DataFrame) -> DataFrame:
    """One row per distinct request, with ``requests`` to charge and ``repeats`` to leave out.

    ``requests`` holds the columns of the ``api_requests`` table and
    ``log_event_id``.  Rows equal in all of them are deliveries of one request;
    a row without a log event id is always a request of its own.
    """
    columns = [*TABLE_SCHEMAS["api_requests"].fieldNames(), "log_event_id"]
    charged = F.when(F.col("log_event_id").isNull(), F.col("_n")).otherwise(F.lit(1))
    return (requests.groupBy(*columns).agg(F.count(F.lit(1)).alias("_n"))
            .withColumn("requests", charged).withColumn("repeats", F.col("_n") - charged).drop("_n"))


def monthly_chargeback(requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Bill per practice and month, and what repeated deliveries would have added."""
    once, again = F.col("requests"), F.col("repeats")
    measures = {
        "request_count": once, "total_tokens": (F.col("input_tokens") + F.col("output_tokens")) * once,
        "total_cost": F.col("cost_usd") * once, "repeat_count": again, "repeat_cost": F.col("cost_usd") * again}
    per_email = (with_deliveries(requests).withColumn("month", F.trunc("timestamp", "month"))
                 .groupBy("month", "email").agg(*[F.sum(v).alias(c) for c, v in measures.items()]))
    return (match_employees(per_email, employees, ("practice",)).groupBy("month", "practice")
            .agg(*[F.sum(c).alias(c) for c in measures]))


def budget_crossings(spending: DataFrame, daily_budget: float) -> DataFrame:
    """Per user and date, when the day's cost first passed the budget (NULL: never), and its total.

    ``spending`` has ``user_id, date, timestamp, cost_usd``.  Sums are compared to
    nine decimals, so the order in which costs are added makes no difference.
    """
    at_once = (spending.groupBy("user_id", "date", "timestamp").agg(F.sum("cost_usd").alias("cost_usd"))
               .withColumn("_at", F.unix_micros("timestamp")))
    so_far = running_sum(at_once, "cost_usd", "_at", ("user_id", "date"), 3_600_000_000, "_so_far")
    return so_far.groupBy("user_id", "date").agg(
        F.min(F.when(F.round("_so_far", 9) > daily_budget, F.col("timestamp"))).alias("crossed_at"),
        F.sum("cost_usd").alias("total_cost"))
