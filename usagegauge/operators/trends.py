"""Trend, growth and distribution reports built from the series operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from usagegauge.config import DEFAULT_PERCENTILES
from usagegauge.functions.dates import utc_date, week_start
from usagegauge.operators.common import (
    avg_latency, match_employees, request_count, resum_usage, total_tokens,
    usage_per_email)
from usagegauge.operators.reports import timed_sessions
from usagegauge.operators.series import (
    approx_percentiles, detect_anomalies, growth_rate, moving_average, percentiles,
    ranked_percentiles)


def daily_cost_growth(daily: DataFrame) -> DataFrame:
    """Day-over-day growth of total cost over the rows of the daily report."""
    return (growth_rate(daily.select("date", "total_cost"), "total_cost", "date")
            .orderBy("date"))


def moving_average_daily_tokens(daily: DataFrame, window: int = 7) -> DataFrame:
    """Trailing ``window``-row mean of daily total tokens."""
    return (moving_average(daily.select("date", "total_tokens"), "total_tokens", "date",
                           window).orderBy("date"))


def daily_token_anomalies(daily: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Days whose total tokens lie beyond ``threshold`` sample deviations."""
    return (detect_anomalies(daily.select("date", "total_tokens"), "total_tokens", threshold)
            .orderBy("date"))


def tool_success_rates(tool_results: DataFrame) -> DataFrame:
    """Per tool: executions, success rate and mean duration."""
    return (tool_results.groupBy("tool_name")
            .agg(F.count(F.lit(1)).cast("bigint").alias("executions"),
                 F.avg(F.col("success").cast("double")).alias("success_rate"),
                 F.avg("duration_ms").cast("double").alias("avg_duration_ms"))
            .orderBy(F.desc("executions"), F.asc_nulls_last("tool_name")))


def weekly_cost_by_practice(api_requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Per practice and Monday-started week: cost, requests, tokens, growth."""
    per_email = usage_per_email(api_requests.withColumn("week_start", week_start("timestamp")),
                                "week_start")
    r = match_employees(per_email, employees, ("practice",))
    g = (r.groupBy("practice", "week_start").agg(*resum_usage())
         .select("practice", "week_start", "total_cost", "request_count", "total_tokens"))
    return (growth_rate(g, "total_cost", "week_start", keys=("practice",))
            .orderBy(F.asc_nulls_last("practice"), "week_start"))


def latency_trend_by_model(api_requests: DataFrame, window: int = 7) -> DataFrame:
    """Per model and date: requests, mean and p95 latency, moving mean latency."""
    g = (api_requests.groupBy("model", utc_date("timestamp").alias("date"))
         .agg(request_count().alias("request_count"), avg_latency().alias("avg_latency_ms"),
              F.percentile(F.col("duration_ms").cast("double"), 0.95).alias("p95_latency_ms")))
    return (moving_average(g, "avg_latency_ms", "date", window, keys=("model",),
                           name="moving_avg_latency_ms")
            .orderBy(F.asc_nulls_last("model"), "date"))


def error_rate_by_model(api_requests: DataFrame, api_errors: DataFrame) -> DataFrame:
    """Per model in either table: requests, errors and their ratio.

    Each side is aggregated first; the full outer join then meets one row
    per model and side.  A NULL model (errors only) is its own row.
    """
    req = api_requests.groupBy("model").agg(request_count().alias("request_count"))
    err = api_errors.groupBy("model").agg(F.count(F.lit(1)).cast("bigint").alias("error_count"))
    j = req.join(err, req["model"].eqNullSafe(err["model"]), "full")
    return (j.select(F.coalesce(req["model"], err["model"]).alias("model"),
                     F.coalesce("request_count", F.lit(0)).cast("bigint").alias("request_count"),
                     F.coalesce("error_count", F.lit(0)).cast("bigint").alias("error_count"))
            .withColumn("error_rate", F.try_divide(F.col("error_count").cast("double"),
                                                   F.nullif(F.col("request_count"), F.lit(0))))
            .orderBy(F.desc("error_count"), F.asc_nulls_last("model")))


def user_daily_tokens(api_requests: DataFrame) -> DataFrame:
    return (api_requests.groupBy("user_id", utc_date("timestamp").alias("date"))
            .agg(total_tokens().alias("total_tokens")))


def user_token_anomalies(api_requests: DataFrame, threshold: float = 2.5) -> DataFrame:
    """Each user's days whose tokens lie far from that user's own daily mean."""
    return (detect_anomalies(user_daily_tokens(api_requests), "total_tokens", threshold,
                             keys=("user_id",))
            .select("user_id", "date", "total_tokens", "z_score", "is_anomaly")
            .orderBy("user_id", "date"))


def model_daily_growth(api_requests: DataFrame) -> DataFrame:
    """Per model and date: tokens and growth over the model's preceding date."""
    g = (api_requests.groupBy("model", utc_date("timestamp").alias("date"))
         .agg(total_tokens().alias("total_tokens")))
    return (growth_rate(g, "total_tokens", "date", keys=("model",))
            .orderBy(F.asc_nulls_last("model"), "date"))


def latency_percentiles(api_requests: DataFrame, qs=DEFAULT_PERCENTILES) -> DataFrame:
    """Exact latency percentiles per model."""
    return (percentiles(api_requests, "duration_ms", qs, keys=("model",))
            .orderBy(F.asc_nulls_last("model")))


def session_duration_percentiles(sessions: DataFrame, qs=DEFAULT_PERCENTILES) -> DataFrame:
    """Exact percentiles of session minutes over sessions with both times.

    Minutes keep fractions of seconds, so nearly every session is its own
    value; the distributed selection keeps that out of a single task.
    """
    return ranked_percentiles(timed_sessions(sessions), "duration_minutes", qs,
                              count_name="session_count")


def prompt_length_percentiles(user_prompts: DataFrame, qs=DEFAULT_PERCENTILES) -> DataFrame:
    """Exact percentiles of prompt length."""
    return percentiles(user_prompts, "prompt_length", qs, count_name="prompt_count")


def approx_latency_percentiles(api_requests: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90, p99 latency per model with bounded rank error."""
    out = approx_percentiles(api_requests, "duration_ms", (0.5, 0.9, 0.99), keys=("model",),
                             accuracy=accuracy)
    return (out.select("model", "request_count",
                       *[F.col(c).cast("bigint").alias(c) for c in ("p50", "p90", "p99")])
            .orderBy(F.asc_nulls_last("model")))


def approx_daily_active_users(events_with_time: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per UTC date: exact event count, approximate distinct ``user_id``.

    Input rows carry ``event_time`` and ``user_id``.  HyperLogLog++ keeps a
    fixed-size sketch per date, merged map-side; ``rsd`` 0.01 keeps the
    estimate well within 5% of the exact count.
    """
    e = events_with_time.filter(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
    return (e.groupBy(utc_date("event_time").alias("date"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("event_count"),
                 F.approx_count_distinct("user_id", rsd).cast("bigint").alias("active_users"))
            .orderBy("date"))


def weekly_adoption_by_practice(api_requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Adoption curve: per practice and Monday-started week, request e-mails
    active that week, those active for the first time, and the running total.

    Users are request e-mails (NULL e-mails are not users); the practice is
    the matched employee's (NULL when unmatched).  The data is reduced to
    distinct (e-mail, week) pairs before any join.
    """
    weeks = (api_requests.filter(F.col("email").isNotNull())
             .select("email", week_start("timestamp").alias("week_start")).distinct())
    first = weeks.groupBy("email").agg(F.min("week_start").alias("_first"))
    matched = match_employees(weeks.join(first, "email"), employees, ("practice",))
    g = (matched.groupBy("practice", "week_start")
         .agg(F.count(F.lit(1)).cast("bigint").alias("active_users"),
              F.count_if(F.col("week_start") == F.col("_first")).cast("bigint")
              .alias("new_users")))
    w = (Window.partitionBy("practice").orderBy("week_start")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (g.withColumn("cumulative_users", F.sum("new_users").over(w).cast("bigint"))
            .orderBy(F.asc_nulls_last("practice"), "week_start"))
