"""Usage reports over the typed tables.

Each report is a lazy plan: pruned scan -> optional date filter -> (broadcast
roster join) -> partial aggregate -> shuffle on the group key -> final
aggregate -> sort.  Groups are few (models, practices, days, tools), so the
sorts run on small aggregates.  Optional ``start_date`` / ``end_date`` bound
the UTC date of the report's time column, both inclusive.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from usagegauge.config import DAY_NAMES
from usagegauge.functions.dates import day_of_week, minutes_between, utc_date, utc_hour
from usagegauge.operators.common import (
    avg_latency, filter_date_range, match_employees, request_count, resum_usage, total_cost,
    total_tokens, usage_per_email)


def _zero_if_null(df: DataFrame, columns: dict) -> DataFrame:
    """Casts and zero-fills the one-row result of a global aggregate."""
    return df.select(*[F.coalesce(F.col(c), F.lit(0)).cast(t).alias(c)
                       for c, t in columns.items()])


def overview_metrics(api_requests: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Headline totals: requests, tokens, cost, latency, users, sessions."""
    r = filter_date_range(api_requests, start_date, end_date)
    agg = r.agg(request_count().alias("total_requests"),
                total_tokens().alias("total_tokens"),
                F.sum("input_tokens").alias("total_input_tokens"),
                F.sum("output_tokens").alias("total_output_tokens"),
                total_cost().alias("total_cost_usd"),
                avg_latency().alias("avg_latency_ms"),
                F.count_distinct("user_id").alias("unique_users"),
                F.count_distinct("session_id").alias("unique_sessions"))
    return _zero_if_null(agg, {
        "total_requests": "bigint", "total_tokens": "bigint",
        "total_input_tokens": "bigint", "total_output_tokens": "bigint",
        "total_cost_usd": "double", "avg_latency_ms": "double",
        "unique_users": "bigint", "unique_sessions": "bigint"})


def tokens_by_practice(api_requests: DataFrame, employees: DataFrame,
                       start_date=None, end_date=None) -> DataFrame:
    """Tokens, cost and requests per practice (unmatched requests: NULL)."""
    per_email = usage_per_email(filter_date_range(api_requests, start_date, end_date))
    r = match_employees(per_email, employees, ("practice",))
    return (r.groupBy("practice")
            .agg(*resum_usage())
            .withColumn("avg_tokens_per_request",
                        F.col("total_tokens") / F.col("request_count"))
            .orderBy(F.desc("total_tokens"), F.asc_nulls_last("practice")))


def model_mix_by_practice(api_requests: DataFrame, employees: DataFrame,
                          start_date=None, end_date=None) -> DataFrame:
    """Each model's share of a practice's requests and tokens (unmatched requests: NULL).

    A practice has few models, so its totals come from a window over the
    aggregated rows.
    """
    per_email = usage_per_email(filter_date_range(api_requests, start_date, end_date), "model")
    mix = (match_employees(per_email, employees, ("practice",)).groupBy("practice", "model")
           .agg(*resum_usage()))
    whole = Window.partitionBy("practice")
    tokens = F.sum("total_tokens").over(whole)
    return mix.select(
        "practice", "model", "request_count", "total_tokens",
        (F.col("request_count") / F.sum("request_count").over(whole)).alias("request_share"),
        F.when(tokens != 0, F.col("total_tokens") / tokens).alias("token_share"))


def _by_roster_column(api_requests, employees, column, start_date, end_date):
    # One pre-aggregated row per request e-mail, so counting the non-NULL
    # e-mails of a group counts its distinct request e-mails.
    per_email = usage_per_email(filter_date_range(api_requests, start_date, end_date))
    r = match_employees(per_email, employees, (column,))
    return r.groupBy(column).agg(
        *resum_usage(), F.count("email").cast("bigint").alias("user_count"))


def tokens_by_level(api_requests: DataFrame, employees: DataFrame,
                    start_date=None, end_date=None) -> DataFrame:
    """Per level: tokens, cost, requests, distinct request e-mails; level as text."""
    return (_by_roster_column(api_requests, employees, "level", start_date, end_date)
            .orderBy(F.asc_nulls_last("level")))


def tokens_by_location(api_requests: DataFrame, employees: DataFrame,
                       start_date=None, end_date=None) -> DataFrame:
    """Per location: tokens, cost, requests, distinct request e-mails."""
    return (_by_roster_column(api_requests, employees, "location", start_date, end_date)
            .orderBy(F.desc("total_tokens"), F.asc_nulls_last("location")))


def tokens_by_model(api_requests: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Per model text: token sums, cost, requests, mean latency."""
    r = filter_date_range(api_requests, start_date, end_date)
    return (r.groupBy("model")
            .agg(F.sum("input_tokens").cast("bigint").alias("input_tokens"),
                 F.sum("output_tokens").cast("bigint").alias("output_tokens"),
                 total_tokens().alias("total_tokens"), total_cost().alias("total_cost"),
                 request_count().alias("request_count"), avg_latency().alias("avg_latency_ms"))
            .orderBy(F.desc("total_tokens"), F.asc_nulls_last("model")))


def daily_token_usage(api_requests: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Per UTC date with requests: tokens, cost, requests, users, latency."""
    r = filter_date_range(api_requests, start_date, end_date)
    return (r.groupBy(utc_date("timestamp").alias("date"))
            .agg(F.sum("input_tokens").cast("bigint").alias("input_tokens"),
                 F.sum("output_tokens").cast("bigint").alias("output_tokens"),
                 total_tokens().alias("total_tokens"), total_cost().alias("total_cost"),
                 request_count().alias("request_count"),
                 F.count_distinct("user_id").cast("bigint").alias("active_users"),
                 avg_latency().alias("avg_latency_ms"))
            .orderBy("date"))


def hourly_usage_pattern(api_requests: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Per UTC hour of day with requests: requests, tokens, mean latency."""
    r = filter_date_range(api_requests, start_date, end_date)
    return (r.groupBy(utc_hour("timestamp").cast("int").alias("hour"))
            .agg(request_count().alias("request_count"), total_tokens().alias("total_tokens"),
                 avg_latency().alias("avg_latency_ms"))
            .orderBy("hour"))


def day_name(day_col: str = "day_of_week") -> F.Column:
    """English day name of a 0 = Sunday day number."""
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), F.col(day_col) + 1)


def weekday_usage_pattern(api_requests: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Per UTC weekday (0 = Sunday): requests, tokens, cost, day name."""
    r = filter_date_range(api_requests, start_date, end_date)
    return (r.groupBy(day_of_week("timestamp").alias("day_of_week"))
            .agg(request_count().alias("request_count"), total_tokens().alias("total_tokens"),
                 total_cost().alias("total_cost"))
            .withColumn("day_name", day_name())
            .orderBy("day_of_week"))


def usage_heatmap(api_requests: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Observed (weekday, hour) cells: requests and tokens."""
    r = filter_date_range(api_requests, start_date, end_date)
    return (r.groupBy(day_of_week("timestamp").alias("day_of_week"),
                      utc_hour("timestamp").cast("int").alias("hour"))
            .agg(request_count().alias("request_count"), total_tokens().alias("total_tokens"))
            .orderBy("day_of_week", "hour"))


def timed_sessions(sessions: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Sessions with both times set (date range on ``started_at``) and minutes."""
    s = sessions.filter(F.col("started_at").isNotNull() & F.col("ended_at").isNotNull())
    s = filter_date_range(s, start_date, end_date, column="started_at")
    return s.withColumn("duration_minutes", minutes_between("started_at", "ended_at"))


def session_statistics(sessions: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Session count, mean events, mean and max minutes, median events."""
    s = timed_sessions(sessions, start_date, end_date)
    agg = s.agg(F.count(F.lit(1)).alias("total_sessions"),
                F.avg("event_count").alias("avg_events_per_session"),
                F.avg("duration_minutes").alias("avg_duration_minutes"),
                F.max("duration_minutes").alias("max_duration_minutes"),
                F.percentile(F.col("event_count").cast("double"), 0.5).alias("median_events"))
    return _zero_if_null(agg, {
        "total_sessions": "bigint", "avg_events_per_session": "double",
        "avg_duration_minutes": "double", "max_duration_minutes": "double",
        "median_events": "double"})


def _top(df: DataFrame, measure: str, top_n: int, key: str = "email") -> DataFrame:
    # ORDER BY + LIMIT plans as TakeOrderedAndProject: a per-partition top-n
    # heap, then one merge of n rows per partition.
    return df.orderBy(F.desc(measure), F.asc_nulls_last(key)).limit(int(top_n))


def sessions_per_user(sessions: DataFrame, employees: DataFrame, top_n: int = 20,
                      start_date=None, end_date=None) -> DataFrame:
    """Users with the most sessions; all unmatched sessions form one NULL group."""
    s = (filter_date_range(sessions, start_date, end_date, column="started_at")
         .groupBy("email").agg(F.count(F.lit(1)).alias("_sessions"),
                               F.sum("event_count").alias("_events")))
    s = match_employees(s, employees, ("full_name", "practice", "level"))
    g = (s.groupBy(F.col("emp_email").alias("email"), "full_name", "practice", "level")
         .agg(F.sum("_sessions").cast("bigint").alias("session_count"),
              F.sum("_events").cast("bigint").alias("total_events")))
    return _top(g, "session_count", top_n)


def tool_usage_summary(tool_decisions: DataFrame, tool_results: DataFrame,
                       start_date=None, end_date=None) -> DataFrame:
    """Per tool: decision counts and accept rate, executions, success, durations.

    Both sides are aggregated before the join, so the full outer join meets
    one row per tool and side.
    """
    d = (filter_date_range(tool_decisions, start_date, end_date).groupBy("tool_name")
         .agg(F.count(F.lit(1)).cast("bigint").alias("total_decisions"),
              F.count_if(F.col("decision") == "accept").cast("bigint").alias("accepts"),
              F.count_if(F.col("decision") == "reject").cast("bigint").alias("rejects")))
    r = (filter_date_range(tool_results, start_date, end_date).groupBy("tool_name")
         .agg(F.count(F.lit(1)).cast("bigint").alias("total_executions"),
              F.count_if(F.col("success")).cast("bigint").alias("successes"),
              F.avg("duration_ms").cast("double").alias("avg_duration_ms"),
              F.percentile(F.col("duration_ms").cast("double"), 0.95).alias("p95_duration_ms")))
    j = d.join(r, "tool_name", "full")
    return (j.select(
        "tool_name", "total_decisions", "accepts", "rejects",
        F.try_divide(F.col("accepts").cast("double"), F.col("total_decisions")).alias("accept_rate"),
        "total_executions", "successes",
        F.try_divide(F.col("successes").cast("double"), F.col("total_executions")).alias("success_rate"),
        "avg_duration_ms", "p95_duration_ms")
        .orderBy(F.desc_nulls_last("total_executions"), F.asc_nulls_last("tool_name")))


def tool_usage_by_practice(tool_results: DataFrame, employees: DataFrame,
                           start_date=None, end_date=None) -> DataFrame:
    """Per (practice, tool): executions and mean duration."""
    r = match_employees(tool_use_per_email(filter_date_range(tool_results, start_date, end_date)),
                        employees, ("practice",))
    return (r.groupBy("practice", "tool_name")
            .agg(*resum_tool_use())
            .orderBy(F.asc_nulls_last("practice"), F.desc("usage_count"),
                     F.asc_nulls_last("tool_name")))


def tool_use_per_email(tool_results: DataFrame) -> DataFrame:
    """Per e-mail and tool: executions and summed duration (re-addable)."""
    return (tool_results.groupBy("email", "tool_name")
            .agg(F.count(F.lit(1)).alias("_uses"), F.sum("duration_ms").alias("_duration")))


def resum_tool_use() -> list:
    """``usage_count`` and mean ``avg_duration_ms`` from :func:`tool_use_per_email` rows."""
    return [F.sum("_uses").cast("bigint").alias("usage_count"),
            (F.sum("_duration") / F.sum("_uses")).cast("double").alias("avg_duration_ms")]


def top_users_by_tokens(api_requests: DataFrame, employees: DataFrame, top_n: int = 10,
                        start_date=None, end_date=None) -> DataFrame:
    """Users with the most tokens, grouped on the matched roster row."""
    per_session = usage_per_email(filter_date_range(api_requests, start_date, end_date),
                                  "session_id")
    r = match_employees(per_session, employees)
    g = (r.groupBy(F.col("emp_email").alias("email"), "full_name", "practice", "level",
                   "location")
         .agg(*resum_usage(),
              F.count_distinct("session_id").cast("bigint").alias("session_count")))
    return _top(g, "total_tokens", top_n)


def top_users_by_cost(api_requests: DataFrame, employees: DataFrame, top_n: int = 10,
                      start_date=None, end_date=None) -> DataFrame:
    """Users with the highest cost, grouped on the matched roster row."""
    per_email = usage_per_email(filter_date_range(api_requests, start_date, end_date))
    r = match_employees(per_email, employees, ("full_name", "practice", "level"))
    g = (r.groupBy(F.col("emp_email").alias("email"), "full_name", "practice", "level")
         .agg(*resum_usage())
         .select("email", "full_name", "practice", "level", "total_cost", "total_tokens",
                 "request_count"))
    return _top(g, "total_cost", top_n)


def token_efficiency(api_requests: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Per model: per-request means, cost per 1k tokens, per-row ratios."""
    r = filter_date_range(api_requests, start_date, end_date)
    tokens = F.col("input_tokens") + F.col("output_tokens")
    g = r.groupBy("model").agg(
        request_count().alias("request_count"),
        F.avg(tokens).cast("double").alias("avg_tokens_per_request"),
        F.avg("cost_usd").cast("double").alias("avg_cost_per_request"),
        F.sum("cost_usd").alias("_cost"), F.sum(tokens).alias("_tokens"),
        F.avg(F.try_divide(F.col("output_tokens").cast("double"),
                           F.nullif(F.col("input_tokens"), F.lit(0)))).alias("output_input_ratio"),
        F.avg(F.try_divide(F.col("duration_ms").cast("double"),
                           F.nullif(F.col("output_tokens"), F.lit(0)))).alias("ms_per_output_token"))
    return (g.select("model", "request_count", "avg_tokens_per_request", "avg_cost_per_request",
                     (F.try_divide(F.col("_cost"), F.nullif(F.col("_tokens"), F.lit(0)).cast("double"))
                      * 1000).alias("cost_per_1k_tokens"),
                     F.col("output_input_ratio").cast("double"),
                     F.col("ms_per_output_token").cast("double"))
            .orderBy(F.desc("request_count"), F.asc_nulls_last("model")))


def error_summary(api_errors: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Per (status code, message): errors and distinct sessions affected."""
    e = filter_date_range(api_errors, start_date, end_date)
    return (e.groupBy("status_code", "error_message")
            .agg(F.count(F.lit(1)).cast("bigint").alias("error_count"),
                 F.count_distinct("session_id").cast("bigint").alias("affected_sessions"))
            .orderBy(F.desc("error_count"), F.asc_nulls_last("status_code"),
                     F.asc_nulls_last("error_message")))


def error_rate_by_day(api_requests: DataFrame, api_errors: DataFrame,
                      start_date=None, end_date=None) -> DataFrame:
    """Per UTC date with requests: requests, errors (0 if none), their ratio."""
    req = (filter_date_range(api_requests, start_date, end_date)
           .groupBy(utc_date("timestamp").alias("date"))
           .agg(request_count().alias("request_count")))
    err = (filter_date_range(api_errors, start_date, end_date)
           .groupBy(utc_date("timestamp").alias("date"))
           .agg(F.count(F.lit(1)).cast("bigint").alias("error_count")))
    j = req.join(err, "date", "left")
    return (j.select("date", "request_count",
                     F.coalesce("error_count", F.lit(0)).cast("bigint").alias("error_count"))
            .withColumn("error_rate", F.col("error_count") / F.col("request_count"))
            .orderBy("date"))


def date_range(api_requests: DataFrame) -> DataFrame:
    """One row: earliest and latest UTC request date (NULL when empty)."""
    return api_requests.agg(F.min(utc_date("timestamp")).alias("min_date"),
                            F.max(utc_date("timestamp")).alias("max_date"))


def error_retry_profile(api_errors: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Per status code and attempt number: errors, sessions affected and the
    share of the status code's errors made at that attempt.

    The status totals are a window over the small per-(status, attempt)
    aggregate, not over the error rows.
    """
    e = filter_date_range(api_errors, start_date, end_date)
    g = (e.groupBy("status_code", "attempt")
         .agg(F.count(F.lit(1)).cast("bigint").alias("error_count"),
              F.count_distinct("session_id").cast("bigint").alias("affected_sessions")))
    status_total = F.sum("error_count").over(Window.partitionBy("status_code"))
    return (g.withColumn("status_share", F.col("error_count") / status_total)
            .orderBy(F.asc_nulls_last("status_code"), F.asc_nulls_last("attempt")))


def cache_token_share(api_requests: DataFrame, start_date=None, end_date=None) -> DataFrame:
    """Per model: input, cache creation and cache read tokens, the share of
    prompt-side tokens (the three summed) read from or written to the cache,
    and cost per thousand prompt-side tokens; NULL shares when none."""
    r = filter_date_range(api_requests, start_date, end_date)
    g = r.groupBy("model").agg(
        request_count().alias("request_count"),
        F.sum("input_tokens").cast("bigint").alias("input_tokens"),
        F.sum("cache_creation_tokens").cast("bigint").alias("cache_creation_tokens"),
        F.sum("cache_read_tokens").cast("bigint").alias("cache_read_tokens"),
        total_cost().alias("total_cost"))
    prompt = F.nullif(F.col("input_tokens") + F.col("cache_creation_tokens")
                      + F.col("cache_read_tokens"), F.lit(0)).cast("double")
    return (g.select("model", "request_count", "input_tokens", "cache_creation_tokens",
                     "cache_read_tokens",
                     F.try_divide(F.col("cache_read_tokens").cast("double"), prompt)
                     .alias("cache_read_share"),
                     F.try_divide(F.col("cache_creation_tokens").cast("double"), prompt)
                     .alias("cache_creation_share"),
                     (F.try_divide(F.col("total_cost"), prompt) * 1000)
                     .alias("cost_per_1k_prompt_tokens"))
            .orderBy(F.desc("request_count"), F.asc_nulls_last("model")))


def session_length_by_practice(sessions: DataFrame, employees: DataFrame,
                               start_date=None, end_date=None) -> DataFrame:
    """Per practice of the matched employee (NULL when unmatched): sessions,
    mean events per session, and mean minutes over sessions with both times.

    Sessions are summed per e-mail before the roster join.
    """
    s = filter_date_range(sessions, start_date, end_date, column="started_at")
    timed = F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    per_email = s.groupBy("email").agg(
        F.count(F.lit(1)).alias("_sessions"), F.sum("event_count").alias("_events"),
        F.count_if(timed).alias("_timed"),
        F.sum(F.when(timed, minutes_between("started_at", "ended_at"))).alias("_minutes"))
    g = (match_employees(per_email, employees, ("practice",))
         .groupBy("practice")
         .agg(F.sum("_sessions").cast("bigint").alias("session_count"),
              F.sum("_events").alias("_events"), F.sum("_timed").alias("_timed"),
              F.sum("_minutes").alias("_minutes")))
    return (g.select("practice", "session_count",
                     (F.col("_events") / F.col("session_count")).cast("double")
                     .alias("avg_events_per_session"),
                     F.try_divide(F.col("_minutes"), F.nullif(F.col("_timed"), F.lit(0)))
                     .cast("double").alias("avg_duration_minutes"))
            .orderBy(F.desc("session_count"), F.asc_nulls_last("practice")))


def tool_rejections_by_source(tool_decisions: DataFrame, start_date=None,
                              end_date=None) -> DataFrame:
    """Per tool and decision source: decisions, rejections (decision exactly
    ``reject``) and the reject rate, showing which permission settings users
    override."""
    d = filter_date_range(tool_decisions, start_date, end_date)
    g = (d.groupBy("tool_name", "source")
         .agg(F.count(F.lit(1)).cast("bigint").alias("decisions"),
              F.count_if(F.col("decision") == "reject").cast("bigint").alias("rejections")))
    return (g.withColumn("reject_rate", F.col("rejections") / F.col("decisions"))
            .orderBy(F.desc("decisions"), F.asc_nulls_last("tool_name"),
                     F.asc_nulls_last("source")))
