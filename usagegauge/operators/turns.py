"""What follows a user prompt within its session.

Events are matched to the prompt before them, or prompts to the request after
them, in one sorted pass per session and hour.  Only the last prompt (or first
request) of each hour is carried over to the session's other hours, so a session
with a large share of all events is still spread over many tasks, and no two
tables are joined on a time range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from usagegauge.operators.series import percentiles

_SESSION_HOUR = ["session_id", "_hour"]


def _with_hour(df: DataFrame) -> DataFrame:
    return df.filter(F.col("session_id") != "").withColumn("_hour", F.date_trunc("hour", "timestamp"))


def prompt_turns(user_prompts: DataFrame, api_requests: DataFrame, tool_results: DataFrame,
                 api_errors: DataFrame) -> DataFrame:
    """One row per prompt time of a session: all that happened until its next prompt."""
    one = F.lit(1).cast("bigint")
    measures = {
        "prompt_count": (user_prompts, one),
        "request_count": (api_requests, one),
        "total_tokens": (api_requests, F.col("input_tokens") + F.col("output_tokens")),
        "total_cost": (api_requests, F.col("cost_usd")),
        "tool_runs": (tool_results, one),
        "failed_tool_runs": (tool_results, (~F.col("success")).cast("bigint")),
        "error_count": (api_errors, one),
    }
    zero = {name: F.lit(0.0 if name == "total_cost" else 0).cast("double" if name == "total_cost" else "bigint")
            for name in measures}
    events = None
    for table in (user_prompts, api_requests, tool_results, api_errors):
        rows = table.select("session_id", "timestamp", *[
            (value if source is table else zero[name]).alias(name) for name, (source, value) in measures.items()])
        events = rows if events is None else events.unionByName(rows)
    events = _with_hour(events)
    start = F.when(F.col("prompt_count") > 0, F.col("timestamp"))
    # ordered windows include all rows of the same time, whatever their order
    within = Window.partitionBy(*_SESSION_HOUR).orderBy("timestamp")
    earlier = Window.partitionBy("session_id").orderBy("_hour").rowsBetween(Window.unboundedPreceding, -1)
    carried = (events.groupBy(*_SESSION_HOUR).agg(F.max(start).alias("_last"))
               .withColumn("_carried", F.max("_last").over(earlier)).drop("_last"))
    turns = (events.withColumn("_own", F.max(start).over(within)).join(carried, _SESSION_HOUR)
             .withColumn("started_at", F.coalesce("_own", "_carried")).filter(F.col("started_at").isNotNull()))
    seconds = (F.unix_micros(F.max("timestamp")) - F.unix_micros("started_at")) / 1e6
    return turns.groupBy("session_id", "started_at").agg(
        *[F.sum(name).alias(name) for name in measures], seconds.alias("duration_seconds"))


def prompt_to_request_latency(user_prompts: DataFrame, api_requests: DataFrame) -> DataFrame:
    """Percentiles per model of the milliseconds from a prompt to the session's next request.

    Of requests at the same time, the one with the smallest model name follows.
    """
    request = F.struct(F.col("timestamp").alias("t"), "model")
    nothing = F.lit(None).cast("struct<t: timestamp, model: string>")
    events = _with_hour(api_requests.select("session_id", "timestamp", request.alias("_request")).distinct()
                        .unionByName(user_prompts.select("session_id", "timestamp", nothing.alias("_request"))))
    within = (Window.partitionBy(*_SESSION_HOUR).orderBy("timestamp")
              .rangeBetween(Window.currentRow, Window.unboundedFollowing))
    later = Window.partitionBy("session_id").orderBy("_hour").rowsBetween(1, Window.unboundedFollowing)
    carried = (events.groupBy(*_SESSION_HOUR).agg(F.min("_request").alias("_first"))
               .withColumn("_carried", F.min("_first").over(later)).drop("_first"))
    followed = (events.withColumn("_own", F.min("_request").over(within)).filter(F.col("_request").isNull())
                .join(carried, _SESSION_HOUR).withColumn("_next", F.coalesce("_own", "_carried"))
                .filter(F.col("_next").isNotNull()))
    latency = (F.unix_micros("_next.t") - F.unix_micros("timestamp")) / 1000
    return percentiles(followed.select(F.col("_next.model").alias("model"), latency.alias("latency")), "latency",
                       keys=("model",), count_name="prompt_count")
