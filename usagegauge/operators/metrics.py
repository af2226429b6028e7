"""Summary metrics over the typed tables, overall or per key."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from usagegauge.functions.dates import minutes_between
from usagegauge.operators.series import ranked_percentiles


def token_metrics(api_requests: DataFrame, keys=()) -> DataFrame:
    """Token and cost totals, per-request means and the input/output ratio.

    The ratio is sum(input) / sum(output), 0 unless the output sum is above 0.
    Without keys the result is one row, zeros when there are no requests.
    """
    g = api_requests.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("input_tokens").alias("_in"), F.sum("output_tokens").alias("_out"),
        F.sum("cost_usd").alias("_cost"))
    n = F.col("_n")
    tin, tout = F.coalesce("_in", F.lit(0)), F.coalesce("_out", F.lit(0))
    tokens = tin + tout
    cost = F.coalesce("_cost", F.lit(0.0))
    return g.select(
        *keys,
        tokens.cast("bigint").alias("total_tokens"),
        tin.cast("bigint").alias("total_input_tokens"),
        tout.cast("bigint").alias("total_output_tokens"),
        F.coalesce(F.try_divide(tokens.cast("double"), n), F.lit(0.0)).alias("avg_tokens_per_request"),
        cost.cast("double").alias("total_cost"),
        F.coalesce(F.try_divide(cost, n), F.lit(0.0)).alias("avg_cost_per_request"),
        F.when(tout > 0, tin.cast("double") / tout).otherwise(F.lit(0.0)).alias("input_output_ratio"))


def session_metrics(sessions: DataFrame) -> DataFrame:
    """Sessions counted over all rows; events and minutes over positive-length ones."""
    minutes = minutes_between("started_at", "ended_at")
    positive = (F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
                & (F.col("ended_at") > F.col("started_at")))
    agg = sessions.agg(
        F.count(F.lit(1)).cast("bigint").alias("total_sessions"),
        F.avg(F.when(positive, F.col("event_count"))).alias("avg_events_per_session"),
        F.avg(F.when(positive, minutes)).alias("avg_duration_minutes"))
    # Minutes are nearly all distinct: the median uses distributed selection.
    median = ranked_percentiles(sessions.select(F.when(positive, minutes).alias("minutes")),
                                "minutes", (0.5,)).select(
        F.lit(1).alias("_one"), F.col("p50").alias("median_duration_minutes"))
    joined = agg.withColumn("_one", F.lit(1)).join(F.broadcast(median), "_one")
    return joined.select("total_sessions", *[
        F.coalesce(F.col(c), F.lit(0.0)).cast("double").alias(c)
        for c in ("avg_events_per_session", "avg_duration_minutes", "median_duration_minutes")])


def tool_metrics(tool_decisions: DataFrame, tool_results: DataFrame) -> DataFrame:
    """Decision and execution totals, accept and success rates, mean duration.

    Both tables feed one global aggregate through a tagged union, so no join
    is needed; a rate or mean over an empty side is 0.
    """
    d = tool_decisions.select(F.lit(True).alias("_is_decision"),
                              (F.col("decision") == "accept").alias("_accept"),
                              F.lit(None).cast("boolean").alias("_success"),
                              F.lit(None).cast("double").alias("_duration"))
    r = tool_results.select(F.lit(False).alias("_is_decision"),
                            F.lit(None).cast("boolean").alias("_accept"),
                            F.col("success").alias("_success"),
                            F.col("duration_ms").cast("double").alias("_duration"))
    agg = d.unionByName(r).agg(
        F.count_if(F.col("_is_decision")).alias("decisions"),
        F.count_if(~F.col("_is_decision")).alias("executions"),
        F.count_if(F.col("_accept")).alias("accepts"),
        F.count_if(F.col("_success")).alias("successes"),
        F.avg("_duration").alias("avg_duration"))
    return agg.select(
        F.col("decisions").cast("bigint").alias("total_tool_decisions"),
        F.col("executions").cast("bigint").alias("total_tool_executions"),
        F.coalesce(F.try_divide(F.col("accepts").cast("double"), F.col("decisions")),
                   F.lit(0.0)).alias("overall_accept_rate"),
        F.coalesce(F.try_divide(F.col("successes").cast("double"), F.col("executions")),
                   F.lit(0.0)).alias("overall_success_rate"),
        F.coalesce(F.col("avg_duration"), F.lit(0.0)).alias("avg_tool_duration_ms"))
