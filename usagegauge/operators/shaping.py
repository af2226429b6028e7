"""Report shapes for dashboards: trailing windows, pivots, orders, shares."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window, functions as F

from usagegauge.config import LEVEL_ORDER
from usagegauge.functions.dates import utc_date


def trailing_days(api_requests: DataFrame, n: int = 7) -> DataFrame:
    """Rows dated from ``max_date - n`` to ``max_date`` (n + 1 UTC days).

    ``max_date`` is the latest request date in the data, computed as a scalar
    subquery, so the plan stays lazy and nothing passes through the driver.
    A table read from the warehouse is filtered by its ``event_date`` partitions
    (the same UTC date), so older folders are not read.
    """
    d = F.col("event_date") if "event_date" in api_requests.columns else utc_date("timestamp")
    max_date = api_requests.agg(F.max(d)).scalar()
    return api_requests.filter((d >= F.date_sub(max_date, int(n))) & (d <= max_date))


def heatmap_pivot(heatmap: DataFrame) -> DataFrame:
    """Weekday x hour matrix of request counts, all 24 hour columns ``h00``..``h23``.

    The pivot values are given, so Spark needs no extra pass to find them.
    """
    hours = list(range(24))
    p = heatmap.groupBy("day_of_week").pivot("hour", hours).agg(F.sum("request_count"))
    return (p.select("day_of_week", *[F.coalesce(F.col(str(h)), F.lit(0)).cast("bigint")
                                      .alias(f"h{h:02d}") for h in hours])
            .orderBy("day_of_week"))


def ordinal_rank(column: str, order: list) -> F.Column:
    """1-based rank of the exact text in ``order``; NULL for anything else."""
    return F.nullif(F.array_position(F.array(*[F.lit(v) for v in order]), F.col(column)),
                    F.lit(0)).cast("int")


def ordinal_order(df: DataFrame, column: str = "level", order: list = LEVEL_ORDER,
                  rank_name: str = "level_rank") -> DataFrame:
    """Adds the natural rank of ``column`` and sorts by it, unknown values last."""
    return (df.withColumn(rank_name, ordinal_rank(column, order))
            .orderBy(F.asc_nulls_last(rank_name), F.asc_nulls_last(column)))


def token_share_by_practice(by_practice: DataFrame) -> DataFrame:
    """Each practice's share of all tokens (over the small per-practice result)."""
    total = F.sum("total_tokens").over(Window.partitionBy())
    return (by_practice.select("practice", "total_tokens",
                               F.try_divide(F.col("total_tokens").cast("double"),
                                            F.nullif(total, F.lit(0)).cast("double")).alias("share"))
            .orderBy(F.desc("total_tokens"), F.asc_nulls_last("practice")))


def practice_tool_rollup(tool_results_matched: DataFrame) -> DataFrame:
    """Executions per (practice, tool), per practice and in total.

    ``rollup`` computes all three levels in one aggregation; ``grouping_id``
    tells a subtotal from a NULL practice.  The input is either tool result
    rows (``practice, tool_name, duration_ms``) or, better at scale, their
    per-e-mail aggregates (``practice, tool_name, _uses, _duration``), whose
    sums re-add to the same counts and usage-weighted means.
    """
    df = tool_results_matched
    if "_uses" not in df.columns:
        df = df.select("practice", "tool_name", F.lit(1).alias("_uses"),
                       F.col("duration_ms").alias("_duration"))
    g = (df.rollup("practice", "tool_name")
         .agg(F.grouping_id().alias("_gid"),
              F.sum("_uses").cast("bigint").alias("usage_count"),
              (F.sum("_duration") / F.sum("_uses")).cast("double").alias("avg_duration_ms")))
    kind = (F.when(F.col("_gid") == 0, F.lit("detail"))
            .when(F.col("_gid") == 1, F.lit("practice")).otherwise(F.lit("total")))
    return (g.select(kind.alias("kind"), "practice", "tool_name", "usage_count",
                     "avg_duration_ms")
            .orderBy(F.col("_gid").desc(), F.asc_nulls_last("practice"),
                     F.desc("usage_count"), F.asc_nulls_last("tool_name")))


TOP_TOOL_MEASURES = ("total_executions", "avg_duration_ms")


def top_tools(summary: DataFrame, n: int = 15, measure: str = "total_executions") -> DataFrame:
    """The ``n`` tools with the largest measure, NULL last, ties by name."""
    if measure not in TOP_TOOL_MEASURES:
        raise ValueError(f"measure must be one of {TOP_TOOL_MEASURES}")
    return (summary.select("tool_name", "total_executions", "avg_duration_ms", "success_rate")
            .orderBy(F.desc_nulls_last(measure), F.asc_nulls_last("tool_name"))
            .limit(int(n)))
