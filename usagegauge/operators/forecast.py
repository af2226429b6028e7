"""Daily token series per practice: forecast by smoothing with an additive trend."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

from usagegauge.functions.dates import utc_date
from usagegauge.operators.common import filter_date_range, match_employees, resum_usage, usage_per_email

# Smoothing weights that are tried for the level and for the trend.
WEIGHTS = [i / 10 for i in range(1, 10)]


def daily_tokens(api_requests: DataFrame, employees: DataFrame, start_date, end_date) -> DataFrame:
    """``practice`` and ``tokens``, the totals of each day of the range in order, 0 without requests."""
    rows = filter_date_range(api_requests, start_date, end_date).withColumn("date", utc_date("timestamp"))
    daily = (match_employees(usage_per_email(rows, "date"), employees, ("practice",))
             .groupBy("practice", "date").agg(*resum_usage()))
    days = F.sequence(F.lit(str(start_date)).cast("date"), F.lit(str(end_date)).cast("date"))
    return (daily.groupBy("practice").agg(F.map_from_entries(F.collect_list(F.struct("date", "total_tokens"))).alias("_of"))
            .select("practice", F.transform(days, lambda d: F.coalesce(F.col("_of")[d], F.lit(0))).alias("tokens")))


def _smoothed(values: Column, alpha: Column, beta: Column) -> Column:
    """Level and trend after the last value, and the squared errors of all one-day forecasts."""
    def step(state: Column, value: Column) -> Column:
        expected = state["level"] + state["trend"]
        level = alpha * value + (1 - alpha) * expected
        return F.struct(level.alias("level"), (beta * (level - state["level"]) + (1 - beta) * state["trend"]).alias("trend"),
                        (state["error"] + (value - expected) * (value - expected)).alias("error"))

    first = F.struct(values[0].alias("level"), (values[1] - values[0]).alias("trend"), F.lit(0.0).alias("error"))
    return F.aggregate(F.slice(values, 2, F.size(values)), first, step)


def forecast_daily_tokens(api_requests: DataFrame, employees: DataFrame, start_date="2026-01-01",
                          end_date="2026-03-31", days: int = 7) -> DataFrame:
    """Tokens expected on each of the ``days`` after the range, per practice.

    The weights are the pair with the smallest squared errors over the history;
    ties go to the smaller weights.  The range holds at least two days.
    """
    weights = F.array(*[F.lit(w) for w in WEIGHTS])
    series = daily_tokens(api_requests, employees, start_date, end_date)
    tried = (series.select("practice", F.col("tokens").cast("array<double>").alias("y"), F.explode(weights).alias("alpha"))
             .select("*", F.explode(weights).alias("beta"))
             .select("practice", "alpha", "beta", _smoothed(F.col("y"), F.col("alpha"), F.col("beta")).alias("s")))
    best = (tried.groupBy("practice")
            .agg(F.min_by(F.struct("alpha", "beta", "s"), F.struct("s.error", "alpha", "beta")).alias("b"))
            .select("practice", "b.*", F.explode(F.sequence(F.lit(1), F.lit(days))).alias("h")))
    return best.select("practice", F.date_add(F.lit(str(end_date)).cast("date"), F.col("h")).alias("date"),
                       (F.col("s.level") + F.col("h") * F.col("s.trend")).alias("forecast_tokens"), "alpha", "beta")


def usage_seasonality(api_requests: DataFrame, employees: DataFrame, start_date="2026-01-01",
                      end_date="2026-03-31") -> DataFrame:
    """Daily tokens of each practice as trend, weekly pattern and remainder.

    The trend is the mean of the seven days around a day, missing on the first
    and last three; the pattern is each weekday's mean distance from it, so
    shifted that a week adds up to 0.  The range holds at least 13 days.
    """
    days = (daily_tokens(api_requests, employees, start_date, end_date)
            .select("practice", F.posexplode("tokens").alias("_day", "total_tokens")))
    practice = Window.partitionBy("practice")
    week = practice.orderBy("_day").rowsBetween(-3, 3)
    days = days.withColumn("trend", F.when(F.count("*").over(week) == 7, F.avg("total_tokens").over(week)))
    same_weekday = Window.partitionBy("practice", F.col("_day") % 7)
    days = days.withColumn("_mean", F.avg(F.col("total_tokens") - F.col("trend")).over(same_weekday))
    # the first seven days hold every weekday once
    seasonal = F.col("_mean") - F.avg(F.when(F.col("_day") < 7, F.col("_mean"))).over(practice)
    return days.withColumn("seasonal", seasonal).select(
        "practice", F.date_add(F.lit(str(start_date)).cast("date"), F.col("_day")).alias("date"), "total_tokens", "trend",
        "seasonal", (F.col("total_tokens") - F.col("trend") - F.col("seasonal")).alias("remainder"))
