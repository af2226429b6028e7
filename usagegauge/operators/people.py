"""Users over time, and who they are."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from usagegauge.functions.dates import week_start
from usagegauge.operators.common import filter_date_range, match_employees, resum_usage, usage_per_email


def match_users_to_roster(api_requests: DataFrame, employees: DataFrame) -> DataFrame:
    """Every user with the employee one of their e-mails belongs to, and their usage.

    An exact match of any address counts first, then one that ignores letter case;
    of several employees, the one with the smallest address.  ``recovered_requests``
    are those of a matched user whose own address matches nobody exactly.
    """
    any_case = employees.groupBy(F.lower("email").alias("_lower")).agg(F.min("email").alias("_any_case"))
    usage = match_employees(usage_per_email(api_requests, "user_id"), employees, ())
    users = (usage.withColumn("_lower", F.lower("email")).join(any_case, "_lower", "left").groupBy("user_id")
             .agg(F.min("emp_email").alias("_exact"), F.min("_any_case").alias("_case"), *resum_usage(),
                  F.sum(F.when(F.col("emp_email").isNull(), F.col("_requests")).otherwise(0)).alias("_unmatched"))
             .withColumn("email", F.coalesce("_exact", "_case")))
    match = F.when(F.col("_exact").isNotNull(), "exact").when(F.col("_case").isNotNull(), "case").otherwise("none")
    return match_employees(users, employees, ("practice",)).select(
        "user_id", users["email"].alias("roster_email"), match.alias("match"), "practice", "request_count", "total_tokens",
        "total_cost", F.when(users["email"].isNotNull(), F.col("_unmatched")).otherwise(0).cast("bigint").alias("recovered_requests"))


def retention_by_cohort(api_requests: DataFrame, start_date="2026-01-01", end_date="2026-03-31") -> DataFrame:
    """For users who started in a week, how many were active in each week from then on."""
    weeks = (filter_date_range(api_requests, start_date, end_date)
             .groupBy("user_id").agg(F.collect_set(week_start("timestamp")).alias("_weeks"))
             .withColumn("cohort_week", F.array_min("_weeks")))
    active = (weeks.select("cohort_week", F.explode("_weeks").alias("_week"))
              .groupBy("cohort_week", "_week").agg(F.count(F.lit(1)).alias("_active")))
    last = F.trunc(F.lit(str(end_date)).cast("date"), "week")
    every_week = F.sequence("cohort_week", last, F.expr("INTERVAL 7 DAYS"))
    grid = (weeks.groupBy("cohort_week").agg(F.count(F.lit(1)).alias("cohort_size"))
            .select("cohort_week", "cohort_size", F.posexplode(every_week).alias("weeks_since", "_week")))
    users = F.coalesce("_active", F.lit(0))
    return grid.join(active, ["cohort_week", "_week"], "left").select(
        "cohort_week", "weeks_since", "cohort_size", users.alias("active_users"),
        (users / F.col("cohort_size")).alias("retention"))
