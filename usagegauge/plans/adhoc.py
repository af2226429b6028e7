"""Ad-hoc Spark SQL over the typed tables.

The typed tables are registered as temporary views under their own names;
queries take positional parameters (``?``), which Spark binds as literals,
never as spliced text.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from usagegauge.config import ALL_TABLES
from usagegauge.plans.pipeline import TelemetryTables

# The default question: daily active users and cost from a start date.
DAILY_USERS_AND_COST_SQL = """
SELECT TO_DATE(timestamp) AS date, COUNT(DISTINCT user_id) AS active_users,
       SUM(cost_usd) AS total_cost
FROM api_requests WHERE TO_DATE(timestamp) >= ? GROUP BY TO_DATE(timestamp) ORDER BY date
"""


def register_views(tables: TelemetryTables) -> None:
    for name in ALL_TABLES:
        tables.table(name).createOrReplaceTempView(name)


def adhoc_sql(spark: SparkSession, tables: TelemetryTables, query: str,
              args: list | None = None) -> DataFrame:
    """Runs user SQL over the seven tables with optional positional parameters."""
    register_views(tables)
    return spark.sql(query, args=list(args) if args else None)
