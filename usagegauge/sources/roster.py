"""The staff roster (``email, full_name, practice, level, location``)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

ROSTER_COLUMNS = ["email", "full_name", "practice", "level", "location"]
ROSTER_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in ROSTER_COLUMNS])


class RosterError(ValueError):
    """The roster breaks the employees table's key or NOT NULL columns."""


def read_staff_roster(spark: SparkSession, path: str) -> DataFrame:
    """Roster rows from Parquet, or from the CSV export (header row, all text)."""
    if path.lower().endswith(".csv"):
        return (spark.read.option("header", "true").option("mode", "PERMISSIVE").option("escape", '"')
                .schema(ROSTER_SCHEMA).csv(path).select(*ROSTER_COLUMNS))
    return spark.read.parquet(path).select(*[F.col(c).cast("string") for c in ROSTER_COLUMNS])


def roster_violations(roster: DataFrame) -> dict:
    """Duplicate e-mails and NULL required values, in one small aggregation."""
    per_email = roster.groupBy("email").agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(F.col("email").isNull() | F.col("full_name").isNull()
                   | F.col("practice").isNull() | F.col("level").isNull()
                   | F.col("location").isNull()).alias("nulls"))
    row = per_email.agg(F.count_if(F.col("n") > 1).alias("dup_emails"),
                        F.coalesce(F.sum("nulls"), F.lit(0)).alias("null_rows")).first()
    return {"duplicate_emails": int(row["dup_emails"] or 0), "null_rows": int(row["null_rows"] or 0)}


def load_employee_roster(roster: DataFrame, loaded_at) -> DataFrame:
    """The employees table: roster rows unchanged plus ``created_at``.

    Raises :class:`RosterError` when an e-mail appears twice (it would
    multiply joined rows) or a required value is NULL; the caller then keeps
    the old table.  ``loaded_at`` is required so reloads are reproducible.
    """
    if loaded_at is None:
        raise ValueError("loaded_at is required")
    if isinstance(loaded_at, str):
        loaded_at = dt.datetime.fromisoformat(loaded_at.replace("Z", "+00:00"))
    bad = roster_violations(roster)
    if bad["duplicate_emails"] or bad["null_rows"]:
        raise RosterError(f"roster rejected: {bad}")
    if loaded_at.tzinfo is None:
        loaded_at = loaded_at.replace(tzinfo=dt.timezone.utc)
    stamp = F.lit(loaded_at.astimezone(dt.timezone.utc).strftime("%Y-%m-%dT%H:%M:%S.%fZ"))
    return roster.select(*ROSTER_COLUMNS, stamp.cast("timestamp").alias("created_at"))
