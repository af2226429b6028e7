"""Audit of the typed rows against the tables' keys and constraints.

One aggregation per table counts every rule at once; the roster foreign
key is a left anti join with the (size-checked) roster broadcast.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, functions as F

from usagegauge.config import (
    DEFAULT_EVENT_PREFIX, EVENT_TABLES, FACT_TABLES, MAX_BROADCAST_ROWS, REQUIRED_COLUMNS, body_of)
from usagegauge.operators.common import roster_fits_broadcast
from usagegauge.operators.extraction import typed_columns

EVENT_TYPES = {table: event_type for event_type, table in EVENT_TABLES.items()}

PRIMARY_KEYS = {"employees": "email", "sessions": "session_id"}


def _rule_rows(table: str, counts: DataFrame, rules: list) -> DataFrame:
    """Turns a one-row frame of rule counts into ``(table_name, rule, violations)``."""
    stacked = F.stack(F.lit(len(rules)), *[x for r in rules for x in (F.lit(r), F.col(f"`{r}`"))])
    return counts.select(F.lit(table).alias("table_name"),
                         stacked.alias("rule", "violations")).select(
        "table_name", "rule", F.col("violations").cast("bigint"))


def _primary_key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or appears more than once."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.coalesce(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1),
                                               F.col("n"))), F.lit(0)).alias("primary_key"))


def _not_null_counts(df: DataFrame, table: str) -> DataFrame:
    return df.agg(*[F.count_if(F.col(c).isNull()).alias(f"not_null:{c}")
                    for c in REQUIRED_COLUMNS[table]])


def fact_not_null_counts(passed: DataFrame, prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    """Required-column NULL counts of all five fact tables in one pass.

    Counts over the passed events with each table's typed expressions, so
    the events are scanned once rather than once per table.  Output rows as
    :func:`check_constraints` gives them for the fact tables.
    """
    counts = []
    for table in FACT_TABLES:
        body = F.col("body") == F.lit(body_of(EVENT_TYPES[table], prefix))
        exprs = typed_columns(table)
        counts += [F.count_if(body & exprs[c].isNull()).alias(f"{table}/not_null:{c}")
                   for c in REQUIRED_COLUMNS[table]]
    one = passed.agg(*counts)
    return reduce(DataFrame.unionByName, [
        _rule_rows(table, one.select(*[F.col(f"`{table}/not_null:{c}`").alias(f"not_null:{c}")
                                       for c in REQUIRED_COLUMNS[table]]),
                   [f"not_null:{c}" for c in REQUIRED_COLUMNS[table]])
        for table in FACT_TABLES])


def check_constraints(fact_rows, sessions: DataFrame, employees: DataFrame,
                      max_broadcast_rows: int = MAX_BROADCAST_ROWS,
                      prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    """``table_name, rule, violations`` for every table and rule, zeros included.

    ``fact_rows`` maps each fact table to its typed rows before the NOT NULL
    check, or is the passed events themselves, whose NULL counts for all
    five tables then come from one pass; ``sessions`` and ``employees`` are
    the derived sessions and the roster rows.
    """
    parts = []
    for table, df in (("employees", employees), ("sessions", sessions)):
        pk = _primary_key_violations(df, PRIMARY_KEYS[table])
        nn = _not_null_counts(df, table)
        parts.append(_rule_rows(table, pk, ["primary_key"]))
        parts.append(_rule_rows(table, nn, [f"not_null:{c}" for c in REQUIRED_COLUMNS[table]]))
    emails = employees.select(F.col("email").alias("emp_email")).filter(
        F.col("emp_email").isNotNull())
    if roster_fits_broadcast(employees, max_broadcast_rows):
        emails = F.broadcast(emails)
    orphans = (sessions.filter(F.col("email").isNotNull())
               .join(emails, F.col("email") == F.col("emp_email"), "left_anti")
               .agg(F.count(F.lit(1)).alias("foreign_key")))
    parts.append(_rule_rows("sessions", orphans, ["foreign_key"]))
    if isinstance(fact_rows, DataFrame):
        parts.append(fact_not_null_counts(fact_rows, prefix))
    else:
        for table in FACT_TABLES:
            nn = _not_null_counts(fact_rows[table], table)
            parts.append(_rule_rows(table, nn,
                                    [f"not_null:{c}" for c in REQUIRED_COLUMNS[table]]))
    return reduce(DataFrame.unionByName, parts).orderBy("table_name", "rule")
