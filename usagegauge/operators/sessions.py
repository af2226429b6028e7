"""Sessions keyed by their explicit id (never by gaps in time).

A session's descriptors come from its first event: the earliest parsed event
time, events without a time last, ties broken by an ordering key chosen by
the caller (log event id, then position, for the log export).  Everything is
one ``groupBy`` of declarative aggregates (``min_by``, ``min``, ``max``,
``count``), so Spark combines map-side before the shuffle and a session that
holds a large share of all events still costs one small row per partition.
The partial state is itself mergeable, which is what incremental and
streaming loads use.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

DESCRIPTOR_COLUMNS = ["user_id", "email", "organization_id", "terminal_type", "os_type",
                      "os_version", "host_arch", "host_name", "service_version"]
SESSION_COLUMNS = (["session_id"] + DESCRIPTOR_COLUMNS
                   + ["started_at", "ended_at", "event_count"])


def session_rank(event_time: str = "event_time", tie_breakers: tuple = ()) -> F.Column:
    """Ordering struct: timed events first, earliest first, then tie breakers."""
    return F.struct(F.col(event_time).isNull().alias("untimed"),
                    F.col(event_time).alias("t"),
                    *[F.col(c).alias(f"k{i}") for i, c in enumerate(tie_breakers)])


def session_state(info: DataFrame, tie_breakers: tuple = ("log_event_id", "line_id",
                                                            "item_pos")) -> DataFrame:
    """Mergeable per-session state from session info rows with ``event_time``.

    Columns: ``session_id, first_rank, first`` (descriptor struct),
    ``started_at, ended_at, event_count``.
    """
    sid = F.col("session_id")
    rank = session_rank("event_time", tie_breakers)
    return (info.filter(sid.isNotNull() & (sid != ""))
            .groupBy("session_id")
            .agg(F.min(rank).alias("first_rank"),
                 F.min_by(F.struct(*DESCRIPTOR_COLUMNS), rank).alias("first"),
                 F.min("event_time").alias("started_at"),
                 F.max("event_time").alias("ended_at"),
                 F.count(F.lit(1)).cast("bigint").alias("event_count")))


def merge_session_states(states: DataFrame) -> DataFrame:
    """Combine several states of the same sessions (union them first)."""
    return (states.groupBy("session_id")
            .agg(F.min("first_rank").alias("first_rank"),
                 F.min_by("first", "first_rank").alias("first"),
                 F.min("started_at").alias("started_at"),
                 F.max("ended_at").alias("ended_at"),
                 F.sum("event_count").cast("bigint").alias("event_count")))


def sessions_from_state(state: DataFrame) -> DataFrame:
    """The sessions table columns of a session state."""
    return state.select("session_id", *[F.col(f"first.{c}").alias(c) for c in DESCRIPTOR_COLUMNS],
                        "started_at", "ended_at", "event_count")


def build_sessions(info: DataFrame, tie_breakers: tuple = ("log_event_id", "line_id",
                                                             "item_pos")) -> DataFrame:
    """One row per non-empty session id: first-event descriptors, bounds, count."""
    return sessions_from_state(session_state(info, tie_breakers))
