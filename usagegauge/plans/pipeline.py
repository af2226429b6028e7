"""The decoding and validation pipeline of one log export.

:class:`LogExport` derives every intermediate frame lazily from the raw
``log_lines`` table: parsed lines, log items, decoded events, validated
events, passed events, typed rows and sessions.  The validated events are
the fan-out point (reports, seven tables, quarantine, audits all read
them), so they are persisted once, with only the columns later steps need.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession, functions as F

from usagegauge.config import DEFAULT_EVENT_PREFIX, FACT_TABLES
from usagegauge.operators.extraction import (
    event_time, extract_rows, extract_session_info, loadable)
from usagegauge.operators.sessions import build_sessions
from usagegauge.operators.validation import enforce, with_validation
from usagegauge.session import path_exists
from usagegauge.sources.log_lines import (
    decode_all, errors_of, items_of, parse_lines, read_log_lines, report_of, scan_of)
from usagegauge.sources.roster import load_employee_roster, read_staff_roster

FACT_KEYS = ["line_id", "item_pos"]


def table_path(spark: SparkSession, source_dir: str, name: str) -> str:
    """Path of a raw table in a source folder (``<dir>/<name>.parquet``)."""
    base = source_dir.rstrip("/")
    for candidate in (f"{base}/{name}.parquet", f"{base}/{name}"):
        if path_exists(spark, candidate):
            return candidate
    return f"{base}/{name}.parquet"


@dataclass
class TelemetryTables:
    """The seven typed tables as DataFrames."""
    employees: DataFrame
    sessions: DataFrame
    api_requests: DataFrame
    tool_decisions: DataFrame
    tool_results: DataFrame
    user_prompts: DataFrame
    api_errors: DataFrame

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)


class LogExport:
    """Lazily derived frames of one ``log_lines`` table."""

    def __init__(self, log_lines: DataFrame | None, prefix: str = DEFAULT_EVENT_PREFIX,
                 persist: bool = True, decoded: DataFrame | None = None):
        self.log_lines = log_lines
        self.prefix = prefix
        self._persist = persist
        if decoded is not None:
            self.__dict__["decoded"] = decoded

    @classmethod
    def from_decoded(cls, decoded: DataFrame, prefix: str = DEFAULT_EVENT_PREFIX) -> "LogExport":
        """A pipeline continuing from an already decoded (e.g. staged) frame."""
        return cls(None, prefix, persist=False, decoded=decoded)

    @cached_property
    def parsed_lines(self) -> DataFrame:
        return parse_lines(self.log_lines)

    @cached_property
    def decoded(self) -> DataFrame:
        """Lines and items decoded once, with validation of the events.

        Event rows carry ``is_valid, errors, warnings`` and ``event_time``.
        """
        d = decode_all(self.parsed_lines)
        d = with_validation(d, self.prefix).withColumn("event_time", event_time())
        if self._persist:
            d = d.persist(StorageLevel.MEMORY_AND_DISK)
        return d

    @property
    def decoded_items(self) -> DataFrame:
        """Items with a message: decoded events and undecodable messages."""
        return items_of(self.decoded)

    def scan(self) -> DataFrame:
        """Each non-blank line as a batch or a parse error."""
        return scan_of(self.decoded)

    def report(self) -> DataFrame:
        """Batches parsed, events decoded and parse errors, in one row."""
        return report_of(self.decoded)

    @property
    def events(self) -> DataFrame:
        """Decoded events with their location and log event id."""
        return self.decoded.filter(F.col("kind") == "event")

    @property
    def validated(self) -> DataFrame:
        """Every decoded event with ``is_valid, errors, warnings`` and its time."""
        return self.events

    def held(self) -> DataFrame:
        """The validated events; of a staged frame only those that are invalid or lack a required value."""
        return self.validated.filter("held") if "held" in self.decoded.columns else self.validated

    def parse_errors(self) -> DataFrame:
        return errors_of(self.decoded)

    def passed(self, on_invalid: str = "quarantine") -> DataFrame:
        return enforce(self.validated, on_invalid)

    def session_info(self, on_invalid: str = "quarantine") -> DataFrame:
        """Session descriptors of passed events, with ``event_time`` and order keys."""
        return extract_session_info(
            self.passed(on_invalid), keys=["line_id", "item_pos", "log_event_id", "event_time"])

    def sessions(self, on_invalid: str = "quarantine") -> DataFrame:
        return build_sessions(self.session_info(on_invalid))

    def fact_rows(self, table: str, on_invalid: str = "quarantine", keys: list = FACT_KEYS) -> DataFrame:
        """Typed rows (with ``line_id, item_pos`` or other columns of the event) before the NOT NULL check."""
        passed = self.passed(on_invalid)
        if "route" in passed.columns:
            # Staged frames are partitioned by route: read only this table's folder.
            passed = passed.filter(F.col("route") == F.lit(table))
        return extract_rows(passed, table, self.prefix, keys=keys)

    def loaded(self, table: str, on_invalid: str = "quarantine") -> DataFrame:
        """Typed rows that satisfy the table's NOT NULL columns (keys dropped)."""
        return loadable(self.fact_rows(table, on_invalid), table).drop(*FACT_KEYS)

    def loaded_with_ids(self, table: str) -> DataFrame:
        """The loaded rows of a fact table, each with the ``log_event_id`` of its delivery."""
        return loadable(extract_rows(self.passed(), table, self.prefix, keys=["log_event_id"]), table)

    def tables(self, employees: DataFrame, on_invalid: str = "quarantine") -> TelemetryTables:
        """The seven typed tables.

        With persistence on, the fact tables and sessions are persisted as
        well: they are narrow typed rows, far smaller than the decoded
        attribute maps, and every report reads them, so the extraction (map
        lookups, number parsing) and the session aggregation run once.
        """
        facts = {t: self.loaded(t, on_invalid) for t in FACT_TABLES}
        sessions = self.sessions(on_invalid)
        if self._persist:
            facts = {t: df.persist(StorageLevel.MEMORY_AND_DISK) for t, df in facts.items()}
            sessions = sessions.persist(StorageLevel.MEMORY_AND_DISK)
        return TelemetryTables(employees=employees, sessions=sessions, **facts)


_EXPORTS: dict = {}


def _app_key(spark: SparkSession) -> str:
    return spark.sparkContext.applicationId


def log_export(spark: SparkSession, source_dir: str,
               prefix: str = DEFAULT_EVENT_PREFIX) -> LogExport:
    """The :class:`LogExport` of a source folder, shared within a Spark app."""
    key = (_app_key(spark), source_dir.rstrip("/"), prefix)
    if key not in _EXPORTS:
        lines = read_log_lines(spark, table_path(spark, source_dir, "log_lines"))
        _EXPORTS[key] = LogExport(lines, prefix)
    return _EXPORTS[key]


def employees_of(spark: SparkSession, source_dir: str, loaded_at=None) -> DataFrame:
    """The employees table loaded from the source folder's staff roster."""
    import datetime as dt
    roster = read_staff_roster(spark, table_path(spark, source_dir, "staff_roster"))
    stamp = loaded_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    return load_employee_roster(roster, stamp)


_TABLES: dict = {}


def telemetry_tables(spark: SparkSession, source_dir: str,
                     on_invalid: str = "quarantine") -> TelemetryTables:
    """The typed tables derived from a source folder, shared within a Spark app."""
    key = (_app_key(spark), source_dir.rstrip("/"), on_invalid)
    if key not in _TABLES:
        _TABLES[key] = log_export(spark, source_dir).tables(
            employees_of(spark, source_dir), on_invalid)
    return _TABLES[key]
