"""The warehouse: all loads of the typed tables into one folder.

Layout under the warehouse root::

    data/<table>/part=<id>/event_date=.../   what one load wrote into one table
    _commits/<number>-<id>/                  the parts that make up every table

A load writes its parts first and then one commit, which lists all parts from
then on: the old ones it keeps and its own.  Readers take the newest complete
commit, so all tables change together, and a load that stops earlier leaves
nothing visible.  A commit also holds the progress of every source: the log files
and the event-bus batches that are loaded.  That makes each load repeatable.  One
load may write at a time; reading is free.

Besides the seven typed tables, a warehouse stores ``quarantine`` (whole events
held back), ``parse_errors`` and the dashboard's reports.  Sessions are stored as
mergeable state, a part per load, and merged when read.
"""

from __future__ import annotations

import datetime as dt
import uuid
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession, functions as F, types as T

from usagegauge.config import ALL_TABLES, DEFAULT_EVENT_PREFIX, FACT_TABLES
from usagegauge.operators.extraction import extract_session_info, not_loadable_event, required_null, target_table
from usagegauge.operators.validation import enforce
from usagegauge.operators.sessions import (
    merge_session_states, session_state, sessions_from_state)
from usagegauge.plans.pipeline import LogExport, TelemetryTables
from usagegauge.schemas import (
    COLUMN_DEFAULTS, FACT_FILES, OTHER_EVENTS, PARSE_ERRORS, QUARANTINE, SESSION_STATE, TABLE_SCHEMAS, TIME_COLUMNS)
from usagegauge.session import complete_folders, path_exists, remove_folder, setting
from usagegauge.sources.log_files import line_counts, lines_of_files, read_log_files
from usagegauge.sources.roster import load_employee_roster, read_staff_roster

WRITE_MODES = ("append", "overwrite", "errorifexists")
PARTS_SCHEMA = "table_name string, part string, source string, row_count bigint"

# Rows of the commits that record the loaded batches of the event bus.
BUS_PROGRESS = "_bus_batches"

EVENT_ID = ["log_event_id", "content_hash"]


def content_hash() -> F.Column:
    """Hash of an event's body and maps, whatever the order of their keys; NULL differs from empty."""
    maps = [F.array_sort(F.map_entries(c)).alias(c) for c in ("attributes", "scope", "resource")]
    return F.xxhash64(F.to_json(F.struct("body", *maps), {"ignoreNullFields": "false"}))


def new_id() -> str:
    """A sortable, unique load id (UTC time, then random)."""
    now = dt.datetime.now(dt.timezone.utc)
    return f"{now:%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"


def conform(df: DataFrame, table: str) -> DataFrame:
    """Columns of ``df`` matched to the table by name, in table order.

    A table column missing from ``df`` takes its default (0 for the cache
    token counts and ``event_count``, NULL otherwise); a column of ``df``
    the table lacks is an error.
    """
    if table not in TABLE_SCHEMAS:
        raise ValueError(f"unknown table {table!r}")
    schema = TABLE_SCHEMAS[table]
    extra = [c for c in df.columns if c not in schema.fieldNames()]
    if extra:
        raise ValueError(f"columns {extra} are not in table {table}")
    cols = []
    for f in schema.fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            cols.append(F.lit(COLUMN_DEFAULTS.get((table, f.name))).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def replace_table(df: DataFrame, table: str, root: str) -> int:
    """Replaces a standalone table folder by a new version; returns its rows.

    The version is written first and becomes current only when its row is
    appended to ``_versions``; until then, and if the write fails, readers
    keep seeing the old contents.
    """
    spark = df.sparkSession
    version = new_id()
    n = _write_counted(conform(df, table), f"{root}/{table}/version={version}")
    (spark.createDataFrame([(version, n)], "version string, row_count bigint")
     .coalesce(1).write.mode("append").parquet(f"{root}/{table}/_versions"))
    return n


def read_current(spark: SparkSession, table: str, root: str) -> DataFrame:
    """The current version of a table written by :func:`replace_table`."""
    versions = read_if_exists(spark, f"{root}/{table}/_versions")
    latest = None if versions is None else versions.agg(F.max("version")).first()[0]
    if latest is None:
        return spark.createDataFrame([], TABLE_SCHEMAS[table])
    return read_table(spark, f"{root}/{table}/version={latest}", table)


def with_date_partition(df: DataFrame, table: str) -> DataFrame:
    col = TIME_COLUMNS.get(table)
    return df.withColumn("event_date", F.to_date(F.col(col))) if col else df


def write_table(df: DataFrame, table: str, path: str, mode: str = "append") -> DataFrame:
    """Writes rows into a typed table folder by column name.

    ``append`` adds every row, ``overwrite`` replaces the contents (also with
    zero rows), ``errorifexists`` fails when the table exists.  Returns one
    row ``table_name, mode, rows_written``, counted while writing.
    """
    if mode not in WRITE_MODES:
        raise ValueError(f"mode must be one of {WRITE_MODES}")
    rows = conform(df, table)
    obs = Observation(f"write_{table}_{uuid.uuid4().hex[:6]}")
    rows = rows.observe(obs, F.count(F.lit(1)).alias("rows"))
    rows.write.mode(mode).parquet(path)
    written = int(obs.get.get("rows", 0))
    spark = df.sparkSession
    return spark.createDataFrame([(table, mode, written)],
                                 "table_name string, mode string, rows_written bigint")


def read_if_exists(spark: SparkSession, path: str) -> DataFrame | None:
    """The Parquet data at ``path``, or None when nothing was written there."""
    return spark.read.parquet(path) if path_exists(spark, path) else None


def read_table(spark: SparkSession, path: str, table: str) -> DataFrame:
    """A typed table folder, or an empty table when it does not exist.

    A date-partitioned table keeps its ``event_date`` column, so date filters
    prune partitions.
    """
    schema = TABLE_SCHEMAS[table]
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    # a write of no rows to a date-partitioned table leaves no file to infer from
    df = spark.read.schema(schema).parquet(path)
    cols = [F.col(f.name).cast(f.dataType) for f in schema.fields]
    if "event_date" in df.columns:
        cols.append(F.col("event_date"))
    return df.select(*cols)


class Warehouse:
    """The typed tables of a warehouse folder, and the loads that change them."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = DEFAULT_EVENT_PREFIX):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._made: set = set()  # folders this object wrote, the only ones it may remove

    # -- commits ---------------------------------------------------------------
    def commits(self) -> list:
        """Names of all complete commits, oldest first."""
        return complete_folders(self.spark, f"{self.root}/_commits")

    def parts(self) -> list:
        """The parts of all tables as of the newest commit."""
        names = self.commits()
        if not names:
            return []
        return self.spark.read.schema(PARTS_SCHEMA).parquet(f"{self.root}/_commits/{names[-1]}").collect()

    def commit(self, added: list, dropped=lambda part: False) -> None:
        """Makes the parts ``added`` visible and those that ``dropped`` holds for invisible."""
        names = self.commits()
        parts = [tuple(p) for p in self.parts() if not dropped(p)] + added
        number = int(names[-1].split("-")[0]) + 1 if names else 1
        (self.spark.createDataFrame(parts, PARTS_SCHEMA).coalesce(1)
         .write.mode("errorifexists").parquet(f"{self.root}/_commits/{number:012d}-{uuid.uuid4().hex[:8]}"))

    def part_dir(self, table: str, part: str) -> str:
        return f"{self.root}/data/{table}/part={part}"

    def _write(self, writes: dict, source: str, part: str) -> list:
        """Writes one part per table; ``writes`` maps tables to rows and their partition column."""
        paths = {t: self.part_dir(t, part) for t in writes}
        self._made |= set(paths.values())
        rows = write_all({t: (df, paths[t], by) for t, (df, by) in writes.items()})
        return [(t, part, source, n) for t, n in rows.items()]

    def discard(self, paths) -> list:
        """Removes folders this object wrote; returns the others, for an operator to remove."""
        others = []
        for path in paths:
            if path in self._made:
                remove_folder(self.spark, path)
                self._made.discard(path)
            else:
                others.append(path)
        return others

    # -- reading ---------------------------------------------------------------
    def _stored(self, table: str, schema: T.StructType, source: str | None = None) -> DataFrame:
        """All rows of a stored table, with the ``part`` they stand in."""
        schema = T.StructType([*schema.fields, T.StructField("part", T.StringType())])
        paths = [self.part_dir(table, p["part"]) for p in self.parts()
                 if p["table_name"] == table and p["row_count"] and source in (None, p["source"])]
        if not paths:
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).option("basePath", f"{self.root}/data/{table}").parquet(*paths)

    def session_state(self, source: str | None = None) -> DataFrame:
        """One state per session over all loads (of one source, if given)."""
        return merge_session_states(self._stored("session_state", SESSION_STATE, source).drop("part"))

    def read(self, table: str, source: str | None = None) -> DataFrame:
        """A typed table (the rows of one source, if given).

        Fact tables carry ``event_date``, so that date filters read only those days.
        """
        if table == "sessions":
            return conform(sessions_from_state(self.session_state(source)), "sessions")
        schema = TABLE_SCHEMAS[table]
        if table in FACT_TABLES:
            schema = T.StructType([*schema.fields, T.StructField("event_date", T.DateType())])
        return self._stored(table, schema, source).drop("part")

    def quarantine(self) -> DataFrame:
        """Whole events held back from the fact tables, with their errors."""
        return self._stored("quarantine", QUARANTINE).drop("part")

    def parse_errors(self) -> DataFrame:
        """Lines and messages that could not be decoded."""
        return self._stored("parse_errors", PARSE_ERRORS).drop("part")

    def loaded_files(self) -> DataFrame:
        return self._stored("loaded_files", T.StructType([T.StructField("file_path", T.StringType())])).drop("part")

    def tables(self) -> TelemetryTables:
        return TelemetryTables(**{t: self.read(t) for t in ALL_TABLES})

    def table_stats(self, source: str | None = None) -> DataFrame:
        """Row count of each of the seven tables, 0 when empty."""
        return reduce(DataFrame.unionByName, [
            self.read(t, source).agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
            .select(F.lit(t).alias("table_name"), "row_count") for t in ALL_TABLES])

    # -- loading ---------------------------------------------------------------
    def stage(self, decoded: DataFrame, part: str) -> LogExport:
        """Writes decoded events once, for all later steps of a load to read."""
        path = f"{self.root}/_staging/{part}"
        self._made.add(path)
        return LogExport.from_decoded(stage(decoded, path, self.prefix), self.prefix)

    def _event_writes(self, staged: LogExport, on_invalid: str) -> dict:
        """Fact rows, session state and quarantine of staged events."""
        writes = {}
        hashed = LogExport.from_decoded(staged.decoded.withColumn("content_hash", content_hash()), self.prefix)
        for table in FACT_TABLES:
            rows = with_date_partition(hashed.fact_rows(table, on_invalid, EVENT_ID).filter(~required_null(table)), table)
            writes[table] = (rows.select(*[F.col(f.name).cast(f.dataType) for f in FACT_FILES[table].fields]), "event_date")
        passed = F.lit(True) if on_invalid == "keep" else F.col("is_valid")
        held = staged.held().withColumn("counted", passed).filter(~passed | not_loadable_event(self.prefix))
        writes["session_state"] = (session_state(staged.session_info(on_invalid)), None)
        writes["quarantine"] = (held.select(*QUARANTINE.fieldNames()), None)
        others = hashed.passed(on_invalid)
        if "held" in others.columns:  # staged: the other folders hold only rows of the fact tables
            others = others.filter((F.col("route") == OTHER_ROUTE) | F.col("held"))
        others = others.filter(target_table(self.prefix).isNull() | not_loadable_event(self.prefix))
        writes["other_events"] = (extract_session_info(others, keys=EVENT_ID).select(*OTHER_EVENTS.fieldNames()), None)
        return writes

    def load_export(self, log_lines: DataFrame, roster: DataFrame, on_invalid: str = "quarantine", loaded_at=None,
                    replace: bool = True, report=None) -> None:
        """Loads all given log lines and the roster.

        ``replace`` takes the place of everything loaded from log files before;
        otherwise the lines are added.  Rows from the event bus stay.  ``report``
        may add further tables, computed from the staged events.  A roster that
        breaks its key, or under ``on_invalid='fail'`` an invalid event, stops
        the load before anything is written.
        """
        employees = load_employee_roster(roster, loaded_at or dt.datetime.now(dt.timezone.utc).replace(microsecond=0))
        decoded = LogExport(log_lines, self.prefix, persist=False)
        if on_invalid == "fail":
            enforce(decoded.validated, "fail")
        part = new_id()
        staged = self.stage(decoded.decoded, part)
        writes = self._event_writes(staged, on_invalid)
        writes["parse_errors"] = (staged.parse_errors(), None)
        writes["employees"] = (conform(employees, "employees"), None)
        writes["loaded_files"] = (log_lines.select("file_path").distinct(), None)
        writes |= report(staged) if report else {}
        added = self._write(writes, "export", part)
        self.commit(added, lambda p: p["table_name"] == "employees" or (replace and p["source"] == "export"))
        self.discard([f"{self.root}/_staging/{part}"])

    def load_new_files(self, log_lines: DataFrame, roster: DataFrame, loaded_at=None, max_files: int | None = None) -> int:
        """Adds the files not loaded yet, whole and oldest landing first; returns their number.

        At most ``max_files`` are loaded.  Without new files nothing changes.
        """
        pending = (log_lines.select("file_path", "landed_at").join(self.loaded_files(), "file_path", "left_anti")
                   .groupBy("file_path").agg(F.min("landed_at").alias("landed_at")))
        if max_files is not None:
            pending = pending.orderBy("landed_at", "file_path").limit(int(max_files))
        path = f"{self.root}/_staging/files-{new_id()}"
        self._made.add(path)
        pending.select("file_path").write.parquet(path)
        files = self.spark.read.schema("file_path string").parquet(path)
        found = files.count()
        if found:
            self.load_export(lines_of_files(log_lines, files), roster, loaded_at=loaded_at, replace=False)
        self.discard([path])
        return found

    def load_messages(self, decoded: DataFrame, batch_id: int) -> None:
        """Adds a batch of decoded event-bus messages, unless it is loaded already."""
        if any(p["table_name"] == BUS_PROGRESS and int(p["part"]) >= batch_id for p in self.parts()):
            return
        part = new_id()
        staged = self.stage(decoded, part)
        writes = self._event_writes(staged, "quarantine") | {"parse_errors": (staged.parse_errors(), None)}
        added = self._write(writes, "bus", part)
        self.commit([*added, (BUS_PROGRESS, str(int(batch_id)), "bus", 0)], lambda p: p["table_name"] == BUS_PROGRESS)
        self.discard([f"{self.root}/_staging/{part}"])

    def store_reports(self, reports: dict) -> None:
        """Replaces stored reports (rows by report name), all at once."""
        tables = {f"report_{name}": (df, None) for name, df in reports.items()}
        self.commit(self._write(tables, "reports", new_id()), lambda p: p["table_name"] in tables)

    def read_report(self, name: str) -> DataFrame:
        """A stored report."""
        part, = [p["part"] for p in self.parts() if p["table_name"] == f"report_{name}"]
        return self.spark.read.parquet(self.part_dir(f"report_{name}", part))

    # -- changing what is loaded -------------------------------------------------
    def _sources(self, table: str) -> list:
        return sorted({p["source"] for p in self.parts() if p["table_name"] == table and p["row_count"]})

    def replay_quarantine(self) -> None:
        """Loads the events held back as invalid after all.

        Events whose row would lack a required value stay in quarantine, but
        count in their session from then on.  A second replay finds nothing.
        """
        for source in self._sources("quarantine"):
            held = self._stored("quarantine", QUARANTINE, source).drop("part")
            rejected = held.filter(~F.col("counted"))
            if rejected.isEmpty():
                continue
            writes = self._event_writes(LogExport.from_decoded(rejected, self.prefix), "keep")
            writes["quarantine"] = (held.filter(F.col("counted") | not_loadable_event(self.prefix))
                                    .withColumn("counted", F.lit(True)), None)
            self.commit(self._write(writes, source, new_id()),
                        lambda p: (p["table_name"], p["source"]) == ("quarantine", source))

    def erase_users(self, emails) -> dict:
        """Erases people by e-mail address (letter case aside); returns the rows removed per table.

        Rows without an address go too if they carry a user id that any row of
        theirs has.  Quarantined events follow the same rule; undecodable texts
        go if they contain an address or id.  Only parts that hold such rows are
        written anew.  Folders of older loads that hold erased rows are listed
        by :meth:`superseded`, for an operator to remove.
        """
        emails = sorted({e.lower() for e in emails})
        named = F.lower("email").isin(emails)
        ids = sorted(r[0] for r in reduce(DataFrame.union, [
            self.read(t).filter(named & (F.col("user_id") != "")).select("user_id")
            for t in ("sessions", *FACT_TABLES)]).distinct().collect())
        theirs = F.coalesce(named, F.lit(False)) | F.coalesce(F.col("user_id").isin(ids), F.lit(False))
        removed = {t: 0 for t in ALL_TABLES}
        part, added, gone = new_id(), [], set()

        sessions = self.session_state()
        of_session = sessions.select("session_id", "first.email", "first.user_id").filter(theirs).select("session_id")
        removed["sessions"] = of_session.count()
        if removed["sessions"]:
            for source in self._sources("session_state"):
                kept = self.session_state(source).join(of_session, "session_id", "left_anti")
                added += self._write({"session_state": (kept, None)}, source, f"{part}-{source}")
            gone |= {("session_state", p["part"]) for p in self.parts() if p["table_name"] == "session_state"}

        of_event = F.coalesce(F.lower(F.col("attributes")["user.email"]).isin(emails), F.lit(False)) | F.coalesce(
            F.col("attributes")["user.id"].isin(ids), F.lit(False))
        in_text = reduce(lambda a, b: a | b, [F.contains(F.lower("raw"), F.lit(x.lower())) for x in [*emails, *ids]], F.lit(False))
        stored = {t: (FACT_FILES[t], theirs, "event_date") for t in FACT_TABLES}
        stored |= {"employees": (TABLE_SCHEMAS["employees"], F.coalesce(named, F.lit(False)), None),
                   "other_events": (OTHER_EVENTS, theirs, None), "quarantine": (QUARANTINE, of_event, None), "parse_errors": (PARSE_ERRORS, in_text, None)}
        sources = {(p["table_name"], p["part"]): p["source"] for p in self.parts()}
        for table, (schema, matches, by) in stored.items():
            rows = self._stored(table, schema)
            for old, n in rows.filter(matches).groupBy("part").count().collect():
                removed[table] = removed.get(table, 0) + n
                kept = rows.filter((F.col("part") == old) & ~matches).drop("part")
                added += self._write({table: (kept, by)}, sources[table, old], f"{part}-{len(added)}")
                gone.add((table, old))
        if gone:
            self.commit(added, lambda p: (p["table_name"], p["part"]) in gone)
        self.discard(self.superseded())
        return removed

    def remove_repeated_events(self) -> dict:
        """Keeps one delivery of each event; returns the rows removed per table.

        Events are the same if their log event id, body, attributes, scope and
        resource are; an event without an id always stays.  For sessions, whose
        ``event_count`` then counts each event once, the sum of the drops is
        returned.  Only parts that hold repeated events are written anew.
        """
        removed, part, added, gone, surplus = {t: 0 for t in ALL_TABLES}, new_id(), [], set(), []
        for table, schema in {**FACT_FILES, "other_events": OTHER_EVENTS}.items():
            rows = self._stored(table, schema, "export")
            repeated = (rows.filter(F.col("log_event_id").isNotNull()).groupBy(*EVENT_ID)
                        .agg(F.count(F.lit(1)).alias("n"), F.min("session_id").alias("session_id"),
                             F.collect_set("part").alias("parts")).filter("n > 1"))
            touched = [r[0] for r in repeated.select(F.explode("parts")).distinct().collect()]
            if not touched:
                continue
            rows = rows.filter(F.col("part").isin(touched)).drop("part")
            once = rows.join(repeated, EVENT_ID, "left_semi").dropDuplicates(EVENT_ID)
            kept = rows.join(repeated, EVENT_ID, "left_anti").unionByName(once)
            new = self._write({table: (kept, "event_date" if table in FACT_TABLES else None)}, "export", part)
            before = sum(p["row_count"] for p in self.parts() if p["table_name"] == table and p["part"] in touched)
            removed[table] = before - new[0][3]
            added += new
            gone |= {(table, p) for p in touched}
            surplus.append(repeated.select("session_id", (F.col("n") - 1).alias("surplus")))
        if surplus:
            per_session = reduce(DataFrame.unionByName, surplus).groupBy("session_id").agg(F.sum("surplus").alias("surplus"))
            state = self.session_state("export")
            removed["sessions"] = per_session.join(state, "session_id", "left_semi").agg(F.sum("surplus")).first()[0] or 0
            counted = F.col("event_count") - F.coalesce("surplus", F.lit(0))
            state = state.join(per_session, "session_id", "left").withColumn("event_count", counted).drop("surplus")
            added += self._write({"session_state": (state, None)}, "export", part)
            gone |= {("session_state", p["part"]) for p in self.parts()
                     if p["table_name"] == "session_state" and p["source"] == "export"}
            self.commit(added, lambda p: (p["table_name"], p["part"]) in gone)
            self.discard(self.superseded())
        return {t: removed[t] for t in ALL_TABLES}

    def superseded(self) -> list:
        """Folders of parts that no longer belong to a table."""
        live = {(p["table_name"], p["part"]) for p in self.parts()}
        tables = {t for t, _ in live} | {"session_state", "quarantine", "parse_errors", *ALL_TABLES}
        return [f"{self.root}/data/{t}/{name}" for t in sorted(tables)
                for name in complete_folders(self.spark, f"{self.root}/data/{t}")
                if (t, name.removeprefix("part=")) not in live]

    def compact(self) -> None:
        """Merges the parts of each source and table into one; all tables read the same afterwards."""
        part, added, gone = new_id(), [], set()
        groups: dict = {}
        for p in self.parts():
            if p["table_name"] in (*FACT_TABLES, "session_state", "quarantine", "parse_errors", "other_events", "loaded_files"):
                groups.setdefault((p["source"], p["table_name"]), []).append(p["part"])
        schemas = {"quarantine": QUARANTINE, "parse_errors": PARSE_ERRORS, "other_events": OTHER_EVENTS, **FACT_FILES}
        for (source, table), parts in groups.items():
            if len(parts) < 2:
                continue
            if table == "session_state":
                rows, by = self.session_state(source), None
            elif table == "loaded_files":
                rows, by = self.loaded_files().distinct(), None
            else:
                rows = self._stored(table, schemas[table], source).drop("part")
                by = "event_date" if table in FACT_TABLES else None
            added += self._write({table: (rows, by)}, source, f"{part}-{source}")
            gone |= {(table, p) for p in parts}
        if gone:
            self.commit(added, lambda p: (p["table_name"], p["part"]) in gone)


def _write_counted(df: DataFrame, path: str, partition: str | None = None) -> int:
    """Writes new files at ``path`` and returns the rows written.

    A date-partitioned write is rebalanced on the partition column first:
    adaptive execution then coalesces small dates and splits a heavy date
    across tasks, so files are neither tiny nor one task's worth of a skew.
    """
    obs = Observation(f"w_{uuid.uuid4().hex[:8]}")
    if partition:
        df = df.hint("rebalance", partition)
    w = df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists")
    if partition:
        w = w.partitionBy(partition)
    w.parquet(path)
    return int(obs.get.get("rows", 0))


# Route folder of staged rows that load into no fact table.
OTHER_ROUTE = "other"

# Bytes a task buffers for each staged file it writes.
STAGED_ROW_GROUP = 32 << 20


# Independent writes of one load that run as concurrent Spark jobs.
MAX_CONCURRENT_WRITES = 8


def write_all(writes: dict) -> dict:
    """Runs independent writes as concurrent Spark jobs; rows written per key.

    ``writes`` maps a key to ``(df, path)`` or ``(df, path, partition)``.
    Each write is its own job, submitted from its own thread, so small
    outputs overlap their fixed costs and large ones share the executors.
    The first failure is raised after all writes have ended; nothing is
    committed by this function, so a failed load stays invisible.
    """
    if not writes:
        return {}
    with ThreadPoolExecutor(max_workers=min(len(writes), MAX_CONCURRENT_WRITES)) as pool:
        futures = {k: pool.submit(_write_counted, *args) for k, args in writes.items()}
        return {k: f.result() for k, f in futures.items()}


def stage(decoded: DataFrame, path: str, prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    """Writes the decoded, validated frame once and reads it back.

    This cuts the lineage: every later output reads the staged files instead
    of decoding the JSON again, and a lost executor recomputes from them.
    The files are partitioned by ``route``, the fact table of the event's
    body (``other`` for any other row), and by ``held``, whether the event is
    invalid or lacks a value its table requires.  So each fact table, and
    quarantine, reads only its own folders rather than every staged attribute map.

    Each task keeps a file open per folder.  The alternative, sorting its rows
    by folder first, takes memory in proportion to the task's whole input.
    """
    held = (F.col("kind") == "event") & (~F.col("is_valid") | not_loadable_event(prefix))
    routed = decoded.withColumns({"route": F.coalesce(target_table(prefix), F.lit(OTHER_ROUTE)),
                                  "held": F.coalesce(held, F.lit(False))})
    with setting(decoded.sparkSession, "spark.sql.maxConcurrentOutputFileWriters", 2 * (len(FACT_TABLES) + 1)):
        (routed.write.mode("errorifexists").option("parquet.block.size", STAGED_ROW_GROUP)
         .partitionBy("route", "held").parquet(path))
    return decoded.sparkSession.read.schema(routed.schema).parquet(path)


def ingest_telemetry(spark: SparkSession, log_lines: DataFrame, roster: DataFrame, root: str,
                     on_invalid: str = "quarantine", loaded_at=None,
                     prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    """Full refresh: decode, validate and load all seven tables.

    Returns the rows per table, all seven always present.
    """
    wh = Warehouse(spark, root, prefix)
    wh.load_export(log_lines, roster, on_invalid, loaded_at)
    return wh.table_stats()


def ingest_incremental(spark: SparkSession, log_lines: DataFrame, roster: DataFrame,
                       root: str, files_per_run: int | None = None, loaded_at=None,
                       prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    """Loads every file not loaded yet, ``files_per_run`` at a time, then counts the tables.

    It continues where any earlier load of the warehouse stopped, a full refresh
    included; calling it again later picks up files that landed since.
    """
    wh = Warehouse(spark, root, prefix)
    while wh.load_new_files(log_lines, roster, loaded_at, files_per_run) and files_per_run is not None:
        pass
    return wh.table_stats()


FILE_REPORT = T.StructType([T.StructField("file_path", T.StringType())] + [
    T.StructField(c, T.LongType()) for c in ("line_count", "batch_count", "event_count", "error_count",
                                             "first_error_line", "fact_rows")])


def ingest_export_files(spark: SparkSession, folder: str, roster_path: str, root: str, loaded_at=None,
                        prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    """Full refresh straight from raw JSON-lines files and the roster's CSV file.

    Returns a report per file: its lines, batches, events, parse errors with the
    number of the first line that has one, and the rows it gave the fact tables.
    """
    wh = Warehouse(spark, root, prefix)
    kept = f"{wh.root}/_staging/lines-{new_id()}"

    def keep(rows: DataFrame) -> DataFrame:
        wh._made.add(kept)
        rows.write.parquet(kept)
        return spark.read.schema(rows.schema).parquet(kept)

    def per_file(staged: LogExport) -> dict:
        kind, count = F.col("kind"), lambda what: F.count_if(what).cast("bigint")
        error = kind.isin("line_error", "message_error")
        loaded = (kind == "event") & (F.col("route") != OTHER_ROUTE) & ~F.col("held")
        found = staged.decoded.groupBy("file_path").agg(
            count(F.col("line_head") & (kind != "line_error")).alias("batch_count"),
            count(kind == "event").alias("event_count"), count(error).alias("error_count"),
            F.min(F.when(error, F.col("line_no"))).cast("bigint").alias("first_error_line"),
            count(loaded).alias("fact_rows"))
        counts = ("batch_count", "event_count", "error_count", "fact_rows")
        rows = line_counts(lines).join(found, "file_path", "left").fillna(0, counts)
        return {"file_report": (rows.select(*FILE_REPORT.fieldNames()), None)}

    try:
        lines = read_log_files(spark, folder, keep=keep)
        wh.load_export(lines, read_staff_roster(spark, roster_path), loaded_at=loaded_at, report=per_file)
    finally:
        wh.discard([kept])
    return wh._stored("file_report", FILE_REPORT).drop("part")


def load_counts(first: DataFrame, *others: DataFrame, names: tuple) -> DataFrame:
    """Row counts of several states of the tables side by side, a column for each."""
    out = first.withColumnRenamed("row_count", names[0])
    for stats, name in zip(others, names[1:]):
        out = out.join(stats.withColumnRenamed("row_count", name), "table_name")
    return out
