"""Event-bus ingestion with Structured Streaming.

One query decodes and validates each message once and appends the events
to an exactly-once Parquet file sink; three queries read that sink as a file
stream (which sees only committed files), each with its own checkpoint:

* facts    - stateless: route and append the five fact tables.
             ``foreachBatch`` writes each micro-batch under its
             batch id and records it in a commit log last; a replayed batch
             that is already committed is skipped, so a restart neither
             loses nor repeats a message.
* sessions - ``groupBy(session_id)`` with mergeable aggregates (first event
             by ``min_by``, time bounds, count) kept in the state store, in
             update mode.  Each batch appends the changed sessions; the
             sessions table is the latest committed row per session.
* daily    - ``groupBy(date, user_id)`` running totals in the state store;
             daily totals and distinct users are summed from the latest rows.

No watermark is set: sessions have no end marker and late messages must
still count, so state is bounded by the number of sessions and of
(date, user) pairs rather than by time.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, functions as F, types as T

from usagegauge.config import DEFAULT_EVENT_PREFIX, FACT_TABLES
from usagegauge.functions.dates import utc_date
from usagegauge.operators.extraction import (
    event_time, extract_rows, extract_session_info, loadable, not_loadable)
from usagegauge.operators.sessions import SESSION_COLUMNS, session_state, sessions_from_state
from usagegauge.operators.validation import with_validation
from usagegauge.plans.warehouse import Warehouse, read_if_exists, write_all
from usagegauge.session import ensure_dir, is_folder, path_exists, remove_folder
from usagegauge.sources.log_lines import EVENT_TYPE, text_map, with_exact_numbers, with_json_object

BUS_SCHEMA = T.StructType([
    T.StructField("record_id", T.LongType()),
    T.StructField("topic", T.StringType()),
    T.StructField("bus_partition", T.IntegerType()),
    T.StructField("bus_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("payload", T.StringType()),
    T.StructField("published_at", T.TimestampType()),
])

BUS_KEYS = ["record_id"]


def read_bus_messages(spark: SparkSession, path: str) -> DataFrame:
    """The bus table as a batch DataFrame."""
    return spark.read.schema(BUS_SCHEMA).parquet(path)


def bus_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The bus as a stream of Parquet files.

    ``path`` is a folder of message files, or one file whose folder is
    watched for files of the same name pattern.
    """
    reader = spark.readStream.schema(BUS_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    if path.endswith(".parquet") and not is_folder(spark, path):
        folder, name = path.rsplit("/", 1)
        return reader.option("pathGlobFilter", name).parquet(folder)
    return reader.parquet(path)


def decode_payloads(messages: DataFrame, prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    """Each non-empty payload as one validated event, or a ``message_error``.

    Stateless, so it serves batch and streaming frames alike.
    """
    p = F.col("payload")
    m = with_json_object(messages.filter(p.isNotNull() & (p != "")), with_exact_numbers(p),
                         EVENT_TYPE, "event")
    is_event = F.col("event").isNotNull()
    d = m.select(
        "record_id", "published_at", "msg_key",
        F.when(is_event, F.lit("event")).otherwise(F.lit("message_error")).alias("kind"),
        F.when(~is_event, p).alias("raw"),
        F.col("event.body").alias("body"),
        F.when(is_event, text_map(F.col("event.attributes"))).alias("attributes"),
        F.when(is_event, text_map(F.col("event.scope"))).alias("scope"),
        F.when(is_event, text_map(F.col("event.resource"))).alias("resource"))
    return with_validation(d, prefix).withColumn("event_time", event_time())


def passed_events(decoded: DataFrame) -> DataFrame:
    return decoded.filter((F.col("kind") == "event") & F.col("is_valid"))


def bus_session_state(decoded: DataFrame) -> DataFrame:
    info = extract_session_info(passed_events(decoded), keys=["record_id", "event_time"])
    return session_state(info, tie_breakers=("record_id",))


def bus_daily_user_totals(decoded: DataFrame, prefix: str = DEFAULT_EVENT_PREFIX) -> DataFrame:
    req = loadable(extract_rows(passed_events(decoded), "api_requests", prefix, keys=BUS_KEYS),
                   "api_requests")
    return (req.groupBy(utc_date("timestamp").alias("date"), "user_id")
            .agg(F.count(F.lit(1)).cast("bigint").alias("request_count"),
                 F.sum(F.col("input_tokens") + F.col("output_tokens")).cast("bigint")
                 .alias("total_tokens"),
                 F.sum("cost_usd").cast("double").alias("total_cost")))


def as_log_events(decoded: DataFrame) -> DataFrame:
    """Decoded messages in the shape of decoded log events."""
    return decoded.select(
        F.col("record_id").alias("line_id"), F.lit(0).alias("item_pos"), F.lit(None).cast("string").alias("file_path"),
        F.lit(None).cast("string").alias("log_event_id"), "kind", "raw", "body", "attributes", "scope", "resource",
        "errors", "warnings", "is_valid", "event_time")


def load_available_messages(warehouse: Warehouse, messages: DataFrame) -> None:
    """Streams all messages available now into the tables of a warehouse, then stops.

    A later call goes on after the last message loaded.  A batch that is
    repeated after a stop is loaded once.
    """
    def load(batch: DataFrame, batch_id: int) -> None:
        warehouse.load_messages(as_log_events(decode_payloads(batch, warehouse.prefix)), batch_id)

    (messages.writeStream.foreachBatch(load).option("checkpointLocation", f"{warehouse.root}/_checkpoints/bus")
     .trigger(availableNow=True).start().awaitTermination())


#: Marks the commits of compactions.
_MERGED = "merged-"

_FACT_FOLDERS = [f"{kind}/{t}" for kind in ("facts", "quarantine_rows") for t in FACT_TABLES] + ["quarantine"]


def latest_rows(updates: DataFrame, *keys: str) -> DataFrame:
    """The newest row of each key in a log of updates."""
    values = [c for c in updates.columns if c not in ("batch_id", "attempt", *keys)]
    return (updates.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_s"))
            .select(*keys, *[F.col(f"_s.{c}").alias(c) for c in values]))


def attempt_id() -> str:
    """A folder name that partition discovery never takes for a number."""
    return f"a-{uuid.uuid4().hex}"


class BusWarehouse:
    """Sinks and readers of the bus ingestion under one root folder."""

    def __init__(self, spark: SparkSession, root: str, prefix: str = DEFAULT_EVENT_PREFIX):
        self.spark = spark
        self.root = root.rstrip("/")
        self.prefix = prefix
        self._made: set = set()  # folders this object wrote, the only ones it may remove

    # -- commit logs ---------------------------------------------------------
    def _log(self, name: str) -> str:
        return f"{self.root}/_commits/{name}"

    def _committed(self, name: str) -> DataFrame:
        df = read_if_exists(self.spark, self._log(name))
        if df is None:
            return self.spark.createDataFrame([], "batch_id bigint, attempt string")
        return df

    def _is_committed(self, name: str, batch_id: int) -> bool:
        return self._committed(name).filter(F.col("batch_id") == batch_id).limit(1).count() > 0

    def _commit(self, name: str, batch_id: int, attempt: str) -> None:
        (self.spark.createDataFrame([(int(batch_id), attempt)], "batch_id bigint, attempt string")
         .coalesce(1).write.mode("append").parquet(self._log(name)))

    def _batches(self, name: str) -> tuple[list, list]:
        """The commits that make up a log's tables now, and those that a compaction replaced.

        Current are the newest compaction and all batches after the last one it holds.
        """
        commits = sorted((r["batch_id"], r["attempt"]) for r in self._committed(name).collect())
        merged = max((c for c in commits if c[1].startswith(_MERGED)), default=(-1, ""))
        current = [c for c in commits if c == merged or c[0] > merged[0]]
        return current, [c for c in commits if c not in current]

    def _read_batches(self, what: str, batches: list) -> DataFrame | None:
        """The rows of one table in the given batches, with their ``batch_id`` and ``attempt``."""
        if not batches:
            return None
        df = (self.spark.read.option("basePath", f"{self.root}/{what}")
              .parquet(*[self._batch_dir(what, *b) for b in batches]))
        return df.withColumn("batch_id", F.col("batch_id").cast("bigint"))

    def _batch_dir(self, what: str, batch_id: int, attempt: str) -> str:
        return f"{self.root}/{what}/batch_id={int(batch_id)}/attempt={attempt}"

    def _new_dir(self, what: str, batch_id: int, attempt: str) -> str:
        path = self._batch_dir(what, batch_id, attempt)
        self._made.add(path)
        return path

    # -- micro-batch writers ---------------------------------------------------
    def write_facts(self, batch: DataFrame, batch_id: int) -> None:
        if self._is_committed("facts", batch_id):
            return
        attempt = attempt_id()
        batch = batch.persist()
        passed = passed_events(batch)
        writes = {}
        for table in FACT_TABLES:
            rows = extract_rows(passed, table, self.prefix, keys=BUS_KEYS)
            writes[table] = (loadable(rows, table), self._new_dir(f"facts/{table}", batch_id, attempt))
            writes[f"quarantine_rows/{table}"] = (
                not_loadable(rows, table), self._new_dir(f"quarantine_rows/{table}", batch_id, attempt))
        writes["quarantine"] = (
            batch.filter((F.col("kind") != "event") | ~F.col("is_valid"))
            .select("record_id", "kind", "raw", "body", "errors"),
            self._new_dir("quarantine", batch_id, attempt))
        write_all(writes)
        self._commit("facts", batch_id, attempt)
        batch.unpersist()

    def _updates_writer(self, name: str):
        def write(batch: DataFrame, batch_id: int) -> None:
            if self._is_committed(name, batch_id):
                return
            attempt = attempt_id()
            batch.write.parquet(self._new_dir(name, batch_id, attempt))
            self._commit(name, batch_id, attempt)
        return write

    # -- queries -----------------------------------------------------------------
    @property
    def decoded_path(self) -> str:
        return f"{self.root}/decoded"

    def _trigger(self, w, available_now: bool, processing_time: str | None):
        if available_now:
            return w.trigger(availableNow=True)
        if processing_time:
            return w.trigger(processingTime=processing_time)
        return w

    def start_decoding(self, messages: DataFrame, available_now: bool = True,
                       processing_time: str | None = None):
        """Decodes and validates each message once into an exactly-once file sink."""
        decoded = decode_payloads(messages, self.prefix)
        ensure_dir(self.spark, self.decoded_path)
        w = (decoded.writeStream.format("parquet").outputMode("append")
             .option("path", self.decoded_path)
             .option("checkpointLocation", f"{self.root}/_checkpoints/decode"))
        return self._trigger(w, available_now, processing_time).start(), decoded.schema

    def start_loading(self, schema, available_now: bool = True,
                      processing_time: str | None = None) -> list:
        """Starts the facts, sessions and daily queries on the decoded events.

        They read the decoding sink as a file stream, which sees only files
        the sink has committed, so each event is decoded once for all three.
        """
        decoded = self.spark.readStream.schema(schema).parquet(self.decoded_path)
        specs = [
            ("facts", decoded, "append", self.write_facts),
            ("session_updates", bus_session_state(decoded), "update",
             self._updates_writer("session_updates")),
            ("daily_updates", bus_daily_user_totals(decoded, self.prefix), "update",
             self._updates_writer("daily_updates")),
        ]
        queries = []
        for name, df, mode, writer in specs:
            w = (df.writeStream.outputMode(mode).foreachBatch(writer)
                 .option("checkpointLocation", f"{self.root}/_checkpoints/{name}"))
            queries.append(self._trigger(w, available_now, processing_time).start())
        return queries

    def start(self, messages: DataFrame, processing_time: str | None = None) -> list:
        """Starts all four queries continuously on a streaming bus frame."""
        decoding, schema = self.start_decoding(messages, False, processing_time)
        return [decoding] + self.start_loading(schema, False, processing_time)

    def run_available(self, messages: DataFrame) -> None:
        """Processes everything available now, then stops (restartable).

        Decoding runs first; the three loading queries then take every event
        it has committed.
        """
        decoding, schema = self.start_decoding(messages, available_now=True)
        decoding.awaitTermination()
        for q in self.start_loading(schema, available_now=True):
            q.awaitTermination()

    # -- readers -----------------------------------------------------------------
    def fact_table(self, table: str) -> DataFrame | None:
        df = self._read_batches(f"facts/{table}", self._batches("facts")[0])
        return None if df is None else df.drop("batch_id", "attempt")

    def sessions(self) -> DataFrame:
        updates = self._read_batches("session_updates", self._batches("session_updates")[0])
        if updates is None:
            return self.spark.createDataFrame([], _SESSIONS_SCHEMA)
        return sessions_from_state(latest_rows(updates, "session_id")).select(*SESSION_COLUMNS)

    def daily_usage(self) -> DataFrame:
        updates = self._read_batches("daily_updates", self._batches("daily_updates")[0])
        if updates is None:
            return self.spark.createDataFrame(
                [], "date date, request_count bigint, total_tokens bigint, total_cost double, "
                    "active_users bigint")
        return (latest_rows(updates, "date", "user_id").groupBy("date")
                .agg(F.sum("request_count").cast("bigint").alias("request_count"),
                     F.sum("total_tokens").cast("bigint").alias("total_tokens"),
                     F.sum("total_cost").cast("double").alias("total_cost"),
                     F.count(F.lit(1)).cast("bigint").alias("active_users"))
                .orderBy("date"))

    def row_counts(self) -> DataFrame:
        """Rows of the five fact tables and of sessions."""
        parts = []
        for table in FACT_TABLES:
            df = self.fact_table(table)
            n = (df.agg(F.count(F.lit(1)).alias("row_count")) if df is not None else
                 self.spark.createDataFrame([(0,)], "row_count bigint"))
            parts.append(n.select(F.lit(table).alias("table_name"),
                                  F.col("row_count").cast("bigint")))
        parts.append(self.sessions().agg(F.count(F.lit(1)).cast("bigint").alias("row_count"))
                     .select(F.lit("sessions").alias("table_name"), "row_count"))
        return reduce(DataFrame.unionByName, parts)

    # -- compaction ----------------------------------------------------------------
    def _stored(self) -> dict:
        """The folders of each commit log, with what reduces a folder's rows to the current ones
        and the column that partitions it, if any."""
        return {"facts": {what: (lambda rows: rows.drop("batch_id", "attempt"), None) for what in _FACT_FOLDERS},
                "session_updates": {"session_updates": (lambda rows: latest_rows(rows, "session_id"), None)},
                "daily_updates": {"daily_updates": (lambda rows: latest_rows(rows, "date", "user_id"), None)}}

    def compact(self) -> None:
        """Merges all committed batches into one that holds current rows only.

        All tables read the same before and after, and the stream may go on
        meanwhile: batches committed during a compaction stand beside its result.
        One commit per log switches readers over; a compaction that stops before it
        has no effect.  Only one compaction may run at a time.
        """
        for name, tables in self._stored().items():
            batches, _ = self._batches(name)
            if all(attempt.startswith(_MERGED) for _, attempt in batches):
                continue
            last, attempt = batches[-1][0], f"{_MERGED}{uuid.uuid4().hex}"
            write_all({what: (current(self._read_batches(what, batches)).hint("rebalance"),
                              self._new_dir(what, last, attempt), by) for what, (current, by) in tables.items()})
            self._commit(name, last, attempt)

    def remove_superseded(self) -> list:
        """Removes the batches that compactions replaced; call it once no reader uses them.

        Folders that another object wrote are returned instead, for an operator to remove.
        """
        others = []
        for name, tables in self._stored().items():
            for path in [self._batch_dir(what, *b) for b in self._batches(name)[1] for what in tables]:
                if path in self._made:
                    remove_folder(self.spark, path)
                    self._made.discard(path)
                elif path_exists(self.spark, path):
                    others.append(path)
        return others


_SESSIONS_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in SESSION_COLUMNS[:10]]
    + [T.StructField("started_at", T.TimestampType()), T.StructField("ended_at", T.TimestampType()),
       T.StructField("event_count", T.LongType())])
