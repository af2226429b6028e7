"""One job per report or pipeline step, each a function of ``(spark, source_dir)``.

``source_dir`` is a folder holding the raw tables ``log_lines``,
``bus_messages`` and ``staff_roster`` (Parquet).  Report jobs read the typed
tables that the ingestion pipeline derives from the raw tables; within one
Spark application the decoded events are computed once and shared.  Jobs
that write (ingestion, ``write_table``, streams) put their output in a fresh
folder under the cluster's shared checkpoint folder.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, functions as F

from usagegauge.operators import metrics as M
from usagegauge.operators import people as P
from usagegauge.operators import reports as R
from usagegauge.operators import shaping as D
from usagegauge.operators import trends as X
from usagegauge.operators import turns as U
from usagegauge.operators import validation as V
from usagegauge.operators.common import filter_date_range, match_employees
from usagegauge.operators.extraction import parse_event_times, route_events as _route
from usagegauge.plans import warehouse as W
from usagegauge.plans.pipeline import employees_of, log_export, table_path, telemetry_tables
from usagegauge.session import ensure_utc, shared_dir
from usagegauge.sources import log_lines as L
from usagegauge.sources.log_files import lines_of_files
from usagegauge.sources.roster import read_staff_roster


def job(fn):
    """Marks a ``(spark, source_dir)`` job; computes calendar values in UTC."""
    @functools.wraps(fn)
    def run(spark: SparkSession, source_dir: str, *args, **kwargs) -> DataFrame:
        ensure_utc(spark)
        return fn(spark, source_dir, *args, **kwargs)
    return run


def _tables(spark, source_dir):
    return telemetry_tables(spark, source_dir)


# --- decoding ---------------------------------------------------------------

@job
def scan_log_batches(spark, source_dir):
    """Each non-blank log line as a batch or a parse error."""
    return log_export(spark, source_dir).scan()


@job
def explode_log_events(spark, source_dir):
    """One row per log event item that carries a message."""
    return log_export(spark, source_dir).decoded_items.select(
        "line_id", "item_pos", "log_event_id", "log_ts", "inline")


@job
def decode_messages(spark, source_dir):
    """Every decoded event: body and attribute, scope and resource maps."""
    return log_export(spark, source_dir).events.select(
        "line_id", "item_pos", "body", "attributes", "scope", "resource")


@job
def parse_event_time(spark, source_dir):
    """The UTC instant of each event's ``event.timestamp`` text."""
    return parse_event_times(log_export(spark, source_dir).events)


@job
def event_type_distribution(spark, source_dir):
    """Decoded events per body before validation (absent body as '')."""
    ev = log_export(spark, source_dir).events
    return (ev.groupBy(F.coalesce("body", F.lit("")).alias("body"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("event_count"))
            .orderBy(F.desc("event_count"), F.asc("body")))


@job
def parse_report(spark, source_dir, errors_dir=None):
    """Batches parsed, events decoded and parse errors, in one row.

    Every error is listed with its file, stage and raw text in ``errors_dir``
    (a fresh folder under the shared one by default).
    """
    export = log_export(spark, source_dir)
    export.parse_errors().write.parquet(errors_dir or output_dir(spark, "parse_errors"))
    return export.report()


@job
def parse_error_list(spark, source_dir):
    """Every parse error with its file, stage (line or message) and raw text."""
    return log_export(spark, source_dir).parse_errors()


# --- validation -------------------------------------------------------------

@job
def check_required_fields(spark, source_dir):
    return V.check_required_fields(log_export(spark, source_dir).events)


@job
def check_timestamp_format(spark, source_dir):
    return V.check_timestamp_format(log_export(spark, source_dir).events)


@job
def check_numeric_fields(spark, source_dir):
    return V.check_numeric_fields(log_export(spark, source_dir).events)


@job
def check_categorical_fields(spark, source_dir):
    return V.check_categorical_fields(log_export(spark, source_dir).events)


@job
def validate_events(spark, source_dir, on_invalid: str = "quarantine", quarantine_dir=None):
    """Every event with its verdict.

    ``quarantine`` also writes the invalid events with their errors to
    ``quarantine_dir`` (a fresh folder under the shared one by default);
    ``fail`` stops at the first invalid one.
    """
    v = log_export(spark, source_dir).validated
    verdicts = v.select("line_id", "item_pos", "body", "is_valid", "errors", "warnings")
    if on_invalid == "fail":
        V.enforce(v, "fail")
    elif on_invalid == "quarantine":
        verdicts.where("NOT is_valid").drop("is_valid").write.parquet(
            quarantine_dir or output_dir(spark, "quarantine"))
    return verdicts


@job
def validation_summary(spark, source_dir):
    return V.validation_summary(log_export(spark, source_dir).validated)


@job
def validation_errors_by_type(spark, source_dir):
    return V.validation_errors_by_type(log_export(spark, source_dir).validated)


# --- routing, extraction, sessions -----------------------------------------

@job
def route_events(spark, source_dir, prefix: str | None = None):
    ex = log_export(spark, source_dir)
    return _route(ex.passed(), prefix or ex.prefix)


@job
def extract_session_info(spark, source_dir):
    return log_export(spark, source_dir).session_info().drop("log_event_id", "event_time")


@job
def build_sessions(spark, source_dir):
    return log_export(spark, source_dir).sessions()


def _extract(table):
    @job
    def run(spark, source_dir):
        return log_export(spark, source_dir).fact_rows(table)
    run.__name__ = f"extract_{table}"
    run.__doc__ = f"Typed {table} rows of the passed events, before the NOT NULL check."
    return run


extract_api_requests = _extract("api_requests")
extract_tool_decisions = _extract("tool_decisions")
extract_tool_results = _extract("tool_results")
extract_user_prompts = _extract("user_prompts")
extract_api_errors = _extract("api_errors")


@job
def load_employee_roster(spark, source_dir, loaded_at=None, warehouse_dir=None):
    """Replaces the employees table by the staff roster, stamped with ``loaded_at``.

    A roster with a duplicate or NULL e-mail, or a NULL required value, fails
    before anything is written, so the table keeps its old contents.
    """
    employees = employees_of(spark, source_dir, loaded_at)
    root = warehouse_dir or output_dir(spark, "roster")
    W.replace_table(employees, "employees", root)
    return W.read_current(spark, "employees", root)


# --- reports ----------------------------------------------------------------

@job
def filter_date_range_job(spark, source_dir, start_date="2026-02-01", end_date="2026-02-28"):
    """Loaded API requests whose UTC date lies in the inclusive range."""
    return filter_date_range(_tables(spark, source_dir).api_requests, start_date, end_date)


@job
def overview_metrics(spark, source_dir, start_date=None, end_date=None):
    return R.overview_metrics(_tables(spark, source_dir).api_requests, start_date, end_date)


@job
def tokens_by_practice(spark, source_dir, start_date=None, end_date=None):
    t = _tables(spark, source_dir)
    return R.tokens_by_practice(t.api_requests, t.employees, start_date, end_date)


@job
def model_mix_by_practice(spark, source_dir, start_date=None, end_date=None):
    t = _tables(spark, source_dir)
    return R.model_mix_by_practice(t.api_requests, t.employees, start_date, end_date)


@job
def tokens_by_level(spark, source_dir, start_date=None, end_date=None):
    t = _tables(spark, source_dir)
    return R.tokens_by_level(t.api_requests, t.employees, start_date, end_date)


@job
def tokens_by_location(spark, source_dir, start_date=None, end_date=None):
    t = _tables(spark, source_dir)
    return R.tokens_by_location(t.api_requests, t.employees, start_date, end_date)


@job
def tokens_by_model(spark, source_dir, start_date=None, end_date=None):
    return R.tokens_by_model(_tables(spark, source_dir).api_requests, start_date, end_date)


@job
def daily_token_usage(spark, source_dir, start_date=None, end_date=None):
    return R.daily_token_usage(_tables(spark, source_dir).api_requests, start_date, end_date)


@job
def hourly_usage_pattern(spark, source_dir, start_date=None, end_date=None):
    return R.hourly_usage_pattern(_tables(spark, source_dir).api_requests, start_date, end_date)


@job
def weekday_usage_pattern(spark, source_dir, start_date=None, end_date=None):
    return R.weekday_usage_pattern(_tables(spark, source_dir).api_requests, start_date, end_date)


@job
def usage_heatmap(spark, source_dir, start_date=None, end_date=None):
    return R.usage_heatmap(_tables(spark, source_dir).api_requests, start_date, end_date)


@job
def session_statistics(spark, source_dir, start_date=None, end_date=None):
    return R.session_statistics(_tables(spark, source_dir).sessions, start_date, end_date)


@job
def sessions_per_user(spark, source_dir, top_n=20, start_date=None, end_date=None):
    t = _tables(spark, source_dir)
    return R.sessions_per_user(t.sessions, t.employees, top_n, start_date, end_date)


@job
def tool_usage_summary(spark, source_dir, start_date=None, end_date=None):
    t = _tables(spark, source_dir)
    return R.tool_usage_summary(t.tool_decisions, t.tool_results, start_date, end_date)


@job
def tool_usage_by_practice(spark, source_dir, start_date=None, end_date=None):
    t = _tables(spark, source_dir)
    return R.tool_usage_by_practice(t.tool_results, t.employees, start_date, end_date)


@job
def top_users_by_tokens(spark, source_dir, top_n=10, start_date=None, end_date=None):
    t = _tables(spark, source_dir)
    return R.top_users_by_tokens(t.api_requests, t.employees, top_n, start_date, end_date)


@job
def top_users_by_cost(spark, source_dir, top_n=10, start_date=None, end_date=None):
    t = _tables(spark, source_dir)
    return R.top_users_by_cost(t.api_requests, t.employees, top_n, start_date, end_date)


@job
def token_efficiency(spark, source_dir, start_date=None, end_date=None):
    return R.token_efficiency(_tables(spark, source_dir).api_requests, start_date, end_date)


@job
def error_summary(spark, source_dir, start_date=None, end_date=None):
    return R.error_summary(_tables(spark, source_dir).api_errors, start_date, end_date)


@job
def error_rate_by_day(spark, source_dir, start_date=None, end_date=None):
    t = _tables(spark, source_dir)
    return R.error_rate_by_day(t.api_requests, t.api_errors, start_date, end_date)


@job
def date_range(spark, source_dir):
    return R.date_range(_tables(spark, source_dir).api_requests)


@job
def adhoc_sql(spark, source_dir, query=None, args=("2026-01-01",)):
    """User Spark SQL over the seven typed tables, with positional parameters.

    The tables are registered as temporary views under their own names.  By
    default it runs the daily active users and cost question from the given
    date on.
    """
    from usagegauge.plans.adhoc import DAILY_USERS_AND_COST_SQL, adhoc_sql as run_sql
    return run_sql(spark, _tables(spark, source_dir), query or DAILY_USERS_AND_COST_SQL,
                   list(args) if args else None)


@job
def error_retry_profile(spark, source_dir, start_date=None, end_date=None):
    return R.error_retry_profile(_tables(spark, source_dir).api_errors, start_date, end_date)


@job
def cache_token_share(spark, source_dir, start_date=None, end_date=None):
    return R.cache_token_share(_tables(spark, source_dir).api_requests, start_date, end_date)


@job
def session_length_by_practice(spark, source_dir, start_date=None, end_date=None):
    t = _tables(spark, source_dir)
    return R.session_length_by_practice(t.sessions, t.employees, start_date, end_date)


@job
def tool_rejections_by_source(spark, source_dir, start_date=None, end_date=None):
    return R.tool_rejections_by_source(_tables(spark, source_dir).tool_decisions,
                                       start_date, end_date)


@job
def weekly_adoption_by_practice(spark, source_dir):
    t = _tables(spark, source_dir)
    return X.weekly_adoption_by_practice(t.api_requests, t.employees)


@job
def prompt_turns(spark, source_dir):
    t = _tables(spark, source_dir)
    return U.prompt_turns(t.user_prompts, t.api_requests, t.tool_results, t.api_errors)


@job
def prompt_to_request_latency(spark, source_dir):
    t = _tables(spark, source_dir)
    return U.prompt_to_request_latency(t.user_prompts, t.api_requests)


@job
def monthly_chargeback(spark, source_dir):
    from usagegauge.operators.billing import monthly_chargeback as charge
    requests = log_export(spark, source_dir).loaded_with_ids("api_requests")
    return charge(requests, _tables(spark, source_dir).employees)


@job
def peak_concurrent_requests(spark, source_dir):
    from usagegauge.operators.concurrency import peak_concurrent_requests as peaks
    return peaks(log_export(spark, source_dir).loaded_with_ids("api_requests"))


@job
def forecast_daily_tokens(spark, source_dir, start_date="2026-01-01", end_date="2026-03-31"):
    from usagegauge.operators.forecast import forecast_daily_tokens as forecast
    t = _tables(spark, source_dir)
    return forecast(t.api_requests, t.employees, start_date, end_date)


@job
def usage_seasonality(spark, source_dir, start_date="2026-01-01", end_date="2026-03-31"):
    from usagegauge.operators.forecast import usage_seasonality as split
    t = _tables(spark, source_dir)
    return split(t.api_requests, t.employees, start_date, end_date)


@job
def match_users_to_roster(spark, source_dir):
    t = _tables(spark, source_dir)
    return P.match_users_to_roster(t.api_requests, t.employees)


@job
def retention_by_cohort(spark, source_dir, start_date="2026-01-01", end_date="2026-03-31"):
    return P.retention_by_cohort(_tables(spark, source_dir).api_requests, start_date, end_date)


# --- metrics and series -----------------------------------------------------

@job
def token_metrics(spark, source_dir, keys=("model",)):
    return M.token_metrics(_tables(spark, source_dir).api_requests, keys)


@job
def session_metrics(spark, source_dir):
    return M.session_metrics(_tables(spark, source_dir).sessions)


@job
def tool_metrics(spark, source_dir):
    t = _tables(spark, source_dir)
    return M.tool_metrics(t.tool_decisions, t.tool_results)


@job
def latency_percentiles(spark, source_dir):
    return X.latency_percentiles(_tables(spark, source_dir).api_requests)


def _daily(spark, source_dir):
    return R.daily_token_usage(_tables(spark, source_dir).api_requests)


@job
def daily_cost_growth(spark, source_dir):
    return X.daily_cost_growth(_daily(spark, source_dir))


@job
def moving_average_daily_tokens(spark, source_dir, window=7):
    return X.moving_average_daily_tokens(_daily(spark, source_dir), window)


@job
def daily_token_anomalies(spark, source_dir, threshold=2.5):
    return X.daily_token_anomalies(_daily(spark, source_dir), threshold)


@job
def user_token_anomalies(spark, source_dir, threshold=2.5):
    return X.user_token_anomalies(_tables(spark, source_dir).api_requests, threshold)


@job
def model_daily_growth(spark, source_dir):
    return X.model_daily_growth(_tables(spark, source_dir).api_requests)


@job
def latency_trend_by_model(spark, source_dir, window=7):
    return X.latency_trend_by_model(_tables(spark, source_dir).api_requests, window)


@job
def error_rate_by_model(spark, source_dir):
    t = _tables(spark, source_dir)
    return X.error_rate_by_model(t.api_requests, t.api_errors)


@job
def weekly_cost_by_practice(spark, source_dir):
    t = _tables(spark, source_dir)
    return X.weekly_cost_by_practice(t.api_requests, t.employees)


@job
def tool_success_rates(spark, source_dir):
    return X.tool_success_rates(_tables(spark, source_dir).tool_results)


@job
def session_duration_percentiles(spark, source_dir):
    return X.session_duration_percentiles(_tables(spark, source_dir).sessions)


@job
def prompt_length_percentiles(spark, source_dir):
    return X.prompt_length_percentiles(_tables(spark, source_dir).user_prompts)


@job
def approx_latency_percentiles(spark, source_dir):
    return X.approx_latency_percentiles(_tables(spark, source_dir).api_requests)


@job
def approx_daily_active_users(spark, source_dir):
    info = log_export(spark, source_dir).session_info()
    return X.approx_daily_active_users(info.select("event_time", "user_id"))


# --- dashboard shapes -------------------------------------------------------

@job
def trailing_days(spark, source_dir, n=7):
    return D.trailing_days(_tables(spark, source_dir).api_requests, n)


@job
def heatmap_pivot(spark, source_dir):
    return D.heatmap_pivot(R.usage_heatmap(_tables(spark, source_dir).api_requests))


@job
def ordinal_order(spark, source_dir):
    t = _tables(spark, source_dir)
    return D.ordinal_order(R.tokens_by_level(t.api_requests, t.employees))


@job
def weekday_usage_ordered(spark, source_dir):
    """The weekday report ordered Monday first, with its ``day_rank``."""
    from usagegauge.config import WEEK_ORDER
    return D.ordinal_order(R.weekday_usage_pattern(_tables(spark, source_dir).api_requests),
                           "day_name", WEEK_ORDER, "day_rank")


@job
def token_share_by_practice(spark, source_dir):
    t = _tables(spark, source_dir)
    return D.token_share_by_practice(R.tokens_by_practice(t.api_requests, t.employees))


@job
def practice_tool_rollup(spark, source_dir):
    t = _tables(spark, source_dir)
    per_email = R.tool_use_per_email(t.tool_results)
    return D.practice_tool_rollup(match_employees(per_email, t.employees, ("practice",)))


@job
def top_tools(spark, source_dir, n=15, measure="total_executions"):
    t = _tables(spark, source_dir)
    return D.top_tools(R.tool_usage_summary(t.tool_decisions, t.tool_results), n, measure)



# --- loading, audits and streams (these write under the shared folder) ------

def output_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for a writing job, under the cluster's shared folder."""
    from usagegauge.plans.warehouse import new_id
    return f"{shared_dir(spark)}/usagegauge/{name}-{new_id()}"


def _raw(spark, source_dir):
    lines = L.read_log_lines(spark, table_path(spark, source_dir, "log_lines"))
    roster = read_staff_roster(spark, table_path(spark, source_dir, "staff_roster"))
    return lines, roster


@job
def ingest_telemetry(spark, source_dir, on_invalid="quarantine", warehouse_dir=None):
    """Full refresh of the seven tables into a new warehouse snapshot."""
    lines, roster = _raw(spark, source_dir)
    root = warehouse_dir or output_dir(spark, "warehouse")
    return W.ingest_telemetry(spark, lines, roster, root, on_invalid=on_invalid)


@job
def table_stats(spark, source_dir, warehouse_dir=None):
    """Rows per typed table after a full refresh with default options."""
    lines, roster = _raw(spark, source_dir)
    root = warehouse_dir or output_dir(spark, "warehouse")
    W.ingest_telemetry(spark, lines, roster, root)
    return W.Warehouse(spark, root).table_stats()


@job
def ingest_incremental(spark, source_dir, runs=3, warehouse_dir=None):
    """Loads the log files over several resumable runs (about ``runs`` of them)."""
    lines, roster = _raw(spark, source_dir)
    root = warehouse_dir or output_dir(spark, "incremental")
    n_files = lines.select("file_path").distinct().count()
    per_run = max(1, -(-n_files // max(1, int(runs))))
    return W.ingest_incremental(spark, lines, roster, root, files_per_run=per_run)


@job
def continue_full_load(spark, source_dir, cutoff="2026-02-15 00:00:00", runs=2, warehouse_dir=None):
    """A full load of the files landed before ``cutoff`` (UTC), then all others in further runs.

    Returns the rows per table after the full load and after the last run.
    """
    lines, roster = _raw(spark, source_dir)
    wh = W.Warehouse(spark, warehouse_dir or output_dir(spark, "warehouse"))
    files = lines.groupBy("file_path").agg((F.min("landed_at") < F.lit(cutoff).cast("timestamp")).alias("early"))
    wh.load_export(lines_of_files(lines, files.filter("early")), roster)
    before = spark.createDataFrame(wh.table_stats().collect(), "table_name string, row_count bigint")
    per_run = max(1, -(-files.filter("NOT early").count() // runs))
    while wh.load_new_files(lines, roster, max_files=per_run):
        pass
    return W.load_counts(before, wh.table_stats(), names=("full_load_rows", "row_count"))


def _loaded_warehouse(spark, source_dir, warehouse_dir):
    """A warehouse with a full load of the source folder in it."""
    lines, roster = _raw(spark, source_dir)
    wh = W.Warehouse(spark, warehouse_dir or output_dir(spark, "warehouse"))
    wh.load_export(lines, roster)
    return wh


@job
def replay_quarantine(spark, source_dir, warehouse_dir=None):
    """Loads events held back as invalid after all; rows before and after, and events still held back."""
    from usagegauge.operators.extraction import target_table
    wh = _loaded_warehouse(spark, source_dir, warehouse_dir)
    before = spark.createDataFrame(wh.table_stats().collect(), "table_name string, row_count bigint")
    wh.replay_quarantine()
    held = wh.quarantine().groupBy(target_table(wh.prefix).alias("table_name")).agg(F.count("*").alias("still_quarantined"))
    return (W.load_counts(before, wh.table_stats(), names=("rows_before", "row_count"))
            .join(held, "table_name", "left").fillna(0, "still_quarantined"))


@job
def load_all_sources(spark, source_dir, warehouse_dir=None):
    """The log export and the event bus in one set of tables; rows per table of each source and of both."""
    from usagegauge.streaming.bus import bus_stream, load_available_messages
    wh = _loaded_warehouse(spark, source_dir, warehouse_dir)
    load_available_messages(wh, bus_stream(spark, table_path(spark, source_dir, "bus_messages")))
    return W.load_counts(wh.table_stats("export"), wh.table_stats("bus"), wh.table_stats(),
                         names=("export_rows", "bus_rows", "row_count"))


@job
def erase_users(spark, source_dir, emails=("build-agent@corp.example",), warehouse_dir=None):
    """Erases people from all tables and from quarantine; rows removed and left per table."""
    wh = _loaded_warehouse(spark, source_dir, warehouse_dir)
    removed = wh.erase_users(emails)
    rows = [(t, removed[t]) for t in W.ALL_TABLES]
    return W.load_counts(spark.createDataFrame(rows, "table_name string, row_count bigint"), wh.table_stats(),
                         names=("rows_removed", "row_count"))


@job
def remove_repeated_events(spark, source_dir, warehouse_dir=None):
    """Keeps one delivery of each event in the loaded tables; rows removed and left per table."""
    wh = _loaded_warehouse(spark, source_dir, warehouse_dir)
    rows = list(wh.remove_repeated_events().items())
    return W.load_counts(spark.createDataFrame(rows, "table_name string, row_count bigint"), wh.table_stats(),
                         names=("events_removed", "row_count"))


@job
def refresh_dashboard(spark, source_dir, start_date=None, end_date=None, warehouse_dir=None):
    """Stores all dashboard reports, computed from the loaded tables; rows and items per report."""
    from usagegauge.plans.dashboard import refresh_dashboard as refresh
    return refresh(_loaded_warehouse(spark, source_dir, warehouse_dir), start_date, end_date)


@job
def write_table(spark, source_dir, mode="append", table_dir=None):
    """Writes the extracted API request rows into an ``api_requests`` table."""
    rows = log_export(spark, source_dir).fact_rows("api_requests").drop("line_id", "item_pos")
    path = table_dir or output_dir(spark, "api_requests")
    return W.write_table(rows, "api_requests", path, mode)


@job
def check_constraints(spark, source_dir):
    """Key, NOT NULL and roster foreign-key violations of the typed rows."""
    from usagegauge.operators.constraints import check_constraints as audit
    ex = log_export(spark, source_dir)
    roster = read_staff_roster(spark, table_path(spark, source_dir, "staff_roster"))
    return audit(ex.passed(), ex.sessions(), roster, prefix=ex.prefix)


def _bus(spark, source_dir, root):
    from usagegauge.streaming.bus import BusWarehouse, bus_stream
    wh = BusWarehouse(spark, root)
    wh.run_available(bus_stream(spark, table_path(spark, source_dir, "bus_messages")))
    return wh


@job
def stream_ingest_events(spark, source_dir, warehouse_dir=None):
    """Streams the bus into the fact tables and sessions; rows per table."""
    return _bus(spark, source_dir, warehouse_dir or output_dir(spark, "bus")).row_counts()


@job
def stream_session_upsert(spark, source_dir, warehouse_dir=None):
    """Sessions maintained from the bus stream by upserts."""
    return _bus(spark, source_dir, warehouse_dir or output_dir(spark, "bus")).sessions()


@job
def stream_daily_usage(spark, source_dir, warehouse_dir=None):
    """Running daily request, token, cost and user totals from the bus stream."""
    return _bus(spark, source_dir, warehouse_dir or output_dir(spark, "bus")).daily_usage()


@job
def compact_tables(spark, source_dir, warehouse_dir=None):
    """Compacts what the bus stream has written; rows and counted items per table afterwards."""
    wh = _bus(spark, source_dir, warehouse_dir or output_dir(spark, "bus"))
    wh.compact()
    wh.remove_superseded()
    items = {"sessions": (wh.sessions(), "event_count"), "daily_usage": (wh.daily_usage(), "request_count")}
    counted = [df.agg(F.count(F.lit(1)).alias("row_count"), F.coalesce(F.sum(c), F.lit(0)).alias("item_count"))
               .select(F.lit(t).alias("table_name"), "row_count", "item_count") for t, (df, c) in items.items()]
    facts = wh.row_counts().filter(F.col("table_name") != "sessions").withColumn("item_count", F.col("row_count"))
    return facts.unionByName(counted[0]).unionByName(counted[1])


@job
def stream_cost_alerts(spark, source_dir, daily_budget=1.0, warehouse_dir=None):
    """Users and dates whose API cost passed the daily budget (dollars), kept up to date from the bus stream."""
    from usagegauge.streaming.alerts import CostAlerts
    from usagegauge.streaming.bus import bus_stream
    alerts = CostAlerts(spark, warehouse_dir or output_dir(spark, "alerts"), daily_budget)
    alerts.run_available(bus_stream(spark, table_path(spark, source_dir, "bus_messages")))
    return alerts.alerts()
