"""Physical plans: one JSON parse per level, broadcast joins of aggregates,
pruned partitions, and no Python in any job."""

import os

import pytest
from pyspark.sql import DataFrameWriter

from usagegauge.operators import reports as R
from usagegauge.plans import jobs
from usagegauge.plans.pipeline import LogExport
from usagegauge.plans.warehouse import Warehouse, stage
from usagegauge.sources.log_files import lines_of_files
from usagegauge.sources.log_lines import read_log_lines

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "FlatMapGroupsInPandas",
                "MapInPandas")


def plan(df, optimized=False):
    qe = df._jdf.queryExecution()
    return (qe.optimizedPlan() if optimized else qe.executedPlan()).toString()


@pytest.fixture(scope="module")
def export(spark, small_dir):
    # A filter no other test uses keeps cached decodes of the same table out
    # of these plans (the optimizer would substitute them).
    lines = read_log_lines(spark, os.path.join(small_dir, "log_lines.parquet"))
    return LogExport(lines.filter("line_id > -7"), persist=False)


def test_each_line_and_message_parsed_once(export):
    # Filters on validity and body must not copy the parse into themselves.
    for df in (export.decoded.filter("is_valid"), export.fact_rows("api_requests"),
               export.report()):
        assert plan(df, optimized=True).count("from_json") == 2


def test_roster_join_is_a_broadcast_of_per_email_aggregates(spark, small_dir):
    p = plan(jobs.tokens_by_practice(spark, small_dir))
    assert "BroadcastHashJoin" in p
    join_input = p[p.index("BroadcastHashJoin"):]
    assert "HashAggregate(keys=[email" in join_input


def test_warehouse_date_range_prunes_partitions(spark, small_dir, tmp_path):
    root = str(tmp_path / "wh")
    jobs.ingest_telemetry(spark, small_dir, warehouse_dir=root).collect()
    t = Warehouse(spark, root).tables()
    p = plan(R.tokens_by_model(t.api_requests, "2026-02-01", "2026-02-28"))
    scan = p[p.index("FileScan"):]
    assert "PartitionFilters: [isnotnull(event_date" in scan
    assert "event_date" in scan.split("PartitionFilters:")[1].split("]")[0]
    assert "PushedFilters: [IsNotNull(timestamp), GreaterThanOrEqual(timestamp" in scan


def test_staged_fact_rows_read_only_their_route(spark, export, tmp_path):
    staged = LogExport.from_decoded(stage(export.decoded, str(tmp_path / "staged")))
    p = plan(staged.fact_rows("tool_results"))
    assert "PartitionFilters: [isnotnull(route" in p and "(route#" in p
    assert "tool_results" in p.split("PartitionFilters:")[1].split("]")[0]
    assert "held" in plan(staged.held()).split("PartitionFilters:")[1].split("]")[0]


def test_staging_keeps_a_file_open_per_folder(export, tmp_path, monkeypatch):
    # With fewer open files than folders, each task would sort all its rows in memory first.
    name, write, seen = "spark.sql.maxConcurrentOutputFileWriters", DataFrameWriter.parquet, []

    def observed(self, *args, **kwargs):
        seen.append(int(self._spark.conf.get(name)))
        return write(self, *args, **kwargs)

    before = export.decoded.sparkSession.conf.get(name)
    monkeypatch.setattr(DataFrameWriter, "parquet", observed)
    stage(export.decoded, str(tmp_path / "staged"))
    folders = list((tmp_path / "staged").glob("route=*/held=*"))
    assert len(folders) > 5 and seen[0] >= len(folders)
    assert export.decoded.sparkSession.conf.get(name) == before


def test_lines_of_many_files_are_found_without_sorting_them(spark):
    lines = spark.createDataFrame([("a", 1), ("b", 2), ("b", 3), ("c", 4)], "file_path string, line_id long")
    files = spark.createDataFrame([("b",), ("c",), ("d",)], "file_path string")
    found = lines_of_files(lines, files, max_broadcast_rows=2)
    assert "ShuffledHashJoin" in plan(found) and "Sort" not in plan(found)
    assert sorted(r["line_id"] for r in found.collect()) == [2, 3, 4]


READ_ONLY_JOBS = [
    "scan_log_batches", "explode_log_events", "decode_messages", "parse_event_time",
    "route_events", "event_type_distribution", "parse_report", "parse_error_list",
    "extract_session_info", "build_sessions", "extract_api_requests", "check_required_fields",
    "check_numeric_fields", "validate_events", "validation_summary", "check_constraints",
    "filter_date_range_job", "overview_metrics", "tokens_by_practice", "tokens_by_level",
    "daily_token_usage", "usage_heatmap", "session_statistics", "sessions_per_user",
    "tool_usage_summary", "tool_usage_by_practice", "top_users_by_tokens", "token_efficiency",
    "error_rate_by_day", "token_metrics", "session_metrics", "tool_metrics",
    "latency_percentiles", "moving_average_daily_tokens", "daily_token_anomalies",
    "trailing_days", "heatmap_pivot", "practice_tool_rollup", "weekly_cost_by_practice",
    "latency_trend_by_model", "user_token_anomalies", "session_duration_percentiles",
    "approx_latency_percentiles", "approx_daily_active_users", "weekly_adoption_by_practice",
    "adhoc_sql",
]


@pytest.mark.parametrize("name", READ_ONLY_JOBS)
def test_no_python_in_job_plans(spark, small_dir, name):
    p = plan(getattr(jobs, name)(spark, small_dir))
    assert not any(node in p for node in PYTHON_NODES)
