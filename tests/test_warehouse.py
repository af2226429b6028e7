"""Loading into a warehouse folder: full refresh, incremental runs, table writes."""

import csv
import datetime as dt
import json
import os
import re

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from usagegauge.config import ALL_TABLES, FACT_TABLES
from usagegauge.operators.common import filter_date_range
from usagegauge.plans import warehouse as W
from usagegauge.plans.dashboard import refresh_dashboard
from usagegauge.plans.pipeline import LogExport
from usagegauge.sources.log_files import read_log_files
from usagegauge.sources.log_lines import read_log_lines
from usagegauge.sources.roster import RosterError, load_employee_roster, read_staff_roster
from usagegauge.streaming.bus import bus_stream, load_available_messages

LOADED_AT = dt.datetime(2026, 4, 1, tzinfo=dt.timezone.utc)


@pytest.fixture(scope="module")
def raw(spark, data_root):
    folder = os.path.join(data_root, "odd")
    return (read_log_lines(spark, os.path.join(folder, "log_lines.parquet")),
            read_staff_roster(spark, os.path.join(folder, "staff_roster.parquet")))


@pytest.fixture(scope="module")
def full(spark, raw, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("full"))
    counts = W.ingest_telemetry(spark, *raw, root, loaded_at=LOADED_AT)
    return root, {r["table_name"]: r["row_count"] for r in counts.collect()}


def test_full_refresh_counts(spark, raw, full):
    root, counts = full
    assert set(counts) == set(ALL_TABLES)
    ex = LogExport(raw[0])
    for t in FACT_TABLES:
        assert counts[t] == ex.loaded(t).count()
    assert counts["sessions"] == ex.sessions().count()
    stats = {r["table_name"]: r["row_count"] for r in W.Warehouse(spark, root).table_stats().collect()}
    assert stats == counts


def test_full_refresh_rows(spark, raw, full):
    root, _ = full
    ex = LogExport(raw[0])
    wh = W.Warehouse(spark, root)
    for t in FACT_TABLES:
        assert_same_rows(spark_rows(W.conform(wh.read(t).drop("event_date"), t)),
                         spark_rows(W.conform(ex.loaded(t), t)))
    assert_same_rows(spark_rows(wh.read("sessions").drop("event_date")),
                     spark_rows(W.conform(ex.sessions(), "sessions")))


def test_rerun_replaces(spark, raw, full):
    root, counts = full
    again = {r["table_name"]: r["row_count"] for r in
             W.ingest_telemetry(spark, *raw, root, loaded_at=LOADED_AT).collect()}
    assert again == counts
    wh = W.Warehouse(spark, root)
    assert len(wh.commits()) == 2
    # the replaced parts are named for removal, and staged events are gone
    assert len(wh.superseded()) == len([p for p in wh.parts()])
    assert not os.listdir(f"{root}/_staging")


def test_quarantine_and_errors_written(spark, full):
    wh = W.Warehouse(spark, full[0])
    rejected = wh.quarantine().filter("NOT counted")
    assert rejected.count() > 0 and rejected.filter(F.size("errors") == 0).count() == 0
    assert wh.parse_errors().count() > 0


def test_fail_mode_writes_nothing(spark, raw, tmp_path):
    root = str(tmp_path / "w")
    from usagegauge.operators.validation import InvalidEventError
    with pytest.raises(InvalidEventError):
        W.ingest_telemetry(spark, *raw, root, on_invalid="fail", loaded_at=LOADED_AT)
    assert W.Warehouse(spark, root).commits() == []


def test_duplicate_roster_fails(spark, raw, tmp_path):
    roster = raw[1].unionByName(raw[1].limit(1))
    with pytest.raises(RosterError):
        W.ingest_telemetry(spark, raw[0], roster, str(tmp_path / "w"), loaded_at=LOADED_AT)
    with pytest.raises(RosterError):
        load_employee_roster(raw[1].withColumn("level", F.lit(None).cast("string")), LOADED_AT)


def counts(df):
    return {r["table_name"]: r["row_count"] for r in df.collect()}


def assert_same_tables(spark, wh, other):
    for t in (*FACT_TABLES, "sessions"):
        assert_same_rows(spark_rows(wh.read(t).drop("event_date")), spark_rows(other.read(t).drop("event_date")))
    assert wh.read("employees").count() == other.read("employees").count()


def test_new_files_continue_a_full_load(spark, raw, full, tmp_path, monkeypatch):
    lines, roster = raw
    files = [r[0] for r in lines.select("file_path").distinct().orderBy("file_path").collect()]
    late = F.col("file_path").isin(files[::3])
    wh = W.Warehouse(spark, str(tmp_path / "w"))
    wh.load_export(lines.filter(~late), roster, loaded_at=LOADED_AT)
    half = len(files[::3]) // 2
    assert wh.load_new_files(lines, roster, LOADED_AT, half) == half

    # a run that stops before its commit leaves nothing visible
    before = counts(wh.table_stats())
    with monkeypatch.context() as m:
        m.setattr(W.Warehouse, "commit", lambda *a: 1 / 0)
        with pytest.raises(ZeroDivisionError):
            wh.load_new_files(lines, roster, LOADED_AT)
    assert counts(wh.table_stats()) == before
    assert wh.load_new_files(lines, roster, LOADED_AT) == len(files[::3]) - half
    assert wh.load_new_files(lines, roster, LOADED_AT) == 0
    other = W.Warehouse(spark, full[0])
    assert_same_tables(spark, wh, other)

    # merging the parts changes nothing, and loads go on afterwards
    wh.compact()
    assert len([p for p in wh.parts() if p["table_name"] == "api_requests"]) == 1
    assert_same_tables(spark, wh, other)
    assert wh.load_new_files(lines, roster, LOADED_AT) == 0


def test_incremental_load_of_everything(spark, raw, full, tmp_path):
    lines, roster = raw
    assert counts(W.ingest_incremental(spark, lines, roster, str(tmp_path / "i"), loaded_at=LOADED_AT)) == full[1]


def test_replayed_quarantine_equals_keeping_all_events(spark, raw, tmp_path):
    lines, roster = raw
    wh, kept = W.Warehouse(spark, str(tmp_path / "a")), W.Warehouse(spark, str(tmp_path / "b"))
    wh.load_export(lines, roster, loaded_at=LOADED_AT)
    kept.load_export(lines, roster, "keep", loaded_at=LOADED_AT)
    for _ in range(2):
        wh.replay_quarantine()
        assert_same_tables(spark, wh, kept)
        same = ["line_id", "item_pos", "body", "errors", "counted"]
        assert_same_rows(spark_rows(wh.quarantine(), same), spark_rows(kept.quarantine(), same))
    assert len(wh.commits()) == 2


def test_erased_people_leave_no_trace(spark, raw, tmp_path):
    lines, roster = raw
    root = str(tmp_path / "w")
    wh = W.Warehouse(spark, root)
    wh.load_export(lines, roster, loaded_at=LOADED_AT)
    before, gone = counts(wh.table_stats()), "build-agent@corp.example"
    assert set(wh.erase_users(["nobody@corp.example"]).values()) == {0}
    ids = {r[0] for r in wh.read("api_requests").filter(F.lower("email") == gone).select("user_id").collect()} - {""}
    removed = wh.erase_users([gone.upper()])
    after = counts(wh.table_stats())
    assert removed["api_requests"] > 0 and removed["sessions"] > 0 and removed["employees"] == 1
    assert {t: removed[t] + after[t] for t in after} == before
    assert set(wh.erase_users([gone]).values()) == {0}
    # no stored file holds the address or an id any more
    stored = [os.path.join(d, f) for d, _, names in os.walk(root) for f in names if f.endswith(".parquet")]
    for path in stored:
        text = str(pq.read_table(path, partitioning=None).to_pylist()).lower()
        assert gone not in text and not any(i.lower() in text for i in ids), path


def test_both_sources_in_any_order(spark, raw, data_root, tmp_path):
    lines, roster = raw
    messages = spark.read.parquet(os.path.join(data_root, "odd", "bus_messages.parquet"))
    bus = str(tmp_path / "bus")
    messages.repartition(3).write.parquet(bus)
    first, second = W.Warehouse(spark, str(tmp_path / "a")), W.Warehouse(spark, str(tmp_path / "b"))
    first.load_export(lines, roster, loaded_at=LOADED_AT)
    load_available_messages(first, bus_stream(spark, bus, max_files_per_trigger=2))
    load_available_messages(second, bus_stream(spark, bus))
    second.load_export(lines, roster, loaded_at=LOADED_AT)
    load_available_messages(second, bus_stream(spark, bus))
    assert_same_tables(spark, first, second)
    own, other, both = (counts(first.table_stats(s)) for s in ("export", "bus", None))
    assert all(own[t] + other[t] == both[t] for t in FACT_TABLES) and other["api_requests"] > 0
    assert sum(r[0] for r in first.read("sessions").select("event_count").collect()) == sum(
        r[0] for s in ("export", "bus") for r in first.read("sessions", s).select("event_count").collect())


def test_stored_dashboard(spark, full):
    wh = W.Warehouse(spark, full[0])
    for span in ((None, None), ("2026-02-01", "2026-02-10"), ("1999-01-01", "1999-01-02")):
        found = {r["report"]: r for r in refresh_dashboard(wh, *span).collect()}
        total = wh.read_report("overview_metrics").first()["total_requests"]
        assert len(found) == 15 and total == filter_date_range(wh.read("api_requests"), *span).count()
        for name in ("daily_token_usage", "tokens_by_practice", "usage_heatmap", "tokens_by_level", "error_rate_by_day"):
            assert found[name]["item_count"] == total
            assert wh.read_report(name).count() == found[name]["row_count"]


def test_raw_files_give_the_same_tables(spark, raw, full, tmp_path):
    lines, roster = raw
    expected, folder = {}, tmp_path / "files"
    for r in sorted(lines.collect(), key=lambda r: (r["file_path"], r["line_no"], r["line_id"])):
        expected.setdefault(r["file_path"], []).append(r["line"])
    for path, texts in expected.items():
        (folder / path).parent.mkdir(parents=True, exist_ok=True)
        (folder / path).write_text("".join(t + "\n" for t in texts), encoding="utf-8", newline="")
    with open(tmp_path / "roster.csv", "w", encoding="utf-8", newline="") as f:
        csv.writer(f).writerows([roster.columns, *roster.collect()])
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")  # many splits in each file
    try:
        read = read_log_files(spark, str(folder))
        broken = {p: re.split("\r\n|\n|\r", "".join(t + "\n" for t in texts))[:-1] for p, texts in expected.items()}
        assert sorted((r["file_path"], r["line_no"], r["line"]) for r in read.collect()) == sorted(
            (p, i + 1, t) for p, texts in broken.items() for i, t in enumerate(texts))
        root = str(tmp_path / "w")
        report = {r["file_path"]: r for r in W.ingest_export_files(
            spark, str(folder), str(tmp_path / "roster.csv"), root, loaded_at=LOADED_AT).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert {p: r["line_count"] for p, r in report.items()} == {p: len(t) for p, t in broken.items()}
    wh = W.Warehouse(spark, root)
    assert sum(r["fact_rows"] for r in report.values()) == sum(wh.read(t).count() for t in FACT_TABLES)
    if broken == expected:
        assert counts(wh.table_stats()) == full[1]
    errors = wh.parse_errors().groupBy("file_path").count().collect()
    assert {r[0]: r[1] for r in errors} == {p: r["error_count"] for p, r in report.items() if r["error_count"]}
    assert all((r["first_error_line"] is None) == (r["error_count"] == 0) for r in report.values())


def test_raw_files_are_opened_once(spark, raw, tmp_path, monkeypatch):
    folder, load, seen = tmp_path / "files", W.Warehouse.load_export, []
    folder.mkdir()
    (folder / "a.jsonl").write_text('{"logEvents": []}\n\nno json\n', encoding="utf-8")
    raw[1].write.option("header", "true").csv(str(tmp_path / "roster.csv"))

    def observed(self, lines, *args, **kwargs):
        seen.extend(lines.inputFiles())
        return load(self, lines, *args, **kwargs)

    monkeypatch.setattr(W.Warehouse, "load_export", observed)
    report, = W.ingest_export_files(spark, str(folder), str(tmp_path / "roster.csv"), str(tmp_path / "w")).collect()
    assert (report["line_count"], report["batch_count"], report["first_error_line"]) == (3, 1, 3)
    assert seen and not any(f.endswith(".jsonl") for f in seen)
    assert not os.listdir(tmp_path / "w" / "_staging")


def test_write_table_modes(spark, tmp_path):
    path = str(tmp_path / "api_requests")
    rows = spark.createDataFrame([(10, "m", "s", "u")], "input_tokens bigint, model string, "
                                                        "session_id string, user_id string")
    out = W.write_table(rows, "api_requests", path, "append").first()
    assert (out["table_name"], out["mode"], out["rows_written"]) == ("api_requests", "append", 1)
    W.write_table(rows.unionByName(rows), "api_requests", path)
    back = spark.read.parquet(path)
    assert back.count() == 3
    r = back.first()
    assert (r["cache_creation_tokens"], r["cache_read_tokens"], r["cost_usd"]) == (0, 0, None)
    assert back.columns[:4] == ["session_id", "user_id", "email", "timestamp"]
    out = W.write_table(rows.limit(0), "api_requests", path, "overwrite").first()
    assert out["rows_written"] == 0 and spark.read.parquet(path).count() == 0
    with pytest.raises(Exception):
        W.write_table(rows, "api_requests", path, "errorifexists")
    with pytest.raises(ValueError):
        W.write_table(rows.withColumn("extra", F.lit(1)), "api_requests", path)


def test_round_trip_typed_rows(spark, tmp_path):
    """Typed rows rendered as log lines load back unchanged."""
    reqs = [("s-1", "u-1", "a@corp.example", "2026-01-04T10:00:00.250Z", "m-1", 10, 5, 1, 2, 0.5, 100),
            ("s-1", "u-1", "a@corp.example", "2026-01-04T10:05:00.000Z", "m-2", 0, 7, 0, 0, 0.0, 200),
            ("s-2", "u-2", None, "2026-02-01T00:00:00.000001Z", "m-1", 3, 3, 3, 3, 1.25, 3)]
    cols = ["session.id", "user.id", "user.email", "event.timestamp", "model", "input_tokens",
            "output_tokens", "cache_creation_tokens", "cache_read_tokens", "cost_usd",
            "duration_ms"]
    events = []
    for r in reqs:
        attrs = {k: (str(v) if v is not None else None) for k, v in zip(cols, r)}
        if attrs["user.email"] is None:
            del attrs["user.email"]
        events.append({"body": "code_assistant.api_request", "attributes": attrs})
    line = json.dumps({"logEvents": [{"id": str(i), "message": json.dumps(e)}
                                     for i, e in enumerate(events)]})
    lines = spark.createDataFrame([(1, "f.jsonl", 1, dt.datetime(2026, 3, 1), line)],
                                  "line_id bigint, file_path string, line_no int, "
                                  "landed_at timestamp, line string")
    roster = spark.createDataFrame([("a@corp.example", "A", "P", "L1", "X")],
                                   "email string, full_name string, practice string, "
                                   "level string, location string")
    csv_path = str(tmp_path / "roster.csv")
    roster.coalesce(1).write.option("header", True).csv(csv_path)
    roster_back = read_staff_roster(spark, csv_path + "/*.csv")
    assert roster_back.collect() == roster.collect()
    root = str(tmp_path / "rt")
    W.ingest_telemetry(spark, lines, roster_back, root, loaded_at=LOADED_AT)
    got = W.Warehouse(spark, root).read("api_requests").orderBy("timestamp").collect()
    assert len(got) == 3
    for row, r in zip(got, reqs):
        assert (row["session_id"], row["user_id"], row["email"], row["model"]) == (r[0], r[1], r[2], r[4])
        assert (row["input_tokens"], row["output_tokens"], row["cost_usd"], row["duration_ms"]) == \
            (r[5], r[6], r[9], r[10])
        assert row["timestamp"].strftime("%Y-%m-%dT%H:%M:%S.%f")[:23] == r[3][:23]
