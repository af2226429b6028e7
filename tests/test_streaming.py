"""Bus ingestion with Structured Streaming: restarts, replays and final state."""

import datetime as dt
import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from tests import plain_model as P
from usagegauge.config import FACT_TABLES
from usagegauge.streaming.alerts import CostAlerts
from usagegauge.streaming.bus import BusWarehouse, bus_stream, decode_payloads


@pytest.fixture(scope="module")
def bus_rows(data_root):
    return pq.read_table(os.path.join(data_root, "odd", "bus_messages.parquet")).to_pylist()


def plain_expectations(rows):
    """Loaded fact rows, sessions and daily totals by the plain-Python rules."""
    items = [(r["record_id"], None, 0, None, None, False, r["payload"]) for r in rows
             if r["payload"] not in (None, "")]
    events, _ = P.decode(items)
    m = P.Model([])
    for ev in events:
        ev["errors"], ev["warnings"] = P.validate(ev)
        ev["is_valid"] = not ev["errors"]
        ev["event_time"] = P.parse_time(ev["attributes"].get("event.timestamp"))
    m.events = events
    m.passed = [e for e in events if e["is_valid"]]
    loaded = {}
    for t in FACT_TABLES:
        rows_t = [P.extract(e, t) for e in m.passed
                  if P.event_type(e["body"]) and P.TYPES[P.event_type(e["body"])] == t]
        loaded[t] = [r for r in rows_t if all(r[c] is not None for c in P.NOT_NULL[t])]
    sessions = m._sessions()
    daily = {}
    for r in loaded["api_requests"]:
        d = daily.setdefault(r["timestamp"].date(), [0, 0, 0.0, set()])
        d[0] += 1
        d[1] += r["input_tokens"] + r["output_tokens"]
        d[2] += r["cost_usd"]
        d[3].add(r["user_id"])
    return loaded, sessions, daily


def split_into_files(spark, rows, folder, parts):
    os.makedirs(folder, exist_ok=True)
    df = spark.createDataFrame(rows, schema=spark.read.parquet(
        os.path.join(os.environ["TEST_DATA_DIR"], "odd", "bus_messages.parquet")).schema)
    chunks = df.randomSplit([1.0] * parts, seed=11)
    paths = []
    for i, c in enumerate(chunks):
        p = os.path.join(folder, f"part-{i}")
        c.coalesce(1).write.parquet(p)
        paths.append(p)
    return paths


def test_stream_with_restarts_matches_plain_rules(spark, bus_rows, tmp_path):
    landing = str(tmp_path / "landing")
    root = str(tmp_path / "bus")
    staged = split_into_files(spark, bus_rows, str(tmp_path / "staged"), 3)
    os.makedirs(landing)
    wh = BusWarehouse(spark, root)
    for i, p in enumerate(staged):
        # a new file lands, then the stream restarts from its checkpoint
        for f in os.listdir(p):
            if f.endswith(".parquet"):
                os.link(os.path.join(p, f), os.path.join(landing, f"{i}-{f}"))
        wh.run_available(bus_stream(spark, landing, max_files_per_trigger=1))
    loaded, sessions, daily = plain_expectations(bus_rows)
    for t in FACT_TABLES:
        got = wh.fact_table(t)
        n = 0 if got is None else got.count()
        assert n == len(loaded[t]), t
    api = wh.fact_table("api_requests").drop("record_id")
    cols = api.columns
    assert_same_rows(spark_rows(api), [tuple(r[c] for c in cols) for r in loaded["api_requests"]])
    s = wh.sessions()
    scols = s.columns
    assert_same_rows(spark_rows(s), [tuple(v[c] for c in scols) for v in sessions.values()])
    got_daily = {r["date"]: r for r in wh.daily_usage().collect()}
    assert set(got_daily) == set(daily)
    for d, (n, tokens, cost, users) in daily.items():
        r = got_daily[d]
        assert (r["request_count"], r["total_tokens"], r["active_users"]) == (n, tokens, len(users))
        assert r["total_cost"] == pytest.approx(cost)
    counts = {r["table_name"]: r["row_count"] for r in wh.row_counts().collect()}
    assert counts["sessions"] == len(sessions)


def test_replayed_batch_is_not_written_twice(spark, bus_rows, tmp_path):
    wh = BusWarehouse(spark, str(tmp_path / "bus"))
    df = spark.createDataFrame(bus_rows[:200], schema=spark.read.parquet(
        os.path.join(os.environ["TEST_DATA_DIR"], "odd", "bus_messages.parquet")).schema)
    batch = decode_payloads(df)
    wh.write_facts(batch, 0)
    wh.write_facts(batch, 0)
    n = wh.fact_table("api_requests").count()
    expected = plain_expectations(bus_rows[:200])[0]["api_requests"]
    assert n == len(expected)


def land(parts, landing):
    """Moves on to the next file of messages, by hard links into the landing folder."""
    os.makedirs(landing, exist_ok=True)
    for i, folder in parts:
        for f in os.listdir(folder):
            if f.endswith(".parquet"):
                os.link(os.path.join(folder, f), os.path.join(landing, f"{i}-{f}"))


def test_compaction_between_batches_changes_no_table(spark, bus_rows, tmp_path):
    landing = str(tmp_path / "landing")
    parts = list(enumerate(split_into_files(spark, bus_rows, str(tmp_path / "staged"), 3)))
    wh = BusWarehouse(spark, str(tmp_path / "bus"))
    land(parts[:2], landing)
    wh.run_available(bus_stream(spark, landing, max_files_per_trigger=1))

    def state():
        return [sorted(map(repr, spark_rows(df))) for df in
                (wh.sessions(), wh.daily_usage(), *(wh.fact_table(t) for t in FACT_TABLES))]

    before = state()
    wh.compact()
    assert state() == before
    assert wh.remove_superseded() == []
    assert state() == before
    stored = spark.read.parquet(f"{wh.root}/session_updates")
    assert stored.count() == wh.sessions().count()
    commits = {name: wh._batches(name) for name in ("facts", "session_updates", "daily_updates")}
    wh.compact()
    assert {name: wh._batches(name) for name in commits} == commits

    # the stream goes on, and another object leaves folders it did not write in place
    land(parts[2:], landing)
    wh.run_available(bus_stream(spark, landing, max_files_per_trigger=1))
    loaded, sessions, daily = plain_expectations(bus_rows)
    other = BusWarehouse(spark, wh.root)
    other.compact()
    assert other.remove_superseded()
    assert {t: wh.fact_table(t).count() for t in FACT_TABLES} == {t: len(loaded[t]) for t in FACT_TABLES}
    got = wh.sessions()
    assert_same_rows(spark_rows(got), [tuple(v[c] for c in got.columns) for v in sessions.values()])
    assert {r["date"]: r["request_count"] for r in wh.daily_usage().collect()} == {d: v[0] for d, v in daily.items()}


def plain_alerts(requests, budget):
    days = {}
    for user, time, cost in requests:
        days.setdefault((user, time.date()), []).append((time, cost))
    found = []
    for (user, date), costs in days.items():
        crossed = [t for t in sorted({t for t, _ in costs}) if round(sum(c for u, c in costs if u <= t), 9) > budget]
        if crossed:
            found.append((user, date, crossed[0], sum(c for _, c in costs)))
    return found


def test_late_costs_move_and_withdraw_alerts(spark, tmp_path):
    day = dt.datetime(2026, 1, 5)
    batches = [
        [("a", 10, 0.6), ("a", 12, 0.6), ("b", 9, 2.0), ("c", 1, 0.5), ("c", 2, 0.5)],
        [("a", 8, 0.5), ("b", 7, -5.0), ("c", 30, 9.0)],  # a crosses earlier, b no more, c on the next day
        [],
        [("a", 23, -4.0), ("b", 7, 0.25), ("c", 2, 0.001)],
    ]
    alerts, seen = CostAlerts(spark, str(tmp_path / "alerts"), 1.0), []
    assert alerts.alerts().count() == 0
    for i, rows in enumerate(batches):
        rows = [(user, day + dt.timedelta(hours=hour), cost) for user, hour, cost in rows]
        seen += rows
        costs = (spark.createDataFrame(rows, "user_id string, timestamp timestamp, cost_usd double")
                 .withColumn("date", F.to_date("timestamp")))
        alerts.update(costs, i)
        alerts.update(costs, i)  # a repeated batch counts once
        assert_same_rows(spark_rows(alerts.alerts()), plain_alerts(seen, 1.0))
        if i == 1:
            alerts.compact()
            alerts.remove_superseded()
            assert_same_rows(spark_rows(alerts.alerts()), plain_alerts(seen, 1.0))
