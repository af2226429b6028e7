"""Reports and metrics: hand-computed cases, and totals that must agree."""

import datetime as dt
import os
import re

import pytest
from pyspark.sql import functions as F

from usagegauge.operators import metrics as M
from usagegauge.operators import reports as R
from usagegauge.operators import shaping as D
from usagegauge.operators import trends as X
from usagegauge.schemas import TABLE_SCHEMAS
from usagegauge.plans.pipeline import telemetry_tables

T0 = dt.datetime(2026, 1, 4, 10, 0, 0)


def requests(spark, rows):
    """rows: (email, model, input, output, cost, ms[, timestamp[, user, session]])."""
    out = []
    for i, r in enumerate(rows):
        email, model, tin, tout, cost, ms = r[:6]
        ts = r[6] if len(r) > 6 else T0
        user = r[7] if len(r) > 7 else f"u-{email}"
        sess = r[8] if len(r) > 8 else f"s-{i}"
        out.append((sess, user, email, ts, model, tin, tout, 0, 0, cost, ms))
    return spark.createDataFrame(out, TABLE_SCHEMAS["api_requests"])


def employees(spark, rows):
    return spark.createDataFrame([r + (T0,) for r in rows], TABLE_SCHEMAS["employees"])


def sessions(spark, rows):
    out = []
    for i, (minutes, events) in enumerate(rows):
        start = T0
        end = None if minutes is None else T0 + dt.timedelta(minutes=minutes)
        out.append((f"s{i}", "u", None, None, None, None, None, None, None, None, start, end, events))
    return spark.createDataFrame(out, TABLE_SCHEMAS["sessions"])


HAND = [("a@x", "m", 100, 50, 0.5, 1000), ("a@x", "m", 0, 50, 0.25, 500),
        ("b@x", "m", 200, 400, 0.75, 2000)]


def test_overview_and_efficiency_by_hand(spark):
    df = requests(spark, HAND)
    o = R.overview_metrics(df).first()
    assert (o["total_tokens"], o["total_cost_usd"], o["total_requests"]) == (800, 1.5, 3)
    assert (o["unique_users"], o["unique_sessions"]) == (2, 3)
    e = R.token_efficiency(df).first()
    assert e["cost_per_1k_tokens"] == pytest.approx(1.875)
    assert e["output_input_ratio"] == pytest.approx(1.25)
    assert e["ms_per_output_token"] == pytest.approx(35 / 3)
    m = M.token_metrics(df).first()
    assert m["input_output_ratio"] == pytest.approx(0.6)
    assert m["total_tokens"] == 800


def test_empty_inputs_give_zero_rows(spark):
    empty = requests(spark, [])
    o = R.overview_metrics(empty).first()
    assert all(o[c] == 0 for c in o.asDict())
    m = M.token_metrics(empty).first()
    assert all(m[c] == 0 for c in m.asDict())
    s = R.session_statistics(sessions(spark, [])).first()
    assert all(s[c] == 0 for c in s.asDict())
    assert R.date_range(empty).first()["min_date"] is None


def test_session_statistics_and_metrics_by_hand(spark):
    s = sessions(spark, [(0, 1), (2, 3), (4, 8), (None, 5)])
    q = R.session_statistics(s).first()
    assert q["total_sessions"] == 3
    assert q["avg_events_per_session"] == pytest.approx(4)
    assert q["avg_duration_minutes"] == pytest.approx(2)
    assert q["max_duration_minutes"] == pytest.approx(4)
    assert q["median_events"] == pytest.approx(3)
    m = M.session_metrics(s).first()
    assert m["total_sessions"] == 4
    assert m["avg_events_per_session"] == pytest.approx(5.5)
    assert m["avg_duration_minutes"] == pytest.approx(3)
    assert m["median_duration_minutes"] == pytest.approx(3)


def test_error_rate_by_day_by_hand(spark):
    d1, d2, d3 = (dt.datetime(2026, 1, d, 12) for d in (1, 2, 3))
    req = requests(spark, [("a", "m", 1, 1, 0.0, 1, d1), ("a", "m", 1, 1, 0.0, 1, d1),
                           ("a", "m", 1, 1, 0.0, 1, d2)])
    err = spark.createDataFrame(
        [("s", "u", "a", t, "m", "e", "500", 1, 1) for t in (d1, d1, d1, d3)],
        TABLE_SCHEMAS["api_errors"])
    rows = R.error_rate_by_day(req, err).collect()
    assert [(r["date"].day, r["request_count"], r["error_count"], r["error_rate"]) for r in rows] \
        == [(1, 2, 3, 1.5), (2, 1, 0, 0.0)]


def test_weekday_and_date_boundaries(spark):
    late = dt.datetime(2026, 1, 4, 23, 59, 59, 999000)  # a Sunday
    df = requests(spark, [("a", "m", 1, 1, 0.0, 1, late),
                          ("a", "m", 1, 1, 0.0, 1, dt.datetime(2026, 1, 5, 0, 0, 0))])
    w = R.weekday_usage_pattern(df).collect()
    assert [(r["day_of_week"], r["day_name"]) for r in w] == [(0, "Sunday"), (1, "Monday")]
    kept = R.filter_date_range(df, None, "2026-01-04").collect()
    assert len(kept) == 1 and kept[0]["timestamp"] == late
    assert R.filter_date_range(df, "2026-01-05", None).count() == 1


def test_roster_join_groups(spark):
    df = requests(spark, HAND + [("nobody@x", "m", 1, 1, 0.1, 1), ("A@X", "m", 1, 1, 0.1, 1)])
    emp = employees(spark, [("a@x", "Ann", "Data ", "L10", "DE"),
                            ("b@x", "Bob", "Web", "L2", "FR")])
    p = {r["practice"]: r for r in R.tokens_by_practice(df, emp).collect()}
    assert p["Data "]["total_tokens"] == 200 and p["Web"]["total_tokens"] == 600
    assert p[None]["request_count"] == 2
    lv = R.tokens_by_level(df, emp).collect()
    assert [r["level"] for r in lv] == ["L10", "L2", None]
    assert [r["user_count"] for r in lv] == [1, 1, 2]
    ranked = D.ordinal_order(R.tokens_by_level(df, emp)).collect()
    assert [(r["level"], r["level_rank"]) for r in ranked] == [("L2", 2), ("L10", 10), (None, None)]
    top = R.top_users_by_tokens(df, emp, top_n=2).collect()
    assert [r["email"] for r in top] == ["b@x", "a@x"]
    top = R.top_users_by_tokens(df, emp, top_n=10).collect()
    assert top[-1]["email"] is None and top[-1]["request_count"] == 2
    share = D.token_share_by_practice(R.tokens_by_practice(df, emp)).collect()
    assert sum(r["share"] for r in share) == pytest.approx(1.0)


def test_tool_summary_full_outer(spark):
    dec = spark.createDataFrame(
        [("s", "u", "e", T0, t, d, "config") for t, d in
         [("A", "accept"), ("A", "reject"), ("A", "maybe"), ("B", "accept")]],
        TABLE_SCHEMAS["tool_decisions"])
    res = spark.createDataFrame(
        [("s", "u", "e", T0, t, ok, ms, None, None, None) for t, ok, ms in
         [("A", True, 10), ("A", False, 20), ("C", True, 5)]],
        TABLE_SCHEMAS["tool_results"])
    rows = {r["tool_name"]: r for r in R.tool_usage_summary(dec, res).collect()}
    assert (rows["A"]["total_decisions"], rows["A"]["accepts"], rows["A"]["rejects"]) == (3, 1, 1)
    assert rows["A"]["p95_duration_ms"] == pytest.approx(19.5)
    assert rows["B"]["total_executions"] is None and rows["C"]["total_decisions"] is None
    order = [r["tool_name"] for r in R.tool_usage_summary(dec, res).collect()]
    assert order == ["A", "C", "B"]
    tm = M.tool_metrics(dec, res).first()
    assert (tm["total_tool_decisions"], tm["total_tool_executions"]) == (4, 3)
    assert tm["overall_accept_rate"] == pytest.approx(0.5)
    assert tm["avg_tool_duration_ms"] == pytest.approx(35 / 3)
    top = D.top_tools(R.tool_usage_summary(dec, res), n=2).collect()
    assert [r["tool_name"] for r in top] == ["A", "C"]


def test_rollup_kinds(spark):
    res = spark.createDataFrame(
        [("P", "A", 10), ("P", "A", 30), ("P", "B", 20), (None, "A", 40)],
        "practice string, tool_name string, duration_ms bigint")
    rows = {(r["kind"], r["practice"], r["tool_name"]): r for r in
            D.practice_tool_rollup(res).collect()}
    assert rows[("total", None, None)]["usage_count"] == 4
    assert rows[("practice", "P", None)]["avg_duration_ms"] == pytest.approx(20)
    assert rows[("practice", None, None)]["usage_count"] == 1
    assert rows[("detail", None, "A")]["usage_count"] == 1


def test_heatmap_pivot_has_all_hours(spark):
    df = requests(spark, [("a", "m", 1, 1, 0.0, 1, dt.datetime(2026, 1, 4, 3)),
                          ("a", "m", 1, 1, 0.0, 1, dt.datetime(2026, 1, 4, 3))])
    p = D.heatmap_pivot(R.usage_heatmap(df))
    assert p.columns == ["day_of_week"] + [f"h{h:02d}" for h in range(24)]
    r = p.first()
    assert r["h03"] == 2 and r["h04"] == 0


def test_trailing_days(spark):
    days = [dt.datetime(2026, 1, d, 12) for d in range(1, 12)]
    df = requests(spark, [("a", "m", 1, 1, 0.0, 1, t) for t in days])
    kept = D.trailing_days(df, 7).collect()
    assert sorted(r["timestamp"].day for r in kept) == list(range(4, 12))


def test_trailing_days_reads_only_their_partitions(spark, tmp_path):
    days = [dt.datetime(2026, 1, d, 12) for d in range(1, 12)]
    df = requests(spark, [("a", "m", 1, 1, 0.0, 1, t) for t in days])
    df.withColumn("event_date", F.to_date("timestamp")).write.partitionBy("event_date").parquet(str(tmp_path / "t"))
    kept = D.trailing_days(spark.read.parquet(str(tmp_path / "t")), 7)
    assert sorted(r["timestamp"].day for r in kept.collect()) == list(range(4, 12))
    plan = kept._jdf.queryExecution().executedPlan().toString()
    assert re.search(r"PartitionFilters: \[[^]]*event_date#\d+ >= ", plan)


def test_error_rate_by_model(spark):
    req = requests(spark, [("a", "m1", 1, 1, 0.0, 1), ("a", "m1", 1, 1, 0.0, 1)])
    err = spark.createDataFrame(
        [("s", "u", "a", T0, m, "e", "500", 1, 1) for m in ("m1", "m2", None, None)],
        TABLE_SCHEMAS["api_errors"])
    rows = {r["model"]: r for r in X.error_rate_by_model(req, err).collect()}
    assert rows["m1"]["error_rate"] == pytest.approx(0.5)
    assert rows["m2"]["request_count"] == 0 and rows["m2"]["error_rate"] is None
    assert rows[None]["error_count"] == 2


def test_error_retry_profile_by_hand(spark):
    rows = [("s1", "500", 1), ("s1", "500", 2), ("s2", "500", 1), ("s3", "429", 3), ("s3", "429", None)]
    err = spark.createDataFrame([(s, "u", "a", T0, "m", "e", code, attempt, 1)
                                 for s, code, attempt in rows], TABLE_SCHEMAS["api_errors"])
    got = {(r["status_code"], r["attempt"]): r for r in R.error_retry_profile(err).collect()}
    assert (got[("500", 1)]["error_count"], got[("500", 1)]["affected_sessions"]) == (2, 2)
    assert got[("500", 1)]["status_share"] == pytest.approx(2 / 3)
    assert got[("429", None)]["status_share"] == pytest.approx(0.5)
    order = [k for k in (tuple(r[:2]) for r in R.error_retry_profile(err).collect())]
    assert order == [("429", 3), ("429", None), ("500", 1), ("500", 2)]


def test_cache_token_share_by_hand(spark):
    out = [("s", "u", "a", T0, "m", 100, 5, 50, 50, 0.4, 1),
           ("s", "u", "a", T0, "m", 100, 5, 0, 100, 0.0, 1),
           ("s", "u", "a", T0, "z", 0, 5, 0, 0, 0.1, 1)]
    req = spark.createDataFrame(out, TABLE_SCHEMAS["api_requests"])
    got = {r["model"]: r for r in R.cache_token_share(req).collect()}
    assert got["m"]["cache_read_share"] == pytest.approx(150 / 400)
    assert got["m"]["cache_creation_share"] == pytest.approx(50 / 400)
    assert got["m"]["cost_per_1k_prompt_tokens"] == pytest.approx(1.0)
    assert got["z"]["cache_read_share"] is None


def test_session_length_by_practice_by_hand(spark):
    emp = employees(spark, [("a@x", "A", "P", "L1", "X")])
    rows = [("a@x", 2, 5), ("a@x", None, 3), ("b@x", 4, 2), (None, 6, 8)]
    sess = spark.createDataFrame(
        [(f"s{i}", "u", email, None, None, None, None, None, None, None, T0,
          None if minutes is None else T0 + dt.timedelta(minutes=minutes), events)
         for i, (email, minutes, events) in enumerate(rows)], TABLE_SCHEMAS["sessions"])
    got = {r["practice"]: r for r in R.session_length_by_practice(sess, emp).collect()}
    assert (got["P"]["session_count"], got["P"]["avg_events_per_session"]) == (2, 4.0)
    assert got["P"]["avg_duration_minutes"] == pytest.approx(2.0)
    assert got[None]["session_count"] == 2
    assert got[None]["avg_duration_minutes"] == pytest.approx(5.0)


def test_weekday_report_monday_first(spark):
    days = [T0 + dt.timedelta(days=i) for i in range(7)]
    req = requests(spark, [("a", "m", 1, 1, 0.0, 1, d) for d in days])
    ordered = D.ordinal_order(R.weekday_usage_pattern(req), "day_name",
                              ["Monday", "Tuesday", "Wednesday", "Thursday", "Friday",
                               "Saturday", "Sunday"], "day_rank").collect()
    assert [r["day_name"] for r in ordered][:2] == ["Monday", "Tuesday"]
    assert (ordered[-1]["day_name"], ordered[-1]["day_rank"], ordered[-1]["day_of_week"]) == (
        "Sunday", 7, 0)


def test_weekly_adoption_by_hand(spark):
    emp = employees(spark, [("a@x", "A", "P", "L1", "X"), ("b@x", "B", "P", "L1", "X")])
    mon = dt.datetime(2026, 1, 5, 9)
    req = requests(spark, [("a@x", "m", 1, 1, 0.0, 1, mon),
                           ("a@x", "m", 1, 1, 0.0, 1, mon + dt.timedelta(days=7)),
                           ("b@x", "m", 1, 1, 0.0, 1, mon + dt.timedelta(days=8)),
                           ("c@x", "m", 1, 1, 0.0, 1, mon + dt.timedelta(days=6)),
                           (None, "m", 1, 1, 0.0, 1, mon)])
    got = [tuple(r) for r in X.weekly_adoption_by_practice(req, emp).collect()]
    assert got == [("P", dt.date(2026, 1, 5), 1, 1, 1), ("P", dt.date(2026, 1, 12), 2, 1, 2),
                   (None, dt.date(2026, 1, 5), 1, 1, 1)]


@pytest.fixture(scope="module")
def tables(spark, data_root):
    return telemetry_tables(spark, os.path.join(data_root, "sf0.01"))


def test_reports_add_up(tables):
    o = R.overview_metrics(tables.api_requests).first()
    for rep in (R.tokens_by_model(tables.api_requests), R.daily_token_usage(tables.api_requests),
                R.hourly_usage_pattern(tables.api_requests),
                R.weekday_usage_pattern(tables.api_requests),
                R.usage_heatmap(tables.api_requests),
                R.tokens_by_practice(tables.api_requests, tables.employees),
                R.tokens_by_level(tables.api_requests, tables.employees),
                R.tokens_by_location(tables.api_requests, tables.employees)):
        s = rep.agg(F.sum("total_tokens").alias("t"), F.sum("request_count").alias("n")).first()
        assert (s["t"], s["n"]) == (o["total_tokens"], o["total_requests"])
    tm = M.token_metrics(tables.api_requests).first()
    assert tm["total_tokens"] == o["total_tokens"]
    daily = R.daily_token_usage(tables.api_requests)
    assert daily.count() == daily.select("date").distinct().count()
    ts = X.tool_success_rates(tables.tool_results).agg(F.sum("executions")).first()[0]
    assert ts == tables.tool_results.count()


def test_results_do_not_depend_on_partitioning(spark, tables):
    a = sorted(R.tokens_by_model(tables.api_requests).collect())
    b = sorted(R.tokens_by_model(tables.api_requests.repartition(3, "user_id")).collect())
    assert [tuple(r)[:4] for r in a] == [tuple(r)[:4] for r in b]
    # double sums may differ in the last bits with the addition order
    assert [r["total_cost"] for r in a] == pytest.approx([r["total_cost"] for r in b])
