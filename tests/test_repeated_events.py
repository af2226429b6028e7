"""Removal of repeated deliveries from a loaded warehouse."""

import os
from collections import Counter

from pyspark.sql import functions as F

from tests.helpers import spark_rows
from usagegauge.config import FACT_TABLES
from usagegauge.plans.pipeline import LogExport
from usagegauge.plans.warehouse import Warehouse
from usagegauge.sources.log_lines import read_log_lines
from usagegauge.sources.roster import read_staff_roster


def frozen(m):
    return None if m is None else frozenset(m.items())


def test_each_event_stays_once(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "odd")
    lines = read_log_lines(spark, os.path.join(folder, "log_lines.parquet"))
    roster = read_staff_roster(spark, os.path.join(folder, "staff_roster.parquet"))
    wh = Warehouse(spark, str(tmp_path / "w"))
    wh.load_export(lines, roster)
    # every third line is delivered again in later files
    again = lines.filter("line_id % 3 = 0").withColumns({
        "line_id": F.col("line_id") + 10**9, "file_path": F.concat(F.lit("again/"), "file_path")})
    wh.load_new_files(lines.unionByName(again), roster)
    before = {t: wh.read(t).count() for t in FACT_TABLES}
    rows = {t: set(spark_rows(wh.read(t))) for t in FACT_TABLES}
    counted = wh.read("sessions").agg(F.sum("event_count")).first()[0]
    removed = wh.remove_repeated_events()

    seen, sessions = set(), Counter()
    for e in LogExport(lines.unionByName(again), persist=False).passed().collect():
        key = (e.log_event_id, e.body, frozen(e.attributes), frozen(e.scope), frozen(e.resource))
        if e.log_event_id is None or key not in seen:
            seen.add(key)
            sessions[(e.attributes or {}).get("session.id")] += 1
    got = {r.session_id: r.event_count for r in wh.read("sessions").collect()}
    assert got == {s: n for s, n in sessions.items() if s}
    assert removed["sessions"] == counted - sum(got.values()) > 0
    assert removed["employees"] == 0
    assert {t: before[t] - removed[t] for t in FACT_TABLES} == {t: wh.read(t).count() for t in FACT_TABLES}

    # no event is lost, and a second run finds nothing
    assert {t: set(spark_rows(wh.read(t))) for t in FACT_TABLES} == rows
    assert set(wh.remove_repeated_events().values()) == {0}
