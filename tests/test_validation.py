"""Validation and extraction, compared with the row-by-row Python model."""

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, parquet_rows, spark_rows
from tests.plain_model import Model, TYPES
from usagegauge.operators import validation as V
from usagegauge.operators.extraction import route_events
from usagegauge.plans.pipeline import LogExport
from usagegauge.sources import log_lines as L


@pytest.fixture(scope="module", params=["odd", "sf0.01"])
def case(request, spark, data_root):
    folder = os.path.join(data_root, request.param)
    lines = L.read_log_lines(spark, os.path.join(folder, "log_lines.parquet"))
    return LogExport(lines), Model(parquet_rows(folder, "log_lines"))


def test_validate_events(case):
    ex, m = case
    got = spark_rows(V.validate_events(ex.events),
                     ["line_id", "item_pos", "body", "is_valid", "errors", "warnings"])
    exp = [(e["line_id"], e["item_pos"], e["body"], e["is_valid"], e["errors"], e["warnings"])
           for e in m.events]
    assert_same_rows(got, exp)


def test_check_functions(case):
    ex, m = case
    req = spark_rows(V.check_required_fields(ex.events), ["line_id", "item_pos", "errors"])
    exp = [(e["line_id"], e["item_pos"],
            [x for x in e["errors"] if x.startswith("missing_")]) for e in m.events]
    assert_same_rows(req, exp)
    ts = spark_rows(V.check_timestamp_format(ex.events), ["line_id", "item_pos", "warning"])
    exp = [(e["line_id"], e["item_pos"],
            any(w.startswith("Non-standard") for w in e["warnings"]))
           for e in m.events if e["body"] is not None and e["attributes"].get("event.timestamp")]
    assert_same_rows(ts, exp)


def test_summary_and_error_counts(case):
    ex, m = case
    s = V.validation_summary(ex.validated).first()
    assert s["total_records"] == len(m.events)
    assert s["valid_records"] == len(m.passed)
    assert s["valid_records"] + s["invalid_records"] == s["total_records"]
    assert s["warnings_count"] == sum(len(e["warnings"]) for e in m.events)
    counts = {}
    for e in m.events:
        for x in e["errors"]:
            counts[x] = counts.get(x, 0) + 1
    got = V.validation_errors_by_type(ex.validated).collect()
    assert {r["error_type"]: r["error_count"] for r in got} == counts
    assert [r["error_count"] for r in got] == sorted(counts.values(), reverse=True)


def test_route_events(case):
    ex, m = case
    got = spark_rows(route_events(ex.passed()), ["line_id", "item_pos", "target"])
    exp = []
    for e in m.passed:
        t = next((TYPES[k] for k in TYPES if e["body"] == f"code_assistant.{k}"), None)
        exp.append((e["line_id"], e["item_pos"], t))
    assert_same_rows(got, exp)


@pytest.mark.parametrize("table", list(TYPES.values()))
def test_extract_rows(case, table):
    ex, m = case
    df = ex.fact_rows(table)
    cols = df.columns
    assert_same_rows(spark_rows(df), [tuple(r[c] for c in cols) for r in m.rows[table]])
    loaded = ex.loaded(table)
    assert loaded.count() == len(m.loaded[table])


def test_build_sessions(case):
    ex, m = case
    df = ex.sessions()
    cols = df.columns
    assert_same_rows(spark_rows(df), [tuple(s[c] for c in cols) for s in m.sessions.values()])


def test_on_invalid_options(case):
    ex, m = case
    assert ex.passed("keep").count() == len(m.events)
    assert ex.passed("quarantine").count() == len(m.passed)
    if len(m.passed) < len(m.events):
        with pytest.raises(V.InvalidEventError):
            ex.passed("fail")
    assert V.quarantined(ex.validated).filter(F.size("errors") == 0).count() == 0
