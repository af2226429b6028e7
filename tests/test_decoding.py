"""Decoding of the log export, compared with a row-by-row Python model."""

import pytest
from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, parquet_rows, spark_rows
from tests.plain_model import Model
from usagegauge.plans.pipeline import LogExport
from usagegauge.sources import log_lines as L
from usagegauge.operators.extraction import parse_event_times

FOLDERS = ["odd", "sf0.001", "sf0.01"]


@pytest.fixture(scope="module", params=FOLDERS)
def case(request, spark, data_root):
    import os
    folder = os.path.join(data_root, request.param)
    lines = L.read_log_lines(spark, os.path.join(folder, "log_lines.parquet"))
    model = Model(parquet_rows(folder, "log_lines"))
    return LogExport(lines), model


def test_scan_log_batches(case):
    ex, m = case
    got = spark_rows(L.scan_log_batches(ex.log_lines),
                     ["line_id", "file_path", "line_no", "status", "log_stream", "n_items"])
    assert_same_rows(got, [r[:6] for r in m.scanned])


def test_explode_log_events(case):
    ex, m = case
    got = spark_rows(L.explode_log_events(ex.log_lines),
                     ["line_id", "item_pos", "log_event_id", "log_ts", "inline"])
    assert_same_rows(got, [(r[0], r[2], r[3], r[4], r[5]) for r in m.items])
    # the shared single-pass frame gives the same items
    got2 = spark_rows(ex.decoded_items, ["line_id", "item_pos", "log_event_id", "log_ts", "inline"])
    assert_same_rows(got2, got)


def test_decode_messages(case):
    ex, m = case
    got = spark_rows(L.decode_messages(ex.log_lines),
                     ["line_id", "item_pos", "body", "attributes", "scope", "resource"])
    exp = [(e["line_id"], e["item_pos"], e["body"], e["attributes"], e["scope"], e["resource"])
           for e in m.events]
    assert_same_rows(got, exp)


def test_parse_report(case):
    ex, m = case
    row = L.parse_report(ex.log_lines).first()
    batches = sum(1 for r in m.scanned if r[3] == "batch")
    line_errors = sum(1 for r in m.scanned if r[3] == "parse_error")
    assert row["batches_parsed"] == batches
    assert row["events_parsed"] == len(m.events)
    assert row["parse_errors"] == line_errors + len(m.message_errors)
    errs = ex.parse_errors()
    assert errs.filter(F.col("stage") == "line").count() == line_errors
    got = spark_rows(errs.filter(F.col("stage") == "message"),
                     ["line_id", "item_pos", "file_path", "stage"])
    assert_same_rows(got, [r[:4] for r in m.message_errors])


def test_parse_event_time(case):
    ex, m = case
    got = spark_rows(parse_event_times(ex.events), ["line_id", "item_pos", "raw", "event_time"])
    exp = [(e["line_id"], e["item_pos"], e["attributes"]["event.timestamp"], e["event_time"])
           for e in m.events if "event.timestamp" in e["attributes"]]
    assert_same_rows(got, exp)
