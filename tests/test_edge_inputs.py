"""Empty tables, folders named by URI, and text that is almost JSON."""

import json
import os

import pytest
from pyspark.sql import functions as F

from usagegauge.config import ALL_TABLES
from usagegauge.functions.timestamps import is_strict_timestamp, parse_event_time
from usagegauge.operators.reports import model_mix_by_practice
from usagegauge.plans.warehouse import Warehouse, ingest_telemetry
from usagegauge.sources.log_lines import EVENT_TYPE, with_json_object
from usagegauge.streaming.bus import BUS_SCHEMA, BusWarehouse, bus_stream

ROSTER = "email string, full_name string, practice string, level string, location string"
LINES = "line_id bigint, file_path string, line_no int, landed_at timestamp, line string"


def _request(**more):
    """An API request event, made up for the test."""
    return json.dumps({"body": "code_assistant.api_request", "attributes": {
        "event.timestamp": "2026-01-04T10:00:00.123Z", "organization.id": "o", "session.id": "s",
        "terminal.type": "t", "user.account_uuid": "u", "user.email": "a@corp.example", "user.id": "i",
        "event.name": "api_request", "model": "m", "input_tokens": "1", "output_tokens": "2",
        "cost_usd": "0.5", "duration_ms": "7", "cache_read_tokens": "0", "cache_creation_tokens": "0"} | more})


def _batch(*messages):
    return json.dumps({"messageType": "DATA_MESSAGE", "logStream": "c",
                       "logEvents": [{"id": str(i), "timestamp": 1, "message": m} for i, m in enumerate(messages)]})


@pytest.mark.parametrize("lines, requests", [([], 0), ([" "], 0), ([_batch(_request())], 1)])
def test_tables_without_rows_load_and_count(spark, tmp_path, lines, requests):
    log = spark.createDataFrame([(i, "f", i, None, x) for i, x in enumerate(lines)], LINES)
    loaded = ingest_telemetry(spark, log, spark.createDataFrame([], ROSTER), str(tmp_path))
    counts = {r.table_name: r[1] for r in loaded.collect()}
    assert set(counts) == set(ALL_TABLES) and counts["api_requests"] == requests
    assert {r.table_name: r.row_count for r in Warehouse(spark, str(tmp_path)).table_stats().collect()} == counts


def test_fail_mode_leaves_no_files(spark, tmp_path):
    log = spark.createDataFrame([(1, "f", 1, None, _batch('{"attributes":{}}'))], LINES)
    with pytest.raises(Exception):
        ingest_telemetry(spark, log, spark.createDataFrame([], ROSTER), str(tmp_path), on_invalid="fail")
    assert os.listdir(tmp_path) == []


@pytest.mark.parametrize("scheme", ["", "file://"])
def test_bus_folder_by_path_and_uri_loses_no_message(spark, tmp_path, scheme):
    payloads = [_request(), _request(model=None), "{bad", _request(**{"user.email": None})]
    path = f"{tmp_path}/bus_messages.parquet"
    (spark.createDataFrame([(i, "t", 0, i, "k", p, None) for i, p in enumerate(payloads)], BUS_SCHEMA)
     .repartition(2).write.parquet(path))
    root = f"{tmp_path}/out"
    BusWarehouse(spark, root).run_available(bus_stream(spark, scheme + path))
    count = lambda what: spark.read.option("recursiveFileLookup", "true").parquet(f"{root}/{what}").count()
    rows = count("facts/api_requests") + count("quarantine_rows/api_requests") + count("quarantine")
    assert count("facts/api_requests") >= 1 and rows == len(payloads)


def test_only_whole_strict_json_objects_decode(spark):
    texts = ['{"body":"a"}', '{"body":"a"},null] junk', '{"body":"a"} x', '{"body":NaN}', "null"]
    rows = with_json_object(spark.createDataFrame([(t,) for t in texts], "t string"), F.col("t"), EVENT_TYPE, "e")
    assert [r.t for r in rows.where("e.body IS NOT NULL").collect()] == texts[:1]


def test_timestamps_end_with_their_zone(spark):
    good = "2026-01-04T10:00:00.123Z"
    rows = spark.createDataFrame([(good,), (good + "\n",)], "t string").select(
        parse_event_time("t").isNotNull(), is_strict_timestamp("t")).collect()
    assert [tuple(r) for r in rows] == [(True, True), (False, False)]


def test_model_mix_shares_of_each_practice(spark):
    requests = spark.createDataFrame(
        [("a@x", "m1", 1, 2, 0.1), ("a@x", "m2", 4, 5, 0.1), ("a@x", "m2", 0, 0, 0.1), ("z@x", "m1", 0, 0, None)],
        "email string, model string, input_tokens long, output_tokens long, cost_usd double")
    staff = spark.createDataFrame([("a@x", "n", "Data", "L1", "DE")], ROSTER)
    rows = {(r[0], r[1]): tuple(r[2:]) for r in model_mix_by_practice(requests, staff).collect()}
    assert rows == {("Data", "m1"): (1, 3, 1 / 3, 0.25), ("Data", "m2"): (2, 9, 2 / 3, 0.75),
                    (None, "m1"): (1, 0, 1.0, None)}
