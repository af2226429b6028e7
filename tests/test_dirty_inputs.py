"""One dirty input per decoding and validation branch, each in an otherwise valid batch.

All telemetry below is made up for the tests.
"""

import datetime as dt
import json

import pytest

from usagegauge.plans.pipeline import LogExport
from usagegauge.sources import log_lines as L

BASE_ATTRS = {"event.timestamp": "2026-01-04T10:00:00.123Z", "session.id": "s-1",
              "user.id": "u-1", "user.email": "a@corp.example", "organization.id": "o-1",
              "terminal.type": "vscode"}
REQUEST = {"model": "m-1", "input_tokens": "10", "output_tokens": "5", "cost_usd": "0.5",
           "duration_ms": "100", "cache_creation_tokens": "1", "cache_read_tokens": "2"}


def event(kind="api_request", drop=(), **extra):
    attrs = dict(BASE_ATTRS)
    attrs.update(REQUEST if kind == "api_request" else {})
    attrs.update(extra)
    for k in drop:
        attrs.pop(k, None)
    return {"body": f"code_assistant.{kind}", "attributes": attrs,
            "scope": {"name": "x"}, "resource": {"os.type": "linux"}}


def batch(*messages, raw=False):
    items = [{"id": f"{i:056d}", "timestamp": 1767520800123,
              "message": m if raw else json.dumps(m)} for i, m in enumerate(messages)]
    return json.dumps({"messageType": "DATA_MESSAGE", "logStream": "c-1", "logEvents": items})


def export(spark, lines):
    rows = [(i + 1, "landing/f.jsonl", i + 1, dt.datetime(2026, 1, 5), ln)
            for i, ln in enumerate(lines)]
    df = spark.createDataFrame(rows, "line_id bigint, file_path string, line_no int, "
                                     "landed_at timestamp, line string")
    return LogExport(df)


def one_event(spark, ev):
    ex = export(spark, [batch(ev)])
    rows = ex.validated.collect()
    assert len(rows) == 1
    return ex, rows[0]


def test_blank_lines_and_empty_batches_give_nothing(spark):
    ex = export(spark, ["", "   \t", json.dumps({"messageType": "CONTROL_MESSAGE"}),
                        batch("", raw=True)])
    rep = L.parse_report(ex.log_lines).first()
    assert (rep["batches_parsed"], rep["events_parsed"], rep["parse_errors"]) == (2, 0, 0)
    assert L.scan_log_batches(ex.log_lines).count() == 2


@pytest.mark.parametrize("bad", ["{bad", "[1]", "null", '"ok"', '{"a": 1} trailing',
                                 '{"a": 1}}', "{'a': 1}"])
def test_bad_line_is_one_error_and_later_lines_load(spark, bad):
    ex = export(spark, [bad, batch(event())])
    rep = L.parse_report(ex.log_lines).first()
    assert (rep["batches_parsed"], rep["events_parsed"], rep["parse_errors"]) == (1, 1, 1)
    err = ex.parse_errors().first()
    assert (err["stage"], err["raw"]) == ("line", bad)


@pytest.mark.parametrize("bad", ["{bad", "[1]", "null", "7"])
def test_bad_message_keeps_its_siblings(spark, bad):
    ex = export(spark, [batch(bad, json.dumps(event()), raw=True)])
    assert ex.events.count() == 1
    err = ex.parse_errors().first()
    assert (err["stage"], err["raw"], err["item_pos"]) == ("message", bad, 0)


@pytest.mark.parametrize("other", [7, "text", json.dumps({"message": "{}"}), None, True, [1], [{"message": "{}"}]])
def test_element_that_is_no_object_keeps_its_siblings(spark, other):
    good = json.loads(batch(event(), event()))["logEvents"]
    line = json.dumps({"logStream": "c-1", "logEvents": [good[0], other, good[1]]})
    ex = export(spark, [line])
    assert [r["item_pos"] for r in L.explode_log_events(ex.log_lines).orderBy("item_pos").collect()] == [0, 2]
    assert L.scan_log_batches(ex.log_lines).first()["n_items"] == 3
    assert ex.events.count() == 2


def test_inline_message_loads(spark):
    ex = export(spark, [batch(event(), raw=True)])
    items = L.explode_log_events(ex.log_lines).collect()
    assert [r["inline"] for r in items] == [True]
    assert ex.loaded("api_requests").count() == 1


def test_missing_body_only_error(spark):
    ex, r = one_event(spark, {"attributes": {"input_tokens": "abc"}})
    assert list(r["errors"]) == ["missing_body"] and list(r["warnings"]) == []


def test_unknown_body_is_valid_and_counts_in_session(spark):
    ex, r = one_event(spark, dict(event(), body="code_assistant.heartbeat"))
    assert r["is_valid"]
    assert ex.sessions().first()["event_count"] == 1
    assert all(ex.loaded(t).count() == 0 for t in ("api_requests", "tool_results"))


def test_missing_required_attribute_loads_default_under_keep(spark):
    ex, r = one_event(spark, event(drop=("input_tokens",)))
    assert list(r["errors"]) == ["missing_input_tokens"]
    assert ex.loaded("api_requests").count() == 0
    assert ex.loaded("api_requests", "keep").first()["input_tokens"] == 0


def test_null_model_is_valid_then_quarantined(spark):
    ex, r = one_event(spark, event(model=None))
    assert r["is_valid"]
    assert ex.fact_rows("api_requests").count() == 1
    assert ex.loaded("api_requests").count() == 0


@pytest.mark.parametrize("value", ["abc", None, ""])
def test_non_number_is_an_error(spark, value):
    _, r = one_event(spark, event(input_tokens=value))
    assert list(r["errors"]) == ["invalid_input_tokens"]


@pytest.mark.parametrize("value", ["12.5", "1_000", "NaN", " 7 ", "-inf", "1e3"])
def test_number_grammar_passes(spark, value):
    _, r = one_event(spark, event(input_tokens=value))
    assert r["is_valid"]


def test_fractional_tokens_valid_but_not_loaded(spark):
    ex, r = one_event(spark, event(input_tokens="12.5"))
    assert r["is_valid"] and ex.loaded("api_requests").count() == 0
    ex, _ = one_event(spark, event(input_tokens="1_000"))
    assert ex.loaded("api_requests").first()["input_tokens"] == 1000


@pytest.mark.parametrize("value", ["1e400", "NaN", "-inf"])
def test_cost_that_is_not_finite_is_not_loaded(spark, value):
    ex, r = one_event(spark, event(cost_usd=value))
    assert r["is_valid"]
    assert ex.fact_rows("api_requests").first()["cost_usd"] is None
    assert ex.loaded("api_requests").count() == 0


def test_negative_values(spark):
    _, r = one_event(spark, event(duration_ms="-5"))
    assert list(r["warnings"]) == ["Negative value for duration_ms: -5"] and r["is_valid"]
    _, r = one_event(spark, event(cost_usd="-0.5"))
    assert list(r["warnings"]) == []


def test_offset_timestamp_warns_and_converts(spark):
    ex, r = one_event(spark, event(**{"event.timestamp": "2026-01-04T01:02:03+02:00"}))
    assert list(r["warnings"]) == ["Non-standard timestamp format: 2026-01-04T01:02:03+02:00"]
    assert ex.loaded("api_requests").first()["timestamp"] == dt.datetime(2026, 1, 3, 23, 2, 3)


@pytest.mark.parametrize("ts", ["junk", "2026-13-01T00:00:00.000Z", "2026-02-30T00:00:00.1Z",
                                "2026-01-04T10:00:00z", "2026-01-04 10:00:00.000Z"])
def test_bad_timestamp_warns_then_quarantined(spark, ts):
    ex, r = one_event(spark, event(**{"event.timestamp": ts}))
    assert len(r["warnings"]) == 1 and r["is_valid"]
    assert ex.loaded("api_requests").count() == 0


@pytest.mark.parametrize("ts,ok", [("2026-01-04T10:00:00Z", False),
                                   ("2026-01-04T10:00:00.1Z", True),
                                   ("2026-01-04T10:00:00.123456Z", True),
                                   ("2026-01-04T10:00:00.1234567Z", False)])
def test_strict_form(spark, ts, ok):
    _, r = one_event(spark, event(**{"event.timestamp": ts}))
    assert (len(r["warnings"]) == 0) == ok


@pytest.mark.parametrize("value,success", [("TRUE", True), ("True", True), ("yes", False),
                                           ("1", False), ("true", True)])
def test_success_values(spark, value, success):
    ev = event("tool_result", tool_name="Read", success=value, duration_ms="5")
    ex, r = one_event(spark, ev)
    assert len(r["warnings"]) == (0 if value in ("true", "false") else 1)
    assert ex.loaded("tool_results").first()["success"] is success


def test_maybe_decision_counts_only_in_total(spark):
    from usagegauge.operators.reports import tool_usage_summary
    ev = event("tool_decision", tool_name="Read", decision="maybe")
    ex, r = one_event(spark, ev)
    assert list(r["warnings"]) == ["Unexpected value for decision: maybe"]
    s = tool_usage_summary(ex.loaded("tool_decisions"), ex.loaded("tool_results")).first()
    assert (s["total_decisions"], s["accepts"], s["rejects"]) == (1, 0, 0)


def test_null_categorical_warns_with_none(spark):
    _, r = one_event(spark, event("tool_decision", tool_name="Read", decision=None))
    assert list(r["warnings"]) == ["Unexpected value for decision: None"]


def test_api_error_attempt_default(spark):
    ex, r = one_event(spark, event("api_error", error="boom\nstack", status_code="undefined"))
    row = ex.loaded("api_errors").first()
    assert r["is_valid"] and row["attempt"] == 1 and row["error_message"] == "boom\nstack"


def test_empty_session_id_in_facts_not_in_sessions(spark):
    ex, r = one_event(spark, event(**{"session.id": ""}))
    assert r["is_valid"] and ex.loaded("api_requests").count() == 1
    assert ex.sessions().count() == 0


def test_repeated_event_loads_twice(spark):
    ev = json.dumps(event())
    ex = export(spark, [batch(ev, ev, raw=True)])
    assert ex.loaded("api_requests").count() == 2
    assert ex.sessions().first()["event_count"] == 2


def test_json_null_value_keeps_key(spark):
    ex = export(spark, [batch(event(model=None))])
    attrs = L.decode_messages(ex.log_lines).first()["attributes"]
    assert "model" in attrs and attrs["model"] is None


def test_session_first_event_is_earliest(spark):
    late = event(**{"event.timestamp": "2026-01-04T12:00:00.000Z", "terminal.type": "late"})
    early = event(**{"event.timestamp": "2026-01-04T09:00:00.000Z", "terminal.type": "early"})
    untimed = event(**{"event.timestamp": "junk", "terminal.type": "none"})
    ex = export(spark, [batch(untimed, late, early)])
    s = ex.sessions().first()
    assert s["terminal_type"] == "early" and s["event_count"] == 3
    assert s["started_at"] == dt.datetime(2026, 1, 4, 9) and s["ended_at"] == dt.datetime(2026, 1, 4, 12)


def test_result_size_bytes(spark):
    for value, expected in (("0", 0), ("", None), (None, None), ("12", 12), ("x", None)):
        ev = event("tool_result", tool_name="Read", success="true", duration_ms="5",
                   tool_result_size_bytes=value)
        ex, r = one_event(spark, ev)
        # "", "x" and null are not numbers, so only "keep" passes those events on.
        assert r["is_valid"] == (value not in ("", "x", None))
        assert ex.fact_rows("tool_results", "keep").first()["result_size_bytes"] == expected
    ev = event("tool_result", tool_name="Read", success="true", duration_ms="5")
    ex, _ = one_event(spark, ev)
    assert ex.fact_rows("tool_results").first()["result_size_bytes"] is None


def test_prompt_text_never_kept(spark):
    ev = event("user_prompt", prompt="secret words", prompt_length="12")
    ex, _ = one_event(spark, ev)
    row = ex.loaded("user_prompts").first()
    assert row["prompt_length"] == 12 and "prompt" not in ex.loaded("user_prompts").columns


@pytest.mark.parametrize("inline", [False, True])
def test_values_keep_their_text_and_repeated_keys_their_last_value(spark, inline):
    attributes = ('{"a": 12.50, "b": 1e3, "c": -0, "d": true, "e": null, "f": "x\\": 1.0", "g": 7, "g": 123456789012345678901234567890, '
                  '"h": "1", "h": "2"}')
    message = f'{{"body": "code_assistant.other", "body": "code_assistant.last", "attributes": {attributes}}}'
    line = f'{{"logEvents": [{{"id": "1", "timestamp": 5, "message": {message if inline else json.dumps(message)}}}]}}'
    row = export(spark, [line]).events.first()
    assert row["attributes"] == {"a": "12.50", "b": "1e3", "c": "-0", "d": "true", "e": None, "f": 'x": 1.0',
                                 "g": "123456789012345678901234567890", "h": "2"}
    assert (row["body"], row["log_ts"], row["inline"]) == ("code_assistant.last", 5, inline)


def test_long_text_around_a_number(spark):
    text = 'a "quoted" \\ word ' * 100_000
    message = json.dumps({"body": "b", "attributes": {"before": text, "n": "N", "after": text}}).replace('"N"', "1.50")
    assert export(spark, [batch(message, raw=True)]).events.first()["attributes"] == {"before": text, "n": "1.50", "after": text}
