"""A plain-Python model of the decoding, validation and extraction rules.

It reads rows one at a time with the ``json`` module, the obvious way, and
serves as the brute-force expectation the Spark jobs are compared with.
"""

from __future__ import annotations

import datetime as dt
import json
import re

PREFIX = "code_assistant"
TYPES = {"api_request": "api_requests", "tool_decision": "tool_decisions",
         "tool_result": "tool_results", "user_prompt": "user_prompts",
         "api_error": "api_errors"}
REQUIRED = {
    "api_request": ["session.id", "user.id", "event.timestamp", "model", "input_tokens",
                    "output_tokens", "cost_usd", "duration_ms"],
    "tool_decision": ["session.id", "user.id", "event.timestamp", "tool_name", "decision"],
    "tool_result": ["session.id", "user.id", "event.timestamp", "tool_name", "success",
                    "duration_ms"],
    "user_prompt": ["session.id", "user.id", "event.timestamp", "prompt_length"],
    "api_error": ["session.id", "user.id", "event.timestamp", "error"],
}
NUMERIC = ["input_tokens", "output_tokens", "cache_creation_tokens", "cache_read_tokens",
           "duration_ms", "cost_usd", "prompt_length", "attempt", "tool_result_size_bytes"]
NOT_NULL = {
    "api_requests": ["session_id", "user_id", "timestamp", "model", "input_tokens",
                     "output_tokens", "cost_usd", "duration_ms"],
    "tool_decisions": ["session_id", "user_id", "timestamp", "tool_name", "decision"],
    "tool_results": ["session_id", "user_id", "timestamp", "tool_name", "success",
                     "duration_ms"],
    "user_prompts": ["session_id", "user_id", "timestamp", "prompt_length"],
    "api_errors": ["session_id", "user_id", "timestamp"],
}
INT64 = (-(2 ** 63), 2 ** 63 - 1)


def _text(v):
    if v is None or isinstance(v, str):
        return v
    return json.dumps(v, separators=(",", ":"))


def _ascii_digits(s: str) -> bool:
    return not any(ch.isdigit() and not ch.isascii() for ch in s)


def as_number(v):
    """float value of number text, else None."""
    if v is None or not _ascii_digits(v):
        return None
    try:
        return float(v)
    except ValueError:
        return None


def as_whole(v):
    if v is None or not _ascii_digits(v):
        return None
    try:
        n = int(v)
    except ValueError:
        return None
    return n if INT64[0] <= n <= INT64[1] else None


_ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})T(\d{2}):(\d{2}):(\d{2})(\.\d+)?(Z|[+-]\d{2}:\d{2})\Z",
                  re.ASCII)
_STRICT = re.compile(r"^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}\.\d{1,6}Z\Z", re.ASCII)


def parse_time(s):
    if s is None:
        return None
    m = _ISO.match(s)
    if not m:
        return None
    y, mo, d, h, mi, se = (int(m.group(i)) for i in range(1, 7))
    frac = (m.group(7) or ".")[1:]
    micros = int((frac + "000000")[:6]) if frac else 0
    zone = m.group(8)
    if zone == "Z":
        tz = dt.timezone.utc
    else:
        sign = 1 if zone[0] == "+" else -1
        hh, mm = int(zone[1:3]), int(zone[4:6])
        if hh > 18 or mm > 59:
            return None
        tz = dt.timezone(sign * dt.timedelta(hours=hh, minutes=mm))
    try:
        t = dt.datetime(y, mo, d, h, mi, se, micros, tzinfo=tz)
    except ValueError:
        return None
    return t.astimezone(dt.timezone.utc).replace(tzinfo=None)


def is_strict(s):
    return bool(_STRICT.match(s)) and parse_time(s) is not None


def scan(line_rows):
    """(line_id, file_path, line_no, status, log_stream, n_items, batch)."""
    out = []
    for r in line_rows:
        line = r["line"]
        if not line.strip():
            continue
        try:
            b = json.loads(line.strip())
        except ValueError:
            b = None
        if not isinstance(b, dict):
            out.append((r["line_id"], r["file_path"], r["line_no"], "parse_error", None, None, None))
            continue
        le = b.get("logEvents")
        out.append((r["line_id"], r["file_path"], r["line_no"], "batch", _text(b.get("logStream")),
                    len(le) if isinstance(le, list) else None, b))
    return out


def items(scanned):
    """(line_id, file_path, item_pos, log_event_id, log_ts, inline, message)."""
    out = []
    for line_id, file_path, _, status, _, _, b in scanned:
        if status != "batch" or not isinstance(b.get("logEvents"), list):
            continue
        for pos, it in enumerate(b["logEvents"]):
            if not isinstance(it, dict):
                continue
            m = it.get("message")
            if m is None or m == "":
                continue
            ts = it.get("timestamp")
            ts = ts if isinstance(ts, int) and not isinstance(ts, bool) else None
            out.append((line_id, file_path, pos, _text(it.get("id")), ts, isinstance(m, dict), m))
    return out


def decode(item_rows):
    """(events, message_errors); events are dicts with line_id, item_pos, ..."""
    events, errors = [], []
    for line_id, file_path, pos, eid, _, _, m in item_rows:
        if isinstance(m, str):
            try:
                e = json.loads(m)
            except ValueError:
                e = None
        elif isinstance(m, dict):
            e = m
        else:
            e = None
        if not isinstance(e, dict):
            errors.append((line_id, pos, file_path, "message", _text(m)))
            continue

        def text_map(x):
            return {k: _text(v) for k, v in x.items()} if isinstance(x, dict) else {}
        events.append({"line_id": line_id, "item_pos": pos, "file_path": file_path,
                       "log_event_id": eid, "body": _text(e.get("body")),
                       "attributes": text_map(e.get("attributes")),
                       "scope": text_map(e.get("scope")),
                       "resource": text_map(e.get("resource"))})
    return events, errors


def event_type(body):
    for t in TYPES:
        if body == f"{PREFIX}.{t}":
            return t
    return None


def validate(ev):
    body, a = ev["body"], ev["attributes"]
    if body is None:
        return ["missing_body"], []
    errors = [f"missing_{k}" for k in REQUIRED.get(event_type(body), []) if k not in a]
    warnings = []
    ts = a.get("event.timestamp")
    if ts and not is_strict(ts):
        warnings.append(f"Non-standard timestamp format: {ts}")
    for k in NUMERIC:
        if k in a:
            x = as_number(a[k])
            if x is None:
                errors.append(f"invalid_{k}")
            elif k != "cost_usd" and x < 0:
                warnings.append(f"Negative value for {k}: {a[k]}")
    for k, allowed in (("decision", ("accept", "reject")), ("success", ("true", "false"))):
        if k in a and a[k] not in allowed:
            warnings.append(f"Unexpected value for {k}: {a[k] if a[k] is not None else 'None'}")
    return errors, warnings


def whole_or(a, k, default):
    return default if k not in a else as_whole(a[k])


def extract(ev, table):
    a = ev["attributes"]
    row = {"line_id": ev["line_id"], "item_pos": ev["item_pos"],
           "session_id": a.get("session.id"), "user_id": a.get("user.id"),
           "email": a.get("user.email"), "timestamp": parse_time(a.get("event.timestamp"))}
    if table == "api_requests":
        cost = None
        if "cost_usd" not in a:
            cost = 0.0
        else:
            x = as_number(a["cost_usd"])
            cost = x if x is not None and x == x and abs(x) != float("inf") else None
        row.update(model=a.get("model"), input_tokens=whole_or(a, "input_tokens", 0),
                   output_tokens=whole_or(a, "output_tokens", 0),
                   cache_creation_tokens=whole_or(a, "cache_creation_tokens", 0),
                   cache_read_tokens=whole_or(a, "cache_read_tokens", 0), cost_usd=cost,
                   duration_ms=whole_or(a, "duration_ms", 0))
    elif table == "tool_decisions":
        row.update(tool_name=a.get("tool_name"), decision=a.get("decision"),
                   source=a.get("source"))
    elif table == "tool_results":
        s = a.get("tool_result_size_bytes")
        row.update(tool_name=a.get("tool_name"),
                   success=(a.get("success") or "").lower() == "true",
                   duration_ms=whole_or(a, "duration_ms", 0),
                   decision_source=a.get("decision_source"),
                   decision_type=a.get("decision_type"),
                   result_size_bytes=None if not s else as_whole(s))
    elif table == "user_prompts":
        row.update(prompt_length=whole_or(a, "prompt_length", 0))
    elif table == "api_errors":
        row.update(model=a.get("model"), error_message=a.get("error"),
                   status_code=a.get("status_code"), attempt=whole_or(a, "attempt", 1),
                   duration_ms=whole_or(a, "duration_ms", 0))
    return row


class Model:
    """All intermediate results of one log_lines table."""

    def __init__(self, line_rows, roster_rows=()):
        self.scanned = scan(line_rows)
        self.items = items(self.scanned)
        self.events, self.message_errors = decode(self.items)
        for ev in self.events:
            ev["errors"], ev["warnings"] = validate(ev)
            ev["is_valid"] = not ev["errors"]
            ev["event_time"] = parse_time(ev["attributes"].get("event.timestamp"))
        self.passed = [e for e in self.events if e["is_valid"]]
        self.rows = {t: [extract(e, t) for e in self.passed
                         if event_type(e["body"]) and TYPES[event_type(e["body"])] == t]
                     for t in TYPES.values()}
        self.loaded = {t: [r for r in rows if all(r[c] is not None for c in NOT_NULL[t])]
                       for t, rows in self.rows.items()}
        self.roster = list(roster_rows)
        self.sessions = self._sessions()

    def _sessions(self):
        groups = {}
        for e in self.passed:
            a, res = e["attributes"], e["resource"]
            sid = a.get("session.id")
            if sid is None or sid == "":
                continue
            groups.setdefault(sid, []).append(e)
        out = {}
        for sid, evs in groups.items():
            def rank(e):
                t = e["event_time"]
                return (t is None, t or dt.datetime.min, e["log_event_id"] or "", e["line_id"],
                        e["item_pos"])
            first = min(evs, key=rank)
            a, res = first["attributes"], first["resource"]
            times = [e["event_time"] for e in evs if e["event_time"] is not None]
            out[sid] = {"session_id": sid, "user_id": a.get("user.id"),
                        "email": a.get("user.email"),
                        "organization_id": a.get("organization.id"),
                        "terminal_type": a.get("terminal.type"), "os_type": res.get("os.type"),
                        "os_version": res.get("os.version"), "host_arch": res.get("host.arch"),
                        "host_name": res.get("host.name"),
                        "service_version": res.get("service.version"),
                        "started_at": min(times) if times else None,
                        "ended_at": max(times) if times else None, "event_count": len(evs)}
        return out
