"""Forecasts compared with the recurrence written out in plain Python."""

import datetime as dt

import pytest

from usagegauge.operators.forecast import forecast_daily_tokens


def smoothed(y, alpha, beta):
    level, trend, error = y[0], y[1] - y[0], 0.0
    for value in y[1:]:
        expected = level + trend
        error += (value - expected) ** 2
        new = alpha * value + (1 - alpha) * expected
        level, trend = new, beta * (new - level) + (1 - beta) * trend
    return error, level, trend


def test_equals_the_plain_recurrence(spark):
    series = {"a@x": [5, 9, 0, 14, 20, 18, 25, 31], "b@x": [7] * 8, None: [0, 0, 40, 0, 3, 0, 0, 0]}
    start = dt.datetime(2026, 1, 30, 12)
    rows = [(email, start + dt.timedelta(days=i), n, 0, 0.5) for email, y in series.items() for i, n in enumerate(y) if n]
    rows.append(("a@x", start + dt.timedelta(days=8), 10_000, 0, 0.5))  # after the range
    requests = spark.createDataFrame(rows, "email string, timestamp timestamp, input_tokens bigint, output_tokens bigint, cost_usd double")
    staff = spark.createDataFrame([("a@x", "A"), ("b@x", "B")], "email string, practice string")
    found = {(r["practice"], r["date"]): r for r in
             forecast_daily_tokens(requests, staff, "2026-01-30", "2026-02-06").collect()}
    assert len(found) == 21
    grid = [(i / 10, j / 10) for i in range(1, 10) for j in range(1, 10)]
    for practice, y in zip(("A", "B", None), series.values()):
        (_, level, trend), alpha, beta = min(((smoothed([float(v) for v in y], a, b), a, b) for a, b in grid),
                                             key=lambda s: (s[0][0], s[1], s[2]))
        for h in range(1, 8):
            r = found[practice, dt.date(2026, 2, 6) + dt.timedelta(days=h)]
            assert (r["alpha"], r["beta"]) == (alpha, beta)
            assert r["forecast_tokens"] == pytest.approx(level + h * trend)
