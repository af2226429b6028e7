"""Peaks of concurrent requests against counting every pair of requests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from tests.helpers import assert_same_rows, spark_rows
from usagegauge.operators.concurrency import peak_concurrent_requests
from usagegauge.schemas import TABLE_SCHEMAS


def test_peaks_equal_pairwise_counts(spark):
    rng = random.Random(5)
    start = dt.datetime(2026, 1, 1, 22)
    rows = [(rng.choice("xy"), start + dt.timedelta(seconds=rng.randrange(0, 20_000, 50)),
             rng.choice([-5, 0, 1000, 50_000, 100_000, 9_000_000]), f"id-{i}") for i in range(300)]
    rows += [("x", start, 10**18, None)] * 2  # without an id, each delivery is a request
    requests = spark.createDataFrame(rows + rows[:40], "model string, timestamp timestamp, duration_ms long, log_event_id string")
    for f in TABLE_SCHEMAS["api_requests"].fields:
        if f.name not in requests.columns:
            requests = requests.withColumn(f.name, F.lit("1").cast(f.dataType))

    expected = {}
    for model, time, _, _ in rows:
        running = sum(m == model and t <= time and (time - t) / dt.timedelta(milliseconds=1) <= max(ms, 0)
                      for m, t, ms, _ in rows)
        expected.setdefault((model, time.date()), []).append((-running, time))
    assert_same_rows(spark_rows(peak_concurrent_requests(requests)),
                     [(*key, len(found), -min(found)[0], min(found)[1]) for key, found in expected.items()])
