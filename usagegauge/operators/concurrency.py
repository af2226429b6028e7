"""How many API requests run at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from usagegauge.functions.dates import utc_date
from usagegauge.operators.billing import with_deliveries
from usagegauge.operators.series import running_sum

#: Ten thousand years: a longer request outlasts every other one just the same.
LONGEST_MS = 315_576_000_000_000

#: Half microseconds of an hour, the stretch of time that one task counts through.
HOUR = 2 * 3_600_000_000


def peak_concurrent_requests(requests: DataFrame) -> DataFrame:
    """Per model and UTC date, the most requests that run at the start of one of them.

    ``requests`` holds the columns of the ``api_requests`` table and
    ``log_event_id``; repeated deliveries of a request count once.  Instead of
    comparing requests with each other, starts and ends are counted in order of
    time.  A request still runs at its last instant, so its end counts half a
    microsecond later.
    """
    start = 2 * F.unix_micros("timestamp")
    length = 2000 * F.least(F.greatest("duration_ms", F.lit(0)), F.lit(LONGEST_MS))
    change = F.explode(F.array(F.struct(start.alias("at"), F.col("requests").alias("n")),
                               F.struct((start + length + 1).alias("at"), (-F.col("requests")).alias("n"))))
    changes = (with_deliveries(requests).select("model", change.alias("c"))
               .groupBy("model", "c.at").agg(F.sum("c.n").alias("n")))
    running = running_sum(changes, "n", "at", ("model",), HOUR, "running").filter(F.col("at") % 2 == 0)
    started = running.withColumn("started", F.timestamp_micros(F.expr("at div 2")))
    return (started.groupBy("model", utc_date("started").alias("date"))
            .agg(F.sum("n").alias("request_count"), F.max("running").alias("peak_requests"),
                 F.min_by("started", F.struct(-F.col("running"), "started")).alias("peak_at")))
