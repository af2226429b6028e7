"""Alerts on daily spending, kept up to date from the event bus.

Each micro-batch stores its costs by date and computes the alerts anew for the
users and dates it touches, from all their costs so far.  A late message can
therefore add, move or withdraw an alert, and only the touched dates are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, functions as F

from usagegauge.config import DEFAULT_EVENT_PREFIX
from usagegauge.functions.dates import utc_date
from usagegauge.operators.billing import budget_crossings
from usagegauge.operators.extraction import extract_rows, loadable
from usagegauge.streaming.bus import BUS_KEYS, BusWarehouse, attempt_id, decode_payloads, latest_rows, passed_events

_LOG = "cost_alerts"
_DAY = ["user_id", "date"]
_SPENDING = "user_id string, timestamp timestamp, cost_usd double, date date, batch_id bigint, attempt string"


class CostAlerts(BusWarehouse):
    """Spending and alerts under one root folder; one budget per folder."""

    def __init__(self, spark: SparkSession, root: str, daily_budget: float, prefix: str = DEFAULT_EVENT_PREFIX):
        super().__init__(spark, root, prefix)
        self.daily_budget = float(daily_budget)

    def start(self, messages: DataFrame, processing_time: str | None = None) -> list:
        """Starts updating alerts continuously."""
        return [self._start(messages, False, processing_time)]

    def run_available(self, messages: DataFrame) -> None:
        """Processes everything available now, then stops (restartable)."""
        self._start(messages, True, None).awaitTermination()

    def _start(self, messages, available_now, processing_time):
        requests = loadable(extract_rows(passed_events(decode_payloads(messages, self.prefix)), "api_requests",
                                         self.prefix, keys=BUS_KEYS), "api_requests")
        costs = requests.select("user_id", utc_date("timestamp").alias("date"), "timestamp", "cost_usd")
        writer = (costs.writeStream.foreachBatch(self.update)
                  .option("checkpointLocation", f"{self.root}/_checkpoints/{_LOG}"))
        return self._trigger(writer, available_now, processing_time).start()

    def _read_batches(self, what: str, batches: list) -> DataFrame | None:
        if what != "spending":
            return super()._read_batches(what, batches)
        # a batch without costs has no file to take the columns from
        return (self.spark.read.schema(_SPENDING).option("basePath", f"{self.root}/spending")
                .parquet(*[self._batch_dir("spending", *b) for b in batches]))

    def update(self, costs: DataFrame, batch_id: int) -> None:
        """Adds a batch of costs, unless it is added already."""
        if self._is_committed(_LOG, batch_id):
            return
        batch = (batch_id, attempt_id())
        (costs.groupBy(*_DAY, "timestamp").agg(F.sum("cost_usd").alias("cost_usd"))
         .write.partitionBy("date").parquet(self._new_dir("spending", *batch)))
        touched = self._read_batches("spending", [batch]).select(*_DAY).distinct()
        dates = [r[0] for r in touched.select("date").distinct().collect()]
        spending = (self._read_batches("spending", [*self._batches(_LOG)[0], batch])
                    .filter(F.col("date").isin(dates)).join(touched, _DAY, "left_semi"))
        budget_crossings(spending, self.daily_budget).write.parquet(self._new_dir("alerts", *batch))
        self._commit(_LOG, *batch)

    def alerts(self) -> DataFrame:
        """The days on which a user passed the budget, when, and what the day cost in total."""
        updates = self._read_batches("alerts", self._batches(_LOG)[0])
        if updates is None:
            return self.spark.createDataFrame([], "user_id string, date date, crossed_at timestamp, total_cost double")
        return latest_rows(updates, *_DAY).filter(F.col("crossed_at").isNotNull())

    def _stored(self) -> dict:
        return {_LOG: {"spending": (lambda rows: rows.drop("batch_id", "attempt"), "date"),
                       "alerts": (lambda rows: latest_rows(rows, *_DAY), None)}}
