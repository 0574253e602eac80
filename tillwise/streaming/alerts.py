"""Streaming alerts for customers who become inactive."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.customers.rhythm import INACTIVE_AFTER_DAYS
from tillwise.operators.timelines import build_timelines, explode_timelines
from tillwise.orders import completed
from tillwise.sources.batches import RestatedTable
from tillwise.sources.tables import write_if_incomplete
from tillwise.sources.workspace import materialize
from tillwise.streaming.job import StreamJob


class InactivityAlerts(StreamJob):
    """Emits an alert for each day from ``first`` to ``last`` on which a customer becomes inactive.

    An alert is stored with its date as soon as the preceding purchase arrives, so no timer is
    needed. A subsequent purchase retracts the alert, or marks the customer as won back if it is
    dated after the alert. Each customer's purchase dates are held in Spark's keyed state, so a
    batch reads and writes only the customers it contains.
    """

    output_mode = "update"

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        orders: DataFrame,
        first: date,
        last: date,
        inactive_after_days: int = INACTIVE_AFTER_DAYS,
    ):
        super().__init__(spark, location)
        self._orders = orders
        self._first, self._last = first, last
        self._delay = inactive_after_days + 1
        self._opening = f"{location}/opening"
        schema = "customer_id string, alert_date date, last_order_date date, won_back_on date"
        self._alerts = RestatedTable(
            spark, f"{location}/alerts", schema, ["customer_id"]
        )

    def open(self) -> None:
        write_if_incomplete(self._purchase_days(self._orders).distinct(), self._opening)

    def prepare(self, stream: DataFrame) -> DataFrame:
        incoming = self._purchase_days(stream)
        historical = self.spark.readStream.schema(incoming.schema).parquet(
            self._opening
        )
        return build_timelines(
            incoming.union(historical), "customer_id", F.col("order_date")
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        timelines = materialize(batch_df)
        alert_date = F.col("alert_date")
        won_back_on = F.col("won_back_on")
        alerts = (
            explode_timelines(timelines)
            .withColumnsRenamed({"step": "last_order_date", "next_step": "won_back_on"})
            .withColumn("alert_date", F.date_add("last_order_date", self._delay))
            .filter(alert_date.between(self._first, self._last))
            .filter(won_back_on.isNull() | (won_back_on > alert_date))
        )
        self._alerts.restate(batch_id, alerts, touched=timelines)

    def result(self) -> DataFrame:
        return self._alerts.read()

    def _purchase_days(self, orders: DataFrame) -> DataFrame:
        # Earlier purchases can neither trigger nor resolve an alert within the date range.
        earliest_date = self._first - timedelta(days=self._delay)
        purchases = completed(orders).filter(F.col("order_date") >= earliest_date)
        return purchases.select("customer_id", "order_date").dropna()
