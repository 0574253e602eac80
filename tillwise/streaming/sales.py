"""Incremental sales metrics that account for corrections, returns and cancellations.

Each batch is converted to signed rows: positive for new current versions and negative for those
they supersede. These are summed into a running aggregate, whose deltas are applied to the metrics.
"""

from abc import abstractmethod
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwise.feeds.changes import (
    ORDER_CHANGES,
    ChangeLog,
    with_sign,
    filter_valid_orders,
)
from tillwise.feeds.tally import SalesAggregate, compute_batch_deltas
from tillwise.operators.joins import semi_join, prune_by_range
from tillwise.orders import average_order_value, sum_columns, with_products
from tillwise.sales.products import revenue_sort_order
from tillwise.schemas import ORDERS_SCHEMA
from tillwise.sources.batches import NO_BATCH, BatchLog, RestatedTable
from tillwise.sources.tables import write_if_incomplete
from tillwise.streaming.job import INITIAL_BATCH, StreamJob

_METRICS_SCHEMA = "total_orders bigint, buyers bigint, total_revenue decimal(28,2)"


def _apply_metric_deltas(
    metrics_log: BatchLog, aggregates: DataFrame, batch_id: int, *group_cols: str
) -> DataFrame:
    """Add this batch's deltas to the metrics published by the previous batch."""
    return (
        compute_batch_deltas(aggregates, batch_id, *group_cols)
        .unionByName(metrics_log.at(batch_id - 1), allowMissingColumns=True)
        .groupBy(*group_cols)
        .agg(*sum_columns("total_orders", "buyers", "total_revenue"))
    )


class _IncrementalSalesJob(StreamJob):
    """Maintains a running aggregate of current orders by ``tally_keys``, seeded by ``opening``."""

    tally_keys: tuple[str, ...]

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        initial_orders: DataFrame | None = None,
    ):
        super().__init__(spark, location)
        self.opening = initial_orders
        self.tally = SalesAggregate(spark, f"{location}/tally", self.tally_keys)
        self._changes = ChangeLog(spark, f"{location}/changes", ORDER_CHANGES)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return filter_valid_orders(stream)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._changes.apply(batch_id, batch_df)
        self.tally.add(batch_id, self._changes.signed_rows(batch_id, self.opening))
        self.publish(batch_id)

    @abstractmethod
    def publish(self, batch_id: int) -> None:
        """Compute and write the metrics from the running aggregate after a batch."""


class LiveKpis(_IncrementalSalesJob):
    """Maintains sales KPIs over the stored orders and the feed, writing one row per batch."""

    tally_keys = ("customer_id",)

    def __init__(self, spark: SparkSession, location: str, orders: DataFrame):
        super().__init__(spark, location, orders.select(ORDERS_SCHEMA.names))
        self.figures = BatchLog(
            spark, f"{location}/figures", f"{_METRICS_SCHEMA}, avg_order_value double"
        )

    def open(self) -> None:
        # Snapshot the orders so that retractions match what was aggregated, even after a reload.
        self.opening = write_if_incomplete(self.opening, f"{self.location}/opening")
        if self.figures.last_batch() == NO_BATCH:
            self.tally.add(INITIAL_BATCH, with_sign(self.opening, 1))
            self.publish(INITIAL_BATCH)

    def publish(self, batch_id: int) -> None:
        metrics = (
            _apply_metric_deltas(
                self.figures, self.tally.touched_by(batch_id, "customer_id"), batch_id
            )
            .fillna(0, ["total_orders", "buyers"])
            .withColumn(
                "total_revenue",
                F.when(F.col("total_orders") > 0, F.col("total_revenue")),
            )
        )
        self.figures.write(batch_id, metrics.select("*", average_order_value()))

    def result(self) -> DataFrame:
        latest = self.figures.at(self.figures.last_batch())
        active_customers = F.col("buyers").alias("active_customers")
        return latest.select(
            "total_revenue", active_customers, "total_orders", "avg_order_value"
        )


class DailyCategorySales(_IncrementalSalesJob):
    """Maintains order counts, buyer counts and revenue per day and category for the order feed.

    Metrics are updated incrementally, so restart in a new location if products change category.
    """

    tally_keys = ("order_date", "product_id", "customer_id")

    def __init__(self, spark: SparkSession, location: str, products: DataFrame):
        super().__init__(spark, location)
        self._products = products
        schema = f"order_date date, category string, {_METRICS_SCHEMA}"
        self._days = BatchLog(spark, f"{location}/days", schema)

    def publish(self, batch_id: int) -> None:
        aggregates = (
            self.tally.touched_by(batch_id, "order_date", "customer_id")
            .dropna(subset=["order_date"])
            .transform(with_products, self._products, "category")
        )
        metrics = _apply_metric_deltas(
            self._days, aggregates, batch_id, "order_date", "category"
        )
        self._days.write(batch_id, metrics.filter(F.col("total_orders") > 0))

    def result(self) -> DataFrame:
        latest = self._days.at(self._days.last_batch())
        return latest.drop("batch").withColumnRenamed("buyers", "unique_customers")


class SlidingTopProducts(_IncrementalSalesJob):
    """Ranks the order feed's top ``k`` products by revenue in each sliding window of ``days`` days.

    There is one window for every ``window_end`` from ``first_window_end`` to ``last_window_end``.
    """

    tally_keys = ("order_date", "product_id")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        products: DataFrame,
        first_window_end: date,
        last_window_end: date,
        days: int = 7,
        k: int = 10,
    ):
        super().__init__(spark, location)
        self._products = products
        self._ends = (first_window_end, last_window_end)
        self._days = days
        self._k = k
        schema = """window_end date, place int, category string, product_name string,
                     total_orders bigint, total_revenue decimal(28,2)"""
        self._ranking = RestatedTable(
            spark, f"{location}/ranking", schema, ["window_end"]
        )

    def _in_windows(self, df: DataFrame) -> DataFrame:
        window_end = F.explode(
            F.sequence("order_date", F.date_add("order_date", self._days - 1))
        )
        return df.withColumn("window_end", window_end).filter(
            F.col("window_end").between(*self._ends)
        )

    def publish(self, batch_id: int) -> None:
        affected_windows = self._in_windows(
            self.tally.at(batch_id).select("order_date")
        )
        date_range = F.sequence(F.date_sub("window_end", self._days - 1), "window_end")
        dates = (
            affected_windows.select("window_end")
            .distinct()
            .select(F.explode(date_range).alias("order_date"))
        )
        daily_sales = self.tally.net(
            prune_by_range(self.tally.through(batch_id), dates, "order_date")
        )
        rank = F.row_number().over(
            Window.partitionBy("window_end").orderBy(*revenue_sort_order())
        )
        ranking = (
            semi_join(self._in_windows(daily_sales), affected_windows, "window_end")
            .transform(with_products, self._products, "category", "product_name")
            .groupBy("window_end", "category", "product_name")
            .agg(*sum_columns("total_orders", "total_revenue"))
            .withColumn("place", rank)
            .filter(F.col("place") <= self._k)
        )
        self._ranking.restate(batch_id, ranking, affected_windows)

    def result(self) -> DataFrame:
        return self._ranking.read()
