"""Incremental batch updates to the per-customer purchase summary."""

import logging
from datetime import UTC, date, datetime, time
from functools import reduce
from operator import or_
from typing import NamedTuple

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.customers.activity import compute_purchase_totals
from tillwise.feeds.changes import (
    ORDER_CHANGES,
    ChangeLog,
    with_sign,
    filter_valid_orders,
)
from tillwise.feeds.tally import SalesAggregate
from tillwise.functions.dates import add_months, utc_day
from tillwise.operators.joins import prune_by_keys, semi_join
from tillwise.orders import completed
from tillwise.schemas import ORDERS_SCHEMA
from tillwise.sources import files
from tillwise.sources.batches import RestatedTable, batches_until_compaction
from tillwise.sources.tables import write_if_incomplete
from tillwise.sources.workspace import job_scope, materialize

log = logging.getLogger(__name__)

_SUMMARY_SCHEMA = """customer_id string, total_orders bigint, total_spent decimal(28,2),
              first_order_date date, last_order_date date"""

_OPENING = "opening"


def _utc_midnight(day: date) -> datetime:
    return datetime.combine(day, time(), UTC)


class _BaselineSubset(NamedTuple):
    """Baseline orders and daily aggregates needed by a group of batches from ``first_batch`` on."""

    first_batch: int
    orders: DataFrame
    days: DataFrame


class ActivitySummary:
    """Per-buyer order count, spend and first and last order dates from stored orders and a feed.

    A returned order can change those dates, so the summary is derived from daily aggregates per
    customer. Each batch appends its deltas to them and recomputes only the affected customers.
    """

    def __init__(self, location: str, orders: DataFrame):
        spark = self._spark = orders.sparkSession
        self._orders = orders.select(ORDERS_SCHEMA.names)
        self._opening = f"{location}/opening"
        self._applied = f"{location}/applied"
        self._changes = ChangeLog(spark, f"{location}/changes", ORDER_CHANGES)
        self._tally = SalesAggregate(
            spark, f"{location}/days", ["customer_id", "order_date"]
        )
        self._summary = RestatedTable(
            spark, f"{location}/summary", _SUMMARY_SCHEMA, ["customer_id"]
        )

    def applied(self) -> list[str]:
        """Return the labels of the committed batches, in order."""
        return [
            name.split("_", 1)[1]
            for name in files.list_names(self._spark, self._applied)
        ]

    def open(self) -> None:
        """Snapshot and summarize the stored orders, unless a previous run already did.

        Deltas are computed against the snapshot, so reloading orders cannot corrupt the aggregates.
        """
        self._orders = write_if_incomplete(self._orders, self._opening)
        if not self.applied():
            self._tally.add(0, with_sign(self._orders, 1))
            summary = compute_purchase_totals(self._orders)
            self._summary.restate(0, summary, touched=summary)
            self._record(0, _OPENING)

    def apply(
        self, label: str, events: DataFrame, baseline: _BaselineSubset | None = None
    ) -> None:
        """Apply a batch of change events, skipping it if its label is already committed."""
        if "/" in label:
            raise ValueError(f"a label becomes a file name, so it cannot be {label!r}")
        self.open()
        applied_labels = self.applied()
        if label not in applied_labels:
            batch_id = len(applied_labels)
            self._changes.apply(batch_id, filter_valid_orders(events))
            if baseline:
                deltas = self._changes.signed_rows(
                    batch_id, baseline.orders, is_narrowed=True
                )
                recent_deltas = self._tally.through(batch_id - 1).filter(
                    F.col("batch") >= baseline.first_batch
                )
                prior_totals = baseline.days.unionByName(recent_deltas)
            else:
                deltas = self._changes.signed_rows(batch_id, self._orders)
                prior_totals = None
            self._tally.add(batch_id, deltas)
            self._restate(batch_id, prior_totals)
            self._record(batch_id, label)

    def apply_by_month(self, feed: DataFrame) -> None:
        """Apply a feed in one batch per UTC month of ``received_at``.

        Each label includes a hash of the month's event IDs, so a delivery with different events is
        applied as a new batch. When several months are pending, they share one read of the history.
        """
        self.open()
        received_at = F.col("received_at")
        events = feed.select(
            F.trunc(utc_day(received_at), "month").alias("month"), "event_id"
        )
        digest_expr = F.hex(F.bit_xor(F.xxhash64("event_id")))
        month_filters = {}
        for month, digest in sorted(
            events.distinct().groupBy("month").agg(digest_expr).collect()
        ):
            start = _utc_midnight(month)
            end = _utc_midnight(add_months(month, 1))
            month_filters[f"{month:%Y-%m}_{digest}"] = (received_at >= start) & (
                received_at < end
            )
        applied_labels = self.applied()
        while pending_labels := [
            label for label in month_filters if label not in applied_labels
        ]:
            labels = pending_labels[: batches_until_compaction(len(applied_labels))]
            pending_events = feed.filter(reduce(or_, map(month_filters.get, labels)))
            with job_scope(self._spark):
                baseline = (
                    self._extract(
                        len(applied_labels), filter_valid_orders(pending_events)
                    )
                    if labels[1:]
                    else None
                )
                for label in labels:
                    self.apply(label, feed.filter(month_filters[label]), baseline)
            applied_labels += labels

    def read(self) -> DataFrame:
        """Return the summary as of the last committed batch."""
        return self._summary.after(len(self.applied()) - 1)

    def _extract(self, batch_id: int, events: DataFrame) -> _BaselineSubset:
        """Materialize the subset of history before ``batch_id`` that ``events`` can affect."""
        key_columns = ["customer_id", "order_date"]
        sales = completed(self._orders).select(
            "order_id", *key_columns, "status", "revenue"
        )
        orders = materialize(
            semi_join(prune_by_keys(sales, events, "order_id"), events, "order_id")
        )
        prior_versions = self._changes.earlier_versions(batch_id, events)
        retractable_keys = orders.select(key_columns).union(
            prior_versions.select(key_columns)
        )
        affected_keys = retractable_keys.unionByName(
            events.select("customer_id"), allowMissingColumns=True
        )
        daily_totals = materialize(self._short_tally(batch_id, affected_keys))
        return _BaselineSubset(
            batch_id, orders, daily_totals.withColumn("batch", F.lit(batch_id - 1))
        )

    def _short_tally(self, batch_id: int, affected_keys: DataFrame) -> DataFrame:
        """Return compacted daily aggregates for the affected customers before ``batch_id``.

        ``affected_keys`` also lists the dates that may have an order retracted. A customer's dates
        are stable before their earliest possible or existing retraction. Of the stable dates, only
        the earliest and latest can become a first or last order date, so those in between are
        rolled up into the latest.
        """
        daily_totals = self._tally.through(batch_id - 1)
        order_date = F.col("order_date")
        retractions = daily_totals.filter(F.col("total_orders") < 0).select(
            affected_keys.columns
        )
        customers = materialize(
            affected_keys.withColumn("is_touched", F.lit(True))
            .unionByName(retractions, allowMissingColumns=True)
            .groupBy("customer_id")
            .agg(
                F.min(order_date).alias("unsettled_from"),
                F.bool_or("is_touched").alias("is_touched"),
            )
            .filter("is_touched")
        )
        is_stable = F.coalesce(order_date < F.col("unsettled_from"), F.lit(True))
        # Rows with null revenue keep their date so they aggregate with later deltas for that date.
        stable_date = F.when(is_stable & F.col("total_revenue").isNotNull(), order_date)
        customer_window = Window.partitionBy("customer_id")
        rollup_date = F.when(
            stable_date > F.min(stable_date).over(customer_window),
            F.max(stable_date).over(customer_window),
        )
        affected_totals = prune_by_keys(daily_totals, customers, "customer_id").join(
            customers, "customer_id"
        )
        return self._tally.net(
            affected_totals.withColumn("order_date", rollup_date.otherwise(order_date))
        )

    def _restate(self, batch_id: int, earlier: DataFrame | None) -> None:
        affected_totals = self._tally.touched_by(
            batch_id, "customer_id", earlier=earlier
        )
        # There are few rows per customer and day, so one shuffle can serve both aggregations.
        summary = (
            self._tally.net(affected_totals.repartition("customer_id"))
            .groupBy("customer_id")
            .agg(
                F.sum("total_orders").alias("total_orders"),
                F.sum("total_revenue").alias("total_spent"),
                F.min("order_date").alias("first_order_date"),
                F.max("order_date").alias("last_order_date"),
            )
        )
        retractions = self._tally.at(batch_id).filter(F.col("total_orders") < 0)
        self._summary.restate(batch_id, summary, touched=retractions)

    def _record(self, batch_id: int, label: str) -> None:
        files.write_text(self._spark, f"{self._applied}/{batch_id:08d}_{label}", "")
        log.info("applied batch %d (%s) to the purchase summary", batch_id, label)
