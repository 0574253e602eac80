"""Incremental sales aggregates that support corrections. Each batch stores only its delta."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.orders import completed, sum_columns
from tillwise.schemas import ORDERS_SCHEMA, merge_schemas, select_fields
from tillwise.sources.batches import CompactedLog


class SalesAggregate(CompactedLog):
    """``total_orders`` and ``total_revenue`` of completed orders, grouped by ``keys``.

    The first column in ``keys`` is the lookup key.
    """

    def __init__(self, spark: SparkSession, path: str, keys: Sequence[str]):
        self._keys = list(keys)
        schema = merge_schemas(
            select_fields(ORDERS_SCHEMA, keys),
            "total_orders bigint, total_revenue decimal(28,2)",
        )
        super().__init__(spark, path, schema, self.net, ordered_by=keys[0])

    def add(self, batch_id: int, signed_orders: DataFrame) -> None:
        """Write the batch's net deltas, weighting each completed order by its ``sign``."""
        sign = F.col("sign")
        deltas = (
            completed(signed_orders)
            .groupBy(*self._keys)
            .agg(
                F.sum(sign).alias("total_orders"),
                F.sum(sign * F.col("revenue")).alias("total_revenue"),
            )
        )
        self.write(batch_id, deltas)

    def net(self, deltas: DataFrame) -> DataFrame:
        """Sum the deltas per key, dropping keys with no remaining orders."""
        totals = deltas.groupBy(*self._keys).agg(
            *sum_columns("total_orders", "total_revenue")
        )
        return totals.filter(F.col("total_orders") > 0)


def compute_batch_deltas(
    customer_deltas: DataFrame, batch_id: int, *group_columns: str
) -> DataFrame:
    """Compute a batch's deltas to each group's ``total_orders``, ``total_revenue`` and ``buyers``.

    ``customer_deltas`` holds the batch's per-customer aggregates and those customers' earlier rows.
    Returns one row per group and customer. ``buyers`` is 1 when a first order is added and -1 when
    the last is removed, which keeps the distinct count exact without recounting other customers.
    """

    def sum_for_batch(column: str) -> Column:
        return F.sum(F.when(F.col("batch") == batch_id, F.col(column)).otherwise(0))

    orders_after = F.sum("total_orders")
    orders_before = orders_after - sum_for_batch("total_orders")
    return (
        customer_deltas.groupBy(*group_columns, "customer_id")
        .agg(
            sum_for_batch("total_orders").alias("total_orders"),
            sum_for_batch("total_revenue").alias("total_revenue"),
            ((orders_after > 0).cast("int") - (orders_before > 0).cast("int")).alias(
                "buyers"
            ),
        )
        .drop("customer_id")
    )
