"""Purchase totals per customer."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import days_since
from tillwise.functions.numbers import percent
from tillwise.operators.ordering import accumulate_rows
from tillwise.operators.reshape import first_per_key
from tillwise.orders import completed, filter_dated_sales, aggregate_sales, sum_columns

# The spend above which a customer counts as high-value.
HIGH_VALUE_SPEND = 10_000


def purchase_aggregates() -> list[Column]:
    """Return the aggregate expressions used by ``compute_purchase_totals``."""
    return [
        F.count("*").alias("total_orders"),
        F.sum("revenue").alias("total_spent"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    ]


def compute_purchase_totals(orders: DataFrame, *aggregates: Column) -> DataFrame:
    """Compute each buyer's order count, total spend, and first and last order dates.

    Undated orders are included in the count and spend. Both dates are null if all of a buyer's
    orders are undated. Additional ``aggregates`` are computed in the same pass.
    """
    return (
        completed(orders)
        .groupBy("customer_id")
        .agg(*purchase_aggregates(), *aggregates)
    )


def compute_customer_activity(
    orders: DataFrame, as_of: date, *aggregates: Column
) -> DataFrame:
    """Compute purchase totals and days since the last order, used for segmentation and churn."""
    totals = compute_purchase_totals(orders, *aggregates)
    return totals.withColumn("days_since_order", days_since("last_order_date", as_of))


def merge_partial_activity(partial_totals: DataFrame, as_of: date) -> DataFrame:
    """Merge partial ``purchase_aggregates`` rows into a ``compute_customer_activity`` result."""
    return partial_totals.groupBy("customer_id").agg(
        *sum_columns("total_orders", "total_spent"),
        F.min("first_order_date").alias("first_order_date"),
        F.max("last_order_date").alias("last_order_date"),
        days_since(F.max("last_order_date"), as_of).alias("days_since_order"),
    )


def find_high_value_milestones(
    orders: DataFrame, threshold: int = HIGH_VALUE_SPEND
) -> DataFrame:
    """Find the first date each customer's end-of-day cumulative spend exceeded ``threshold``."""
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    cumulative_window = customer_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        aggregate_sales(filter_dated_sales(orders), "customer_id", "order_date")
        .select(
            "customer_id",
            F.col("order_date").alias("reached_on"),
            F.sum("total_revenue").over(cumulative_window).alias("spend_then"),
            F.sum("total_orders").over(cumulative_window).alias("orders_then"),
            F.datediff("order_date", F.min("order_date").over(cumulative_window)).alias(
                "days_to_reach"
            ),
        )
        .filter(F.col("spend_then") > threshold)
        .transform(first_per_key, ["customer_id"], ["reached_on"])
    )


def revenue_concentration(orders: DataFrame) -> DataFrame:
    """Rank all buyers by spend, with cumulative percentages of buyers and revenue."""
    spend = (
        completed(orders)
        .groupBy("customer_id")
        .agg(F.sum("revenue").alias("total_spent"))
    )
    ranked = accumulate_rows(
        spend, [F.desc("total_spent"), "customer_id"], "total_spent"
    )
    return ranked.rows.select(
        "customer_id",
        "total_spent",
        F.col("position").alias("spend_rank"),
        percent(F.col("position"), F.lit(ranked.size)).alias("customer_pct"),
        F.col("running_total").alias("cumulative_spent"),
        percent(F.col("running_total"), F.lit(ranked.total)).alias("revenue_pct"),
    )
