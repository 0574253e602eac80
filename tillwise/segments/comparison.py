"""Segment comparisons over time and across categories."""

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import days_since
from tillwise.functions.numbers import percent
from tillwise.operators.quantiles import quantile_scores
from tillwise.orders import (
    completed,
    aggregate_sales,
    sum_columns,
    with_customers,
    with_products,
)
from tillwise.segments import rfm
from tillwise.session import run_concurrently
from tillwise.sources.workspace import materialize

_MEASURES = ("recency", "frequency", "monetary")


def _rfm_aggregates_as_of(as_of: date, moment: str) -> list[Column]:
    """Build RFM aggregates over orders before ``as_of``, with ``moment`` as the column suffix."""
    is_before_cutoff = F.col("order_date") < as_of
    agg_exprs = (
        days_since(F.max(F.when(is_before_cutoff, F.col("order_date"))), as_of),
        F.count_if(is_before_cutoff),
        F.sum(F.when(is_before_cutoff, F.col("revenue")).otherwise(0)),
    )
    return [expr.alias(f"{name}_{moment}") for name, expr in zip(_MEASURES, agg_exprs)]


def _segment_at(measures: DataFrame, moment: str) -> Column:
    recency, frequency, monetary = (F.col(f"{name}_{moment}") for name in _MEASURES)
    sort_keys = rfm.build_sort_keys(recency, frequency, monetary)
    scores = quantile_scores(
        measures.filter(frequency > 0), sort_keys, tie_break="customer_id"
    )
    return F.when(frequency > 0, rfm.assign_segment(*scores.values())).otherwise("New")


def segment_migration(
    orders: DataFrame, customers: DataFrame, earlier: date, later: date
) -> DataFrame:
    """Return the customer count and spend between two dates for each segment transition.

    Each date is scored independently, using the orders before it. Customers with no orders before
    the earlier date start in ``New``. Both dates' measures come from one scan and share a row.
    """
    if earlier > later:
        raise ValueError(f"{earlier} lies after {later}")
    measures = materialize(
        completed(orders)
        .filter(F.col("order_date") < later)
        .groupBy("customer_id")
        .agg(
            *_rfm_aggregates_as_of(earlier, "then"),
            *_rfm_aggregates_as_of(later, "now"),
        )
        .transform(with_customers, customers)
    )
    scoring_steps = {
        "from_segment": partial(_segment_at, measures, "then"),
        "to_segment": partial(_segment_at, measures, "now"),
    }
    from_segment_total = F.sum("customer_count").over(
        Window.partitionBy("from_segment")
    )
    return (
        measures.withColumns(run_concurrently(orders.sparkSession, scoring_steps))
        .groupBy(*scoring_steps)
        .agg(
            F.count("*").alias("customer_count"),
            F.sum(F.col("monetary_now") - F.col("monetary_then")).alias("added_spend"),
        )
        .withColumn("share_pct", percent(F.col("customer_count"), from_segment_total))
        .select(
            "from_segment", "to_segment", "customer_count", "share_pct", "added_spend"
        )
    )


def segment_category_mix(
    scores: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Aggregate revenue by segment and category.

    ``affinity`` is the category's share of segment revenue divided by its share of total revenue.
    """
    sales = with_products(completed(orders), products, "category")
    totals = materialize(
        aggregate_sales(sales, "customer_id", "category")
        .join(scores.select("customer_id", "rfm_segment"), "customer_id")
        .groupBy("rfm_segment", "category")
        .agg(F.count("*").alias("unique_customers"), *sum_columns("total_revenue"))
    )
    revenue = F.sum("total_revenue")
    segment_share = percent(
        F.col("total_revenue"), revenue.over(Window.partitionBy("rfm_segment"))
    )
    overall_share = percent(
        revenue.over(Window.partitionBy("category")), totals.agg(revenue).scalar()
    )
    return totals.withColumns(
        {
            "share_pct": segment_share,
            "affinity": F.try_divide(segment_share, overall_share),
        }
    )
