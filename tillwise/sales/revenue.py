"""Revenue aggregations.

Each report pre-aggregates by customer within its groups. Counting those rows gives an exact distinct
customer count, and a high-volume account is reduced to one row per group before the shuffle.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_index, month_label, month_start
from tillwise.functions.numbers import percent, rounded_percent
from tillwise.operators.quantiles import with_bucket
from tillwise.operators.reshape import share_of_total
from tillwise.operators.timelines import calendar_window, fill_gaps
from tillwise.orders import (
    average_order_value,
    completed,
    filter_dated_sales,
    decimal_discount,
    aggregate_sales,
    sum_columns,
    with_customers,
    with_products,
)
from tillwise.sources.tables import Shop
from tillwise.sources.workspace import materialize

CUSTOMER_DIMENSIONS = ("region", "channel", "tier")


def compute_kpis(customer_totals: DataFrame) -> DataFrame:
    """Compute the ``sales_kpis`` row from per-customer ``total_orders`` and ``total_revenue``."""
    return customer_totals.agg(
        F.sum("total_revenue").alias("total_revenue"),
        F.count("*").alias("active_customers"),
        F.coalesce(F.sum("total_orders"), F.lit(0)).alias("total_orders"),
    ).select("*", average_order_value())


def sales_kpis(orders: DataFrame) -> DataFrame:
    """Return overall revenue, customers, orders and order value, including unknown customers."""
    return compute_kpis(aggregate_sales(completed(orders), "customer_id"))


def _sales_aggregates(orders: DataFrame) -> list[Column]:
    return [
        F.count("*").alias("total_orders"),
        F.sum("revenue").alias("total_revenue"),
        F.sum(decimal_discount(orders)).alias("discounts"),
    ]


def _roll_up_customer_totals(totals: DataFrame, *keys: str) -> DataFrame:
    sum_exprs = sum_columns("total_orders", "total_revenue", "discounts")
    return totals.groupBy(*keys).agg(F.count("*").alias("unique_customers"), *sum_exprs)


def category_revenue(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return customers, orders, revenue, order value and discount per category, top revenue first."""
    sales = with_products(completed(orders), products, "category")
    customer_totals = sales.groupBy("category", "customer_id").agg(
        *_sales_aggregates(orders)
    )
    return _build_category_report(_roll_up_customer_totals(customer_totals, "category"))


def categories_and_products(
    orders: DataFrame, products: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return ``category_revenue`` and sales by category and product name, materialized in one scan."""
    keys = ["category", "customer_id", "product_name"]
    totals = materialize(
        with_products(completed(orders), products, "category", "product_name")
        .groupingSets(
            [["category", "customer_id"], ["category", "product_name"]], *keys
        )
        .agg(
            (F.grouping("customer_id") == 1).alias("is_product"),
            *_sales_aggregates(orders),
        )
        .transform(_roll_up_customer_totals, "is_product", "category", "product_name")
    )
    category_totals = totals.filter("NOT is_product").drop("is_product", "product_name")
    product_totals = totals.filter("is_product").drop(
        "is_product", "unique_customers", "discounts"
    )
    return _build_category_report(category_totals), product_totals


def _build_category_report(category_totals: DataFrame) -> DataFrame:
    return (
        category_totals.select("*", average_order_value())
        .withColumn(
            "avg_discount_pct",
            rounded_percent(F.col("discounts"), F.col("total_orders")),
        )
        .drop("discounts")
        .orderBy(F.desc("total_revenue"), F.asc_nulls_last("category"))
    )


def category_share(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Return each category's revenue and its percentage of the total across categories."""
    return (
        with_products(
            aggregate_sales(completed(orders), "product_id"), products, "category"
        )
        .groupBy("category")
        .agg(*sum_columns("total_revenue"))
        .transform(share_of_total, "total_revenue", "share_pct")
    )


def monthly_trend(orders: DataFrame) -> DataFrame:
    """Return monthly KPIs with the month-over-month and year-over-year change in revenue."""

    def revenue_change_pct(lag_months: int) -> Column:
        previous_revenue = F.lag("total_revenue", lag_months).over(
            calendar_window("month")
        )
        return percent(F.col("total_revenue") - previous_revenue, previous_revenue)

    return (
        aggregate_sales(
            filter_dated_sales(orders),
            month_index("order_date").alias("month"),
            "customer_id",
        )
        .groupBy("month")
        .agg(
            F.count("*").alias("active_customers"),
            *sum_columns("total_orders", "total_revenue"),
        )
        .transform(fill_gaps, "month")
        .select(
            month_label(month_start(F.col("month"))).alias("sales_month"),
            "total_orders",
            "active_customers",
            "total_revenue",
            average_order_value(),
            revenue_change_pct(1).alias("month_change_pct"),
            revenue_change_pct(12).alias("year_change_pct"),
        )
    )


def revenue_bridge(orders: DataFrame) -> DataFrame:
    """Break down each month-over-month revenue change into five components."""
    revenue = F.col("total_revenue")
    month_gap = F.col("months_away")
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    spend_change = F.when(month_gap == 1, revenue - F.col("spent_before"))
    components = {
        "from_new": F.when(month_gap.isNull(), revenue),
        "from_won_back": F.when(month_gap > 1, revenue),
        "from_spending_more": F.when(spend_change > 0, spend_change),
        "from_spending_less": F.when(spend_change < 0, spend_change),
    }
    previous_revenue = F.coalesce(
        F.lag(revenue).over(calendar_window("month")), F.lit(0)
    )
    return (
        aggregate_sales(
            filter_dated_sales(orders),
            "customer_id",
            month_index("order_date").alias("month"),
        )
        .withColumn(
            "months_away", F.col("month") - F.lag("month").over(customer_window)
        )
        .withColumn("spent_before", F.lag(revenue).over(customer_window))
        .groupBy("month")
        .agg(
            *sum_columns("total_revenue"),
            *(F.sum(c.otherwise(0)).alias(n) for n, c in components.items()),
        )
        .transform(fill_gaps, "month")
        .select(
            month_label(month_start(F.col("month"))).alias("sales_month"),
            previous_revenue.alias("previous_revenue"),
            *components,
            (revenue - previous_revenue - sum(map(F.col, components))).alias(
                "from_lapsed"
            ),
            revenue,
        )
    )


def sales_cube(shop: Shop) -> DataFrame:
    """Cube orders, distinct customers and revenue by region, channel, tier and category.

    ``rolled_up`` is a bitmask of the rolled-up dimensions, with region as the most significant bit.
    Each customer has one region, channel and tier, so customer counts are additive across those
    three. When category is rolled up, customers are counted only in their first category. This lets
    the cube run on pre-aggregated rows; a plain cube with a distinct count would shuffle every
    order sixteen times.
    """
    sales = with_products(completed(shop.orders), shop.products, "category")
    dimensions = (*CUSTOMER_DIMENSIONS, "category")
    is_first = (
        F.row_number().over(Window.partitionBy("customer_id").orderBy("category")) == 1
    )
    buyer_count = F.when(F.grouping("category") == 1, F.sum("first_buyers")).otherwise(
        F.sum("buyers")
    )
    sum_exprs = sum_columns("total_orders", "total_revenue")
    return (
        aggregate_sales(sales, "customer_id", "category")
        .withColumn("is_first", is_first)
        .transform(with_customers, shop.customers, *CUSTOMER_DIMENSIONS)
        .groupBy(*dimensions)
        .agg(
            F.count("*").alias("buyers"),
            F.count_if("is_first").alias("first_buyers"),
            *sum_exprs,
        )
        .cube(*dimensions)
        .agg(
            F.grouping_id().alias("rolled_up"),
            buyer_count.alias("unique_customers"),
            *sum_exprs,
        )
        .withColumn("rolled_up", F.col("rolled_up").cast("int"))
        .select(
            "rolled_up",
            *dimensions,
            "total_orders",
            "unique_customers",
            "total_revenue",
        )
    )


def order_value_buckets(orders: DataFrame, num_buckets: int = 5) -> DataFrame:
    """Assign each sale a quantile ``bucket`` by revenue; bucket 1 holds the highest values."""
    order_values = completed(orders).select("order_id", "revenue")
    return with_bucket(
        order_values, -F.col("revenue"), [F.asc_nulls_last("order_id")], num_buckets
    )
