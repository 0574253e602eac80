"""Product rankings, return rates and discount effects.

Orders are pre-aggregated by product id, so the join is only as large as the catalog.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.labels import classify
from tillwise.functions.numbers import percent
from tillwise.operators.joins import splittable_join
from tillwise.operators.ordering import accumulate_rows
from tillwise.operators.reshape import top_k
from tillwise.orders import (
    average_order_value,
    completed,
    aggregate_sales,
    sum_columns,
    with_products,
)
from tillwise.schemas import CANCELLED, COMPLETED, RETURNED, STATUSES
from tillwise.sources.workspace import materialize

# The cumulative revenue percentage at which each ABC class ends.
ABC_THRESHOLDS = {"A": 80, "B": 95}


def revenue_sort_order() -> list[Column]:
    """Return the sort order shared by the product rankings."""
    return [
        F.desc("total_revenue"),
        F.asc_nulls_last("category"),
        F.asc_nulls_last("product_name"),
    ]


def _aggregate_sales_by_name(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Aggregate sales by category and product name, combining products that share both."""
    sales_by_id = aggregate_sales(completed(orders), "product_id")
    enriched = with_products(sales_by_id, products, "category", "product_name")
    return enriched.groupBy("category", "product_name").agg(
        *sum_columns("total_orders", "total_revenue")
    )


def top_products(orders: DataFrame, products: DataFrame, k: int = 10) -> DataFrame:
    """Return the top ``k`` products by revenue, with the top three flagged."""
    return best_sellers(_aggregate_sales_by_name(orders, products), k)


def best_sellers(sales_by_name: DataFrame, k: int = 10) -> DataFrame:
    """Compute ``top_products`` from sales already aggregated by category and product name."""
    top_ranked = top_k(sales_by_name, revenue_sort_order(), k)
    flagged = top_ranked.select(
        "*", average_order_value(), (F.col("place") <= 3).alias("is_top_three")
    )
    return flagged.orderBy("place").drop("place")


def top_products_per_category(
    orders: DataFrame, products: DataFrame, k: int = 10
) -> DataFrame:
    """Return each category's top ``k`` products by revenue, with their share of its revenue.

    Category totals are joined after ranking so that the rank is the only window function. This
    lets Spark keep just ``k`` rows per task and category, regardless of category size.
    """
    sales_by_name = materialize(_aggregate_sales_by_name(orders, products))
    rank = F.row_number().over(
        Window.partitionBy("category").orderBy(*revenue_sort_order())
    )
    top_ranked = sales_by_name.withColumn("place", rank).filter(F.col("place") <= k)
    category_totals = sales_by_name.groupBy("category").agg(
        F.sum("total_revenue").alias("category_revenue")
    )
    return splittable_join(top_ranked, category_totals, ["category"]).select(
        "category",
        "place",
        "product_name",
        "total_orders",
        "total_revenue",
        percent(F.col("total_revenue"), F.col("category_revenue")).alias(
            "category_share_pct"
        ),
    )


def abc_classes(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Rank all products by revenue and assign each an ``abc_class``.

    The product that crosses a class threshold is included in that class. Products with no revenue
    are in class C.
    """
    revenue = F.col("total_revenue")
    running_total = F.col("running_total")
    product_revenue = products.join(
        aggregate_sales(completed(orders), "product_id"), "product_id", "left"
    ).select(
        "product_id", "category", F.coalesce(revenue, F.lit(0)).alias("total_revenue")
    )
    ranked = accumulate_rows(
        product_revenue, [F.desc("total_revenue"), "product_id"], "total_revenue"
    )
    total = F.lit(ranked.total)
    class_conditions = {
        name: (revenue > 0) & ((running_total - revenue) * 100 < total * threshold)
        for name, threshold in ABC_THRESHOLDS.items()
    }
    return ranked.rows.select(
        *product_revenue.columns,
        F.col("position").alias("revenue_rank"),
        percent(running_total, total).alias("cumulative_pct"),
        classify(class_conditions, default="C").alias("abc_class"),
    )


def return_rates(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Compute order counts by status, lost revenue and return rate per product, sold or not."""
    status = F.col("status")
    aggregates = {
        "completed_orders": F.count_if(status == COMPLETED),
        "returned_orders": F.count_if(status == RETURNED),
        "cancelled_orders": F.count_if(status == CANCELLED),
        "lost_revenue": F.sum(F.when(status != COMPLETED, F.col("revenue"))),
    }
    product_totals = (
        orders.filter(status.isin(*STATUSES))
        .groupBy("product_id")
        .agg(*(expr.alias(name) for name, expr in aggregates.items()))
    )
    returned = F.col("returned_orders")
    return (
        products.select("product_id", "category")
        .join(product_totals, "product_id", "left")
        .fillna(0, list(aggregates))
        .withColumn(
            "return_rate_pct", percent(returned, F.col("completed_orders") + returned)
        )
    )


def discount_response(orders: DataFrame, products: DataFrame) -> DataFrame:
    """Fit a least-squares linear regression of order quantity on discount for each category.

    Constant columns are detected by comparing min and max, since the floating-point variance of a
    constant may not be exactly zero.
    """
    y = F.col("quantity")
    x = F.col("discount").cast("double")
    x_varies = F.min(x) < F.max(x)
    y_varies = F.min(y) < F.max(y)
    return (
        with_products(completed(orders), products, "category")
        .groupBy("category")
        .agg(
            F.count("*").alias("total_orders"),
            F.when(x_varies, F.regr_intercept(y, x)).alias("intercept"),
            F.when(x_varies, F.regr_slope(y, x)).alias("slope"),
            F.when(x_varies & y_varies, F.regr_r2(y, x)).alias("r_squared"),
        )
    )
