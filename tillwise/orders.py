"""Order filters, joins and aggregations shared by all analyses.

Orders are aggregated before joining to customers, so a high-volume account joins as a single row.
No join uses a broadcast hint: Spark broadcasts the products table while its files are small, and
otherwise falls back to a shuffle join that splits skewed partitions.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwise.functions.numbers import rounded_ratio
from tillwise.operators.timelines import build_timelines
from tillwise.schemas import COMPLETED


def filter_by_status(orders: DataFrame, status: str) -> DataFrame:
    """Return the orders that exactly match ``status``."""
    return orders.filter(F.col("status") == status)


def completed(orders: DataFrame) -> DataFrame:
    """Return the completed orders, which count as sales."""
    return filter_by_status(orders, COMPLETED)


def filter_dated_sales(orders: DataFrame) -> DataFrame:
    """Return the completed orders with a non-null ``order_date``."""
    return completed(orders).filter(F.col("order_date").isNotNull())


def with_products(df: DataFrame, products: DataFrame, *attributes: str) -> DataFrame:
    """Inner join to ``products`` to add the given attributes, dropping unmatched rows."""
    return df.join(products.select("product_id", *attributes), "product_id")


def with_customers(df: DataFrame, customers: DataFrame, *attributes: str) -> DataFrame:
    """Inner join to ``customers`` to add the given attributes, dropping unmatched rows."""
    return df.join(customers.select("customer_id", *attributes), "customer_id")


def aggregate_sales(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``total_orders`` and ``total_revenue`` per key."""
    return orders.groupBy(*keys).agg(
        F.count("*").alias("total_orders"), F.sum("revenue").alias("total_revenue")
    )


def sum_columns(*columns: str) -> list[Column]:
    """Return sum expressions that roll up subtotals, preserving the column names."""
    return [F.sum(name).alias(name) for name in columns]


def average_order_value() -> Column:
    """Return ``total_revenue`` divided by ``total_orders``, rounded to two decimal places."""
    return rounded_ratio(F.col("total_revenue"), F.col("total_orders"), 2).alias(
        "avg_order_value"
    )


def decimal_discount(orders: DataFrame) -> Column:
    """Return ``discount`` as a decimal, even for newly cleaned orders, where it is a double."""
    source_type = orders.schema["discount"].dataType
    decimal_type = (
        source_type if isinstance(source_type, DecimalType) else DecimalType(14, 6)
    )
    return F.col("discount").try_cast(decimal_type)


def purchase_days(orders: DataFrame) -> DataFrame:
    """Collect each customer's distinct completed-order dates into the ascending array ``steps``."""
    return build_timelines(
        filter_dated_sales(orders), "customer_id", F.col("order_date")
    )
