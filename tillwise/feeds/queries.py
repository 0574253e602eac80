"""Jobs that apply change feeds to copies of the source tables. The sources are never modified.

Each job stores its tables in ``location`` and can be rerun there after an interruption or when new
events arrive. Without a ``location``, it starts from scratch in the workspace.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.feeds import history
from tillwise.feeds.activity import ActivitySummary
from tillwise.feeds.merge import MergedCustomers, MergedOrders
from tillwise.feeds.monthly import MonthlyOrders
from tillwise.operators.reshape import cast_decimals_to_double
from tillwise.sources.tables import (
    read_customers,
    read_orders,
    read_table,
    replace_table,
    table_path,
)
from tillwise.sources.workspace import new_persistent_path


def merge_order_feed(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Upsert new, corrected, returned and cancelled orders into a copy of the stored orders.

    An order's latest version replaces every stored row with its ID. Events without a customer,
    product or revenue are quarantined instead.
    """
    orders = MergedOrders(
        spark, location or new_persistent_path(spark, "merged-orders")
    )
    orders.start_from(read_orders(spark, data_dir))
    orders.merge(read_table(spark, data_dir, "order_feed"))
    return orders.read()


def merge_customer_feed(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Apply inserts, updates and deletes to a copy of the stored customers.

    Returns one row per remaining account, based on its latest change regardless of arrival order.
    """
    customers = MergedCustomers(
        spark, location or new_persistent_path(spark, "merged-customers")
    )
    customers.start_from(read_customers(spark, data_dir))
    customers.merge(read_table(spark, data_dir, "customer_feed"))
    return customers.read()


def customer_history(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Rebuild the SCD Type 2 table of each customer's tier, region and channel.

    Returns one row per version, with its validity interval. A delete closes the current version
    without creating a new one.
    """
    feed = read_table(spark, data_dir, "customer_feed")
    versions = history.customer_history(read_customers(spark, data_dir), feed)
    return replace_table(
        versions, location or new_persistent_path(spark, "history"), "customer_history"
    )


def tier_at_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each order in the feed with its customer's tier and region at purchase time.

    Returns one row per order, as of its first event, so that sales are attributed to the tier at
    that time rather than the current one.
    """
    return history.join_attributes_as_of_purchase(
        read_table(spark, data_dir, "order_feed"),
        read_customers(spark, data_dir),
        read_table(spark, data_dir, "customer_feed"),
    )


def refresh_customer_activity(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Incrementally update the purchase summary from the order feed, one month at a time.

    Returns one row per buyer, matching a full recomputation. A buyer whose only order is returned
    is removed.
    """
    summary = ActivitySummary(
        location or new_persistent_path(spark, "activity"), read_orders(spark, data_dir)
    )
    summary.apply_by_month(read_table(spark, data_dir, "order_feed"))
    return cast_decimals_to_double(summary.read())


def restate_monthly_sales(
    spark: SparkSession, data_dir: str, location: str | None = None
) -> DataFrame:
    """Apply the order feed and report which months were rewritten and how their sales changed.

    The first run writes the orders partitioned by month, and every run applies the feed to them.
    Returns one row per month (null for undated orders) with its sales before and after.
    """
    location = location or new_persistent_path(spark, "restatement")
    orders = MonthlyOrders(spark, table_path(location, "monthly_orders"))
    orders.start_from(read_orders(spark, data_dir))
    return cast_decimals_to_double(
        orders.restate(read_table(spark, data_dir, "order_feed"))
    )
