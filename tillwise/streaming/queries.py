"""Entry points that run each streaming job over all available files in a folder of tables.

Each job stores its tables and checkpoint in ``location``. Rerunning with the same location
processes only new files. Without a location, the job starts from scratch in the workspace.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.operators.reshape import cast_decimals_to_double
from tillwise.schemas import FEED_END_DATE, REPORT_DATE
from tillwise.sources.tables import read_orders, read_products, table_path
from tillwise.sources.workspace import new_persistent_path
from tillwise.streaming.alerts import InactivityAlerts
from tillwise.streaming.intake import CustomerCleaning, OrderIngestion
from tillwise.streaming.returns import ReturnMatching
from tillwise.streaming.sales import DailyCategorySales, LiveKpis, SlidingTopProducts
from tillwise.streaming.visits import ShoppingVisits


def stream_clean_customers(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Clean customer export files incrementally as they arrive.

    Returns the same rows as running ``clean_customers`` over all the files at once.
    """
    job = CustomerCleaning(
        spark, location or new_persistent_path(spark, "customer-cleaning")
    )
    return job.catch_up(table_path(folder, "raw_customers"))


def stream_order_intake(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Return deduplicated order events with their validation status, category and lateness flag.

    Events missing a customer, product or revenue are quarantined. An event is late if it took more
    than a day to arrive.
    """
    location = location or new_persistent_path(spark, "order-intake")
    job = OrderIngestion(spark, location, read_products(spark, folder))
    return job.catch_up(table_path(folder, "order_feed"))


def stream_sales_kpis(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Update the sales KPIs incrementally as orders arrive, change and are returned.

    Returns one row, equivalent to ``sales_kpis`` over the stored orders with the feed merged in.
    """
    job = LiveKpis(
        spark,
        location or new_persistent_path(spark, "live-kpis"),
        read_orders(spark, folder),
    )
    return cast_decimals_to_double(job.catch_up(table_path(folder, "order_feed")))


def stream_daily_category_sales(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Compute daily sales per category, updating a day's totals when its orders change.

    Returns one row per day and category with feed orders whose current status is completed.
    """
    location = location or new_persistent_path(spark, "daily-sales")
    job = DailyCategorySales(spark, location, read_products(spark, folder))
    return cast_decimals_to_double(job.catch_up(table_path(folder, "order_feed")))


def stream_top_products(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    since: date = REPORT_DATE,
    until: date = FEED_END_DATE,
) -> DataFrame:
    """Rank the top ten products by revenue in each seven-day sliding window.

    Returns one row per window end date and rank, using the latest version of each feed order. The
    windows fall between ``since`` and ``until``, which must not change for a given location.
    """
    location = location or new_persistent_path(spark, "top-products")
    first_window_end = since + timedelta(days=6)
    job = SlidingTopProducts(
        spark, location, read_products(spark, folder), first_window_end, until
    )
    return cast_decimals_to_double(job.catch_up(table_path(folder, "order_feed")))


def stream_silence_alerts(
    spark: SparkSession,
    folder: str,
    location: str | None = None,
    since: date = REPORT_DATE,
    until: date = FEED_END_DATE,
) -> DataFrame:
    """Find the dates on which customers exceed 90 days of inactivity, and when they are won back.

    Returns one row per alert, including for customers who never appear in the feed. A late-arriving
    purchase retracts any alert that it invalidates. Alerts are dated from ``since`` to ``until``,
    which must not change for a given location.
    """
    location = location or new_persistent_path(spark, "silence-alerts")
    job = InactivityAlerts(spark, location, read_orders(spark, folder), since, until)
    return job.catch_up(table_path(folder, "order_feed"))


def stream_shopping_visits(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Sessionize each customer's single-product orders into shopping visits.

    Returns one row per visit, with its distinct events, orders and products. A visit ends after a
    gap of more than 30 minutes.
    """
    job = ShoppingVisits(spark, location or new_persistent_path(spark, "visits"))
    return job.catch_up(table_path(folder, "order_feed"))


def stream_return_matching(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Find the sales that were returned within 30 days.

    Returns one row per matched order, with the times of its first sale and first subsequent return.
    """
    job = ReturnMatching(spark, location or new_persistent_path(spark, "returns"))
    return job.catch_up(table_path(folder, "order_feed"))
