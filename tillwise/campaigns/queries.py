"""Campaign jobs over a folder of tables, with change feeds merged into orders and customers."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.campaigns import attribution, launch
from tillwise.feeds.changes import merged_customers, merged_orders
from tillwise.functions.draws import DEFAULT_SEED
from tillwise.operators.reshape import cast_decimals_to_double
from tillwise.schemas import CONTACTS_SCHEMA, FEED_END_DATE
from tillwise.sources.tables import (
    Shop,
    read_customers,
    read_orders,
    read_products,
    read_table,
)
from tillwise.sources.workspace import new_persistent_path


def _read_contacts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "campaign_contacts").select(CONTACTS_SCHEMA.names)


def _orders(spark: SparkSession, folder: str) -> DataFrame:
    return merged_orders(
        read_orders(spark, folder), read_table(spark, folder, "order_feed")
    )


def launch_winback_campaign(
    spark: SparkSession,
    folder: str,
    campaign: str = "New Year Return",
    as_of: date = FEED_END_DATE + timedelta(days=1),
    seed: int = DEFAULT_SEED,
    location: str | None = None,
) -> DataFrame:
    """Write the send list for high-value churned customers, with a random 10% holdout.

    Returns one row per such customer as of the launch date, with their email address, offer,
    exclusion reason (if any) and group. Both the treatment and control groups are appended to a
    copy of the contact log in ``location``.
    """
    customer_feed = read_table(spark, folder, "customer_feed")
    customers = merged_customers(read_customers(spark, folder), customer_feed)
    shop = Shop(_orders(spark, folder), customers, read_products(spark, folder))
    config = launch.Campaign(campaign, as_of, seed)
    location = location or new_persistent_path(spark, "campaign")
    return cast_decimals_to_double(
        launch.launch_campaign(shop, _read_contacts(spark, folder), config, location)
    )


def campaign_attribution(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute revenue to campaigns within 30 days of their messages, for budget allocation.

    Returns one row per campaign with first-touch, last-touch and linear attribution. Each of the
    three revenue columns sums to the total revenue of all attributed orders.
    """
    attributed = attribution.attribute_revenue(
        _read_contacts(spark, folder), _orders(spark, folder)
    )
    return cast_decimals_to_double(attributed)
