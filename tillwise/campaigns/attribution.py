"""Attribute each order's revenue to the campaign messages that preceded it."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import utc_day
from tillwise.orders import filter_dated_sales, aggregate_sales, sum_columns
from tillwise.sources.workspace import materialize

ATTRIBUTION_WINDOW_DAYS = 30

_ATTRIBUTION_COLUMNS = (
    "touched_orders",
    "first_touch_revenue",
    "last_touch_revenue",
    "shared_revenue",
)


def get_sent_messages(contacts: DataFrame) -> DataFrame:
    """Return non-holdout contacts that have a customer and send time, adding the UTC ``day``."""
    sent = contacts.filter(~F.col("held_out")).dropna(subset=["customer_id", "sent_at"])
    return sent.withColumn("day", utc_day("sent_at"))


def attribute_revenue(
    contacts: DataFrame, orders: DataFrame, window_days: int = ATTRIBUTION_WINDOW_DAYS
) -> DataFrame:
    """Compute message counts and first-touch, last-touch and linear attribution per campaign.

    A message is a touchpoint for its customer's sales in the following ``window_days`` days. Both
    sides are pre-aggregated by day and joined on time buckets of that length, so a shared walk-in
    account with a coupon for every order costs no more to join than one with a coupon a day.
    """
    sort_key = F.struct("sent_at", "contact_id")
    first_last_aggs = F.min("first").alias("first"), F.max("last").alias("last")
    daily_messages = materialize(
        get_sent_messages(contacts)
        .distinct()
        .withColumns({"first": sort_key, "last": sort_key})
        .groupBy("customer_id", "campaign", "day")
        .agg(F.count("*").alias("messages"), *first_last_aggs)
    )
    start_bucket, end_bucket = (
        F.floor((F.unix_date("day") + offset) / window_days)
        for offset in (1, window_days)
    )
    bucketed_messages = daily_messages.withColumn(
        "period", F.explode(F.sequence(start_bucket, end_bucket))
    )
    order_day_window = Window.partitionBy("customer_id", "period", "order_date")
    revenue = F.col("total_revenue")
    touch_share = F.col("touches") / F.sum("touches").over(order_day_window)
    attributed = (
        aggregate_sales(filter_dated_sales(orders), "customer_id", "order_date")
        .withColumn("period", F.floor(F.unix_date("order_date") / window_days))
        .join(bucketed_messages, ["customer_id", "period"])
        .filter(F.datediff("order_date", "day").between(1, window_days))
        .groupBy(
            "customer_id", "period", "order_date", "total_orders", revenue, "campaign"
        )
        .agg(F.sum("messages").alias("touches"), *first_last_aggs)
        .select(
            "campaign",
            "total_orders",
            F.when(F.col("first") == F.min("first").over(order_day_window), revenue),
            F.when(F.col("last") == F.max("last").over(order_day_window), revenue),
            revenue * touch_share,
        )
        .toDF("campaign", *_ATTRIBUTION_COLUMNS)
    )
    return (
        daily_messages.select("campaign", "messages")
        .unionByName(attributed, allowMissingColumns=True)
        .groupBy("campaign")
        .agg(*sum_columns("messages", *_ATTRIBUTION_COLUMNS))
        .fillna(0, _ATTRIBUTION_COLUMNS)
    )
