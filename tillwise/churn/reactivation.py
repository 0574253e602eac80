"""Organic reactivation of inactive customers, used as the baseline for win-back campaigns."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.churn.status import DEFAULT_RULES, ChurnRules
from tillwise.functions.dates import days_since
from tillwise.functions.numbers import ratio, rounded_percent
from tillwise.orders import filter_dated_sales, with_customers
from tillwise.sources.workspace import materialize


def compute_reactivation(
    orders: DataFrame,
    customers: DataFrame,
    as_of: date,
    window_days: int = 90,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Compute reactivations and revenue per status over the ``window_days`` starting on ``as_of``.

    Statuses use only orders dated before ``as_of``. ``days_observed`` is the number of days of the
    window that the order data covers. Both rates are null until it covers the whole window.
    """
    order_date = F.col("order_date")
    revenue = F.col("revenue")
    is_past = order_date < as_of
    in_window = order_date.between(as_of, as_of + timedelta(window_days - 1))
    activity_df = materialize(
        filter_dated_sales(orders)
        .groupBy("customer_id")
        .agg(
            F.count_if(is_past).alias("total_orders"),
            F.sum(F.when(is_past, revenue)).alias("total_spent"),
            days_since(F.max(F.when(is_past, order_date)), as_of).alias(
                "days_since_order"
            ),
            F.sum(F.when(in_window, revenue)).alias("later_spend"),
            F.max(order_date).alias("last_day"),
        )
    )
    (max_order_date,) = activity_df.agg(F.max("last_day")).first()
    days_observed = (
        min(max((max_order_date - as_of).days + 1, 0), window_days)
        if max_order_date
        else 0
    )
    is_complete = F.lit(days_observed == window_days)
    num_customers = F.count("*")
    num_reactivated = F.count("later_spend")
    window_revenue = F.coalesce(F.sum("later_spend"), F.lit(0))
    return (
        with_customers(activity_df.filter(F.col("total_orders") > 0), customers)
        .groupBy(rules.status())
        .agg(
            num_customers.alias("customer_count"),
            num_reactivated.alias("came_back"),
            F.when(is_complete, rounded_percent(num_reactivated, num_customers)).alias(
                "comeback_pct"
            ),
            window_revenue.alias("later_revenue"),
            F.when(is_complete, ratio(window_revenue, num_customers)).alias(
                "revenue_per_customer"
            ),
            F.lit(days_observed).alias("days_observed"),
        )
    )
