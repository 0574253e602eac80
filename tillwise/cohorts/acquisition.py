"""Acquisition metrics: signup conversion and retention by first purchase category."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.customers.activity import compute_purchase_totals
from tillwise.functions.dates import days_since, month_label
from tillwise.functions.numbers import ratio, rounded_percent
from tillwise.orders import filter_dated_sales, aggregate_sales, with_products
from tillwise.sources.workspace import materialize

RETENTION_WINDOW_DAYS = 90
CONVERSION_DAYS = 30


def compute_retention_by_first_category(
    orders: DataFrame,
    products: DataFrame,
    as_of: date,
    window_days: int = RETENTION_WINDOW_DAYS,
) -> DataFrame:
    """Compute the repeat purchase rate within ``window_days`` by first purchase category.

    Only orders of known products are included. A customer counts towards every category bought on
    their first purchase date, and is excluded unless their retention window ends before ``as_of``.
    """
    customer_window = Window.partitionBy("customer_id")
    days_since_first = F.datediff("order_date", "first_day")
    repeat_revenue = F.when(
        days_since_first.between(1, window_days), F.col("total_revenue")
    )
    new_count = F.count("*")
    retained_count = F.count("later_spend")
    sales = with_products(filter_dated_sales(orders), products, "category")
    return (
        aggregate_sales(sales, "customer_id", "order_date", "category")
        .withColumn("first_day", F.min("order_date").over(customer_window))
        .withColumn("later_spend", F.sum(repeat_revenue).over(customer_window))
        .filter(
            (days_since_first == 0) & (days_since("first_day", as_of) > window_days)
        )
        .groupBy("category")
        .agg(
            new_count.alias("new_customers"),
            retained_count.alias("came_back"),
            rounded_percent(retained_count, new_count).alias("comeback_pct"),
            ratio(F.coalesce(F.sum("later_spend"), F.lit(0)), new_count).alias(
                "avg_later_spend"
            ),
        )
    )


def compute_signup_conversion(
    orders: DataFrame,
    customers: DataFrame,
    as_of: date,
    window_days: int = CONVERSION_DAYS,
) -> DataFrame:
    """Count accounts created before ``as_of`` by signup month and time to first purchase.

    An account converts if its first purchase is before signup or within ``window_days`` of it. The
    rate only includes ``rated_accounts``: those whose conversion window ends before ``as_of`` and
    lies within the sales date range, and whose sales are not all undated. The rate is null if no
    account is eligible.
    """
    purchase_totals = materialize(compute_purchase_totals(orders))
    min_date, max_date = purchase_totals.agg(
        F.min("first_order_date"), F.max("last_order_date")
    ).first()
    signup_date = F.col("signup_date")
    window_end = F.date_add("signup_date", window_days)
    days_to_purchase = F.datediff("first_order_date", signup_date)
    has_purchased = F.col("total_orders").isNotNull()
    is_undated = has_purchased & days_to_purchase.isNull()
    is_observed = (
        (signup_date >= F.lit(min_date))
        & (window_end <= F.lit(max_date))
        & (window_end < as_of)
    )
    is_eligible = is_observed & ~is_undated
    eligible_count = F.count_if(is_eligible)
    converted_count = F.count_if(is_eligible & (days_to_purchase <= window_days))
    return (
        customers.filter(signup_date < as_of)
        .join(purchase_totals, "customer_id", "left")
        .groupBy(F.trunc(signup_date, "month").alias("signup_month"))
        .agg(
            F.count("*").alias("accounts"),
            F.count_if(days_to_purchase < 0).alias("bought_before"),
            F.count_if(days_to_purchase.between(0, window_days)).alias("bought_soon"),
            F.count_if(days_to_purchase > window_days).alias("bought_later"),
            F.count_if(is_undated).alias("bought_undated"),
            F.count_if(~has_purchased).alias("never_bought"),
            eligible_count.alias("rated_accounts"),
            rounded_percent(converted_count, eligible_count).alias("conversion_pct"),
        )
        .withColumn("signup_month", month_label("signup_month"))
    )
