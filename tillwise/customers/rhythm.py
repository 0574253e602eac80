"""Purchase frequency, inactivity and reactivation metrics."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import days_since, month_index, month_label, month_start
from tillwise.operators.timelines import (
    calendar_window,
    fill_gaps,
    build_timelines,
    explode_timelines,
)
from tillwise.orders import filter_dated_sales, purchase_days, with_customers

# A customer is inactive once their last order is more than this many days old.
INACTIVE_AFTER_DAYS = 90


def compute_purchase_gaps(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute statistics on the days between each repeat customer's consecutive purchase dates.

    A customer is ``overdue`` when the time since their last order exceeds their maximum gap.
    """
    dates, gaps = F.col("steps"), F.col("gaps")
    gap_count = F.size(dates) - 1
    gap_days = F.zip_with(
        F.slice(dates, 2, gap_count), F.slice(dates, 1, gap_count), F.datediff
    )
    median_low, median_high = (
        F.get(gaps, F.shiftright(n, 1)) for n in (gap_count - 1, gap_count)
    )
    return (
        purchase_days(orders)
        .filter(gap_count > 0)
        .withColumn("gaps", F.sort_array(gap_days))
        .select(
            "customer_id",
            F.size(dates).cast("bigint").alias("purchase_days"),
            (F.datediff(F.array_max(dates), F.array_min(dates)) / gap_count).alias(
                "mean_gap"
            ),
            ((median_low + median_high) / 2).alias("median_gap"),
            F.array_max(gaps).alias("max_gap"),
            days_since(F.array_max(dates), as_of).alias("days_since_order"),
        )
        .withColumn("overdue", F.col("days_since_order") > F.col("max_gap"))
    )


def estimate_time_to_second_purchase(
    orders: DataFrame, customers: DataFrame, as_of: date
) -> DataFrame:
    """Estimate each tier's Kaplan-Meier curve (``still_away``) for time to second purchase.

    Only dates before ``as_of`` are observed. Customers without a second purchase by then are
    right-censored at the end of the observation period.
    """
    first_date = F.get("steps", 0)
    second_date = F.get("steps", 1)
    duration = F.datediff(
        F.coalesce(second_date, F.lit(as_of - timedelta(days=1))), first_date
    )
    tier_window = Window.partitionBy("tier")
    conditional_survival = 1 - F.col("came_back") / F.col("at_risk")
    return (
        purchase_days(orders.filter(F.col("order_date") < as_of))
        .select(
            "customer_id", duration.alias("wait_days"), second_date.alias("second_day")
        )
        .transform(with_customers, customers, "tier")
        .groupBy("tier", "wait_days")
        .agg(F.count("*").alias("waiting"), F.count("second_day").alias("came_back"))
        .withColumn(
            "at_risk", F.sum("waiting").over(tier_window.orderBy(F.desc("wait_days")))
        )
        .filter(F.col("came_back") > 0)
        .withColumn(
            "still_away",
            F.product(conditional_survival).over(tier_window.orderBy("wait_days")),
        )
        .select("tier", "wait_days", "at_risk", "came_back", "still_away")
    )


def rolling_active_customers(
    orders: DataFrame,
    start_date: date,
    end_date: date,
    inactive_after_days: int = INACTIVE_AFTER_DAYS,
) -> DataFrame:
    """Count daily buyers and active and inactive customers from ``start_date`` to ``end_date``.

    Only state transitions are counted: first purchase, lapse and reactivation. Running sums of
    the daily transition counts give exact results without exploding each order into one row per
    day of its activity window.
    """
    purchase_date = F.col("step")
    previous_date = F.col("previous_step")
    next_date = F.col("next_step")
    days_until_inactive = inactive_after_days + 1
    purchases = explode_timelines(purchase_days(orders)).select(
        purchase_date.alias("as_of"),
        previous_date.isNull().alias("arrives"),
        (F.datediff(purchase_date, previous_date) > days_until_inactive).alias(
            "returns"
        ),
        (
            next_date.isNull()
            | (F.datediff(next_date, purchase_date) > days_until_inactive)
        ).alias("will_lapse"),
    )
    date_spine = orders.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("as_of")
    )

    def running_total(transition: str, lag_days: int = 0) -> Column:
        window = calendar_window(F.unix_date("as_of")).rangeBetween(
            Window.unboundedPreceding, -lag_days
        )
        return F.coalesce(F.sum(transition).over(window), F.lit(0))

    inactive_count = running_total("will_lapse", days_until_inactive) - running_total(
        "returns"
    )
    return (
        purchases.unionByName(date_spine, allowMissingColumns=True)
        .groupBy("as_of")
        .agg(
            F.count("arrives").alias("buyers"),
            *(
                F.count_if(transition).alias(transition)
                for transition in ("arrives", "returns", "will_lapse")
            ),
        )
        .select(
            "as_of",
            "buyers",
            (running_total("arrives") - inactive_count).alias("active_customers"),
            inactive_count.alias("silent_customers"),
        )
        .filter(F.col("as_of").between(start_date, end_date))
    )


def compute_monthly_flows(orders: DataFrame) -> DataFrame:
    """Count each month's new, retained and reactivated buyers, and lapsed prior-month buyers."""
    month_gap = F.col("step") - F.col("previous_step")
    previous_month_active = F.lag("active", default=0).over(calendar_window("step"))
    return (
        explode_timelines(
            build_timelines(
                filter_dated_sales(orders), "customer_id", month_index("order_date")
            )
        )
        .groupBy("step")
        .agg(
            F.count("*").alias("active"),
            F.count_if(month_gap.isNull()).alias("new_customers"),
            F.count_if(month_gap == 1).alias("retained"),
            F.count_if(month_gap > 1).alias("won_back"),
        )
        .transform(fill_gaps, "step")
        .withColumn("lapsed", previous_month_active - F.col("retained"))
        .select(month_label(month_start(F.col("step"))).alias("sales_month"), "*")
        .drop("step")
    )
