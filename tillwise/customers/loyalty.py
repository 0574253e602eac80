"""Customer point balances under a simple loyalty scheme."""

from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.numbers import integer_divide
from tillwise.orders import filter_dated_sales, aggregate_sales


@dataclass(frozen=True)
class PointsScheme:
    """Accrual and expiry rules for loyalty points.

    Daily net spend earns whole points. All points expire after ``valid_days`` without a purchase.
    """

    spend_per_point: int = 100
    valid_days: int = 365


DEFAULT_SCHEME = PointsScheme()


def compute_point_balances(
    orders: DataFrame, as_of: date, scheme: PointsScheme = DEFAULT_SCHEME
) -> DataFrame:
    """Compute each buyer's points earned before ``as_of``, expired points and remaining balance.

    ``valid_until`` is the last date on which a purchase prevents expiry, or null for a zero balance.
    """
    customer_window = Window.partitionBy("customer_id")
    order_date = F.col("order_date")
    next_date = F.coalesce(
        F.lead(order_date).over(customer_window.orderBy(order_date)), F.lit(as_of)
    )
    points = integer_divide(
        F.greatest("total_revenue", F.lit(0)), F.lit(scheme.spend_per_point)
    )
    expired_points = F.sum(
        F.when(order_date <= F.col("last_lapse"), points).otherwise(0)
    )
    balance = F.sum(points) - expired_points
    return (
        aggregate_sales(
            filter_dated_sales(orders).filter(order_date < as_of),
            "customer_id",
            order_date,
        )
        .withColumn(
            "lapse",
            F.when(F.datediff(next_date, order_date) > scheme.valid_days, order_date),
        )
        .withColumn("last_lapse", F.max("lapse").over(customer_window))
        .groupBy("customer_id")
        .agg(
            F.sum(points).alias("points_earned"),
            expired_points.alias("points_lapsed"),
            balance.alias("balance"),
            F.when(balance > 0, F.date_add(F.max(order_date), scheme.valid_days)).alias(
                "valid_until"
            ),
        )
    )
