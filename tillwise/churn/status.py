"""Churn status classification as of a given date."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.customers.activity import HIGH_VALUE_SPEND, compute_customer_activity
from tillwise.customers.rhythm import INACTIVE_AFTER_DAYS
from tillwise.functions.labels import classify
from tillwise.functions.numbers import ratio
from tillwise.orders import with_customers

HIGH_VALUE_CHURNED = "High Value Churned"
AT_RISK = "At Risk"
SLIPPING_AWAY = "Slipping Away"
ACTIVE = "Active"
CHURN_STATUSES = (ACTIVE, SLIPPING_AWAY, AT_RISK, HIGH_VALUE_CHURNED)

ATTRIBUTES = ("full_name", "email", "tier", "region", "channel")


@dataclass(frozen=True)
class ChurnRules:
    """Churn status thresholds: exclusive for days and spend, inclusive for order counts."""

    silent_days: int = INACTIVE_AFTER_DAYS
    at_risk_days: int = 180
    at_risk_orders: int = 2
    churned_days: int = 365
    churned_orders: int = 3
    churned_spend: int = HIGH_VALUE_SPEND

    def status(self) -> Column:
        """Build the ``churn_status`` column for the output of ``compute_customer_activity``."""
        days_inactive = F.col("days_since_order")
        num_orders = F.col("total_orders")
        is_high_value = (num_orders >= self.churned_orders) & (
            F.col("total_spent") > self.churned_spend
        )
        rules = {
            HIGH_VALUE_CHURNED: (days_inactive > self.churned_days) & is_high_value,
            AT_RISK: (days_inactive > self.at_risk_days)
            & (num_orders >= self.at_risk_orders),
            SLIPPING_AWAY: days_inactive > self.silent_days,
        }
        return classify(rules, default=ACTIVE).alias("churn_status")


DEFAULT_RULES = ChurnRules()


def silent_customers(
    activity_df: DataFrame,
    attributes: Sequence[str] = ATTRIBUTES,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Filter to inactive customers and add their churn status.

    Expects the output of ``compute_customer_activity`` with the ``attributes`` columns joined in.
    """
    return activity_df.filter(F.col("days_since_order") > rules.silent_days).select(
        "customer_id",
        *attributes,
        "total_orders",
        "total_spent",
        "last_order_date",
        "days_since_order",
        "first_order_date",
        rules.status(),
    )


def churn_risk(
    orders: DataFrame,
    customers: DataFrame,
    as_of: date,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Return every known inactive customer with their order history and churn status."""
    activity_df = with_customers(
        compute_customer_activity(orders, as_of), customers, *ATTRIBUTES
    )
    return silent_customers(activity_df, rules=rules)


def sort_by_spend(risk_df: DataFrame) -> DataFrame:
    """Sort inactive customers for reporting, highest spend first."""
    return risk_df.orderBy(
        F.desc("total_spent"), F.desc("days_since_order"), "customer_id"
    )


def churn_summary(risk_df: DataFrame) -> DataFrame:
    """Summarize customer count, spend and inactivity by status, highest total spend first."""
    return (
        risk_df.groupBy("churn_status")
        .agg(
            F.count("*").alias("customer_count"),
            ratio(F.sum("total_spent"), F.count("total_spent")).alias("avg_spent"),
            F.sum("total_spent").alias("total_spent"),
            ratio(F.sum("days_since_order"), F.count("*")).alias("avg_days_silent"),
        )
        .orderBy(F.desc("total_spent"), "churn_status")
    )


def churn_alert(risk_df: DataFrame) -> DataFrame:
    """Return one row counting inactive customers and the high-value churned among them."""
    return risk_df.agg(
        F.count("*").alias("silent_customers"),
        F.count_if(F.col("churn_status") == HIGH_VALUE_CHURNED).alias(
            "high_value_churned"
        ),
    )
