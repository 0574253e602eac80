"""Contact lists for customer outreach."""

from collections.abc import Collection, Sequence
from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.churn import status
from tillwise.customers.activity import compute_customer_activity
from tillwise.functions.display import format_money
from tillwise.functions.labels import map_values
from tillwise.operators.sampling import stratified_sample
from tillwise.orders import purchase_days, with_customers
from tillwise.sources.tables import Shop

# Display icon for each churn status.
STATUS_ICONS = {
    status.HIGH_VALUE_CHURNED: "🔴",
    status.AT_RISK: "🟠",
    status.SLIPPING_AWAY: "🟡",
}

# Worklist columns mapped to their display headings.
WORKLIST_HEADINGS = {
    "status_icon": "⚠",
    "full_name": "Customer",
    "email": "Email",
    "tier": "Tier",
    "region": "Region",
    "total_orders": "Orders",
    "total_spent": "Total Spent",
    "last_order_date": "Last Order",
    "days_since_order": "Days Silent",
    "churn_status": "Status",
}

FOLLOWUP_DAYS = (7, 14, 30)


def build_worklist(risk_df: DataFrame, statuses: Collection[str]) -> DataFrame:
    """Format the inactive customers in the given statuses for display, highest spend first."""
    filtered_df = risk_df.filter(F.col("churn_status").isin(list(statuses)))
    display_cols = {
        "status_icon": map_values(F.col("churn_status"), STATUS_ICONS),
        "total_spent": format_money(F.col("total_spent")),
        "last_order_date": F.col("last_order_date").cast("string"),
    }
    return (
        status.sort_by_spend(filtered_df)
        .withColumns(display_cols)
        .select(*WORKLIST_HEADINGS)
    )


def with_headings(worklist_df: DataFrame) -> DataFrame:
    """Rename worklist columns to their display headings."""
    return worklist_df.withColumnsRenamed(WORKLIST_HEADINGS)


def build_winback_offers(
    shop: Shop, as_of: date, rules: status.ChurnRules = status.DEFAULT_RULES
) -> DataFrame:
    """Return high-value churned customers with their most recently purchased category.

    Ties on order date are broken by highest revenue. The category is computed in the same
    aggregation as the customer totals, so orders are scanned once and never joined by customer.
    """
    order_date = F.col("order_date")
    category = F.col("category")
    sort_key = F.struct(-F.unix_date(order_date), -F.col("revenue"), category)
    offer_category = F.min(
        F.when(order_date.isNotNull() & category.isNotNull(), sort_key)
    )["category"]
    orders = shop.orders.join(
        shop.products.select("product_id", category), "product_id", "left"
    )
    return (
        compute_customer_activity(orders, as_of, offer_category.alias("offer_category"))
        .filter(rules.status() == status.HIGH_VALUE_CHURNED)
        .transform(with_customers, shop.customers, "full_name", "email")
        .select(
            "customer_id",
            "full_name",
            "email",
            "total_spent",
            "last_order_date",
            "offer_category",
        )
    )


def schedule_first_order_followups(
    orders: DataFrame,
    customers: DataFrame,
    followup_days: Sequence[int] = FOLLOWUP_DAYS,
) -> DataFrame:
    """Schedule follow-ups after each first order, flagging who had reordered by the due date."""
    due_date = F.date_add("first_order_date", "followup_day")
    return (
        purchase_days(orders)
        .withColumns(
            {"first_order_date": F.get("steps", 0), "second_day": F.get("steps", 1)}
        )
        .transform(with_customers, customers, "email")
        .withColumn("followup_day", F.explode(F.lit(list(followup_days))))
        .select(
            "customer_id",
            "followup_day",
            "email",
            "first_order_date",
            due_date.alias("due_date"),
            F.coalesce(F.col("second_day") <= due_date, F.lit(False)).alias(
                "came_back"
            ),
        )
    )


def sample_for_interviews(
    risk_df: DataFrame, seed: int, fraction: Fraction = Fraction(1, 10)
) -> DataFrame:
    """Sample inactive customers for churn interviews, proportionally by status and region."""
    strata = ["churn_status", "region"]
    population_df = risk_df.select(*strata, "customer_id")
    sample_df = stratified_sample(population_df, strata, "customer_id", fraction, seed)
    return sample_df.select(*strata, "draw_no", "customer_id", "stratum_size", "weight")
