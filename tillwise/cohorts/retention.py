"""Cohort retention and revenue metrics.

``since`` filters cohorts, not orders. Filtering the orders would assign existing customers to
later cohorts.
"""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.functions.dates import month_index, month_label, month_start
from tillwise.functions.numbers import ratio, rounded_percent
from tillwise.operators.reshape import pivot_cells
from tillwise.operators.timelines import extract_step_offsets, build_step_bitmasks
from tillwise.orders import (
    filter_dated_sales,
    aggregate_sales,
    sum_columns,
    with_customers,
)
from tillwise.schemas import REPORT_START

RETENTION_MONTHS = 12


def _starts_on_or_after(first_month: Column, since: date) -> Column:
    return month_start(first_month) >= since


def _cohort_label() -> Column:
    return month_label(month_start(F.col("first_month"))).alias("cohort")


def aggregate_purchase_months(sales: DataFrame, *aggregates: Column) -> DataFrame:
    """Encode each customer's purchase months as a few bitmask rows, with any ``aggregates``."""
    return build_step_bitmasks(
        sales, "customer_id", month_index("order_date"), *aggregates
    )


def _expand_active_months(
    purchase_months: DataFrame, since: date, max_months: int
) -> DataFrame:
    """Return one row per customer and active ``month_number``, counted from ``first_month``."""
    offsets = extract_step_offsets(purchase_months, "customer_id", max_months)
    active_months = offsets.toDF("customer_id", "first_month", "month_number")
    return active_months.filter(_starts_on_or_after(F.col("first_month"), since))


def _compute_retention(active_months: DataFrame, *by: str) -> DataFrame:
    # Every customer is active in month 0, so the maximum active count is the cohort size.
    cohort_size = F.max("active").over(Window.partitionBy(*by, "first_month"))
    return (
        active_months.groupBy(*by, "first_month", "month_number")
        .agg(F.count("*").alias("active"))
        .select(
            *by,
            _cohort_label(),
            cohort_size.alias("cohort_size"),
            "month_number",
            "active",
        )
        .withColumn(
            "retention_pct", rounded_percent(F.col("active"), F.col("cohort_size"))
        )
    )


def cohort_retention(
    orders: DataFrame, since: date = REPORT_START, max_months: int = RETENTION_MONTHS
) -> DataFrame:
    """Compute active customers and the retention rate per cohort and month offset.

    Months with no purchases are omitted.
    """
    return compute_retention_from_months(
        aggregate_purchase_months(filter_dated_sales(orders)), since, max_months
    )


def compute_retention_from_months(
    purchase_months: DataFrame,
    since: date = REPORT_START,
    max_months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Compute ``cohort_retention`` from the output of ``aggregate_purchase_months``."""
    return _compute_retention(
        _expand_active_months(purchase_months, since, max_months)
    ).orderBy("cohort", "month_number")


def cohort_retention_by(
    orders: DataFrame,
    customers: DataFrame,
    attribute: str,
    since: date = REPORT_START,
    max_months: int = RETENTION_MONTHS,
) -> DataFrame:
    """Compute ``cohort_retention`` for known customers, grouped by a customer attribute."""
    purchase_months = aggregate_purchase_months(filter_dated_sales(orders))
    active_months = with_customers(
        _expand_active_months(purchase_months, since, max_months), customers, attribute
    )
    return _compute_retention(active_months, attribute).select(
        attribute, "cohort", "month_number", "cohort_size", "active", "retention_pct"
    )


def cohort_matrix(
    retention: DataFrame, months: Iterable[int] = range(RETENTION_MONTHS + 1)
) -> DataFrame:
    """Pivot to one row per cohort and one ``m<n>`` column per month, null if it had no sales."""
    column_names = {month: f"m{month}" for month in months}
    matrix = pivot_cells(
        retention, "cohort", "month_number", "retention_pct", column_names
    )
    return matrix.orderBy("cohort")


def cohort_grid(retention: DataFrame) -> DataFrame:
    """Return the retention matrix with nulls filled with 0, for use as a heat map."""
    return cohort_matrix(retention).fillna(0.0)


def cohort_checkpoints(
    retention: DataFrame, months: Iterable[int] = (0, 3), num_cohorts: int = 6
) -> DataFrame:
    """Return the retention matrix for the earliest cohorts at the given month offsets."""
    return cohort_matrix(retention, months).limit(num_cohorts)


def compute_cohort_revenue_curves(
    orders: DataFrame, since: date = REPORT_START, max_months: int = RETENTION_MONTHS
) -> DataFrame:
    """Compute each cohort's cumulative revenue per customer for every elapsed month."""
    sales = filter_dated_sales(orders)
    first_month = F.col("first_month")
    month_number = F.col("month_number")
    elapsed_months = sales.agg(month_index(F.max("order_date"))).scalar() - first_month
    revenue_by_month = F.map_from_entries(
        F.collect_list(F.struct(month_number, "total_revenue"))
    )
    month_revenue = F.coalesce(F.try_element_at("by_month", month_number), F.lit(0))
    cumulative_revenue = F.sum("month_revenue").over(
        Window.partitionBy(first_month).orderBy(month_number)
    )
    return (
        aggregate_sales(sales, "customer_id", month_index("order_date").alias("month"))
        .withColumn(
            "first_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
        .withColumn("month_number", F.col("month") - first_month)
        .filter(_starts_on_or_after(first_month, since) & (month_number <= max_months))
        .groupBy(first_month, month_number)
        .agg(F.count("*").alias("active"), *sum_columns("total_revenue"))
        .groupBy(first_month)
        .agg(F.max("active").alias("cohort_size"), revenue_by_month.alias("by_month"))
        .withColumn("last_number", F.least(elapsed_months, F.lit(max_months)))
        .withColumn("month_number", F.explode(F.sequence(F.lit(0), "last_number")))
        .withColumn("month_revenue", month_revenue)
        .select(
            _cohort_label(),
            month_number,
            "cohort_size",
            "month_revenue",
            cumulative_revenue.alias("cumulative_revenue"),
            ratio(cumulative_revenue, F.col("cohort_size")).alias(
                "revenue_per_customer"
            ),
        )
    )
