"""Cohort reports for a folder of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.cohorts import acquisition, retention
from tillwise.operators.reshape import cast_decimals_to_double
from tillwise.schemas import REPORT_DATE
from tillwise.sources.tables import read_customers, read_orders, read_products


def cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's monthly retention for the twelve months after its first purchase.

    Cohorts group customers by first purchase month, starting in January 2023. One row per cohort
    and month offset with at least one purchase.
    """
    return retention.cohort_retention(read_orders(spark, folder))


def cohort_matrix(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention pivoted to one row per cohort and one column per month.

    Columns ``m0`` to ``m12`` are percentages of the cohort, or null for months with no purchases.
    """
    return retention.cohort_matrix(cohort_retention(spark, folder))


def cohort_grid(spark: SparkSession, folder: str) -> DataFrame:
    """Return the retention matrix with nulls filled with 0, for use as a heat map."""
    return retention.cohort_grid(cohort_retention(spark, folder))


def cohort_checkpoints(spark: SparkSession, folder: str) -> DataFrame:
    """Return retention at months 0 and 3 for the first six cohorts."""
    return retention.cohort_checkpoints(cohort_retention(spark, folder))


def cohort_retention_by_channel(spark: SparkSession, folder: str) -> DataFrame:
    """Return cohort retention for online, in-store and mixed customers.

    One row per channel, cohort and month, for known customers only. Customers with a null channel
    form a separate group.
    """
    orders = read_orders(spark, folder)
    customers = read_customers(spark, folder)
    return retention.cohort_retention_by(orders, customers, "channel")


def cohort_revenue_curves(spark: SparkSession, folder: str) -> DataFrame:
    """Return each cohort's cumulative revenue per customer by month.

    One row per cohort and elapsed month, up to twelve, including months with no sales. The curve
    shows the payback period for customer acquisition cost.
    """
    return cast_decimals_to_double(
        retention.compute_cohort_revenue_curves(read_orders(spark, folder))
    )


def retention_by_first_category(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return retention by first purchase category, to help choose what to advertise.

    One row per category: the number of new customers, how many purchased again within 90 days, and
    the average repeat spend in that window.
    """
    orders = read_orders(spark, folder)
    products = read_products(spark, folder)
    return acquisition.compute_retention_by_first_category(orders, products, as_of)


def signup_conversion(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return the conversion rate of new accounts, with counts by time to first purchase.

    One row per signup month. An account converts if it purchases no later than 30 days after
    signup. The rate excludes accounts whose 30-day window is not fully covered by the order data.
    """
    orders = read_orders(spark, folder)
    customers = read_customers(spark, folder)
    return acquisition.compute_signup_conversion(orders, customers, as_of)
