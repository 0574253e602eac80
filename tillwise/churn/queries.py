"""Churn reports for a folder of tables."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.churn import history, outreach, reactivation, status
from tillwise.feeds.changes import merged_orders
from tillwise.functions.draws import DEFAULT_SEED
from tillwise.operators.reshape import cast_decimals_to_double
from tillwise.schemas import REPORT_DATE, REPORT_START
from tillwise.sources.tables import read_customers, read_orders, read_shop, read_table

URGENT_STATUSES = (status.HIGH_VALUE_CHURNED, status.AT_RISK)


def _read_orders_and_customers(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, DataFrame]:
    return read_orders(spark, folder), read_customers(spark, folder)


def _load_churn_risk(spark: SparkSession, folder: str, as_of: date) -> DataFrame:
    return status.churn_risk(*_read_orders_and_customers(spark, folder), as_of)


def churn_risk(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return customers inactive for more than 90 days, with order history and churn status.

    One row per known customer, highest spend first. ``ChurnRules`` defines the thresholds for
    Slipping Away, At Risk and High Value Churned.
    """
    return cast_decimals_to_double(
        status.sort_by_spend(_load_churn_risk(spark, folder, as_of))
    )


def churn_summary(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Summarize customer count and spend by churn status.

    One row per status present in ``churn_risk``, sorted by total spend. Averages are not rounded.
    """
    return cast_decimals_to_double(
        status.churn_summary(_load_churn_risk(spark, folder, as_of))
    )


def churn_alert(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count inactive and high-value churned customers for the dashboard's churn banner."""
    return status.churn_alert(_load_churn_risk(spark, folder, as_of))


def churn_worklist(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORT_DATE,
    statuses: Collection[str] = URGENT_STATUSES,
) -> DataFrame:
    """Build the outreach list for the given churn statuses.

    One row per customer, highest spend first, with a status icon and with spend and date
    formatted as display strings.
    """
    return outreach.build_worklist(_load_churn_risk(spark, folder, as_of), statuses)


def winback_offers(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Select the category to offer each high-value churned customer.

    One row per customer, with contact details. The offer is the category of their latest purchase
    with a non-null category, or null if there is none.
    """
    return cast_decimals_to_double(
        outreach.build_winback_offers(read_shop(spark, folder), as_of)
    )


def first_order_followups(spark: SparkSession, folder: str) -> DataFrame:
    """Schedule follow-up messages 7, 14 and 30 days after each customer's first order.

    Three rows per known buyer. ``came_back`` flags customers who had ordered again on a later day
    by the due date, so that the message can be skipped or reworded.
    """
    return outreach.schedule_first_order_followups(
        *_read_orders_and_customers(spark, folder)
    )


def churn_survey_sample(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORT_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Draw a reproducible 10% sample of inactive customers, stratified by status and region.

    One row per customer sampled for the churn survey. The sampling weights sum to the number of
    inactive customers, so responses can be extrapolated to the whole population.
    """
    return outreach.sample_for_interviews(_load_churn_risk(spark, folder, as_of), seed)


def churn_status_history(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Summarize churn statuses at the start of each month to show the churn trend.

    One row per month and status, including Active. Each snapshot is point-in-time: it uses only
    orders dated before that month, so later sales never change earlier results.
    """
    tables = _read_orders_and_customers(spark, folder)
    return cast_decimals_to_double(
        history.compute_status_history(*tables, REPORT_START, as_of)
    )


def churn_status_projection(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Forecast the status distribution of current customers over the next twelve months.

    One row per forecast month and status, assuming that the past year's transition rates stay
    constant.
    """
    return history.forecast_statuses(*_read_orders_and_customers(spark, folder), as_of)


def churn_reactivation(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Count the customers in each churn status who ordered again within 90 days.

    One row per status, computed from the stored orders merged with the order feed. Rates are null
    until the order data covers the full 90 days.
    """
    orders = merged_orders(
        read_orders(spark, folder), read_table(spark, folder, "order_feed")
    )
    customers = read_customers(spark, folder)
    return cast_decimals_to_double(
        reactivation.compute_reactivation(orders, customers, as_of)
    )
