"""Customer reports for a folder of tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwise.customers import activity, erasure, households, loyalty, rhythm
from tillwise.operators.reshape import cast_decimals_to_double
from tillwise.schemas import REPORT_DATE, REPORT_START
from tillwise.sources.tables import read_customers, read_orders, read_table
from tillwise.sources.workspace import new_persistent_path


def customer_activity(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return a purchase summary for every buyer.

    One row per customer ID with a sale, including IDs missing from the customers table: order
    count, spend, first and last order dates, and days since the last order.
    """
    return cast_decimals_to_double(
        activity.compute_customer_activity(read_orders(spark, folder), as_of)
    )


def high_value_milestones(spark: SparkSession, folder: str) -> DataFrame:
    """Return the date each customer's spend first exceeded the high-value threshold.

    One row per customer whose end-of-day cumulative spend ever exceeded 10,000, with the number of
    orders and days it took.
    """
    return cast_decimals_to_double(
        activity.find_high_value_milestones(read_orders(spark, folder))
    )


def loyalty_points(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return simulated point balances to estimate the cost of a simple loyalty scheme.

    One row per buyer. Every 100 spent in a day earns one point, and all points expire after a year
    without a purchase.
    """
    return loyalty.compute_point_balances(read_orders(spark, folder), as_of)


def revenue_concentration(spark: SparkSession, folder: str) -> DataFrame:
    """Rank all buyers by spend to show how concentrated revenue is.

    One row per buyer, with their rank and the cumulative percentages of buyers and revenue.
    """
    return cast_decimals_to_double(
        activity.revenue_concentration(read_orders(spark, folder))
    )


def purchase_gaps(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return purchase interval statistics and an overdue flag for each repeat customer.

    One row per customer with at least two purchase dates: their mean, median and maximum gap. A
    customer is overdue when the time since their last order exceeds their maximum gap.
    """
    return rhythm.compute_purchase_gaps(read_orders(spark, folder), as_of)


def time_to_second_purchase(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate the time from first to second purchase for each tier.

    One row per tier and duration at which a second purchase occurred, with the Kaplan-Meier
    estimate of the share of customers who have not yet purchased again.
    """
    orders = read_orders(spark, folder)
    customers = read_customers(spark, folder)
    return rhythm.estimate_time_to_second_purchase(orders, customers, as_of)


def rolling_active_customers(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Return daily counts of buyers, active customers and inactive customers.

    One row per day from January 2023 to ``as_of``. A customer stays active for 90 days after a
    purchase. All counts are exact.
    """
    return rhythm.rolling_active_customers(
        read_orders(spark, folder), REPORT_START, as_of
    )


def monthly_customer_flows(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly counts of new, retained, reactivated and lapsed customers.

    One row per month from the first sale to the last. Lapsed customers purchased in the previous
    month but not in the current one.
    """
    return rhythm.compute_monthly_flows(read_orders(spark, folder))


def link_household_accounts(spark: SparkSession, folder: str) -> DataFrame:
    """Group accounts into households so re-registered customers are not counted as churned.

    One row per account, with its household's size, spend and last order date. Accounts are linked
    transitively by a shared email or phone.
    """
    customers = read_customers(spark, folder)
    orders = read_orders(spark, folder)
    return cast_decimals_to_double(households.resolve_households(customers, orders))


def erase_closed_accounts(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write copies of the tables, feeds and contact log with closed accounts' PII removed.

    Their customer and contact rows are dropped, their attributes in the customer feed are nulled
    except for the ID, and their orders are reassigned to the customer ID ``ERASED``. Returns one
    row per table, with its counts before erasure and as read back from the output.
    """
    tables = {
        name: read_table(spark, folder, name) for name in erasure.ERASURE_STRATEGIES
    }
    return erasure.erase_closed_accounts(
        tables, location or new_persistent_path(spark, "erased")
    )
