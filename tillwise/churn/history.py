"""Monthly churn status history and forecasts."""

from datetime import date

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.churn.status import CHURN_STATUSES, DEFAULT_RULES, ChurnRules
from tillwise.functions.dates import add_months, month_index, month_start
from tillwise.orders import filter_dated_sales, sum_columns, with_customers
from tillwise.sources.tables import create_small_df


def compute_monthly_statuses(
    orders: DataFrame,
    customers: DataFrame,
    start_date: date,
    end_date: date,
    rules: ChurnRules,
) -> DataFrame:
    """Return each known buyer's churn status at the start of every month in the date range.

    The months of ``start_date`` and ``end_date`` are both included. Each status uses only orders
    dated before its ``as_of``. Orders are aggregated by customer and month, and the running totals
    are forward-filled until the customer's next month with orders.
    """
    first_month = month_index(F.lit(start_date))
    last_month = month_index(F.lit(end_date))
    effective_month = F.greatest(month_index("order_date") + 1, first_month)
    customer_window = Window.partitionBy("customer_id").orderBy("month")
    return (
        filter_dated_sales(orders)
        .filter(F.col("order_date") < end_date.replace(day=1))
        .groupBy("customer_id", effective_month.alias("month"))
        .agg(
            F.count("*").alias("total_orders"),
            F.sum("revenue").alias("total_spent"),
            F.max("order_date").alias("last_order_date"),
        )
        .transform(with_customers, customers)
        .withColumns(
            {
                "total_orders": F.sum("total_orders").over(customer_window),
                "total_spent": F.sum("total_spent").over(customer_window),
                "until": F.coalesce(
                    F.lead("month").over(customer_window) - 1, last_month
                ),
            }
        )
        .withColumn("month", F.explode(F.sequence("month", "until", F.lit(1))))
        .withColumn("as_of", month_start(F.col("month")))
        .withColumn("days_since_order", F.datediff("as_of", "last_order_date"))
        .select("customer_id", "as_of", rules.status(), "total_spent")
    )


def compute_status_history(
    orders: DataFrame,
    customers: DataFrame,
    start_date: date,
    end_date: date,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Aggregate customer count and total spend by churn status at the start of each month."""
    return (
        compute_monthly_statuses(orders, customers, start_date, end_date, rules)
        .groupBy("as_of", "churn_status")
        .agg(F.count("*").alias("customer_count"), *sum_columns("total_spent"))
    )


def forecast_statuses(
    orders: DataFrame,
    customers: DataFrame,
    as_of: date,
    months: int = 12,
    rules: ChurnRules = DEFAULT_RULES,
) -> DataFrame:
    """Forecast monthly customer counts per status from the past year's transition rates.

    Uses a Markov chain starting on the first day of ``as_of``'s month. New customers are not
    modeled, and a status with no observed outgoing transitions is treated as an absorbing state.
    """
    start_date = as_of.replace(day=1)
    prev_status = F.lag("churn_status").over(
        Window.partitionBy("customer_id").orderBy("as_of")
    )
    # Safe to collect: at most one row per pair of statuses.
    transitions = (
        compute_monthly_statuses(
            orders, customers, add_months(start_date, -12), start_date, rules
        )
        .withColumn("origin", prev_status)
        .groupBy("origin", "churn_status")
        .agg(
            F.count("*").alias("moves"),
            F.count_if(F.col("as_of") == start_date).alias("present"),
        )
        .collect()
    )
    num_statuses = len(CHURN_STATUSES)
    status_index = CHURN_STATUSES.index
    transition_counts = np.zeros((num_statuses, num_statuses))
    initial_counts = np.zeros(num_statuses)
    for row in transitions:
        initial_counts[status_index(row.churn_status)] += row.present
        if row.origin is not None:
            transition_counts[
                status_index(row.origin), status_index(row.churn_status)
            ] = row.moves
    transition_counts += np.diag(transition_counts.sum(axis=1) == 0)
    transition_matrix = transition_counts / transition_counts.sum(axis=1, keepdims=True)
    rows = [
        (horizon, status, float(expected))
        for horizon in range(1, months + 1)
        for status, expected in zip(
            CHURN_STATUSES,
            initial_counts @ np.linalg.matrix_power(transition_matrix, horizon),
        )
    ]
    schema = "months_ahead int, churn_status string, expected_customers double"
    return create_small_df(orders.sparkSession, rows, schema)
