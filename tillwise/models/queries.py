"""Queries that run the models on a folder of tables.

The default cutoffs are one horizon before the report date, so predictions can be backtested against
actuals. Pass today's date as the cutoff for a forward-looking forecast.
"""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession

from tillwise.functions.draws import DEFAULT_SEED
from tillwise.models import clusters, demand, lifetime, outlook, recommendations
from tillwise.operators.reshape import cast_decimals_to_double
from tillwise.schemas import REPORT_DATE
from tillwise.sources.tables import read_orders, read_products

CUSTOMER_CUTOFF = REPORT_DATE - timedelta(days=outlook.HORIZON_DAYS)
CATEGORY_CUTOFF = REPORT_DATE - timedelta(weeks=4)


def churn_prediction(
    spark: SparkSession, folder: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Predict each customer's probability of making no purchase in the next 90 days.

    One row per customer who bought before the cutoff, scored by a logistic regression on purchase
    recency and frequency. ``churned`` is the actual outcome.
    """
    return outlook.churn_prediction(read_orders(spark, folder), cutoff)


def churn_model_lift(
    spark: SparkSession, folder: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Evaluate the churn model's lift and calibration by customer decile.

    One row per decile of predicted risk, with the predicted and the actual churn rate.
    """
    return outlook.churn_lift(churn_prediction(spark, folder, cutoff))


def customer_spend_forecast(
    spark: SparkSession, folder: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Forecast each customer's spend in the next 90 days, to prioritize retention efforts.

    One row per customer who bought before the cutoff, with their past, predicted and actual spend.
    """
    return cast_decimals_to_double(
        outlook.spend_forecast(read_orders(spark, folder), cutoff)
    )


def customer_clusters(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORT_DATE,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Group customers into seven clusters, as an alternative to the rule-based segments.

    One row per buyer, with their standardized recency, frequency and spend and their k-means
    cluster.
    """
    return clusters.cluster_customers(read_orders(spark, folder), as_of, seed)


def product_recommendations(
    spark: SparkSession, folder: str, cutoff: date = CUSTOMER_CUTOFF
) -> DataFrame:
    """Recommend ten products that each customer has not bought yet, for personalized offers.

    One row per customer and rank, best first. Popular products in the customer's favourite
    categories rank highest.
    """
    orders = read_orders(spark, folder)
    products = read_products(spark, folder)
    return recommendations.recommend(orders, products, cutoff)


def category_sales_forecast(
    spark: SparkSession, folder: str, cutoff: date = CATEGORY_CUTOFF
) -> DataFrame:
    """Forecast each category's daily revenue for four weeks, for campaign and budget planning.

    One row per category and day from the cutoff, with forecast and actual revenue. Level, weekday
    and seasonal effects are estimated from the full history, with more weight on recent days.
    """
    orders = read_orders(spark, folder)
    products = read_products(spark, folder)
    return cast_decimals_to_double(demand.category_forecast(orders, products, cutoff))


def customer_lifetime_value(
    spark: SparkSession, folder: str, as_of: date = REPORT_DATE
) -> DataFrame:
    """Estimate each customer's probability of being active and remaining value, to size win-backs.

    One row per buyer, with expected purchases and discounted revenue over three years.
    """
    return cast_decimals_to_double(
        lifetime.predict_lifetime_values(read_orders(spark, folder), as_of)
    )
