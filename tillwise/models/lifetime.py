"""Estimate each customer's probability of being active and their remaining lifetime value.

This is the MBG/NBD model (Batislam, Denizel and Filiztekin, 2007). Each customer buys at their own
constant rate and may churn permanently after any purchase, including the first. Across customers,
purchase rates follow Gamma(r, alpha) and churn probabilities follow Beta(a, b).
"""

import math
from datetime import date
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import days_since
from tillwise.models.likelihood import LikelihoodTerm, log_gamma, maximize_likelihood
from tillwise.orders import filter_dated_sales, aggregate_sales, sum_columns
from tillwise.session import get_shuffle_partitions
from tillwise.sources.workspace import materialize

# Prior weight, in purchases, for shrinking a customer's mean purchase value to the global mean.
_PRIOR_PURCHASES = 5


class BgNbdParams(NamedTuple):
    """MBG/NBD model parameters, with time measured in days."""

    r: float
    alpha: float
    a: float
    b: float


_INITIAL_PARAMS = BgNbdParams(r=0.5, alpha=50.0, a=0.5, b=3.0)


def _churn_log_odds(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    repeats = F.col("repeats")
    log_age_ratio = F.ln((alpha + F.col("age")) / (alpha + F.col("age_at_last")))
    return F.ln(a / (b + repeats)) + (r + repeats) * log_age_ratio


def _frequency_log_likelihood(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    """Return the part of a customer's log-likelihood that depends only on purchase frequency."""
    repeats = F.col("repeats")

    def log_rising_factorial(x: Column, n: Column) -> Column:
        return log_gamma(x + n) - log_gamma(x)

    purchase_term = log_rising_factorial(r, repeats) + r * F.ln(alpha)
    # Add one because a customer can also churn after the first purchase.
    survival_term = log_rising_factorial(b, repeats + 1) - log_rising_factorial(
        a + b, repeats + 1
    )
    return purchase_term + survival_term


def _timing_log_likelihood(r: Column, alpha: Column, a: Column, b: Column) -> Column:
    """Return the timing-dependent part of the log-likelihood, marginalized over churn status."""
    log_odds = _churn_log_odds(r, alpha, a, b)
    softplus = F.greatest(log_odds, F.lit(0.0)) + F.log1p(F.exp(-F.abs(log_odds)))
    return softplus - (r + F.col("repeats")) * F.ln(alpha + F.col("age"))


def summarize_purchase_histories(orders: DataFrame, as_of: date) -> DataFrame:
    """Summarize each buyer's purchases before ``as_of``.

    ``repeats`` counts purchase days after the first. ``age_at_last`` and ``age`` are the days from
    the first purchase to the last purchase and to ``as_of``, respectively.
    """
    sales = filter_dated_sales(orders).filter(F.col("order_date") < as_of)
    return (
        aggregate_sales(sales, "customer_id", "order_date")
        .groupBy("customer_id")
        .agg(
            (F.count("*") - 1).alias("repeats"),
            F.datediff(F.max("order_date"), F.min("order_date")).alias("age_at_last"),
            days_since(F.min("order_date"), as_of).alias("age"),
            F.sum("total_revenue").alias("total_spent"),
        )
    )


def fit_bg_nbd(histories: DataFrame) -> BgNbdParams:
    """Fit the model. Identical histories are pre-aggregated so that each pass scans few rows."""
    by_timing = materialize(
        histories.groupBy("repeats", "age_at_last", "age")
        .agg(F.count("*").alias("weight"))
        .repartition(get_shuffle_partitions(histories.sparkSession), "age")
    )
    by_frequency = materialize(by_timing.groupBy("repeats").agg(*sum_columns("weight")))
    terms = [
        LikelihoodTerm(by_frequency, _frequency_log_likelihood),
        LikelihoodTerm(by_timing, _timing_log_likelihood),
    ]
    return BgNbdParams(*maximize_likelihood(terms, _INITIAL_PARAMS))


def predict_lifetime_values(
    orders: DataFrame,
    as_of: date,
    horizon_days: int = 3 * 365,
    annual_discount_rate: float = 0.10,
) -> DataFrame:
    """Predict each buyer's ``alive_probability``, and their purchases and value over the horizon.

    ``lifetime_value`` is future revenue discounted to ``as_of``. ``value_if_active`` is that value
    given that the customer has not churned; the difference is the maximum gain from a win-back.
    Both use point estimates of the customer's purchase rate and churn probability, given their
    history.
    """
    histories = materialize(summarize_purchase_histories(orders, as_of))
    r, alpha, a, b = map(F.lit, fit_bg_nbd(histories))
    purchases = F.col("repeats") + 1
    spend = F.greatest("total_spent", F.lit(0))
    (global_mean,) = histories.agg(
        (F.sum(spend) / F.sum(purchases)).cast("double")
    ).first()
    purchase_value = (spend + _PRIOR_PURCHASES * (global_mean or 0.0)) / (
        purchases + _PRIOR_PURCHASES
    )

    purchase_rate = (r + F.col("repeats")) / (alpha + F.col("age"))
    churn_rate = purchase_rate * a / (a + b + purchases)

    def predict_purchases_if_active(daily_discount_rate: float) -> Column:
        decay_rate = churn_rate + daily_discount_rate
        return purchase_rate * -F.expm1(-decay_rate * horizon_days) / decay_rate

    alive_probability = 1 / (1 + F.exp(_churn_log_odds(r, alpha, a, b)))
    value_if_active = purchase_value * predict_purchases_if_active(
        math.log1p(annual_discount_rate) / 365
    )
    return histories.select(
        "customer_id",
        purchases.alias("purchase_days"),
        "total_spent",
        (F.col("age") - F.col("age_at_last")).alias("days_since_order"),
        alive_probability.alias("alive_probability"),
        (alive_probability * predict_purchases_if_active(0.0)).alias(
            "expected_purchases"
        ),
        (alive_probability * value_if_active).alias("lifetime_value"),
        value_if_active.alias("value_if_active"),
    )
