"""Predict customer churn and spend over a forecast horizon.

Both models are trained on customer snapshots taken one horizon before the cutoff, labelled with the
outcomes that followed, and then score the snapshots taken at the cutoff.
"""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import days_since
from tillwise.functions.numbers import ratio
from tillwise.operators.quantiles import quantile_scores
from tillwise.orders import filter_dated_sales
from tillwise.sources.workspace import materialize

HORIZON_DAYS = 90

_LOOKBACK_DAYS = (30, 90, 180, 365)

# Prior weight, in orders, for shrinking a customer's mean order value to the global mean.
_PRIOR_ORDERS = 5


def _snapshot_aggregates(cutoff: date, horizon: int) -> Column:
    """Aggregate a customer's orders before the cutoff and in the ``horizon`` days from it."""
    age = days_since("order_date", cutoff)
    revenue = F.col("revenue")
    is_past = age > 0
    in_horizon = age.between(1 - horizon, 0)
    return F.struct(
        F.lit(cutoff).alias("cutoff"),
        F.min(F.when(is_past, age)).alias("recency_days"),
        F.max(age).alias("tenure_days"),
        F.count_if(is_past).alias("past_orders"),
        F.sum(F.when(is_past, revenue)).alias("past_spend"),
        *(
            F.count_if(age.between(1, days)).alias(f"orders_{days}")
            for days in _LOOKBACK_DAYS
        ),
        (~F.bool_or(in_horizon)).alias("churned"),
        F.coalesce(F.sum(F.when(in_horizon, revenue)), F.lit(0)).alias("actual_spend"),
    )


def _build_snapshots(
    orders: DataFrame, cutoff: date, horizon: int
) -> tuple[DataFrame, DataFrame]:
    """Return buyer snapshots for training (one horizon before the cutoff) and scoring (at it)."""
    training_cutoff = cutoff - timedelta(days=horizon)
    snapshots = materialize(
        filter_dated_sales(orders)
        .groupBy("customer_id")
        .agg(
            F.array(
                _snapshot_aggregates(training_cutoff, horizon),
                _snapshot_aggregates(cutoff, horizon),
            ).alias("snapshots")
        )
        .select("customer_id", F.inline("snapshots"))
        .filter(F.col("past_orders") > 0)
    )
    return snapshots.filter(F.col("cutoff") == training_cutoff), snapshots.filter(
        F.col("cutoff") == cutoff
    )


def _build_features() -> list[Column]:
    count_columns = ["past_orders", *(f"orders_{days}" for days in _LOOKBACK_DAYS)]
    active_days = F.col("tenure_days") - F.col("recency_days") + 30
    missed_orders = F.col("past_orders") / active_days * F.col("recency_days")
    return [
        F.log1p(value)
        for value in ("recency_days", "tenure_days", *count_columns, missed_orders)
    ]


def _fit_linear_predictor(training_df: DataFrame, label: Column, family: str) -> Column:
    """Fit a generalized linear model and return its linear predictor as a column expression."""
    features = _build_features()
    labelled_df = training_df.select(array_to_vector(F.array(*features)), label).toDF(
        "features", "label"
    )
    model = GeneralizedLinearRegression(family=family, regParam=1e-4, tol=1e-4).fit(
        labelled_df
    )
    return _weighted_sum(
        [F.lit(1.0), *features], [model.intercept, *model.coefficients]
    )


def _weighted_sum(terms: Sequence[Column], weights: Sequence[float]) -> Column:
    # Round the fitted weights, because their last digits depend on task completion order.
    return sum(term * round(float(weight), 6) for term, weight in zip(terms, weights))


def churn_prediction(
    orders: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each buyer's probability of no purchases in the ``horizon`` days from the cutoff."""
    training_df, scoring_df = _build_snapshots(orders, cutoff, horizon)
    customer_count, churned_count = training_df.agg(
        F.count("*"), F.count_if("churned")
    ).first()
    if 0 < churned_count < customer_count:
        log_odds = _fit_linear_predictor(
            training_df, F.col("churned").cast("double"), "binomial"
        )
        probability = 1 / (1 + F.exp(-log_odds))
    else:
        probability = F.lit((churned_count + 1) / (customer_count + 2))
    return scoring_df.select(
        "customer_id", "recency_days", "churned", probability.alias("churn_probability")
    )


def churn_lift(predictions: DataFrame) -> DataFrame:
    """Compare predicted and actual churn for each customer ``decile``, highest risk first.

    ``lift`` is the decile's churn rate divided by the overall churn rate.
    """
    materialized = materialize(predictions)
    risk_order = {"decile": -F.col("churn_probability")}
    churn_rate = F.avg(F.col("churned").cast("int"))
    return (
        materialized.withColumns(
            quantile_scores(
                materialized, risk_order, tie_break="customer_id", buckets=10
            )
        )
        .groupBy("decile")
        .agg(
            F.count("*").alias("customer_count"),
            F.avg("churn_probability").alias("predicted_rate"),
            churn_rate.alias("actual_rate"),
        )
        .withColumn(
            "lift", ratio(F.col("actual_rate"), materialized.agg(churn_rate).scalar())
        )
    )


def spend_forecast(
    orders: DataFrame, cutoff: date, horizon: int = HORIZON_DAYS
) -> DataFrame:
    """Predict each buyer's spend in the ``horizon`` days from the cutoff.

    A Poisson regression predicts spend in units of the customer's smoothed average order value.
    This kind of fit reproduces the total of its training period.
    """
    training_df, scoring_df = _build_snapshots(orders, cutoff, horizon)
    past_spend, future_spend = (
        F.greatest(c, F.lit(0)) for c in ("past_spend", "actual_spend")
    )
    past_revenue, order_count, future_revenue = training_df.agg(
        *map(F.sum, (past_spend, "past_orders", future_spend))
    ).first()
    if past_revenue and future_revenue:
        prior_spend = _PRIOR_ORDERS * float(past_revenue) / order_count
        order_value = (past_spend + prior_spend) / (
            F.col("past_orders") + _PRIOR_ORDERS
        )
        log_orders = _fit_linear_predictor(
            training_df, future_spend / order_value, "poisson"
        )
        predicted_spend = order_value * F.exp(log_orders)
    else:
        predicted_spend = F.lit(0.0)
    return scoring_df.select(
        "customer_id",
        "past_spend",
        "actual_spend",
        predicted_spend.alias("predicted_spend"),
    )
