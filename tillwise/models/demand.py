"""Forecast daily revenue per category for the coming weeks.

Individual categories are too noisy to model separately, so the forecast is top-down: total revenue
is forecast first and then allocated by each category's recent share.
"""

from datetime import date, timedelta
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import days_since
from tillwise.orders import filter_dated_sales, with_products
from tillwise.sources.workspace import materialize

# A whole number of weeks, so that year-over-year comparisons fall on the same weekday.
_SEASONAL_PERIOD_DAYS = 364


class HalfLives(NamedTuple):
    """Decay half-lives, in weeks, for each component estimated from the full history."""

    level: float = 4
    category_share: float = 13
    weekday_and_season: float = 52


def _compute_decay_weights(days: int, half_life: float) -> np.ndarray:
    """Return daily weights, oldest first. They decay in whole weeks to avoid weekday bias."""
    return 0.5 ** (np.arange(days)[::-1] // 7 / half_life)


def _forecast_total(
    history: np.ndarray, days: int, half_lives: HalfLives
) -> np.ndarray:
    """Forecast total daily revenue as level * weekday factor * seasonal factor from prior years."""

    def estimate_level(day: int) -> float:
        return np.average(
            history[:day], weights=_compute_decay_weights(day, half_lives.level)
        )

    weekday = np.arange(-len(history), 0) % 7
    weights = _compute_decay_weights(len(history), half_lives.weekday_and_season)
    weekday_means = np.ones(7)
    if len(history) >= 7 and history @ weights:
        weekday_means = np.bincount(weekday, history * weights) / np.bincount(
            weekday, weights
        )
    # Use a prior year only if a half-life of history precedes it, enough to estimate its level.
    prior_year_days = range(
        len(history) - _SEASONAL_PERIOD_DAYS,
        int(7 * half_lives.level),
        -_SEASONAL_PERIOD_DAYS,
    )
    valid_days = [day for day in prior_year_days if estimate_level(day)]
    seasonal_ratios = [
        np.clip(history[day:][:days].mean() / estimate_level(day), 0.5, 2.0)
        for day in valid_days
    ]
    seasonal_factor = (
        np.average(seasonal_ratios, weights=weights[valid_days]) if valid_days else 1.0
    )
    return (
        estimate_level(len(history))
        * seasonal_factor
        * np.resize(weekday_means / weekday_means.mean(), days)
    )


def category_forecast(
    orders: DataFrame,
    products: DataFrame,
    cutoff: date,
    days: int = 28,
    half_lives: HalfLives = HalfLives(),
) -> DataFrame:
    """Return daily forecast and actual revenue per category for ``days`` days from the cutoff."""
    age, revenue = F.col("age"), F.col("revenue")
    sales = filter_dated_sales(orders).filter(
        F.col("order_date") < cutoff + timedelta(days=days)
    )
    daily_revenue = materialize(
        with_products(sales, products.dropna(subset=["category"]), "category")
        .groupBy("category", days_since("order_date", cutoff).alias("age"))
        .agg(F.sum(revenue).alias("revenue"))
    )
    history = daily_revenue.filter(age > 0).withColumn(
        "revenue", F.greatest(revenue, F.lit(0))
    )
    # Collects only one row per day of history to the driver.
    totals = dict(history.groupBy(age).agg(F.sum(revenue)).collect())
    series = np.array(
        [totals.get(lag, 0) for lag in range(max(totals, default=1), 0, -1)], float
    )
    weighted_total = series @ _compute_decay_weights(
        len(series), half_lives.category_share
    )
    scale_factors = _forecast_total(series, days, half_lives) / (weighted_total or 1.0)
    weighted_revenue = revenue * 0.5 ** (F.col("week") / half_lives.category_share)
    # Sum the weekly values in sorted order so that the result does not depend on partitioning.
    weekly_values = F.sort_array(F.collect_list(weighted_revenue))
    return (
        history.groupBy("category", F.floor((age - 1) / 7).alias("week"))
        .agg(F.sum(revenue).alias("revenue"))
        .groupBy("category")
        .agg(
            F.aggregate(weekly_values, F.lit(0.0), lambda acc, x: acc + x).alias(
                "recent"
            )
        )
        .select(
            "*", F.posexplode(F.lit(scale_factors.tolist())).alias("ahead", "factor")
        )
        .withColumn("age", -F.col("ahead"))
        .join(daily_revenue, ["category", "age"], "left")
        .select(
            "category",
            F.date_add(F.lit(cutoff), "ahead").alias("sales_date"),
            F.coalesce(revenue, F.lit(0)).alias("actual_revenue"),
            (F.col("recent") * F.col("factor")).alias("forecast_revenue"),
        )
    )
