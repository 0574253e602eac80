"""Tests for the models, evaluated on held-out orders."""

import math
from collections import Counter
from datetime import timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    days_ago,
    connect_duckdb,
    evaluate,
    orders,
    products,
    rows,
    store_tables,
)
from tillwise.models import demand, lifetime, outlook, queries, recommendations
from tillwise.models.clusters import FEATURES, cluster_customers
from tillwise.models.likelihood import LikelihoodTerm, log_gamma, maximize_likelihood
from tillwise.models.queries import CATEGORY_CUTOFF, CUSTOMER_CUTOFF
from tillwise.schemas import REPORT_DATE
from tillwise.sources.tables import read_orders, read_products, create_small_df

SALES_SQL = (
    "(SELECT * FROM shop_orders WHERE status = 'Completed' AND order_date IS NOT NULL)"
)


def area_under_curve(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def query_customer_outcomes(data_dir):
    return (
        connect_duckdb(data_dir)
        .execute(
            f"""SELECT customer_id,
                   $cutoff - max(order_date) FILTER (order_date < $cutoff) AS recency_days,
                   count(*) FILTER (order_date >= $cutoff) = 0 AS churned,
                   sum(revenue) FILTER (order_date < $cutoff)::DOUBLE AS past_spend,
                   sum(if(order_date >= $cutoff, revenue, 0))::DOUBLE AS actual_spend
            FROM {SALES_SQL} WHERE order_date < $end
            GROUP BY ALL HAVING recency_days IS NOT NULL ORDER BY customer_id""",
            {"cutoff": CUSTOMER_CUTOFF, "end": REPORT_DATE},
        )
        .df()
    )


def assert_same_columns(result, expected, columns):
    actual = result.sort_values("customer_id", ignore_index=True)
    pd.testing.assert_frame_equal(actual[columns], expected[columns], check_dtype=False)


def test_churn_prediction_matches_recency_auc_and_is_calibrated(spark, medium_shop):
    result = queries.churn_prediction(spark, medium_shop).toPandas()
    observed_cols = ["customer_id", "recency_days", "churned"]
    assert_same_columns(result, query_customer_outcomes(medium_shop), observed_cols)
    model_auc = area_under_curve(result.churn_probability, result.churned)
    assert model_auc >= area_under_curve(result.recency_days, result.churned) - 0.02
    assert result.churn_probability.mean() == pytest.approx(
        result.churned.mean(), abs=0.08
    )


def test_spend_forecast_matches_total_and_identifies_top_spenders(spark, medium_shop):
    result = queries.customer_spend_forecast(spark, medium_shop).toPandas()
    observed_cols = ["customer_id", "past_spend", "actual_spend"]
    assert_same_columns(result, query_customer_outcomes(medium_shop), observed_cols)

    def top_decile_spend(sort_col):
        ranked = result.sort_values([sort_col, "customer_id"], ascending=[False, True])
        return ranked.actual_spend[: math.ceil(len(result) / 10)].sum()

    assert result.predicted_spend.sum() == pytest.approx(
        result.actual_spend.sum(), rel=0.35
    )
    assert top_decile_spend("predicted_spend") >= top_decile_spend("past_spend")


def test_predictions_stay_in_range_on_edge_case_orders(scattered, awkward_shop):
    churn = queries.churn_prediction(scattered, awkward_shop).toPandas()
    spend = queries.customer_spend_forecast(scattered, awkward_shop).toPandas()
    sales = queries.category_sales_forecast(scattered, awkward_shop).toPandas()
    clv = queries.customer_lifetime_value(scattered, awkward_shop).toPandas()
    assert_same_columns(
        churn, query_customer_outcomes(awkward_shop), ["recency_days", "churned"]
    )
    for probability in (churn.churn_probability, clv.alive_probability):
        assert probability.between(0, 1).all()
    for amount in (spend.predicted_spend, sales.forecast_revenue, clv.lifetime_value):
        assert amount.between(0, np.inf, inclusive="left").all()


@pytest.mark.parametrize(
    ("model", "prediction"),
    [
        (outlook.churn_prediction, "churn_probability"),
        (outlook.spend_forecast, "predicted_spend"),
    ],
)
def test_future_orders_do_not_leak_into_customer_predictions(
    spark, small_shop, model, prediction
):
    all_orders = read_orders(spark, small_shop)
    past_orders = all_orders.where(F.col("order_date") < CUSTOMER_CUTOFF)
    with_future, without_future = (
        rows(model(orders_df, CUSTOMER_CUTOFF), "customer_id", prediction)
        for orders_df in (all_orders, past_orders)
    )
    assert with_future == without_future


def test_predictions_are_returned_without_training_history(spark):
    recent_orders = orders(spark, {"order_date": days_ago(5)})
    assert rows(outlook.churn_prediction(recent_orders, REPORT_DATE)) == [
        ("C", 5, True, 0.5)
    ]
    assert rows(
        outlook.spend_forecast(recent_orders, REPORT_DATE), "predicted_spend"
    ) == [(0.0,)]


def test_clusters_are_compact_and_assign_customers_to_nearest_centroid(
    spark, medium_shop
):
    result = queries.customer_clusters(spark, medium_shop).toPandas()
    points = result[list(FEATURES)].to_numpy()
    assert points.mean(axis=0) == pytest.approx(0, abs=1e-9)
    assert points.std(axis=0) == pytest.approx(1)
    assert set(result.cluster) == set(range(7))

    centroids = result.groupby("cluster")[list(FEATURES)].mean().to_numpy()
    squared_distances = ((points[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == result.cluster).mean() >= 0.97
    assert (
        squared_distances[result.index, result.cluster].sum()
        <= 0.22 * (points**2).sum()
    )


def test_identical_customers_share_one_cluster_at_origin(spark):
    orders_df = orders(spark, *({"customer_id": customer_id} for customer_id in "ABC"))
    assert rows(cluster_customers(orders_df, REPORT_DATE, seed=1)) == [
        (c, 0, 0, 0, 0) for c in "ABC"
    ]


def query_purchases(data_dir):
    """Return catalog products bought per customer, before the cutoff and in the 90-day holdout."""
    purchases = (
        connect_duckdb(data_dir)
        .execute(
            f"""SELECT customer_id, product_id, order_date < $cutoff AS is_past
            FROM {SALES_SQL} SEMI JOIN shop_products USING (product_id) WHERE order_date < $end""",
            {"cutoff": CUSTOMER_CUTOFF, "end": REPORT_DATE},
        )
        .df()
    )
    return (
        purchases[mask].groupby("customer_id").product_id.apply(set).to_dict()
        for mask in (purchases.is_past, ~purchases.is_past)
    )


def validate_offers(result, purchased):
    """Return offers by customer, asserting each gets 10 unpurchased products or all that remain."""
    candidates = set().union(*purchased.values())
    offers = {customer: [] for customer in purchased}
    for customer, rank, product in rows(result):
        offers[customer].append(product)
        assert rank == len(offers[customer])
    for customer, products in offers.items():
        unpurchased = candidates - purchased[customer]
        assert (
            len(products)
            == len(unpurchased & set(products))
            == min(10, len(unpurchased))
        )
    return offers


def test_recommendations_beat_bestseller_baseline(spark, medium_shop):
    purchased, holdout = query_purchases(medium_shop)
    offers = validate_offers(
        queries.product_recommendations(spark, medium_shop), purchased
    )
    buyer_counts = pd.Series(
        [p for basket in purchased.values() for p in basket]
    ).value_counts()
    bestsellers = sorted(
        buyer_counts.index, key=lambda product: (-buyer_counts[product], product)
    )
    baseline = {
        c: [p for p in bestsellers if p not in basket][:10]
        for c, basket in purchased.items()
    }

    def count_hits(rankings):
        return sum(
            len(holdout.get(c, set()) & set(offered)) for c, offered in rankings.items()
        )

    assert count_hits(offers) >= 1.05 * count_hits(baseline)


def test_recommends_all_remaining_products_when_few_are_unpurchased(
    scattered, awkward_shop
):
    purchased, _ = query_purchases(awkward_shop)
    offers = validate_offers(
        queries.product_recommendations(scattered, awkward_shop), purchased
    )
    assert min(map(len, offers.values())) < 10


def test_recommendations_match_brute_force_scoring(spark, small_shop):
    purchased, _ = query_purchases(small_shop)
    category = dict(rows(read_products(spark, small_shop), "product_id", "category"))
    buyer_counts = Counter(
        product for basket in purchased.values() for product in basket
    )
    global_counts = Counter(category[product] for product in buyer_counts.elements())
    offers = validate_offers(
        queries.product_recommendations(spark, small_shop), purchased
    )
    for customer, basket in purchased.items():
        basket_counts = Counter(category[product] for product in basket)
        lift = {
            c: 2 + basket_counts[c] * buyer_counts.total() / n
            for c, n in global_counts.items()
        }
        scores = {
            p: n * lift[category[p]] for p, n in buyer_counts.items() if p not in basket
        }
        top_scores = sorted(scores.values(), reverse=True)[:10]
        assert [scores[product] for product in offers[customer]] == pytest.approx(
            top_scores
        )


def test_category_forecast_beats_seasonal_naive_baseline(spark, medium_shop):
    daily_sql = f"""SELECT (category, order_date), sum(revenue)::DOUBLE
                FROM {SALES_SQL} JOIN shop_products USING (product_id) GROUP BY ALL"""
    revenue = dict(connect_duckdb(medium_shop).sql(daily_sql).fetchall())
    result = rows(queries.category_sales_forecast(spark, medium_shop))
    model_sse = baseline_sse = 0
    for category, day, actual, forecast in result:
        same_weekday = CATEGORY_CUTOFF + timedelta(
            days=(day - CATEGORY_CUTOFF).days % 7 - 7
        )
        assert actual == pytest.approx(revenue.get((category, day), 0))
        model_sse += (actual - forecast) ** 2
        baseline_sse += (actual - revenue.get((category, same_weekday), 0)) ** 2
    assert len(result) == 28 * len({category for category, _ in revenue} - {None})
    assert model_sse < baseline_sse


def test_category_forecast_uses_full_history(spark, tmp_path):
    def forecast(name, *extra_orders):
        sales = orders(
            spark, *({"order_date": days_ago(n)} for n in range(1, 800)), *extra_orders
        )
        catalog = products(spark, P="Toys", Q="Garden")
        data_dir = store_tables(
            tmp_path / name, shop_orders=sales, shop_products=catalog
        )
        result = queries.category_sales_forecast(spark, data_dir, REPORT_DATE)
        return dict(rows(result.groupBy("category").sum("forecast_revenue")))

    assert forecast("steady") == {"Toys": pytest.approx(28 * 10)}
    with_spike = forecast(
        "old", {"order_date": days_ago(720), "product_id": "Q", "revenue": 200}
    )
    assert with_spike["Toys"] > 28 * 11 and 0 < with_spike["Garden"] < 1


def test_lift_is_reported_by_decile_in_descending_risk_order(spark, monkeypatch):
    predictions = [(f"C{n:02d}", 1 - n / 25, n in (0, 1, 2, 3, 21)) for n in range(22)]
    schema = "customer_id string, churn_probability double, churned boolean"
    predictions_df = create_small_df(spark, predictions, schema)
    monkeypatch.setattr(queries, "churn_prediction", lambda *_: predictions_df)
    deciles, sizes, predicted, actual, lift = zip(
        *rows(queries.churn_model_lift(spark, ""))
    )
    assert (deciles, sizes) == (tuple(range(1, 11)), (3, 3, *[2] * 8))
    assert (predicted[0], predicted[-1]) == pytest.approx((0.96, 0.18))
    assert actual == pytest.approx((1, 1 / 3, *[0] * 7, 0.5))
    assert lift == pytest.approx((4.4, 4.4 / 3, *[0] * 7, 2.2))


def test_maximize_likelihood_warns_when_not_converged(spark):
    term = LikelihoodTerm(
        spark.range(1).withColumn("weight", F.lit(1)), lambda x: -((F.ln(x) - 9) ** 2)
    )
    with pytest.warns(RuntimeWarning, match="not converged"):
        maximize_likelihood([term], start=[1.0], max_passes=2)


def test_future_orders_do_not_leak_into_recommendations_or_forecast(spark, small_shop):
    all_orders = read_orders(spark, small_shop)
    products = read_products(spark, small_shop)
    past_orders = all_orders.where(F.col("order_date") < CUSTOMER_CUTOFF)
    for model in (recommendations.recommend, demand.category_forecast):
        with_future, without_future = (
            rows(model(orders_df, products, CUSTOMER_CUTOFF).drop("actual_revenue"))
            for orders_df in (all_orders, past_orders)
        )
        assert with_future == without_future


def test_log_gamma_is_accurate_across_magnitudes(spark):
    values = [1e-6, 0.3, 1.0, 2.0, 7.5, 1e3, 1e6]
    expected = [math.lgamma(value) for value in values]
    assert evaluate(spark, log_gamma, values, "double") == pytest.approx(
        expected, abs=1e-7
    )


def test_lifetime_model_recovers_parameters_from_simulated_purchases(spark):
    true_params = lifetime.BgNbdParams(r=1.5, alpha=60.0, a=1.0, b=5.0)
    rng = np.random.default_rng(1)

    def simulate_history(age):
        repeats = rng.poisson(rng.gamma(true_params.r, 1 / true_params.alpha) * age)
        repeats_before_churn = rng.geometric(rng.beta(true_params.a, true_params.b)) - 1
        purchase_days = np.sort(rng.uniform(0, age, repeats))[:repeats_before_churn]
        return len(purchase_days), round(max(purchase_days, default=0)), age

    simulated = [
        simulate_history(int(age)) for age in rng.choice([200, 500, 800], 20_000)
    ]
    histories = create_small_df(
        spark, simulated, "repeats bigint, age_at_last int, age int"
    )
    assert list(lifetime.fit_bg_nbd(histories)) == pytest.approx(
        list(true_params), rel=0.1
    )


def test_lifetime_model_predicts_held_out_purchases(spark, medium_shop):
    orders_df = read_orders(spark, medium_shop)
    clv = lifetime.predict_lifetime_values(
        orders_df, CUSTOMER_CUTOFF, horizon_days=90
    ).toPandas()
    holdout_sql = f"""SELECT customer_id, count(DISTINCT order_date) FROM {SALES_SQL}
                WHERE order_date >= '{CUSTOMER_CUTOFF}' GROUP BY ALL"""
    actual = clv.customer_id.map(
        dict(connect_duckdb(medium_shop).sql(holdout_sql).fetchall())
    ).fillna(0)
    recency_auc = area_under_curve(-clv.days_since_order, actual > 0)
    assert clv.expected_purchases.sum() == pytest.approx(actual.sum(), rel=0.25)
    assert area_under_curve(clv.expected_purchases, actual > 0) >= recency_auc - 0.02
    assert (clv.lifetime_value <= clv.value_if_active).all()
