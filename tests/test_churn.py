"""Tests for churn statuses and the outreach lists derived from them."""

import math
from collections import Counter
from decimal import Decimal

from tests import support
from tests.support import (
    at,
    customers,
    days_ago,
    connect_duckdb,
    make_order_event,
    orders,
    products,
    make_purchases_df,
    rows,
)
from tillwise.churn import history, outreach, queries, status
from tillwise.churn.status import ACTIVE, AT_RISK, HIGH_VALUE_CHURNED, SLIPPING_AWAY
from tillwise.definitions import load_definition
from tillwise.schemas import REPORT_DATE
from tillwise.sources.tables import Shop, create_small_df


def test_recency_and_spend_thresholds_are_exclusive(spark):
    cases = [
        (90, 5, "20000", ACTIVE),
        (91, 1, "1", SLIPPING_AWAY),
        (180, 2, "1", SLIPPING_AWAY),
        (181, 2, "1", AT_RISK),
        (365, 3, "20000", AT_RISK),
        (366, 3, "10000", AT_RISK),
        (366, 3, "10000.01", HIGH_VALUE_CHURNED),
        (900, 1, "50000", SLIPPING_AWAY),
    ]
    expected = [
        (days, count, Decimal(spent), label) for days, count, spent, label in cases
    ]
    schema = "days_since_order int, total_orders bigint, total_spent decimal(18,2)"
    activity = create_small_df(spark, [case[:3] for case in expected], schema)
    assert rows(activity, "*", status.DEFAULT_RULES.status()) == expected


def test_churn_risk_excludes_unknown_customers_and_those_without_order_dates(spark):
    sales = make_purchases_df(
        spark, A=[days_ago(31), None], B=[None], stranger=[days_ago(400)]
    )
    rules = status.ChurnRules(silent_days=30)
    risk = status.churn_risk(sales, customers(spark, "A", "B"), REPORT_DATE, rules)
    assert rows(risk, "customer_id", "total_orders", "churn_status") == [
        ("A", 2, SLIPPING_AWAY)
    ]


def test_worklist_is_formatted_for_display(spark):
    sales = orders(spark, {"order_date": days_ago(100), "revenue": "12344.50"})
    risk = status.churn_risk(sales, customers(spark, "C"), REPORT_DATE)
    display_df = outreach.with_headings(outreach.build_worklist(risk, [SLIPPING_AWAY]))
    assert rows(display_df, "⚠", "Total Spent", "Last Order") == [
        ("🟡", "₱12,344", "2024-06-23")
    ]
    assert rows(outreach.build_worklist(risk, [])) == []


def test_offer_uses_latest_categorized_purchase_with_revenue_tiebreak(spark):
    purchases = [
        (500, "A", 20000),
        (400, "A", 1),
        (400, "B", 2),
        (390, "P", 9),
        (380, "gone", 9),
    ]
    records = [
        {"order_date": days_ago(n), "product_id": p, "revenue": r}
        for n, p, r in purchases
    ]
    products_df = products(spark, A="Art", B="Books", P=None)
    shop = Shop(orders(spark, *records), customers(spark, "C"), products_df)
    offers = outreach.build_winback_offers(shop, REPORT_DATE)
    assert rows(offers, "last_order_date", "offer_category") == [
        (days_ago(380), "Books")
    ]


def test_second_order_on_first_day_is_not_a_repeat_purchase(spark):
    sales = make_purchases_df(spark, C=[days_ago(50), days_ago(50), days_ago(36)])
    followups = outreach.schedule_first_order_followups(sales, customers(spark, "C"))
    assert rows(followups, "followup_day", "came_back") == [
        (7, False),
        (14, True),
        (30, True),
    ]


def test_forecast_treats_status_without_observed_exits_as_absorbing(spark):
    sales = make_purchases_df(spark, C=[days_ago(3)])
    forecast_df = history.forecast_statuses(sales, customers(spark, "C"), REPORT_DATE)
    nonzero_df = forecast_df.filter("expected_customers > 0")
    assert rows(nonzero_df) == [(month, ACTIVE, 1.0) for month in range(1, 13)]


def test_reactivation_uses_stored_and_feed_orders_and_defers_rates_to_period_end(
    spark, tmp_path
):
    past_orders = make_purchases_df(spark, **dict.fromkeys("ABCDE", [days_ago(140)]))
    repeat_orders = make_purchases_df(spark, A=[days_ago(40)], B=[days_ago(-50)])
    returned = {"order_id": "returned", "customer_id": "C", "order_date": days_ago(10)}
    feed = [
        make_order_event(1, changed_at=at(days=1), status="Returned", **returned),
        make_order_event(
            2, "fed", at(days=49), customer_id="D", order_date=days_ago(-49), revenue=15
        ),
    ]
    folder = support.store_tables(
        tmp_path,
        shop_orders=past_orders.union(repeat_orders).union(orders(spark, returned)),
        shop_customers=customers(spark, *"ABCDE"),
        order_feed=support.order_feed(spark, *feed),
    )
    complete, partial = (
        queries.churn_reactivation(spark, folder, days_ago(n)) for n in (40, 30)
    )
    assert rows(complete) == [(SLIPPING_AWAY, 5, 2, 40.0, 25, 5.0, 90)]
    assert rows(partial) == [
        (ACTIVE, 1, 0, None, 0, None, 81),
        (SLIPPING_AWAY, 4, 2, None, 25, None, 81),
    ]


def test_survey_samples_ten_percent_stratified_by_status_and_region(spark, any_shop):
    query = f"SELECT customer_id, (churn_status, region) FROM ({load_definition('churn_risk')})"
    strata = dict(connect_duckdb(any_shop).sql(query).fetchall())
    sizes = Counter(strata.values())
    sample_counts = Counter()
    sample = queries.churn_survey_sample(spark, any_shop)
    for *stratum, rank, customer, size, weight in rows(sample):
        key = strata.pop(customer)
        sample_counts[key] += 1
        assert (tuple(stratum), rank, size) == (key, sample_counts[key], sizes[key])
        assert weight == size / math.ceil(size / 10)
    assert sample_counts == {
        stratum: math.ceil(size / 10) for stratum, size in sizes.items()
    }
