"""Tests for customer spend, purchase cadence, loyalty points and households. Contact details are synthetic."""

from tests.support import customers, days_ago, orders, make_purchases_df, rows, table
from tillwise.customers import activity, loyalty, rhythm
from tillwise.customers.households import resolve_households
from tillwise.schemas import CUSTOMERS_SCHEMA, REPORT_DATE


def make_spend_orders(spark, *days_and_amounts):
    return orders(
        spark, *({"order_date": days_ago(n), "revenue": r} for n, r in days_and_amounts)
    )


def test_high_value_milestone_uses_end_of_day_spend_and_is_permanent(spark):
    sales_df = make_spend_orders(
        spark, (9, 10001), (9, -1), (7, 1), (5, -9000), (3, 20000)
    )
    assert rows(activity.find_high_value_milestones(sales_df)) == [
        ("C", days_ago(7), 10001, 3, 2)
    ]


def test_purchase_gaps_use_distinct_purchase_dates(spark):
    sales_df = make_purchases_df(
        spark, A=map(days_ago, [20, 20, 17, 9]), B=[days_ago(5)] * 2
    )
    assert rows(rhythm.compute_purchase_gaps(sales_df, REPORT_DATE)) == [
        ("A", 3, 5.5, 5.5, 8, 9, True)
    ]


def test_time_to_second_purchase_right_censors_one_time_buyers(spark):
    histories = {"A": [50, 45], "B": [8], "C": [50, 30], "D": [50]}
    sales_df = make_purchases_df(
        spark,
        **{
            customer_id: map(days_ago, offsets)
            for customer_id, offsets in histories.items()
        }
    )
    survival_df = rhythm.estimate_time_to_second_purchase(
        sales_df, customers(spark, *"ABCD"), REPORT_DATE
    )
    assert rows(survival_df) == [(None, 5, 4, 1, 0.75), (None, 20, 2, 1, 0.375)]


def test_customer_becomes_inactive_91_days_after_last_purchase(spark):
    sales_df = make_purchases_df(spark, C=[days_ago(92), days_ago(0)])
    counts_df = rhythm.rolling_active_customers(sales_df, days_ago(2), days_ago(0))
    assert [row[1:] for row in rows(counts_df)] == [(0, 1, 0), (0, 0, 1), (1, 1, 0)]


def test_points_expire_only_after_more_than_one_year_of_inactivity(spark):
    sales_df = make_spend_orders(
        spark, (800, 500), (434, 150), (434, 150), (69, 199), (60, -900), (0, 700)
    )
    assert rows(loyalty.compute_point_balances(sales_df, REPORT_DATE)) == [
        ("C", 9, 5, 4, days_ago(60 - 365))
    ]


def test_households_link_transitively_by_email_and_phone_ignoring_placeholders(spark):
    contacts = {
        "A": (" Kin@X.test\t", "N/A"),
        "B": ("kin@x.test", "+63 1-2"),
        "C": ("no-email@x.test", "6312"),
        "D": ("NO-EMAIL@x.test", "N/A"),
        "E": ("6312", ""),
    }
    records = [
        {"customer_id": c, "email": e, "phone": p} for c, (e, p) in contacts.items()
    ]
    result = resolve_households(
        table(spark, records, CUSTOMERS_SCHEMA),
        make_purchases_df(spark, C=[days_ago(1)]),
    )
    linked_rows = [(customer_id, "A", 3, 10, days_ago(1)) for customer_id in "ABC"]
    assert rows(result) == linked_rows + [
        (customer_id, customer_id, 1, 0, None) for customer_id in "DE"
    ]
