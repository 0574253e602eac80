"""Tests for cohort retention and customer acquisition."""

from datetime import date

from tests.support import (
    customers,
    days_ago,
    products,
    make_purchases_df,
    rows,
    store_tables,
)
from tillwise.cohorts import acquisition, queries, retention
from tillwise.operators.reshape import union_all
from tillwise.schemas import REPORT_DATE


def test_retention_offsets_are_calendar_months_up_to_twelve(spark):
    order_dates = [
        date(2023, 1, 31),
        date(2023, 2, 1),
        date(2024, 1, 31),
        date(2024, 2, 1),
        None,
    ]
    sales_df = make_purchases_df(
        spark, A=order_dates, B=order_dates[:1], C=order_dates[:1] * 2
    )
    assert rows(retention.cohort_retention(sales_df)) == [
        ("2023-01", 3, 0, 3, 100.0),
        ("2023-01", 3, 1, 1, 33.3),
        ("2023-01", 3, 12, 1, 33.3),
    ]


def test_previously_acquired_customer_is_excluded_from_later_cohorts(spark):
    sales_df = make_purchases_df(spark, A=[date(2022, 12, 31), date(2023, 1, 1)])
    assert rows(retention.cohort_retention(sales_df)) == []


def test_empty_cell_is_null_in_matrix_and_zero_in_grid(spark):
    retention_df = retention.cohort_retention(
        make_purchases_df(spark, A=[date(2023, 1, 1), date(2023, 3, 1)])
    )
    assert rows(retention.cohort_matrix(retention_df)) == [
        ("2023-01", 100, None, 100, *[None] * 10)
    ]
    assert rows(retention.cohort_grid(retention_df)) == [
        ("2023-01", 100, 0, 100, *[0] * 10)
    ]


def test_revenue_curves_fill_inactive_months_through_latest_month(spark):
    sales_df = make_purchases_df(
        spark, A=[date(2023, 1, 1)], B=[date(2022, 1, 1), date(2023, 3, 1)]
    )
    curves_df = retention.compute_cohort_revenue_curves(sales_df)
    expected = [(0, 10, 10), (1, 0, 10), (2, 0, 10)]
    assert (
        rows(curves_df, "month_number", "month_revenue", "cumulative_revenue")
        == expected
    )


def test_repeat_purchase_rate_requires_complete_observation_window(spark):
    histories = {"A": [200, 110], "B": [200, 200, 109], "C": [91], "D": [90, 80]}
    sales_df = make_purchases_df(
        spark,
        **{
            customer_id: map(days_ago, offsets)
            for customer_id, offsets in histories.items()
        }
    )
    result = acquisition.compute_retention_by_first_category(
        sales_df, products(spark, P="Toys"), REPORT_DATE
    )
    assert rows(result, "new_customers", "came_back", "comeback_pct") == [(3, 1, 33.3)]


def test_signup_conversion_rate_requires_complete_30_day_window(spark, tmp_path):
    sales_df = make_purchases_df(
        spark, A=[days_ago(101)], B=[days_ago(70)], C=[days_ago(69)], D=[None]
    )
    signups = {"ABCDE": days_ago(100), "F": None, "G": days_ago(200), "H": days_ago(31)}
    customer_dfs = [
        customers(spark, *ids, signup_date=day) for ids, day in signups.items()
    ]
    folder = store_tables(
        tmp_path,
        shop_orders=sales_df.union(make_purchases_df(spark, I=[days_ago(1)])),
        shop_customers=union_all(
            [*customer_dfs, customers(spark, "I", signup_date=days_ago(30))]
        ),
    )
    assert rows(queries.signup_conversion(spark, folder)) == [
        ("2024-03", 1, 0, 0, 0, 0, 1, 0, None),
        ("2024-06", 5, 1, 1, 1, 1, 1, 4, 50.0),
        ("2024-08", 1, 0, 0, 0, 0, 1, 1, 0.0),
        ("2024-09", 1, 0, 1, 0, 0, 0, 0, None),
    ]
    earlier_result = queries.signup_conversion(spark, folder, as_of=days_ago(70))
    assert rows(earlier_result, "signup_month", "conversion_pct") == [
        ("2024-03", None),
        ("2024-06", None),
    ]
