"""Tests for sales reports, approximate aggregates and ad hoc SQL."""

from bisect import bisect_left, bisect_right
from datetime import date

import pytest
from pyspark.errors import AnalysisException

from tests.support import connect_duckdb, orders, products, rows
from tillwise.sales import estimates, queries, revenue
from tillwise.sales.adhoc import run_sql
from tillwise.sales.products import abc_classes, discount_response, top_products
from tillwise.sources.tables import read_shop

SALES_SQL = "(SELECT * FROM shop_orders WHERE status = 'Completed')"


def test_sales_require_exact_completed_status(spark):
    non_sales = orders(
        spark, *({"status": s} for s in ("completed", "Completed ", "Returned", None))
    )
    assert rows(revenue.sales_kpis(non_sales)) == [(None, 0, 0, None)]


def test_unknown_products_count_in_kpis_but_not_category_revenue(spark):
    sales = orders(spark, {"revenue": "0.01"}, {"product_id": "gone", "revenue": 0})
    assert rows(revenue.sales_kpis(sales), "total_orders", "avg_order_value") == [
        (2, 0.01)
    ]
    by_category = revenue.category_revenue(sales, products(spark, P=None))
    assert rows(by_category, "category", "total_orders") == [(None, 1)]


def test_top_products_groups_by_category_and_name(spark):
    sales = orders(spark, {"product_id": "A"}, {"product_id": "B"}, {"revenue": 15})
    ranking = top_products(sales, products(spark, A="Toys", B="Toys", P="Tools"), k=1)
    assert rows(ranking, "category", "total_orders", "total_revenue") == [
        ("Toys", 2, 20)
    ]


def test_product_crossing_abc_threshold_stays_in_higher_class(spark):
    revenues = {"P1": 79, "P2": 16, "P3": 5}
    sales = orders(
        spark, *({"product_id": p, "revenue": amount} for p, amount in revenues.items())
    )
    classes = abc_classes(sales, products(spark, P1=None, P2=None, P3=None, P4=None))
    assert [c for _, c in rows(classes, "product_id", "abc_class")] == [
        "A",
        "A",
        "C",
        "C",
    ]


def test_revenue_bridge_reconciles_month_over_month_changes(spark):
    spend = [
        ("A", 1, 10),
        ("B", 1, 20),
        ("C", 1, 5),
        ("A", 2, 13),
        ("B", 2, 12),
        ("C", 4, 7),
    ]
    sales = [
        {"customer_id": c, "order_date": date(2024, m, 9), "revenue": r}
        for c, m, r in spend
    ]
    assert rows(revenue.revenue_bridge(orders(spark, *sales))) == [
        ("2024-01", 0, 35, 0, 0, 0, 0, 35),
        ("2024-02", 35, 0, 0, 3, -8, -5, 25),
        ("2024-03", 25, 0, 0, 0, 0, -25, 0),
        ("2024-04", 0, 0, 7, 0, 0, 0, 7),
    ]


def test_discount_regression_is_null_for_constant_discount(spark):
    sales = orders(spark, *({"discount": "0.10", "quantity": n} for n in range(7)))
    assert rows(discount_response(sales, products(spark, P="Toys"))) == [
        ("Toys", 7, *[None] * 3)
    ]


def test_query_parameters_prevent_sql_injection(spark, small_shop):
    payload = "Returned' OR '1' = '1"
    assert rows(queries.adhoc_sql_report(spark, small_shop, status=payload)) == []


def test_run_sql_accepts_braces_comments_and_trailing_semicolon(spark, awkward_shop):
    shop = read_shop(spark, awkward_shop)
    assert rows(run_sql(shop, "SELECT '{x}', count(*) FROM products;")) == [("{x}", 24)]
    assert rows(run_sql(shop, "SELECT :n + 1 -- a note", {"n": 1})) == [(2,)]
    assert not spark.catalog.tableExists("products")


@pytest.mark.parametrize(
    "statement", ["SELECT colour FROM orders", "SELEC 1", "DROP VIEW orders"]
)
def test_run_sql_raises_on_invalid_statement(spark, awkward_shop, statement):
    with pytest.raises(AnalysisException):
        run_sql(read_shop(spark, awkward_shop), statement)


def test_estimated_buyers_are_within_five_percent_at_every_grain(spark, any_shop):
    exact = connect_duckdb(any_shop).sql(
        f"""SELECT ['category_month', 'category', 'month', 'all'][grouping(category, month) + 1],
                   category, month, count(*), count(DISTINCT customer_id)
            FROM (SELECT *, strftime(order_date, '%Y-%m') AS month FROM {SALES_SQL})
            JOIN shop_products USING (product_id)
            WHERE month IS NOT NULL GROUP BY CUBE (category, month)"""
    )
    expected = {
        tuple(group): (sales, buyers) for *group, sales, buyers in exact.fetchall()
    }
    for *group, sales, estimate in rows(
        queries.approx_unique_customers(spark, any_shop)
    ):
        exact_sales, buyers = expected.pop(tuple(group))
        assert sales == exact_sales
        assert estimate == pytest.approx(buyers, rel=0.05, abs=2)
    assert not expected


def test_duplicate_orders_do_not_change_buyer_estimates(spark, medium_shop, tmp_path):
    shop = read_shop(spark, medium_shop)

    def estimate_buyers(sales):
        sketches = estimates.write_buyer_sketches(sales, shop.products, str(tmp_path))
        return rows(estimates.estimate_buyers_by_grain(sketches).drop("total_orders"))

    assert estimate_buyers(shop.orders) == estimate_buyers(
        shop.orders.union(shop.orders).repartition(5)
    )


def test_approx_price_percentiles_are_within_rank_tolerance(spark, any_shop):
    prices_expr = "list(unit_price::DOUBLE ORDER BY unit_price)"
    statement = f"SELECT product_id, {prices_expr} FROM shop_orders GROUP BY ROLLUP (product_id)"
    expected = dict(connect_duckdb(any_shop).sql(statement).fetchall())
    for product, count, *percentiles in rows(
        queries.approx_price_percentiles(spark, any_shop)
    ):
        prices = expected.pop(product)
        assert count == len(prices)
        for quantile, price in zip((0.05, 0.5, 0.95), percentiles):
            min_rank = bisect_left(prices, price) + 1
            max_rank = bisect_right(prices, price)
            assert min_rank <= max_rank
            assert (
                max(min_rank - quantile * count, quantile * count - max_rank)
                <= 0.01 * count + 1
            )
    assert not expected


def test_dominant_ids_include_all_heavy_hitters_and_exclude_rare_ids(spark, any_shop):
    statement = f"""SELECT ('customer', customer_id), count(*) FROM {SALES_SQL} GROUP BY ALL
                    UNION ALL SELECT ('product', product_id), count(*) FROM {SALES_SQL} GROUP BY ALL"""
    exact_counts = dict(connect_duckdb(any_shop).sql(statement).fetchall())
    threshold = sum(exact_counts.values()) / 2 / 1000
    result = rows(queries.approx_dominant_ids(spark, any_shop))
    actual = {(kind, id_): count for kind, id_, count in result}
    assert len(actual) == len(result)
    assert {
        id_ for id_, count in exact_counts.items() if count >= 2 * threshold
    } <= actual.keys()
    assert all(count == exact_counts[id_] >= threshold for id_, count in actual.items())
