"""Tests for market basket analysis: co-purchased pairs and frequent itemsets."""

from collections import Counter
from fractions import Fraction
from itertools import combinations
from random import Random

import pytest

from tests.support import assert_matches_sql, orders, rows, store_tables
from tillwise.baskets import queries
from tillwise.baskets.itemsets import find_frequent_itemsets
from tillwise.baskets.pairs import find_copurchased_pairs
from tillwise.definitions import load_definition
from tillwise.sources.tables import read_orders


@pytest.mark.parametrize("tile", [1, 2, 4])
def test_tiling_high_volume_accounts_preserves_all_pairs(scattered, awkward_shop, tile):
    pairs = find_copurchased_pairs(
        read_orders(scattered, awkward_shop), products_per_tile=tile
    )
    assert pairs.count() > 0
    assert_matches_sql(pairs, load_definition("products_bought_together"), awkward_shop)


def test_single_large_basket_avoids_pair_explosion(spark):
    # This account's single-day basket alone would expand to over a billion pairs.
    bulk_orders = [
        {"customer_id": "counter", "product_id": f"P{n}"} for n in range(50_000)
    ]
    sales = orders(spark, *bulk_orders, {"product_id": "P1"}, {"product_id": "P2"})
    assert rows(find_copurchased_pairs(sales)) == [("P1", "P2", 2, 2, 2, 100.0)]


def test_high_volume_accounts_pair_only_shared_products(spark, tmp_path):
    # Each bulk basket would expand to over 400 million pairs, and every product has a second buyer.
    bulk_orders = [
        {"customer_id": c, "product_id": f"{c}{n}"} for c in "XY" for n in range(30_000)
    ]
    single_orders = [sale | {"customer_id": sale["product_id"]} for sale in bulk_orders]
    shared = [{"customer_id": c, "product_id": p} for c in "XY" for p in ("S1", "S2")]
    basket = [{"product_id": p} for p in ("X1", "X2", "Y1", "S1")]
    folder = store_tables(
        tmp_path,
        shop_orders=orders(spark, *bulk_orders, *single_orders, *shared, *basket),
    )
    assert [
        row[:3] for row in rows(queries.products_bought_together(spark, folder))
    ] == [
        ("S1", "S2", 2),
        ("S1", "X1", 2),
        ("S1", "X2", 2),
        ("S1", "Y1", 2),
        ("X1", "X2", 2),
    ]


def test_frequent_itemsets_match_brute_force(scattered):
    rng = Random(1)
    baskets = [sorted(rng.sample("abcdefgh", rng.randint(1, 8))) for _ in range(40)]
    records = [
        {"customer_id": f"C{i}", "product_id": product}
        for i, basket in enumerate(baskets)
        for product in basket + basket[:1]
    ]
    counts = Counter(
        s for b in baskets for size in range(2, 9) for s in combinations(b, size)
    )
    expected = {products: count for products, count in counts.items() if count >= 10}
    itemsets = find_frequent_itemsets(
        orders(scattered, *records), min_share=Fraction(1, 4)
    )
    assert max(map(len, expected)) >= 4
    assert {
        tuple(ids): n for ids, n in rows(itemsets, "product_ids", "customer_count")
    } == expected
