"""Tests for synthetic data and fault injection: distributions and seeded reproducibility."""

import math
from collections import Counter
from datetime import datetime
from decimal import Decimal
from itertools import combinations

import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import assert_count_near, customers, rows, store_tables
from tillwise.functions.draws import RowRandom
from tillwise.sources.tables import (
    read_customers,
    read_orders,
    read_products,
    create_small_df,
)
from tillwise.synthesis import dimensions, faults, orders, queries


def assert_distributed(values, weights):
    counts = Counter(values)
    total_weight = sum(weights.values())
    assert counts.keys() <= weights.keys()
    for value, weight in weights.items():
        assert_count_near(counts[value], len(values) * weight / total_weight)


def uniform_weights(values):
    return dict.fromkeys(values, 1)


def to_month_labels(dates):
    return [f"{day:%Y-%m}" for day in dates]


def month_shares(start, end):
    return pd.Series(to_month_labels(pd.date_range(start, end))).value_counts(
        normalize=True
    )


def test_synthetic_customers_match_expected_distributions(spark):
    generated = dimensions.synth_customers(spark, 20_000, seed=77).toPandas()
    assert set(generated.customer_id) == {
        f"CUST-{number}" for number in range(1001, 21_001)
    }
    assert generated.notna().all(axis=None) and generated.email.is_unique
    assert generated.phone.str.fullmatch(r"\+63 9\d\d \d{3} \d{4}").all()
    assert_distributed(generated.gender, uniform_weights(["Male", "Female"]))
    assert_distributed(generated.region, uniform_weights(dimensions.REGIONS))
    assert_distributed(
        generated.channel, uniform_weights(["Online", "In-Store", "Both"])
    )
    assert_distributed(
        generated.tier, {"Bronze": 4, "Silver": 3, "Gold": 2, "Platinum": 1}
    )
    assert_distributed(
        to_month_labels(generated.signup_date),
        dict(month_shares("2022-01-01", "2023-12-31")),
    )


def test_synthetic_customer_depends_only_on_seed_and_row_number(spark):
    def generate_first_ten(size, seed):
        return rows(dimensions.synth_customers(spark, size, seed))[:10]

    assert (
        generate_first_ten(10, seed=1)
        == generate_first_ten(99, seed=1)
        != generate_first_ten(10, seed=2)
    )


def test_each_buyer_pool_is_sampled_uniformly_from_its_half(spark, any_shop):
    ids = [id_ for (id_,) in rows(read_customers(spark, any_shop), "customer_id")]
    pool_specs = {
        "frequent": (ids[: len(ids) // 2], 15),
        "lapsing": (ids[len(ids) // 2 :], 25),
    }
    sampled = queries.sample_buyer_pools(spark, any_shop).toPandas()
    for name, (population, percent) in pool_specs.items():
        pool = sampled[sampled.pool == name]
        size = math.ceil(len(population) * percent / 100)
        assert sorted(pool.draw_no) == list(range(1, size + 1))
        assert pool.customer_id.is_unique
        relative_ranks = (pool.customer_id.map(population.index) + 0.5) / len(
            population
        )
        assert relative_ranks.mean() == pytest.approx(0.5, abs=1.5 / math.sqrt(size))


def test_synthetic_orders_match_expected_distributions(spark, medium_shop):
    generated = queries.synth_orders(spark, medium_shop).toPandas()
    customer_count = read_customers(spark, medium_shop).count()
    assert sorted(generated.order_id) == [
        f"ORD-{10_001 + n}" for n in range(3 * customer_count)
    ]
    assert generated.notna().all(axis=None)
    assert_distributed(generated.quantity, uniform_weights([1, 2, 3, 4]))
    assert_distributed(
        generated.discount.astype(float),
        {0: 4} | uniform_weights([0.05, 0.1, 0.15, 0.2]),
    )
    assert_distributed(
        generated.status, {"Completed": 90, "Returned": 6, "Cancelled": 4}
    )

    regular, lapsing = (
        month_shares("2023-01-01", end) for end in ("2024-09-30", "2023-06-30")
    )
    assert_distributed(
        to_month_labels(generated.order_date),
        dict((85 * regular).add(15 * lapsing, fill_value=0)),
    )

    pool_by_customer = dict(
        rows(queries.sample_buyer_pools(spark, medium_shop), "customer_id", "pool")
    )
    pool_sizes = Counter(pool_by_customer.values()) + Counter(
        {None: customer_count - len(pool_by_customer)}
    )
    reserved_pct = {"frequent": 25, "lapsing": 15, None: 0}
    shares = {
        pool: reserved_pct[pool] + 60 * size / customer_count
        for pool, size in pool_sizes.items()
    }
    assert_distributed(
        [pool_by_customer.get(buyer) for buyer in generated.customer_id], shares
    )

    price_by_product = dict(
        rows(read_products(spark, medium_shop), "product_id", "base_price")
    )
    list_prices = generated.product_id.map(price_by_product).astype(float)
    assert (
        (generated.unit_price.astype(float) - list_prices).abs()
        <= 0.05 * list_prices + 0.005
    ).all()


def test_synthetic_orders_are_independent_of_input_partitioning(
    scattered, awkward_shop
):
    tables = read_customers(scattered, awkward_shop), read_products(
        scattered, awkward_shop
    )
    repartitioned = [table.repartition(5) for table in tables]
    assert rows(orders.synth_orders(*tables, seed=1)) == rows(
        orders.synth_orders(*repartitioned, seed=1)
    )


def test_synthetic_orders_require_one_customer_and_one_priced_product(
    spark, awkward_shop
):
    products = read_products(spark, awkward_shop)
    single_customer = customers(spark, "C")
    assert (
        rows(
            orders.synth_orders(single_customer, products, seed=1, rows=20),
            "customer_id",
        )
        == [("C",)] * 20
    )
    with pytest.raises(ValueError, match="list price"):
        orders.synth_orders(
            single_customer, products.where("base_price IS NULL"), seed=1
        )


def test_bad_values_are_injected_independently_into_target_columns_only(spark):
    clean = dimensions.synth_customers(spark, 40_000, seed=1)
    corrupted = faults.inject_bad_values(
        clean, RowRandom(77, "customer_id"), faults.CUSTOMER_FAULTS
    )
    before, after = (
        df.toPandas().set_index("customer_id").sort_index() for df in (clean, corrupted)
    )
    changed = before != after
    rates = {"region": 0.04, "tier": 0.03, "phone": 0.05}
    for columns in [*combinations(rates, 1), *combinations(rates, 2)]:
        probability = math.prod(rates[column] for column in columns)
        assert_count_near(
            changed[list(columns)].all(axis=1).sum(), probability * len(before)
        )
    assert not changed.drop(columns=list(rates)).any(axis=None)
    assert set(after.tier[changed.tier]) == {"UNKNOWN"}
    assert (
        after.region[changed.region].isna().all()
        and after.phone[changed.phone].isna().all()
    )


def test_each_row_is_nulled_duplicated_or_unchanged(spark):
    clean = dimensions.synth_customers(spark, 40_000, seed=1).select(
        "customer_id", "signup_date"
    )
    corrupted = faults.inject_row_faults(
        clean, RowRandom(77, "customer_id"), 0.0075, 0.0025
    )
    row_counts = Counter(rows(corrupted))
    null_row_count = row_counts.pop((None, None))
    assert (
        row_counts.keys() <= set(rows(clean))
        and null_row_count + len(row_counts) == 40_000
    )
    assert set(row_counts.values()) == {1, 2}
    assert_count_near(null_row_count, 300)
    assert_count_near(row_counts.total() - len(row_counts), 100)


def test_mixed_format_dates_parse_to_original_values(spark, any_shop):
    result = queries.scramble_date_formats(spark, any_shop)
    key_columns = ("order_id", "order_date")
    assert rows(result, *key_columns) == rows(
        read_orders(spark, any_shop), *key_columns
    )
    assert result.where(
        F.col("order_date").isNull() != F.col("date_text").isNull()
    ).isEmpty()
    formats = {}
    for order_id, day, text in rows(result.dropna(subset=["date_text"])):
        date_format = {"/": "%m/%d/%Y", "-": "%d-%m-%Y"}.get(text[2], "%Y-%m-%d")
        assert (len(text), datetime.strptime(text, date_format).date()) == (10, day)
        assert formats.setdefault((order_id, day), date_format) == date_format
    assert_distributed(
        formats.values(), uniform_weights(["%m/%d/%Y", "%d-%m-%Y", "%Y-%m-%d"])
    )


def test_flatten_catalog_assigns_ids_by_shelf_then_category_then_position(
    spark, tmp_path
):
    kite, ball = (
        {"product_name": n, "base_price": Decimal("9.90")} for n in ("Kite", "Ball")
    )
    groups = [
        ("long", 2, [kite] * 995 + [ball]),
        ("a", 1, [kite, None, kite]),
        ("Z", 1, [ball]),
        ("null", 0, None),
        ("empty", 0, []),
    ]
    entry_type = "struct<product_name string, base_price decimal(12,2)>"
    catalog = create_small_df(
        spark, groups, f"category string, shelf_no int, entries array<{entry_type}>"
    )
    flattened = queries.flatten_catalog(
        spark, store_tables(tmp_path, catalog_groups=catalog)
    )
    products_by_id = {
        id_: fields
        for id_, *fields in rows(flattened, "product_id", "product_name", "category")
    }
    assert flattened.count() == 1000 and set(products_by_id) == {
        f"PROD-{n:03d}" for n in range(1, 1001)
    }
    assert [
        products_by_id[f"PROD-{n}"] for n in ("001", "002", "003", "004", "999", "1000")
    ] == [
        ["Ball", "Z"],
        ["Kite", "a"],
        [None, "a"],
        ["Kite", "a"],
        ["Kite", "long"],
        ["Ball", "long"],
    ]
    assert Counter(rows(flattened, "base_price")) == {
        (None,): 1,
        (Decimal("9.90"),): 999,
    }
