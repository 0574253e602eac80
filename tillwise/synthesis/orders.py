"""Generate synthetic orders with known frequent and lapsing buyers for the analyses to detect."""

import math
from datetime import date
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.draws import RowRandom
from tillwise.functions.labels import map_values
from tillwise.operators.ordering import number_rows
from tillwise.operators.reshape import union_all
from tillwise.schemas import CANCELLED, COMPLETED, DISCOUNT_TYPE, PRICE_TYPE, RETURNED
from tillwise.synthesis.dimensions import generate_numbered_rows

FIRST_ORDER_NUMBER = 10001
ORDERS_PER_CUSTOMER = 3

# Distribution parameters for synthetic orders. Each pool share applies to half of the customers.
FREQUENT_SHARE = Fraction(15, 100)
LAPSING_SHARE = Fraction(25, 100)
POOL_WEIGHTS = {"frequent": 25, "lapsing": 15, "anyone": 60}
FIRST_DAY = date(2023, 1, 1)
LAST_LAPSING_DAY = date(2023, 6, 30)
LAST_DAY = date(2024, 9, 30)
MAX_QUANTITY = 4
PRICE_SPREAD = 0.05
DISCOUNT_WEIGHTS = {0.0: 4, 0.05: 1, 0.10: 1, 0.15: 1, 0.20: 1}
STATUS_WEIGHTS = {COMPLETED: 90, RETURNED: 6, CANCELLED: 4}


class CustomerPoolIndex(NamedTuple):
    """Customers indexed by the ``seat`` column so that each pool is a contiguous index range."""

    seats: DataFrame
    pools: dict[str, range]


def build_customer_pool_index(customers_df: DataFrame, seed: int) -> CustomerPoolIndex:
    """Index the lower half of the customer IDs, then the upper half, each in random order.

    The frequent pool is a prefix of the lower half and the lapsing pool is a prefix of the upper
    half, so sampling a buyer from any pool only requires a random index.
    """
    numbered_df, num_customers = number_rows(
        customers_df.select("customer_id"), ["customer_id"]
    )
    midpoint = num_customers // 2
    halves_df = numbered_df.select(
        "customer_id", (F.col("position") > midpoint).alias("is_upper")
    )
    sort_keys = ["is_upper", RowRandom(seed, "customer_id").bits("pool"), "customer_id"]
    customer_index_df = number_rows(halves_df, sort_keys).rows.withColumnRenamed(
        "position", "seat"
    )
    pools = {
        "frequent": range(1, 1 + math.ceil(midpoint * FREQUENT_SHARE)),
        "lapsing": range(
            midpoint + 1,
            midpoint + 1 + math.ceil((num_customers - midpoint) * LAPSING_SHARE),
        ),
        "anyone": range(1, num_customers + 1),
    }
    return CustomerPoolIndex(customer_index_df.select("seat", "customer_id"), pools)


def buyer_pools(customers_df: DataFrame, seed: int) -> DataFrame:
    """Return the customers in the frequent and lapsing pools used by ``synth_orders``."""
    customer_index_df, pools = build_customer_pool_index(customers_df, seed)
    return union_all(
        customer_index_df.select(
            F.lit(name).alias("pool"),
            (F.col("seat") - pools[name].start + 1).alias("draw_no"),
            "customer_id",
        ).filter(F.col("draw_no").between(1, len(pools[name])))
        for name in ("frequent", "lapsing")
    )


def _inject_duplicates(order_number: Column, rate: float, seed: int) -> Column:
    """Give sampled rows the previous row's number, duplicating every value derived from it."""

    def is_sampled(number: Column) -> Column:
        return (number > FIRST_ORDER_NUMBER) & RowRandom(seed, number).chance(
            "repeat", rate
        )

    return F.when(
        is_sampled(order_number) & ~is_sampled(order_number - 1), order_number - 1
    ).otherwise(order_number)


def synth_orders(
    customers_df: DataFrame,
    products_df: DataFrame,
    seed: int,
    rows: int | None = None,
    repeat_rate: float = 0.0,
) -> DataFrame:
    """Generate orders for the given customers, using only products that have a list price.

    ``rows`` defaults to three orders per customer. ``repeat_rate`` is the fraction of orders
    replaced with duplicates of another row.
    """
    customer_index_df, pools = build_customer_pool_index(customers_df, seed)
    priced_df = products_df.select("product_id", "base_price").dropna()
    product_index_df, num_products = number_rows(priced_df, priced_df.columns)
    rows = ORDERS_PER_CUSTOMER * len(pools["anyone"]) if rows is None else rows
    if rows and not (pools["anyone"] and num_products):
        raise ValueError(
            "orders need at least one customer and one product with a list price"
        )
    # With a single customer the frequent pool is empty, so fall back to all customers.
    pools = {name: indices or pools["anyone"] for name, indices in pools.items()}

    draws = RowRandom(seed, "number")
    pool = F.col("pool")
    pool_start = map_values(
        pool, {name: indices.start for name, indices in pools.items()}
    )
    pool_size = map_values(
        pool, {name: len(indices) for name, indices in pools.items()}
    )
    end_date = F.when(pool == "lapsing", LAST_LAPSING_DAY).otherwise(LAST_DAY)
    price_factor = 1 + PRICE_SPREAD * (2 * draws.uniform("price") - 1)
    return (
        generate_numbered_rows(customers_df.sparkSession, FIRST_ORDER_NUMBER, rows)
        .withColumn("number", _inject_duplicates(F.col("number"), repeat_rate, seed))
        .withColumn("pool", draws.weighted("pool", POOL_WEIGHTS))
        .withColumn("seat", pool_start + draws.below("buyer", pool_size))
        .withColumn("position", 1 + draws.below("product", num_products))
        .join(customer_index_df, "seat")
        .join(product_index_df, "position")
        .select(
            F.concat(F.lit("ORD-"), "number").alias("order_id"),
            draws.day("day", FIRST_DAY, end_date).alias("order_date"),
            "customer_id",
            "product_id",
            (1 + draws.below("quantity", MAX_QUANTITY)).cast("int").alias("quantity"),
            (F.col("base_price") * price_factor).cast(PRICE_TYPE).alias("unit_price"),
            draws.weighted("discount", DISCOUNT_WEIGHTS)
            .cast(DISCOUNT_TYPE)
            .alias("discount"),
            draws.weighted("status", STATUS_WEIGHTS).alias("status"),
        )
    )
