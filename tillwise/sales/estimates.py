"""Sketch-based approximations of aggregates that would otherwise need a full-table shuffle."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import month_label
from tillwise.functions.labels import map_values
from tillwise.orders import completed, filter_dated_sales, sum_columns, with_products
from tillwise.sources.tables import replace_table

# 2**14 registers per sketch give a standard error of about 0.8%.
_SKETCH_BITS = 14

# Grain names, keyed by the grouping id over (category, month).
_GRAINS = {0: "category_month", 1: "category", 2: "month", 3: "all"}

PRICE_PERCENTILES = {"p05": 0.05, "p50": 0.5, "p95": 0.95}


def write_buyer_sketches(
    orders: DataFrame, products: DataFrame, location: str
) -> DataFrame:
    """Overwrite the ``buyer_sketches`` table with one HyperLogLog sketch per category and month."""
    sketches = (
        with_products(filter_dated_sales(orders), products, "category")
        .groupBy("category", F.trunc("order_date", "month").alias("sales_month"))
        .agg(
            F.count("*").alias("total_orders"),
            F.hll_sketch_agg("customer_id", _SKETCH_BITS).alias("buyers"),
        )
        .withColumn("sales_month", month_label("sales_month"))
    )
    return replace_table(sketches, location, "buyer_sketches")


def estimate_buyers_by_grain(sketches: DataFrame) -> DataFrame:
    """Estimate distinct buyers per category, month, both and overall, using only the sketches."""
    # An unmerged sketch's estimate depends on insertion order. Merging the sketch with itself
    # makes the estimate depend only on the set of buyers.
    merged_sketch = F.hll_union("buyers", "buyers")
    return (
        sketches.cube("category", "sales_month")
        .agg(
            F.grouping_id().cast("int").alias("grain"),
            *sum_columns("total_orders"),
            F.hll_union_agg("buyers").alias("buyers"),
        )
        .select(
            map_values(F.col("grain"), _GRAINS).alias("grain"),
            "category",
            "sales_month",
            "total_orders",
            F.hll_sketch_estimate(merged_sketch).alias("approx_customers"),
        )
    )


def price_percentiles(
    orders: DataFrame,
    percentiles: Mapping[str, float] = PRICE_PERCENTILES,
    accuracy: int = 500,
) -> DataFrame:
    """Return approximate unit price percentiles per product and overall (null ``product_id``).

    Each estimate is an observed price with a relative rank error of at most ``1 / accuracy``.
    """
    price = F.col("unit_price").cast("double")
    estimates = F.percentile_approx(price, list(percentiles.values()), accuracy)
    aggregates = (F.count("*").alias("price_count"), estimates.alias("prices"))
    # A rollup would save a scan, but double the rows that have to be sorted by product.
    return (
        orders.groupBy("product_id")
        .agg(*aggregates)
        .unionByName(orders.agg(*aggregates), allowMissingColumns=True)
        .filter(F.col("price_count") > 0)
        .withColumns(
            {name: F.get("prices", index) for index, name in enumerate(percentiles)}
        )
        .drop("prices")
    )


def find_heavy_hitters(orders: DataFrame, min_support: float = 0.002) -> DataFrame:
    """Return the customers and products whose share of sales is at least ``min_support``.

    A frequent-items sketch yields candidates that include every heavy hitter. A second scan counts
    only those candidates, so the long tail of ids is never shuffled.
    """
    entity_types = ["customer", "product"]
    ids = completed(orders).select(
        *(F.col(f"{entity}_id").alias(entity) for entity in entity_types)
    )
    candidates = (
        ids.freqItems(entity_types, support=min_support / 2)
        .toDF(*entity_types)
        .unpivot([], entity_types, "kind", "ids")
        .select("kind", F.explode("ids").alias("id_value"))
    )
    # Safe to broadcast: there are at most 2 / min_support candidates per entity type.
    return (
        ids.unpivot([], entity_types, "kind", "id_value")
        .join(F.broadcast(candidates), ["kind", "id_value"], "semi")
        .groupBy("kind", "id_value")
        .agg(F.count("*").alias("approx_orders"))
        .filter(
            F.col("approx_orders")
            >= F.floor(ids.agg(F.count("*")).scalar() * min_support)
        )
    )
