"""Product recommendations based on each customer's category affinity and product popularity.

A product's score is its number of buyers times the customer's ``lift`` for its category, which
measures that category's share of their purchases relative to all customers. The ranking within a
category is therefore the same for every customer, and the best unpurchased products must be near
the top of a bestseller list. Scoring only those positions gives the exact top k without a cross
join of customers and products.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.joins import splittable_join
from tillwise.operators.ordering import number_rows
from tillwise.orders import filter_dated_sales, with_products
from tillwise.session import get_shuffle_partitions
from tillwise.sources.workspace import materialize

# Smoothing prior for category affinity: a pseudo-count of products with the overall category mix.
_PRIOR_PRODUCTS = 2.0


def _explode_bestseller_lists(df: DataFrame) -> DataFrame:
    """Emit each row twice: for its category's bestseller ``list`` and for the overall list."""
    by_category = F.struct(F.lit(False).alias("overall"), F.col("category"))
    overall = F.struct(
        F.lit(True).alias("overall"), F.lit(None).cast("string").alias("category")
    )
    return df.withColumn("list", F.explode(F.array(by_category, overall))).drop(
        "category"
    )


def _rank_bestsellers(purchases: DataFrame) -> DataFrame:
    """Rank products by ``buyers`` within each list, numbering ``position`` across all lists."""
    buyer_counts = purchases.groupBy("category", "product_id").agg(
        F.count("*").alias("buyers")
    )
    return number_rows(
        _explode_bestseller_lists(buyer_counts),
        ["list", F.desc("buyers"), "product_id"],
    ).rows


def _compute_affinities(purchases: DataFrame, bestsellers: DataFrame) -> DataFrame:
    """Compute the ``bought`` count, ``lift`` and list position range per customer and list."""
    list_stats = bestsellers.groupBy("list").agg(
        F.min("position").alias("top"),
        F.max("position").alias("bottom"),
        (F.sum("buyers") / purchases.count()).alias("share"),
    )
    affinity = F.when(F.col("list.overall"), 0.0).otherwise(
        F.col("bought") / F.col("share")
    )
    purchase_counts = (
        _explode_bestseller_lists(purchases)
        .groupBy("customer_id", "list")
        .agg(F.count("*").alias("bought"))
    )
    return splittable_join(purchase_counts, list_stats, ["list"]).withColumn(
        "lift", _PRIOR_PRODUCTS + affinity
    )


def _generate_candidates(purchases: DataFrame, k: int) -> DataFrame:
    """Return scored candidates that include each customer's top ``k`` unpurchased products.

    A list's first ``bought + k`` positions contain at least ``k`` unpurchased products, so the
    score at that depth is a lower bound for the customer's top ``k`` across all lists.
    """
    bestsellers = _rank_bestsellers(purchases)
    ranked_products = bestsellers.drop("list")
    depth = F.col("top") + F.col("bought") + k - 1
    score = F.col("buyers") * F.col("lift")
    lower_bound = F.when(depth <= F.col("bottom"), score).otherwise(0.0)
    return (
        _compute_affinities(purchases, bestsellers)
        .withColumn("position", F.least(depth, "bottom"))
        .join(ranked_products, "position")
        .repartition(get_shuffle_partitions(purchases.sparkSession), "customer_id")
        .withColumn(
            "to_beat", F.max(lower_bound).over(Window.partitionBy("customer_id"))
        )
        .withColumn("position", F.explode(F.sequence("top", "position")))
        .drop("product_id", "buyers")
        .join(ranked_products, "position")
        .filter(score >= F.col("to_beat"))
        .select("customer_id", "product_id", score.alias("score"))
    )


def recommend(
    orders: DataFrame, products: DataFrame, cutoff: date, k: int = 10
) -> DataFrame:
    """Return each buyer's top ``k`` unpurchased products, with their rank in ``place``."""
    history = filter_dated_sales(orders).filter(F.col("order_date") < cutoff)
    pairs = history.select("customer_id", "product_id").distinct()
    purchases = materialize(with_products(pairs, products, "category"))
    rank_window = Window.partitionBy("customer_id").orderBy(
        F.desc("score"), "product_id"
    )
    return (
        _generate_candidates(purchases, k)
        .groupBy("customer_id", "product_id")
        .agg(F.max("score").alias("score"))
        .join(purchases, ["customer_id", "product_id"], "anti")
        .select(
            "customer_id", F.row_number().over(rank_window).alias("place"), "product_id"
        )
        .filter(F.col("place") <= k)
    )
