"""Market basket queries over a folder of tables."""

from pyspark.sql import DataFrame, SparkSession

from tillwise.baskets import itemsets, pairs
from tillwise.sources.tables import read_orders
from tillwise.sources.workspace import materialize_job


def products_bought_together(spark: SparkSession, folder: str) -> DataFrame:
    """Find product pairs bought on the same day, for bundling and cross-selling.

    Returns one row per pair that at least two customers have each bought on a single day, with each
    product's buyer count and the attach rate among buyers of the less popular product.
    """
    return materialize_job(
        spark, lambda: pairs.find_copurchased_pairs(read_orders(spark, folder))
    )


def frequent_product_sets(spark: SparkSession, folder: str) -> DataFrame:
    """Find frequent itemsets bought by at least 0.5% of buyers, with a minimum of five buyers.

    Returns one row per itemset of two or more products. A customer's basket is their entire
    purchase history.
    """
    orders = read_orders(spark, folder)
    return materialize_job(spark, lambda: itemsets.find_frequent_itemsets(orders))
