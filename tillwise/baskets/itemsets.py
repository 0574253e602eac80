"""Frequent itemset mining over customer baskets, with no limit on itemset size.

Each iteration extends the itemsets by one product. It operates on projected baskets: rows with a
frequent ``prefix``, a ``tail`` of later-sorting products that can still extend it, and the number
of ``customers`` with that projection. Identical projections are merged, as in an FP-tree, but
remain ordinary rows that Spark can shuffle and spill, whereas FP-growth holds a popular product's
entire conditional tree in one task's memory.
"""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import percent
from tillwise.operators.joins import splittable_join
from tillwise.operators.reshape import union_all
from tillwise.orders import completed, sum_columns
from tillwise.session import get_shuffle_partitions
from tillwise.sources.workspace import materialize


def _merged(projections: DataFrame) -> DataFrame:
    extendable = projections.filter(F.size("tail") >= 2)
    merged = extendable.groupBy("prefix", "tail").agg(*sum_columns("customers"))
    return materialize(
        merged.repartition(get_shuffle_partitions(merged.sparkSession), "tail")
    )


def _expand_prefixes(projections: DataFrame) -> DataFrame:
    """Extend the prefix with each tail product but the last; later products form the new tail."""
    tail = F.col("tail")
    heads = F.posexplode(F.slice(tail, 1, F.size(tail) - 1)).alias("index", "head")
    return projections.select("*", heads).select(
        F.array_append("prefix", F.col("head")).alias("prefix"),
        F.slice(tail, F.col("index") + 2, F.size(tail)).alias("tail"),
        "customers",
    )


def _find_frequent_extensions(
    projections: DataFrame, min_support_count: int
) -> DataFrame:
    return materialize(
        projections.select("prefix", F.explode("tail").alias("product_id"), "customers")
        .groupBy("prefix", "product_id")
        .agg(*sum_columns("customers"))
        .filter(F.col("customers") >= min_support_count)
    )


def find_frequent_itemsets(
    orders: DataFrame, min_share: Fraction = Fraction(1, 200), min_customers: int = 5
) -> DataFrame:
    """Return all itemsets of two or more products that meet the minimum support.

    A basket is a customer's entire purchase history, pruned to individually frequent products.
    The number of such products is at most ``1 / min_share`` times the mean basket size, regardless
    of how much any one account buys.
    """
    purchases = materialize(
        completed(orders).select("customer_id", "product_id").distinct()
    )
    buyer_count = purchases.select("customer_id").distinct().count()
    min_support_count = max(min_customers, math.ceil(buyer_count * min_share))
    frequent_items = materialize(
        purchases.groupBy("product_id")
        .count()
        .filter(F.col("count") >= min_support_count)
    )
    projections = (
        purchases.join(frequent_items, "product_id", "semi")
        .groupBy("customer_id")
        .agg(F.sort_array(F.collect_list("product_id")).alias("tail"))
        .withColumns({"prefix": F.array().cast("array<string>"), "customers": F.lit(1)})
    )
    itemset_levels = []
    while not itemset_levels or not itemset_levels[-1].isEmpty():
        expanded = _expand_prefixes(_merged(projections))
        itemset_levels.append(_find_frequent_extensions(expanded, min_support_count))
        extensions = (
            itemset_levels[-1]
            .groupBy("prefix")
            .agg(F.collect_list("product_id").alias("allowed"))
        )
        projections = splittable_join(expanded, extensions, ["prefix"]).withColumn(
            "tail", F.array_intersect("tail", "allowed")
        )
    return union_all(itemset_levels).select(
        F.array_append("prefix", F.col("product_id")).alias("product_ids"),
        (F.size("prefix") + 1).alias("set_size"),
        F.col("customers").alias("customer_count"),
        percent(F.col("customers"), F.lit(buyer_count)).alias("support_pct"),
    )
