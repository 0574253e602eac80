"""Find product pairs that multiple customers have each bought on a single day.

A shared walk-in account buys most of the catalog every day, so enumerating each day's pairs would
be quadratic. Four optimizations handle this skew while keeping the result exact:

* Purchase dates are packed into 64-bit masks per customer and product. Two products were bought
  together if their masks overlap, so one bitwise AND covers 64 days.
* A reported pair needs two customers, so it is still found if one of them is excluded from pair
  generation and counted by a mask lookup instead. The largest account thus generates no pairs.
* For the same reason, other skewed accounts generate pairs only from products bought by at least
  two skewed accounts.
* The remaining self-join is partitioned into tiles of bounded size, distributed across tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.numbers import percent, single_bit_mask
from tillwise.operators.joins import splittable_join
from tillwise.orders import filter_dated_sales
from tillwise.session import get_shuffle_partitions
from tillwise.sources.workspace import materialize

PRODUCTS_PER_TILE = 128

_PERIOD_KEYS = ["customer_id", "period"]
_TILE_KEYS = [*_PERIOD_KEYS, "low_block", "high_block"]


def _build_day_masks(orders: DataFrame) -> DataFrame:
    """Build a bitmask of purchase days for each customer, product and 64-day period."""
    epoch_day = F.unix_date("order_date")
    return (
        filter_dated_sales(orders)
        .groupBy(
            "customer_id", F.shiftright(epoch_day, 6).alias("period"), "product_id"
        )
        .agg(F.bit_or(single_bit_mask(F.pmod(epoch_day, 64))).alias("days"))
    )


def _masks_overlap(mask_a: Column, mask_b: Column) -> Column:
    return mask_a.bitwiseAND(mask_b) != 0


def _find_skewed_periods(masks: DataFrame, products_per_tile: int) -> DataFrame:
    block_count = F.ceil(F.count("*") / products_per_tile).alias("blocks")
    return materialize(
        masks.groupBy(*_PERIOD_KEYS).agg(block_count).filter(F.col("blocks") > 1)
    )


def _replicate_to_tiles(masks: DataFrame, skewed_periods: DataFrame) -> DataFrame:
    """Hash a period's products into blocks and replicate each row to every tile of its ``block``.

    A non-skewed period has a single block and a single tile.
    """
    block_count = F.coalesce("blocks", F.lit(1))
    return (
        masks.join(skewed_periods, _PERIOD_KEYS, "left")
        .withColumn("block", F.pmod(F.xxhash64("product_id"), block_count))
        .withColumn("partner", F.explode(F.sequence(F.lit(0), block_count - 1)))
        .withColumn("low_block", F.least("block", "partner"))
        .withColumn("high_block", F.greatest("block", "partner"))
        .repartition(get_shuffle_partitions(masks.sparkSession), *_TILE_KEYS)
    )


def _count_customers_per_pair(tiled_masks: DataFrame) -> DataFrame:
    product_a = F.col("a.product_id")
    product_b = F.col("b.product_id")
    return (
        tiled_masks.alias("a")
        .join(tiled_masks.alias("b"), _TILE_KEYS)
        .filter("a.block <> b.block OR low_block = high_block")
        .filter(
            _masks_overlap(F.col("a.days"), F.col("b.days")) & (product_a < product_b)
        )
        .groupBy(product_a.alias("product_a"), product_b.alias("product_b"))
        .agg(F.count_distinct("customer_id").alias("pair_customers"))
    )


def find_copurchased_pairs(
    orders: DataFrame, products_per_tile: int = PRODUCTS_PER_TILE
) -> DataFrame:
    """Return all product pairs that at least two customers each bought on a single day.

    ``attach_pct`` is that customer count as a percentage of the less popular product's buyers.
    """
    masks = materialize(_build_day_masks(orders))
    skewed_periods = _find_skewed_periods(masks, products_per_tile)
    skewed_accounts = skewed_periods.groupBy("customer_id").agg(
        F.sum(F.col("blocks") ** 2).alias("tiles")
    )
    (largest_account_id,) = skewed_accounts.agg(
        F.max_by("customer_id", "tiles")
    ).first()
    customer_id = F.col("customer_id")
    is_skewed = F.col("tiles").isNotNull()
    flagged_masks = masks.join(materialize(skewed_accounts), "customer_id", "left")

    sole_buyer = F.when(
        F.min(customer_id) == F.max(customer_id), F.min(customer_id)
    ).alias("sole_crowded_buyer")
    product_stats = materialize(
        masks.groupBy("product_id")
        .agg(F.count_distinct(customer_id).alias("buyers"))
        .filter(F.col("buyers") >= 2)
        .join(
            flagged_masks.filter(is_skewed).groupBy("product_id").agg(sole_buyer),
            "product_id",
            "left",
        )
    )
    candidate_masks = flagged_masks.join(product_stats, "product_id")
    is_lookup_only = customer_id.eqNullSafe(
        largest_account_id
    ) | customer_id.eqNullSafe(F.col("sole_crowded_buyer"))
    join_input = candidate_masks.filter(~is_lookup_only).select(masks.columns)
    skewed_masks = materialize(
        candidate_masks.filter(is_skewed)
        .groupBy(customer_id, "product_id")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("period", "days"))).alias("days")
        )
    )

    def join_skewed_masks(pairs: DataFrame, side: str) -> DataFrame:
        lookup = skewed_masks.toDF("spared", f"product_{side}", f"days_{side}")
        return splittable_join(pairs, lookup, ["spared", f"product_{side}"], "left")

    lookup_account_bought_pair = F.exists(
        F.map_entries("days_a"),
        lambda entry: _masks_overlap(
            entry["value"], F.try_element_at("days_b", entry["key"])
        ),
    )
    customer_count = F.col("pair_customers")
    return (
        _count_customers_per_pair(
            _replicate_to_tiles(
                join_input, _find_skewed_periods(join_input, products_per_tile)
            )
        )
        .join(product_stats.toDF("product_a", "buyers_a", "sole_a"), "product_a")
        .join(product_stats.toDF("product_b", "buyers_b", "sole_b"), "product_b")
        .withColumn("spared", F.coalesce("sole_a", "sole_b", F.lit(largest_account_id)))
        .transform(join_skewed_masks, "a")
        .transform(join_skewed_masks, "b")
        .withColumn(
            "pair_customers",
            customer_count + F.when(lookup_account_bought_pair, 1).otherwise(0),
        )
        .filter(customer_count >= 2)
        .select("product_a", "product_b", customer_count, "buyers_a", "buyers_b")
        .withColumn(
            "attach_pct", percent(customer_count, F.least("buyers_a", "buyers_b"))
        )
    )
