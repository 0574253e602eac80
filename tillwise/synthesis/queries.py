"""Generate test tables sized to match, or derived from, a folder of source tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.draws import DEFAULT_SEED, RowRandom
from tillwise.sources.tables import (
    read_customers,
    read_orders,
    read_products,
    read_table,
)
from tillwise.synthesis import dimensions, faults, orders


def synth_customers(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate as many synthetic customers as there are in the source table.

    Only the source row count is used. All values are generated from the seed, and none are null.
    """
    return dimensions.synth_customers(
        spark, read_customers(spark, folder).count(), seed
    )


def flatten_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Flatten the nested catalog into product rows with consecutive IDs.

    Returns one row per entry, numbered from ``PROD-001`` in ``shelf_no`` order.
    """
    return dimensions.flatten_catalog(read_table(spark, folder, "catalog_groups"))


def sample_buyer_pools(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Sample the customers used as frequent and lapsing buyers in synthetic orders.

    Returns one row per sampled customer: 15% of the lower half of the IDs as frequent buyers, and
    25% of the upper half as lapsing buyers.
    """
    return orders.buyer_pools(read_customers(spark, folder), seed)


def synth_orders(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Generate an average of three synthetic orders per customer, weighted by buyer pool.

    The frequent pool places 25% of the orders. The lapsing pool places 15%, all in the first half
    of 2023, so that the churn reports have churned customers to detect.
    """
    return orders.synth_orders(
        read_customers(spark, folder), read_products(spark, folder), seed
    )


def inject_bad_values(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject null or invalid region, tier and phone values into the customer table.

    Returns one row per customer. Which values are replaced depends only on the seed and customer ID.
    """
    customers_df = read_customers(spark, folder)
    draws = RowRandom(seed, "customer_id")
    return faults.inject_bad_values(customers_df, draws, faults.CUSTOMER_FAULTS)


def scramble_date_formats(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Pair each order date with its string form in one of three formats, chosen at random.

    Returns one row per order, so that a date parser can be validated against the original date.
    """
    key_cols = ("order_id", "order_date")
    date_text = faults.format_date_randomly(
        F.col("order_date"), RowRandom(seed, *key_cols)
    )
    return read_orders(spark, folder).select(*key_cols, date_text.alias("date_text"))


def inject_row_faults(
    spark: SparkSession, folder: str, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Inject all-null and duplicate rows into the customer table.

    About three rows in 400 are nulled out, and one in 400 is duplicated.
    """
    customers_df = read_customers(spark, folder)
    draws = RowRandom(seed, "customer_id")
    rates = {
        "blank_rate": faults.BLANK_CUSTOMER_RATE,
        "repeat_rate": faults.DUPLICATE_RATE,
    }
    return faults.inject_row_faults(customers_df, draws, **rates)
