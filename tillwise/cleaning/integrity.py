"""Key integrity checks on stored tables. Analyses rely on keys that cleaning does not enforce."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.operators.cleaning import count_duplicates
from tillwise.operators.reshape import repeat_rows, union_all
from tillwise.orders import sum_columns
from tillwise.schemas import COMPLETED, ORDERS_SCHEMA, STATUSES
from tillwise.sources.tables import Shop
from tillwise.sources.workspace import materialize


def _summarize_failures(df: DataFrame, checks: Mapping[str, Column]) -> DataFrame:
    """Sum ``orders`` and ``revenue`` over the rows that fail each check."""

    def sum_if(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0))

    results = [
        F.struct(
            F.lit(name).alias("check_name"),
            sum_if("orders", is_failure).alias("failed_rows"),
            sum_if("revenue", is_failure).alias("completed_revenue"),
        )
        for name, is_failure in checks.items()
    ]
    return df.agg(F.array(*results).alias("checks")).select(F.inline("checks"))


def check_order_integrity(shop: Shop) -> DataFrame:
    """Return the number of failing orders and their completed revenue for each integrity check.

    Checks that need a shuffle pre-aggregate the orders by the key being checked.
    """
    status = F.col("status")
    order_id = F.col("order_id")
    orders = shop.orders.withColumns(
        {"orders": F.lit(1), "revenue": F.when(status == COMPLETED, F.col("revenue"))}
    )
    match_flag = F.lit(True).alias("known")
    is_unmatched = F.col("known").isNull()

    def aggregate_by(*keys: str) -> DataFrame:
        return orders.groupBy(*keys).agg(*sum_columns("orders", "revenue"))

    row_failures = _summarize_failures(
        orders.join(
            shop.products.select("product_id", match_flag), "product_id", "left"
        ),
        {
            "null_order_id": order_id.isNull(),
            "undated": F.col("order_date").isNull(),
            "unknown_product": is_unmatched,
            "unknown_status": status.isNull() | ~status.isin(*STATUSES),
            "bad_quantity": F.col("quantity") <= 0,
        },
    )
    customers = shop.customers.select("customer_id", "signup_date", match_flag)
    customer_failures = _summarize_failures(
        aggregate_by("customer_id", "order_date").join(
            customers, "customer_id", "left"
        ),
        {
            "unknown_customer": is_unmatched,
            "before_signup": F.col("order_date") < F.col("signup_date"),
        },
    )
    uniqueness_failures = _summarize_failures(
        aggregate_by("order_id").filter(order_id.isNotNull()),
        {"repeated_order_id": F.col("orders") > 1},
    )
    return union_all([row_failures, customer_failures, uniqueness_failures])


def find_resubmitted_orders(orders: DataFrame) -> DataFrame:
    """Find duplicate orders and the excess revenue that they add.

    Cleaning deduplicates on raw strings, so it misses orders resubmitted with a different date or
    price format. Rows with a null order ID are excluded because they may match by coincidence.
    """
    copies = F.col("copies")
    order_counts = count_duplicates(
        orders.select(ORDERS_SCHEMA.names).dropna(subset=["order_id"])
    )
    return order_counts.filter(copies > 1).withColumn(
        "surplus_revenue", (copies - 1) * F.col("revenue")
    )


def split_by_unique_key(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split a DataFrame into one row per non-null key and all remaining rows.

    The minimum row in sort order is retained for each key, so the result is deterministic.
    """
    min_row = F.min(F.struct(*df.columns)).alias("kept")
    deduped_df = materialize(
        df.dropna(subset=[key]).groupBy(key).agg(min_row).select("kept.*")
    )
    # Subtract on all columns to spread a heavily skewed key across many tasks.
    signed_df = df.withColumn("surplus", F.lit(1)).union(
        deduped_df.withColumn("surplus", F.lit(-1))
    )
    return deduped_df, repeat_rows(
        signed_df.groupBy(df.columns).agg(*sum_columns("surplus")), "surplus"
    )
