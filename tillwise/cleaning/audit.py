"""Audit reports on the rows that cleaning drops and the values that it imputes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.cleaning import exports
from tillwise.functions.labels import classify
from tillwise.operators.cleaning import is_all_null, normalize_nulls
from tillwise.operators.medians import medians_from_counts, value_counts
from tillwise.operators.reshape import aggregate_metrics, repeat_rows
from tillwise.sources.workspace import materialize


def _row_count_aggregates(kept: Column) -> dict[str, Column]:
    is_blank, copies = F.col("blank"), F.col("copies")
    return {
        "raw_rows": F.sum(copies),
        "blank_rows": F.sum(F.when(is_blank, copies)),
        "duplicate_rows": F.sum(F.when(~is_blank, copies - 1)),
        "clean_rows": F.count_if(kept),
        "removed_rows": F.sum(copies) - F.count_if(kept),
    }


def audit_customers(deduped_df: DataFrame) -> DataFrame:
    """Reconcile customer export row counts from the output of ``deduplicate_with_counts``."""
    return aggregate_metrics(
        deduped_df, "customers", _row_count_aggregates(kept=~F.col("blank"))
    )


def audit_products(raw_df: DataFrame) -> DataFrame:
    """Reconcile row counts for the product export, which is not deduplicated."""
    flagged_df = normalize_nulls(raw_df).withColumns(
        {"blank": is_all_null(raw_df.columns), "copies": F.lit(1)}
    )
    return aggregate_metrics(
        flagged_df, "products", _row_count_aggregates(kept=~F.col("blank"))
    )


def audit_orders(parsed_df: DataFrame) -> DataFrame:
    """Reconcile row counts and count data quality issues in the output of ``parse_orders``."""
    is_non_blank = ~F.col("blank")
    has_customer, has_product = (F.col(key).isNotNull() for key in exports.ORDER_KEYS)
    issue_counts = {
        "sentinel_prices": F.count_if(F.col("unit_price") == exports.PRICE_SENTINEL),
        "null_quantities": F.count_if(is_non_blank & F.col("quantity").isNull()),
        "missing_customer": F.count_if(is_non_blank & ~has_customer),
        "missing_product": F.count_if(has_customer & ~has_product),
    }
    return aggregate_metrics(
        parsed_df,
        "orders",
        _row_count_aggregates(kept=has_customer & has_product) | issue_counts,
    )


def rejected_orders(raw_df: DataFrame) -> DataFrame:
    """Return every order row that cleaning drops, unparsed, with its rejection ``reason``."""
    is_blank = F.col("blank")
    rejection_reason = classify(
        {
            "blank": is_blank,
            "no_customer": F.col("customer_id").isNull(),
            "no_product": F.col("product_id").isNull(),
        }
    )
    first_occurrence = F.struct(
        rejection_reason.alias("reason"), F.lit(1).alias("times")
    )
    duplicates = F.struct(
        F.when(is_blank, "blank").otherwise("duplicate").alias("reason"),
        (F.col("copies") - 1).alias("times"),
    )
    return (
        exports.deduplicate_with_counts(raw_df)
        .select(*raw_df.columns, F.inline(F.array(first_occurrence, duplicates)))
        .filter(F.col("reason").isNotNull())
        .transform(repeat_rows, "times")
    )


def summarize_price_imputation(raw_df: DataFrame) -> DataFrame:
    """Return each product's missing price count and the ``fill_price`` used for imputation."""
    orders = exports.prepare_orders_for_repair(exports.parse_orders(raw_df))
    price_counts = materialize(value_counts(orders, "unit_price", by="product_id"))
    has_price = F.col("value").isNotNull()
    row_count = F.col("rows")
    product_stats = materialize(
        price_counts.groupBy("product_id")
        .agg(
            F.sum(F.when(has_price, row_count).otherwise(0)).alias("usable_prices"),
            F.sum(F.when(has_price, 0).otherwise(row_count)).alias("missing_prices"),
        )
        .join(medians_from_counts(price_counts, "product_id"), "product_id", "left")
        .withColumnRenamed("median", "median_price")
    )
    imputed_counts = price_counts.select("value", row_count).union(
        product_stats.select("median_price", "missing_prices")
    )
    global_median = medians_from_counts(
        imputed_counts.withColumn("scope", F.lit("all")), "scope"
    ).select("median")
    return product_stats.withColumn(
        "fill_price", F.coalesce("median_price", global_median.scalar())
    )
