"""Cleaning rules for the customer, product and order exports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import MIXED_FORMATS
from tillwise.functions.numbers import round_to_money, truncate_int
from tillwise.operators import cleaning as steps
from tillwise.schemas import CUSTOMER_COLUMNS, ORDER_COLUMNS, TIERS
from tillwise.sources.workspace import materialize

# Default values for missing customer contact details.
CUSTOMER_DEFAULTS = {
    "region": "Unknown",
    "phone": "N/A",
    "email": "no-email@unknown.com",
}
DEFAULT_TIER = "Bronze"

# Sentinel that the point-of-sale systems export for an unknown price.
PRICE_SENTINEL = -999

ORDER_KEYS = ("customer_id", "product_id")
ORDER_NUMBERS = ("quantity", "unit_price", "discount")


def deduplicate_with_counts(raw_df: DataFrame) -> DataFrame:
    """Deduplicate an export, adding a ``copies`` count and a ``blank`` flag to each row.

    Rows are compared as strings after null markers are normalized. Cleaning and auditing share
    this step, so a load shuffles each export only once.
    """
    deduped_df = steps.count_duplicates(steps.normalize_nulls(raw_df))
    return deduped_df.withColumn("blank", steps.is_all_null(raw_df.columns))


def standardize_customers(df: DataFrame) -> DataFrame:
    """Parse signup dates, standardize labels and fill defaults using row-level transforms."""
    return (
        df.select(*CUSTOMER_COLUMNS)
        .transform(steps.drop_blank_rows)
        .transform(steps.parse_dates, "signup_date")
        .transform(steps.standardize_labels, ["gender", "channel", "tier"])
        .transform(steps.enforce_domain, "tier", TIERS, DEFAULT_TIER)
        .fillna(CUSTOMER_DEFAULTS)
    )


def clean_customers(raw_df: DataFrame) -> DataFrame:
    """Return one typed row per distinct, non-blank export row. Duplicate IDs may remain."""
    return standardize_customers(deduplicate_with_counts(raw_df))


def clean_products(raw_df: DataFrame) -> DataFrame:
    """Drop blank rows and cast the list price to a number. Duplicate rows are retained."""
    return (
        raw_df.transform(steps.normalize_nulls)
        .transform(steps.drop_blank_rows)
        .transform(steps.coerce_numeric, ["base_price"])
    )


def parse_orders(raw_df: DataFrame) -> DataFrame:
    """Apply ``deduplicate_with_counts`` and parse dates and numbers, without imputing values."""
    return (
        deduplicate_with_counts(raw_df)
        .transform(steps.parse_dates, "order_date", MIXED_FORMATS)
        .transform(steps.coerce_numeric, ORDER_NUMBERS)
    )


def prepare_orders_for_repair(parsed_df: DataFrame) -> DataFrame:
    """Drop blank rows from parsed orders and replace sentinel prices with null."""
    non_blank_df = parsed_df.filter(~F.col("blank")).select(*ORDER_COLUMNS)
    return steps.replace_sentinels_with_null(
        non_blank_df, "unit_price", [PRICE_SENTINEL]
    )


def add_revenue(orders: DataFrame) -> DataFrame:
    """Add ``revenue``, the amount charged after discount, regardless of order status."""
    amount = F.col("unit_price") * F.col("quantity") * (1 - F.col("discount"))
    return orders.withColumn("revenue", round_to_money(amount))


def add_calendar_parts(orders: DataFrame) -> DataFrame:
    """Add the month, quarter and year of the order date."""
    date_parts = {
        "order_month": F.month,
        "order_quarter": F.quarter,
        "order_year": F.year,
    }
    return orders.withColumns(
        {name: extract("order_date") for name, extract in date_parts.items()}
    )


def repair_orders(parsed_df: DataFrame) -> DataFrame:
    """Impute missing values in parsed orders and derive revenue. Scans ``parsed_df`` twice.

    Step order matters: the global median price includes the prices already imputed per product,
    and orders without a customer or product are dropped only after they have contributed to the
    medians.
    """
    return (
        prepare_orders_for_repair(parsed_df)
        .fillna({"discount": 0.0})
        .transform(
            steps.impute_in_two_steps,
            "unit_price",
            by="product_id",
            others=["quantity"],
        )
        .withColumn("quantity", truncate_int(F.col("quantity")))
        .dropna(subset=ORDER_KEYS)
        .transform(add_revenue)
        .transform(add_calendar_parts)
    )


def clean_orders(raw_df: DataFrame) -> DataFrame:
    """Deduplicate, parse and impute orders, dropping rows without a customer or product ID."""
    return repair_orders(materialize(parse_orders(raw_df)))
