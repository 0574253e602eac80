"""Cleaning and data quality queries for a folder of tables.

Quarantine tables are written to ``location``, or to the workspace if none is given.
"""

from pyspark.sql import DataFrame, SparkSession

from tillwise.cleaning import audit, exports, integrity, profile, quarantine
from tillwise.operators.reshape import cast_decimals_to_double, union_all
from tillwise.schemas import EXPORT_SCHEMAS
from tillwise.sources.tables import read_shop, read_table
from tillwise.sources.workspace import new_persistent_path


def clean_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate the customer export, drop blank rows, cast types and standardize labels.

    Missing regions, phones and emails get placeholders, and an unknown tier defaults to Bronze. IDs
    are not validated, so they may still be null or duplicated.
    """
    return exports.clean_customers(read_table(spark, folder, "raw_customers"))


def clean_products(spark: SparkSession, folder: str) -> DataFrame:
    """Drop blank rows from the product export and cast list prices to numbers.

    Prices that are not plain numbers become null. Duplicate rows are retained.
    """
    return exports.clean_products(read_table(spark, folder, "raw_products"))


def clean_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the order export, impute missing values with medians and derive revenue.

    One row per distinct export row with both a customer ID and a product ID. Missing prices are
    imputed with the product's median. Unparseable dates become null and the row is retained.
    """
    return exports.clean_orders(read_table(spark, folder, "raw_orders"))


def cleaning_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Report what cleaning drops and imputes in each export, with reconciled row counts.

    One row per table and metric. Removed rows are blank rows, duplicates, and orders without a
    customer or product ID.
    """
    raw_dfs = {
        name: read_table(spark, folder, f"raw_{name}") for name in EXPORT_SCHEMAS
    }
    return union_all(
        [
            audit.audit_customers(
                exports.deduplicate_with_counts(raw_dfs["customers"])
            ),
            audit.audit_products(raw_dfs["products"]),
            audit.audit_orders(exports.parse_orders(raw_dfs["orders"])),
        ]
    )


def rejected_orders(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Write the order rows that cleaning drops to a quarantine table and return it.

    One row per rejected row, unparsed, with its ``reason``. Rejected and clean orders together
    account for the whole export.
    """
    raw_df = read_table(spark, folder, "raw_orders")
    return quarantine.quarantine_orders(
        raw_df, location or new_persistent_path(spark, "quarantine")
    )


def price_repair_values(spark: SparkSession, folder: str) -> DataFrame:
    """Report each product's missing price count and the median used for imputation.

    Products with no valid price fall back to the global median, as do rows without a product,
    which are reported under a null ID.
    """
    return audit.summarize_price_imputation(read_table(spark, folder, "raw_orders"))


def raw_column_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile export columns for maximum length and missing, distinct and unparseable values.

    One row per table and column, computed before cleaning to help detect data drift.
    """
    return union_all(
        profile.profile_columns(read_table(spark, folder, f"raw_{name}"), name)
        for name in EXPORT_SCHEMAS
    )


def ingest_customer_files(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Ingest the branch customer files and return every record with its parse status.

    One row per non-empty, non-header line. Lines with malformed quoting or too many fields are
    quarantined and returned with null values; lines with too few fields are padded with nulls.
    """
    lines = read_table(spark, folder, "customer_lines")
    return quarantine.ingest_customer_lines(
        lines, location or new_persistent_path(spark, "branch-files")
    )


def order_integrity_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Count stored orders that violate key constraints or drop out of analyses, with their revenue.

    One row per check. An order is counted under every check that it fails.
    """
    return cast_decimals_to_double(
        integrity.check_order_integrity(read_shop(spark, folder))
    )


def resubmitted_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate orders that remain after cleaning because their formatting differed.

    One row per duplicated order, with its number of copies and the excess revenue that they add.
    """
    return cast_decimals_to_double(
        integrity.find_resubmitted_orders(clean_orders(spark, folder))
    )
