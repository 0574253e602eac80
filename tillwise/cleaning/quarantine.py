"""Jobs that quarantine invalid input, with the rejection reason, for inspection and correction."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.cleaning.audit import rejected_orders
from tillwise.schemas import CUSTOMER_COLUMNS
from tillwise.sources.csv_lines import READABLE_PARSE_STATUSES, parse_lines
from tillwise.sources.tables import replace_table


def quarantine_orders(raw_df: DataFrame, location: str) -> DataFrame:
    """Overwrite the ``rejected_orders`` table with the rows that cleaning drops from an export."""
    return replace_table(rejected_orders(raw_df), location, "rejected_orders")


def ingest_customer_lines(lines: DataFrame, location: str) -> DataFrame:
    """Parse branch customer file lines, write them to two tables and return their union.

    Records that fit the export schema are written to ``branch_customers`` as strings.
    Malformed lines are written unchanged to ``quarantined_lines``.
    """
    parsed_df = parse_lines(lines, CUSTOMER_COLUMNS)
    is_valid = F.col("verdict").isin(*READABLE_PARSE_STATUSES)
    metadata_cols = ("file_name", "line_no", "verdict")
    valid_df = parsed_df.filter(is_valid).select(*metadata_cols, *CUSTOMER_COLUMNS)
    malformed_df = parsed_df.filter(~is_valid).select(*metadata_cols, "line")
    accepted_df = replace_table(valid_df, location, "branch_customers")
    quarantined_df = replace_table(malformed_df, location, "quarantined_lines")
    return accepted_df.unionByName(
        quarantined_df.drop("line"), allowMissingColumns=True
    )
