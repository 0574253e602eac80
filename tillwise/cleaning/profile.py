"""Column-level profiling of raw exports before cleaning."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import MIXED_FORMATS, parse_date
from tillwise.functions.numbers import parse_number
from tillwise.functions.text import null_if_missing
from tillwise.sources.tables import create_small_df

# Parsers that cleaning applies to the non-string columns.
PARSERS = {
    "signup_date": parse_date,
    "order_date": partial(parse_date, formats=MIXED_FORMATS),
    "base_price": parse_number,
    "quantity": parse_number,
    "unit_price": parse_number,
    "discount": parse_number,
}


def profile_columns(raw_df: DataFrame, table_name: str) -> DataFrame:
    """Compute each column's maximum length and its missing, distinct and unparseable counts.

    Value frequencies are counted in a single scan, so each distinct value is parsed only once.
    """
    column_name = F.col("column_name")
    value = F.col("value")
    frequency = F.col("fields")
    value_counts = (
        raw_df.unpivot([], raw_df.columns, "column_name", "value")
        .groupBy(column_name, null_if_missing(value).alias("value"))
        .agg(F.count("*").alias("fields"))
    )
    # Zero-count rows keep every column in the profile even when the export is empty.
    placeholder_rows = [(column, None, 0) for column in raw_df.columns]
    zero_counts = create_small_df(
        raw_df.sparkSession, placeholder_rows, value_counts.schema.toDDL()
    )
    typed_cols = [column for column in raw_df.columns if column in PARSERS]
    parse_failures = [
        F.when(column_name == column, PARSERS[column](value).isNull())
        for column in typed_cols
    ]
    is_unparseable = value.isNotNull() & F.coalesce(*parse_failures, F.lit(False))
    num_unparseable = F.sum(F.when(is_unparseable, frequency).otherwise(0))
    return (
        value_counts.unionByName(zero_counts)
        .groupBy(F.lit(table_name).alias("table_name"), column_name)
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(F.when(value.isNull(), frequency)).alias("missing_values"),
            F.count(value).alias("distinct_values"),
            F.max(F.length(value)).alias("max_length"),
            F.when(column_name.isin(typed_cols), num_unparseable).alias(
                "unreadable_values"
            ),
        )
    )
