"""Round trips that write a folder's tables to another storage format and read them back."""

from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources.csv_files import read_csv, write_csv
from tillwise.sources.tables import read_customers, read_shop
from tillwise.sources.workspace import new_persistent_path


def csv_round_trip(
    spark: SparkSession, folder: str, location: str | None = None
) -> DataFrame:
    """Export the customers to CSV and read them back.

    Quotes, line breaks and padding are preserved. The only change is that empty strings become null.
    """
    location = location or new_persistent_path(spark, "export")
    customers = read_customers(spark, folder)
    path = f"{location}/customers.csv"
    write_csv(customers, path)
    return read_csv(spark, path, customers.schema)
