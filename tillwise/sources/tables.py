"""Read and write Parquet tables stored in a folder as ``<name>.parquet``."""

from collections.abc import Iterable, Mapping, Sequence
from pathlib import PurePosixPath
from typing import Any, NamedTuple
from urllib.parse import quote, unquote, urlsplit

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwise.sources import files


class Shop(NamedTuple):
    """The orders fact table and its two dimension tables. IDs are unique in each dimension."""

    orders: DataFrame
    customers: DataFrame
    products: DataFrame


def table_path(folder: str, name: str) -> str:
    """Return a table's path, which may be a single file or a folder of files."""
    return f"{folder}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read the named table from a folder."""
    return spark.read.parquet(table_path(folder, name))


def read_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Read the orders table: one row per single-product order."""
    return read_table(spark, folder, "shop_orders")


def read_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Read the customers table: one row per account."""
    return read_table(spark, folder, "shop_customers")


def read_products(spark: SparkSession, folder: str) -> DataFrame:
    """Read the products table: one row per product."""
    return read_table(spark, folder, "shop_products")


def read_shop(spark: SparkSession, folder: str) -> Shop:
    """Read the orders, customers and products tables."""
    return Shop(
        read_orders(spark, folder),
        read_customers(spark, folder),
        read_products(spark, folder),
    )


def write_parquet(
    df: DataFrame, path: str, options: Mapping[str, Any] | None = None
) -> None:
    """Write a DataFrame as Parquet, overwriting any table at the path."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.options(**(options or {})).parquet(path, mode="overwrite")


def replace_table(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Overwrite the named table in a folder and read it back."""
    path = table_path(folder, name)
    write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Return whether the path has the ``_SUCCESS`` marker of a completed ``write_parquet``."""
    return files.exists(spark, f"{path}/_SUCCESS")


def check_not_overwriting_input(df: DataFrame, path: str) -> None:
    """Raise ``ValueError`` if writing to the path would overwrite an input file of ``df``."""
    target = urlsplit(quote(files.qualify_path(df.sparkSession, path), safe=":/@"))
    for source in map(urlsplit, df.inputFiles()):
        is_under_target = PurePosixPath(unquote(source.path)).is_relative_to(
            unquote(target.path)
        )
        if is_under_target and (source.scheme, source.netloc) == (
            target.scheme,
            target.netloc,
        ):
            raise ValueError(
                f"{path} is an input of this job; give it a location of its own"
            )


def write_if_incomplete(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` unless an earlier write to the path completed, then return the stored table."""
    if not is_complete(df.sparkSession, path):
        write_parquet(df, path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select the schema's columns in order and cast them to its types."""
    return df.select(schema.names).to(schema)


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that lets the optimizer eliminate joins and unions with it."""
    return spark.range(1).limit(0).select().to(schema)


def create_small_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], ddl: str
) -> DataFrame:
    """Create a DataFrame from a few rows, using Arrow to avoid starting a Python worker."""
    schema = StructType.fromDDL(ddl)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(schema)), schema
    )
