"""Shop tables in the Spark catalog, where SQL users and BI tools can query them by name."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwise.session import run_concurrently
from tillwise.sources.tables import Shop
from tillwise.sources.verification import verified_counts


def save_shop(shop: Shop, database: str) -> DataFrame:
    """Overwrite ``orders``, ``customers`` and ``products``; return their verified row counts."""
    spark = shop.orders.sparkSession
    tables = shop._asdict()
    spark.sql("CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name)", {"name": database})

    def save_and_count(name: str) -> int:
        tables[name].write.saveAsTable(f"{database}.{name}", mode="overwrite")
        return spark.table(f"{database}.{name}").count()

    actual_counts = run_concurrently(
        spark, {name: partial(save_and_count, name) for name in tables}
    )
    return verified_counts(
        spark, {name: df.count() for name, df in tables.items()}, actual_counts
    )


def read_saved_shop(spark: SparkSession, database: str) -> Shop:
    """Read the orders, customers and products tables from a catalog database."""
    return Shop(*(spark.table(f"{database}.{name}") for name in Shop._fields))
