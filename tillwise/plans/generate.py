"""Generate synthetic exports of any size, with injected faults, for testing the load."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.functions.draws import RowRandom
from tillwise.functions.numbers import parse_number
from tillwise.operators.cleaning import is_all_null
from tillwise.operators.reshape import aggregate_metrics, union_all
from tillwise.plans.load import export_path
from tillwise.schemas import CUSTOMER_COLUMNS, EXPORT_SCHEMAS, ORDER_COLUMNS
from tillwise.session import run_concurrently
from tillwise.sources.csv_files import read_csv, write_csv
from tillwise.synthesis import faults
from tillwise.synthesis.dimensions import flatten_catalog, synth_customers
from tillwise.synthesis.orders import synth_orders


def _inject_customer_faults(customers: DataFrame, seed: int) -> DataFrame:
    rng = RowRandom(seed, "customer_id")
    corrupted = faults.inject_bad_values(customers, rng, faults.CUSTOMER_FAULTS)
    return faults.inject_row_faults(
        corrupted, rng, blank_rate=faults.BLANK_CUSTOMER_RATE
    )


def _inject_order_faults(orders: DataFrame, seed: int) -> DataFrame:
    rng = RowRandom(seed, "order_id")
    return (
        orders.withColumn(
            "order_date", faults.format_date_randomly(F.col("order_date"), rng)
        )
        .transform(faults.inject_bad_values, rng, faults.ORDER_FAULTS)
        .transform(faults.inject_row_faults, rng, blank_rate=faults.BLANK_ORDER_RATE)
    )


def generate_exports(
    catalog: DataFrame, num_customers: int, seed: int, output: str
) -> None:
    """Overwrite the three exports with synthetic customers, their orders and catalog products."""
    spark = catalog.sparkSession
    customers = synth_customers(spark, num_customers, seed)
    products = flatten_catalog(catalog)
    orders = synth_orders(customers, products, seed, repeat_rate=faults.DUPLICATE_RATE)
    tables = {
        "customers": _inject_customer_faults(customers, seed),
        "products": products,
        "orders": _inject_order_faults(orders, seed),
    }
    write_tasks = {
        n: partial(write_csv, df, export_path(output, n)) for n, df in tables.items()
    }
    run_concurrently(spark, write_tasks)


def count_faults(spark: SparkSession, folder: str) -> DataFrame:
    """Count rows and faults in generated exports. Blank rows count toward no other fault."""
    is_blank_customer = is_all_null(CUSTOMER_COLUMNS)
    is_blank_order = is_all_null(ORDER_COLUMNS)

    def count_nulls(column: str, is_blank: Column) -> Column:
        return F.count_if(F.col(column).isNull() & ~is_blank)

    sentinel = faults.ORDER_FAULTS["unit_price"].value
    metrics_by_table = {
        "customers": {
            "empty_region": count_nulls("region", is_blank_customer),
            "unknown_tier": F.count_if(
                F.col("tier") == faults.CUSTOMER_FAULTS["tier"].value
            ),
            "empty_phone": count_nulls("phone", is_blank_customer),
            "blank": F.count_if(is_blank_customer),
        },
        "products": {},
        "orders": {
            "sentinel_price": F.count_if(parse_number(F.col("unit_price")) == sentinel),
            "empty_quantity": count_nulls("quantity", is_blank_order),
            "empty_customer": count_nulls("customer_id", is_blank_order),
            "blank": F.count_if(is_blank_order),
            "month_first": F.count_if(F.col("order_date").like("__/__/____")),
            "day_first": F.count_if(F.col("order_date").like("__-__-____")),
        },
    }
    exports = {
        name: read_csv(spark, export_path(folder, name), EXPORT_SCHEMAS[name])
        for name in metrics_by_table
    }
    metric_dfs = [
        aggregate_metrics(exports[n], n, {"rows": F.count("*"), **metrics})
        for n, metrics in metrics_by_table.items()
    ]
    # Run the distinct count separately to avoid shuffling every other count with each id.
    duplicate_metrics = {"repeat": F.count("order_id") - F.count_distinct("order_id")}
    return union_all(
        [*metric_dfs, aggregate_metrics(exports["orders"], "orders", duplicate_metrics)]
    )
