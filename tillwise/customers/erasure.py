"""PII erasure for closed accounts that preserves their sales records.

Erasure is applied before writing, and each output table replaces any previous copy, so the output
location never contains stale files. The input tables are not modified.
"""

import logging
from collections.abc import Callable, Mapping
from functools import partial, reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.feeds.changes import CUSTOMER_CHANGES, is_deletion, get_latest_changes
from tillwise.operators.cleaning import is_all_null
from tillwise.schemas import CUSTOMER_COLUMNS
from tillwise.session import run_concurrently
from tillwise.sources.tables import (
    check_not_overwriting_input,
    replace_table,
    create_small_df,
    table_path,
)
from tillwise.sources.workspace import job_scope, materialize

log = logging.getLogger(__name__)

ERASED = "ERASED"
PII_COLUMNS = CUSTOMER_COLUMNS[1:]

_REPORT_SCHEMA = """table_name string, rows_before bigint, closed_rows bigint, rows_after bigint,
             ids_after bigint, filled_fields bigint, revenue_after double"""


class ErasureError(RuntimeError):
    """Raised when an output table retains PII or fails row count or revenue reconciliation."""


def _drop_closed_accounts(rows: DataFrame) -> DataFrame:
    return rows.filter(~F.col("is_closed"))


def _blank(rows: DataFrame) -> DataFrame:
    return rows.withColumns(
        {c: F.when(~F.col("is_closed"), F.col(c)) for c in PII_COLUMNS}
    )


def _anonymize(rows: DataFrame) -> DataFrame:
    masked_id = F.when(F.col("is_closed"), ERASED).otherwise(F.col("customer_id"))
    return rows.withColumn("customer_id", masked_id)


# Maps each table to the transformation applied to its closed-account rows.
ERASURE_STRATEGIES: Mapping[str, Callable[[DataFrame], DataFrame]] = {
    "shop_customers": _drop_closed_accounts,
    "customer_feed": _blank,
    "shop_orders": _anonymize,
    "order_feed": _anonymize,
    "campaign_contacts": _drop_closed_accounts,
}


def find_closed_accounts(customer_feed: DataFrame) -> DataFrame:
    """Return the customer IDs whose latest change is a deletion, excluding reopened accounts."""
    changes = customer_feed.select("customer_id", *CUSTOMER_CHANGES.version, "op")
    return get_latest_changes(changes).filter(is_deletion()).select("customer_id")


def _flag_closed_accounts(table: DataFrame, closed: DataFrame) -> DataFrame:
    flagged = table.join(
        closed.withColumn("is_closed", F.lit(True)), "customer_id", "left"
    )
    return flagged.fillna({"is_closed": False})


def _total_revenue(table: DataFrame) -> Column:
    return (
        F.coalesce(F.sum("revenue"), F.lit(0))
        if "revenue" in table.columns
        else F.lit(None)
    )


def _erase_from_table(
    name: str, table: DataFrame, closed: DataFrame, location: str
) -> tuple:
    strategy = ERASURE_STRATEGIES[name]
    flagged = _flag_closed_accounts(table, closed)
    input_metrics = F.count("*"), F.count_if("is_closed"), _total_revenue(table)
    rows_before, closed_rows, revenue_before = flagged.agg(*input_metrics).first()
    output = replace_table(strategy(flagged).select(table.columns), location, name)

    has_pii = (
        ~is_all_null(PII_COLUMNS)
        if strategy is _blank
        else F.col("customer_id") != ERASED
    )
    non_null_count = reduce(add, map(F.count, table.columns))
    output_metrics = (
        F.count("*"),
        F.count_if(F.col("is_closed") & has_pii),
        _total_revenue(table),
        non_null_count,
    )
    rows_after, remaining, revenue_after, non_null_fields = (
        _flag_closed_accounts(output, closed).agg(*output_metrics).first()
    )
    if remaining:
        raise ErasureError(f"{name} still holds {remaining} rows of closed accounts")
    if (rows_after, revenue_after) != (
        rows_before - closed_rows * (strategy is _drop_closed_accounts),
        revenue_before,
    ):
        raise ErasureError(f"the rows or the revenue of {name} have changed")
    (distinct_id_count,) = output.agg(F.count_distinct("customer_id")).first()
    reported_revenue = None if revenue_after is None else float(revenue_after)
    return (
        name,
        rows_before,
        closed_rows,
        rows_after,
        distinct_id_count,
        non_null_fields,
        reported_revenue,
    )


def erase_closed_accounts(tables: Mapping[str, DataFrame], location: str) -> DataFrame:
    """Write and verify a sanitized copy of each table in ``ERASURE_STRATEGIES``.

    Overwrites existing copies in ``location``. Returns each table's counts before erasure and as
    read back from the output. Rerun the job if it is interrupted.
    """
    spark = tables["customer_feed"].sparkSession
    for name, table in tables.items():
        check_not_overwriting_input(table, table_path(location, name))
    with job_scope(spark):
        closed = materialize(find_closed_accounts(tables["customer_feed"]))
        tasks = {
            name: partial(_erase_from_table, name, tables[name], closed, location)
            for name in ERASURE_STRATEGIES
        }
        report_rows = run_concurrently(spark, tasks).values()
    log.info("erased the closed accounts in %s", location)
    return create_small_df(spark, report_rows, _REPORT_SCHEMA)
