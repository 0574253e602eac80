"""Orders partitioned by month. Applying a feed rewrites only the affected partitions."""

import json
import logging
from collections.abc import Collection

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.feeds.changes import (
    ORDER_CHANGES,
    get_latest_orders,
    with_sign,
    filter_valid_orders,
)
from tillwise.functions.dates import month_label
from tillwise.operators.joins import semi_join, prune_by_range, anti_join
from tillwise.orders import sum_columns
from tillwise.schemas import (
    COMPLETED,
    ORDER_FEED_SCHEMA,
    ORDERS_SCHEMA,
    merge_schemas,
    select_fields,
)
from tillwise.sources import files
from tillwise.sources.tables import conform_to_schema, create_empty_df, write_parquet
from tillwise.sources.workspace import materialize

log = logging.getLogger(__name__)

_VERSION_COLUMNS = ORDER_CHANGES.version

# Feed rows keep their version columns so that a stale event cannot overwrite them later.
_ROW_SCHEMA = merge_schemas(
    ORDERS_SCHEMA, select_fields(ORDER_FEED_SCHEMA, _VERSION_COLUMNS)
)
_PARTITION_SCHEMA = "sales_month string"

# Spark's directory name for a null partition value.
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_METRIC_COLUMNS = ("orders_before", "revenue_before", "orders_after", "revenue_after")


def _with_sales_month(rows: DataFrame) -> DataFrame:
    return conform_to_schema(rows, _ROW_SCHEMA).withColumn(
        "sales_month", month_label("order_date")
    )


def _is_in_months(months: Collection[str | None]) -> Column:
    month = F.col("sales_month")
    return F.when(month.isNull(), None in months).otherwise(
        month.isin(*filter(None, months))
    )


def _compute_monthly_totals(orders: DataFrame, suffix: str) -> DataFrame:
    is_completed = F.col("status") == COMPLETED
    return orders.groupBy("sales_month").agg(
        F.count("*").alias("rows"),
        F.count_if(is_completed).alias(f"orders_{suffix}"),
        F.sum(F.when(is_completed, F.col("revenue"))).alias(f"revenue_{suffix}"),
    )


def _get_latest_versions(feed: DataFrame, stored: DataFrame) -> DataFrame:
    """For each valid order in the feed, return its latest version across the feed and the table."""
    events = _with_sales_month(filter_valid_orders(feed))
    applied_versions = semi_join(
        stored.dropna(subset=_VERSION_COLUMNS), events, "order_id"
    )
    return get_latest_orders(events.unionByName(applied_versions))


def _compute_monthly_row_deltas(
    stored: DataFrame, versions: DataFrame
) -> dict[str | None, int]:
    """Return the net change in row count for each month affected by ``versions``."""
    replaced = semi_join(
        prune_by_range(stored, versions, "order_id"), versions, "order_id"
    )
    signed_rows = with_sign(versions, 1).unionByName(with_sign(replaced, -1))
    return dict(signed_rows.groupBy("sales_month").agg(F.sum("sign")).collect())


class MonthlyOrders:
    """A Parquet table of orders partitioned by ``sales_month``."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        # Spark's readers ignore these paths because of the leading underscore.
        self._pending = f"{path}/_pending.json"
        self._staged = f"{path}/_staged/months"

    def start_from(self, orders: DataFrame) -> None:
        """Write the initial orders, unless a previous run already did."""
        if not files.exists(self._spark, self._pending):
            unversioned = orders.withColumns(
                {name: F.lit(None) for name in _VERSION_COLUMNS}
            )
            self._write(
                _with_sales_month(unversioned).hint("rebalance", "sales_month"),
                replacing="static",
            )
            files.write_text(self._spark, self._pending, "")

    def read(self) -> DataFrame:
        """Return the current contents of the table."""
        return self._spark.read.schema(
            merge_schemas(_ROW_SCHEMA, _PARTITION_SCHEMA)
        ).parquet(self._path)

    def restate(self, feed: DataFrame) -> DataFrame:
        """Apply a feed and return each month's sales before and after.

        Affected partitions are fully staged before any is overwritten, so an interrupted overwrite
        loses no data: the next run completes it before applying its own feed.
        Applying a feed is idempotent.
        """
        self._publish()
        stored = self.read()
        versions = materialize(_get_latest_versions(feed, stored))
        row_deltas = _compute_monthly_row_deltas(stored, versions)
        totals_before = materialize(_compute_monthly_totals(stored, "before"))
        counts_before = dict(totals_before.select("sales_month", "rows").collect())
        emptied_months = [
            month
            for month in row_deltas
            if counts_before.get(month, 0) + row_deltas[month] == 0
        ]

        unchanged = anti_join(
            stored.filter(_is_in_months(row_deltas)), versions, "order_id"
        )
        # Rebalance to avoid small files and split large months.
        write_parquet(
            unchanged.unionByName(versions).hint("rebalance", "sales_month"),
            self._staged,
        )
        files.write_text(
            self._spark, self._pending, json.dumps({"emptied": emptied_months})
        )
        self._publish()
        log.info("rewrote %d months in %s", len(row_deltas), self._path)

        return (
            totals_before.unionByName(
                _compute_monthly_totals(self.read(), "after"), allowMissingColumns=True
            )
            .groupBy("sales_month", _is_in_months(row_deltas).alias("rewritten"))
            .agg(*sum_columns(*_METRIC_COLUMNS))
            .fillna(0, _METRIC_COLUMNS)
        )

    def _publish(self) -> None:
        """Publish the staged partitions if an overwrite is pending."""
        if pending := files.read_text(self._spark, self._pending):
            staged = self._spark.read.schema(
                merge_schemas(_ROW_SCHEMA, _PARTITION_SCHEMA)
            ).parquet(self._staged)
            self._write(staged, replacing="dynamic")
            # Dynamic overwrite skips partitions with no incoming rows, so clear those explicitly.
            for month in json.loads(pending)["emptied"]:
                partition_path = f"{self._path}/sales_month={month or _NULL_PARTITION}"
                write_parquet(create_empty_df(self._spark, _ROW_SCHEMA), partition_path)
            files.write_text(self._spark, self._pending, "")

    def _write(self, rows: DataFrame, replacing: str) -> None:
        writer = rows.write.partitionBy("sales_month").option(
            "partitionOverwriteMode", replacing
        )
        writer.parquet(self._path, mode="overwrite")
