"""Streaming job that matches returns to their original sales."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.feeds.changes import ORDER_CHANGES
from tillwise.functions.dates import MICROS_PER_HOUR, micros_between
from tillwise.operators.joins import salted_join
from tillwise.operators.reshape import first_per_key
from tillwise.orders import completed, filter_by_status
from tillwise.schemas import (
    COMPLETED,
    ORDER_FEED_SCHEMA,
    RETURNED,
    merge_schemas,
    select_fields,
)
from tillwise.sources.batches import CompactedLog, RestatedTable
from tillwise.streaming.job import StreamJob

RETURN_PERIOD = 720 * MICROS_PER_HOUR

_SALE_COLUMNS = ("order_id", "customer_id", "product_id", "revenue")
_EVENT_SCHEMA = select_fields(
    ORDER_FEED_SCHEMA, [*_SALE_COLUMNS, "status", *ORDER_CHANGES.version]
)


class ReturnMatching(StreamJob):
    """Matches each order's first sale to its first return within the return period.

    Events may arrive out of order. A late-arriving sale with an earlier timestamp shifts the period
    and can invalidate a match. A stream-stream join could not retract that match, so matches are
    recomputed for every order in the batch.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        match_schema = merge_schemas(
            select_fields(ORDER_FEED_SCHEMA, _SALE_COLUMNS),
            "sold_at timestamp, returned_at timestamp",
        )
        self._events = CompactedLog(
            spark, f"{location}/events", _EVENT_SCHEMA, ordered_by="order_id"
        )
        self._matches = RestatedTable(
            spark, f"{location}/matches", match_schema, ["order_id"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("status").isin(COMPLETED, RETURNED)).select(
            _EVENT_SCHEMA.names
        )

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._events.write(batch_id, batch_df)
        events = self._events.touched_by(batch_id, "order_id")
        sales = completed(events).select(*_SALE_COLUMNS, *ORDER_CHANGES.version)
        first_sales = first_per_key(sales, ["order_id"], ORDER_CHANGES.version)
        returned_at = F.col("changed_at").alias("returned_at")
        returns = (
            filter_by_status(events, RETURNED)
            .select("order_id", returned_at)
            .distinct()
        )
        matches = (
            salted_join(returns, first_sales, "order_id", spread_by="returned_at")
            .filter(
                micros_between("changed_at", "returned_at").between(0, RETURN_PERIOD)
            )
            .groupBy(*_SALE_COLUMNS, F.col("changed_at").alias("sold_at"))
            .agg(F.min("returned_at").alias("returned_at"))
        )
        self._matches.restate(batch_id, matches, touched=returns)

    def result(self) -> DataFrame:
        return self._matches.read()
