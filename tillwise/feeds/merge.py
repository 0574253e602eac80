"""Merge-on-read order and customer tables maintained from change feeds.

The base snapshot is written once. A merge logs only the latest versions alongside it, and reads
apply them to the snapshot, so merge cost scales with the feed and the table is never rewritten.
Each merge is atomic.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.feeds import changes
from tillwise.schemas import (
    CUSTOMERS_SCHEMA,
    ORDER_FEED_SCHEMA,
    ORDERS_SCHEMA,
    merge_schemas,
)
from tillwise.sources.batches import BatchLog
from tillwise.sources.tables import conform_to_schema, is_complete, write_if_incomplete


class MergedTable:
    """A base snapshot and the log of changes merged into it."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: StructType,
        feed: changes.FeedSpec,
    ):
        self._spark = spark
        self._schema = schema
        self._opening = f"{location}/opening"
        self._changes = changes.ChangeLog(spark, f"{location}/changes", feed)

    def start_from(self, snapshot: DataFrame) -> None:
        """Write the base snapshot, unless a previous run already did."""
        write_if_incomplete(conform_to_schema(snapshot, self._schema), self._opening)

    def merge(self, feed: DataFrame) -> None:
        """Merge a batch of feed events. Batches may overlap and arrive out of order."""
        self._changes.apply(self._changes.next_batch(), feed)

    def _rows(self) -> DataFrame:
        if not is_complete(self._spark, self._opening):
            raise FileNotFoundError(f"no complete opening table at {self._opening}")
        snapshot = self._spark.read.schema(self._schema).parquet(self._opening)
        return self._changes.merged_into(snapshot)


class MergedOrders(MergedTable):
    """Merged orders table. A new version replaces all stored rows with the same order ID."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, ORDERS_SCHEMA, changes.ORDER_CHANGES)
        quarantine_schema = merge_schemas(ORDER_FEED_SCHEMA, "verdict string")
        self._quarantine = BatchLog(spark, f"{location}/quarantine", quarantine_schema)

    def merge(self, feed: DataFrame) -> None:
        """Quarantine invalid events, then merge the valid ones."""
        validated_events = feed.withColumn("verdict", changes.order_validation_status())
        invalid_events = validated_events.filter(F.col("verdict") != changes.ACCEPTED)
        self._quarantine.write(self._changes.next_batch(), invalid_events)
        super().merge(changes.filter_valid_orders(feed))

    def read(self) -> DataFrame:
        """Return the current orders."""
        return self._rows().select(ORDERS_SCHEMA.names)

    def quarantined(self) -> DataFrame:
        """Return the distinct quarantined events, with the rejection reason in ``verdict``."""
        return self._quarantine.read().distinct()


class MergedCustomers(MergedTable):
    """Merged customers table. Tombstones stop stale, late-arriving updates from undoing deletes."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location, CUSTOMERS_SCHEMA, changes.CUSTOMER_CHANGES)

    def read(self) -> DataFrame:
        """Return the current customers."""
        return (
            self._rows().filter(~changes.is_deletion()).select(CUSTOMERS_SCHEMA.names)
        )
