"""Change log of applied record versions, used to derive merged tables and incremental aggregates."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.functions.labels import classify
from tillwise.operators.joins import prune_by_keys, splittable_join, anti_join
from tillwise.operators.reshape import last_per_key
from tillwise.schemas import (
    CUSTOMER_FEED_SCHEMA,
    ORDER_FEED_SCHEMA,
    ORDERS_SCHEMA,
    select_fields,
)
from tillwise.sources.batches import CompactedLog

ACCEPTED = "accepted"

# Rejection reason for an order event with a null in each required column.
_REQUIRED_COLUMN_REASONS = {
    "customer_id": "no_customer",
    "product_id": "no_product",
    "revenue": "no_revenue",
}


class FeedSpec(NamedTuple):
    """A change feed's schema, primary key and version-ordering columns."""

    schema: StructType
    key: str
    version: tuple[str, ...]


ORDER_CHANGES = FeedSpec(ORDER_FEED_SCHEMA, "order_id", ("changed_at", "event_id"))
CUSTOMER_CHANGES = FeedSpec(
    CUSTOMER_FEED_SCHEMA, "customer_id", ("changed_at", "change_id")
)


def order_validation_status() -> Column:
    """Return an order event's first rejection reason, or ``accepted`` if it is valid."""
    return classify(
        {reason: F.col(c).isNull() for c, reason in _REQUIRED_COLUMN_REASONS.items()},
        default=ACCEPTED,
    )


def filter_valid_orders(events: DataFrame) -> DataFrame:
    """Drop order events with a null in any required column."""
    return events.dropna(subset=list(_REQUIRED_COLUMN_REASONS))


def get_latest_orders(events: DataFrame) -> DataFrame:
    """Return the latest valid event for each order."""
    return last_per_key(
        filter_valid_orders(events), [ORDER_CHANGES.key], ORDER_CHANGES.version
    )


def is_deletion() -> Column:
    """Return whether a customer change is a delete operation."""
    return F.col("op").eqNullSafe("delete")


def merged_orders(orders: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the stored orders with the full feed upserted, without persisting the result."""
    unchanged = anti_join(
        orders.select(ORDERS_SCHEMA.names), filter_valid_orders(feed), "order_id"
    )
    return unchanged.union(get_latest_orders(feed).select(ORDERS_SCHEMA.names))


def get_latest_changes(feed: DataFrame) -> DataFrame:
    """Return the latest change for each customer."""
    return last_per_key(feed, [CUSTOMER_CHANGES.key], CUSTOMER_CHANGES.version)


def merged_customers(customers: DataFrame, feed: DataFrame) -> DataFrame:
    """Return the stored customers with the full feed applied, without persisting the result."""
    upserts = get_latest_changes(feed).filter(~is_deletion()).select(customers.columns)
    return anti_join(customers, feed, "customer_id").union(upserts)


def with_sign(df: DataFrame, sign: int) -> DataFrame:
    """Add a ``sign`` column: 1 for rows added to a table, -1 for rows removed from it."""
    return df.withColumn("sign", F.lit(sign))


class ChangeLog:
    """Log of the new (``current``) and previous (``replaced``) version per batch and key."""

    def __init__(self, spark: SparkSession, path: str, feed: FeedSpec):
        self._key = feed.key
        excluded_columns = (feed.key, "received_at", *feed.version)
        # Put the version columns first so that the structs compare in version order.
        self._fields = [
            *feed.version,
            *(n for n in feed.schema.names if n not in excluded_columns),
        ]
        version_schema = select_fields(feed.schema, self._fields)
        schema = (
            select_fields(feed.schema, [feed.key])
            .add("current", version_schema)
            .add("replaced", version_schema)
        )
        self._log = CompactedLog(spark, path, schema, self._latest, ordered_by=feed.key)

    def next_batch(self) -> int:
        """Return the batch ID that follows the last completed batch."""
        return self._log.last_batch() + 1

    def apply(self, batch_id: int, events: DataFrame) -> None:
        """Log each key's latest event if it is newer than every version from earlier batches."""
        key = self._key
        current = F.col("current")
        replaced = F.col("replaced")
        previous_versions = self._log.earlier_matches(batch_id, events, key)
        new_versions = (
            events.select(key, F.struct(*self._fields).alias("current"))
            .unionByName(
                previous_versions.select(key, current.alias("replaced")),
                allowMissingColumns=True,
            )
            .groupBy(key)
            .agg(F.max(current).alias("current"), F.max(replaced).alias("replaced"))
            .filter(replaced.isNull() | (current > replaced))
        )
        self._log.write(batch_id, new_versions)

    def merged_into(self, snapshot: DataFrame) -> DataFrame:
        """Return the base ``snapshot`` with the latest version of each changed key upserted."""
        changes = self._log.read()
        versions = self._latest(changes).select(self._key, "current.*")
        unchanged = anti_join(snapshot, changes, self._key)
        return unchanged.unionByName(versions, allowMissingColumns=True)

    def earlier_versions(self, batch_id: int, events: DataFrame) -> DataFrame:
        """Return the versions applied before ``batch_id`` for the keys in ``events``."""
        return self._log.earlier_matches(batch_id, events, self._key).select(
            self._key, "current.*"
        )

    def signed_rows(
        self,
        batch_id: int,
        snapshot: DataFrame | None = None,
        is_narrowed: bool = False,
    ) -> DataFrame:
        """Return the rows a batch added to (``sign`` 1) or removed from (-1) the merged table.

        ``snapshot`` is first pruned by the batch's keys, unless ``is_narrowed`` is set.
        """
        key, changes = self._key, self._log.at(batch_id)
        is_first_change = F.col("replaced").isNull()
        removed = changes.filter(~is_first_change).select(key, "replaced.*")
        if snapshot is not None:
            new_keys = changes.filter(is_first_change).select(key)
            pruned_snapshot = (
                snapshot if is_narrowed else prune_by_keys(snapshot, new_keys, key)
            )
            superseded = splittable_join(pruned_snapshot, new_keys, [key], "semi")
            removed = removed.unionByName(superseded, allowMissingColumns=True)
        return with_sign(changes.select(key, "current.*"), 1).unionByName(
            with_sign(removed, -1)
        )

    def _latest(self, changes: DataFrame) -> DataFrame:
        latest = changes.groupBy(self._key).agg(F.max("current").alias("current"))
        return latest.withColumn("replaced", F.lit(None))
