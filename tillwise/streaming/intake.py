"""Streaming ingestion that deduplicates rows delivered more than once."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwise.cleaning.exports import standardize_customers
from tillwise.feeds.changes import ACCEPTED, order_validation_status
from tillwise.functions.dates import MICROS_PER_HOUR, micros_between
from tillwise.operators.cleaning import drop_blank_rows, normalize_nulls
from tillwise.schemas import (
    CUSTOMERS_SCHEMA,
    EXPORT_SCHEMAS,
    ORDER_FEED_SCHEMA,
    merge_schemas,
)
from tillwise.sources.batches import BatchLog
from tillwise.streaming.job import StreamJob, cached

LATENESS_THRESHOLD = 24 * MICROS_PER_HOUR


def deduplicate_stream(stream: DataFrame, key: str) -> DataFrame:
    """Emit one row per key in the first batch that contains it, however late duplicates arrive.

    Rows are first deduplicated per input partition, so that the duplicates of a hot key are not
    all shuffled to a single task. The state store holds only keys.
    """
    partition_deduped = stream.withColumn(
        "_origin", F.spark_partition_id()
    ).dropDuplicates([key, "_origin"])
    return partition_deduped.drop("_origin").dropDuplicates([key])


class CustomerCleaning(StreamJob):
    """Cleans customer export files as they arrive, deduplicating rows across files."""

    schema = EXPORT_SCHEMAS["customers"]

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._customers = BatchLog(spark, f"{location}/customers", CUSTOMERS_SCHEMA)

    def prepare(self, stream: DataFrame) -> DataFrame:
        # Rows may contain long notes, so deduplicate on a SHA-256 digest to keep the state small.
        digest = F.unhex(F.sha2(F.to_json(F.struct(*stream.columns)), 256))
        hashed = drop_blank_rows(normalize_nulls(stream)).withColumn("_digest", digest)
        return deduplicate_stream(hashed, "_digest")

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        self._customers.write(batch_id, standardize_customers(batch_df))

    def result(self) -> DataFrame:
        return self._customers.read()


class OrderIngestion(StreamJob):
    """Deduplicates and validates order events, writing each to ``accepted`` or ``quarantine``."""

    def __init__(self, spark: SparkSession, location: str, products: DataFrame):
        super().__init__(spark, location)
        self._categories = products.select("product_id", "category")
        schema = merge_schemas(
            ORDER_FEED_SCHEMA, "verdict string, category string, is_late boolean"
        )
        self.accepted = BatchLog(spark, f"{location}/accepted", schema)
        self.quarantine = BatchLog(spark, f"{location}/quarantine", schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        validation_columns = {
            "verdict": order_validation_status(),
            "is_late": micros_between("changed_at", "received_at") > LATENESS_THRESHOLD,
        }
        return deduplicate_stream(stream, "event_id").withColumns(validation_columns)

    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        is_accepted = F.col("verdict") == ACCEPTED
        # Put the products on the left so that the join is planned in their session. A stateful
        # batch's session has adaptive execution disabled, so it cannot handle skew on product_id.
        with cached(self._categories.join(batch_df, "product_id", "right")) as events:
            self.quarantine.write(batch_id, events.filter(~is_accepted))
            self.accepted.write(batch_id, events.filter(is_accepted))

    def result(self) -> DataFrame:
        last_batch_id = self.accepted.last_batch()
        events = self.accepted.through(last_batch_id).unionByName(
            self.quarantine.through(last_batch_id)
        )
        return events.select("event_id", "order_id", "verdict", "category", "is_late")
