"""Base class for streaming jobs, handling the file source, checkpointing and batch IDs."""

import logging
from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tillwise.schemas import ORDER_FEED_SCHEMA
from tillwise.session import default_settings
from tillwise.sources import files
from tillwise.sources.workspace import job_scope

log = logging.getLogger(__name__)

# The batch ID reserved for a job's initial state. Micro-batches are numbered after it.
INITIAL_BATCH = 0

FILES_PER_BATCH = 1000

# Store state off-heap in RocksDB, and checkpoint only the changes made by each batch.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of the ``with`` block, leaving no files behind."""
    try:
        yield df.persist()
    finally:
        df.unpersist()


class StreamJob(ABC):
    """A streaming job that stores its checkpoint and tables under one ``location``.

    Restarting with the same location resumes the job. Spark then replays the interrupted batch with
    the same ID, so ``update`` must be idempotent and overwrite that batch's earlier output.
    """

    schema: StructType = ORDER_FEED_SCHEMA
    output_mode = "append"

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location

    def open(self) -> None:
        """Write the job's initial state, if it has any."""

    @abstractmethod
    def prepare(self, stream: DataFrame) -> DataFrame:
        """Transform the input stream into the rows and columns that ``update`` needs."""

    @abstractmethod
    def update(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the stored tables."""

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the stored result as of the last completed batch."""

    def start(
        self,
        source: str,
        files_per_batch: int = FILES_PER_BATCH,
        every: str | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over a folder of Parquet files or a single file.

        If ``every`` is a trigger interval, such as ``"1 minute"``, the query keeps polling for new
        files. If it is omitted, the query processes the available files and stops.
        """
        if not files.exists(self.spark, source):
            raise FileNotFoundError(source)
        self.open()
        # Spark can only stream a single file through a glob pattern that matches it.
        parent, slash, name = source.rstrip("/").rpartition("/")
        reader = self.spark.readStream.schema(self.schema)
        stream = reader.option("maxFilesPerTrigger", files_per_batch).parquet(
            parent + slash + "{" + name + "}"
        )
        writer = (
            self.prepare(stream)
            .writeStream.option("checkpointLocation", f"{self.location}/checkpoint")
            .outputMode(self.output_mode)
            .trigger(**({"processingTime": every} if every else {"availableNow": True}))
            .foreachBatch(self._take)
        )
        with default_settings(self.spark, _STATE_SETTINGS):
            return writer.start()

    def catch_up(
        self, source: str, files_per_batch: int = FILES_PER_BATCH
    ) -> DataFrame:
        """Process the files that have arrived since the last run and return the result."""
        self.start(source, files_per_batch).awaitTermination()
        return self.result()

    def _take(self, batch_df: DataFrame, epoch_id: int) -> None:
        batch_id = INITIAL_BATCH + 1 + epoch_id
        with job_scope(self.spark):
            self.update(batch_df, batch_id)
        log.info(
            "%s stored batch %d in %s", type(self).__name__, batch_id, self.location
        )
