"""Incremental Parquet tables with one partition directory per batch.

A batch writes only its changes and becomes visible only once its directory is complete. A job that
builds batch N from its input and the preceding batches is therefore idempotent: it can be
interrupted at any point, and rerunning the batch overwrites the same directory.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillwise.operators.joins import prune_by_keys, semi_join
from tillwise.schemas import merge_schemas
from tillwise.sources import files
from tillwise.sources.tables import (
    conform_to_schema,
    create_empty_df,
    is_complete,
    write_parquet,
)

NO_BATCH = -1

# Part of the storage layout: a log must be read with the same value it was written with.
BATCHES_PER_GENERATION = 32

# Lookups read whole Parquet pages, so keep pages small.
_SMALL_PAGE_OPTIONS = {"parquet.page.row.count.limit": 1000}


class BatchLog:
    """A log of rows partitioned by the ``batch`` that wrote them. Batch IDs are consecutive."""

    def __init__(self, spark: SparkSession, folder: str, schema: StructType | str):
        self._spark = spark
        self._folder = folder
        self._schema = merge_schemas(schema)
        self._numbered_schema = merge_schemas(schema, "batch bigint")

    def write(self, batch_id: int, rows: DataFrame) -> None:
        """Write a batch, overwriting any previous attempt."""
        self._store(
            conform_to_schema(rows, self._schema),
            f"{self._home(batch_id)}/batch={batch_id}",
        )

    def last_batch(self) -> int:
        """Return the ID of the last complete batch, or ``NO_BATCH``."""
        return self._last_complete_in(self._folder)

    def batches_through(self, batch_id: int) -> list[int]:
        """Return the IDs of the batch partitions that ``through`` reads."""
        return [
            n for n in self._numbers(self._home(batch_id), "batch") if n <= batch_id
        ]

    def at(self, batch_id: int) -> DataFrame:
        """Read a single batch. The result is empty if the batch is missing or incomplete."""
        base_path = self._home(batch_id)
        is_committed = is_complete(self._spark, f"{base_path}/batch={batch_id}")
        return self._read(base_path, [batch_id] if is_committed else [])

    def through(self, batch_id: int) -> DataFrame:
        """Read all batches up to and including ``batch_id``, which must be complete."""
        return self._read(self._home(batch_id), self.batches_through(batch_id))

    def read(self) -> DataFrame:
        """Read all complete batches, without the ``batch`` column."""
        return self.through(self.last_batch()).drop("batch")

    def _store(self, rows: DataFrame, path: str) -> None:
        write_parquet(rows, path)

    def _home(self, batch_id: int) -> str:
        return self._folder

    def _numbers(self, folder: str, label: str) -> list[int]:
        parts = (name.partition("=") for name in files.list_names(self._spark, folder))
        return sorted(int(value) for key, _, value in parts if key == label)

    def _last_complete_in(self, base_path: str) -> int:
        for batch_id in reversed(self._numbers(base_path, "batch")):
            if is_complete(self._spark, f"{base_path}/batch={batch_id}"):
                return batch_id
        return NO_BATCH

    def _read(self, base_path: str, batch_ids: Sequence[int]) -> DataFrame:
        if not batch_ids:
            return create_empty_df(self._spark, self._numbered_schema)
        reader = self._spark.read.schema(self._numbered_schema).option(
            "basePath", base_path
        )
        return reader.parquet(
            *(f"{base_path}/batch={batch_id}" for batch_id in batch_ids)
        )


def batches_until_compaction(batch_id: int) -> int:
    """Return the number of batches, including this one, before a ``CompactedLog`` next compacts."""
    return BATCHES_PER_GENERATION - batch_id % BATCHES_PER_GENERATION


def _deduplicate_rows(rows: DataFrame) -> DataFrame:
    return rows.drop("batch").distinct()


class CompactedLog(BatchLog):
    """A log that is compacted periodically because its job reads it back in every batch.

    Batches are grouped into generations. Each starts with a snapshot of all earlier rows, compacted
    by ``condense`` and stored under the last batch ID it covers. This bounds the number of
    directories per read, and only the two latest generations need to be retained.

    ``ordered_by`` names the lookup key column, such as a customer or a date. Files are sorted by
    it so that lookups can skip data that the batch does not need.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        condense: Callable[[DataFrame], DataFrame] = _deduplicate_rows,
        ordered_by: str | None = None,
    ):
        super().__init__(spark, folder, schema)
        self._condense = condense
        self._ordered_by = ordered_by

    def write(self, batch_id: int, rows: DataFrame) -> None:
        snapshot_path = f"{self._home(batch_id)}/batch={batch_id - 1}"
        starts_generation = batch_id > 0 and batch_id % BATCHES_PER_GENERATION == 0
        if starts_generation and not is_complete(self._spark, snapshot_path):
            self._store(
                conform_to_schema(
                    self._condense(self.through(batch_id - 1)), self._schema
                ),
                snapshot_path,
            )
        super().write(batch_id, rows)

    def earlier_matches(self, batch_id: int, rows: DataFrame, *keys: str) -> DataFrame:
        """Return rows from batches before ``batch_id`` that match ``rows`` on ``keys``."""
        earlier = self.through(batch_id - 1)
        if self._ordered_by in keys and self.batches_through(batch_id - 1):
            earlier = prune_by_keys(earlier, rows, self._ordered_by)
        return semi_join(earlier, rows, *keys)

    def touched_by(
        self, batch_id: int, *keys: str, earlier: DataFrame | None = None
    ) -> DataFrame:
        """Union a batch with its ``earlier_matches``, or its matches in ``earlier`` if given."""
        rows = self.at(batch_id)
        if earlier is not None:
            return rows.unionByName(semi_join(earlier, rows, *keys))
        return rows.unionByName(self.earlier_matches(batch_id, rows, *keys))

    def last_batch(self) -> int:
        generation_start = (
            max(self._numbers(self._folder, "generation"), default=0)
            * BATCHES_PER_GENERATION
        )
        return max(
            generation_start - 1, self._last_complete_in(self._home(generation_start))
        )

    def _store(self, rows: DataFrame, path: str) -> None:
        if self._ordered_by:
            write_parquet(
                rows.sortWithinPartitions(self._ordered_by), path, _SMALL_PAGE_OPTIONS
            )
        else:
            write_parquet(rows, path)

    def _home(self, batch_id: int) -> str:
        return f"{self._folder}/generation={batch_id // BATCHES_PER_GENERATION}"


class RestatedTable:
    """A result table in which each batch replaces all rows for the keys it affects.

    A key is one value of the ``scope`` columns, such as a date or a customer, and is expected to
    have few rows. Filters on the first ``scope`` column benefit from data skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType | str,
        scope: Sequence[str],
    ):
        self._scope = list(scope)
        log_schema = merge_schemas(schema, "withdrawn boolean")
        self._log = CompactedLog(
            spark, folder, log_schema, self._current, ordered_by=scope[0]
        )

    def restate(self, batch_id: int, rows: DataFrame, touched: DataFrame) -> None:
        """Replace all rows for the keys in ``rows``, and delete any other keys in ``touched``."""
        changes = rows.withColumn("withdrawn", F.lit(False))
        if self._log.batches_through(batch_id - 1):
            tombstones = touched.select(
                *self._scope, F.lit(True).alias("withdrawn")
            ).distinct()
            changes = changes.unionByName(tombstones, allowMissingColumns=True)
        self._log.write(batch_id, changes)

    def last_batch(self) -> int:
        """Return the ID of the last complete batch, or ``NO_BATCH``."""
        return self._log.last_batch()

    def after(self, batch_id: int) -> DataFrame:
        """Read the table as of ``batch_id``, which must be complete."""
        rows = self._log.through(batch_id)
        if len(self._log.batches_through(batch_id)) > 1:
            rows = self._current(rows)
        return rows.drop("withdrawn", "batch")

    def read(self) -> DataFrame:
        """Read the current state of the table."""
        return self.after(self.last_batch())

    def _current(self, rows: DataFrame) -> DataFrame:
        latest_batch = F.max("batch").over(Window.partitionBy(*self._scope))
        is_current = (F.col("batch") == latest_batch) & ~F.col("withdrawn")
        return rows.withColumn("_stands", is_current).filter("_stands").drop("_stands")
