"""Run Python functions inside Spark tasks, on Arrow batches of bounded size."""

import hashlib
import io
import pickle
import uuid
import zipfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from functools import cache
from itertools import chain, groupby
from pathlib import Path
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from tillwise.session import get_shuffle_partitions
from tillwise.sources import files
from tillwise.sources.workspace import application_folder

# Arrays derived from a batch of texts take up to 30 times its size, and the JVM holds several
# off-heap copies of the batch.
BATCH_BYTES = 2 << 20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_ROW_BYTES = 512
_PRIMITIVE_TYPES = (pa.bool_(), pa.int32(), pa.int64(), pa.binary(), pa.string())

Rows = Iterable[tuple]
Converter = Callable[[pa.Array], pa.Array]

_worker_cache: dict[str, Any] = {}


@cache
def _configure_session(spark: SparkSession) -> None:
    """Ship this package to the executors, and cap the Arrow batch size unless already set."""
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)
    package = Path(__file__).parents[1]
    if not package.is_dir():
        return
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for source in package.rglob("*.py"):
            zip_file.writestr(
                source.relative_to(package.parent).as_posix(), source.read_bytes()
            )
    path = f"{application_folder(spark)}/{package.name}-{uuid.uuid4().hex}.zip"
    files.write_bytes(spark, path, archive.getvalue())
    spark.sparkContext.addPyFile(path)


def to_utf8(column: str) -> Column:
    """Cast a text column to UTF-8 bytes, treating null as empty."""
    return F.coalesce(F.col(column).cast("binary"), F.lit(b""))


def _to_pylist(column: pa.Array) -> list:
    """Convert a column to a list. NumPy is much faster, but alters nulls and some types."""
    if column.null_count or column.type not in _PRIMITIVE_TYPES:
        return column.to_pylist()
    return column.to_numpy(zero_copy_only=False).tolist()


def _release_memory() -> None:
    """Release memory freed by earlier batches, which a reused worker would otherwise retain.

    Also switches Arrow to the system allocator, so it and NumPy can reuse each other's memory.
    """
    pool = pa.system_memory_pool()
    pa.set_memory_pool(pool)
    pool.release_unused()


def with_batch_results(
    df: DataFrame,
    function: Callable[..., Sequence],
    inputs: Sequence[Column | str],
    outputs: str,
) -> DataFrame:
    """Add the columns in the DDL schema ``outputs`` by applying ``function`` to ``inputs`` arrays.

    Existing columns with the same names are replaced. Other columns never leave the JVM.
    """
    _configure_session(df.sparkSession)
    schema = StructType.fromDDL(outputs)
    fields = list(to_arrow_type(schema))

    def compute(*columns: pa.Array) -> pa.Array:
        _release_memory()
        return pa.StructArray.from_arrays(function(*columns), fields=fields)

    result_col = f"_{uuid.uuid4().hex}"
    # Wrap the UDF in explode so that a filter on its results does not evaluate it a second time.
    result_df = df.withColumn(
        result_col, F.explode(F.array(F.arrow_udf(compute, schema)(*inputs)))
    )
    return result_df.withColumns(
        {name: F.col(result_col)[name] for name in schema.names}
    ).drop(result_col)


def with_computed(
    df: DataFrame,
    function: Callable[..., tuple],
    inputs: Sequence[Column | str],
    outputs: str,
) -> DataFrame:
    """Like ``with_batch_results``, but ``function`` maps one row's inputs to a tuple of outputs."""
    arrow_type = to_arrow_type(StructType.fromDDL(outputs))

    def apply_per_row(*columns: pa.Array) -> list[pa.Array]:
        return pa.array(
            list(map(function, *map(_to_pylist, columns))), arrow_type
        ).flatten()

    return with_batch_results(df, apply_per_row, inputs, outputs)


def map_batches(
    df: DataFrame, function: Callable[..., Iterable], outputs: str
) -> DataFrame:
    """Apply ``function`` to each batch's columns. It yields zero or more batches as columns."""
    _configure_session(df.sparkSession)
    schema = pa.schema(to_arrow_type(StructType.fromDDL(outputs)))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _release_memory()
            for columns in function(*batch.columns):
                yield pa.record_batch(list(columns), schema)

    return df.mapInArrow(process_partition, outputs)


def _iter_batches(rows: Rows) -> Iterator[list[tuple]]:
    batch, size = [], 0
    for row in rows:
        batch.append(row)
        size += _ROW_BYTES + sum(
            len(value) for value in row if isinstance(value, bytes)
        )
        if size >= BATCH_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def map_rows(
    df: DataFrame,
    function: Callable[[Rows], Rows],
    outputs: str,
    **converters: Converter,
) -> DataFrame:
    """Stream each partition's rows, as tuples, through ``function``.

    ``converters`` are first applied to the named columns, batch by batch. Running them as a
    separate step would need a second Python worker per task.
    """
    _configure_session(df.sparkSession)
    schema = StructType.fromDDL(outputs)
    arrow_type = to_arrow_type(schema)

    def batch_to_rows(batch: pa.RecordBatch) -> Rows:
        _release_memory()
        columns = dict(zip(batch.column_names, batch.columns))
        columns |= {
            name: convert(columns[name]) for name, convert in converters.items()
        }
        return zip(*map(_to_pylist, columns.values()))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for results in _iter_batches(
            function(chain.from_iterable(map(batch_to_rows, batches)))
        ):
            yield pa.RecordBatch.from_struct_array(pa.array(results, arrow_type))

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    keys: Sequence[str],
    function: Callable[[tuple, list], Rows],
    outputs: str,
    in_turn: bool = False,
) -> DataFrame:
    """Call ``function`` with each group's key and its rows' non-key values. Groups must be small.

    Unlike ``applyInArrow``, this avoids a Python round trip per group. With ``in_turn``, groups
    are assigned round-robin: by the first key, which must be numeric, modulo the partition count.
    """
    n_keys = len(keys)

    def apply_per_group(rows: Rows) -> Rows:
        for key, group in groupby(rows, lambda row: row[:n_keys]):
            yield from function(key, [row[n_keys:] for row in group])

    reordered_df = df.select(*keys, *(name for name in df.columns if name not in keys))
    n_partitions = get_shuffle_partitions(df.sparkSession)
    if in_turn:
        partitioned_df = reordered_df.repartitionById(
            n_partitions, F.pmod(keys[0], F.lit(n_partitions)).cast("int")
        )
    else:
        partitioned_df = reordered_df.repartition(n_partitions, *keys)
    return map_rows(
        partitioned_df.sortWithinPartitions(*keys), apply_per_group, outputs
    )


def cache_on_workers(
    spark: SparkSession, build: Callable[[Any], Any], data: Any
) -> Callable[[], Any]:
    """Return a getter for ``build(data)``, built once per Python worker and cached across tasks.

    ``data`` is broadcast, so its size must be bounded. Each worker caches one object at a time.
    """
    cache_key = hashlib.sha256(pickle.dumps((build, data))).hexdigest()
    broadcast_data = spark.sparkContext.broadcast(data)
    return lambda: _get_or_build(cache_key, lambda: build(broadcast_data.value))


def _get_or_build(cache_key: str, build: Callable[[], Any]) -> Any:
    if cache_key not in _worker_cache:
        _worker_cache.clear()
        _worker_cache[cache_key] = build()
    return _worker_cache[cache_key]
