"""Shared storage for intermediate results and for outputs with no explicit location.

Everything is stored under the cluster's ``spark.checkpoint.dir``, so it survives executor loss. A
local session without that setting uses a temporary folder, which is deleted on exit.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from tillwise.sources import files

# A thread-local Spark property, inherited by the threads that ``run_concurrently`` starts.
_SCOPE_KEY = "tillwise.scope"


@cache
def _local_root(spark: SparkSession) -> str:
    return files.temporary_folder(spark, f"file:{tempfile.gettempdir()}", "tillwise")


def _shared_root(spark: SparkSession) -> str:
    root = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return _local_root(spark)


@cache
def _steps_folder(spark: SparkSession, root: str) -> str:
    return files.temporary_folder(spark, root, "steps")


def application_folder(spark: SparkSession) -> str:
    """Return a shared folder that is deleted when the application exits."""
    return _steps_folder(spark, _shared_root(spark))


@contextmanager
def job_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the intermediate tables created inside the ``with`` block when it exits.

    Any result needed afterwards must be written elsewhere or collected before the block exits.
    """
    sc = spark.sparkContext
    outer_scope = sc.getLocalProperty(_SCOPE_KEY)
    with files.folder_for_block(spark, application_folder(spark), "job") as folder:
        sc.setLocalProperty(_SCOPE_KEY, folder)
        try:
            yield
        finally:
            sc.setLocalProperty(_SCOPE_KEY, outer_scope)


def scratch_path(spark: SparkSession) -> str:
    """Return a unique temporary path scoped to the enclosing ``job_scope`` or the application."""
    folder = spark.sparkContext.getLocalProperty(_SCOPE_KEY) or application_folder(
        spark
    )
    return f"{folder}/{uuid.uuid4().hex}"


def new_persistent_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared workspace that is not cleaned up with scratch data."""
    return f"{_shared_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to a ``scratch_path`` and read it back, so that it is computed only once.

    The copy is Parquet, so downstream steps benefit from column pruning, and Spark decides whether
    to broadcast it based on its actual size instead of an estimate.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_job(spark: SparkSession, job: Callable[[], DataFrame]) -> DataFrame:
    """Materialize a job's result and delete the intermediate tables that the job created."""
    path = scratch_path(spark)
    with job_scope(spark):
        result = job()
        result.write.parquet(path)
    return spark.read.schema(result.schema).parquet(path)
