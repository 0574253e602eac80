"""Spark session configuration and helpers for sharing a session between jobs."""

import re
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Result = TypeVar("Result")

# IN filters up to this size are pushed down to Parquet as individual values rather than a range.
MAX_IN_LIST_KEYS = 500

SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.pushdown.inFilterThreshold": str(MAX_IN_LIST_KEYS),
    # Avoid sort-based aggregation when building sketches per product, or per category and month.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "4096",
    # Jobs run many short queries, and streams repeat them in every batch. These three settings let
    # them reuse generated code and skip Python stack inspection for each column expression.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is left to ``spark-submit``."""
    builder = SparkSession.builder.appName("tillwise").config(
        map={**SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings`` for config keys that are not already set on the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def is_local(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the partition count to use for a stage whose output is far larger than its input.

    Adaptive query execution sizes partitions by input, so it would give such a stage too few.
    """
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_max_rows_per_group(spark: SparkSession) -> int:
    """Return the maximum group size for a single-task rank or median. Larger groups are split."""
    return int(spark.conf.get("spark.tillwise.rowsPerGroup", "250000"))


def run_concurrently(
    spark: SparkSession, steps: Mapping[str, Callable[[], Result]]
) -> dict[str, Result]:
    """Run independent steps concurrently so that straggler tasks do not leave the cluster idle.

    Waits for all steps to finish, then raises the first failure, if any.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        futures = {
            n: pool.submit(inheritable_thread_target(spark)(s))
            for n, s in steps.items()
        }
    return {name: future.result() for name, future in futures.items()}
