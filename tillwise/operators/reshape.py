"""Percent-of-total, pivot, union and other reshaping operators."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from tillwise.functions.numbers import percent
from tillwise.session import get_shuffle_partitions

_COPIES_PER_CHUNK = 65_536


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames that have the same column names."""
    return reduce(lambda left, right: left.unionByName(right), dfs)


def cast_decimals_to_double(df: DataFrame) -> DataFrame:
    """Cast decimal columns to double. Apply only after all exact arithmetic is done."""
    decimal_cols = [
        field.name for field in df.schema if isinstance(field.dataType, DecimalType)
    ]
    return df.withColumns({name: F.col(name).cast("double") for name in decimal_cols})


def share_of_total(df: DataFrame, column: str, out: str) -> DataFrame:
    """Add each row's percentage of the column total, or null if the total is zero."""
    return df.withColumn(out, percent(F.col(column), df.agg(F.sum(column)).scalar()))


def top_k(df: DataFrame, order: Sequence[Column], k: int) -> DataFrame:
    """Return the top ``k`` rows with a 1-based rank in ``place``. Tasks keep at most ``k`` rows."""
    top_rows = df.orderBy(*order).limit(k)
    return top_rows.withColumn("place", F.row_number().over(Window.orderBy(*order)))


def pivot_cells(
    df: DataFrame, index: str, column: str, value: str, aliases: Mapping[Any, str]
) -> DataFrame:
    """Pivot one row per cell into one column per key of ``aliases``; missing cells are null."""
    pivot_cols = [
        F.max(F.when(F.col(column) == key, F.col(value))).alias(name)
        for key, name in aliases.items()
    ]
    return df.groupBy(index).agg(*pivot_cols)


def aggregate_metrics(
    df: DataFrame, table_name: str, metrics: Mapping[str, Column]
) -> DataFrame:
    """Compute table-level aggregates as rows of ``table_name``, ``metric`` and ``value``."""
    totals = df.agg(
        *(F.coalesce(c, F.lit(0)).cast("bigint").alias(n) for n, c in metrics.items())
    )
    unpivoted = totals.unpivot([], list(metrics), "metric", "value")
    return unpivoted.select(F.lit(table_name).alias("table_name"), "metric", "value")


def build_sortable_struct(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> Column:
    """Pack all non-key columns into a struct that sorts by ``order`` first."""
    return F.struct(
        *order, *(name for name in df.columns if name not in (*keys, *order))
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Deduplicate to the first row per key by ``order``, pre-aggregating before the shuffle."""
    deduplicated = df.groupBy(*keys).agg(
        F.min(build_sortable_struct(df, keys, order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(df.columns)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Deduplicate to the last row per key by ``order``, pre-aggregating before the shuffle."""
    deduplicated = df.groupBy(*keys).agg(
        F.max(build_sortable_struct(df, keys, order)).alias("_row")
    )
    return deduplicated.select(*keys, "_row.*").select(df.columns)


def repeat_rows(df: DataFrame, times: str) -> DataFrame:
    """Replicate each row by the count in its ``times`` column, and drop that column.

    Large counts are split into chunks first to distribute the copies across tasks.
    """
    columns = [name for name in df.columns if name != times]
    chunk_starts = F.sequence(F.lit(0), F.col(times) - 1, F.lit(_COPIES_PER_CHUNK))
    chunks = df.filter(F.col(times) > 0).withColumn("_start", F.explode(chunk_starts))
    repartitioned = chunks.repartition(
        get_shuffle_partitions(df.sparkSession), "_start", *columns
    )
    chunk_size = F.least(F.col(times) - F.col("_start"), F.lit(_COPIES_PER_CHUNK)).cast(
        "int"
    )
    return repartitioned.withColumn(
        "_copy", F.explode(F.array_repeat(F.lit(0), chunk_size))
    ).select(columns)
