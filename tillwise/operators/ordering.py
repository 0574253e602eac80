"""Order-dependent operations that avoid single-task windows.

Spark processes each window partition in one task: the whole table for a global rank, or perhaps a
third of it for a hot key. This module instead range-partitions the rows into consecutive *slices*
of similar size. Each slice is processed independently, and one summary row per slice carries state
across slice boundaries.
"""

from collections.abc import Callable, Sequence
from decimal import Decimal
from functools import reduce
from itertools import accumulate
from operator import or_
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise.sources.workspace import materialize

SLICE_COL = "_slice"
_SLICE_POSITION_COL = "_place"
_MAY_SPAN_COL = "_may_span"

# monotonically_increasing_id stores the row index within a partition in its lower 33 bits.
_SLICE_POSITION_MASK = 2**33 - 1

SortOrder = Sequence[Column | str]


def sort_into_slices(df: DataFrame, order: SortOrder) -> DataFrame:
    """Range-partition and sort a table, adding each row's slice ID and position in the slice.

    Range boundaries are sampled, so the result is materialized to keep them stable downstream.
    """
    # Break ties by source partition so that equal sort keys do not all land in one slice.
    partitioned = df.withColumn("_origin", F.spark_partition_id()).repartitionByRange(
        *order, "_origin"
    )
    slice_cols = {
        SLICE_COL: F.spark_partition_id(),
        _SLICE_POSITION_COL: F.monotonically_increasing_id().bitwiseAND(
            _SLICE_POSITION_MASK
        )
        + 1,
    }
    return materialize(
        partitioned.drop("_origin").sortWithinPartitions(*order).withColumns(slice_cols)
    )


def _compute_slice_offsets(
    sliced: DataFrame, *aggregates: Column
) -> list[tuple[Column, int | Decimal]]:
    """Return each additive aggregate's total over a row's preceding slices, and its grand total."""
    # Collects only one row per shuffle partition, regardless of table size.
    totals_by_slice = {
        slice_id: totals
        for slice_id, *totals in sliced.groupBy(SLICE_COL).agg(*aggregates).collect()
    }
    zeros = [0] * len(aggregates)
    ordered_totals = [
        totals_by_slice.get(slice_id, zeros)
        for slice_id in range(max(totals_by_slice, default=0) + 1)
    ]
    results = []
    for subtotals in zip(*ordered_totals):
        *offsets, grand_total = accumulate(
            (subtotal or 0 for subtotal in subtotals), initial=0
        )
        results.append((F.get(F.lit(offsets), SLICE_COL), grand_total))
    return results


class NumberedRows(NamedTuple):
    """Rows with a ``position`` from 1 to ``size``."""

    rows: DataFrame
    size: int


def number_rows(df: DataFrame, order: SortOrder) -> NumberedRows:
    """Compute a global ``row_number``. Ties are broken arbitrarily."""
    sliced = sort_into_slices(df, order)
    [(offset, size)] = _compute_slice_offsets(sliced, F.count("*"))
    return NumberedRows(
        sliced.select(
            *df.columns, (offset + F.col(_SLICE_POSITION_COL)).alias("position")
        ),
        size,
    )


class AccumulatedRows(NamedTuple):
    """Rows with a ``position`` from 1 to ``size`` and a ``running_total`` ending at ``total``."""

    rows: DataFrame
    size: int
    total: int | Decimal


def accumulate_rows(
    df: DataFrame, order: SortOrder, amount_col: str
) -> AccumulatedRows:
    """Compute a global ``row_number`` and running sum."""
    sliced = sort_into_slices(df, order)
    count_stats, sum_stats = _compute_slice_offsets(
        sliced, F.count("*"), F.sum(amount_col)
    )
    (row_offset, size), (amount_offset, total) = count_stats, sum_stats
    running_window = _cumulative_window(
        Window.partitionBy(SLICE_COL).orderBy(_SLICE_POSITION_COL), 0
    )
    rows = sliced.select(
        *df.columns,
        (row_offset + F.col(_SLICE_POSITION_COL)).alias("position"),
        (amount_offset + F.sum(amount_col).over(running_window)).alias("running_total"),
    )
    return AccumulatedRows(rows, size, total)


def _cumulative_window(window: WindowSpec, offset: int) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, offset)


class SliceWindowFunction(NamedTuple):
    """A window function decomposed for per-slice evaluation.

    ``inside`` computes the local result within the row's slice. ``summary`` aggregates a key's
    rows in one slice, and ``carried`` derives the carry-over value from the other slices'
    summaries. ``combined`` merges the local and carry-over values.
    """

    inside: Callable[[WindowSpec], Column]
    summary: Column
    carried: Callable[[Column, WindowSpec], Column]
    combined: Callable[[Column, Column], Column]


def previous_non_null(value: Column) -> SliceWindowFunction:
    """Build a window function for the last non-null value before the current row."""

    def last_preceding(column: Column, window: WindowSpec) -> Column:
        return F.last(column, ignorenulls=True).over(_cumulative_window(window, -1))

    summary = F.max_by(value, F.when(value.isNotNull(), F.col(_SLICE_POSITION_COL)))
    return SliceWindowFunction(
        lambda w: last_preceding(value, w), summary, last_preceding, F.coalesce
    )


def following(value: Column) -> SliceWindowFunction:
    """Build a ``lead`` window function: the next row's value, or null for the last row."""
    wrapped = F.struct(value.alias("value"))
    return SliceWindowFunction(
        lambda window: F.lead(wrapped).over(window),
        F.min_by(wrapped, _SLICE_POSITION_COL),
        lambda first_value, window: F.lead(first_value).over(window),
        lambda local, carry: F.coalesce(local, carry)["value"],
    )


def running_sum(value: Column) -> SliceWindowFunction:
    """Build a window function that sums a non-null value up to and including the current row."""
    return SliceWindowFunction(
        lambda window: F.sum(value).over(_cumulative_window(window, 0)),
        F.sum(value),
        lambda subtotal, window: F.sum(subtotal).over(_cumulative_window(window, -1)),
        lambda local, carry: local + F.coalesce(carry, F.lit(0)),
    )


def slice_by_key(df: DataFrame, key: str, order: SortOrder) -> DataFrame:
    """Prepare a table for ``over_slices`` by sorting on a non-null ``key``, then on ``order``."""
    sliced = sort_into_slices(df, [key, *order])
    # A key that spans slices must be the first key of one of them, so one row per slice suffices.
    first_keys = sliced.filter(F.col(_SLICE_POSITION_COL) == 1).select(
        key, F.lit(True).alias(_MAY_SPAN_COL)
    )
    return sliced.join(F.broadcast(first_keys.distinct()), key, "left")


def over_slices(
    sliced: DataFrame, key: str, **outputs: SliceWindowFunction
) -> DataFrame:
    """Apply window functions per ``key``, scaling to any number of rows per key.

    ``sliced`` must come from ``slice_by_key``, optionally filtered. The result can be passed to
    this function again.
    """
    local_window = Window.partitionBy(key, SLICE_COL, _MAY_SPAN_COL).orderBy(
        _SLICE_POSITION_COL
    )
    cross_slice_window = Window.partitionBy(key).orderBy(SLICE_COL)
    carry_cols = {name: f"_carried_{name}" for name in outputs}
    carry_values = (
        sliced.filter(_MAY_SPAN_COL)
        .groupBy(key, SLICE_COL)
        .agg(*(f.summary.alias(carry_cols[name]) for name, f in outputs.items()))
        .withColumns(
            {
                carry_cols[n]: f.carried(F.col(carry_cols[n]), cross_slice_window)
                for n, f in outputs.items()
            }
        )
        .filter(
            reduce(or_, (F.col(column).isNotNull() for column in carry_cols.values()))
        )
    )
    results = {
        n: f.combined(f.inside(local_window), F.col(carry_cols[n]))
        for n, f in outputs.items()
    }
    # Only a slice's first and last keys can span slices, so at most two rows each are broadcast.
    joined = sliced.join(F.broadcast(carry_values), [key, SLICE_COL], "left")
    return joined.withColumns(results).drop(*carry_cols.values())
