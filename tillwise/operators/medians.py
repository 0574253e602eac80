"""Exact medians for groups of any size.

The input is first reduced to value counts, which are usually small. Spark's exact percentile keeps
a group's distinct values in one task's memory, so it is used only when cardinality is low enough.
Otherwise the values are range-partitioned into slices, whose totals locate the median.
"""

import math
import sys
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwise.operators.bands import get_band_id, band_totals
from tillwise.operators.ordering import SLICE_COL, sort_into_slices
from tillwise.session import get_max_rows_per_group
from tillwise.sources.workspace import materialize


def value_counts(df: DataFrame, column: str, by: str) -> DataFrame:
    """Count the ``rows`` for each ``value`` of a column per ``by``, and materialize the result."""
    value = F.col(column).cast("double").alias("value")
    return materialize(df.groupBy(by, value).agg(F.count("*").alias("rows")))


def _filter_valid_counts(counts: DataFrame, by: str) -> DataFrame:
    return counts.dropna(subset=[by, "value"]).filter(F.col("rows") > 0)


def _contains_median(rows_before: Column, total: Column) -> Column:
    return (rows_before * 2 <= total) & ((rows_before + F.col("rows")) * 2 >= total)


def _band() -> Column:
    """Return the band ID of ``value``. Infinities map to the outermost bands; NaN acts as null."""
    value = F.col("value")
    max_double = F.lit(sys.float_info.max)
    clamped = F.greatest(-max_double, F.least(value, max_double))
    return get_band_id(F.when(value.isNotNull() & ~F.isnan(value), clamped))


def band_counts(counts: DataFrame, *by: str) -> DataFrame:
    """Roll up ``value_counts`` by band, with its minimum value and count of distinct ``values``."""
    aggregates = F.min("value").alias("value"), F.sum("rows").alias("rows")
    bands = counts.groupBy(*by, _band().alias("band")).agg(
        *aggregates, F.count("*").alias("values")
    )
    return bands.drop("band")


def max_values_per_group(bands: DataFrame, by: str) -> int:
    """Return the maximum number of distinct values in any group of ``band_counts``."""
    sizes = (
        _filter_valid_counts(bands, by).groupBy(by).agg(F.sum("values").alias("values"))
    )
    largest = sizes.orderBy(F.desc("values")).first()
    return largest["values"] if largest else 0


def _medians_by_slices(counts: DataFrame, by: str) -> DataFrame:
    rows_before = F.col("before")
    row_count = F.col("rows")
    contains_median = _contains_median(rows_before, F.col("total"))
    banded = sort_into_slices(counts, [by, "value"]).withColumnRenamed(
        SLICE_COL, "band"
    )
    median_bands = (
        band_totals(banded, by, weight="rows").filter(contains_median).drop("rows")
    )
    band_window = Window.partitionBy(by, "band").orderBy("value")
    running_count = F.sum(row_count).over(
        band_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        banded.join(median_bands, [by, "band"])
        .withColumn("before", rows_before + running_count - row_count)
        .filter(contains_median)
        .groupBy(by)
        .agg((F.min("value") / 2 + F.max("value") / 2).alias("median"))
    )


def medians_from_counts(
    counts: DataFrame, by: str, at_most: int | None = None
) -> DataFrame:
    """Compute the ``median`` per non-null ``by`` from a table with the ``value_counts`` schema.

    An even count gives the mean of the two middle values. Groups without values are omitted. Pass
    ``at_most``, an upper bound on distinct values per group, to skip the scan that counts them.
    """
    valid_counts = _filter_valid_counts(counts, by)
    limit = get_max_rows_per_group(counts.sparkSession)
    if at_most is None:
        fits_in_memory = (
            valid_counts.groupBy(by).count().filter(F.col("count") > limit).isEmpty()
        )
    else:
        fits_in_memory = at_most <= limit
    if fits_in_memory:
        return valid_counts.groupBy(by).agg(
            F.percentile("value", 0.5, F.col("rows")).alias("median")
        )
    return _medians_by_slices(valid_counts, by)


def medians_for_large_groups(counts: DataFrame, bands: DataFrame, by: str) -> DataFrame:
    """Compute ``medians_from_counts`` for a few large groups, such as entire columns.

    The ``band_counts`` identify the band containing each median. Clamping all values to that band
    preserves the median and leaves few distinct values to shuffle.
    """
    group_window = Window.partitionBy(by)
    row_count = F.col("rows")
    rows_before = F.sum(row_count).over(group_window.orderBy("band")) - row_count
    median_bounds = (
        _filter_valid_counts(bands, by)
        .groupBy(by, _band().alias("band"))
        .agg(
            F.min("value").alias("low"),
            *(F.sum(name).alias(name) for name in ("rows", "values"))
        )
        .withColumn("high", F.lead("low").over(group_window.orderBy("band")))
        .withColumn(
            "is_middle",
            _contains_median(rows_before, F.sum(row_count).over(group_window)),
        )
        .filter("is_middle")
        .groupBy(by)
        .agg(F.min("low"), F.min("high"), F.sum("values"))
        .collect()
    )
    value = F.col("value")
    for name, low, high, _ in median_bounds:
        clamped = F.least(F.greatest("value", F.lit(low)), F.lit(high))
        value = F.when(F.col(by) == name, clamped).otherwise(value)
    clamped_counts = (
        _filter_valid_counts(counts, by)
        .groupBy(by, value.alias("value"))
        .agg(F.sum(row_count).alias("rows"))
    )
    max_distinct = max((num_values for *_, num_values in median_bounds), default=0)
    return medians_from_counts(clamped_counts, by, at_most=max_distinct + 1)


def group_medians(df: DataFrame, column: str, by: str) -> DataFrame:
    """Compute the ``median`` of a column's finite values per non-null ``by``."""
    return medians_from_counts(value_counts(df, column, by), by)


def column_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute the global median of each column in a single scan."""
    unpivoted = df.unpivot([], list(columns), "column", "value")
    medians = dict(group_medians(unpivoted, "value", by="column").collect())
    return {column: medians.get(column) for column in columns}
