"""Generic data cleaning steps. Chain them with ``DataFrame.transform``."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.functions.dates import ISO_FORMAT, parse_date
from tillwise.functions.numbers import parse_number
from tillwise.functions.text import MISSING_MARKERS, null_if_missing, strip, title_case
from tillwise.operators.medians import (
    band_counts,
    column_medians,
    group_medians,
    medians_from_counts,
    medians_for_large_groups,
    max_values_per_group,
)
from tillwise.sources.workspace import materialize


def _transform_columns(
    df: DataFrame, columns: Iterable[str], func: Callable[[Column], Column]
) -> DataFrame:
    return df.withColumns({name: func(F.col(name)) for name in columns})


def normalize_nulls(
    df: DataFrame, markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Replace empty strings and missing-value markers with null in an all-string DataFrame."""
    return _transform_columns(
        df, df.columns, lambda text: null_if_missing(text, markers)
    )


def is_all_null(columns: Iterable[str]) -> Column:
    """Return a condition that is true when all the given columns are null."""
    return F.coalesce(*(F.col(name).cast("string") for name in columns)).isNull()


def drop_blank_rows(df: DataFrame) -> DataFrame:
    """Drop rows in which every column is null."""
    return df.filter(~is_all_null(df.columns))


def count_duplicates(df: DataFrame) -> DataFrame:
    """Return each distinct row with its count in ``copies``; nulls compare equal."""
    return df.groupBy(df.columns).agg(F.count("*").alias("copies"))


def coerce_numeric(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Parse strings as doubles; anything other than a finite decimal becomes null."""
    return _transform_columns(df, columns, parse_number)


def parse_dates(
    df: DataFrame, column: str, formats: Sequence[str] = (ISO_FORMAT,)
) -> DataFrame:
    """Parse strings as dates using the first matching format; unparseable values become null."""
    return _transform_columns(df, [column], lambda text: parse_date(text, formats))


def standardize_labels(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Trim whitespace and convert to title case."""
    return _transform_columns(
        _transform_columns(df, columns, strip), columns, title_case
    )


def enforce_domain(
    df: DataFrame, column: str, allowed: Sequence[Any], default: Any
) -> DataFrame:
    """Replace nulls and values not in ``allowed`` with ``default``."""
    return _transform_columns(
        df, [column], lambda c: F.when(c.isin(*allowed), c).otherwise(default)
    )


def replace_sentinels_with_null(
    df: DataFrame, column: str, sentinels: Sequence[Any]
) -> DataFrame:
    """Replace sentinel values that mean "unknown" with null."""
    return _transform_columns(
        df, [column], lambda value: F.when(~value.isin(*sentinels), value)
    )


def _fill_by_group(
    df: DataFrame, column: str, by: str, medians: DataFrame
) -> DataFrame:
    joined = df.join(medians.toDF(by, "_median"), by, "left")
    return joined.withColumn(column, F.coalesce(column, "_median")).select(df.columns)


def _fill_constants(
    df: DataFrame, columns: Sequence[str], values: Mapping[str, Any]
) -> DataFrame:
    return df.withColumns(
        {c: F.coalesce(c, F.lit(values.get(c)).cast("double")) for c in columns}
    )


def impute_group_median(df: DataFrame, column: str, by: str) -> DataFrame:
    """Fill nulls with the exact median of their group. Rows with a null ``by`` are unchanged."""
    return _fill_by_group(df, column, by, materialize(group_medians(df, column, by)))


def impute_median(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Fill nulls with the exact median of their column. All-null columns stay null."""
    return _fill_constants(df, columns, column_medians(df, columns))


def impute_in_two_steps(
    df: DataFrame, column: str, by: str, others: Sequence[str]
) -> DataFrame:
    """Impute ``column`` with group medians, then ``column`` and ``others`` with global medians.

    Equivalent to ``impute_group_median`` followed by ``impute_median``, but all medians come from
    a single value-count aggregation, to which the group imputation is also applied.
    """

    def build_cell(name: str, group: Column) -> Column:
        value = F.col(name).cast("double").alias("value")
        return F.struct(F.lit(name).alias("column"), group.alias("group"), value)

    cells = F.array(
        build_cell(column, F.col(by)),
        *(build_cell(name, F.lit(None)) for name in others)
    )
    counts = materialize(count_duplicates(df.select(F.inline(cells))))
    counts = counts.withColumnRenamed("copies", "rows")
    bands = materialize(band_counts(counts, "column", "group"))
    medians_by_group = materialize(
        medians_from_counts(
            counts, "group", at_most=max_values_per_group(bands, "group")
        )
    )
    counts, bands = (
        _fill_by_group(table, "value", "group", medians_by_group)
        for table in (counts, bands)
    )
    global_medians = medians_for_large_groups(counts, bands, "column")
    filled = _fill_by_group(df, column, by, medians_by_group)
    return _fill_constants(filled, [column, *others], dict(global_medians.collect()))
