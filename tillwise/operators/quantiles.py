"""Global equal-frequency bucketing, equivalent to ``ntile`` without a single-task window.

A histogram identifies the bands that contain bucket boundaries, and only their rows are sorted.
All other rows are bucketed by comparison, so most of the table is never shuffled.
"""

from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from tillwise.functions.labels import classify
from tillwise.functions.numbers import integer_divide
from tillwise.operators.bands import get_band_id, band_totals
from tillwise.operators.ordering import SortOrder, number_rows
from tillwise.session import get_max_rows_per_group


class _BucketBoundary(NamedTuple):
    """A bucket's upper boundary for one measure: rank ``place`` of the ``rows`` in a ``band``."""

    measure: int
    band: int
    rows: int
    place: int


def _unpivot_measures(
    df: DataFrame, measures: Iterable[Column], *id_cols: str
) -> DataFrame:
    """Unpivot to one row per input row and ``_measure``, with its ``_value`` and ``_band``."""
    values = F.posexplode(F.array(*measures)).alias("_measure", "_value")
    return df.select(*id_cols, values).withColumn(
        "_band", get_band_id(F.col("_value").cast("double"))
    )


def _find_bucket_boundaries(
    unpivoted: DataFrame, buckets: int
) -> list[_BucketBoundary]:
    """Find the boundaries between buckets per measure. Remainder rows go to the first buckets."""
    if buckets < 2:
        raise ValueError(f"there must be at least two buckets, not {buckets}")
    bucket, total = F.col("bucket"), F.col("total")
    boundary_rank = bucket * integer_divide(total, F.lit(buckets)) + F.least(
        bucket, total % buckets
    )
    boundaries = (
        band_totals(
            unpivoted.select("_measure", "_band").toDF("measure", "band"), "measure"
        )
        .withColumn("bucket", F.explode(F.lit(list(range(1, buckets)))))
        .withColumn("place", boundary_rank - F.col("before"))
        .filter(F.col("place").between(1, F.col("rows")))
    )
    return sorted(
        _BucketBoundary(*row)
        for row in boundaries.select(*_BucketBoundary._fields).collect()
    )


def _rank_boundary_band_rows(
    unpivoted: DataFrame, boundaries: Sequence[_BucketBoundary], ties: SortOrder
) -> DataFrame:
    """Return the rows of bands containing a boundary, with their in-band rank in ``_place``."""
    band_sizes = {
        (boundary.measure, boundary.band): boundary.rows for boundary in boundaries
    }
    band_offsets = zip(accumulate(band_sizes.values(), initial=0), band_sizes)
    offset = classify(
        {
            n: (F.col("_measure") == m) & (F.col("_band") == b)
            for n, (m, b) in band_offsets
        }
    )
    band_rows = unpivoted.withColumn("_start", offset).dropna(subset=["_start"])
    order = [F.asc_nulls_last("_value"), *ties]
    if max(band_sizes.values()) <= get_max_rows_per_group(unpivoted.sparkSession):
        rank = F.row_number().over(Window.partitionBy("_start").orderBy(*order))
    else:
        band_rows = number_rows(band_rows, ["_start", *order]).rows
        rank = F.col("position") - F.col("_start")
    return band_rows.select(*unpivoted.columns, rank.alias("_place"))


def _assign_bucket(boundary_conditions: Iterable[Column]) -> Column:
    """Return the first bucket whose boundary condition holds, defaulting to the last bucket."""
    rules = dict(enumerate(boundary_conditions, start=1))
    return classify(rules, default=len(rules) + 1)


def with_bucket(
    df: DataFrame, measure: Column, ties: SortOrder, buckets: int = 5
) -> DataFrame:
    """Add a 1-based ``bucket``, ordering by a numeric measure (nulls last), then by ``ties``.

    Rows that tie on both may fall into different buckets. The input is scanned three times.
    """
    unpivoted = _unpivot_measures(df, [measure], *df.columns)
    boundaries = _find_bucket_boundaries(unpivoted, buckets)
    band, rank = F.col("_band"), F.col("_place")
    rows = unpivoted.filter(~band.isin([boundary.band for boundary in boundaries]))
    if boundaries:
        rows = rows.unionByName(
            _rank_boundary_band_rows(unpivoted, boundaries, ties),
            allowMissingColumns=True,
        )
    bucket = _assign_bucket(
        (band < b.band) | ((band == b.band) & (rank <= b.place)) for b in boundaries
    )
    return rows.select(*df.columns, bucket.alias("bucket"))


def _collect_boundary_rows(
    unpivoted: DataFrame, tie_break: str, buckets: int
) -> list[Row]:
    """Collect the row at each boundary returned by ``_find_bucket_boundaries``."""
    boundaries = _find_bucket_boundaries(unpivoted, buckets)
    if not boundaries:
        return []
    band_rows = _rank_boundary_band_rows(unpivoted, boundaries, [tie_break])
    candidates = band_rows.filter(
        F.col("_place").isin([b.place for b in boundaries])
    ).collect()
    rows_by_position = {
        (row["_measure"], row["_band"], row["_place"]): row for row in candidates
    }
    return [rows_by_position[b.measure, b.band, b.place] for b in boundaries]


def quantile_scores(
    df: DataFrame, measures: Mapping[str, Column], tie_break: str, buckets: int = 5
) -> dict[str, Column]:
    """Return a bucket expression for each numeric measure, in ascending order with nulls last.

    ``tie_break`` must be unique and non-null. Rows are compared with the last row of each bucket,
    so multiple scores need no join. The input is scanned several times, so materialize it first.
    """

    def is_within_boundary(value: Column, boundary: Row) -> Column:
        upper_bound = boundary["_value"]
        passes_tie_break = F.col(tie_break) <= boundary[tie_break]
        if upper_bound is None:
            return value.isNotNull() | passes_tie_break
        return (value < upper_bound) | ((value == upper_bound) & passes_tie_break)

    boundary_rows = _collect_boundary_rows(
        _unpivot_measures(df, measures.values(), tie_break), tie_break, buckets
    )
    return {
        name: _assign_bucket(
            is_within_boundary(value, row)
            for row in boundary_rows
            if row["_measure"] == index
        )
        for index, (name, value) in enumerate(measures.items())
    }


def approx_quantile_scores(
    df: DataFrame,
    measures: Mapping[str, Column],
    buckets: int = 5,
    accuracy: int = 1000,
) -> dict[str, Column]:
    """Approximate ``quantile_scores`` in one pass without sorting; equal values get equal scores.

    Each boundary has a relative rank error of at most ``1 / accuracy``.
    """
    sort_keys = {
        n: F.coalesce(m.cast("double"), F.lit(float("inf")))
        for n, m in measures.items()
    }
    probabilities = [bucket / buckets for bucket in range(1, buckets)]
    boundaries_by_measure = df.agg(
        *(
            F.percentile_approx(key, probabilities, accuracy)
            for key in sort_keys.values()
        )
    ).first()
    return {
        name: _assign_bucket(key <= boundary for boundary in boundaries or ())
        for (name, key), boundaries in zip(sort_keys.items(), boundaries_by_measure)
    }
