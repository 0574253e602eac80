"""Bin numeric values into narrow bands to locate a rank without a global sort.

Counting rows per band reduces any table to a small histogram before the shuffle. The histogram
identifies the band containing the target rank, so only that band's rows need to be sorted.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each band has a relative width of about 0.4%; all finite doubles fit in fewer than 400,000 bands.
_BANDS_PER_LOG_UNIT = 256
_NULL_BAND = 2**31 - 1


def get_band_id(value: Column) -> Column:
    """Return a log-scale band ID that is non-decreasing in the value. Nulls sort last."""
    scaled = F.signum(value) * F.log1p(F.abs(value)) * _BANDS_PER_LOG_UNIT
    return F.coalesce(scaled.cast("int"), F.lit(_NULL_BAND))


def band_totals(df: DataFrame, group: str, weight: str | None = None) -> DataFrame:
    """Count each ``band``'s ``rows``, the rows ``before`` it and the ``total``, per ``group``.

    If a ``weight`` column is given, it is summed instead of counting rows.
    """
    group_window = Window.partitionBy(group)
    return (
        df.groupBy(group, "band")
        .agg((F.sum(weight) if weight else F.count("*")).alias("rows"))
        .withColumn(
            "before", F.sum("rows").over(group_window.orderBy("band")) - F.col("rows")
        )
        .withColumn("total", F.sum("rows").over(group_window))
    )
