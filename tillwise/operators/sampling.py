"""Exact-size sampling that is reproducible for a given seed."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.functions.draws import RowRandom
from tillwise.functions.numbers import integer_divide
from tillwise.operators.ordering import number_rows
from tillwise.sources.workspace import materialize


def stratified_sample(
    df: DataFrame, strata: Sequence[str], key: str, fraction: Fraction, seed: int
) -> DataFrame:
    """Sample ``fraction`` of each stratum without replacement, rounding the sample size up.

    ``key`` must be unique. Adds a 1-based ``draw_no``, ``stratum_size`` and the ``weight`` that
    scales the sample back to the stratum. The whole table is shuffled in one range-partitioned
    sort, so strata can be of any size.
    """
    if not 0 < fraction <= 1:
        raise ValueError(f"the share must be above 0 and at most 1, not {fraction}")
    numbered = number_rows(df, [*strata, RowRandom(seed, key).bits("sample"), key]).rows
    # Struct equality is null-safe, so a null label forms its own stratum.
    numbered = numbered.withColumn("_stratum", F.struct(*strata))
    stratum_sizes = numbered.groupBy("_stratum").agg(
        F.min("position").alias("_first"), F.count("*").alias("stratum_size")
    )
    scaled = F.col("stratum_size") * fraction.numerator + (fraction.denominator - 1)
    sample_size = integer_divide(scaled, F.lit(fraction.denominator))
    return (
        numbered.join(materialize(stratum_sizes), "_stratum")
        .withColumn("draw_no", F.col("position") - F.col("_first") + 1)
        .filter(F.col("draw_no") <= sample_size)
        .withColumn("weight", F.col("stratum_size") / sample_size)
        .select(*df.columns, "draw_no", "stratum_size", "weight")
    )
