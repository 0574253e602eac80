"""Time series operators over calendar steps (days or months).

Sizes are bounded by the date range: a key has at most one step per day, regardless of row count.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tillwise.functions.numbers import single_bit_mask

_STEPS_PER_MASK = 60


def build_timelines(df: DataFrame, key: str, step: Column) -> DataFrame:
    """Collect each key's distinct ``steps`` into a sorted array, in one pre-aggregated shuffle."""
    return df.groupBy(key).agg(F.sort_array(F.collect_set(step)).alias("steps"))


def explode_timelines(df: DataFrame) -> DataFrame:
    """Explode timelines to one row per ``step``, with its ``previous_step`` and ``next_step``."""
    index = F.col("_index")
    return (
        df.select("*", F.posexplode("steps").alias("_index", "step"))
        .withColumn("previous_step", F.get("steps", index - 1))
        .withColumn("next_step", F.get("steps", index + 1))
        .drop("steps", "_index")
    )


def build_step_bitmasks(
    df: DataFrame, key: str, step: Column, *aggregates: Column
) -> DataFrame:
    """Encode each key's distinct integer steps as bitmasks, along with any extra ``aggregates``.

    Bitmasks allow hash aggregation, which is about twice as fast as ``build_timelines``, whose sets
    force Spark to sort its input. Null steps are grouped into a separate row.
    """
    bit_index = F.pmod("_step", _STEPS_PER_MASK)
    return (
        df.withColumn("_step", step)
        .groupBy(key, (F.col("_step") - bit_index).alias("_start"))
        .agg(F.bit_or(single_bit_mask(bit_index)).alias("_mask"), *aggregates)
    )


def extract_step_offsets(masks: DataFrame, key: str, within: int) -> DataFrame:
    """Decode ``build_step_bitmasks`` into ``offset`` rows from ``first_step``, up to ``within``."""
    mask, start = F.col("_mask"), F.col("_start")
    lowest_set_bit = F.bit_count(mask.bitwiseAND(-mask) - 1)
    bit_index = F.col("first_step") + F.col("offset") - start
    return (
        masks.withColumn(
            "first_step", F.min(start + lowest_set_bit).over(Window.partitionBy(key))
        )
        .withColumn("offset", F.explode(F.lit(list(range(within + 1)))))
        .filter(
            F.when(
                bit_index.between(0, _STEPS_PER_MASK - 1), F.bit_get(mask, bit_index)
            )
            == 1
        )
        .select(key, "first_step", "offset")
    )


def calendar_window(step: Column | str) -> WindowSpec:
    """Return an unpartitioned window for daily or monthly totals, which fit in a single task."""
    return Window.orderBy(step)


def fill_gaps(totals: DataFrame, step: str) -> DataFrame:
    """Zero-fill missing steps in a table that has one row of totals per integer step."""
    gap_end = F.coalesce(F.lead(step).over(calendar_window(step)) - 1, step)
    filled = totals.withColumn("_until", gap_end).withColumn(
        "_step", F.explode(F.sequence(step, "_until"))
    )
    is_original = F.col("_step") == F.col(step)
    metrics = [
        F.when(is_original, F.col(c)).otherwise(0).alias(c)
        for c in totals.columns
        if c != step
    ]
    return filled.select(F.col("_step").alias(step), *metrics)
