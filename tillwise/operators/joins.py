"""Joins that keep tasks balanced when the join key is heavily skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwise.operators.ordering import over_slices, previous_non_null, slice_by_key
from tillwise.session import MAX_IN_LIST_KEYS, get_shuffle_partitions


def splittable_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a lookup table with few rows per key, letting Spark split hot keys across tasks.

    Adaptive query execution splits a skewed partition only if no aggregation before or after the
    join shares its shuffle. Packing the join keys into one struct gives the join its own shuffle.
    It also makes the join null-safe: null keys match each other.
    """
    join_key = F.struct(*keys).alias("_key")
    joined = rows.select("*", join_key).join(
        lookup.select("*", join_key).drop(*keys), "_key", how
    )
    return joined.drop("_key")


def semi_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows whose keys are non-null and present in ``other``."""
    distinct_keys = other.select(*keys).distinct()
    return splittable_join(rows.dropna(subset=keys), distinct_keys, keys, "semi")


def anti_join(rows: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows with a null key or no match in ``other``: the complement of ``semi_join``."""
    return splittable_join(rows, other.select(*keys).dropna().distinct(), keys, "anti")


def prune_by_range(rows: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Filter rows to the min/max range of ``column`` in ``other``.

    The predicate is pushed down to the Parquet reader, so a subsequent join skips files outside
    the range.
    """
    min_value, max_value = other.agg(F.min(column), F.max(column)).first()
    return rows.filter(F.col(column).between(F.lit(min_value), F.lit(max_value)))


def prune_by_keys(rows: DataFrame, other: DataFrame, column: str) -> DataFrame:
    """Filter rows to the values of ``column`` in ``other``, or their range if there are too many.

    If the files are sorted by the column, the Parquet reader scans only the matching pages.
    """
    key_rows = other.select(column).dropna().distinct().take(MAX_IN_LIST_KEYS + 1)
    if len(key_rows) > MAX_IN_LIST_KEYS:
        return prune_by_range(rows, other, column)
    return rows.filter(F.col(column).isin([key for (key,) in key_rows]))


def salted_join(
    rows: DataFrame, lookup: DataFrame, key: str, spread_by: str
) -> DataFrame:
    """Inner join to a lookup table with one row per key, salting with a hash of ``spread_by``.

    Each lookup row is replicated only for the salts that occur with its key, so a key with one row
    needs only one copy.
    """
    num_salts = 4 * get_shuffle_partitions(rows.sparkSession)
    salted = rows.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    salted_lookup = lookup.join(salted.select(key, "_salt").distinct(), key)
    return salted.join(salted_lookup, [key, "_salt"]).drop("_salt")


def as_of_join(
    rows: DataFrame, versions: DataFrame, key: str, at: str, since: str, out: str
) -> DataFrame:
    """Join each row to the latest version of its key with ``since`` at or before its ``at``.

    The version is added as the struct column ``out``, which is null if none is effective yet. Keys
    must not be null. Versions must be unique per key and time; a null ``since`` means no start
    bound. Both sides are merged in one sorted pass, avoiding a fan-out to every version of a key.
    """
    payload_cols = [name for name in versions.columns if name != key]
    timeline = versions.select(
        key, F.col(since).alias("_time"), F.struct(*payload_cols).alias("_version")
    ).unionByName(rows.withColumn("_time", F.col(at)), allowMissingColumns=True)
    is_left_row = F.col("_version").isNull()
    sliced = slice_by_key(timeline, key, ["_time", is_left_row])
    filled = over_slices(sliced, key, **{out: previous_non_null(F.col("_version"))})
    return filled.filter(is_left_row).select(*rows.columns, out)
