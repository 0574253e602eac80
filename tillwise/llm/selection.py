"""Filter documents by key, without shuffling their texts when the keys can be broadcast."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwise.sources.workspace import materialize

BROADCAST_KEYS = 500_000


def digest(column: str) -> Column:
    """Hash a value of any length to a 32-byte SHA-256 key. Nulls stay null."""
    return F.unhex(F.sha2(F.col(column).cast("string"), 256))


def _join_on_keys(
    docs: DataFrame, key: Column, keys_df: DataFrame, how: str
) -> DataFrame:
    distinct_keys = materialize(keys_df.distinct().toDF("wanted_key"))
    right_df = (
        F.broadcast(distinct_keys)
        if distinct_keys.count() <= BROADCAST_KEYS
        else distinct_keys
    )
    return docs.join(right_df, key == distinct_keys["wanted_key"], how)


def semi_join_keys(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows whose fixed-size join key is in the single-column ``keys_df``.

    Up to ``BROADCAST_KEYS`` distinct keys are broadcast; beyond that, both sides are shuffled.
    """
    return _join_on_keys(docs, key, keys_df, "semi")


def anti_join_keys(docs: DataFrame, key: Column, keys_df: DataFrame) -> DataFrame:
    """Return the rows with no match in ``keys_df``, the complement of ``semi_join_keys``."""
    return _join_on_keys(docs, key, keys_df, "anti")
