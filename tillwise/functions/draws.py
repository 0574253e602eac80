"""Deterministic pseudorandom values.

Each value is a hash of a seed, a salt and the row's key. Unlike ``rand``, it is stable across row
ordering, partitioning and task retries.
"""

from collections.abc import Mapping, Sequence
from datetime import date
from itertools import accumulate
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F

from tillwise.functions.labels import classify

DEFAULT_SEED = 77


class RowRandom:
    """Per-row random value generator. Different salts produce independent values."""

    def __init__(self, seed: int, *key: Column | str):
        self._seed = seed
        self._key = key

    def bits(self, salt: str) -> Column:
        """Return a random 64-bit integer, usable as a sort key to randomize row order."""
        return F.xxhash64(*self._key, F.lit(f"{self._seed}:{salt}"))

    def uniform(self, salt: str) -> Column:
        """Return a uniformly distributed double in ``[0, 1)``."""
        return F.shiftrightunsigned(self.bits(salt), 11) / float(2**53)

    def below(self, salt: str, bound: Column | int) -> Column:
        """Return a random integer in ``[0, bound)``."""
        return F.pmod(self.bits(salt), F.lit(bound))

    def chance(self, salt: str, rate: float) -> Column:
        """Return true with probability ``rate`` for each key."""
        if not 0 <= rate <= 1:
            raise ValueError(f"the rate of {salt} must lie between 0 and 1, not {rate}")
        return self.uniform(salt) < rate

    def choice(self, salt: str, options: Sequence[Any]) -> Column:
        """Sample one of ``options`` uniformly."""
        return F.get(F.lit(list(options)), self.below(salt, len(options)).cast("int"))

    def weighted(self, salt: str, weights: Mapping[Any, int]) -> Column:
        """Sample a key from ``weights`` with probability proportional to its weight."""
        sample = self.below(salt, sum(weights.values()))
        cumulative_weights = zip(weights, accumulate(weights.values()))
        return classify(
            {option: sample < bound for option, bound in cumulative_weights}
        )

    def day(self, salt: str, start_date: date, end_date: Column | date) -> Column:
        """Return a random date between ``start_date`` and ``end_date``, inclusive."""
        num_days = F.datediff(F.lit(end_date), F.lit(start_date)) + 1
        return F.date_add(F.lit(start_date), self.below(salt, num_days).cast("int"))
