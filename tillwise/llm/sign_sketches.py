"""32-byte SimHash sketches that estimate the angle between two vectors of any dimension.

Based on Charikar, "Similarity estimation techniques from rounding algorithms" (STOC 2002). Each bit
records which side of a random hyperplane a vector lies on. For two vectors, the probability that a
bit differs is their angle divided by pi.
"""

import math
from collections.abc import Sequence
from functools import lru_cache

import numpy as np

SKETCH_BITS = 256

_SEED = 78


@lru_cache(maxsize=4)
def _generate_hyperplanes(dimensions: int) -> np.ndarray:
    return np.random.default_rng([_SEED, dimensions]).standard_normal(
        (dimensions, SKETCH_BITS)
    )


def sign_sketch(vector: np.ndarray) -> bytes:
    """Return the packed sign bits of the vector's random projections, one per hyperplane."""
    return np.packbits(vector @ _generate_hyperplanes(len(vector)) > 0).tobytes()


def hamming_distances(left: Sequence[bytes], right: Sequence[bytes]) -> np.ndarray:
    """Return the pairwise Hamming distance matrix, with shape ``(len(left), len(right))``."""

    def to_word_major(sketches: Sequence[bytes]) -> np.ndarray:
        return (
            np.frombuffer(b"".join(sketches), np.uint64)
            .reshape(-1, SKETCH_BITS // 64)
            .T.copy()
        )

    distances = np.zeros((len(left), len(right)), np.uint16)
    for left_words, right_words in zip(to_word_major(left), to_word_major(right)):
        distances += np.bitwise_count(left_words[:, None] ^ right_words)
    return distances


def hamming_threshold(cosine: float, max_false_negative_rate: float) -> int:
    """Return the smallest Hamming cutoff within the false negative limit at this cosine."""
    flip_prob = math.acos(cosine) / math.pi
    tail_prob = 0.0
    for bits in range(SKETCH_BITS, 0, -1):
        tail_prob += (
            math.comb(SKETCH_BITS, bits)
            * flip_prob**bits
            * (1 - flip_prob) ** (SKETCH_BITS - bits)
        )
        if tail_prob > max_false_negative_rate:
            return bits
    return 0
