import math

import numpy as np
import pytest

from tillwise.llm.sign_sketches import (
    SKETCH_BITS,
    hamming_distances,
    sign_sketch,
    hamming_threshold,
)


def test_hamming_distances_match_xor_popcount():
    rng = np.random.default_rng(1)
    left = [bytes(SKETCH_BITS // 8), *(rng.bytes(SKETCH_BITS // 8) for _ in range(4))]
    right = [b"\xff" * (SKETCH_BITS // 8), *left[:2]]
    expected = [
        [(int.from_bytes(a) ^ int.from_bytes(b)).bit_count() for b in right]
        for a in left
    ]
    assert hamming_distances(left, right).tolist() == expected
    assert hamming_distances([], right).shape == (0, 3)


def test_false_negative_rate_at_similarity_threshold_matches_target():
    rng, distances = np.random.default_rng(2), []
    for _ in range(4000):
        a, orthogonal = np.linalg.qr(rng.standard_normal((200, 2))).Q.T
        b = 0.9 * a + math.sqrt(1 - 0.9**2) * orthogonal
        distances.append(hamming_distances([sign_sketch(a)], [sign_sketch(b)]).item())
    assert 0.02 < np.mean(np.array(distances) > hamming_threshold(0.9, 0.05)) < 0.06
    assert max(distances) <= hamming_threshold(0.9, 1e-5)


@pytest.mark.parametrize("dimensions", [64, 768])
def test_random_vectors_yield_few_false_positives(dimensions):
    sketches = list(
        map(sign_sketch, np.random.default_rng(3).standard_normal((1000, dimensions)))
    )
    is_candidate = hamming_distances(
        sketches[:500], sketches[500:]
    ) <= hamming_threshold(0.9, 1e-5)
    assert is_candidate.sum() <= 2
