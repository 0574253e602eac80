"""64-bit hashing of words and word n-grams."""

import numpy as np
from xxhash import xxh3_64_intdigest

_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def hash_words(text: bytes) -> np.ndarray:
    """Split the text on ASCII whitespace and return the hash of each word, in order."""
    words = text.split()
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to 64-bit values."""
    mixed = values * _HASH_MULTIPLIER
    mixed ^= mixed >> np.uint64(29)
    return mixed


def hash_ngrams(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    """Return the hash of each n-gram of ``ngram_size`` consecutive words."""
    ngram_count = max(len(word_hashes) - ngram_size + 1, 0)
    hashes = word_hashes[:ngram_count]
    for offset in range(1, ngram_size):
        hashes = mix64(hashes)
        hashes += word_hashes[offset : offset + ngram_count]
    return hashes
