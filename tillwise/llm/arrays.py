"""Vectorized Arrow and NumPy helpers for batches of text."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def decode_utf8(values: pa.Array) -> pa.Array:
    """Decode binary values as UTF-8, replacing invalid sequences with U+FFFD."""
    try:
        return values.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array(
            [value.decode(errors="replace") for value in values.to_pylist()]
        )


def join_strings(texts: pa.Array, separator: str) -> str:
    """Join an array of strings into a single string using ``separator``."""
    return pc.binary_join(pa.ListArray.from_arrays([0, len(texts)], texts), separator)[
        0
    ].as_py()


def code_points(text: str) -> np.ndarray:
    """Return the Unicode code point of each character."""
    return np.frombuffer(text.encode("utf-32-le"), "<u4")


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def split_binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the raw bytes of ``values`` between consecutive element offsets as a binary array."""
    byte_offsets = pa.array(offsets * values.itemsize, pa.int32()).buffers()[1]
    buffers = [None, byte_offsets, pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def map_and_join(lists: pa.ListArray, func: Callable[[pa.Array], pa.Array]) -> pa.Array:
    """Apply ``func`` to the deduplicated list elements, then concatenate each list's results."""
    encoded = lists.values.dictionary_encode()
    results = func(encoded.dictionary).take(encoded.indices)
    return pc.binary_join(
        pa.ListArray.from_arrays(lists.offsets, results), pa.scalar(b"")
    )


class MemoizedFunction:
    """Memoize a vectorized string-to-bytes function. Keys must be distinct within each call.

    When the cache is full, the newer half is evicted, since frequent strings tend to appear early.
    """

    def __init__(
        self, func: Callable[[pa.Array], pa.Array], capacity_bytes: int = 40 << 20
    ):
        self._function = func
        self._capacity = capacity_bytes
        self._keys = pa.array([], pa.string())
        self._results = pa.array([], pa.binary())

    def __call__(self, keys: pa.Array) -> pa.Array:
        input_indices = pc.index_in(self._keys, keys).fill_null(len(keys)).to_numpy()
        cache_indices = np.full(len(keys) + 1, -1)
        cache_indices[input_indices] = np.arange(len(input_indices))
        misses = np.flatnonzero(cache_indices[:-1] < 0)
        cache_indices[misses] = len(input_indices) + np.arange(len(misses))
        if len(misses):
            self._results = pa.concat_arrays(
                [self._results, self._function(keys.take(misses))]
            )
            self._keys = pa.concat_arrays([self._keys, keys.take(misses)])
        results = self._results.take(cache_indices[:-1])
        while self._keys.nbytes + self._results.nbytes > self._capacity:
            half = len(self._keys) // 2
            self._keys, self._results = self._keys[:half], self._results[:half]
        return results
