"""Patched frame-of-reference (PFOR) codec for unsigned 32-bit integers, vectorized across blocks.

Based on Zukowski, Héman, Nes and Boncz, "Super-scalar RAM-CPU cache compression" (ICDE 2006).
Each block of 128 values has the following little-endian layout:

    minimum u32 | width u8 | exceptions u8 | patch size u8
    one 16-byte bit plane for each of the low ``width`` bits of (value - minimum)
    per exception: its position u8, and its remaining high bits in ``patch size`` bytes
"""

import numpy as np

BLOCK_SIZE = 128

_HEADER_DTYPE = np.dtype(
    [("minimum", "<u4"), ("width", "u1"), ("exceptions", "u1"), ("patch", "u1")]
)
_EXCEPTION_DTYPE = np.dtype([("position", "u1"), ("high", "<u4")])
_BIT_PLANE_BYTES = BLOCK_SIZE // 8


def _bit_length(values: np.ndarray) -> np.ndarray:
    return np.frexp(values.astype(np.float64))[1]


def _build_prefix_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    return np.arange(width) < lengths[:, None]


def _compute_block_layout(headers: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return each block's size in bytes, and byte masks for headers, bit planes and exceptions."""
    width, n_exceptions, patch_size = (
        headers[name].astype(int) for name in _HEADER_DTYPE.names[1:]
    )
    header_size = np.full_like(width, _HEADER_DTYPE.itemsize)
    sizes = np.stack(
        [header_size, width * _BIT_PLANE_BYTES, n_exceptions * (1 + patch_size)], axis=1
    )
    sections = np.tile(np.arange(3, dtype=np.uint8), len(headers)).repeat(sizes.ravel())
    return sizes.sum(axis=1), [sections == section for section in range(3)]


def encode_blocks(values: np.ndarray, percentile: float) -> tuple[bytes, np.ndarray]:
    """Encode a non-empty array and return the encoded bytes and the size of each block.

    The last block is padded with the last value. Each block uses the smallest bit width that fits
    ``percentile`` percent of its values.
    """
    blocks = np.pad(values, (0, -len(values) % BLOCK_SIZE), "edge").reshape(
        -1, BLOCK_SIZE
    )
    sorted_blocks = np.sort(blocks, axis=1)
    minimum = sorted_blocks[:, 0]
    width = _bit_length(
        sorted_blocks[:, max(int(np.ceil(BLOCK_SIZE * percentile / 100)) - 1, 0)]
        - minimum
    )
    offsets = blocks - minimum[:, None]
    high_bits = offsets >> width[:, None].astype(np.uint32)
    block_indices, positions = np.nonzero(high_bits)

    headers = np.empty(len(blocks), _HEADER_DTYPE)
    headers["minimum"], headers["width"] = minimum, width
    headers["exceptions"] = np.bincount(block_indices, minlength=len(blocks))
    headers["patch"] = (_bit_length(sorted_blocks[:, -1] - minimum) - width + 7) // 8
    planes = np.empty((len(blocks), width.max(), _BIT_PLANE_BYTES), np.uint8)
    for bit in range(width.max()):
        is_set = offsets & (1 << bit) != 0
        planes[:, bit] = np.packbits(is_set, bitorder="little").reshape(
            -1, _BIT_PLANE_BYTES
        )
    exceptions = np.empty(len(positions), _EXCEPTION_DTYPE)
    exceptions["position"], exceptions["high"] = (
        positions,
        high_bits[block_indices, positions],
    )

    sizes, (header_mask, plane_mask, exception_mask) = _compute_block_layout(headers)
    data = np.empty(sizes.sum(), np.uint8)
    data[header_mask] = headers.view(np.uint8)
    data[plane_mask] = planes[_build_prefix_mask(width, width.max())].ravel()
    stored_mask = _build_prefix_mask(
        1 + headers["patch"][block_indices], _EXCEPTION_DTYPE.itemsize
    )
    data[exception_mask] = exceptions.view(np.uint8)[stored_mask.ravel()]
    return data.tobytes(), sizes


def decode_blocks(encoded: bytes, block_offsets: np.ndarray) -> np.ndarray:
    """Decode all values from the consecutive blocks that start at ``block_offsets``."""
    data = np.frombuffer(encoded, np.uint8)
    headers = (
        data[block_offsets[:, None] + np.arange(_HEADER_DTYPE.itemsize)]
        .ravel()
        .view(_HEADER_DTYPE)
    )
    _, (_, plane_mask, exception_mask) = _compute_block_layout(headers)
    width = headers["width"].astype(np.uint32)

    planes = np.zeros((len(headers), width.max(), _BIT_PLANE_BYTES), np.uint8)
    planes[_build_prefix_mask(width, width.max())] = data[plane_mask].reshape(
        -1, _BIT_PLANE_BYTES
    )
    byte_lanes = np.zeros((4, len(headers) * BLOCK_SIZE), np.uint8)
    for bit in range(width.max()):
        byte_lanes[bit // 8] |= np.unpackbits(planes[:, bit], bitorder="little") * (
            1 << bit % 8
        )
    blocks = np.stack(byte_lanes, axis=1).view("<u4").reshape(-1, BLOCK_SIZE)

    block_indices = np.arange(len(headers)).repeat(headers["exceptions"])
    exceptions = np.zeros(len(block_indices), _EXCEPTION_DTYPE)
    stored_mask = _build_prefix_mask(
        1 + headers["patch"][block_indices], _EXCEPTION_DTYPE.itemsize
    )
    exceptions.view(np.uint8)[stored_mask.ravel()] = data[exception_mask]
    blocks[block_indices, exceptions["position"]] |= (
        exceptions["high"] << width[block_indices]
    )
    blocks += headers["minimum"][:, None]
    return blocks.ravel()
