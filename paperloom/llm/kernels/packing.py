"""Vectorized delta and varint encoding for rows of sorted integers.

Each row is stored as a binary value of deltas, seven bits per byte, least significant bits first. The last byte of
each delta has its high bit set.
"""

import numpy as np
import pyarrow as pa

from paperloom.llm.kernels.arrays import lengths_to_offsets, concat_ranges
from paperloom.llm.kernels.words import binary_array, to_utf8_bytes

_PAYLOAD_BITS = 7
_STOP_BIT = 1 << _PAYLOAD_BITS


def pack_rising(numbers: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Delta-encode each row as one binary value. Numbers must be non-negative and non-decreasing within a row."""
    deltas = np.diff(numbers, prepend=0)
    row_starts = offsets[:-1][np.diff(offsets) > 0]
    deltas[row_starts] = numbers[row_starts]
    sizes = np.ones(len(deltas), np.int64)
    for shift in range(
        _PAYLOAD_BITS, int(deltas.max(initial=0)).bit_length(), _PAYLOAD_BITS
    ):
        sizes += deltas >= 1 << shift
    data = (deltas.repeat(sizes) >> _PAYLOAD_BITS * concat_ranges(0, sizes)).astype(
        np.uint8
    ) & (_STOP_BIT - 1)
    varint_offsets = lengths_to_offsets(sizes)
    data[varint_offsets[1:] - 1] |= _STOP_BIT
    return binary_array(data, varint_offsets[offsets])


def delta_decode(encoded: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode the output of :func:`pack_rising` into the original numbers and offsets."""
    data, byte_offsets = to_utf8_bytes(encoded)
    varint_offsets = np.append(0, np.flatnonzero(data >= _STOP_BIT) + 1)
    prefix_sums = lengths_to_offsets(
        (data & (_STOP_BIT - 1)).astype(np.int64)
        << _PAYLOAD_BITS * concat_ranges(0, np.diff(varint_offsets))
    )
    offsets = np.searchsorted(varint_offsets, byte_offsets)
    return (
        prefix_sums[varint_offsets[1:]]
        - prefix_sums[byte_offsets[:-1]].repeat(np.diff(offsets)),
        offsets,
    )
