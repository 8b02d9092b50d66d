"""A count-min sketch (Cormode and Muthukrishnan, 2005) whose counters saturate at two, enough to detect duplicates."""

from dataclasses import dataclass

import numpy as np

# Multiply-shift hashing with one odd multiplier per row: the top bits of key * multiplier give the counter index.
_ROW_MULTIPLIERS = (0x9E3779B1, 0x85EBCA6B, 0xC2B2AE35)
_REPEATED = 2


@dataclass(frozen=True)
class SparseSketch:
    """Sparse sketch of one partition: the 32-bit keys seen exactly once (``once``) and more than once (``often``).

    Sketches from multiple partitions can be concatenated and merged in a single call.
    """

    once: np.ndarray
    often: np.ndarray


class CountMinSketch:
    """Three rows of ``2 ** width_bits`` counters. Estimates are always at least ``min(true_count, 2)``."""

    def __init__(self, width_bits: int):
        self._shift = 32 - width_bits
        self._rows = np.zeros((len(_ROW_MULTIPLIERS), 1 << width_bits), np.uint8)

    def merge(self, sketch: SparseSketch) -> None:
        for row, multiplier in zip(self._rows, _ROW_MULTIPLIERS):
            indices = np.sort(self._cells(sketch.once, multiplier))
            row[indices] = np.minimum(row[indices] + 1, _REPEATED)
            row[indices[1:][indices[1:] == indices[:-1]]] = _REPEATED
            row[self._cells(sketch.often, multiplier)] = _REPEATED

    def may_repeat(self, keys: np.ndarray) -> np.ndarray:
        counts = [
            row[self._cells(keys, multiplier)]
            for row, multiplier in zip(self._rows, _ROW_MULTIPLIERS)
        ]
        return np.minimum.reduce(counts) == _REPEATED

    def _cells(self, keys: np.ndarray, multiplier: int) -> np.ndarray:
        return (keys * np.uint32(multiplier)) >> self._shift
