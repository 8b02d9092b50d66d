"""Vectorized whitespace tokenization of text batches, without creating a Python object per word."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from paperloom.llm.kernels.arrays import SpanHasher, lengths_to_offsets, concat_ranges

SPACE = 0x20


def to_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and the offsets delimiting each text. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets delimiting each text. Requires valid UTF-8."""
    code_points = np.frombuffer(
        str(to_utf8_bytes(texts)[0].data, "utf-8").encode("utf-32-le"), np.uint32
    )
    return code_points, lengths_to_offsets(
        pc.utf8_length(texts).fill_null(0).to_numpy()
    )


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


@dataclass(frozen=True)
class Words:
    """The words in a batch of texts, split on ASCII whitespace and indexed across the whole batch.

    ``data`` holds every word followed by one space, ``starts`` the words' byte offsets, and ``first`` the texts' word
    offsets.
    """

    data: np.ndarray
    starts: np.ndarray
    first: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Self:
        data, offsets = to_utf8_bytes(texts)
        data = np.insert(data, offsets[1:], SPACE)
        data[data - 0x09 <= 0x0D - 0x09] = SPACE
        keep_mask = data != SPACE
        ends = np.flatnonzero(keep_mask[:-1] & ~keep_mask[1:]) + 1
        keep_mask[ends] = True
        data = data[keep_mask]
        starts = np.append(0, np.flatnonzero(data == SPACE) + 1)
        return cls(
            data, starts, np.searchsorted(ends, offsets + np.arange(len(offsets)))
        )

    def __len__(self) -> int:
        return len(self.starts) - 1

    @property
    def per_text(self) -> np.ndarray:
        return np.diff(self.first)

    def to_arrow(self) -> pa.Array:
        """Return an Arrow binary array with one value per word."""
        return binary_array(
            self.data[self.data != SPACE], self.starts - np.arange(len(self.starts))
        )

    def hashes(self) -> np.ndarray:
        return SpanHasher(self.data)(self.starts[:-1], self.starts[1:])

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every n-gram of ``length`` words within a text, and the n-gram count per text."""
        counts = np.maximum(self.per_text - length + 1, 0)
        return concat_ranges(self.first[:-1], counts), counts

    def phrases(self, starts: np.ndarray, ends: np.ndarray) -> list[bytes]:
        """Return the words in each range, joined by single spaces. Ranges must be non-empty."""
        data = self.data.tobytes()
        return [
            data[a:b]
            for a, b in zip(
                self.starts[starts].tolist(), (self.starts[ends] - 1).tolist()
            )
        ]
