"""Language-agnostic byte, word and line statistics for distinguishing prose from low-quality text."""

import string

import numpy as np
import pyarrow as pa

from paperloom.llm.kernels import arrays
from paperloom.llm.kernels.words import Words, to_utf8_bytes


def _byte_mask(characters: str) -> np.ndarray:
    return np.isin(np.arange(256), list(characters.encode()))


_PROSE_PUNCTUATION = ".,;:?'\"()-"
_BYTE_CLASSES = {
    "lower_case": _byte_mask(string.ascii_lowercase),
    "upper_case": _byte_mask(string.ascii_uppercase),
    "non_ascii": np.arange(256) >= 128,
    "digit": _byte_mask(string.digits),
    "white_space": _byte_mask(string.whitespace),
    "prose_mark": _byte_mask(_PROSE_PUNCTUATION),
    "symbol": _byte_mask(string.punctuation) & ~_byte_mask(_PROSE_PUNCTUATION),
}
_IS_LETTER = (
    _BYTE_CLASSES["lower_case"]
    | _BYTE_CLASSES["upper_case"]
    | _BYTE_CLASSES["non_ascii"]
)
_ENDS_SENTENCE = _byte_mask(".!?")


def text_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    """Compute statistics over each full text, keyed by name. All values are 0 for a null or empty text."""
    data, offsets = to_utf8_bytes(texts)
    return {
        **_byte_statistics(data, offsets),
        **_word_statistics(Words.of(texts)),
        **_line_statistics(data, offsets),
    }


def feature_matrix(texts: pa.Array) -> np.ndarray:
    """Return :func:`text_statistics` as a matrix with one row per text."""
    return np.column_stack(list(text_statistics(texts).values())).astype(np.float32)


def _byte_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    sizes = np.diff(offsets)
    bin_ids = np.repeat(np.arange(len(sizes)) * 256, sizes) + data
    byte_freqs = (
        np.bincount(bin_ids, minlength=len(sizes) * 256).reshape(-1, 256)
        / np.maximum(sizes, 1)[:, None]
    )
    return {
        "n_bytes": sizes,
        "byte_entropy": -(byte_freqs * np.log2(np.maximum(byte_freqs, 1e-300))).sum(1),
        **{
            f"{byte_class}_bytes": byte_freqs[:, mask].sum(1)
            for byte_class, mask in _BYTE_CLASSES.items()
        },
    }


def _word_statistics(words: Words) -> dict[str, np.ndarray]:
    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return arrays.row_sums(values, words.first) / np.maximum(words.per_text, 1)

    lengths = np.diff(words.starts) - 1
    hashes = words.hashes()
    first_bytes = words.data[words.starts[:-1]]
    last_bytes = words.data[words.starts[1:] - 2]
    starts, n_ngrams = words.windows(4)
    duplicate_word_ratio, top_word_ratio = _repetition_ratios(hashes, words.per_text)
    duplicate_ngram_ratio, top_ngram_ratio = _repetition_ratios(
        arrays.SpanHasher(hashes)(starts, starts + 4), n_ngrams
    )
    return {
        "n_words": words.per_text,
        "word_length": mean_per_text(lengths),
        "short_words": mean_per_text(lengths <= 3),
        "long_words": mean_per_text(lengths >= 20),
        "capitalised_words": mean_per_text(_BYTE_CLASSES["upper_case"][first_bytes]),
        "words_starting_with_letter": mean_per_text(_IS_LETTER[first_bytes]),
        "words_ending_with_letter": mean_per_text(_IS_LETTER[last_bytes]),
        "sentence_ends": mean_per_text(_ENDS_SENTENCE[last_bytes]),
        "repeated_words": duplicate_word_ratio,
        "commonest_word": top_word_ratio,
        "repeated_phrases": duplicate_ngram_ratio,
        "commonest_phrase": top_ngram_ratio,
    }


def _line_statistics(data: np.ndarray, offsets: np.ndarray) -> dict[str, np.ndarray]:
    newlines = np.flatnonzero(data == ord("\n"))
    starts = np.sort(np.append(offsets[:-1], newlines + 1))
    ends = np.sort(np.append(offsets[1:], newlines))
    starts, ends = starts[ends > starts], ends[ends > starts]
    line_offsets = np.searchsorted(starts, offsets)
    n_lines = np.diff(line_offsets)
    return {
        "n_lines": n_lines,
        "line_length": arrays.row_sums(ends - starts, line_offsets)
        / np.maximum(n_lines, 1),
        "finished_lines": arrays.row_sums(_ENDS_SENTENCE[data[ends - 1]], line_offsets)
        / np.maximum(n_lines, 1),
        "repeated_lines": _repetition_ratios(
            arrays.SpanHasher(data)(starts, ends), n_lines
        )[0],
    }


def _repetition_ratios(
    hashes: np.ndarray, item_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return, per text, the fraction of items that duplicate an earlier one and the top item's relative frequency."""
    hash_bits = 64 - len(item_counts).bit_length()
    packed_keys = np.sort(
        arrays.row_indices(item_counts).view(np.uint64) << hash_bits
        | hashes >> 64 - hash_bits
    )
    runs = arrays.run_offsets(packed_keys)
    text_indices = (packed_keys[runs[:-1]] >> hash_bits).view(np.int64)
    max_counts = np.zeros(len(item_counts), np.int64)
    np.maximum.at(max_counts, text_indices, np.diff(runs))
    n_items = np.maximum(item_counts, 1)
    return (
        item_counts - np.bincount(text_indices, minlength=len(item_counts))
    ) / n_items, max_counts / n_items
