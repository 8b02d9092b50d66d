"""Suffix array construction by prefix doubling (Manber and Myers, 1993)."""

import numpy as np

from paperloom.llm.kernels.arrays import row_indices, run_offsets


def suffix_array(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """Return suffix start positions sorted by their first ``depth`` symbols, breaking ties by position.

    Also returns the offsets of the intervals of suffixes that share the same ``depth``-symbol prefix.
    """
    ranks = np.unique(symbols, return_inverse=True)[1] + 1
    prefix_len = 1
    n = len(symbols)
    while prefix_len < depth:
        step = min(prefix_len, depth - prefix_len)
        rank_pairs = ranks * (n + 1)
        rank_pairs[:-step] += ranks[step:]
        ranks = np.unique(rank_pairs, return_inverse=True)[1] + 1
        prefix_len = prefix_len + step
    sorted_ranks, suffixes = np.divmod(np.sort(ranks * (n + 1) + np.arange(n)), n + 1)
    return suffixes, run_offsets(sorted_ranks)


def shared_substrings(
    symbols: np.ndarray, offsets: np.ndarray, length: int, min_texts: float
) -> tuple[np.ndarray, np.ndarray]:
    """Find substrings of ``length`` symbols that occur in at least ``min_texts`` of the concatenated texts.

    Returns one start position per substring and the number of texts that contain it.
    """
    text_ids = row_indices(np.diff(offsets))
    suffixes, interval_offsets = suffix_array(symbols, length)
    in_bounds = suffixes + length <= offsets[1:][text_ids[suffixes]]
    suffixes = suffixes[in_bounds]
    interval_ids = row_indices(np.diff(interval_offsets))[in_bounds]
    # Suffixes from the same text are adjacent within an interval, so counting runs counts distinct texts.
    run_starts = run_offsets(interval_ids, text_ids[suffixes])[:-1]
    group_offsets = run_offsets(interval_ids[run_starts])
    n_texts = np.diff(group_offsets)
    is_shared = n_texts >= min_texts
    return suffixes[run_starts[group_offsets[:-1][is_shared]]], n_texts[is_shared]
