"""Hamming search planning based on the general pigeonhole principle (Qin et al., ICDE 2018).

Split the 64 bits into parts and assign each a threshold of at least -1. If the sum of ``threshold + 1`` over all parts
exceeds ``d``, two fingerprints within distance ``d`` are within the threshold on at least one part. Thresholds can
therefore be chosen per fingerprint: higher on parts where it has few neighbours, and -1 (skip) where it has many.
"""

import math
from dataclasses import dataclass
from functools import cache
from itertools import combinations

import numpy as np

N_BITS = 64
# Maximum segment width for exact neighbour counts. Counts for wider parts are estimated from their segments.
SEGMENT_BITS = 13
# Approximate cost of shuffling one probe, measured in candidate comparisons.
PROBE_COST = 30

type Bits = tuple[int, ...]


def bit_matrix(fingerprints: np.ndarray) -> np.ndarray:
    """Unpack each fingerprint into a row of 64 bits, least significant bit first."""
    return np.unpackbits(
        fingerprints.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"
    )


def bit_mask(bits: Bits) -> np.uint64:
    return np.uint64(sum(1 << bit for bit in bits))


def extract_bits(fingerprints: np.ndarray, bits: Bits) -> np.ndarray:
    """Extract the given bits of each fingerprint and pack them into an integer."""
    return sum(
        (fingerprints >> bit & 1) << shift for shift, bit in enumerate(bits)
    ).astype(np.intp)


@cache
def flips(bits: Bits, threshold: int) -> np.ndarray:
    """Return all XOR masks that flip up to ``threshold`` of the given bits."""
    return np.array(
        [
            bit_mask(subset)
            for n in range(threshold + 1)
            for subset in combinations(bits, n)
        ],
        np.uint64,
    )


def choose_num_parts(n_fingerprints: int, max_distance: int) -> int:
    """Return the number of parts with the lowest estimated search cost.

    Fewer, wider parts need more probes, while narrower parts yield more false positives. Large corpora get fewer parts.
    """

    def estimate_cost(n_parts: int) -> float:
        width = N_BITS // n_parts
        thresholds = (
            (max_distance + 1 + part) // n_parts - 1 for part in range(n_parts)
        )
        return sum(_hamming_ball_size(width, radius) for radius in thresholds) * (
            PROBE_COST + n_fingerprints / 2**width
        )

    return min(range(1, min(max_distance + 1, N_BITS) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrences: np.ndarray, n_fingerprints: int, n_parts: int
) -> list[Bits]:
    """Group bits into parts of near-equal width, using their pairwise co-occurrence counts.

    Each part starts with the bit most correlated with the unassigned bits, then greedily adds the bit most correlated
    with its members. This confines data skew to a few parts, which fingerprints in skewed buckets can then skip.
    """
    means = np.diag(cooccurrences) / max(n_fingerprints, 1)
    stddevs = np.sqrt(means * (1 - means)) + 1e-9
    abs_corr = np.abs(
        cooccurrences / max(n_fingerprints, 1) - np.outer(means, means)
    ) / np.outer(stddevs, stddevs)
    unassigned, parts = list(range(N_BITS)), []
    for remaining_parts in range(n_parts, 0, -1):
        part: list[int] = []
        for _ in range(len(unassigned) // remaining_parts):
            part.append(
                unassigned.pop(
                    int(
                        abs_corr[np.ix_(unassigned, part or unassigned)].sum(1).argmax()
                    )
                )
            )
        parts.append(tuple(part))
    return parts


def split_into_segments(part: Bits) -> list[Bits]:
    return [
        tuple(bits.tolist())
        for bits in np.array_split(part, math.ceil(len(part) / SEGMENT_BITS))
    ]


def neighbour_counts(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """Count the fingerprints at each exact Hamming distance from each possible segment value."""
    counts = np.zeros((max_distance + 1, len(histogram)), np.float32)
    counts[0] = histogram
    for bit in range(len(histogram).bit_length() - 1):
        counts[1:] += counts[:-1, np.arange(len(histogram)) ^ (1 << bit)]
    return counts


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Find the lowest-cost valid thresholds for each query by dynamic programming over the parts.

    ``costs[part, budget, query]`` is the cost of threshold ``budget - 1``. Budgets must sum to the maximum budget.
    """
    n_parts, n_budgets, n_queries = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        options = [
            min_costs[total::-1] + part_costs[: total + 1] for total in range(n_budgets)
        ]
        choices.append(np.stack([option.argmin(0) for option in options]))
        min_costs = np.stack([option.min(0) for option in options])
    budgets = np.empty((n_parts, n_queries), np.int64)
    remaining = np.full(n_queries, n_budgets - 1)
    for part in range(n_parts - 1, 0, -1):
        budgets[part] = choices[part - 1][remaining, np.arange(n_queries)]
        remaining -= budgets[part]
    budgets[0] = remaining
    return budgets - 1


@dataclass(frozen=True)
class SearchPlan:
    """Holds the ``parts`` and the :func:`neighbour_counts` of their segments. Its size is independent of the corpus."""

    parts: list[Bits]
    neighbours: dict[Bits, np.ndarray]
    n_fingerprints: int
    max_distance: int

    def thresholds(self, fingerprints: np.ndarray) -> np.ndarray:
        """Return the search threshold for each part and fingerprint."""
        return allocate_thresholds(
            np.stack([self._costs(fingerprints, part) for part in self.parts])
        )

    def _costs(self, fingerprints: np.ndarray, part: Bits) -> np.ndarray:
        """Estimate the probe plus candidate cost of each threshold from -1 upwards, assuming independent segments."""
        distances = range(self.max_distance + 1)
        counts_by_distance = np.zeros((len(distances), len(fingerprints)))
        counts_by_distance[0] = self.n_fingerprints
        for segment in split_into_segments(part):
            probs = (
                self.neighbours[segment][:, extract_bits(fingerprints, segment)]
                / self.n_fingerprints
            )
            counts_by_distance = np.stack(
                [(counts_by_distance[d::-1] * probs[: d + 1]).sum(0) for d in distances]
            )
        probe_costs = np.array(
            [
                [PROBE_COST * _hamming_ball_size(len(part), radius)]
                for radius in distances
            ],
            float,
        )
        return np.vstack(
            [
                np.zeros(len(fingerprints)),
                np.cumsum(counts_by_distance, axis=0) + probe_costs,
            ]
        )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, n) for n in range(radius + 1))
