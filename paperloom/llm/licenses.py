"""Detect license notices in documents using patience alignment against templates.

Alignment runs word by word, so a vectorized prefilter first prunes documents and windows with too few template words
to reach the minimum coverage. The prefilter has no false negatives. Matching requires no shuffle.
"""

import math
import re
from collections import Counter
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from operator import attrgetter
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from paperloom.llm.batches import make_text_udf
from paperloom.llm.kernels import arrays
from paperloom.llm.kernels.patience import align
from paperloom.llm.kernels.words import to_code_points
from paperloom.llm.license_templates import COMMON_LICENSES, LicenseTemplate
from paperloom.sources.inputs import repartition_small_scan

# Initial window size as a multiple of the template length. The window then expands while the notice continues.
_INITIAL_WINDOW_FACTOR = 1.5
# A notice ends when the gap since its last matched word exceeds both this many words and the template length.
GAP_WORDS = 40
_NOTICES_SCHEMA = "array<struct<license: string, category: string, coverage: double, start: int, end: int>>"


def scan_licenses(
    docs_df: DataFrame,
    templates: Sequence[LicenseTemplate] = COMMON_LICENSES,
    min_coverage: float = 0.7,
) -> DataFrame:
    """Add or replace a ``notices`` column listing each document's license notices in text order.

    Each notice has a ``license``, a ``category``, a ``coverage`` (the fraction of template words aligned), and
    ``start`` and ``end`` offsets in code points. Matching ignores case, punctuation and comment markers. Extra words
    are allowed anywhere outside key phrases: each gap may be up to ``GAP_WORDS`` or the template length, whichever is
    larger, with no limit on the total. When notices overlap, the one with the most aligned words is kept, with ties
    broken by shortest span and then template order. A notice nested entirely within a gap of another is also kept.
    Null or empty texts have no notices. Every row is scanned regardless of its other columns.
    """
    scan_udf = make_text_udf(
        docs_df.sparkSession,
        LicenseScanner(templates, min_coverage).scan,
        _NOTICES_SCHEMA,
    )
    return repartition_small_scan(docs_df).withColumn(
        "notices", scan_udf(make_valid_utf8("text"))
    )


class _Terms(NamedTuple):
    """Hashes and spans of the alphanumeric terms in a batch. ``first`` holds the index of each text's first term."""

    hashes: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


class _Match(NamedTuple):
    first: int
    last: int
    places: list[int]
    pattern: "_Pattern"


@dataclass(frozen=True)
class _Pattern:
    """A compiled template: its word IDs, its key phrase ranges, and the minimum number of words for a match."""

    template: LicenseTemplate
    words: np.ndarray
    phrases: list[range]
    n_needed: int

    @property
    def key_words(self) -> list[int]:
        return [self.words[i] for phrase in self.phrases for i in phrase]

    def could_match(self, word_counts: np.ndarray) -> np.ndarray:
        """Return a mask of the texts that contain enough template words, including every key phrase word."""
        word_ids, counts = np.unique(self.words, return_counts=True)
        has_enough_words = (
            np.minimum(word_counts[:, word_ids], counts).sum(1) >= self.n_needed
        )
        return has_enough_words & word_counts[:, self.key_words].all(1)

    @property
    def max_step(self) -> int:
        """The maximum distance between consecutive matched words of a notice."""
        return max(GAP_WORDS, len(self.words)) + 1

    def matches(self, text: np.ndarray) -> Iterator[_Match]:
        """Yield matches from each window that starts at a template word and has enough template words in range."""
        window_size = math.ceil(_INITIAL_WINDOW_FACTOR * len(self.words))
        starts = np.flatnonzero(np.isin(text, self.words))
        ends = starts + len(self.words) * self.max_step
        starts = starts[
            np.searchsorted(starts, ends) - np.arange(len(starts)) >= self.n_needed
        ]
        for phrase in filter(None, self.phrases):
            positions = _find_phrase_positions(text, self.words[phrase])
            max_offset = window_size + phrase.start * self.max_step
            starts = starts[
                np.searchsorted(positions, starts + max_offset)
                > np.searchsorted(positions, starts)
            ]
        exact_match_end = -1
        for start in starts.tolist():
            if start <= exact_match_end:
                continue
            for alignment in self._alignments(text, start, start + window_size):
                if len(alignment) >= self.n_needed and all(
                    _is_contiguous(phrase, alignment) for phrase in self.phrases
                ):
                    positions = list(alignment.values())
                    yield _Match(positions[0], positions[-1], positions, self)
                    if (
                        len(positions)
                        == len(self.words)
                        == positions[-1] - positions[0] + 1
                    ):
                        exact_match_end = positions[-1]

    def _alignments(
        self, text: np.ndarray, start: int, end: int
    ) -> Iterator[dict[int, int]]:
        """Yield maps from template index to text position, expanding the window while a missing word is in range.

        The window expands incrementally, because including an adjacent notice at once would leave no unique anchors.
        """
        template_words = self.words.tolist()
        max_aligned = 0
        last_pos = start
        alignment = {
            i: start + offset
            for offset, i in align(text[start:end].tolist(), template_words)
        }
        yield alignment
        while missing := [
            word for i, word in enumerate(template_words) if i not in alignment
        ]:
            if len(alignment) > max_aligned:
                max_aligned = len(alignment)
                last_pos = max(alignment.values())
            # A repeated template word may not align until later anchors are in the window, but it counts as progress.
            last_pos = max(
                last_pos,
                start
                + _last_contributing_position(text[start:end].tolist(), template_words),
            )
            lookahead = enumerate(
                text[end : last_pos + self.max_step + 1].tolist(), end
            )
            if (
                next_pos := next(
                    (pos for pos, word in lookahead if word in missing), None
                )
            ) is None:
                return
            end = next_pos + len(missing) - missing.index(text[next_pos])
            alignment = {
                i: start + offset
                for offset, i in align(text[start:end].tolist(), template_words)
            }
            yield self._without_strays(alignment)

    def _without_strays(self, alignment: dict[int, int]) -> dict[int, int]:
        """Trim isolated leading and trailing words that the match does not need, treating them as surrounding text."""
        pairs = list(alignment.items())
        for edge, inner in ((0, 1), (-1, -2)):
            while (
                len(pairs) > self.n_needed and abs(pairs[edge][1] - pairs[inner][1]) > 1
            ):
                if any(pairs[edge][0] in phrase for phrase in self.phrases):
                    break
                del pairs[edge]
        return dict(pairs)


class LicenseScanner:
    def __init__(self, templates: Sequence[LicenseTemplate], min_coverage: float):
        # Splitting on brackets yields alternating plain text and key phrase segments.
        tokenized = [
            _terms(pa.array(re.split(r"[][]", template.text))) for template in templates
        ]
        if (
            not tokenized
            or not all(len(terms.hashes) for terms in tokenized)
            or not 0 < min_coverage <= 1
        ):
            raise ValueError(
                "there must be templates, each with words, and the coverage must be in (0, 1]"
            )
        self._vocabulary = np.unique(
            np.concatenate([terms.hashes for terms in tokenized])
        )
        self._patterns = [
            _Pattern(
                template,
                np.searchsorted(self._vocabulary, terms.hashes),
                list(map(range, terms.first[1::2], terms.first[2::2])),
                math.ceil(round(min_coverage * len(terms.hashes), 9)),
            )
            for template, terms in zip(templates, tokenized)
        ]

    def scan(self, texts: pa.Array) -> list[list[tuple]]:
        terms = _terms(texts)
        vocab_size = len(self._vocabulary)
        word_ids = arrays.sorted_lookup(self._vocabulary, terms.hashes)
        bin_ids = (arrays.row_indices(np.diff(terms.first)) * vocab_size + word_ids)[
            word_ids >= 0
        ]
        word_counts = np.bincount(bin_ids, minlength=len(texts) * vocab_size).reshape(
            -1, vocab_size
        )
        matches: list[list[_Match]] = [[] for _ in range(len(texts))]
        for pattern in self._patterns:
            for text_index in np.flatnonzero(pattern.could_match(word_counts)):
                matches[text_index] += pattern.matches(
                    word_ids[terms.first[text_index] : terms.first[text_index + 1]]
                )

        def to_notice(match: _Match, offset: int) -> tuple:
            template = match.pattern.template
            coverage = len(match.places) / len(match.pattern.words)
            span = terms.starts[offset + match.first], terms.ends[offset + match.last]
            return template.license, template.category, coverage, *span

        return [
            [
                to_notice(match, offset)
                for match in _select_non_overlapping_matches(candidates)
            ]
            for candidates, offset in zip(matches, terms.first)
        ]


def _terms(texts: pa.Array) -> _Terms:
    code_points, offsets = to_code_points(pc.utf8_lower(texts))
    code_points = np.insert(code_points, offsets[1:], ord(" "))
    offsets = offsets + np.arange(len(offsets))
    is_alnum = np.strings.isalnum(code_points.view("U1"))
    starts, ends = np.flatnonzero(np.diff(is_alnum, prepend=False)).reshape(-1, 2).T
    term_offsets = np.searchsorted(starts, offsets)
    text_starts = np.repeat(offsets[:-1], np.diff(term_offsets))
    return _Terms(
        arrays.SpanHasher(code_points)(starts, ends),
        starts - text_starts,
        ends - text_starts,
        term_offsets,
    )


def _find_phrase_positions(text: np.ndarray, phrase: np.ndarray) -> np.ndarray:
    positions = np.arange(len(text) - len(phrase) + 1)
    for offset, word in enumerate(phrase):
        positions = positions[text[positions + offset] == word]
    return positions


def _last_contributing_position(window: list[int], template_words: list[int]) -> int:
    """Return the last position that contributes a template word, counting each word up to its template frequency."""
    remaining, last_pos = Counter(template_words), 0
    for pos, word in enumerate(window):
        if remaining.get(word):
            remaining[word] -= 1
            last_pos = pos
    return last_pos


def _is_contiguous(phrase: range, alignment: dict[int, int]) -> bool:
    return all(
        i in alignment and alignment[i] - alignment[phrase.start] == i - phrase.start
        for i in phrase
    )


def _select_non_overlapping_matches(matches: list[_Match]) -> list[_Match]:
    """Return, in text order, the matches whose spans contain no aligned word of a higher-ranked selected match."""
    selected: list[_Match] = []
    used_positions: set[int] = set()
    for match in sorted(
        matches, key=lambda match: (-len(match.places), match.last - match.first)
    ):
        if used_positions.isdisjoint(range(match.first, match.last + 1)):
            selected.append(match)
            used_positions.update(match.places)
    return sorted(selected, key=attrgetter("first"))
