"""Word sequence alignment using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise, takewhile

type Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return position pairs of matching words in the text and the template, increasing in both.

    Words that occur exactly once on each side are candidate anchors, and their longest increasing subsequence is used.
    Gaps between anchors are aligned the same way, since a word that is common overall may be unique within a gap. In
    a gap without anchors, only the common prefix and suffix are matched.
    """
    pairs = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        text_index, template_index = _unique_positions(
            text, text_span
        ), _unique_positions(template, template_span)
        if anchors := longest_increasing_subsequence(
            [
                (pos, template_index[word])
                for word, pos in text_index.items()
                if word in template_index
            ]
        ):
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *anchors,
                (text_span.stop, template_span.stop),
            ]
            subgaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in pairwise(bounds)
            )
            gaps.extend(filter(all, subgaps))
            pairs += anchors
        else:
            prefix = _matching_run(text, template, text_span, template_span)
            pairs += prefix + _matching_run(
                text,
                template,
                text_span[len(prefix) :][::-1],
                template_span[len(prefix) :][::-1],
            )
    return sorted(pairs)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    backpointers: list[tuple] = []
    for pair in pairs:
        pile = bisect_left(pile_tops, pair[1])
        pile_tops[pile : pile + 1] = [pair[1]]
        backpointers[pile : pile + 1] = [
            (pair, backpointers[pile - 1] if pile else None)
        ]
    subsequence = []
    node = backpointers[-1] if backpointers else None
    while node:
        pair, node = node
        subsequence.append(pair)
    return subsequence[::-1]


def _unique_positions(words: Sequence[Hashable], span: range) -> dict[Hashable, int]:
    positions: dict[Hashable, int] = {}
    for pos in span:
        positions[words[pos]] = -1 if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos >= 0}


def _matching_run(
    text: Sequence[Hashable],
    template: Sequence[Hashable],
    text_span: range,
    template_span: range,
) -> list[Pair]:
    return list(
        takewhile(
            lambda pair: text[pair[0]] == template[pair[1]],
            zip(text_span, template_span),
        )
    )
