"""Alignment of two word sequences using the patience diff algorithm."""

from bisect import bisect_left
from collections.abc import Hashable, Sequence

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return the ``(text, template)`` positions of the aligned words, increasing in both sequences.

    Words that occur exactly once in each sequence are anchors, and their longest increasing subsequence is aligned.
    The process repeats on each gap between anchors, where words that repeat globally may be locally unique.
    A gap without anchors falls back to matching its common prefix and suffix.
    """
    aligned: list[Pair] = []
    gaps = [(range(len(text)), range(len(template)))]
    while gaps:
        text_span, template_span = gaps.pop()
        text_unique, template_unique = _unique_word_positions(
            text, text_span
        ), _unique_word_positions(template, template_span)
        anchors = [
            (pos, template_unique[word])
            for word, pos in text_unique.items()
            if word in template_unique
        ]
        matches = longest_increasing_subsequence(anchors) or _match_prefix_and_suffix(
            text, template, text_span, template_span
        )
        aligned += matches
        if matches:
            bounds = [
                (text_span.start - 1, template_span.start - 1),
                *matches,
                (text_span.stop, template_span.stop),
            ]
            new_gaps = (
                (range(a + 1, c), range(b + 1, d))
                for (a, b), (c, d) in zip(bounds, bounds[1:])
            )
            gaps += filter(all, new_gaps)
    return sorted(aligned)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return a longest subsequence of ``pairs`` with strictly increasing second values, using patience sorting."""
    pile_tops: list[int] = []
    predecessors: list[int | None] = []
    for idx, (_, value) in enumerate(pairs):
        pile = bisect_left(pile_tops, value, key=lambda top: pairs[top][1])
        predecessors.append(pile_tops[pile - 1] if pile else None)
        pile_tops[pile : pile + 1] = [idx]

    subsequence = []
    idx = pile_tops[-1] if pile_tops else None
    while idx is not None:
        subsequence.append(pairs[idx])
        idx = predecessors[idx]
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], span: range
) -> dict[Hashable, int]:
    positions: dict[Hashable, int | None] = {}
    for pos in span:
        positions[words[pos]] = None if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos is not None}


def _match_prefix_and_suffix(
    text: Sequence[Hashable],
    template: Sequence[Hashable],
    text_span: range,
    template_span: range,
) -> list[Pair]:
    def match_prefix(text_span: range, template_span: range) -> list[Pair]:
        pairs = list(zip(text_span, template_span))
        return pairs[
            : next(
                (count for count, (a, b) in enumerate(pairs) if text[a] != template[b]),
                len(pairs),
            )
        ]

    prefix = match_prefix(text_span, template_span)
    return (
        prefix
        + match_prefix(
            text_span[len(prefix) :][::-1], template_span[len(prefix) :][::-1]
        )[::-1]
    )
