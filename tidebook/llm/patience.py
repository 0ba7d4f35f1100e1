"""Align two word sequences using the patience diff algorithm."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Hashable, Sequence
from itertools import pairwise

Pair = tuple[int, int]


def align(text: Sequence[Hashable], template: Sequence[Hashable]) -> list[Pair]:
    """Return `(text index, template index)` pairs of matching words, increasing in both indices.

    Words that occur exactly once on each side are anchors, and their longest common subsequence is matched. Each gap
    between two matches is then aligned the same way, after matching its common prefix and suffix; more words are
    unique within the smaller range. The text may extend past the end of the template.
    """
    matches: list[Pair] = []
    gaps = [(0, len(text), 0, len(template))]
    while gaps:
        text_lo, text_hi, template_lo, template_hi = gaps.pop()
        while (
            text_lo < text_hi
            and template_lo < template_hi
            and text[text_lo] == template[template_lo]
        ):
            matches.append((text_lo, template_lo))
            text_lo = text_lo + 1
            template_lo = template_lo + 1
        while (
            text_lo < text_hi < len(text)
            and template_lo < template_hi
            and text[text_hi - 1] == template[template_hi - 1]
        ):
            text_hi = text_hi - 1
            template_hi = template_hi - 1
            matches.append((text_hi, template_hi))
        template_positions = _unique_word_positions(template, template_lo, template_hi)
        text_positions = (
            _unique_word_positions(text, text_lo, text_hi) if template_positions else {}
        )
        anchors = longest_increasing_subsequence(
            [
                (pos, template_positions[word])
                for word, pos in text_positions.items()
                if word in template_positions
            ]
        )
        if anchors:
            matches += anchors
            boundaries = pairwise(
                [(text_lo - 1, template_lo - 1), *anchors, (text_hi, template_hi)]
            )
            gaps += [
                (a + 1, c, b + 1, d)
                for (a, b), (c, d) in boundaries
                if a + 1 < c and b + 1 < d
            ]
    return sorted(matches)


def longest_increasing_subsequence(pairs: Sequence[Pair]) -> list[Pair]:
    """Return the longest subsequence with strictly increasing second elements, using patience sorting."""
    pile_tops: list[int] = []
    pile_indices = []
    for _, value in pairs:
        pile = bisect_left(pile_tops, value)
        pile_tops[pile : pile + 1] = [value]
        pile_indices.append(pile)
    subsequence: list[Pair] = []
    for pair, pile in zip(reversed(pairs), reversed(pile_indices), strict=True):
        if pile == len(pile_tops) - len(subsequence) - 1:
            subsequence.append(pair)
    return subsequence[::-1]


def _unique_word_positions(
    words: Sequence[Hashable], start: int, stop: int
) -> dict[Hashable, int]:
    positions: dict[Hashable, int] = {}
    for pos in range(start, stop):
        positions[words[pos]] = -1 if words[pos] in positions else pos
    return {word: pos for word, pos in positions.items() if pos >= 0}
