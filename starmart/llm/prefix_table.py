"""Linear-time BPE tokenization using a table of the last token of each prefix.

A token sequence is the BPE encoding if and only if every adjacent pair re-encodes to itself. Each
prefix therefore has a unique last token: the only piece ending at that position that is compatible
with the last token of the preceding prefix.
"""

from __future__ import annotations

from collections.abc import Mapping
from functools import cache, lru_cache
from itertools import pairwise
from math import inf
from typing import NamedTuple

import ahocorasick

MAX_CACHED_PAIRS = 1 << 18


class _MergeStep(NamedTuple):
    """The first and last symbols of a partially merged piece, and the score of its next merge."""

    first: str
    last: str
    score: float


class PrefixTable:
    """Tokenizer equivalent to BPE that merges the highest-scoring pair first, leftmost on ties."""

    def __init__(self, scores: Mapping[str, float]):
        self._scores = scores
        self._steps = cache(self._merge_steps)
        self._compatible = lru_cache(MAX_CACHED_PAIRS)(self._stay_apart)
        self._automaton = ahocorasick.Automaton()
        for piece in scores:
            self._automaton.add_word(piece, piece)
        self._automaton.make_automaton()

    def _merge_steps(self, piece: str) -> list[_MergeStep] | None:
        """Return the merge steps that build `piece` from its characters, or None if unreachable."""
        symbols, steps = list(piece), []
        while len(symbols) > 1:
            scores = [
                self._scores.get(left + right, -inf)
                for left, right in pairwise(symbols)
            ]
            best_index = scores.index(max(scores))
            if scores[best_index] == -inf:
                return None
            steps.append(_MergeStep(symbols[0], symbols[-1], scores[best_index]))
            symbols[best_index : best_index + 2] = [
                symbols[best_index] + symbols[best_index + 1]
            ]
        return [*steps, _MergeStep(piece, piece, -inf)]

    def _stay_apart(self, left: str, right: str) -> bool:
        """Return whether BPE builds both pieces without merging across their boundary."""
        left_steps = self._steps(left)
        right_steps = self._steps(right)
        if not left or not right_steps:
            return bool(right_steps)
        left_steps = iter(left_steps)
        right_steps = iter(right_steps)
        left_step = next(left_steps)
        right_step = next(right_steps)
        while True:
            boundary_score = self._scores.get(left_step.last + right_step.first, -inf)
            if boundary_score > left_step.score and boundary_score >= right_step.score:
                return False
            if left_step.score == right_step.score == -inf:
                return True
            if left_step.score >= right_step.score:
                left_step = next(left_steps)
            else:
                right_step = next(right_steps)

    def split(self, text: str) -> list[str] | None:
        """Split `text` into pieces, or return None if it has an out-of-vocabulary character."""
        last_tokens = [""]
        prefix_length = 0
        is_compatible = self._compatible
        for end, piece in self._automaton.iter(text):
            if end == prefix_length and is_compatible(last_tokens[-len(piece)], piece):
                last_tokens.append(piece)
                prefix_length += 1
        if prefix_length < len(text):
            return None
        pieces = []
        while prefix_length:
            pieces.append(piece := last_tokens[prefix_length])
            prefix_length -= len(piece)
        return pieces[::-1]
