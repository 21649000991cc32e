"""Blockwise suffix sorting with a difference cover.

See Kärkkäinen, "Fast BWT in small space by blockwise suffix sorting" (2007). The suffixes at cover
positions are ranked first. After that, no comparison reads more than one period of text: remaining
ties are broken by the ranks of two sample suffixes. The other suffixes are sorted one bucket at a
time, so their sort keys are never all in memory at once.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from starmart.llm.batches import opens_run
from starmart.llm.covers import DifferenceCover

COVER = DifferenceCover(64)
SUFFIXES_PER_BUCKET = 1 << 15


class SuffixSorter:
    """Sorts the suffixes of a byte array."""

    def __init__(self, text: np.ndarray):
        self._text = np.concatenate([text, np.zeros(2 * COVER.period, np.uint8)])
        self._eight_bytes = np.ndarray(
            len(self._text) - 7, ">u8", self._text, strides=(1,)
        )
        self._shifts = COVER.shifts()
        self._ranks = self._sample_ranks(len(text) + COVER.period)

    def prefixes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Return the first `length` bytes of each suffix as a fixed-width sort key."""
        return (
            sliding_window_view(self._text, length)[starts].view(f"S{length}").ravel()
        )

    def _sample_ranks(self, size: int) -> np.ndarray:
        """Rank the sample suffixes by their first period, then refine by prefix doubling."""
        sample = np.flatnonzero(COVER.holds(np.arange(size)))
        step = COVER.size
        ranks = (
            np.unique(self.prefixes(sample, COVER.period), return_inverse=True)[1]
            + step
            + 1
        )
        # The last period is padding. Its ranks make the shorter of two tied suffixes sort first.
        ranks[-step:] = np.arange(step, 0, -1)
        # Ranks may have gaps here, so the maximum rank can't be used to detect remaining ties.
        while np.bincount(ranks).max() > 1:
            rank_pairs = ranks << 32
            rank_pairs[:-step] |= ranks[step:]
            ranks = np.unique(rank_pairs, return_inverse=True)[1] + 1
            step *= 2
        ranks_by_position = np.zeros(size, np.int32)
        ranks_by_position[sample] = ranks
        return ranks_by_position

    def _compare_tied(self, left: np.ndarray, right: np.ndarray | int) -> np.ndarray:
        """Compare suffixes whose first period is equal, returning -1, 0 or 1."""
        shift = self._shifts[left % COVER.period, right % COVER.period]
        return np.sign(self._ranks[left + shift] - self._ranks[right + shift])

    def _precede(self, starts: np.ndarray, splitter: int) -> np.ndarray:
        is_smaller, tied = np.zeros(len(starts), bool), np.arange(len(starts))
        for depth in range(0, COVER.period, 8):
            keys, splitter_key = (
                self._eight_bytes[pos + depth] for pos in (starts[tied], splitter)
            )
            is_smaller[tied] = keys < splitter_key
            tied = tied[keys == splitter_key]
        is_smaller[tied] = self._compare_tied(starts[tied], splitter) < 0
        return is_smaller

    def _sorted(self, starts: np.ndarray) -> np.ndarray:
        prefixes = self.prefixes(starts, COVER.period)
        order = np.argsort(prefixes, kind="stable")
        starts = starts[order]
        is_run_start = opens_run(prefixes[order])
        # Apply a quicksort partition step to all tied groups at once, until no ties remain.
        while (
            tied := np.flatnonzero(~(is_run_start & np.roll(is_run_start, -1)))
        ).size:
            group_ids = np.cumsum(is_run_start[tied]) - 1
            pivots = starts[tied[is_run_start[tied]] + np.bincount(group_ids) // 2]
            sort_keys = 3 * group_ids + self._compare_tied(
                starts[tied], pivots[group_ids]
            )
            order = np.argsort(sort_keys, kind="stable")
            starts[tied], is_run_start[tied] = starts[tied[order]], opens_run(
                sort_keys[order]
            )
        return starts

    def buckets(
        self, starts: np.ndarray, size: int = SUFFIXES_PER_BUCKET
    ) -> Iterator[np.ndarray]:
        """Yield the suffix array of distinct `starts` in consecutive buckets of at most `size`."""
        rng, stack = np.random.default_rng(0), [starts]
        while stack:
            bucket = stack.pop()
            if len(bucket) <= size:
                yield self._sorted(bucket)
                continue
            sample = self._sorted(
                rng.choice(bucket, min(len(bucket), 15), replace=False)
            )
            is_smaller = self._precede(bucket, sample[len(sample) // 2])
            stack += [bucket[~is_smaller], bucket[is_smaller]]

    def prefix_classes(self, starts: np.ndarray, length: int) -> np.ndarray:
        """Assign each suffix an equivalence class ID based on its first `length` bytes."""
        class_ids = np.zeros(len(self._text), np.int32)
        num_classes = 0
        last_prefix = None
        for bucket in self.buckets(starts):
            prefixes = self.prefixes(bucket, length)
            is_run_start = opens_run(prefixes)
            is_run_start[0] = prefixes[0] != last_prefix
            class_ids[bucket] = num_classes + np.cumsum(is_run_start)
            num_classes = class_ids[bucket[-1]]
            last_prefix = prefixes[-1]
        return class_ids[starts]
