"""A suffix array over word ids, with vectorized multi-pattern search.

Id 0 is a sentinel for the end of a text or a word that appears in no pattern. It never matches, and
both the indexed symbols and the patterns must end with it.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np

from lapsewatch.llm.blocks import find_run_bounds


class Matches(NamedTuple):
    """The ``patterns`` whose first ``length`` symbols match, and their suffix array ranges."""

    length: int
    patterns: np.ndarray
    firsts: np.ndarray
    ends: np.ndarray


class SuffixArray:
    """Suffix ``positions`` of ``symbols`` in lexicographic order, excluding those starting with 0."""

    def __init__(self, symbols: np.ndarray):
        """Build the array by prefix doubling, re-sorting only the tied suffixes in each round."""
        self.symbols = symbols
        self.positions = np.flatnonzero(symbols)
        size = len(symbols)
        ranks = np.arange(size)
        slots = np.arange(len(self.positions))
        keys = symbols[self.positions]
        step = 1
        while len(slots):
            order = np.argsort(keys)
            self.positions[slots] = suffixes = self.positions[slots[order]]
            bounds = find_run_bounds(keys[order])
            run_lengths = np.diff(bounds)
            ranks[suffixes] = size + np.repeat(slots[bounds[:-1]], run_lengths)
            is_tied = np.repeat(run_lengths > 1, run_lengths)
            slots = slots[is_tied]
            suffixes = suffixes[is_tied]
            keys = ranks[suffixes] * (2 * size) + ranks[suffixes + step]
            step *= 2

    def search(self, patterns: np.ndarray) -> Iterator[Matches]:
        """Search for every suffix of ``patterns``, extending by one symbol until none matches.

        Each pattern is identified by its start position. The last result that includes a pattern
        gives its longest match.
        """
        active = np.flatnonzero(patterns)
        starts = np.zeros_like(active)
        ends = np.full_like(active, len(self.positions))
        depth = 0
        while len(active):
            targets = patterns[active + depth]
            starts = self._bisect(starts, ends, depth, targets)
            ends = self._bisect(starts, ends, depth, targets + 1)
            found = (starts < ends) & (targets > 0)
            active = active[found]
            starts = starts[found]
            ends = ends[found]
            depth = depth + 1
            yield Matches(depth, active, starts, ends)

    def _bisect(
        self, low: np.ndarray, high: np.ndarray, depth: int, wanted: np.ndarray
    ) -> np.ndarray:
        """Binary search each range for the first suffix with a symbol >= ``wanted`` at ``depth``."""
        low, high = low.copy(), high.copy()
        active = np.flatnonzero(low < high)
        while len(active):
            middle = (low[active] + high[active]) // 2
            is_below = self.symbols[self.positions[middle] + depth] < wanted[active]
            low[active[is_below]] = middle[is_below] + 1
            high[active[~is_below]] = middle[~is_below]
            active = active[low[active] < high[active]]
        return low
