"""Maximal repeat detection for a set of short texts, using an enhanced suffix array.

Based on Abouelhoda, Kurtz and Ohlebusch, "Replacing suffix trees with enhanced suffix arrays"
(2004). The suffixes that start with a repeat form a longest common prefix (LCP) interval of the
suffix array, and these intervals nest as a tree. An interval's repeat is always right-maximal. If
the bytes preceding its occurrences are not all equal, it is also left-maximal, and so maximal.
"""

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from lapsewatch.llm.blocks import Block, lengths_to_offsets, concat_ranges


class Repeats(NamedTuple):
    """Repeats with their start offsets concatenated in ``positions``.

    Repeat ``i`` is ``lengths[i]`` bytes long and has ``sizes[i]`` occurrences.
    """

    lengths: np.ndarray
    sizes: np.ndarray
    positions: np.ndarray


def find_maximal_repeats(
    block: Block, suffixes: np.ndarray, min_length: int
) -> Repeats:
    """Find the maximal repeats of at least ``min_length`` bytes that are prefixes of ``suffixes``.

    A suffix is an offset into the block's data and extends to the end of its text. A suffix listed
    twice represents a text that has duplicates.
    """
    suffixes, lcp = build_enhanced_suffix_array(block, suffixes)
    is_text_start = suffixes == block.offsets[block.row_at(suffixes)]
    prev_bytes = block.data[suffixes - 1]
    left_differs = np.zeros(len(suffixes), bool)
    left_differs[1:] = (
        (prev_bytes[1:] != prev_bytes[:-1]) | is_text_start[1:] | is_text_start[:-1]
    )

    # Skip subtrees whose suffixes all follow the same byte, as they contain no maximal repeats.
    lcp[lcp < min_length] = 0
    subtree_ids = np.cumsum(lcp == 0)
    is_candidate = np.isin(subtree_ids, subtree_ids[left_differs & (lcp > 0)])
    suffixes = suffixes[is_candidate]
    change_counts = lengths_to_offsets(left_differs[is_candidate])

    intervals = np.array(
        list(iter_lcp_intervals(lcp[is_candidate].tolist())), np.int64
    ).reshape(-1, 3)
    is_left_maximal = (
        change_counts[intervals[:, 2]] > change_counts[intervals[:, 1] + 1]
    )
    lengths, starts, ends = intervals[is_left_maximal].T
    return Repeats(
        lengths, ends - starts, suffixes[concat_ranges(starts, ends - starts)]
    )


def build_enhanced_suffix_array(
    block: Block, suffixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the suffixes in byte order, and each one's LCP length with its predecessor."""
    lengths = block.offsets[block.row_at(suffixes) + 1] - suffixes
    width = int(lengths.max(initial=0)) + 4
    keys = sliding_window_view(np.pad(block.data, (0, width)), width)[suffixes]
    keys *= np.arange(width, dtype=np.int32) < lengths.astype(np.int32)[:, None]
    # End each sort key with the length to distinguish padding from zero bytes in the text.
    keys[:, -4:] = lengths.astype(">u4").view(np.uint8).reshape(-1, 4)
    order = np.argsort(keys.view(f"S{width}").ravel(), kind="stable")
    keys, lengths = keys[order], lengths[order]

    differs = keys[1:] != keys[:-1]
    differs[:, -1] = True
    lcp = np.zeros(len(order), np.int64)
    lcp[1:] = np.minimum(differs.argmax(axis=1), np.minimum(lengths[1:], lengths[:-1]))
    return suffixes[order], lcp


def iter_lcp_intervals(lcp: list[int]) -> Iterator[tuple[int, int, int]]:
    """Yield each interval's LCP length, start index and exclusive end, in post-order."""
    stack = [(0, 0)]
    for index, prefix_length in enumerate([*lcp, 0]):
        start = index - 1
        while prefix_length < stack[-1][0]:
            length, start = stack.pop()
            yield length, start, index
        if prefix_length > stack[-1][0]:
            stack.append((prefix_length, start))
