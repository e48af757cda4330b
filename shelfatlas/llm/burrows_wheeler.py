"""Duplicate substring detection within a text shard, using a suffix array and the Burrows-Wheeler transform (BWT).

The text is treated as cyclic, so it needs no sentinel and may contain any byte.
"""

import numpy as np

from shelfatlas.functions.arrays import concat_ranges
from shelfatlas.llm.batches import run_start_mask


def build_suffix_array(text: np.ndarray, depth: int) -> np.ndarray:
    """Build a suffix array whose order is exact for the first ``depth`` bytes of each suffix.

    Each pass packs the ranks of several adjacent substrings into one 64-bit sort key.
    """
    rank = text.astype(np.uint64)
    rank_bits = 8
    prefix_length = 1
    while True:
        sort_key = rank
        n_parts = min(64 // rank_bits, -(-depth // prefix_length))
        for part in range(1, n_parts):
            sort_key = sort_key << np.uint64(rank_bits) | np.roll(
                rank, -part * prefix_length
            )
        suffix_array = np.argsort(sort_key)
        prefix_length *= n_parts
        if prefix_length >= depth:
            return suffix_array
        rank[suffix_array] = np.cumsum(run_start_mask(sort_key[suffix_array]))
        rank_bits = int(rank[suffix_array[-1]]).bit_length()


def build_lcp_array(bwt: np.ndarray, max_lcp: int) -> np.ndarray:
    """Return each BWT row's longest common prefix (LCP) length with the previous row, capped at ``max_lcp``.

    Rows that share a prefix form an interval. Level k of the breadth-first search holds the intervals of k-byte
    prefixes and extends each one backwards by every byte that precedes it in the text. If an extended interval
    ends at a boundary not visited at an earlier level, the rows on either side have an LCP of exactly k. Only those
    intervals advance to the next level (Beller, Gog, Ohlebusch and Schnattinger, 2013). LCP values are found in
    increasing order, so the search stops at ``max_lcp`` regardless of how long the repeats are.
    """
    n = len(bwt)
    sorted_rows = np.argsort(bwt, kind="stable")
    lf_mapping = np.empty(n, np.int32)
    lf_mapping[sorted_rows] = np.arange(n)
    is_same_byte = ~run_start_mask(bwt[sorted_rows])[1:]
    prev_rows = sorted_rows[:-1][is_same_byte]
    next_rows = sorted_rows[1:][is_same_byte]
    prev_occurrence = np.full(n, -1, np.int32)
    next_occurrence = np.full(n, n, np.int32)
    prev_occurrence[next_rows], next_occurrence[prev_rows] = prev_rows, next_rows

    lcp = np.full(n + 1, max_lcp, np.int32)
    lcp[[0, n]] = 0
    starts = np.array([0], np.int32)
    ends = np.array([n], np.int32)
    for level in range(max_lcp):
        widths = ends - starts
        rows = concat_ranges(starts, widths)
        # The LF mapping takes a byte's first and last occurrence in an interval to the extended interval's bounds.
        # Extended intervals are disjoint, so sorting the starts and ends separately pairs them correctly.
        starts = np.sort(
            lf_mapping[rows[prev_occurrence[rows] < np.repeat(starts, widths)]]
        )
        ends = (
            np.sort(lf_mapping[rows[next_occurrence[rows] >= np.repeat(ends, widths)]])
            + 1
        )
        is_unvisited = lcp[ends] == max_lcp
        starts = starts[is_unvisited]
        ends = ends[is_unvisited]
        lcp[ends] = level
    return lcp[:n]


def min_label_per_substring(
    text: np.ndarray, labels: np.ndarray, length: int
) -> np.ndarray:
    """For each position, return the minimum label over all occurrences of the ``length``-byte substring there."""
    suffix_array = build_suffix_array(text, length)
    group_starts = np.flatnonzero(
        build_lcp_array(text[suffix_array - 1], length) < length
    )
    min_labels = np.empty_like(labels)
    min_labels[suffix_array] = np.repeat(
        np.minimum.reduceat(labels[suffix_array], group_starts),
        np.diff(group_starts, append=len(text)),
    )
    return min_labels
