"""Run-length encoded Burrows-Wheeler transform (BWT) of a bounded set of strings, sampled at run boundaries.

Based on the r-index of Gagie, Navarro and Prezza. Matching statistics are streamed backwards as in
Boucher et al., "PHONI: Streamed Matching Statistics with Multi-Genome References".
"""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from wayfold.llm.arrays import sizes_to_offsets, find_run_starts

# Two ranks and a position must fit in one 64-bit sort key.
MAX_SYMBOLS = 2**21 - 1


class RunLengthIndex:
    """Index over non-empty byte strings, given as a concatenated buffer and its boundary offsets.

    For each BWT run it stores the first row, the symbol, and the suffix array samples at both ends.
    The full suffix array is discarded after sampling.
    """

    def __init__(self, data: np.ndarray, bounds: np.ndarray):
        self.bounds = bounds
        # Symbol 0 is the string terminator.
        self.text = np.insert(data.astype(np.uint16) + 1, bounds[1:], 0)
        suffix_array = build_suffix_array(self.text)
        bwt = self.text[suffix_array - 1]
        self.run_bounds = np.append(find_run_starts(bwt), len(bwt))
        self.symbols = bwt[self.run_bounds[:-1]]
        self.first_samples, self.last_samples = (
            suffix_array[self.run_bounds[:-1]],
            suffix_array[self.run_bounds[1:] - 1],
        )
        self.end_rows = np.argsort(suffix_array[: len(bounds) - 1])

    def matching_statistics(self, string_ids: np.ndarray) -> np.ndarray:
        """For each byte of the given strings, return the length of the longest match from there that occurs elsewhere.

        All strings are traversed backwards in lockstep using the LF mapping. The longest match is always with
        the row above or below. Within a run, both neighbours stay adjacent and their LCP (longest common prefix)
        grows by one. At a run boundary, the new neighbour is the sampled end of the adjacent run of that symbol.
        """
        lf_shift, first_row_lcp, last_row_lcp = self._run_steps()
        sizes = np.diff(self.bounds)
        string_ids = string_ids[np.argsort(-sizes[string_ids])]
        rows = self.end_rows[string_ids]
        ends = self.bounds[string_ids + 1]
        sizes = sizes[string_ids]
        lcp_above = lcp_below = np.zeros(len(string_ids), np.int64)
        match_lengths = np.zeros(self.bounds[-1], np.int64)
        for step, num_active in enumerate(
            np.searchsorted(-sizes, -np.arange(sizes.max(initial=0))), 1
        ):
            rows = rows[:num_active]
            run_idx = np.searchsorted(self.run_bounds, rows, "right") - 1
            lcp_above = np.where(
                rows == self.run_bounds[run_idx],
                first_row_lcp[run_idx],
                lcp_above[:num_active] + 1,
            )
            lcp_below = np.where(
                rows + 1 == self.run_bounds[run_idx + 1],
                last_row_lcp[run_idx],
                lcp_below[:num_active] + 1,
            )
            rows = rows + lf_shift[run_idx]
            match_lengths[ends[:num_active] - step] = np.maximum(lcp_above, lcp_below)
        return match_lengths

    def _run_steps(self) -> np.ndarray:
        """Return each run's LF row shift and the LCPs of its first and last rows with their neighbours after LF."""
        order = np.argsort(self.symbols, kind="stable")
        boundary_lcps = self._common_prefixes(
            self.last_samples[order[:-1]] - 1, self.first_samples[order[1:]] - 1
        )
        steps = np.zeros((3, len(order)), np.int64)
        steps[0, order] = (
            sizes_to_offsets(np.diff(self.run_bounds)[order])[:-1]
            - self.run_bounds[order]
        )
        steps[1, order[1:]] = steps[2, order[:-1]] = boundary_lcps
        return steps

    def _common_prefixes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the LCP length for each pair of positions, stopping at a string terminator."""
        left = left % len(self.text)
        right = right % len(self.text)
        lengths = np.zeros(len(left), np.int64)
        pending = np.arange(len(left))
        width = 8
        while len(pending):
            windows = sliding_window_view(np.pad(self.text, (0, width)), width)
            left_windows = windows[left[pending] + lengths[pending]]
            stop_mask = (left_windows != windows[right[pending] + lengths[pending]]) | (
                left_windows == 0
            )
            first_stop = stop_mask.argmax(axis=1)
            still_matching = (first_stop == 0) & ~stop_mask[:, 0]
            lengths[pending] += np.where(still_matching, width, first_stop)
            pending = pending[still_matching]
            width = min(2 * width, 64)
        return lengths


def build_suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of 9-bit symbols ending in a single 0, using prefix doubling on tied suffixes."""
    size = len(text)
    index_bits = len(text).bit_length()
    prefix_length = 4
    if size > MAX_SYMBOLS:
        raise ValueError(f"An index takes at most {MAX_SYMBOLS} symbols, not {size}.")
    padded = np.pad(text, (0, prefix_length - 1)).astype(np.int64)
    keys = padded[:-3] << 27 | padded[1:-2] << 18 | padded[2:-1] << 9 | padded[3:]
    suffix_array = np.empty(size, np.int64)
    ranks = np.zeros(size + 1, np.int32)
    rows = tied_suffixes = np.arange(size)
    while len(rows):
        packed = np.sort(keys << index_bits | tied_suffixes)
        suffix_array[rows] = tied_suffixes = packed & ((1 << index_bits) - 1)
        is_group_start = np.concatenate(
            [[True], (packed[1:] ^ packed[:-1]) >> index_bits != 0, [True]]
        )
        ranks[tied_suffixes] = group_ranks = (
            np.maximum.accumulate(rows * is_group_start[:-1]) + 1
        )
        still_tied = np.flatnonzero(~(is_group_start[:-1] & is_group_start[1:]))
        rows = rows[still_tied]
        tied_suffixes = tied_suffixes[still_tied]
        keys = group_ranks[still_tied] << index_bits | ranks.take(
            tied_suffixes + prefix_length, mode="clip"
        )
        prefix_length = 2 * prefix_length
    return suffix_array
