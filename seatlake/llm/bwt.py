"""Group identical substrings within a text shard using its Burrows-Wheeler transform (BWT).

The algorithm follows Beller, Gog, Ohlebusch and Schnattinger, "Computing the longest common prefix
array based on the Burrows-Wheeler transform" (2013), and stops at a given length.
"""

from __future__ import annotations

import numpy as np

from seatlake.llm.arrays import run_start_mask, concat_ranges


def build_suffix_array(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Return the start positions of all suffixes, sorted by at least their first `depth` symbols.

    The last symbol must be the only zero. Each pass packs as many prefix ranks as fit into one sort key.
    """
    size = len(symbols)
    ranks, prefix_length = symbols.astype(np.int64), 1
    while True:
        rank_bits = max(1, int(ranks.max()).bit_length())
        keys = ranks.copy()
        ranks_per_key = 63 // rank_bits
        for i in range(1, ranks_per_key):
            shifted_ranks = ranks[i * prefix_length :]
            keys <<= rank_bits
            keys[: len(shifted_ranks)] |= shifted_ranks
        order = np.argsort(keys)
        prefix_length = prefix_length * ranks_per_key
        if prefix_length >= min(depth, size):
            return order
        ranks[order] = np.cumsum(run_start_mask(keys[order]))


class RunLengthBWT:
    """A run-length encoded Burrows-Wheeler transform."""

    def __init__(self, last_column: np.ndarray):
        is_run_start = run_start_mask(last_column)
        self._run_at = np.cumsum(is_run_start, dtype=np.int32) - 1
        self._starts = np.flatnonzero(is_run_start).astype(np.int32)
        self._ends = np.append(self._starts[1:], np.int32(len(is_run_start)))
        symbols = last_column[is_run_start]
        run_order = np.argsort(symbols, kind="stable")
        run_lengths = (self._ends - self._starts)[run_order]
        is_first_run = run_start_mask(symbols[run_order])
        self._shift, self._previous, self._next = np.empty((3, len(symbols)), np.int32)
        # LF mapping: prepending a run's symbol to its suffixes shifts all its rows by the same offset.
        self._shift[run_order] = np.cumsum(run_lengths) - self._ends[run_order]
        self._previous[run_order] = np.where(is_first_run, -1, np.roll(run_order, 1))
        self._next[run_order] = np.where(
            np.roll(is_first_run, -1), len(symbols), np.roll(run_order, -1)
        )

    def extend(
        self, lows: np.ndarray, highs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map disjoint suffix array intervals to those of all their one-symbol left extensions (backward search).

        Within an interval, a symbol's first run gives the new lower bound and its last run the upper
        bound. The new intervals are also disjoint, so sorting the bounds pairs them up.
        """
        first = self._run_at[lows]
        last = self._run_at[highs - 1]
        intervals = np.repeat(np.arange(len(lows)), last - first + 1)
        runs = concat_ranges(first, last - first + 1)
        is_lower = self._previous[runs] < first[intervals]
        is_upper = self._next[runs] > last[intervals]
        lower_runs = runs[is_lower]
        upper_runs = runs[is_upper]
        return (
            np.sort(
                np.maximum(self._starts[lower_runs], lows[intervals[is_lower]])
                + self._shift[lower_runs]
            ),
            np.sort(
                np.minimum(self._ends[upper_runs], highs[intervals[is_upper]])
                + self._shift[upper_runs]
            ),
        )


def compute_lcp_array(last_column: np.ndarray, max_length: int) -> np.ndarray:
    """Compute the longest common prefix (LCP) of each sorted suffix and its predecessor, capped at `max_length`.

    The intervals of all substrings of length 1, 2, ... are visited breadth-first. If the interval of
    a substring of length n + 1 ends at an unvisited boundary, the LCP there is n. Only those intervals
    are extended further, and boundaries that are never visited keep the value `max_length`.
    """
    size = len(last_column)
    bwt = RunLengthBWT(last_column)
    lcp = np.full(size + 1, max_length, np.int32)
    lcp[[0, size]] = 0
    lows = np.array([0], np.int32)
    highs = np.array([size], np.int32)
    for length in range(max_length):
        lows, highs = bwt.extend(lows, highs)
        unvisited = lcp[highs] == max_length
        if not unvisited.any():
            break
        lows, highs = lows[unvisited], highs[unvisited]
        lcp[highs] = length
    return lcp[:size]


def substring_class_ids(text: bytes, length: int) -> np.ndarray:
    """Return a class id per position. Ids are equal if and only if the same `length` bytes start at both positions."""
    symbols = np.append(
        np.frombuffer(text, np.uint8).astype(np.uint16) + 1, np.uint16(0)
    )
    suffix_array = build_suffix_array(symbols, length)
    class_ids = np.empty(len(symbols), np.int64)
    class_ids[suffix_array] = np.cumsum(
        compute_lcp_array(symbols[suffix_array - 1], length) < length
    )
    return class_ids[:-1]
