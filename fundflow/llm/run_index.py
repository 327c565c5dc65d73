"""A run-length compressed Burrows-Wheeler transform (BWT) index with matching statistics queries.

The index is the r-index of Gagie, Navarro and Prezza (2018). For each BWT run it stores the symbol,
the last-to-first (LF) mapping offset, and suffix array samples at both run boundaries. Matching
statistics are streamed as in Boucher et al., "PHONI" (2021): a match is extended leftward by LF
mapping, and on a mismatch jumps to the preceding or following run boundary, whichever preserves the
longer match.
"""

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from fundflow.llm.arrays import lengths_to_offsets, expand_indices, run_offsets

_TERMINATOR, _SEPARATOR, _FIRST_BYTE = 0, 1, 2
_SYMBOL_BITS, _SYMBOLS_PER_KEY = 9, 7
_LANE_BYTES = 256


def build_suffix_array(symbols: np.ndarray) -> np.ndarray:
    """Build the suffix array of a terminated text by prefix doubling, re-sorting only ties."""
    size, depth = len(symbols), _SYMBOLS_PER_KEY
    padded = np.pad(symbols, (0, depth))
    keys = np.zeros(size, np.int64)
    for offset in range(depth):
        keys <<= _SYMBOL_BITS
        keys |= padded[offset : offset + size]
    order, tied, rank = (np.arange(size, dtype=np.int32) for _ in range(3))
    while tied.size:
        key_order = np.argsort(keys)
        order[tied] = order[tied][key_order]
        group_offsets = run_offsets(keys[key_order])
        counts = np.diff(group_offsets)
        rank[order[tied]] = np.repeat(tied[group_offsets[:-1]], counts)
        tied = tied[np.repeat(counts > 1, counts)]
        keys = rank[order[tied]].astype(np.int64) * size + rank[order[tied] + depth]
        depth *= 2
    return order


class RunIndex:
    """An r-index for matches of up to ``limit`` bytes. Matches never cross passage boundaries."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, limit: int):
        symbols = np.insert(
            data.astype(np.uint16) + _FIRST_BYTE, offsets[1:], _SEPARATOR
        )
        symbols = np.pad(symbols, (0, 1), constant_values=_TERMINATOR)
        suffix_array = build_suffix_array(symbols)
        bwt = symbols[suffix_array - 1]
        self._limit = limit
        self._text = self._windows(symbols)
        self._run_bounds = runs = run_offsets(bwt)
        self._heads = bwt[runs[:-1]]
        self._top_samples = suffix_array[runs[:-1]]
        self._bottom_samples = suffix_array[runs[1:] - 1]

        self._by_symbol = by_symbol = np.argsort(self._heads, kind="stable")
        self._symbol_keys = (
            self._heads[by_symbol].astype(np.int64) * self.n_runs + by_symbol
        )
        self._shift = np.empty(self.n_runs, np.int32)
        self._shift[by_symbol] = (
            lengths_to_offsets(np.diff(runs)[by_symbol])[:-1] - runs[by_symbol]
        )

        is_run_start = np.zeros(-(-len(symbols) // 64) * 64, bool)
        is_run_start[runs[:-1]] = True
        self._start_bits = np.packbits(is_run_start).view(">u8").astype(np.uint64)
        self._run_before = lengths_to_offsets(np.bitwise_count(self._start_bits)) - 1

    @property
    def n_runs(self) -> int:
        """The number of BWT runs, which stays small no matter how often a text is repeated."""
        return len(self._heads)

    def _windows(self, symbols: np.ndarray) -> np.ndarray:
        return sliding_window_view(np.pad(symbols, (0, self._limit)), self._limit)

    def _run_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        prefix_bits = self._start_bits.take(word_indices) >> (~rows & 63).view(
            np.uint64
        )
        return self._run_before.take(word_indices) + np.bitwise_count(prefix_bits)

    def _jump(
        self, runs: np.ndarray, symbols: np.ndarray, lookahead: np.ndarray
    ) -> np.ndarray:
        """Return the run, row and LCP length of the best neighboring run with each symbol.

        The best run has the longest common prefix (LCP) with ``lookahead``. The length is capped
        at ``limit - 1``, and is -1 if no run has the symbol.
        """

        def score_candidate(
            position: np.ndarray, samples: np.ndarray, is_bottom: int
        ) -> np.ndarray:
            run = self._by_symbol.take(position, mode="clip")
            is_mismatch = self._text[samples[run]] != lookahead
            is_mismatch[:, -1] = True
            lcp = np.where(self._heads[run] == symbols, is_mismatch.argmax(axis=1), -1)
            return np.stack((run, self._run_bounds[run + is_bottom] - is_bottom, lcp))

        position = np.searchsorted(
            self._symbol_keys, symbols.astype(np.int64) * self.n_runs + runs
        )
        predecessor = score_candidate(position - 1, self._bottom_samples, is_bottom=1)
        successor = score_candidate(position, self._top_samples, is_bottom=0)
        return np.where(predecessor[2] >= successor[2], predecessor, successor)

    def matching_statistics(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the length of the longest indexed match starting at each byte of the passages.

        The passages are split into overlapping lanes, which all advance one byte leftward per step.
        """
        pattern = data.astype(np.uint16) + _FIRST_BYTE
        lookahead = self._windows(pattern)
        passage_index, lane_index = expand_indices(-(-np.diff(offsets) // _LANE_BYTES))
        left = offsets[passage_index] + lane_index * _LANE_BYTES
        right = np.minimum(
            left + _LANE_BYTES + self._limit - 1, offsets[passage_index + 1]
        )
        longest_first = np.argsort(left - right)
        widths = (right - left)[longest_first]
        active_lane_counts = np.searchsorted(-widths, -np.arange(widths.max(initial=0)))

        statistics = np.zeros(len(data), np.int32)
        positions = right[longest_first]
        rows = np.zeros_like(left)
        lengths = np.zeros_like(left)
        for n_lanes in active_lane_counts:
            positions = positions[:n_lanes] - 1
            rows = rows[:n_lanes]
            lengths = lengths[:n_lanes]
            symbols = pattern.take(positions)
            runs = self._run_of(rows)
            mismatches = np.flatnonzero(self._heads.take(runs) != symbols)
            if mismatches.size:
                targets = self._jump(
                    runs[mismatches],
                    symbols[mismatches],
                    lookahead[positions[mismatches] + 1],
                )
                runs[mismatches], rows[mismatches], lcp = targets
                lengths[mismatches] = np.minimum(lengths[mismatches], lcp)
            rows += self._shift.take(runs)
            # A lane's first results overlap the lane to its right, which overwrites them later.
            statistics[positions] = lengths = np.minimum(lengths + 1, self._limit)
        return statistics
