"""A run-length compressed Burrows-Wheeler transform (BWT) index over one task's segments.

The index stores a few integers per BWT run and samples text positions only at run boundaries
(Gagie, Navarro and Prezza, 2018). Duplicate passages sort next to each other and share runs, so
the more repetitive the segments, the smaller the index.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from flightloom.llm.batches import sizes_to_offsets, find_run_starts

MAX_SYMBOLS = 2**21
"""Maximum index size, limited by packing two ranks and a position into a 64-bit sort key."""

_TERMINATOR = 0


def _suffix_array(symbols: np.ndarray, suffix_lengths: np.ndarray) -> np.ndarray:
    """Sort suffixes by prefix doubling, stopping at terminators and breaking ties by position."""
    size = len(symbols)
    max_length = suffix_lengths.max()
    position_bits = (size - 1).bit_length()
    positions = np.arange(size, dtype=np.uint32)
    ranks = symbols.astype(np.uint32)
    depth = 1
    keys, order = np.empty((2, size), np.uint64)
    while True:
        rank_bits = max(int(ranks.max()).bit_length(), 1)
        ranks_per_key = (64 - position_bits) // rank_bits
        keys[:] = ranks
        for shift in range(depth, min(ranks_per_key * depth, size), depth):
            keys <<= rank_bits
            keys[:-shift] |= ranks[shift:] * (suffix_lengths[:-shift] > shift)
        keys <<= position_bits
        keys |= positions
        keys.sort()
        suffixes = np.bitwise_and(keys, 2**position_bits - 1, out=order).view(np.int64)
        depth *= ranks_per_key
        if depth >= max_length:
            return suffixes
        keys >>= position_bits
        ranks[suffixes[1:]] = np.cumsum(keys[1:] != keys[:-1], dtype=np.uint32)


def _common_prefix_lengths(
    symbols: np.ndarray, a: np.ndarray, b: np.ndarray
) -> np.ndarray:
    """Return the longest common prefix (LCP) length of each suffix pair, excluding terminators."""
    lengths = np.zeros(len(a), np.int32)
    pairs, depth = np.arange(len(a)), 0
    while len(pairs):
        current = symbols[depth:].take(a)
        matches = np.flatnonzero(
            (current == symbols[depth:].take(b)) & (current != _TERMINATOR)
        )
        pairs = pairs[matches]
        a = a[matches]
        b = b[matches]
        depth = depth + 1
        lengths[pairs] = depth
    return lengths


class _RunStartBitVector:
    """Bit vector of run starts that maps a row to its run with a constant-time rank query."""

    def __init__(self, starts: np.ndarray, n_rows: int):
        flags = np.zeros(-(-n_rows // 64) * 64, bool)
        flags[starts] = True
        self._words = np.packbits(flags, bitorder="little").view("<u8")
        self._before = sizes_to_offsets(np.bitwise_count(self._words)) - 1

    def run_of(self, rows: np.ndarray) -> np.ndarray:
        word_indices = rows >> 6
        shifts = (~rows & 63).view(np.uint64)
        return self._before[word_indices] + np.bitwise_count(
            self._words[word_indices] << shifts
        )


@dataclass(frozen=True)
class RunLengthIndex:
    """Run-length encoded BWT of a set of segments. The first rows are the segment terminators.

    ``runs`` stores five integers per run: its first and last row, its LF-mapping offset (how far
    a backward step in the text moves its rows), and two LCP lengths after that step: the first
    row with the row above it, and the last row with the row below it.
    """

    segment_offsets: np.ndarray
    starts: _RunStartBitVector
    runs: np.ndarray

    @classmethod
    def build(cls, data: np.ndarray, offsets: np.ndarray) -> RunLengthIndex:
        """Index the byte segments ``data[offsets[i]:offsets[i + 1]]``."""
        # Compact the alphabet to the bytes present so the first sort pass compares more symbols.
        alphabet = np.cumsum(np.bincount(data) > 0, dtype=np.uint16)
        symbols = np.insert(alphabet[data], offsets[1:], _TERMINATOR)
        if len(symbols) > MAX_SYMBOLS:
            raise ValueError(f"One index holds at most {MAX_SYMBOLS} symbols.")
        terminators = np.flatnonzero(symbols == _TERMINATOR)
        suffix_lengths = np.repeat(terminators, np.diff(offsets) + 1) - np.arange(
            len(symbols)
        )
        bwt_pos = _suffix_array(symbols, suffix_lengths.astype(np.int32)) - 1
        bwt_pos[bwt_pos < 0] = len(symbols) - 1

        starts = find_run_starts(symbols[bwt_pos])
        ends = np.append(starts[1:], len(symbols)) - 1
        by_symbol = np.argsort(symbols[bwt_pos[starts]], kind="stable")
        start_samples = bwt_pos[starts[by_symbol]]
        end_samples = bwt_pos[ends[by_symbol]]
        # LF mapping keeps a run contiguous and places it after the previous run of the same symbol.
        # Rows get new neighbors only at run boundaries, where the samples give the text positions.
        boundary_lcps = _common_prefix_lengths(
            symbols, end_samples[:-1], start_samples[1:]
        )
        lf, lcp_above, lcp_below = np.zeros((3, len(starts)), np.int32)
        lf[by_symbol] = sizes_to_offsets((ends - starts + 1)[by_symbol])[:-1]
        lcp_above[by_symbol[1:]] = boundary_lcps
        lcp_below[by_symbol[:-1]] = boundary_lcps
        runs = np.stack(
            [starts, ends, lf - starts, lcp_above, lcp_below], axis=1, dtype=np.int32
        )
        return cls(offsets, _RunStartBitVector(starts, len(symbols)), runs)

    def matching_statistics(self) -> np.ndarray:
        """Return the length of the longest repeated substring starting at each byte.

        All segments are traversed together, from last byte to first. A suffix's longest match is
        with an adjacent row, and inside a run both adjacent LCP lengths grow by one per step
        (Giuliani, Romana and Rossi, 2022). The original text is not needed.
        """
        lengths = np.diff(self.segment_offsets)
        rows = np.argsort(-lengths, kind="stable")
        ends = self.segment_offsets[rows + 1]
        lcp_above = lcp_below = np.zeros(len(rows), np.int32)
        match_lengths = np.zeros(self.segment_offsets[-1], np.int32)
        active_counts = len(rows) - np.cumsum(np.bincount(lengths))[:-1]
        for step, count in enumerate(active_counts, start=1):
            rows = rows[:count]
            run = self.runs.take(self.starts.run_of(rows), axis=0)
            first_row, last_row, lf_offset, boundary_lcp_above, boundary_lcp_below = (
                run.T
            )
            lcp_above = np.where(
                rows == first_row, boundary_lcp_above, lcp_above[:count] + 1
            )
            lcp_below = np.where(
                rows == last_row, boundary_lcp_below, lcp_below[:count] + 1
            )
            rows = rows + lf_offset
            match_lengths[ends[:count] - step] = np.maximum(lcp_above, lcp_below)
        return match_lengths
