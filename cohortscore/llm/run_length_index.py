"""A run-length Burrows-Wheeler transform (BWT) index that streams matching statistics.

The index stores only the BWT runs, with suffix array samples for the first and last row of each
(Gagie, Navarro and Prezza, 2018). Queries are scanned backwards. While the BWT symbol matches the query,
the match grows by one. On a mismatch, the best match continues at the nearest run boundary above or below,
chosen by comparing the text at those two samples (Boucher et al., 2021).

An index holds many independent *sections*, and each query searches only its own. This lets one task serve
thousands of small collections and advance all their queries together with a few vectorised operations.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np

from cohortscore.llm.tasks import is_in_duplicate_run, concat_ranges, is_run_start

# Neither byte occurs in UTF-8.
SEPARATOR = 0xFF
SECTION_END = 0xFE

_INITIAL_PREFIX_BYTES = 5


def sliding_64bit_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view of the 64-bit integers starting at each byte offset."""
    return np.ndarray(len(data) - 7, f"{byte_order}u8", data, strides=(1,))


class RunLengthIndex:
    """A run-length BWT index of the strings ``data[start:end]``, which must be sorted by section."""

    def __init__(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        sections: np.ndarray,
    ) -> None:
        lengths = ends - starts + 1
        size = int(lengths.sum())
        text = np.zeros(size + 16, np.uint8)
        data.take(concat_ranges(starts, lengths), out=text[:size], mode="clip")
        text[np.cumsum(lengths) - 1] = np.where(
            np.append(is_run_start(sections)[1:], True), SECTION_END, SEPARATOR
        )
        section_ids = np.repeat(sections, lengths)
        suffixes = _build_suffix_array(text, section_ids)

        bwt = section_ids * 256 + text[:size][suffixes - 1]
        run_starts = np.flatnonzero(is_run_start(bwt))
        self.no_row = size
        keys = bwt[run_starts] * (size + 1) + run_starts
        order = np.argsort(keys)
        run_lengths = np.diff(run_starts, append=size)[order]
        run_starts = run_starts[order]

        def add_sentinels(values: np.ndarray, before: int, after: int) -> np.ndarray:
            return np.concatenate([[before], values, [after]])

        # Runs are sorted by symbol and then by row, with a sentinel at each end that never matches.
        self.keys = add_sentinels(keys[order], -1, 2**62)
        self.lengths = add_sentinels(run_lengths, 1, 1)
        self.targets = add_sentinels(np.cumsum(run_lengths) - run_lengths, size, size)
        self.first_samples = add_sentinels(suffixes[run_starts], 1, 1)
        self.last_samples = add_sentinels(suffixes[run_starts + run_lengths - 1], 1, 1)
        self.words = sliding_64bit_view(text)

    def matching_statistics(
        self,
        data: np.ndarray,
        starts: np.ndarray,
        ends: np.ndarray,
        sections: np.ndarray,
        cap: int,
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield positions in the queries ``data[start:end]`` and the longest match length at each, up to ``cap``."""
        order = np.argsort(starts - ends, kind="stable")
        cursor = ends[order]
        symbol_base = sections[order] * 256
        active_counts = np.cumsum(np.bincount(ends - starts)[::-1])[::-1][1:]
        row = np.full(len(order), self.no_row)
        position = np.zeros_like(cursor)
        match_lengths = np.zeros_like(cursor)
        for n_active in active_counts:
            cursor = cursor[:n_active] - 1
            position = position[:n_active]
            match_lengths = match_lengths[:n_active]
            min_key = (symbol_base[:n_active] + data[cursor]) * (self.no_row + 1)
            key = min_key + row[:n_active]
            run = np.searchsorted(self.keys, key, "right") - 1
            offset = key - self.keys[run]

            mismatches = np.flatnonzero(offset >= self.lengths[run])
            run_above = run[mismatches]
            prev_lengths = match_lengths[mismatches]
            up_limit = np.where(
                self.keys[run_above] >= min_key[mismatches], prev_lengths, -1
            )
            down_limit = np.where(
                self.keys[run_above + 1] <= min_key[mismatches] + self.no_row,
                prev_lengths,
                -1,
            )
            text_pos = position[mismatches]
            up_sample = self.last_samples[run_above]
            down_sample = self.first_samples[run_above + 1]
            up_lcp = self._agreement(text_pos, up_sample, up_limit)
            down_lcp = self._agreement(text_pos, down_sample, down_limit)
            use_run_below = down_lcp > up_lcp
            run[mismatches] = run_above + use_run_below
            offset[mismatches] = np.where(use_run_below, 0, self.lengths[run_above] - 1)
            position[mismatches] = np.where(use_run_below, down_sample, up_sample)
            match_lengths = match_lengths + 1
            match_lengths[mismatches] = np.maximum(up_lcp, down_lcp) + 1

            row = self.targets[run] + offset
            position = position - 1
            match_lengths = np.minimum(match_lengths, cap)
            yield cursor, match_lengths

    def _agreement(
        self, left: np.ndarray, right: np.ndarray, limit: np.ndarray
    ) -> np.ndarray:
        """Return the longest common prefix (LCP) length in bytes for each pair of text positions, up to ``limit``."""
        lcp = np.zeros_like(limit)
        active = np.flatnonzero(limit > 0)
        offset = 0
        while len(active):
            diff_bits = (
                self.words[left[active] + offset] ^ self.words[right[active] + offset]
            )
            lcp[active] += (
                np.bitwise_count((diff_bits - np.uint64(1)) & ~diff_bits) >> 3
            )
            offset += 8
            active = active[(diff_bits == 0) & (limit[active] > offset)]
        return np.minimum(lcp, limit)


def _build_suffix_array(text: np.ndarray, section_ids: np.ndarray) -> np.ndarray:
    """Sort the suffixes by section and content, using prefix doubling on those that are still tied."""
    size = len(section_ids)
    prefix_len = _INITIAL_PREFIX_BYTES
    keys = section_ids << 8 * prefix_len | (
        sliding_64bit_view(text, ">")[:size] >> np.uint64(64 - 8 * prefix_len)
    ).astype(np.int64)
    suffixes = np.arange(size)
    rows = np.arange(size)
    rank = np.empty(size, np.int64)
    while len(rows):
        order = np.argsort(keys)
        suffixes[rows] = sorted_suffixes = suffixes[rows][order]
        start_mask = is_run_start(keys[order])
        rank[sorted_suffixes] = np.maximum.accumulate(np.where(start_mask, rows, 0))
        is_tied = is_in_duplicate_run(start_mask)
        rows = rows[is_tied]
        sorted_suffixes = sorted_suffixes[is_tied]
        keys = rank[sorted_suffixes] * size + rank[sorted_suffixes + prefix_len]
        prefix_len *= 2
    return suffixes
