"""Shingle sets and their PartEnum signatures (Arasu, Ganti and Kaushik, 2006).

Sets are bucketed into size bands so that a set can be similar only to sets in the same or an adjacent
band. Each set generates signatures for its own band and the one below. Within a band, the similarity
threshold bounds the Hamming distance between two sets, i.e. the number of differing shingles.

The hash space is partitioned into parts of three cells each. A part has one signature per pair of
cells: a hash of the shingles in them. One differing shingle changes two of a part's signatures, and
it takes a second to change the third. If the number of parts exceeds half the maximum Hamming
distance, similar sets must share a signature. A few extra parts guarantee several shared signatures,
which filters out false positives that only have an empty cell or a boilerplate phrase in common.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np

from cohortscore.llm.tasks import hash_items, is_run_start, mix_uint64

_CELLS = 3


class SignatureScheme(NamedTuple):
    """Signature parameters for the band ending at ``band_top``, including how many signatures similar sets must share."""

    band_top: int
    parts: int
    must_share: int


@dataclass(frozen=True)
class JaccardSimilarity:
    """Two texts are similar if the Jaccard similarity of their shingle sets is at least ``percent`` / 100.

    Text is split into words on ASCII whitespace, with A-Z lower-cased. A text with fewer than ``width``
    words forms a single shingle. A text with no words has no shingles and never matches.
    """

    width: int = 5
    percent: int = 80

    def __post_init__(self) -> None:
        if self.width < 1 or not 0 < self.percent < 100:
            raise ValueError("width must be positive and percent between 1 and 99")

    def shingles(self, data: bytes) -> np.ndarray:
        """Return the sorted, distinct 64-bit shingle hashes of a UTF-8 text."""
        word_hashes = hash_items(data.lower().split())
        hashes = mix_uint64(word_hashes)
        for offset in range(1, min(self.width, len(word_hashes))):
            hashes = mix_uint64(hashes[:-1] + word_hashes[offset:])
        hashes.sort()
        return hashes[is_run_start(hashes)]

    def signings(self, size: int) -> Iterator[SignatureScheme]:
        """Yield the scheme for the band containing ``size``, and for the band below if it could contain a match."""
        prev_bound = 0
        upper_bound = 1
        distance_percent = 100 - self.percent
        while upper_bound < size:
            prev_bound = upper_bound
            upper_bound = max(upper_bound + 1, upper_bound * 100 // self.percent)
        for band_top, max_match_size in (
            (upper_bound, size * 100 // self.percent),
            (prev_bound, prev_bound),
        ):
            if size and 100 * max_match_size >= self.percent * size:
                band_max_hamming = band_top * distance_percent // self.percent
                parts = (band_max_hamming + band_max_hamming // 8) // 2 + 2
                max_hamming = (
                    (size + max_match_size) * distance_percent // (100 + self.percent)
                )
                yield SignatureScheme(
                    band_top,
                    parts,
                    max(3 * parts - 2 * max_hamming, 2 * parts - max_hamming),
                )


def signatures(shingles: np.ndarray, scheme: SignatureScheme) -> np.ndarray:
    """Return one signature hash for each leave-one-out combination of cells in each part."""
    num_cells = scheme.parts * _CELLS
    cell_starts = np.searchsorted(
        shingles, np.arange(num_cells, dtype=np.uint64) * np.uint64(2**64 // num_cells)
    )
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(shingles)])
    cell_sums = np.diff(prefix_sums[cell_starts], append=prefix_sums[-1:]).reshape(
        -1, _CELLS
    )
    projections = (cell_sums.sum(axis=1, keepdims=True) - cell_sums).ravel()
    return mix_uint64(
        projections
        + mix_uint64(
            np.arange(num_cells, dtype=np.uint64) + np.uint64(scheme.band_top << 32)
        )
    )
