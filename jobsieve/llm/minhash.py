"""MinHash LSH bands and exact Jaccard similarity over the character shingles of short texts."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from jobsieve.llm.arrays import (
    mix_hashes,
    get_parent_indices,
    concat_ranges,
    find_run_starts,
    runs,
    scale_hashes,
)
from jobsieve.llm.text import to_code_points, hash_ngrams

CELLS_PER_BATCH = 1 << 22
_EMPTY_HASH = ~np.uint64(0)


@dataclass(frozen=True)
class MinHash:
    """MinHash LSH over character shingles.

    Texts with Jaccard similarity ``s`` share a band with probability ``1 - (1 - s**rows)**bands``.
    With the defaults, that is 0.996 at the threshold and 0.0003 at a similarity of 0.2.
    """

    shingle_chars: int = 5
    threshold: float = 0.8
    bands: int = 24
    rows: int = 7

    def signatures(self, texts: pa.Array) -> np.ndarray:
        """Compute one MinHash signature row per text. Each text must have at least one shingle.

        Uses one permutation hashing (Li, Owen and Zhang, 2012): each shingle is hashed once into a
        bin, which keeps its minimum. Empty bins are densified by copying from the first non-empty
        bin in their own probe sequence (Shrivastava, 2017).
        """
        code_points, offsets = to_code_points(texts)
        num_bins = self.bands * self.rows
        hashes = mix_hashes(hash_ngrams(code_points, self.shingle_chars))
        cell_idx = scale_hashes(hashes, num_bins)
        cell_idx += np.repeat(np.arange(len(texts)) * num_bins, np.diff(offsets))[
            : len(cell_idx)
        ]
        hashes[offsets[1:-1, None] - np.arange(1, self.shingle_chars)] = _EMPTY_HASH
        bin_minima = np.full(len(texts) * num_bins, _EMPTY_HASH)
        np.minimum.at(bin_minima, cell_idx, hashes)

        densified = bin_minima.copy()
        empty_idx = np.flatnonzero(bin_minima == _EMPTY_HASH)
        bin_idx = empty_idx % num_bins
        for probe_bins in self._borrowing_order:
            if not len(empty_idx):
                break
            densified[empty_idx] = probed = bin_minima[
                empty_idx - bin_idx + probe_bins[bin_idx]
            ]
            still_empty = np.flatnonzero(probed == _EMPTY_HASH)
            empty_idx = empty_idx[still_empty]
            bin_idx = bin_idx[still_empty]
        return densified.reshape(-1, num_bins)

    @cached_property
    def _borrowing_order(self) -> np.ndarray:
        num_bins = self.bands * self.rows
        sort_keys = mix_hashes(
            mix_hashes(hash_ngrams(np.arange(num_bins * num_bins), 1))
        )
        return np.argsort(sort_keys.reshape(num_bins, num_bins), axis=0)

    def band_keys(self, texts: pa.Array) -> np.ndarray:
        """Return one row per text with a 64-bit hash of each band."""
        bands = self.signatures(texts).reshape(-1, self.bands, self.rows)
        return mix_hashes(
            hash_ngrams(bands, self.rows)[..., 0]
            + np.arange(self.bands, dtype=np.uint64)
        )

    def shingle_set(self, text: str) -> np.ndarray:
        """Return the 64-bit hashes of a text's distinct shingles."""
        code_points = np.frombuffer(text.encode("utf-32-le"), np.uint32)
        hashes = np.sort(hash_ngrams(code_points, self.shingle_chars))
        return hashes[find_run_starts(hashes)]

    def similar_pairs(self, sets: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of all pairs of sets whose Jaccard similarity meets the threshold."""
        sizes = np.array([len(shingles) for shingles in sets])
        shingles = np.concatenate(sets)
        if len(sets) == 2:
            shingles.sort()
            overlaps = np.full((2, 2), np.count_nonzero(shingles[1:] == shingles[:-1]))
        else:
            overlaps = _intersection_sizes(shingles, sizes)
        left, right = np.nonzero(
            overlaps / (sizes[:, None] + sizes - overlaps) >= self.threshold
        )
        return left[left < right], right[left < right]


def _intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix of shingles in multiple sets."""
    order = np.argsort(shingles)
    starts, counts = runs(shingles[order])
    starts = starts[counts > 1]
    counts = counts[counts > 1]
    set_idx = get_parent_indices(sizes)[order]
    overlaps = np.zeros((len(sizes), len(sizes)))
    block_size = CELLS_PER_BATCH // len(sizes)
    for offset in range(0, len(starts), block_size):
        block = slice(offset, offset + block_size)
        incidence = np.zeros((len(counts[block]), len(sizes)), np.float32)
        incidence[
            get_parent_indices(counts[block]),
            set_idx[concat_ranges(starts[block], counts[block])],
        ] = 1
        overlaps += incidence.T @ incidence
    return overlaps
