"""Jaccard similarity of lines over character shingles: MinHash banding and exact verification.

Signatures use one permutation hashing (Li, Owen and Zhang 2012): the hash range is split into one
bin per signature value, and each bin keeps its minimum. Empty bins are densified by copying the
first non-empty bin in a fixed, per-bin random probe order (Shrivastava 2017). Two lines then agree
in any bin with probability equal to their similarity, and each shingle is hashed only once.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from kerbflow.llm.arrays import (
    to_code_points,
    lengths_to_offsets,
    lengths_to_parent_indices,
    run_offsets,
    segment_sums,
)
from kerbflow.llm.batches import slice_by_size
from kerbflow.llm.grams import ngram_start_mask, hash_ngrams

# The two multipliers of SplitMix64.
_SPLITMIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

_EMPTY_SENTINEL = np.iinfo(np.uint32).max

_BYTES_PER_SORT = 1 << 16
_SHINGLES_PER_PRODUCT = 8192


def _mix_hash(values: np.ndarray) -> np.ndarray:
    for multiplier in _SPLITMIX_MULTIPLIERS:
        values = (values ^ (values >> 30)) * multiplier
    return values ^ (values >> 31)


def _encode_pairs(codes: np.ndarray, digits: np.ndarray, base: int) -> np.ndarray:
    """Encode each (code, digit) pair as a unique integer, reindexing codes to avoid overflow."""
    if (int(codes.max()) + 1) * base >= 1 << 63:
        codes = np.unique(codes, return_inverse=True)[1]
    return codes * base + digits


@dataclass(frozen=True)
class LineSimilarity:
    """Similarity threshold and MinHash LSH parameters for near-duplicate line detection.

    Lines with similarity ``s`` share a band with probability about
    ``1 - (1 - s ** band_rows) ** bands``. With the defaults, that is 99.8% at 0.8, 99.99% at 0.85
    and 1 in 50,000 at 0.1.
    """

    threshold: float = 0.8
    shingle_chars: int = 5
    bands: int = 20
    band_rows: int = 6

    def _characters(self, lines: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        # Pad short lines to one full shingle with newlines, which cannot occur within a line.
        return to_code_points([line.ljust(self.shingle_chars, "\n") for line in lines])

    @cached_property
    def _lenders(self) -> np.ndarray:
        """Densification probe order: column j lists the bins to try when bin j is empty."""
        n_bins = self.bands * self.band_rows
        sort_keys = _mix_hash(np.arange(1, n_bins * n_bins + 1, dtype=np.uint64))
        return np.argsort(sort_keys.reshape(n_bins, n_bins), axis=0)

    def _signatures(self, lines: Sequence[str]) -> np.ndarray:
        """Compute MinHash signatures with shape ``(len(lines), band_rows, bands)``."""
        shingles, n_shingles = hash_ngrams(*self._characters(lines), self.shingle_chars)
        n_bins = self.bands * self.band_rows
        flat_indices = np.repeat(np.arange(len(lines)) * n_bins, n_shingles)
        flat_indices += (shingles >> 16) * n_bins >> 16
        min_hashes = np.full(len(lines) * n_bins, _EMPTY_SENTINEL, np.uint32)
        np.minimum.at(min_hashes, flat_indices, shingles)

        signatures = min_hashes.copy()
        empty = np.flatnonzero(min_hashes == _EMPTY_SENTINEL)
        bin_ids = empty % n_bins
        for probe_bins in self._lenders:
            signatures[empty] = fill_values = min_hashes[
                empty - bin_ids + probe_bins[bin_ids]
            ]
            if not len(still_empty := np.flatnonzero(fill_values == _EMPTY_SENTINEL)):
                break
            empty = empty[still_empty]
            bin_ids = bin_ids[still_empty]
        return signatures.reshape(len(lines), self.band_rows, self.bands)

    def band_keys(self, lines: Sequence[str]) -> np.ndarray:
        """Return the 64-bit hash of each signature band, with shape ``(len(lines), bands)``."""
        keys = np.arange(self.bands, dtype=np.uint64) << 32
        for min_hashes in self._signatures(lines).swapaxes(0, 1):
            keys = (keys ^ min_hashes) * _SPLITMIX_MULTIPLIERS[0]
        return _mix_hash(keys).view(np.int64)

    def _cells(
        self, lines: Sequence[str], tile_sizes: np.ndarray, line_bits: int
    ) -> np.ndarray:
        """Encode the distinct (tile, shingle, line) triples as integers, sorted in that order."""
        code_points, lengths = self._characters(lines)
        base = int(code_points.max()) + 1
        n_starts = len(code_points) - self.shingle_chars + 1
        codes = np.repeat(lengths_to_parent_indices(tile_sizes), lengths)[:n_starts]
        for offset in range(self.shingle_chars):
            codes = _encode_pairs(codes, code_points[offset : offset + n_starts], base)
        cells = _encode_pairs(
            codes, lengths_to_parent_indices(lengths)[:n_starts], 1 << line_bits
        )
        cells = np.sort(cells[ngram_start_mask(lengths, self.shingle_chars)[:n_starts]])
        return cells[np.append(True, cells[1:] != cells[:-1])]

    def jaccard(
        self, lines: Sequence[str], tile_sizes: np.ndarray
    ) -> Iterator[np.ndarray]:
        """Yield the exact pairwise Jaccard similarity matrix for each tile of lines.

        Shingles are compared by value, not by hash.
        """
        line_bits = len(lines).bit_length()
        cells = self._cells(lines, tile_sizes, line_bits)
        line_ids = cells & ((1 << line_bits) - 1)
        is_repeat = np.concatenate(
            [[False], (cells[1:] ^ cells[:-1]) < 1 << line_bits, [False]]
        )
        n_shingles = np.bincount(line_ids)

        line_offsets = lengths_to_offsets(tile_sizes).tolist()
        cell_offsets = lengths_to_offsets(n_shingles)[line_offsets].tolist()
        for (line_start, line_end), (start, end) in zip(
            pairwise(line_offsets), pairwise(cell_offsets)
        ):
            sizes = n_shingles[line_start:line_end]
            intersection = _count_shared_shingles(
                line_ids[start:end] - line_start, is_repeat[start : end + 1], sizes
            )
            yield intersection / (sizes[:, None] + sizes - intersection)

    def similar_pairs(
        self, lines: pa.Array, offsets: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield the indices of near-duplicate line pairs within each tile."""
        tile_bytes = segment_sums(pc.binary_length(lines).to_numpy(), offsets)
        for tiles in slice_by_size(tile_bytes, _BYTES_PER_SORT):
            starts = offsets[tiles.start : tiles.stop + 1]
            matrices = self.jaccard(
                lines[starts[0] : starts[-1]].to_pylist(), np.diff(starts)
            )
            pairs = (np.nonzero(matrix >= self.threshold) for matrix in matrices)
            left, right = np.hstack(
                [np.add(indices, start) for indices, start in zip(pairs, starts)]
            )
            yield left, right


def _count_shared_shingles(
    line_ids: np.ndarray, is_repeat: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Count the shingles shared by each pair of lines.

    ``line_ids`` holds line indices grouped by shingle. ``is_repeat`` is false at the start of each
    group and has one extra false value at the end.
    """
    if len(sizes) == 2:
        intersection = np.count_nonzero(is_repeat)
        return np.array([[sizes[0], intersection], [intersection, sizes[1]]])

    is_shared = is_repeat[:-1] | is_repeat[1:]
    shared_line_ids = line_ids[is_shared]
    shingle_ids = np.cumsum(~is_repeat[:-1][is_shared])
    intersection = np.zeros((len(sizes), len(sizes)))
    for start, end in pairwise(run_offsets(shingle_ids // _SHINGLES_PER_PRODUCT)):
        block = shingle_ids[start:end] - shingle_ids[start]
        incidence = np.zeros((block[-1] + 1, len(sizes)), np.float32)
        incidence[block, shared_line_ids[start:end]] = 1
        intersection += incidence.T @ incidence
    np.fill_diagonal(intersection, sizes)
    return intersection
