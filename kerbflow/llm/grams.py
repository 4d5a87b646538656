"""Hashed character and word n-grams, and their sparse feature vectors."""

from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from kerbflow.llm.arrays import segment_sums

# Odd multipliers with good bit mixing: the golden ratio and a MurmurHash3 finaliser constant.
_GOLDEN_RATIO_MULTIPLIER = np.uint32(0x9E3779B1)
_MURMUR_MULTIPLIER = np.uint32(0x85EBCA6B)


class NGrams(NamedTuple):
    hashes: np.ndarray
    per_text: np.ndarray


def ngram_start_mask(lengths: np.ndarray, width: int) -> np.ndarray:
    """Return a mask of the start positions where ``width`` symbols fit within the same text."""
    ends = np.cumsum(lengths)
    mask = np.ones(lengths.sum(), bool)
    for offset in range(1, width):
        mask[ends[lengths >= offset] - offset] = False
    return mask


def hash_ngrams(symbols: np.ndarray, lengths: np.ndarray, width: int) -> NGrams:
    """Compute a 32-bit hash of every n-gram of ``width`` symbols within each text."""
    hashes = np.full(len(symbols), width, np.uint32) * _MURMUR_MULTIPLIER
    for offset in range(width):
        shifted = symbols[offset:]
        hashes[: len(shifted)] ^= shifted
        hashes *= _GOLDEN_RATIO_MULTIPLIER
        hashes ^= hashes >> 15
    hashes *= _MURMUR_MULTIPLIER
    return NGrams(
        hashes[ngram_start_mask(lengths, width)], np.maximum(lengths - width + 1, 0)
    )


@dataclass(frozen=True)
class SparseRows:
    """CSR matrix with one row per text. Row i spans ``offsets[i]`` to ``offsets[i + 1]``."""

    offsets: np.ndarray
    features: np.ndarray
    values: np.ndarray

    @classmethod
    def counting(cls, ngrams: Sequence[NGrams], bits: int) -> "SparseRows":
        """Build a count vector over ``2 ** bits`` hashed features for each text."""
        n_texts = len(ngrams[0].per_text)
        dtype = np.uint32 if (n_texts + 1) << bits < 1 << 32 else np.uint64
        row_keys = np.arange(n_texts + 1, dtype=dtype) << bits
        keys = [
            np.repeat(row_keys[:-1], n) | (hashes >> (32 - bits))
            for hashes, n in ngrams
        ]
        keys, counts = np.unique(np.concatenate(keys), return_counts=True)
        features = (keys & ((1 << bits) - 1)).astype(np.intp)
        return cls(np.searchsorted(keys, row_keys), features, counts.astype(np.float32))

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def unit_length(self, values: np.ndarray) -> "SparseRows":
        """Return a copy with the given ``values``, L2-normalised per row. Zero rows stay zero."""
        norms = np.sqrt(segment_sums(values * values, self.offsets))
        return replace(
            self, values=values / np.repeat(np.where(norms > 0, norms, 1), self.lengths)
        )

    def dot(self, dense: np.ndarray) -> np.ndarray:
        return segment_sums(self.values * dense[self.features], self.offsets)
