"""BPE encoding and decoding, using contiguous rank arrays for merges.

A short word is represented by a row of token boundaries and a row of merge ranks for adjacent
tokens. Each step finds the minimum rank, removes that boundary and updates the two neighbouring
ranks. Words with the same token count are processed together as one matrix.

Token ids are stored as little-endian unsigned 32-bit integers, the format trainers memory-map.
"""

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.arrays import to_byte_buffer, from_byte_buffer, lengths_to_offsets
from kerbflow.llm.batches import CHUNK_BYTES, map_last_column, map_texts, slice_by_size
from kerbflow.llm.token_counts import HeapMerger
from kerbflow.llm.vocabulary import BYTE_ALPHABET, Vocabulary, Words

TOKEN_ID_DTYPE = np.dtype("<u4")

# Scanning is quadratic in word length, so longer words use an equivalent heap-based merge.
_SHORT_WORD_SYMBOLS = 96
# Each distinct word is merged once per chunk, so larger chunks reduce repeated work.
_ENCODING_BYTES = 4 << 20

_NO_MERGE = np.iinfo(np.int32).max
_TOMBSTONE = -1


class BpeCodec:
    """Encodes and decodes arrays of texts."""

    def __init__(self, vocabulary: Vocabulary):
        self._vocabulary = vocabulary
        self._long_words = HeapMerger(vocabulary)

    @cached_property
    def _pair_table(self) -> tuple[np.ndarray, np.ndarray]:
        """Sorted token pairs and their merge ranks. Duplicate pairs use the last listed rank."""
        left, right, _ = self._vocabulary.merges[::-1].T
        pairs, reversed_indices = np.unique(left << 32 | right, return_index=True)
        ranks = np.append(len(left) - 1 - reversed_indices, _NO_MERGE).astype(np.int32)
        return np.append(pairs, np.iinfo(np.int64).max), ranks

    def _ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        known_pairs, ranks = self._pair_table
        pairs = left.astype(np.int64) << 32 | right
        indices = np.searchsorted(known_pairs, pairs)
        return np.where(known_pairs[indices] == pairs, ranks[indices], _NO_MERGE)

    def _merge_once(
        self, ids: np.ndarray, boundaries: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge the lowest-rank pair in each word, updating ``ids`` in place.

        Returns the new boundaries and ranks of the words that had a mergeable pair.
        ``ids[boundary]`` is the id of the token starting at that boundary.
        """
        has_merge = ranks.min(axis=1) < _NO_MERGE
        boundaries = boundaries[has_merge]
        ranks = ranks[has_merge]
        n_words, n_pairs = ranks.shape
        rows = np.arange(n_words)
        best_pair = ranks.argmin(axis=1)
        ids[boundaries[rows, best_pair]] = self._vocabulary.merges[
            ranks[rows, best_pair], 2
        ]
        ids[boundaries[rows, best_pair + 1]] = _TOMBSTONE

        keep_mask = np.arange(-1, n_pairs) != best_pair[:, None]
        boundaries = boundaries[keep_mask].reshape(n_words, n_pairs)
        ranks = ranks[keep_mask[:, 1:]].reshape(n_words, n_pairs - 1)
        for pair in (best_pair - 1, best_pair):
            in_bounds = (pair >= 0) & (pair < n_pairs - 1)
            row, pair = rows[in_bounds], pair[in_bounds]
            left = boundaries[row, pair]
            right = boundaries[row, pair + 1]
            ranks[row, pair] = self._ranks(ids[left], ids[right])
        return boundaries, ranks

    def _merge(self, words: Words) -> np.ndarray:
        """Apply all merges and return the token id starting at each symbol, or ``_TOMBSTONE``."""
        ids = words.symbols.copy()
        starts = words.offsets[:-1]
        sizes = np.diff(words.offsets)
        is_long = sizes > _SHORT_WORD_SYMBOLS
        for start, end in zip(starts[is_long], words.offsets[1:][is_long]):
            tokens = ids[start:end].tolist()
            self._long_words.merge(tokens)
            ids[start:end] = [
                _TOMBSTONE if token is None else token for token in tokens
            ]

        max_width = sizes[~is_long].max(initial=1)
        boundaries = np.empty((0, max_width), np.int64)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_boundaries = starts[sizes == width, None] + np.arange(width)
            new_ranks = self._ranks(
                ids[new_boundaries[:, :-1]], ids[new_boundaries[:, 1:]]
            )
            boundaries, ranks = self._merge_once(
                ids,
                np.vstack([boundaries, new_boundaries]),
                np.vstack([ranks, new_ranks]),
            )
        return ids

    def encode(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts, self._vocabulary)
        ids = self._merge(words)
        starts = np.flatnonzero(ids != _TOMBSTONE)
        offsets = np.searchsorted(starts, words.offsets) * TOKEN_ID_DTYPE.itemsize
        word_ids = from_byte_buffer(
            ids[starts].astype(TOKEN_ID_DTYPE).tobytes(), offsets, pa.binary()
        )
        return words.join_per_text(word_ids)

    @cached_property
    def _spellings(self) -> pa.Array:
        """Lookup table from token id to decoded bytes."""
        bytes_by_symbol = {symbol: byte for byte, symbol in enumerate(BYTE_ALPHABET)}

        def token_to_bytes(token: str) -> bytes:
            if self._vocabulary.decodes_bytes and bytes_by_symbol.keys() >= set(token):
                return bytes(map(bytes_by_symbol.get, token))
            return token.encode()

        return pa.array(map(token_to_bytes, self._vocabulary.tokens), pa.binary())

    def decode(self, packed_ids: pa.Array) -> pa.Array:
        separator = b"" if self._vocabulary.decodes_bytes else b" "
        texts = [pa.array([], pa.string())]
        for row_slice in slice_by_size(
            pc.binary_length(packed_ids).to_numpy(), CHUNK_BYTES
        ):
            buffer, offsets = to_byte_buffer(packed_ids[row_slice])
            if (offsets % TOKEN_ID_DTYPE.itemsize).any():
                raise ValueError(
                    f"ids must be whole integers of {TOKEN_ID_DTYPE.itemsize} bytes"
                )
            ids = np.frombuffer(buffer, TOKEN_ID_DTYPE)
            is_known = ids < len(self._spellings)
            offsets = lengths_to_offsets(is_known)[offsets // TOKEN_ID_DTYPE.itemsize]
            tokens = pa.ListArray.from_arrays(
                offsets, self._spellings.take(ids[is_known])
            )
            joined = pc.binary_join(tokens, separator).to_pylist()
            texts.append(
                pa.array(
                    [text.decode(errors="replace") for text in joined], pa.string()
                )
            )
        return pa.concat_arrays(texts)


def encode(
    docs: DataFrame, vocabulary: Vocabulary, with_decoded: bool = False
) -> DataFrame:
    """Encode each text as token ids, without added tokens, truncation or padding.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_tokens`` and packed
    ``ids``. ``with_decoded`` adds ``decoded``, the text a model would train on, in the same pass.

    Null or empty texts produce no tokens. Special token strings are encoded as those tokens. Ties
    in merge rank are resolved left to right. There is no limit on text or word length.
    """
    codec = BpeCodec(vocabulary)

    def encode_batch(texts: pa.Array) -> list[pa.Array]:
        ids = codec.encode(texts)
        columns = [pc.divide(pc.binary_length(ids), TOKEN_ID_DTYPE.itemsize), ids]
        return [*columns, codec.decode(ids)] if with_decoded else columns

    output_ddl = "n_tokens long, ids binary" + (
        ", decoded string" if with_decoded else ""
    )
    return map_texts(docs, encode_batch, output_ddl, piece_bytes=_ENCODING_BYTES)


def decode(encoded: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode packed ``ids``, including special tokens, and return ``doc_id`` and ``text``.

    If the vocabulary has no decoder, raw tokens are joined with spaces. Null or empty ids decode to
    an empty string, unknown ids are skipped, and invalid UTF-8 is replaced with U+FFFD.
    """
    codec = BpeCodec(vocabulary)
    token_ids = encoded.select("doc_id", F.coalesce("ids", F.lit(b"")).alias("ids"))
    return map_last_column(token_ids, lambda ids: [codec.decode(ids)], "text string")
