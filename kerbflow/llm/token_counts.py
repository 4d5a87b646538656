"""Count BPE tokens without emitting them: each word's symbol count minus its merge count."""

from functools import cached_property
from heapq import heapify, heappop, heappush
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from kerbflow.llm.batches import map_texts
from kerbflow.llm.vocabulary import Vocabulary, Words

# Each distinct word is merged once per batch, so larger batches save work.
_BATCH_BYTES = 16 << 20


class HeapMerger:
    """Byte-pair merging using a linked list and a heap of adjacent pairs; O(n log n) per word."""

    def __init__(self, vocabulary: Vocabulary):
        self._merges = vocabulary.merges

    @cached_property
    def _tables(self) -> tuple[dict[tuple[int, int], int], list[int]]:
        left, right, merged_ids = self._merges.T.tolist()
        return {pair: rank for rank, pair in enumerate(zip(left, right))}, merged_ids

    def merge(self, symbols: list[int | None]) -> int:
        """Merge a word's symbols in place and return the merge count. Removed symbols become None.

        The lowest-ranked pair is merged first, with ties broken left to right.
        """
        ranks, merged_ids = self._tables
        size = len(symbols)
        # Sentinel for both ends, since the predecessor of index 0 is index -1.
        symbols.append(None)
        pair_ranks = [*map(ranks.get, pairwise(symbols)), None]
        heap = [(rank, pos) for pos, rank in enumerate(pair_ranks) if rank is not None]
        heapify(heap)
        prev_pos = list(range(-1, size))
        next_pos = list(range(1, size + 1))

        n_merges = 0
        while heap:
            rank, pos = heappop(heap)
            if pair_ranks[pos] != rank:
                continue
            n_merges += 1
            removed_pos = next_pos[pos]
            left, right = prev_pos[pos], next_pos[removed_pos]
            next_pos[pos], prev_pos[right] = right, pos
            symbols[removed_pos] = pair_ranks[removed_pos] = None
            symbols[pos] = merged_id = merged_ids[rank]

            rank = pair_ranks[left] = ranks.get((symbols[left], merged_id))
            if rank is not None:
                heappush(heap, (rank, left))
            rank = pair_ranks[pos] = ranks.get((merged_id, symbols[right]))
            if rank is not None:
                heappush(heap, (rank, pos))
        symbols.pop()
        return n_merges


def count_tokens(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Count each text's tokens using ``vocabulary``, without truncating or adding special tokens.

    Returns one row per input row, including duplicates: ``doc_id``, ``n_bytes`` (UTF-8) and
    ``n_tokens``. Both counts are 0 for null or empty text. A special token that appears in the text
    counts as one token. Texts and words may be of any length.
    """
    merger = HeapMerger(vocabulary)

    def count_batch(texts: pa.Array) -> list:
        words = Words.of(texts, vocabulary)
        symbols = memoryview(words.symbols)
        spans = pairwise(words.offsets.tolist())
        n_merges = np.array(
            [merger.merge(symbols[start:end].tolist()) for start, end in spans], int
        )
        return [
            pc.binary_length(texts),
            words.sum_per_text(np.diff(words.offsets) - n_merges),
        ]

    return map_texts(
        docs, count_batch, "n_bytes long, n_tokens long", piece_bytes=_BATCH_BYTES
    )
