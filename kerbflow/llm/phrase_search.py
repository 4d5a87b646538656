"""Phrase and proximity search for sliding windows of test items in a positional index.

Spark filters the index to the posting lists of the items' terms and groups them by segment. Within
a segment, each window takes its candidates from the posting list of its rarest term. These are
intersected with the other terms' lists, shifted by their offsets, in ascending frequency order.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.llm.arrays import (
    list_lengths,
    lengths_to_offsets,
    lengths_to_parent_indices,
    concat_ranges,
)
from kerbflow.llm.batches import slice_by_size
from kerbflow.llm.documents import sanitized_text
from kerbflow.llm.positional_index import (
    POSITION_BITS,
    POSITION_MASK,
    PositionalIndex,
    decode_positions,
    extract_terms,
)
from kerbflow.sources.storage import materialize

BLOCK_CHARS = 1 << 20

_CANDIDATES_PER_BATCH = 1 << 19
_OUT_OF_RANGE = 1 << (POSITION_BITS - 1)
_PASSAGE_COLUMNS = (
    "segment long, slot int, first_word long, last_word long, is_exact boolean"
)


@dataclass(frozen=True)
class _Windows:
    """The distinct sliding windows of each item in a block, encoded as rows of term ids."""

    item_ids: pa.Array
    terms: pa.Array
    items: np.ndarray
    widths: np.ndarray
    # Term id matrix. Shorter windows are padded by repeating their last term.
    numbers: np.ndarray

    @classmethod
    def of(cls, items: pa.RecordBatch, window_words: int) -> "_Windows":
        words = extract_terms(items["text"])
        encoded = pc.dictionary_encode(words.flatten())
        n_words = list_lengths(words)
        n_windows = np.maximum(n_words - window_words + 1, n_words > 0)
        item_indices = lengths_to_parent_indices(n_windows)
        widths = np.minimum(n_words, window_words)[item_indices]
        starts = concat_ranges(lengths_to_offsets(n_words)[:-1], n_windows)
        word_indices = starts[:, None] + np.minimum(
            np.arange(window_words), widths[:, None] - 1
        )
        rows = np.column_stack(
            [item_indices, widths, encoded.indices.to_numpy()[word_indices]]
        )
        rows = np.unique(rows.astype(np.int32), axis=0)
        return cls(
            items["item_id"], encoded.dictionary, rows[:, 0], rows[:, 1], rows[:, 2:]
        )


class _Postings:
    """A segment's posting lists for the terms of a block."""

    def __init__(self, posting_lists: pa.Table, terms: pa.Array):
        term_ids = pc.index_in(posting_lists["term"], terms).to_numpy().astype(np.int64)
        positions, lengths = decode_positions(posting_lists["gaps"].combine_chunks())
        postings = np.sort(np.repeat(term_ids, lengths) << POSITION_BITS | positions)
        self.lengths = np.bincount(term_ids, lengths, len(terms)).astype(np.int64)
        # Sentinels at both ends keep every binary search result in bounds.
        self._postings = np.concatenate([[-1 << 62], postings, [1 << 62]])
        self._starts = lengths_to_offsets(self.lengths) + 1

    def positions(self, term_ids: np.ndarray) -> np.ndarray:
        return (
            self._postings[
                concat_ranges(self._starts[term_ids], self.lengths[term_ids])
            ]
            & POSITION_MASK
        )

    def nearest(
        self, term_ids: np.ndarray, positions: np.ndarray, direction: int
    ) -> np.ndarray:
        """Find each term's nearest occurrence from the given position (inclusive) in ``direction``.

        Returns an out-of-range position for terms with no such occurrence.
        """
        base = term_ids.astype(np.int64) << POSITION_BITS
        backwards = int(direction < 0)
        indices = (
            np.searchsorted(self._postings, base + positions + backwards) - backwards
        )
        return np.clip(self._postings[indices] - base, -_OUT_OF_RANGE, _OUT_OF_RANGE)


def _matches(
    postings: _Postings, term_ids: np.ndarray, widths: np.ndarray, slop: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Find the shortest match around each occurrence of a window's rarest term.

    Returns the window index, first position and last position of each match.
    """
    term_order = np.argsort(postings.lengths[term_ids], axis=1, kind="stable")
    term_order = np.minimum(term_order, widths[:, None] - 1)
    rarest = np.take_along_axis(term_ids, term_order[:, :1], axis=1)[:, 0]
    window = lengths_to_parent_indices(postings.lengths[rarest])
    anchor = postings.positions(rarest)

    for offsets in term_order.T[1:]:
        shift = offsets[window] - term_order[window, 0]
        earliest = anchor + shift - slop * (shift < 0)
        in_range = (
            postings.nearest(term_ids[window, offsets[window]], earliest, 1)
            <= earliest + slop
        )
        window = window[in_range]
        anchor = anchor[in_range]

    # With slop, terms can all be in range but out of order, so verify the order too.
    first, last = anchor.copy(), anchor.copy()
    for boundary, direction in ((first, -1), (last, 1)):
        for step in range(1, term_ids.shape[1]):
            offset = term_order[window, 0] + direction * step
            in_window = (offset >= 0) & (offset < widths[window])
            terms = term_ids[window[in_window], offset[in_window]]
            boundary[in_window] = postings.nearest(
                terms, boundary[in_window] + direction, direction
            )
    within_slop = last < first + widths[window] + slop
    return window[within_slop], first[within_slop], last[within_slop]


def _merge_overlaps(
    group: np.ndarray, first: np.ndarray, last: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Merge overlapping closed intervals within each group."""
    first = group << POSITION_BITS | first
    last = group << POSITION_BITS | last
    first, last = np.sort(first), np.sort(last)
    is_boundary = np.ones(len(first) + 1, bool)
    is_boundary[1:-1] = first[1:] > last[:-1]
    first = first[is_boundary[:-1]]
    last = last[is_boundary[1:]]
    return first >> POSITION_BITS, first & POSITION_MASK, last & POSITION_MASK


def _search_segment(
    entries: pa.Table, windows: _Windows, slop: int
) -> Iterator[dict[str, np.ndarray | pa.Array]]:
    documents = entries.filter(pc.is_valid(entries["slot"])).sort_by("slot")
    document_starts = lengths_to_offsets(documents["n_words"].to_numpy())
    postings = _Postings(entries.filter(pc.is_valid(entries["term"])), windows.terms)
    candidate_counts = postings.lengths[windows.numbers].min(axis=1)
    candidate_windows = np.flatnonzero(candidate_counts)

    for batch_slice in slice_by_size(
        candidate_counts[candidate_windows], _CANDIDATES_PER_BATCH
    ):
        batch = candidate_windows[batch_slice]
        items = windows.items[batch].astype(np.int64)
        widths = windows.widths[batch]
        window, first, last = _matches(postings, windows.numbers[batch], widths, slop)
        same_doc = (
            last
            < document_starts[np.searchsorted(document_starts, first, side="right")]
        )
        group_key = 2 * items[window] + (last - first < widths[window])
        group_key, first, last = _merge_overlaps(
            group_key[same_doc], first[same_doc], last[same_doc]
        )

        slot = np.searchsorted(document_starts, first, side="right") - 1
        yield {
            "segment": np.full(len(slot), entries["segment"][0].as_py()),
            "slot": slot,
            "first_word": first - document_starts[slot],
            "last_word": last - document_starts[slot],
            "is_exact": group_key % 2 == 1,
            "document": documents["document"].take(slot).combine_chunks(),
            "item_id": windows.item_ids.take(group_key // 2),
        }


def _search_block(
    windows: _Windows, index: PositionalIndex, slop: int, schema: StructType
) -> DataFrame:
    arrow_schema = to_arrow_schema(schema)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for passages in _search_segment(pa.Table.from_batches(batches), windows, slop):
            yield pa.record_batch(passages, schema=arrow_schema)

    terms = index.entries.sparkSession.createDataFrame(
        pa.table({"term": windows.terms})
    )
    posting_lists = index.posting_lists.join(F.broadcast(terms), "term", "left_semi")
    entries = posting_lists.unionByName(index.documents, allowMissingColumns=True)
    return entries.groupBy("segment").applyInArrow(search, schema)


def _split_into_blocks(items: DataFrame, block_chars: int) -> Iterable[pa.RecordBatch]:
    """Yield one or more blocks of items, each exceeding ``block_chars`` by at most one item."""
    arrow_schema = to_arrow_schema(items.schema)
    block, n_chars = [], 0
    for item in items.toLocalIterator():
        if n_chars >= block_chars:
            yield pa.RecordBatch.from_pylist(block, arrow_schema)
            block, n_chars = [], 0
        block.append(item.asDict())
        n_chars += len(item.text) + 1
    yield pa.RecordBatch.from_pylist(block, arrow_schema)


def find_passages(
    index: PositionalIndex,
    items: DataFrame,
    window_words: int,
    slop: int = 0,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """Find indexed passages that match sliding windows of ``items`` (``item_id``, ``text``).

    A window is ``window_words`` consecutive words of an item, or the whole item if it is shorter.
    Items without words have no windows. An exact match contains the window's words consecutively.
    A proximity match contains them in order, with up to ``slop`` other words in between.

    Overlapping matches with the same item and match type are merged into passages, though some
    overlaps may remain. Each passage has ``document``, ``item_id``, ``first_word`` and
    ``last_word`` (zero-based), ``is_exact``, and the document's index ``segment`` and ``slot``.

    Items are sent to the executors in blocks of ``block_chars`` characters, with one index scan
    per block. Each block's results are materialized before the next block is prepared, so memory
    usage does not grow with the number of items.
    """
    items = items.select("item_id", sanitized_text().alias("text"))
    schema = StructType.fromDDL(_PASSAGE_COLUMNS)
    schema = (
        schema.add(index.entries.schema["document"])
        .add(items.schema["item_id"])
        .toNullable()
    )
    search = partial(_search_block, index=index, slop=slop, schema=schema)
    results = []
    for block in _split_into_blocks(items, block_chars):
        if results:
            results[-1] = materialize(results[-1])
        results.append(search(_Windows.of(block, window_words)))
    return reduce(lambda left, right: left.union(right), results)
