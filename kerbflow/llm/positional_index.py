"""A positional inverted index over a corpus, stored as a table.

The index is partitioned by document. Each segment holds a few megabytes of whole documents, with
word positions numbered consecutively across them, and one posting list per term. This bounds
posting list size even for frequent terms and ensures that a phrase never spans segments.
"""

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.llm.arrays import (
    to_byte_buffer,
    from_byte_buffer,
    list_lengths,
    lengths_to_offsets,
)
from kerbflow.llm.batches import split_batches
from kerbflow.llm.documents import document_key, sanitized_text
from kerbflow.llm.steps import stored_steps
from kerbflow.llm.words import PUNCTUATION_TRANSLATION, normalize_texts, split_words
from kerbflow.operators.partitioning import ensure_parallelism
from kerbflow.sources.storage import Store, materialize

SEGMENT_BYTES = 8 << 20

# Postings are packed as ``term_id << POSITION_BITS | position`` to sort by term, then position.
POSITION_BITS = 32
POSITION_MASK = (1 << POSITION_BITS) - 1

_GAP_DTYPE = np.dtype("<i4")
_ENTRY_COLUMNS = "segment long, slot int, n_words long, term string, gaps binary"


def extract_terms(texts: pa.Array) -> pa.ListArray:
    """Tokenize texts into runs of alphanumeric and non-ASCII characters, lowercasing A-Z."""
    return split_words(normalize_texts(texts, PUNCTUATION_TRANSLATION))


def _build_posting_lists(words: pa.Array) -> dict[str, pa.Array]:
    """Build a posting list for each term, delta-encoding positions for better compression."""
    encoded = pc.dictionary_encode(words)
    term_ids = encoded.indices.to_numpy().astype(np.int64)
    positions = (
        np.sort(term_ids << POSITION_BITS | np.arange(len(term_ids))) & POSITION_MASK
    )
    offsets = lengths_to_offsets(np.bincount(term_ids))
    gaps = np.diff(positions, prepend=0).astype(_GAP_DTYPE)
    gaps[offsets[:-1]] = positions[offsets[:-1]]
    packed = from_byte_buffer(
        gaps.tobytes(), offsets * _GAP_DTYPE.itemsize, pa.binary()
    )
    return {"term": encoded.dictionary, "gaps": packed}


def decode_positions(gaps: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Decode delta-encoded posting lists into concatenated positions and per-list lengths."""
    buffer, byte_offsets = to_byte_buffer(gaps)
    offsets = byte_offsets // _GAP_DTYPE.itemsize
    prefix_sums = lengths_to_offsets(np.frombuffer(buffer, _GAP_DTYPE))
    lengths = np.diff(offsets)
    return prefix_sums[1:] - np.repeat(prefix_sums[offsets[:-1]], lengths), lengths


@dataclass(frozen=True)
class PositionalIndex:
    """A materialized index that can be reused across searches.

    ``entries`` has two row types per ``segment``. Document rows have ``document``, ``n_words`` and
    a ``slot`` in the segment; posting list rows have ``term`` and ``gaps``. A single task writes
    both, so they stay consistent even if that task is retried.
    """

    entries: DataFrame

    @property
    def documents(self) -> DataFrame:
        return self.entries.filter(F.isnotnull("slot")).drop("term", "gaps")

    @property
    def posting_lists(self) -> DataFrame:
        return self.entries.filter(F.isnotnull("term")).select(
            "segment", "term", "gaps"
        )


def build_index(
    docs: DataFrame, store: Store = materialize, segment_bytes: int = SEGMENT_BYTES
) -> PositionalIndex:
    """Index every word in ``docs``. Pass a directory-backed ``store`` to persist the index.

    Null and empty texts are indexed as documents with no words. A text longer than
    ``segment_bytes`` gets its own segment. Duplicate rows are indexed separately.
    """
    texts = ensure_parallelism(
        docs.select(document_key(), sanitized_text().alias("text"))
    )
    schema = (
        StructType.fromDDL(_ENTRY_COLUMNS).add(texts.schema["document"]).toNullable()
    )
    arrow_schema = to_arrow_schema(schema)

    def build_entries(segment: int, n_rows: int, **columns: pa.Array) -> pa.RecordBatch:
        columns["segment"] = np.full(n_rows, segment)
        arrays = [
            columns.get(field.name, pa.nulls(n_rows, field.type))
            for field in arrow_schema
        ]
        return pa.record_batch(arrays, schema=arrow_schema)

    def index_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_segment = TaskContext.get().partitionId() << 32
        for segment, batch in enumerate(
            split_batches(batches, segment_bytes), first_segment
        ):
            words = extract_terms(batch["text"])
            slots = np.arange(len(batch))
            n_words = list_lengths(words)
            yield build_entries(
                segment,
                len(batch),
                slot=slots,
                n_words=n_words,
                document=batch["document"],
            )
            posting_lists = _build_posting_lists(words.flatten())
            yield build_entries(segment, len(posting_lists["term"]), **posting_lists)

    with stored_steps(docs.sparkSession):
        return PositionalIndex(store(texts.mapInArrow(index_partition, schema)))
