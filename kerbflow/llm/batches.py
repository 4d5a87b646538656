"""Apply vectorised functions to texts in size-limited chunks to bound task memory."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbflow.llm.documents import sanitized_text
from kerbflow.operators.partitioning import ensure_parallelism

CHUNK_BYTES = 1 << 20

_BYTES_PER_ROW = 64


def slice_by_size(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive slices totalling at most ``limit``; oversized items get their own slice."""
    ends = np.cumsum(sizes, dtype=np.int64)
    start = 0
    while start < len(sizes):
        cutoff = np.searchsorted(ends, ends[start] - sizes[start] + limit, side="right")
        stop = max(int(cutoff), start + 1)
        yield slice(start, stop)
        start = stop


def split_batches(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of about ``limit`` bytes, measured on the last column."""
    for batch in batches:
        sizes = pc.binary_length(batch.columns[-1]).to_numpy() + _BYTES_PER_ROW
        for row_slice in slice_by_size(sizes, limit):
            yield batch[row_slice]
        # Workers are reused across tasks, and both pools would otherwise retain their peak memory.
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


def map_last_column(
    df: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Replace the last column with the ``output_ddl`` columns that ``func`` computes from it.

    The last column must contain non-null strings or bytes.
    """
    schema = StructType([*df.schema.fields[:-1], *StructType.fromDDL(output_ddl)])
    arrow_schema = to_arrow_schema(schema)
    value_type = to_arrow_schema(df.schema).types[-1]

    def map_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in split_batches(batches, piece_bytes):
            *passthrough, values = chunk.columns
            yield pa.record_batch(
                [*passthrough, *func(values.cast(value_type))], schema=arrow_schema
            )

    return ensure_parallelism(df).mapInArrow(map_batches, schema)


def map_texts(
    docs: DataFrame,
    func: Callable[[pa.Array], Sequence[pa.Array | np.ndarray]],
    output_ddl: str,
    passthrough_columns: Sequence[str | Column] = ("doc_id",),
    piece_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Apply ``func`` to the full text of each row in ``docs``.

    Returns one row per input row: ``passthrough_columns`` followed by the ``output_ddl`` columns.
    """
    texts = docs.select(*passthrough_columns, sanitized_text().alias("text"))
    return map_last_column(texts, func, output_ddl, piece_bytes)
