"""Find lines that collide in a MinHash LSH band.

Each line produces many band entries and almost none of them collide, so entries are shuffled as
packed arrays, one per batch and shard, instead of as individual rows.
"""

import math
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.arrays import (
    from_byte_buffer,
    lengths_to_offsets,
    concat_ranges,
    run_offsets,
)
from kerbflow.llm.batches import split_batches
from kerbflow.llm.groups import salted_left_join
from kerbflow.llm.minhash import LineSimilarity
from kerbflow.sources.storage import Store

ENTRIES_PER_SHARD = 1_000_000

_ENTRY_DTYPE = np.dtype([("bucket", "<i8"), ("line_hash", "<i8")])

# Small enough for the shingles to fit in the CPU cache.
_SIGNATURE_BYTES = 1 << 18


def _compute_band_entries(
    batch: pa.RecordBatch, similarity: LineSimilarity
) -> np.ndarray:
    """Compute band entries for the distinct lines in a batch sorted by ``line_hash``."""
    distinct_lines = batch.take(run_offsets(batch["line_hash"].to_numpy())[:-1])
    band_keys = [
        similarity.band_keys(chunk["line"].to_pylist()).ravel()
        for chunk in split_batches([distinct_lines], _SIGNATURE_BYTES)
    ]
    entries = np.empty(len(distinct_lines) * similarity.bands, _ENTRY_DTYPE)
    entries["bucket"] = np.concatenate(band_keys)
    entries["line_hash"] = np.repeat(
        distinct_lines["line_hash"].to_numpy(), similarity.bands
    )
    return entries


def _group_by_bucket(entries: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the entries sorted by bucket, with each bucket's start offset and size."""
    entries = entries.take(np.argsort(entries["bucket"]))
    offsets = run_offsets(entries["bucket"])
    return entries, offsets[:-1], np.diff(offsets)


def _partition_entries(
    batches: Iterable[pa.RecordBatch], similarity: LineSimilarity, shards: int
) -> Iterator[pa.RecordBatch]:
    """Route one representative entry per bucket and batch to that bucket's shard.

    Entries that already collide within a batch are sent together to a shard chosen with a per-batch
    salt, where the collision is detected. This spreads a skewed bucket across all shards.
    """
    for batch in filter(len, batches):
        entries, starts, sizes = _group_by_bucket(
            _compute_band_entries(batch, similarity)
        )
        representatives = entries.take(starts)
        representatives["line_hash"] = np.minimum.reduceat(entries["line_hash"], starts)
        colliding = entries.take(concat_ranges(starts[sizes > 1], sizes[sizes > 1]))
        salt = np.bitwise_xor.reduce(representatives["bucket"])

        shard_ids = (
            np.concatenate([representatives["bucket"], colliding["bucket"] ^ salt])
            % shards
        )
        order = np.argsort(shard_ids.astype(np.min_scalar_type(shards)), kind="stable")
        offsets = run_offsets(shard_ids[order])
        buffer = np.concatenate([representatives, colliding]).take(order).tobytes()
        packed = from_byte_buffer(buffer, offsets * _ENTRY_DTYPE.itemsize, pa.binary())
        yield pa.record_batch(
            {"shard": shard_ids[order[offsets[:-1]]], "entries": packed}
        )


def _filter_colliding_entries(shard: pa.Table) -> pa.Table:
    """Keep entries whose bucket contains more than one distinct line."""
    entries = np.frombuffer(b"".join(shard["entries"].to_pylist()), _ENTRY_DTYPE)
    entries, starts, sizes = _group_by_bucket(entries)
    hash_changes = lengths_to_offsets(np.diff(entries["line_hash"]) != 0)
    has_collision = hash_changes[starts + sizes - 1] > hash_changes[starts]
    colliding = entries.take(concat_ranges(starts[has_collision], sizes[has_collision]))
    return pa.table(
        {name: np.ascontiguousarray(colliding[name]) for name in _ENTRY_DTYPE.names}
    )


def find_candidate_buckets(
    lines: DataFrame,
    n_distinct: int,
    similarity: LineSimilarity,
    store: Store,
    entries_per_shard: int = ENTRIES_PER_SHARD,
) -> DataFrame:
    """Return ``bucket`` and ``line_hash`` rows, where lines that match in a band share a bucket.

    ``lines`` has the columns ``line_hash`` and ``line``, and ``n_distinct`` distinct rows.
    """
    shards = max(1, math.ceil(n_distinct * similarity.bands / entries_per_shard))
    # Sorting makes duplicate lines adjacent and keeps partitioning deterministic on task retries.
    sorted_lines = lines.select("line_hash", "line").sortWithinPartitions("line_hash")
    partition_fn = partial(_partition_entries, similarity=similarity, shards=shards)
    by_shard = sorted_lines.mapInArrow(
        partition_fn, "shard long, entries binary"
    ).groupBy("shard")
    members = store(
        by_shard.applyInArrow(_filter_colliding_entries, "bucket long, line_hash long")
    )

    # Near-duplicates share many buckets. Labelling each by its minimum hash deduplicates most.
    bucket_labels = members.groupBy("bucket").agg(F.min("line_hash").alias("name"))
    labelled = salted_left_join(
        members, bucket_labels, "bucket", entries_per_shard, store
    )
    return labelled.select(F.col("name").alias("bucket"), "line_hash").distinct()
