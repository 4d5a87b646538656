"""Find connected components of verified matches in candidate buckets without materialising pairs.

Buckets are verified in tiles of bounded size. Each task self-joins the members of a tile, verifies
the pairs and emits only a spanning forest of the resulting edges.

A bucket too large for one tile is split into chunks, each verified as a tile. This takes linear
time and connects most of a large near-duplicate cluster, because chunk assignment varies by bucket.
Members left outside the bucket's largest component are then verified against every chunk, so the
result is identical to an all-pairs comparison within each bucket.

That second pass would be quadratic when most members are similar but do not match. Such buckets
are first split by finer blocking keys, where matching members are guaranteed to share a key.
"""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.arrays import run_offsets
from kerbflow.llm.components import EDGE_SCHEMA, DisjointSets, connected_components
from kerbflow.sources.storage import Store

# Takes the values and offsets of several tiles and yields the indices of matching pairs.
Verifier = Callable[[pa.Array, np.ndarray], Iterable[tuple[np.ndarray, np.ndarray]]]

# Maps ``node`` and ``value`` to rows of ``node``, ``key`` and ``is_anchor``. Matching values must
# share a key that is an anchor for at least one of them.
KeyFunction = Callable[[DataFrame], DataFrame]

# Up to this many probe chunks, replicating a bucket per chunk is cheaper than splitting it.
MAX_PROBE_CHUNKS = 8


def _rebatch_by_tile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by tile so that no tile spans two batches."""
    pending = []
    for batch in filter(len, batches):
        combined = pa.concat_batches([*pending, batch])
        tiles = combined["tile"].to_numpy()
        last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
        yield combined[:last_tile_start]
        pending = [combined[last_tile_start:]]
    yield from pending


def _links(tiles: DataFrame, verify: Verifier) -> DataFrame:
    def build_spanning_forests(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in _rebatch_by_tile(batches):
            sets = DisjointSets(batch["node"].to_numpy())
            for left, right in verify(
                batch["value"], run_offsets(batch["tile"].to_numpy())
            ):
                sets.union(left, right)
            yield sets.stars()

    partitioned = tiles.select("tile", "node", "value").repartition("tile")
    return partitioned.sortWithinPartitions("tile").mapInArrow(
        build_spanning_forests, EDGE_SCHEMA
    )


def _assign_chunk(chunk_count_column: str) -> Column:
    return F.pmod(F.xxhash64("bucket", "node"), F.col(chunk_count_column))


def _explode_chunks(chunk_count_column: str) -> Column:
    return F.explode(F.sequence(F.lit(0).cast("long"), F.col(chunk_count_column) - 1))


def _build_cross_chunk_tiles(members: DataFrame) -> DataFrame:
    """Build a tile for every combination of probe chunk and member chunk in each bucket."""
    passthrough_columns = ["bucket", "component", "value"]
    targets = members.select(
        *passthrough_columns,
        _explode_chunks("probe_chunks").alias("x"),
        _assign_chunk("chunks").alias("y")
    )
    outside_largest = F.col("component") != F.col("largest")
    probes = members.filter(
        F.when(F.col("by_anchors"), F.col("is_anchor")).otherwise(outside_largest)
    )
    probes = probes.select(
        *passthrough_columns,
        _assign_chunk("probe_chunks").alias("x"),
        _explode_chunks("chunks").alias("y")
    )
    # Use component ids as node ids so that edges within a known component are no-ops.
    return targets.union(probes).select(
        F.xxhash64("bucket", "x", "y").alias("tile"),
        F.col("component").alias("node"),
        "value",
    )


def _find_unresolved_buckets(members: DataFrame, tile_size: int) -> DataFrame:
    """Find buckets that may contain undiscovered edges and choose their probe members.

    Any such edge has at least one anchor endpoint and at least one endpoint outside the ``largest``
    component. Either set can therefore serve as the probes, so the one with less weight is used.
    """
    component_weights = members.groupBy("bucket", "component").agg(
        F.sum("weight").alias("weight"),
        F.sum(F.col("weight") * F.col("is_anchor").cast("int")).alias("anchors"),
    )
    outside_weight = F.sum("weight") - F.max("weight")
    anchor_weight = F.sum("anchors")
    buckets = component_weights.groupBy("bucket").agg(
        F.max_by("component", F.struct("weight", "component")).alias("largest"),
        (anchor_weight < outside_weight).alias("by_anchors"),
        F.ceil(F.least(outside_weight, anchor_weight) / tile_size).alias(
            "probe_chunks"
        ),
        F.ceil(F.sum("weight") / tile_size).alias("chunks"),
    )
    return buckets.filter(F.col("probe_chunks") > 0)


def _split_buckets(
    members: DataFrame, finer_keys: KeyFunction, tile_size: int, store: Store
) -> DataFrame:
    """Split buckets by ``finer_keys`` and return the members of the unresolved sub-buckets."""
    values = store(members.select("node", "value").distinct())
    keyed = members.select("bucket", "node", "component", "weight").join(
        finer_keys(values), "node"
    )
    keyed = store(keyed.withColumn("bucket", F.xxhash64("bucket", "key")).drop("key"))
    return keyed.join(store(_find_unresolved_buckets(keyed, tile_size)), "bucket").join(
        values, "node"
    )


def find_bucket_components(
    members: DataFrame,
    verify: Verifier,
    tile_size: int,
    store: Store,
    bucket_weights: DataFrame | None = None,
    finer_keys: KeyFunction | None = None,
) -> DataFrame:
    """Return ``node`` and ``component`` for the edges that ``verify`` finds within buckets.

    ``members`` has one row per ``bucket`` and ``node``, with the node's ``value`` and an integer
    ``weight`` that counts towards ``tile_size``. Each component is identified by its smallest node,
    which has no output row of its own.

    ``bucket_weights`` avoids aggregating all members: its total ``weight`` per ``bucket`` must be
    an upper bound for every oversized bucket. ``finer_keys`` reduces the number of comparisons
    without changing the result.
    """
    weights = members if bucket_weights is None else bucket_weights
    sizes = weights.groupBy("bucket").agg(
        F.ceil(F.sum("weight") / tile_size).alias("chunks")
    )
    oversized = store(sizes.filter(F.col("chunks") > 1))
    if oversized.isEmpty():
        tiles = members.withColumnRenamed("bucket", "tile")
        return connected_components(_links(tiles, verify), store)

    tile = F.xxhash64("bucket", _assign_chunk("chunks"))
    chunked = members.join(oversized, "bucket", "left").withColumn("tile", tile)
    components = connected_components(_links(chunked, verify), store)

    candidates = members.join(oversized.select("bucket"), "bucket").join(
        components, "node", "left"
    )
    candidates = store(
        candidates.withColumn("component", F.coalesce("component", "node"))
    )
    candidates = candidates.withColumn("is_anchor", F.lit(True))
    unresolved = store(_find_unresolved_buckets(candidates, tile_size))
    if unresolved.isEmpty():
        return components
    candidates = candidates.join(unresolved, "bucket")
    needs_split = F.col("probe_chunks") > MAX_PROBE_CHUNKS
    if finer_keys and not unresolved.filter(needs_split).isEmpty():
        rebucketed = _split_buckets(
            candidates.filter(needs_split), finer_keys, tile_size, store
        )
        candidates = candidates.filter(~needs_split).unionByName(rebucketed)
    cross_chunk_edges = _links(_build_cross_chunk_tiles(candidates), verify)
    return connected_components(cross_chunk_edges.union(components), store)
