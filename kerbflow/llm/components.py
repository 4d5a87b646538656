"""Connected components by distributed union-find."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.llm.groups import salted_left_join
from kerbflow.sources.storage import Store

EDGE_SCHEMA = "node long, parent long"
EDGES_PER_SHARD = 1_000_000


class DisjointSets:
    """Union-find over an array of node ids, which may repeat. A set's root is its smallest id."""

    def __init__(self, nodes: np.ndarray):
        self._ids, self._slots = np.unique(nodes, return_inverse=True)
        self._roots = np.arange(len(self._ids))

    def union(self, left: np.ndarray, right: np.ndarray) -> None:
        """Merge the sets of the nodes at indices ``left`` and ``right``, pairwise."""
        left = self._roots[self._slots[left]]
        right = self._roots[self._slots[right]]
        while (is_disjoint := left != right).any():
            left = left[is_disjoint]
            right = right[is_disjoint]
            np.minimum.at(self._roots, np.maximum(left, right), np.minimum(left, right))
            while ((grandparents := self._roots[self._roots]) != self._roots).any():
                self._roots = grandparents
            left = self._roots[left]
            right = self._roots[right]

    def stars(self) -> pa.RecordBatch:
        """Return one edge from each non-root node to its root."""
        roots = self._ids[self._roots]
        is_child = roots != self._ids
        return pa.record_batch({"node": self._ids[is_child], "parent": roots[is_child]})


def _contract_edges(edges: pa.Table) -> pa.Table:
    sets = DisjointSets(
        np.concatenate([edges["node"].to_numpy(), edges["parent"].to_numpy()])
    )
    indices = np.arange(len(edges))
    sets.union(indices, indices + len(edges))
    return pa.Table.from_batches([sets.stars()])


def _apply_pointer_jumping(
    star_edges: DataFrame, edges_per_shard: int, store: Store
) -> DataFrame:
    """Halve every path length. ``is_final`` marks a node's only edge if it points to a root."""
    min_parents = star_edges.groupBy("node").agg(F.min("parent").alias("lowest"))
    grandparents = min_parents.select(
        F.col("node").alias("parent"), F.col("lowest").alias("grandparent")
    )
    edges = salted_left_join(star_edges, grandparents, "parent", edges_per_shard, store)
    edges = edges.distinct().join(min_parents, "node")
    return edges.select(
        "node",
        F.coalesce("grandparent", "parent").alias("parent"),
        (F.isnull("grandparent") & (F.col("parent") == F.col("lowest"))).alias(
            "is_final"
        ),
    )


def connected_components(
    edges: DataFrame, store: Store, edges_per_shard: int = EDGES_PER_SHARD
) -> DataFrame:
    """Return each non-root ``node`` with its ``component``, the smallest id connected to it.

    ``edges`` holds undirected edges between ``node`` and ``parent``. Each pass runs union-find on
    shards of about ``edges_per_shard`` edges, then compresses the paths that cross shards.

    A node's neighbours never need to be collected in one task. The first pass distributes edges
    evenly and leaves each node at most one parent per shard; later passes co-locate only those.
    """
    edges = store(edges)
    shard_keys = ["node", "parent"]
    while True:
        n_shards = max(1, math.ceil(edges.count() / edges_per_shard))
        shard = F.pmod(F.xxhash64(*shard_keys), F.lit(n_shards)).alias("shard")
        by_shard = edges.select("node", "parent", shard).groupBy("shard")
        edges = store(by_shard.applyInArrow(_contract_edges, EDGE_SCHEMA))
        if n_shards > 1:
            edges = store(_apply_pointer_jumping(edges, edges_per_shard, store))
        if n_shards == 1 or edges.filter(~F.col("is_final")).isEmpty():
            return edges.select("node", F.col("parent").alias("component"))
        shard_keys = ["node"]
