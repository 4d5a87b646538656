"""Pairwise gaps between the ``start`` and ``end`` values of each key, and their exact percentiles.

Starts and ends are integers, and only gaps strictly between 0 and a limit are included. A key with
n starts and m ends has up to n * m gaps, too many to enumerate for a hot key. Instead, binary search
counts the gaps below given thresholds, and each pass narrows the intervals containing the
percentiles until they are single values.
"""

from collections import defaultdict
from collections.abc import Callable, Collection, Mapping

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.operators.combine import union_by_name
from kerbflow.operators.pairs import join_pairs
from kerbflow.operators.percentiles import find_quantile_buckets, exact_percentiles
from kerbflow.sources.storage import Store, materialize

# A key with more distinct ends than this is treated as a hot key.
MAX_ENUMERATED_ENDS = 64

# Counting takes several passes, so it only pays off once hot keys have this many pairs in total.
MAX_ENUMERATED_PAIRS = 30_000_000

_BUCKETS = 256
_SHARDS = 8
_CELL_KEYS = ("key", "slot", "shard")


def _assign_slots(
    starts: DataFrame, ends: DataFrame, limit: int
) -> tuple[DataFrame, DataFrame]:
    """Assign each end to a slot of width ``limit``, and each start to its own slot and the next."""
    slot = F.floor(F.col("start") / limit)
    exploded_starts = starts.withColumn("slot", F.explode(F.array(slot, slot + 1)))
    return exploded_starts, ends.withColumn("slot", F.floor(F.col("end") / limit))


def _count_candidate_pairs(starts: DataFrame, ends: DataFrame, limit: int) -> float:
    left, right = (
        df.groupBy("key", "slot").count() for df in _assign_slots(starts, ends, limit)
    )
    pair_count = F.sum(left["count"].cast("double") * right["count"])
    return left.join(right, ["key", "slot"]).agg(pair_count).first()[0] or 0


def enumerate_gaps(
    starts: DataFrame,
    ends: DataFrame,
    key: str,
    limit: int,
    join_fn: Callable = join_pairs,
) -> DataFrame:
    """Return one row per matching start and end, with their ``gap``.

    The join key includes a slot of width ``limit``, so rows that are far apart are never paired.
    """
    starts, ends = _assign_slots(starts, ends, limit)
    candidates = join_fn(starts, ends, [key, "slot"])
    gap = F.col("end") - F.col("start")
    return (
        candidates.where((gap > 0) & (gap < limit)).withColumn("gap", gap).drop("slot")
    )


def gap_percentiles(
    starts: DataFrame,
    ends: DataFrame,
    limit: int,
    quantiles: Mapping[str, float],
    max_enumerated_pairs: int = MAX_ENUMERATED_PAIRS,
    store: Store = materialize,
) -> DataFrame:
    """Compute ``exact_percentiles`` of the gaps per ``group``.

    ``starts`` has string columns ``key`` and ``group`` and an integer ``start``; ``ends`` has
    ``key`` and ``end``. Rows are deduplicated before the join and weighted by their count. Inputs
    with a ``weight`` column are assumed to be deduplicated already.
    """
    starts = _deduplicate_with_weights(starts)
    ends = _deduplicate_with_weights(ends)
    hot_keys = ends.groupBy("key").count().where(F.col("count") > MAX_ENUMERATED_ENDS)
    hot_ends = ends.join(hot_keys, "key", "left_semi")
    if (
        hot_keys.isEmpty()
        or _count_candidate_pairs(starts, hot_ends, limit) <= max_enumerated_pairs
    ):
        gaps = _weighted_gaps(starts, ends, limit)
    else:
        cells = _assign_cells(starts, ends, store(hot_keys), limit, store)
        gaps = _refined_histogram(*cells, limit, quantiles.values(), store)
    bucket_width = limit / _BUCKETS
    return exact_percentiles(
        gaps, ["group"], F.col("gap"), quantiles, bucket_width, F.col("weight")
    )


def _deduplicate_with_weights(df: DataFrame) -> DataFrame:
    if "weight" in df.columns:
        return df
    return df.groupBy(*df.columns).agg(F.count("*").alias("weight"))


def _weighted_gaps(starts: DataFrame, ends: DataFrame, limit: int) -> DataFrame:
    """Enumerate weighted gaps with a plain join. Use only for keys known to have few pairs."""
    ends = ends.withColumnRenamed("weight", "end_weight")
    pairs = enumerate_gaps(
        starts, ends, "key", limit, lambda left, right, on: left.join(right, on)
    )
    return pairs.selectExpr("group", "gap", "weight * end_weight AS weight")


def _assign_cells(
    starts: DataFrame, ends: DataFrame, hot_keys: DataFrame, limit: int, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Assign weighted starts and ends to cells so that every pair shares exactly one cell.

    A cell covers one slot, so its size is bounded by the timestamp resolution.
    """

    def select_hot_rows(df: DataFrame) -> DataFrame:
        prefixed_key = F.concat(F.lit("key "), "key")
        return df.join(hot_keys, "key", "left_semi").withColumn("key", prefixed_key)

    non_hot_dfs = [df.join(hot_keys, "key", "left_anti") for df in (starts, ends)]
    grouped_gaps = _weighted_gaps(*non_hot_dfs, limit).groupBy("group", "gap")
    gap_counts = store(grouped_gaps.agg(F.sum("weight").alias("weight")))
    # Treat each group's enumerated gaps as a synthetic key with a single start at 0.
    gap_counts = gap_counts.withColumn("key", F.concat(F.lit("group "), "group"))
    synthetic_starts = gap_counts.selectExpr(
        "key", "group", "0 AS start", "1 AS weight"
    ).distinct()
    starts, ends = _assign_slots(
        select_hot_rows(starts).unionByName(synthetic_starts),
        select_hot_rows(ends).unionByName(
            gap_counts.selectExpr("key", "gap AS end", "weight")
        ),
        limit,
    )
    starts = store(starts.withColumn("shard", F.pmod(F.hash("start"), _SHARDS)))
    return starts, store(
        ends.join(starts.select(*_CELL_KEYS).distinct(), ["key", "slot"])
    )


def _count_shorter_gaps(
    starts: DataFrame, ends: DataFrame, thresholds: Mapping[str, set[int]]
) -> DataFrame:
    """Return the number of gaps (``shorter``) below each threshold (``bucket``) per group."""

    def count_in_cell(
        cell_starts: pd.DataFrame, cell_ends: pd.DataFrame
    ) -> pd.DataFrame:
        sorted_ends, weights = (
            cell_ends.sort_values("end")[["end", "weight"]].to_numpy(np.int64).T
        )
        cumulative_weights = np.append(0, weights.cumsum())
        results = []
        for group, group_starts in cell_starts.groupby("group"):
            edges = np.array([1, *sorted(thresholds[group])])
            gap_counts = np.zeros(len(edges), np.int64)
            for chunk in np.array_split(
                group_starts[["start", "weight"]].to_numpy(),
                len(group_starts) // 1000 + 1,
            ):
                weight_below = cumulative_weights[
                    sorted_ends.searchsorted(chunk[:, :1] + edges)
                ]
                gap_counts += chunk[:, 1] @ (weight_below - weight_below[:, :1])
            results.append((group, edges[1:], gap_counts[1:]))
        return pd.DataFrame(results, columns=["group", "bucket", "shorter"])

    # Cells are small but compute-heavy, so AQE must not coalesce their partitions.
    num_partitions = int(starts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    left, right = (
        df.repartition(num_partitions, *_CELL_KEYS).groupBy(*_CELL_KEYS)
        for df in (starts, ends)
    )
    return (
        left.cogroup(right)
        .applyInPandas(
            count_in_cell, "group string, bucket array<bigint>, shorter array<bigint>"
        )
        .select("group", F.inline(F.arrays_zip("bucket", "shorter")))
        .groupBy("group", "bucket")
        .agg(F.sum("shorter").alias("shorter"))
    )


def _refined_histogram(
    starts: DataFrame,
    ends: DataFrame,
    limit: int,
    quantiles: Collection[float],
    store: Store,
) -> DataFrame:
    """Return weighted gaps that are exact at the quantiles and rounded down elsewhere."""
    bucket_width = _BUCKETS
    while bucket_width < limit:
        bucket_width *= _BUCKETS
    group_window = Window.partitionBy("group").orderBy("bucket")
    weight = F.lead("shorter").over(group_window) - F.col("shorter")

    quantile_buckets = starts.select("group", F.lit(1).alias("bucket")).distinct()
    counts = []
    while bucket_width > 1:
        bucket_width //= _BUCKETS
        thresholds = defaultdict(set)
        # Safe to collect: at most two rows per group and quantile, comparable to the result size.
        for group, lower_bound in quantile_buckets.select("group", "bucket").collect():
            thresholds[group] |= {
                min(lower_bound + step * bucket_width, limit)
                for step in range(_BUCKETS + 1)
            }
        counts.append(store(_count_shorter_gaps(starts, ends, thresholds)))
        buckets = (
            union_by_name(counts)
            .distinct()
            .withColumn("weight", weight)
            .where("weight > 0")
        )
        quantile_buckets = find_quantile_buckets(buckets, quantiles)
    return buckets.select("group", "weight", F.col("bucket").alias("gap"))
