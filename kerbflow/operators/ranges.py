"""Aggregates over many, possibly overlapping, ranges of a numbered sequence.

A range join is quadratic when the ranges of one key overlap. Instead, items are pre-aggregated
into aligned blocks of size 1, 16, 256, ... as in a segment tree, and each range is computed from a
few dozen of those blocks, regardless of its length.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Each block spans 2 ** BLOCK_BITS blocks of the level below.
BLOCK_BITS = 4


def _blocks(level: int, start: Column, end: Column) -> Column:
    indices = F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array())
    return F.transform(
        indices, lambda n: F.struct(F.lit(level).alias("_level"), n.alias("_block"))
    )


def _whole_blocks(level: int) -> tuple[Column, Column]:
    """Return the [start, end) indices of the blocks at ``level`` fully contained in the range."""
    bits = level * BLOCK_BITS
    return F.shiftright(F.col("first") + ((1 << bits) - 1), bits), F.shiftright(
        "end", bits
    )


def _covering_blocks(num_levels: int) -> Column:
    """Decompose the range into maximal blocks: at each level, those not covered by a parent."""
    parts = []
    for level in range(num_levels):
        start, end = _whole_blocks(level)
        parent_start, parent_end = (
            F.shiftleft(n, BLOCK_BITS) for n in _whole_blocks(level + 1)
        )
        left_end = F.least(parent_start, end)
        right_start = F.greatest(parent_end, left_end, start)
        parts += [_blocks(level, start, left_end), _blocks(level, right_start, end)]
    return F.concat(*parts)


def aggregate_ranges(
    ranges: DataFrame,
    items: DataFrame,
    key: str,
    measures: Mapping[str, Callable[[str], Column]],
) -> DataFrame:
    """Add ``measures`` to each distinct row of ``ranges``, aggregated over the items it spans.

    ``items`` has ``key``, a zero-based ``ordinal`` unique within the key, and one column per
    measure. A range spans the ordinals from ``first`` (inclusive) to ``end`` (exclusive).
    Measures must be able to re-aggregate their own partial results, like ``F.sum``, ``F.min`` and
    ``F.max``; they are null for an empty range. Both inputs are read twice.
    """
    max_length = ranges.agg(F.max(F.col("end") - F.col("first"))).first()[0] or 0
    num_levels = (max(max_length, 1).bit_length() - 1) // BLOCK_BITS + 1
    aggs = [agg_fn(name).alias(name) for name, agg_fn in measures.items()]

    def build_block_key(level: int) -> Column:
        block = F.shiftright("ordinal", level * BLOCK_BITS)
        return F.struct(F.lit(level).alias("_level"), block.alias("_block"))

    def assign_blocks(*levels: int) -> DataFrame:
        return items.select(
            key, F.inline(F.array(*map(build_block_key, levels))), *measures
        )

    blocks = assign_blocks(0)
    if num_levels > 1:
        parents = (
            assign_blocks(*range(1, num_levels))
            .groupBy(key, "_level", "_block")
            .agg(*aggs)
        )
        blocks = blocks.unionByName(parents)

    return (
        ranges.select("*", F.inline_outer(_covering_blocks(num_levels)))
        .join(blocks, [key, "_level", "_block"], "left")
        .groupBy(*ranges.columns)
        .agg(*aggs)
    )
