"""Exact percentiles for groups of any size.

Spark's ``percentile`` holds every distinct value of a group in one task's memory. This module
counts values per bucket first, uses the counts to locate the bucket containing each target rank,
and sorts only those buckets.
"""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.functions.naming import alias_columns


def _quantile_position(quantile: float) -> Column:
    return (F.col("total") - 1) * quantile


def _contains_rank(rank: Column) -> Column:
    return (F.col("below") <= rank) & (rank < F.col("below") + F.col("weight"))


def _interpolate_quantile(quantile: float) -> Column:
    position = _quantile_position(quantile)
    lower = F.max(F.when(_contains_rank(F.floor(position)), F.col("value")))
    upper = F.max(F.when(_contains_rank(F.ceil(position)), F.col("value")))
    return lower + (upper - lower) * (position - F.floor(position))


def find_quantile_buckets(buckets: DataFrame, quantiles: Iterable[float]) -> DataFrame:
    """Filter (``group``, ``bucket``, ``weight``) rows to the buckets containing the quantile ranks.

    Adds ``below``, the cumulative weight of the group's lower buckets, and ``total``, the group's
    total weight.
    """
    group_window = Window.partitionBy("group").orderBy("bucket")
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sums = {
        "below": F.sum("weight").over(group_window) - F.col("weight"),
        "total": F.sum("weight").over(full_window),
    }
    ranks = [
        round_fn(_quantile_position(q))
        for q in quantiles
        for round_fn in (F.floor, F.ceil)
    ]
    return buckets.withColumns(weight_sums).filter(
        reduce(or_, map(_contains_rank, ranks))
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    quantiles: Mapping[str, float],
    bucket_width: float,
    weight: Column | None = None,
) -> DataFrame:
    """Return ``total`` (the non-null value count) and one column per named quantile for each key.

    Quantile q is at zero-based position q * (total - 1), interpolated linearly. Each row counts
    ``weight`` times. ``bucket_width`` only affects load balancing: choose it so that neither the
    buckets per group nor the distinct values per bucket reach the millions.
    """
    row_weight = F.lit(1) if weight is None else weight
    # Both join keys are non-nullable, so Spark adds no null filter to either side of the join below
    # and both sides reuse the histogram's shuffle.
    histogram = (
        df.select(*alias_columns(group=F.struct(*keys), value=value, weight=row_weight))
        .filter(F.col("value").isNotNull())
        .groupBy("group", "value")
        .agg(F.sum("weight").alias("weight"))
        .withColumn("bucket", F.zeroifnull(F.floor(F.col("value") / bucket_width)))
    )
    buckets = histogram.groupBy("group", "bucket").agg(F.sum("weight").alias("weight"))
    quantile_buckets = find_quantile_buckets(buckets, quantiles.values()).drop("weight")
    bucket_window = Window.partitionBy("group", "bucket").orderBy("value")
    return (
        histogram.join(quantile_buckets, ["group", "bucket"])
        .withColumn(
            "below",
            F.col("below") + F.sum("weight").over(bucket_window) - F.col("weight"),
        )
        .groupBy("group", "total")
        .agg(
            *(
                _interpolate_quantile(quantile).alias(name)
                for name, quantile in quantiles.items()
            )
        )
        .select("group.*", "total", *quantiles)
    )
