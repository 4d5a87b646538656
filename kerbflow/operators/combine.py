"""DataFrame union helpers."""

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.feeds import COURIERS, ORDERS


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_labelled(label_col: str, dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Union DataFrames by name, with a leading ``label_col`` that identifies each row's source."""
    return union_by_name(
        df.select(F.lit(name).alias(label_col), "*") for name, df in dfs.items()
    )


def union_feeds(orders: DataFrame, pings: DataFrame) -> DataFrame:
    """Union the two feeds, with a leading ``feed`` column that identifies each row's source."""
    return union_labelled("feed", {ORDERS.name: orders, COURIERS.name: pings})
