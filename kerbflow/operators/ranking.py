"""Top-N and first-row-per-key selection."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_rows(df: DataFrame, order_by: Sequence[Column | str], n: int) -> DataFrame:
    """Return the top ``n`` rows by ``order_by``, with a one-based ``position`` as the first column.

    Each task keeps only its local top ``n``, and only the final top rows are numbered.
    """
    top_df = df.orderBy(*order_by).limit(n)
    position = F.row_number().over(Window.partitionBy(F.lit(0)).orderBy(*order_by))
    return top_df.select(position.alias("position"), "*")


def first_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row for each key, sorted by ``order_by``.

    Spark runs this rank filter as a window group limit before and after the shuffle, so at most one
    row per key is shuffled from each input partition, and unused columns are still pruned.
    """
    # IDs share a common prefix, so lead with a hash to make the 8-byte sort prefix selective.
    rank = F.row_number().over(
        Window.partitionBy(F.xxhash64(*keys), *keys).orderBy(*order_by)
    )
    return df.withColumn("_rank", rank).filter("_rank = 1").drop("_rank")
