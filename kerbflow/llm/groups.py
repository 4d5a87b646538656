"""Join rows to per-group values, salting skewed join keys.

Spark only splits a skewed join automatically when both sides come directly from a shuffle. An
aggregate on the join key, such as each group's minimum, prevents that optimisation. This module
salts the rows of skewed keys instead, and replicates only the group rows for those keys.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.sources.storage import Store

# Caps the size of the broadcast table of skewed keys, regardless of row count.
MAX_CROWDED_KEYS = 100_000


def _find_skewed_keys(
    df: DataFrame, key: str, rows_per_salt: int, store: Store
) -> DataFrame | None:
    """Return the skewed keys and their salt counts (``salts``), or None if there are none."""
    n_rows = df.count()
    if n_rows <= rows_per_salt:
        return None
    rows_per_salt = max(rows_per_salt, math.ceil(n_rows / MAX_CROWDED_KEYS))
    salt_counts = df.groupBy(key).agg(
        F.ceil(F.count("*") / rows_per_salt).alias("salts")
    )
    skewed_keys = store(salt_counts.filter(F.col("salts") > 1))
    return None if skewed_keys.isEmpty() else skewed_keys


def salted_left_join(
    df: DataFrame, groups: DataFrame, key: str, rows_per_salt: int, store: Store
) -> DataFrame:
    """Left-join the materialised ``df`` to ``groups``, which has at most one row per ``key``.

    Skewed keys are salted into subsets of about ``rows_per_salt`` rows without changing the result.
    Salts are hashed from row content, so they are deterministic across task retries.
    """
    skewed_keys = _find_skewed_keys(df, key, rows_per_salt, store)
    if skewed_keys is None:
        return df.join(groups, key, "left")

    def add_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(F.broadcast(skewed_keys), key, "left")
            .withColumn("salt", salt)
            .drop("salts")
        )

    n_salts = F.coalesce("salts", F.lit(1))
    salted = add_salt(df, F.pmod(F.xxhash64(*df.columns), n_salts))
    replicated_groups = add_salt(
        groups, F.explode(F.sequence(F.lit(0).cast("long"), n_salts - 1))
    )
    return salted.join(replicated_groups, [key, "salt"], "left").drop("salt")
