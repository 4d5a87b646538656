"""Join a batch or streaming feed to a dimension table with few rows per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

# Use few salts when salting every key, and many when salting only keys above HOT_KEY_FRACTION.
SALTS_FOR_ALL_KEYS = 32
SALTS_FOR_HOT_KEYS = 1024
HOT_KEY_FRACTION = 0.002


def estimate_size_bytes(df: DataFrame) -> int:
    """Return the size of the rows as JSON, a generous estimate of their size in memory."""
    return df.select(F.sum(F.octet_length(F.to_json(F.struct("*"))))).first()[0] or 0


def join_dimension(
    df: DataFrame,
    dimension: DataFrame,
    key: str,
    how: str = "left",
    profile: DataFrame | None = None,
    broadcast_limit_bytes: int = BROADCAST_LIMIT_BYTES,
    dimension_bytes: int | None = None,
) -> DataFrame:
    """Join ``df`` to ``dimension`` on ``key``, avoiding skew from hot or null keys.

    A dimension within the size limit is broadcast. A larger one is replicated once per salt, and
    ``df`` is distributed across the salts. If ``profile``, a DataFrame with roughly the same keys as
    ``df``, is given, only its hot keys and null keys are salted. ``how`` is ``left``, ``inner`` or
    ``left_semi``. When joining the same dimension repeatedly, pass the result of
    ``estimate_size_bytes`` as ``dimension_bytes`` to avoid recomputing it.
    """
    if dimension_bytes is None:
        dimension_bytes = estimate_size_bytes(dimension)
    if dimension_bytes <= broadcast_limit_bytes:
        return df.join(F.broadcast(dimension), key, how)

    num_salts = F.lit(SALTS_FOR_ALL_KEYS)
    if profile is not None:
        (hot_keys,) = (
            profile.select(key).dropna().freqItems([key], HOT_KEY_FRACTION).first()
        )
        num_salts = F.when(
            F.isnull(key) | F.col(key).isin(hot_keys), SALTS_FOR_HOT_KEYS
        ).otherwise(1)
    # Unlike a random salt, a hash is deterministic across task retries. The partition id is
    # included so that duplicate rows are also spread across salts.
    salted_df = df.withColumn(
        "_salt", F.pmod(F.hash(*df.columns, F.spark_partition_id()), num_salts)
    )
    replicated_df = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_df.join(replicated_df, [key, "_salt"], how).drop("_salt")
