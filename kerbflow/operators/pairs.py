"""Salted inner join for keys with high fan-out."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.sources.storage import Store, materialize

# Up to this many matches per row, input size reflects join cost, so AQE can handle the skew.
MAX_PARTNERS = 16

# Salts are hash-partitioned, so one salt per partition would leave a third of the partitions empty.
_SALTS_PER_PARTITION = 8


def join_pairs(
    rows: DataFrame,
    partners: DataFrame,
    keys: Sequence[str],
    store: Store = materialize,
) -> DataFrame:
    """Join on ``keys``, salting keys with many matches in ``partners`` across all partitions.

    Only the ``partners`` rows of these hot keys are replicated. Adaptive query execution (AQE)
    would not split them, because it sees their small input size and not their large output.
    """
    keys = list(keys)
    hot_keys = (
        partners.groupBy(*keys)
        .count()
        .filter(F.col("count") > MAX_PARTNERS)
        .select(*keys)
    )
    if hot_keys.isEmpty():
        return rows.join(partners, keys)

    hot_keys = store(hot_keys)
    partitions = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    # Salting by row ID also spreads duplicate rows. Materialize to keep salts stable on retry.
    salt = F.pmod(
        F.xxhash64(F.monotonically_increasing_id()), _SALTS_PER_PARTITION * partitions
    )
    salted = store(rows.join(hot_keys, keys, "left_semi").withColumn("_salt", salt))
    # Put the salt first so this small shuffle is partitioned differently from the next. Otherwise
    # Spark would reuse it for the repartition and coalesce its partitions into a single task.
    replicated = partners.join(salted.select("_salt", *keys).distinct(), keys)
    salted, replicated = (
        df.repartition(partitions, *keys, "_salt") for df in (salted, replicated)
    )

    unsalted_join = rows.join(partners.join(hot_keys, keys, "left_anti"), keys)
    return unsalted_join.unionByName(
        salted.join(replicated, [*keys, "_salt"]).drop("_salt")
    )
