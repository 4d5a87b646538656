"""Prefix filtering: use rare shingles as blocking keys without missing any similar pair.

With shingles sorted by ascending frequency, two similar lines must share a shingle within a short
prefix of each, and within an even shorter prefix of the line with fewer shingles (Xiao, Wang, Lin
and Yu 2008). Templated lines are therefore paired on their variable parts, not their boilerplate.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.llm.groups import salted_left_join
from kerbflow.llm.minhash import LineSimilarity
from kerbflow.operators.partitioning import ensure_parallelism
from kerbflow.sources.storage import Store

_SHINGLES_PER_SALT = 1_000_000

# Floating-point error may add an extra key, but must never drop one.
_TOLERANCE = 1e-9


def _distinct_shingles(line: Column, width: int) -> Column:
    shingles = F.regexp_extract_all(line, F.lit(f"(?s)(?=(.{{{width}}}))."), 1)
    return F.when(F.length(line) < width, F.array(line)).otherwise(
        F.array_distinct(shingles)
    )


def rare_shingles(
    lines: DataFrame, similarity: LineSimilarity, store: Store
) -> DataFrame:
    """Return blocking keys (``node``, ``key``, ``is_anchor``) for ``lines`` (``node``, ``value``).

    Any two lines that meet the similarity threshold share a key that is an anchor (in the shorter
    prefix) of at least one of them.
    """
    shingle = F.explode(_distinct_shingles(F.col("value"), similarity.shingle_chars))
    shingles = store(ensure_parallelism(lines).select("node", shingle.alias("key")))
    counts = shingles.groupBy("key").count()
    with_counts = salted_left_join(shingles, counts, "key", _SHINGLES_PER_SALT, store)

    # Upper bound on the fraction of its shingles a line shares, if this is the rarest shared one.
    max_overlap = F.cume_dist().over(
        Window.partitionBy("node").orderBy(F.desc("count"), "key")
    )
    threshold = similarity.threshold
    keys = with_counts.withColumn("reach", max_overlap + _TOLERANCE).filter(
        F.col("reach") >= threshold
    )
    is_anchor = F.col("reach") >= 2 * threshold / (1 + threshold)
    return keys.select("node", "key", is_anchor.alias("is_anchor"))
