"""Row numbering for keys that are too large for a single task.

Rows are range-partitioned into slices, each offset by the row count of the preceding slices. A
row's slice depends only on its own values, so offsets are known up front and one shuffle is enough.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.operators.lookup import BROADCAST_LIMIT_BYTES, estimate_size_bytes
from kerbflow.sources.storage import materialize

# Few enough rows for a task on a small executor to sort without spilling.
SLICE_ROWS = 250_000

# Sampling only affects slice balance. Row numbers are exact for any choice of boundaries.
SAMPLES_PER_SLICE = 200


def _cuts(
    profile: DataFrame, order_by: Sequence[str], slice_rows: int
) -> tuple[Column, int]:
    """Return a sorted array of the slices' lower bounds on ``order_by``, and its length."""
    fraction = min(1.0, SAMPLES_PER_SLICE / slice_rows)
    sample = profile.select(*order_by).sample(fraction, seed=0)
    sorted_sample = sample.agg(
        F.sort_array(F.collect_list(F.struct(*order_by))).alias("sample")
    )
    # Estimate the row count from the sample size to avoid an extra pass over the table.
    cores = profile.sparkSession.sparkContext.defaultParallelism
    num_slices = F.greatest(
        F.lit(cores), F.ceil(F.size("sample") / (fraction * slice_rows))
    )

    def get_lower_bound(slice_id: Column) -> Column:
        return F.get("sample", (slice_id / num_slices * F.size("sample")).cast("int"))

    lower_bounds = F.transform(F.sequence(F.lit(0), num_slices - 1), get_lower_bound)
    # Materialize so that every pass and every retry uses the same boundaries.
    bounds_df = materialize(sorted_sample.select(lower_bounds.alias("cuts")))
    return bounds_df.scalar(), bounds_df.select(F.size("cuts")).first()[0]


def _with_slice(
    df: DataFrame, order_by: Sequence[str], bounds: Column, num_slices: int
) -> DataFrame:
    """Add ``_slice`` using a binary search over ``bounds``."""
    sliced = df.withColumn("_slice", F.lit(0))
    for bit in reversed(range((num_slices - 1).bit_length())):
        mid = F.col("_slice") + (1 << bit)
        meets_bound = F.get(bounds, mid) <= F.struct(*order_by)
        sliced = sliced.withColumn(
            "_slice", F.when(meets_bound, mid).otherwise(F.col("_slice"))
        )
    return sliced


def numbered(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    output_col: str,
    profile: DataFrame | None = None,
    slice_rows: int = SLICE_ROWS,
    known_slice: Column | None = None,
) -> DataFrame:
    """Add ``output_col``, a gapless zero-based row number per non-null key, by ``order_by``.

    The result is range-partitioned on ``order_by``. ``df`` is read three times and must be
    deterministic. If ``profile`` is given (a cheaper table with a similar distribution of
    ``order_by``), slice boundaries are sampled from it and ``df`` is read only twice.

    Pass ``known_slice`` to skip sampling. It must be a zero-based slice ID that, within a key, is
    a non-decreasing function of ``order_by`` alone. It is also used as the row's partition ID.
    """
    if known_slice is None:
        bounds, num_slices = _cuts(
            df if profile is None else profile, order_by, slice_rows
        )
        sliced = _with_slice(df, order_by, bounds, num_slices)
    else:
        sliced = df.withColumn("_slice", known_slice.cast("int"))

    row_count = F.count("*")
    offset = (
        F.sum(row_count).over(Window.partitionBy(*keys).orderBy("_slice")) - row_count
    )
    offsets_df = materialize(
        sliced.groupBy(*keys, "_slice").agg(offset.alias("_shift"))
    )
    if known_slice is not None:
        num_slices = (offsets_df.agg(F.max("_slice")).first()[0] or 0) + 1
    if estimate_size_bytes(offsets_df) <= BROADCAST_LIMIT_BYTES:
        offsets_df = F.broadcast(offsets_df)

    partitioned = sliced.join(offsets_df, [*keys, "_slice"]).repartitionById(
        num_slices, "_slice"
    )
    local_index = (
        F.row_number().over(Window.partitionBy(*keys, "_slice").orderBy(*order_by)) - 1
    )
    return partitioned.select(
        *df.columns, (F.col("_shift") + local_index).alias(output_col)
    )
