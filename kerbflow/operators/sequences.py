"""Skew-tolerant window scans over each key's ordered rows.

``lag`` over ``partitionBy(key)`` sorts all of a key's rows in one task, so one hot key, such as a
faulty device or a default ID, stalls the job. This module splits hot keys into slices at sampled
boundaries. Windows run per slice, and a one-row summary of each slice carries values across the
boundaries. Sampling only affects how the work is partitioned; results are always exact.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

MIN_SLICE_ROWS = 10_000
MAX_SLICES = 65_536
SLICES_PER_SHUFFLE_PARTITION = 4
SAMPLES_PER_SLICE = 32


@dataclass(frozen=True)
class Scan:
    """A running aggregate over ordered rows; see ``previous``, ``following`` and ``sum_before``."""

    value: Column
    accumulate: Callable[[Column], Column]
    summarise_slice: Callable[[Column, Column], Column]
    add_carried: Callable[[Column, Column], Column]
    from_the_end: bool = False


def _last_non_null(value: Column) -> Column:
    return F.last(value, ignorenulls=True)


def previous(value: Column) -> Scan:
    """Build a scan for the last non-null ``value`` before the current row."""
    return Scan(
        value,
        accumulate=_last_non_null,
        summarise_slice=lambda col, sort_key: F.max_by(
            col, F.when(col.isNotNull(), sort_key)
        ),
        add_carried=F.coalesce,
    )


def following(value: Column) -> Scan:
    """Build a scan for the first non-null ``value`` after the current row."""
    return Scan(
        value,
        accumulate=_last_non_null,
        summarise_slice=lambda col, sort_key: F.min_by(
            col, F.when(col.isNotNull(), sort_key)
        ),
        add_carried=F.coalesce,
        from_the_end=True,
    )


def sum_before(value: Column) -> Scan:
    """Build a scan for the sum of ``value`` over all preceding rows (0 for the first row)."""
    return Scan(
        value,
        accumulate=F.sum,
        summarise_slice=lambda col, _sort_key: F.sum(col),
        add_carried=lambda local_sum, carry: F.zeroifnull(local_sum)
        + F.zeroifnull(carry),
    )


def _scan_window(
    partition_by: Sequence[str], order_by: Sequence[str], scan: Scan
) -> WindowSpec:
    direction = F.desc if scan.from_the_end else F.asc
    window = Window.partitionBy(*partition_by).orderBy(*map(direction, order_by))
    return window.rowsBetween(Window.unboundedPreceding, -1)


class Sequences:
    """Runs scans per ``key``, sorted by ``order_by``, which must be unique within a key.

    ``profile`` is used to detect hot keys. It only needs a distribution similar to the rows being
    scanned, so pass the raw feed rather than an expensive derived DataFrame.
    """

    def __init__(
        self,
        profile: DataFrame,
        key: str,
        order_by: Sequence[str],
        slice_rows: int | None = None,
    ):
        self.key = key
        self.order = list(order_by)
        sort_keys = profile.select(key, *order_by)
        self._place_type = sort_keys.schema
        bounds = sorted(self._sample_cuts(sort_keys, slice_rows))
        self.oversized_keys = sorted({key_value for key_value, _, _ in bounds})
        self._cuts = [sort_key for _, _, sort_key in bounds]

    def scan(self, df: DataFrame, **scans: Scan) -> DataFrame:
        """Add one column per scan."""
        output_cols = list(df.columns)
        df = df.withColumns(
            {f"_value_{name}": scan.value for name, scan in scans.items()}
        )
        partition_by = [self.key]
        if self.oversized_keys:
            df = self.with_slice(df)
            partition_by.append("_slice")
            # Safe to broadcast: at most two rows per boundary and at most MAX_SLICES boundaries.
            df = df.join(
                F.broadcast(self._carried_into_slices(df, scans)), partition_by, "left"
            )

        for name, scan in scans.items():
            window = _scan_window(partition_by, self.order, scan)
            local_result = scan.accumulate(F.col(f"_value_{name}")).over(window)
            carry = F.col(f"_carried_{name}") if self.oversized_keys else F.lit(None)
            output_cols.append(scan.add_carried(local_result, carry).alias(name))
        return df.select(*output_cols)

    def with_slice(self, df: DataFrame) -> DataFrame:
        """Add ``_slice``: the number of boundaries at or before the row, or 0 for a non-hot key.

        The binary search is unrolled so that it is compiled with the rest of the stage. Each step
        embeds only the boundaries it can reach and determines one bit of the slice ID.
        """
        sort_key = F.when(
            F.col(self.key).isin(self.oversized_keys), F.struct(self.key, *self.order)
        )
        df = df.withColumns({"_place": sort_key, "_slice": F.lit(0)})
        for bit in reversed(range(len(self._cuts).bit_length())):
            pivots = ",".join(self._cuts[2**bit - 1 :: 2 ** (bit + 1)])
            pivot = F.get(
                F.from_json(F.lit(f"[{pivots}]"), ArrayType(self._place_type)), "_slice"
            )
            slice_bit = F.when(F.col("_place") >= pivot, 1).otherwise(0)
            df = df.withColumn("_slice", F.col("_slice") * 2 + slice_bit)
        return df.drop("_place")

    def _sample_cuts(self, sort_keys: DataFrame, slice_rows: int | None) -> list[Row]:
        """Sample about one (key, rank, JSON sort key) per ``slice_rows`` rows of each hot key."""
        key_counts = sort_keys.groupBy(self.key).count()
        total, max_count = (
            n or 0 for n in key_counts.agg(F.sum("count"), F.max("count")).first()
        )
        if slice_rows is None:
            partitions = int(
                sort_keys.sparkSession.conf.get("spark.sql.shuffle.partitions")
            )
            slice_rows = max(
                total // (partitions * SLICES_PER_SHUFFLE_PARTITION), MIN_SLICE_ROWS
            )
        slice_rows = max(slice_rows, total // MAX_SLICES)
        if max_count <= slice_rows:
            return []
        stride = min(SAMPLES_PER_SLICE, slice_rows)
        rank = F.row_number().over(Window.partitionBy(self.key).orderBy(*self.order))
        sample = (
            sort_keys.dropna()
            .sample(stride / slice_rows, seed=0)
            .withColumn("_rank", rank)
        )
        bounds = sample.filter(F.col("_rank") % stride == 0)
        return bounds.select(
            self.key, "_rank", F.to_json(F.struct(*sort_keys.columns))
        ).collect()

    def _carried_into_slices(
        self, df: DataFrame, scans: Mapping[str, Scan]
    ) -> DataFrame:
        """Compute each scan's carry-in value from other slices, for every slice of a hot key."""
        sort_key = F.struct(*self.order)
        summary_cols, carry_cols = [], []
        for name, scan in scans.items():
            value_col = f"_value_{name}"
            summary_cols.append(
                scan.summarise_slice(F.col(value_col), sort_key).alias(value_col)
            )
            window = _scan_window([self.key], ["_slice"], scan)
            carry_cols.append(
                scan.accumulate(F.col(value_col)).over(window).alias(f"_carried_{name}")
            )
        hot_key_rows = df.filter(F.col(self.key).isin(self.oversized_keys))
        slice_summaries = hot_key_rows.groupBy(self.key, "_slice").agg(*summary_cols)
        return slice_summaries.select(self.key, "_slice", *carry_cols)
