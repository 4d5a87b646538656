"""Time range and zone filters for dashboard queries."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime, timedelta
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.functions.clock import timestamp_literal
from kerbflow.functions.events import is_flagged
from kerbflow.operators.lookup import join_dimension, estimate_size_bytes

MAX_LOOK_BACK_HOURS = 72


@dataclass(frozen=True)
class Scope:
    """Filter for unflagged rows in the selected zones, from ``hours`` before ``as_of`` onwards.

    ``zones`` is a list of ids, a DataFrame with a ``zone_id`` column, or None for all zones. There
    is no upper time bound, and the filter does not depend on wall-clock time.
    """

    as_of: datetime
    hours: int = 24
    zones: Sequence[str] | DataFrame | None = None

    def __post_init__(self) -> None:
        if self.as_of.tzinfo is None:
            raise ValueError("as_of needs a time zone")
        if isinstance(self.zones, str):
            raise TypeError("zones must be a list of ids, not a single id")
        if not 1 <= self.hours <= MAX_LOOK_BACK_HOURS:
            raise ValueError(f"the look-back must be 1 to {MAX_LOOK_BACK_HOURS} hours")

    @property
    def start(self) -> datetime:
        return self.as_of.astimezone(UTC) - timedelta(hours=self.hours)

    def covers(self) -> Column:
        """Return a predicate for unflagged rows at or after ``start``, regardless of zone."""
        return ~is_flagged() & (F.col("event_time") >= timestamp_literal(self.start))

    def select(self, df: DataFrame) -> DataFrame:
        """Filter to in-scope rows, pruning earlier partitions if partitioned by ``event_date``."""
        df = df.filter(self.covers())
        if "event_date" in df.columns:
            df = df.filter(F.col("event_date") >= self.start.date())
        if isinstance(self.zones, DataFrame):
            return self._join_zones(df, self.zones.select("zone_id"), "left_semi")
        if self.zones is not None:
            return df.filter(F.col("zone_id").isin(*self.zones))
        return df

    def mark(self, df: DataFrame) -> DataFrame:
        """Add an ``in_scope`` column that is true for the rows ``select`` would keep."""
        if isinstance(self.zones, DataFrame):
            zones_df = self._marked_zones().distinct()
            df = self._join_zones(df, zones_df, "left")
            in_zones = F.isnotnull("in_scope")
        else:
            in_zones = (
                F.lit(True)
                if self.zones is None
                else F.col("zone_id").isin(*self.zones)
            )
        return df.withColumn("in_scope", self.covers() & in_zones)

    def split(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split into rows within the look-back period and all others, ignoring flag and zone."""
        # The predicate is never null, so its negation keeps null timestamps and both are pushed down.
        is_recent = F.isnotnull("event_time") & (
            F.col("event_time") >= timestamp_literal(self.start)
        )
        if "event_date" in df.columns:
            is_recent &= F.isnotnull("event_date") & (
                F.col("event_date") >= self.start.date()
            )
        return df.filter(is_recent), df.filter(~is_recent)

    def _marked_zones(self) -> DataFrame:
        return self.zones.select("zone_id", F.lit(True).alias("in_scope"))

    @cached_property
    def _zone_bytes(self) -> int:
        """Estimated zone table size, cached as an upper bound for both ``select`` and ``mark``."""
        return estimate_size_bytes(self._marked_zones())

    def _join_zones(self, df: DataFrame, zones_df: DataFrame, how: str) -> DataFrame:
        return join_dimension(
            df, zones_df, "zone_id", how, dimension_bytes=self._zone_bytes
        )
