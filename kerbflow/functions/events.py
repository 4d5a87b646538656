"""Row-level predicates and derived columns for order events and courier pings."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from kerbflow import feeds
from kerbflow.functions.clock import seconds_between


def is_type(*event_types: str) -> Column:
    return F.col("event_type").isin(*event_types)


def has_status(*statuses: str) -> Column:
    return F.col("courier_status").isin(*statuses)


def lifecycle_step(event_type_col: str = "event_type") -> Column:
    """Return the lifecycle position, from 1 (placed) to 7 (cancelled), or 0 for an unknown type."""
    return F.array_position(F.lit(list(feeds.LIFECYCLE)), F.col(event_type_col))


def is_flagged() -> Column:
    """Check whether the producer flagged the row as a duplicate. A null flag counts as false."""
    return F.col("is_duplicate").eqNullSafe(True)


def is_non_empty(id_col: str) -> Column:
    """Check that the ID is neither null nor empty; producers use both for missing values."""
    return F.col(id_col).isNotNull() & (F.col(id_col) != "")


def arrival_delay_s() -> Column:
    """Return the seconds from event to ingestion. Negative when the producer's clock runs ahead."""
    return seconds_between("event_time", "ingestion_time")


def is_late(threshold_s: float = feeds.LATE_AFTER_S) -> Column:
    return arrival_delay_s() > threshold_s


def is_plausible_duration(duration_col: str) -> Column:
    return F.col(duration_col).between(0, feeds.MAX_DURATION_S)


def is_realistic_speed(speed_col: str = "speed_kmh") -> Column:
    return F.col(speed_col) <= feeds.REALISTIC_SPEED_KMH


def speed_class(threshold_kmh: float = feeds.SUSPICIOUS_SPEED_KMH) -> Column:
    return F.when(F.col("speed_kmh") > threshold_kmh, "anomalous").otherwise("normal")


def has_gps_fix() -> Column:
    """Check that the position is not (0, 0), which devices report when they have no GPS fix."""
    return (F.col("latitude") != 0) | (F.col("longitude") != 0)


def has_low_battery() -> Column:
    return F.col("battery_pct") < feeds.LOW_BATTERY_PCT


def is_offline_mid_delivery() -> Column:
    return has_status(feeds.OFFLINE) & is_non_empty("order_id")
