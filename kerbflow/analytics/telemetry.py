"""Courier and device metrics derived from the position feed.

Arguments named ``pings`` must be deduplicated, while ``raw_pings`` may contain duplicates.
``slice_rows`` is forwarded to ``Sequences``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow import feeds
from kerbflow.analytics.panels import ALL_ZONES
from kerbflow.functions.clock import (
    HOUR_S,
    seconds_between,
    slot_start,
    utc_date,
    utc_hour,
)
from kerbflow.functions.events import has_gps_fix, has_low_battery, has_status, is_late
from kerbflow.functions.geo import great_circle_km
from kerbflow.functions.naming import alias_columns
from kerbflow.operators.cleaning import drop_flagged_duplicates, deduplicate_events
from kerbflow.operators.sequences import Sequences, following, previous

ALL_TIME = "ALL"

# HyperLogLog sketches with 2 ** 14 registers have a standard error of 0.8%.
_SKETCH_BITS = 14


def build_courier_tracks(
    raw_pings: DataFrame, slice_rows: int | None = None
) -> Sequences:
    """Build per-courier ping sequences ordered by event time."""
    return Sequences(raw_pings, "courier_id", ["event_time", "event_id"], slice_rows)


def movement_metrics(prev_col: str) -> dict[str, Column]:
    """Return distance, elapsed time and speed since the ping in struct column ``prev_col``.

    The speed is null if both pings have the same timestamp.
    """
    distance_km = great_circle_km(
        f"{prev_col}.latitude", f"{prev_col}.longitude", "latitude", "longitude"
    )
    elapsed_s = seconds_between(f"{prev_col}.event_time", "event_time")
    return {
        "distance_km": distance_km,
        "elapsed_s": elapsed_s,
        "implied_kmh": F.try_divide(distance_km * HOUR_S, elapsed_s),
    }


def compute_courier_utilisation(pings: DataFrame) -> DataFrame:
    """Return each courier's ping counts by status and delivering-to-idle ratio (null if never idle)."""
    delivering = F.count_if(has_status(feeds.DELIVERING))
    idle = F.count_if(has_status(feeds.IDLE))
    return pings.groupBy("courier_id").agg(
        *alias_columns(
            total_pings=F.count("*"),
            delivering_pings=delivering,
            pickup_pings=F.count_if(has_status(feeds.ON_PICKUP)),
            idle_pings=idle,
            offline_pings=F.count_if(has_status(feeds.OFFLINE)),
            utilisation_ratio=F.try_divide(delivering, idle),
        )
    )


def detect_gps_jumps(
    raw_pings: DataFrame,
    threshold_kmh: float = feeds.IMPOSSIBLE_SPEED_KMH,
    slice_rows: int | None = None,
) -> DataFrame:
    """Find consecutive GPS fixes whose implied speed exceeds the threshold, ignoring reported speed."""
    gps_fixes = build_courier_tracks(raw_pings, slice_rows).scan(
        deduplicate_events(raw_pings).filter(has_gps_fix()),
        before=previous(F.struct("event_id", "event_time", "latitude", "longitude")),
    )
    segments = gps_fixes.select(
        "event_id",
        F.col("before.event_id").alias("previous_event_id"),
        "courier_id",
        "event_time",
        *alias_columns(**movement_metrics("before")),
    )
    return segments.filter(F.col("implied_kmh") > threshold_kmh)


def mid_delivery_outages(
    raw_pings: DataFrame, slice_rows: int | None = None
) -> DataFrame:
    """Find runs of consecutive offline pings that directly follow a delivering ping.

    Devices may clear their order id when they go offline, so outage attributes come from the ping
    before the run. It is the last online ping both for the run and for the ping that ends it, so it
    also serves as the grouping key.
    """
    is_offline = has_status(feeds.OFFLINE)
    ping_attributes = F.struct(
        "event_id",
        "courier_status",
        "order_id",
        "zone_id",
        "battery_pct",
        "network_type",
    )
    pings = build_courier_tracks(raw_pings, slice_rows).scan(
        deduplicate_events(raw_pings),
        last_online=previous(F.when(~is_offline, ping_attributes)),
        was_offline=previous(is_offline),
    )
    was_delivering = F.col("last_online.courier_status") == feeds.DELIVERING
    outages = (
        pings.filter(was_delivering & (is_offline | F.col("was_offline")))
        .groupBy("courier_id", "last_online")
        .agg(
            *alias_columns(
                first=F.min(F.when(is_offline, F.struct("event_time", "event_id"))),
                back_at=F.min(F.when(~is_offline, F.col("event_time"))),
                offline_pings=F.count_if(is_offline),
            )
        )
    )
    return outages.select(
        F.col("first.event_id").alias("first_event_id"),
        "courier_id",
        "last_online.order_id",
        "last_online.zone_id",
        F.col("first.event_time").alias("outage_start"),
        "back_at",
        seconds_between("first.event_time", "back_at").alias("outage_s"),
        "offline_pings",
        "last_online.battery_pct",
        "last_online.network_type",
    )


def compute_device_health(
    raw_pings: DataFrame, slice_rows: int | None = None
) -> DataFrame:
    """Count late pings, tracking gaps and outages per network type and battery state."""
    pings = build_courier_tracks(raw_pings, slice_rows).scan(
        deduplicate_events(raw_pings),
        next=following(F.struct("event_time", "courier_status")),
    )
    has_gap = seconds_between("event_time", "next.event_time") > feeds.MAX_PING_GAP_S
    goes_offline = has_status(feeds.DELIVERING) & (
        F.col("next.courier_status") == feeds.OFFLINE
    )
    return pings.groupBy("network_type", has_low_battery().alias("low_battery")).agg(
        *alias_columns(
            pings=F.count("*"),
            late_pings=F.count_if(is_late()),
            gap_pings=F.count_if(has_gap),
            went_offline_pings=F.count_if(goes_offline),
        )
    )


def distinct_courier_rollup(raw_pings: DataFrame) -> DataFrame:
    """Roll up unflagged ping counts and approximate distinct courier counts.

    Returns hourly, daily and all-time rows, per zone and across zones. The feed is aggregated once
    into a HyperLogLog sketch per zone and hour. Coarser levels merge those sketches, so a courier
    who appears in several of them is counted once.
    """
    # Hash the id first, because the sketch would ignore an empty string.
    sketch = F.hll_sketch_agg(F.xxhash64("courier_id"), _SKETCH_BITS)
    hourly = (
        drop_flagged_duplicates(raw_pings)
        .groupBy("zone_id", slot_start("event_time", HOUR_S).alias("hour"))
        .agg(*alias_columns(pings=F.count("*"), sketch=sketch))
    )
    day_label = utc_date("hour").cast("string")
    hour_label = F.concat(
        day_label, F.lit(" "), F.lpad(utc_hour("hour").cast("string"), 2, "0")
    )
    zone_ids = F.array_distinct(F.array("zone_id", F.lit(ALL_ZONES)))
    approx_couriers = F.hll_sketch_estimate(F.hll_union_agg("sketch"))
    return (
        hourly.withColumn("zone_id", F.explode(zone_ids))
        .withColumn(
            "period_label", F.explode(F.array(hour_label, day_label, F.lit(ALL_TIME)))
        )
        .groupBy("zone_id", "period_label")
        .agg(*alias_columns(pings=F.sum("pings"), couriers=approx_couriers))
    )
