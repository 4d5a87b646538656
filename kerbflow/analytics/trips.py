"""Order tracking and trip metrics based on courier pings."""

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow import feeds
from kerbflow.analytics.lifecycle import WIND_DOWN
from kerbflow.analytics.telemetry import movement_metrics
from kerbflow.functions.clock import slot_number
from kerbflow.functions.events import (
    has_gps_fix,
    has_status,
    is_non_empty,
    is_realistic_speed,
    is_type,
)
from kerbflow.functions.naming import alias_columns
from kerbflow.operators.cleaning import deduplicate_events
from kerbflow.operators.combine import union_by_name
from kerbflow.operators.pairs import join_pairs
from kerbflow.operators.ranges import aggregate_ranges
from kerbflow.operators.sequences import Sequences, previous, sum_before
from kerbflow.sources.storage import Store, materialize

TRACKING_HORIZON = timedelta(hours=2)

# Tie-break order for equal timestamps: trip start, then pings, then trip end.
_START, _PING, _END = 0, 1, 2


def trackable_assignments(events: DataFrame) -> DataFrame:
    """Return assignment events with a non-empty order ID and courier ID."""
    is_trackable = (
        is_type(feeds.ASSIGNED) & is_non_empty("order_id") & is_non_empty("courier_id")
    )
    return events.filter(is_trackable).select(
        "event_id", "order_id", "courier_id", "restaurant_id", "zone_id", "event_time"
    )


def trackable_pings(pings: DataFrame) -> DataFrame:
    """Return pings with a non-empty order ID and courier ID."""
    trackable_df = pings.filter(is_non_empty("order_id") & is_non_empty("courier_id"))
    tracking_cols = ("event_time", "latitude", "longitude", "courier_status")
    return trackable_df.select("event_id", "order_id", "courier_id", *tracking_cols)


def join_assignments_to_pings(
    assignments: DataFrame,
    pings: DataFrame,
    horizon: timedelta = TRACKING_HORIZON,
    store: Store = materialize,
) -> DataFrame:
    """Join ``trackable_assignments`` to the ``trackable_pings`` within ``horizon`` after them.

    The join key includes a time slot, so rows far apart in time are never compared. Assignments,
    the much smaller side, are exploded into both slots that their horizon can overlap.
    """
    slot_s = math.ceil(horizon.total_seconds())
    first_slot = slot_number("assigned_at", slot_s)
    assignments_df = assignments.withColumnsRenamed(
        {"event_id": "assignment_event_id", "event_time": "assigned_at"}
    ).withColumn("slot", F.explode(F.array(first_slot, first_slot + 1)))
    pings_df = pings.withColumnsRenamed(
        {"event_id": "ping_event_id", "event_time": "ping_time"}
    )
    pings_df = pings_df.withColumn("slot", slot_number("ping_time", slot_s))
    joined_df = join_pairs(
        pings_df, assignments_df, ["order_id", "courier_id", "slot"], store
    )
    in_horizon = F.col("ping_time").between(
        F.col("assigned_at"), F.col("assigned_at") + horizon
    )
    return joined_df.filter(in_horizon).select(
        "assignment_event_id",
        "ping_event_id",
        "order_id",
        "courier_id",
        "restaurant_id",
        "zone_id",
        "assigned_at",
        "ping_time",
        "latitude",
        "longitude",
        "courier_status",
    )


def trip_travel_metrics(
    raw_orders: DataFrame, raw_pings: DataFrame, slice_rows: int | None = None
) -> DataFrame:
    """Compute distance, speed and tracking gaps for each delivered order from its courier's pings.

    A trip runs from the last assignment until just after the last delivery, and includes all of the
    courier's GPS fixes in that interval. A courier's trips can overlap, so trips are never joined
    to pings. Instead, trip boundaries are sorted together with the pings, which maps each trip to a
    range of ping ordinals for ``aggregate_ranges``.
    """
    events = deduplicate_events(raw_orders)
    pings = deduplicate_events(raw_pings)
    timeline_df = union_by_name(
        [_select_gps_fixes(pings), _get_trip_boundaries(events)]
    )
    is_ping = F.col("kind") == _PING
    ping = F.struct("event_time", "latitude", "longitude", "offline", "speed")
    sort_cols = ["event_time", "kind", "id"]
    sequenced_df = Sequences(
        _select_gps_fixes(raw_pings), "courier_id", sort_cols, slice_rows
    ).scan(
        timeline_df,
        ordinal=sum_before(is_ping.cast("int")),
        before=previous(F.when(is_ping, ping)),
    )

    # Every row holds the previous ping's values; ping rows also hold metrics for the hop from it.
    hop = movement_metrics("before")
    is_realistic = hop["implied_kmh"] <= feeds.REALISTIC_SPEED_KMH
    step_cols = alias_columns(
        order_id=F.when(~is_ping, F.col("id")),
        offline=F.col("before.offline"),
        speed=F.col("before.speed"),
        speeds=F.col("before.speed").isNotNull().cast("int"),
        distance_km=F.when(is_realistic, hop["distance_km"]),
        gap_s=hop["elapsed_s"],
    )
    steps_df = materialize(
        sequenced_df.select("courier_id", "kind", "ordinal", *step_cols)
    )

    aggs = dict.fromkeys(("offline", "speed", "speeds", "distance_km"), F.sum)
    trips_df = aggregate_ranges(
        _get_hop_ranges(steps_df),
        steps_df.filter(is_ping),
        "courier_id",
        {**aggs, "gap_s": F.max},
    )

    def get_trip_total(metric: str) -> Column:
        return F.zeroifnull(metric) + F.zeroifnull(f"last_{metric}")

    return trips_df.select(
        "order_id",
        "courier_id",
        *alias_columns(
            pings=F.col("end") - F.col("first") + 1,
            offline_pings=get_trip_total("offline"),
            avg_speed_kmh=F.try_divide(
                get_trip_total("speed"), get_trip_total("speeds")
            ),
            distance_km=F.zeroifnull("distance_km"),
            longest_gap_s=F.col("gap_s"),
        ),
    )


def _select_gps_fixes(pings: DataFrame) -> DataFrame:
    derived_cols = alias_columns(
        kind=F.lit(_PING),
        id=F.col("event_id"),
        offline=has_status(feeds.OFFLINE).cast("int"),
        speed=F.when(is_realistic_speed(), F.col("speed_kmh")),
    )
    gps_fixes_df = pings.filter(has_gps_fix())
    return gps_fixes_df.select(
        "courier_id", "event_time", "latitude", "longitude", *derived_cols
    )


def _get_trip_boundaries(events: DataFrame) -> DataFrame:
    """Return a trip start row and a trip end row for each delivered order with a courier."""
    assignment = F.when(
        is_type(feeds.ASSIGNED), F.struct("event_time", "event_id", "courier_id")
    )
    delivery_time = F.when(is_type(feeds.DELIVERED), F.col("event_time"))
    trips_df = (
        events.filter(is_type(feeds.ASSIGNED, feeds.DELIVERED))
        .groupBy(F.col("order_id").alias("id"))
        .agg(
            *alias_columns(
                assignment=F.max(assignment), delivered_at=F.max(delivery_time)
            )
        )
        .filter(
            F.col("assignment.courier_id").isNotNull()
            & F.col("delivered_at").isNotNull()
        )
    )
    start = F.col("assignment.event_time")
    end = F.col("delivered_at") + WIND_DOWN
    bounds = F.stack(F.lit(2), F.lit(_START), start, F.lit(_END), end).alias(
        "kind", "event_time"
    )
    return trips_df.select("assignment.courier_id", "id", bounds)


def _get_hop_ranges(steps_df: DataFrame) -> DataFrame:
    """Return the hop ordinal range and the last ping's metrics for each trip with pings.

    Each hop holds the values of its starting ping. The last ping starts no hop within the trip, so
    its values come from the trip end row.
    """

    def get_boundary(kind: int, col_name: str) -> Column:
        return F.max(F.when(F.col("kind") == kind, F.col(col_name)))

    last_ping = {
        f"last_{name}": get_boundary(_END, name)
        for name in ("offline", "speed", "speeds")
    }
    return (
        steps_df.filter(F.col("kind") != _PING)
        .groupBy("order_id", "courier_id")
        .agg(
            *alias_columns(
                first=get_boundary(_START, "ordinal") + 1,
                end=get_boundary(_END, "ordinal"),
                **last_ping,
            )
        )
        .filter(F.col("first") <= F.col("end"))
    )
