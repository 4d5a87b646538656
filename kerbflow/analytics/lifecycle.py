"""Reconstruct order lifecycles from events whose steps may be missing, repeated or out of order.

Arguments named ``events`` must be deduplicated; see ``deduplicate_events``.
"""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow import feeds
from kerbflow.functions.clock import (
    HOUR_S,
    MICROS_PER_SECOND,
    MINUTE_S,
    from_epoch_millis,
    seconds_between,
)
from kerbflow.functions.events import (
    is_non_empty,
    is_plausible_duration,
    is_type,
    lifecycle_step,
)
from kerbflow.functions.naming import alias_columns
from kerbflow.functions.ratios import percent
from kerbflow.operators.cleaning import deduplicate_events
from kerbflow.operators.percentiles import exact_percentiles
from kerbflow.operators.sequences import Sequences, previous
from kerbflow.sources.storage import materialize

TERMINAL_STEPS = (feeds.DELIVERED, feeds.CANCELLED)
SLA_GRACE_MIN = 10

# How long a courier remains assigned to an order after its last event.
WIND_DOWN = timedelta(seconds=60)

_MILLIS_PER_MINUTE = 60_000

_STEP_TIME_COLUMNS = {
    feeds.PLACED: "placed_at",
    feeds.CONFIRMED: "confirmed_at",
    feeds.PREPARING: "preparing_at",
    feeds.ASSIGNED: "assigned_at",
    feeds.PICKED_UP: "picked_up_at",
    feeds.DELIVERED: "delivered_at",
    feeds.CANCELLED: "cancelled_at",
}

# Maps each order stage to its start and end timestamp columns in the order timeline.
STAGES = {
    "confirmation": ("placed_at", "confirmed_at"),
    "kitchen_queue": ("confirmed_at", "preparing_at"),
    "dispatch": ("preparing_at", "assigned_at"),
    "pickup": ("assigned_at", "picked_up_at"),
    "ride": ("picked_up_at", "delivered_at"),
    "whole_order": ("placed_at", "delivered_at"),
}


def first_event_time(*event_types: str) -> Column:
    """Return an aggregate expression for the earliest ``event_time`` among the given types."""
    return F.min(F.when(is_type(*event_types), F.col("event_time")))


def order_timeline(events: DataFrame) -> DataFrame:
    """Return one row per order with each step's first timestamp and the latest known attributes."""
    sort_key = F.col("place")

    def last_non_null(name: str) -> Column:
        return F.max_by(name, F.when(F.col(name).isNotNull(), sort_key))

    latest_event = F.max_by(
        F.struct("zone_id", "restaurant_id", "event_type"), sort_key
    )
    aggregations = alias_columns(
        zone_id=latest_event["zone_id"],
        restaurant_id=latest_event["restaurant_id"],
        courier_id=last_non_null("courier_id"),
        current_state=latest_event["event_type"],
        event_count=F.count("*"),
        **{
            column: first_event_time(step)
            for step, column in _STEP_TIME_COLUMNS.items()
        },
        estimated_delivery_time=from_epoch_millis(
            last_non_null("estimated_delivery_time")
        ),
        prep_duration_seconds=last_non_null("prep_duration_seconds"),
        customer_rating=last_non_null("customer_rating"),
    )
    return (
        events.filter(is_type(*feeds.LIFECYCLE))
        .withColumn("place", F.struct("event_time", lifecycle_step(), "event_id"))
        .groupBy("order_id")
        .agg(*aggregations)
    )


def compute_stage_percentiles(timelines: DataFrame) -> DataFrame:
    """Compute the exact p50 and p90 duration of each of the ``STAGES`` per zone, in seconds.

    Durations that are negative or missing a start or end timestamp are excluded.
    """
    durations = alias_columns(
        **{stage: seconds_between(*bounds) for stage, bounds in STAGES.items()}
    )
    stages = timelines.unpivot("zone_id", durations, "stage", "seconds").filter(
        "seconds >= 0"
    )
    quantiles = {"p50_s": 0.5, "p90_s": 0.9}
    percentiles = exact_percentiles(
        stages, ["zone_id", "stage"], F.col("seconds"), quantiles, MINUTE_S
    )
    return percentiles.withColumnRenamed("total", "timed_orders")


def lifecycle_violations(
    raw_orders: DataFrame, slice_rows: int | None = None
) -> DataFrame:
    """Find events that follow a terminal step, or that repeat, reverse or skip a step."""

    def get_lifecycle_events(df: DataFrame) -> DataFrame:
        return df.filter(is_type(*feeds.LIFECYCLE)).withColumn("step", lifecycle_step())

    order_by = ["event_time", "step", "event_id"]
    transitions = Sequences(
        get_lifecycle_events(raw_orders), "order_id", order_by, slice_rows
    ).scan(
        get_lifecycle_events(deduplicate_events(raw_orders)),
        previous_type=previous(F.col("event_type")),
        ended=previous(F.when(is_type(*TERMINAL_STEPS), True)),
    )
    step_delta = F.col("step") - F.zeroifnull(lifecycle_step("previous_type"))
    can_skip = is_type(feeds.CANCELLED) & F.col("previous_type").isNotNull()
    violation = (
        F.when(F.col("ended"), "after_terminal")
        .when(step_delta == 0, "repeated")
        .when(step_delta < 0, "backward")
        .when((step_delta > 1) & ~can_skip, "skipped")
    )
    return (
        transitions.withColumn("violation", violation)
        .filter(F.col("violation").isNotNull())
        .select(
            "event_id",
            "order_id",
            "event_type",
            "event_time",
            "previous_type",
            "violation",
        )
    )


def assignment_spans(orders: DataFrame) -> DataFrame:
    """Compute the interval of each order's latest courier assignment. Duplicates have no effect."""
    is_assignment = is_type(feeds.ASSIGNED)
    assignment = F.struct(
        "event_time", "event_id", "ingestion_time", "courier_id", "zone_id"
    )
    # A delivery ends the interval even if the order was also cancelled.
    priority = (
        F.when(is_type(feeds.DELIVERED), 2)
        .when(is_type(feeds.CANCELLED), 1)
        .otherwise(0)
    )
    bounds = alias_columns(
        start=F.max(F.when(is_assignment, assignment)),
        end=F.max(F.struct(priority, "event_time", "event_type")),
    )
    return (
        orders.filter(is_type(feeds.ASSIGNED, *TERMINAL_STEPS))
        .groupBy("order_id")
        .agg(*bounds)
        .filter(is_non_empty("start.courier_id"))
        .select(
            "order_id",
            "start.courier_id",
            "start.zone_id",
            *alias_columns(
                span_start=F.col("start.event_time"),
                span_end=F.col("end.event_time") + WIND_DOWN,
                end_type=F.col("end.event_type"),
            ),
        )
    )


def _minutes_past_estimate() -> Column:
    actual = F.col("actual_delivery_time").cast("double")
    return (actual - F.col("estimated_delivery_time")) / _MILLIS_PER_MINUTE


def sla_breaches(events: DataFrame, grace_min: float = SLA_GRACE_MIN) -> DataFrame:
    """Return delivery events that exceed their own estimated time by more than the grace period."""
    minutes_late = _minutes_past_estimate()
    return events.filter(is_type(feeds.DELIVERED) & (minutes_late > grace_min)).select(
        "event_id",
        "order_id",
        "restaurant_id",
        "courier_id",
        "zone_id",
        *alias_columns(
            estimated_delivery_time=from_epoch_millis(F.col("estimated_delivery_time")),
            actual_delivery_time=from_epoch_millis(F.col("actual_delivery_time")),
            minutes_late=minutes_late,
        ),
    )


def build_restaurant_scorecard(
    orders: DataFrame, restaurants: DataFrame, grace_min: float = SLA_GRACE_MIN
) -> DataFrame:
    """Compute service-level metrics per restaurant. Duplicate events have no effect.

    Producers send the delivery estimate and the prep time on different events, so events are
    first aggregated per order.
    """
    valid_prep_s = F.when(
        is_plausible_duration("prep_duration_seconds"), F.col("prep_duration_seconds")
    )
    per_order = orders.groupBy("restaurant_id", "order_id").agg(
        *alias_columns(
            estimated_delivery_time=F.max("estimated_delivery_time"),
            actual_delivery_time=F.max("actual_delivery_time"),
            rating=F.max("customer_rating"),
            prep_s=F.max(valid_prep_s),
            cancelled=F.bool_or(is_type(feeds.CANCELLED)),
        )
    )
    minutes_late = _minutes_past_estimate()
    measured_count = F.count(minutes_late)
    breach_count = F.count_if(minutes_late > grace_min)
    metrics = {
        "total_orders": F.count("*"),
        "cancelled_orders": F.count_if("cancelled"),
        "measured_orders": measured_count,
        "breaches": breach_count,
        "breach_pct": percent(breach_count, measured_count),
        # Plausible prep times have at most 7201 distinct values, which bounds the aggregation state.
        "p90_prep_min": F.percentile("prep_s", 0.9) / MINUTE_S,
        "avg_rating": F.avg("rating"),
    }
    home_zones = restaurants.select(
        "restaurant_id", F.col("zone_id").alias("home_zone_id")
    )
    return (
        per_order.groupBy("restaurant_id")
        .agg(*alias_columns(**metrics))
        .join(home_zones, "restaurant_id", "left")
        .select("restaurant_id", "home_zone_id", *metrics)
    )


def open_order_backlog(
    events: DataFrame, interval_s: int = 5 * MINUTE_S, timeout_s: int = 2 * HOUR_S
) -> DataFrame:
    """Count placed orders still waiting for a courier per zone, sampled every ``interval_s``.

    Open orders drop out of the backlog after ``timeout_s``, which also bounds the number of
    sample times generated per order.
    """
    interval_micros = interval_s * MICROS_PER_SECOND
    wait_end = first_event_time(feeds.ASSIGNED, feeds.PICKED_UP, *TERMINAL_STEPS)
    placement = F.when(
        is_type(feeds.PLACED), F.struct("event_time", "event_id", "zone_id")
    )
    wait_intervals = events.groupBy("order_id").agg(
        *alias_columns(
            placed=F.min(placement), served=wait_end, newest=F.max("event_time")
        )
    )

    start = F.unix_micros("placed.event_time")
    stop = F.least(F.unix_micros("served"), start + timeout_s * MICROS_PER_SECOND)
    first_sample = start + F.pmod(-start, interval_micros)
    sample_times = F.when(
        first_sample < stop, F.sequence(first_sample, stop - 1, F.lit(interval_micros))
    )
    # Use explode_outer to keep orders with no sample times, since they may hold the latest event.
    counts = materialize(
        wait_intervals.select(
            "placed.zone_id",
            "newest",
            *alias_columns(start=start, mark=F.explode_outer(sample_times)),
        )
        .groupBy("mark", "zone_id")
        .agg(
            *alias_columns(
                orders_waiting=F.count("*"),
                start=F.min("start"),
                newest=F.max("newest"),
            )
        )
    )
    max_event_micros = counts.agg(F.unix_micros(F.max("newest"))).scalar()
    return counts.filter(F.col("mark") <= max_event_micros).select(
        F.timestamp_micros("mark").alias("mark_time"),
        "zone_id",
        "orders_waiting",
        ((F.col("mark") - F.col("start")) / MICROS_PER_SECOND).alias("longest_wait_s"),
    )
