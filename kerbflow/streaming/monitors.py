"""Operational monitors. Each writes closed windows and publishes its latest values as a view."""

from datetime import timedelta

from pyspark.sql import DataFrame

from kerbflow.analytics import windows
from kerbflow.analytics.enrichment import add_zone_centres
from kerbflow.feeds import IDLE, PLACED, RETENTION_HOURS
from kerbflow.functions.clock import MINUTE_S, slot_number
from kerbflow.functions.events import has_status, is_type
from kerbflow.operators.cleaning import drop_flagged_duplicates
from kerbflow.streaming.dedupe import FirstArrivalDeduplicator, EventTimeDeduplicator
from kerbflow.streaming.job import StreamJob
from kerbflow.streaming.window_outputs import WindowOutput

_PLACEMENT_COLUMNS = (
    "event_id",
    "event_type",
    "event_time",
    "ingestion_time",
    "zone_id",
    "order_value_cents",
    "delivery_fee_cents",
)

_SUPPLY_COLUMNS = (
    "courier_id",
    "zone_id",
    "event_time",
    "ingestion_time",
    "courier_status",
    "is_duplicate",
)


def start_zone_health(
    job: StreamJob, raw_orders_df: DataFrame, raw_pings_df: DataFrame
) -> WindowOutput:
    """Start monitoring demand against supply per zone in five-minute windows.

    A streaming ``distinct`` shuffles all of a courier's pings to one task. To avoid that skew,
    pings are first deduplicated by courier, zone and window, with a map-side reduction.
    """
    time_bucket = slot_number("event_time", 5 * MINUTE_S).alias("slot_number")
    idle_df = (
        drop_flagged_duplicates(raw_pings_df)
        .filter(has_status(IDLE))
        .select(*_SUPPLY_COLUMNS, time_bucket)
    )
    keys = ["slot_number", "zone_id", "courier_id"]
    deduplicator = FirstArrivalDeduplicator(
        job, "idle_couriers", idle_df, keys=keys, keep_hours=RETENTION_HOURS
    ).start()
    job.finish_stage()
    health_df = windows.demand_supply_windows(raw_orders_df, deduplicator.stream())
    return WindowOutput(
        job, "zone_health", health_df, large_state=True
    ).store_and_publish()


def start_placed_revenue(job: StreamJob, raw_orders_df: DataFrame) -> WindowOutput:
    """Start monitoring revenue per zone in five-minute windows, counting each placement once.

    Placements that exceed the job's allowed lateness are routed to ``placements_late`` instead.
    """
    orders_df = raw_orders_df.select(*_PLACEMENT_COLUMNS)
    deduplicator = EventTimeDeduplicator(
        job, "placements", orders_df, lambda df: df.filter(is_type(PLACED))
    )
    deduplicator.start()
    job.finish_stage()
    revenue_df = windows.placed_revenue_windows(deduplicator.stream(), job.lateness)
    return WindowOutput(job, "placed_revenue", revenue_df).store_and_publish()


def start_order_density(
    job: StreamJob, raw_orders_df: DataFrame, zones_df: DataFrame
) -> WindowOutput:
    """Start a rolling count of new orders per zone, enriched with the zone's centre."""
    density_df = add_zone_centres(windows.order_density(raw_orders_df), zones_df)
    return WindowOutput(job, "order_density", density_df).store_and_publish()


def start_utilisation(job: StreamJob, raw_pings_df: DataFrame) -> WindowOutput:
    """Start monitoring courier utilisation per zone in 15-minute windows."""
    utilisation_df = windows.utilisation_windows(raw_pings_df)
    return WindowOutput(job, "utilisation", utilisation_df).store_and_publish()


def start_delays(
    job: StreamJob, raw_orders_df: DataFrame, raw_pings_df: DataFrame
) -> WindowOutput:
    """Start monitoring ingestion delay per feed in 15-minute windows."""
    delays_df = windows.delay_windows(raw_orders_df, raw_pings_df)
    window_duration = timedelta(minutes=15)
    return WindowOutput(
        job, "delays", delays_df, keys=["feed"], length=window_duration
    ).store_and_publish()
