"""Event-time window metrics for both batch and streaming DataFrames.

Windows are epoch-aligned and end-exclusive. In streaming, ``lateness`` is the watermark delay: how
long a window stays open after its end. It has no effect in batch. Rows flagged as duplicates are
dropped first unless a function says otherwise.
"""

from collections.abc import Sequence
from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow import feeds
from kerbflow.functions.clock import MINUTE_S
from kerbflow.functions.events import (
    arrival_delay_s,
    has_low_battery,
    has_status,
    is_late,
    is_type,
)
from kerbflow.functions.naming import alias_columns
from kerbflow.functions.ratios import (
    clamp_divisor,
    label_by_threshold,
    percent,
    rounded_mean,
    rounded_ratio,
)
from kerbflow.operators.cleaning import drop_flagged_duplicates, valid_deliveries
from kerbflow.operators.combine import union_feeds

# Cancellation reasons by responsible party. Producers have used three codes for the customer.
CUSTOMER_REASONS = ("CUSTOMER_REQUEST",)
RESTAURANT_REASONS = ("RESTAURANT_CLOSED",)
ALL_CUSTOMER_REASONS = (
    "CUSTOMER_REQUEST",
    "CUSTOMER_CHANGED_MIND",
    "CUSTOMER_CANCELLED",
)
ALL_RESTAURANT_REASONS = ("RESTAURANT_CLOSED", "RESTAURANT_REJECTED")

# Lifecycle steps during which an order still needs a courier.
WAITING_STEPS = (feeds.PLACED, feeds.CONFIRMED, feeds.PREPARING)

DELAY_QUANTILES = {"p50_s": 0.5, "p90_s": 0.9, "p99_s": 0.99}

_SPEED_UNITS_PER_KMH = 1_000_000


def _aggregate_by_window(
    df: DataFrame,
    window_duration: str,
    lateness: str,
    keys: Sequence[str] = ("zone_id",),
    slide: str | None = None,
    **aggs: Column,
) -> DataFrame:
    windowed_df = (
        df.withWatermark("event_time", lateness)
        .groupBy(F.window("event_time", window_duration, slide), *keys)
        .agg(*alias_columns(**aggs))
    )
    bounds = ["window.start AS window_start", "window.end AS window_end"]
    return windowed_df.selectExpr(*bounds, *keys, *aggs)


def _courier_count(exact: bool) -> Column:
    """Count distinct couriers. Streaming allows only the approximate count (fixed-size state)."""
    return (F.count_distinct if exact else F.approx_count_distinct)("courier_id")


def zone_health(orders_per_courier: Column) -> Column:
    return label_by_threshold(
        orders_per_courier, {1: "STRESSED", 2: "OVERLOADED"}, "HEALTHY"
    )


def revenue_windows(
    orders: DataFrame,
    lateness: str = "2 minutes",
    basis: Literal["events", "placed"] = "events",
) -> DataFrame:
    """Aggregate volume, revenue and fees per zone and platform in 5-minute windows.

    Every event repeats its order's value, so ``basis="events"`` counts an order once per lifecycle
    step and the metrics reflect activity. ``basis="placed"`` counts placement events only.
    """
    if basis not in ("events", "placed"):
        raise ValueError(f"basis must be 'events' or 'placed', not {basis!r}")
    events_df = orders if basis == "events" else orders.filter(is_type(feeds.PLACED))
    revenue_cents = F.sum("order_value_cents")
    fees_cents = F.sum("delivery_fee_cents")
    return _aggregate_by_window(
        drop_flagged_duplicates(events_df),
        "5 minutes",
        lateness,
        keys=("zone_id", "platform"),
        order_count=F.count("*"),
        total_revenue_eur=revenue_cents / 100,
        avg_order_value_eur=rounded_mean("order_value_cents", 2, per=100),
        total_delivery_fees_eur=fees_cents / 100,
        fee_to_revenue_pct=rounded_ratio(
            fees_cents * 100, clamp_divisor(revenue_cents), 2
        ),
        cash_orders=F.count_if(F.col("payment_method") == "CASH"),
    )


def cancellation_windows(
    orders: DataFrame,
    lateness: str = "3 minutes",
    customer_reasons: Sequence[str] = CUSTOMER_REASONS,
    restaurant_reasons: Sequence[str] = RESTAURANT_REASONS,
) -> DataFrame:
    """Aggregate cancellation rate and causes per zone in 10-minute windows sliding by 5 minutes.

    The rate can exceed 100%, since an order may be cancelled in a later window than it was placed.
    """
    is_cancelled = is_type(feeds.CANCELLED)
    reason = F.col("cancellation_reason")
    placed_count = F.count_if(is_type(feeds.PLACED))
    cancelled_count = F.count_if(is_cancelled)
    return _aggregate_by_window(
        drop_flagged_duplicates(orders).filter(is_type(feeds.PLACED, feeds.CANCELLED)),
        "10 minutes",
        lateness,
        slide="5 minutes",
        orders_placed=placed_count,
        orders_cancelled=cancelled_count,
        cancelled_by_customer=F.count_if(is_cancelled & reason.isin(*customer_reasons)),
        cancelled_restaurant=F.count_if(
            is_cancelled & reason.isin(*restaurant_reasons)
        ),
        cancellation_rate_pct=rounded_ratio(
            cancelled_count * 100, clamp_divisor(placed_count), 2
        ),
    )


def delivery_windows(orders: DataFrame, lateness: str = "5 minutes") -> DataFrame:
    """Aggregate delivery and prep time, rating and missed ETAs per zone in 15-minute windows."""
    missed_estimate = F.col("actual_delivery_time") > F.col("estimated_delivery_time")
    return _aggregate_by_window(
        valid_deliveries(drop_flagged_duplicates(orders)),
        "15 minutes",
        lateness,
        delivered_orders=F.count("*"),
        avg_delivery_min=rounded_mean("delivery_duration_seconds", 2, per=MINUTE_S),
        avg_prep_min=rounded_mean("prep_duration_seconds", 2, per=MINUTE_S),
        avg_customer_rating=rounded_mean("customer_rating", 2),
        late_deliveries=F.count_if(missed_estimate),
    )


def delivery_time_series(orders: DataFrame, lateness: str = "5 minutes") -> DataFrame:
    """Compute mean delivery time per zone in 5-minute windows, as input for spike detection."""
    return _aggregate_by_window(
        valid_deliveries(drop_flagged_duplicates(orders)),
        "5 minutes",
        lateness,
        delivered_count=F.count("*"),
        avg_delivery_min=rounded_mean("delivery_duration_seconds", 2, per=MINUTE_S),
    )


def fleet_windows(
    pings: DataFrame, lateness: str = "5 minutes", exact: bool = False
) -> DataFrame:
    """Aggregate fleet size, statuses and device health by zone and vehicle in 15-minute windows."""
    fixed_point_speed = F.rint(F.col("speed_kmh") * _SPEED_UNITS_PER_KMH)
    return _aggregate_by_window(
        drop_flagged_duplicates(pings),
        "15 minutes",
        lateness,
        keys=("zone_id", "vehicle_type"),
        unique_couriers=_courier_count(exact),
        total_pings=F.count("*"),
        pings_idle=F.count_if(has_status(feeds.IDLE)),
        pings_delivering=F.count_if(has_status(feeds.DELIVERING)),
        pings_on_pickup=F.count_if(has_status(feeds.ON_PICKUP)),
        pings_offline=F.count_if(has_status(feeds.OFFLINE)),
        low_battery_pings=F.count_if(has_low_battery()),
        no_signal_pings=F.count_if(F.col("network_type") == feeds.NO_SIGNAL),
        avg_speed_kmh=rounded_mean(fixed_point_speed, 2, per=_SPEED_UNITS_PER_KMH),
        avg_battery_pct=rounded_mean("battery_pct", 1),
    )


def utilisation_windows(pings: DataFrame, lateness: str = "5 minutes") -> DataFrame:
    """Compute the ratio of delivering to idle pings per zone in 15-minute windows.

    The ratio is null if there are no idle pings. ``busy_pct`` is the percentage of online pings
    sent during a pickup or a delivery.
    """
    delivering_count = F.count_if(has_status(feeds.DELIVERING))
    idle_count = F.count_if(has_status(feeds.IDLE))
    busy_count = F.count_if(has_status(feeds.ON_PICKUP, feeds.DELIVERING))
    return _aggregate_by_window(
        drop_flagged_duplicates(pings),
        "15 minutes",
        lateness,
        delivering_pings=delivering_count,
        idle_pings=idle_count,
        utilisation_ratio=F.try_divide(delivering_count, idle_count),
        busy_pct=percent(busy_count, busy_count + idle_count),
    )


def demand_windows(orders: DataFrame, lateness: str = "3 minutes") -> DataFrame:
    """Count early-stage order events (not distinct orders) per zone in 5-minute windows."""
    waiting_df = drop_flagged_duplicates(orders).filter(is_type(*WAITING_STEPS))
    windowed_df = _aggregate_by_window(
        waiting_df, "5 minutes", lateness, orders_waiting=F.count("*")
    )
    return windowed_df.drop("window_end")


def supply_windows(
    pings: DataFrame, lateness: str = "3 minutes", exact: bool = False
) -> DataFrame:
    """Count couriers with an idle ping per zone in 5-minute windows."""
    idle_df = drop_flagged_duplicates(pings).filter(has_status(feeds.IDLE))
    windowed_df = _aggregate_by_window(
        idle_df, "5 minutes", lateness, couriers_available=_courier_count(exact)
    )
    return windowed_df.drop("window_end")


def demand_supply_windows(
    orders: DataFrame, pings: DataFrame, lateness: str = "3 minutes"
) -> DataFrame:
    """Compare demand with the exact number of idle couriers per zone in 5-minute windows.

    The feeds are unioned and aggregated together. Joining two aggregated streams instead would
    stall all output while one feed has no new data.
    """
    window = F.window("event_time", "5 minutes").alias("window")

    def filter_and_watermark(df: DataFrame, condition: Column) -> DataFrame:
        return (
            drop_flagged_duplicates(df)
            .filter(condition)
            .withWatermark("event_time", lateness)
        )

    waiting_df = filter_and_watermark(orders, is_type(*WAITING_STEPS)).select(
        window, "zone_id"
    )
    idle_df = (
        filter_and_watermark(pings, has_status(feeds.IDLE))
        .select(window, "zone_id", "courier_id")
        .distinct()
    )
    is_order = F.col("feed") == feeds.ORDERS.name
    counts = alias_columns(
        orders_waiting=F.count_if(is_order), couriers_available=F.count_if(~is_order)
    )
    ratio = F.col("orders_waiting") / clamp_divisor(F.col("couriers_available"))
    return (
        union_feeds(waiting_df, idle_df)
        .groupBy("window", "zone_id")
        .agg(*counts)
        .select(
            F.col("window.start").alias("window_start"),
            "zone_id",
            "orders_waiting",
            "couriers_available",
            *alias_columns(demand_supply_ratio=ratio, status=zone_health(ratio)),
        )
    )


def placed_revenue_windows(
    events: DataFrame, lateness: str = "20 minutes"
) -> DataFrame:
    """Aggregate actual order volume and revenue per zone in 5-minute windows.

    ``events`` must already be deduplicated, so the duplicate flag is ignored.
    """
    return _aggregate_by_window(
        events.filter(is_type(feeds.PLACED)),
        "5 minutes",
        lateness,
        orders_placed=F.count("*"),
        revenue_cents=F.sum("order_value_cents"),
        delivery_fees_cents=F.sum("delivery_fee_cents"),
    )


def order_density(
    orders: DataFrame,
    lateness: str = "5 minutes",
    window_duration: str = "15 minutes",
    slide: str = "5 minutes",
) -> DataFrame:
    """Count new orders per zone in sliding windows."""
    placed_df = drop_flagged_duplicates(orders).filter(is_type(feeds.PLACED))
    return _aggregate_by_window(
        placed_df, window_duration, lateness, slide=slide, orders_placed=F.count("*")
    )


def delay_windows(
    orders: DataFrame, pings: DataFrame, lateness: str = "20 minutes"
) -> DataFrame:
    """Aggregate arrival delay per feed in 15-minute ingestion-time windows.

    All rows are included, even flagged duplicates. The percentiles come from a bounded-size sketch
    with a rank error of at most 0.05%.
    """

    def select_delays(df: DataFrame) -> DataFrame:
        # Watermark each feed separately, so a feed that is ahead cannot close the other's windows.
        watermarked_df = df.withWatermark("ingestion_time", lateness)
        return watermarked_df.select(
            "ingestion_time", *alias_columns(delay_s=arrival_delay_s(), late=is_late())
        )

    quantiles = F.percentile_approx("delay_s", list(DELAY_QUANTILES.values()), 2000)
    aggs = {
        "total_rows": F.count("*"),
        "late_rows": F.count_if("late"),
        **{name: quantiles[index] for index, name in enumerate(DELAY_QUANTILES)},
        "max_s": F.max("delay_s"),
    }
    return (
        union_feeds(select_delays(orders), select_delays(pings))
        .groupBy("feed", F.window("ingestion_time", "15 minutes"))
        .agg(*alias_columns(**aggs))
        .selectExpr("feed", "window.start AS window_start", *aggs)
    )
