"""Reports that roll up windowed aggregates to zone level.

Inputs have one final row per window, computed in batch or read from a stream's output. Averages are
unweighted means of the rounded window metrics, so every window counts equally regardless of volume.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbflow.analytics.windows import zone_health
from kerbflow.feeds import PLATFORMS, VEHICLES
from kerbflow.functions.naming import alias_columns
from kerbflow.functions.ratios import (
    clamp_divisor,
    label_by_threshold,
    to_fixed_point,
    rounded_mean,
    rounded_ratio,
)
from kerbflow.operators.combine import union_by_name

SPIKE_FACTOR = 1.5

# Maps each report column to the fleet window column that it sums.
_PING_TOTALS = {
    "idle": "pings_idle",
    "delivering": "pings_delivering",
    "on_pickup": "pings_on_pickup",
    "offline": "pings_offline",
    "low_battery": "low_battery_pings",
    "no_signal": "no_signal_pings",
}


def _revenue(condition: Column | None = None) -> Column:
    """Return total revenue in euros, summed in cents so that it does not depend on row order."""
    cents = to_fixed_point("total_revenue_eur", 2)
    return (
        F.sum(cents if condition is None else F.when(condition, cents).otherwise(0))
        / 100
    )


def _mean_of_rounded(column: str, input_scale: int, result_scale: int) -> Column:
    return rounded_mean(
        to_fixed_point(column, input_scale), result_scale, per=10**input_scale
    )


def revenue_by_zone_platform(revenue_windows: DataFrame) -> DataFrame:
    """Aggregate revenue windows into totals and averages per zone and platform."""
    return revenue_windows.groupBy("zone_id", "platform").agg(
        *alias_columns(
            total_orders=F.sum("order_count"),
            total_revenue_eur=_revenue(),
            avg_order_value_eur=F.avg(to_fixed_point("avg_order_value_eur", 2)) / 100,
            avg_fee_pct=F.avg(to_fixed_point("fee_to_revenue_pct", 2)) / 100,
            total_cash_orders=F.sum("cash_orders"),
        )
    )


def revenue_by_zone(
    platform_revenue: DataFrame, platforms: Sequence[str] = PLATFORMS
) -> DataFrame:
    """Roll up ``revenue_by_zone_platform`` by zone, pivoting revenue by platform plus "other"."""
    platform = F.col("platform")
    return platform_revenue.groupBy("zone_id").agg(
        *alias_columns(
            total_orders=F.sum("total_orders"),
            total_revenue_eur=_revenue(),
            avg_order_value_eur=F.avg("avg_order_value_eur"),
            avg_fee_pct=F.avg("avg_fee_pct"),
            **{f"{name.lower()}_eur": _revenue(platform == name) for name in platforms},
            other_eur=_revenue(~platform.isin(*platforms)),
        )
    )


def cancellation_summary(cancellation_windows: DataFrame) -> DataFrame:
    """Return the rate, causes and colour band per zone. Overlapping windows double every count."""
    placed = F.sum("orders_placed")
    cancelled = F.sum("orders_cancelled")
    by_customer = F.sum("cancelled_by_customer")
    by_restaurant = F.sum("cancelled_restaurant")
    zone_metrics = cancellation_windows.groupBy("zone_id").agg(
        *alias_columns(
            total_placed=placed,
            total_cancelled=cancelled,
            by_customer=by_customer,
            by_restaurant=by_restaurant,
            by_other=F.greatest(cancelled - by_customer - by_restaurant, F.lit(0)),
            cancellation_rate_pct=F.zeroifnull(
                rounded_ratio(cancelled * 100, placed, 2)
            ),
        )
    )
    colour = label_by_threshold(
        F.col("cancellation_rate_pct"), {8: "amber", 15: "red"}, "green"
    )
    return zone_metrics.withColumn("band", colour)


def delivery_summary(delivery_windows: DataFrame) -> DataFrame:
    """Return average durations, average rating, late delivery rate and colour band per zone."""
    delivered = F.sum("delivered_orders")
    late = F.sum("late_deliveries")
    zone_metrics = delivery_windows.groupBy("zone_id").agg(
        *alias_columns(
            total_delivered=delivered,
            avg_delivery_min=F.zeroifnull(_mean_of_rounded("avg_delivery_min", 2, 2)),
            avg_prep_min=F.zeroifnull(_mean_of_rounded("avg_prep_min", 2, 2)),
            avg_rating=F.zeroifnull(_mean_of_rounded("avg_customer_rating", 2, 2)),
            total_late=late,
            late_rate_pct=rounded_ratio(late * 100, delivered, 1, half_even=True),
        )
    )
    colour = label_by_threshold(
        F.col("late_rate_pct"), {10: "amber", 20: "red"}, "green"
    )
    return zone_metrics.withColumn("band", colour)


def fleet_summary(fleet_windows: DataFrame) -> DataFrame:
    """Aggregate fleet metrics by zone and vehicle. ``unique_couriers`` counts a courier once per window."""
    return fleet_windows.groupBy("zone_id", "vehicle_type").agg(
        *alias_columns(
            unique_couriers=F.sum("unique_couriers"),
            **{name: F.sum(source) for name, source in _PING_TOTALS.items()},
            avg_speed=_mean_of_rounded("avg_speed_kmh", 2, 1),
            avg_battery=_mean_of_rounded("avg_battery_pct", 1, 1),
        )
    )


def fleet_by_zone(
    vehicle_metrics: DataFrame, vehicles: Sequence[str] = VEHICLES
) -> DataFrame:
    """Roll up ``fleet_summary`` by zone, pivoting speed and battery by vehicle type."""

    def pivot_metric(metric: str, vehicle: str) -> Column:
        return F.max(F.when(F.col("vehicle_type") == vehicle, F.col(f"avg_{metric}")))

    pivot_cols = {
        f"{metric}_{vehicle.lower()}": pivot_metric(metric, vehicle)
        for metric in ("speed", "battery")
        for vehicle in sorted(vehicles)
    }
    totals = {name: F.sum(name) for name in _PING_TOTALS}
    return vehicle_metrics.groupBy("zone_id").agg(
        *alias_columns(**totals, **pivot_cols)
    )


def demand_supply_health(
    demand_windows: DataFrame, supply_windows: DataFrame
) -> DataFrame:
    """Compute the ratio of mean demand to mean supply per zone, averaging each over its own windows."""
    demand = F.zeroifnull(F.sum("orders_waiting"))
    demand_count = F.count("orders_waiting")
    supply = F.zeroifnull(F.sum("couriers_available"))
    supply_count = F.count("couriers_available")
    ratio = rounded_ratio(
        demand * clamp_divisor(supply_count),
        clamp_divisor(demand_count) * clamp_divisor(supply),
        2,
        half_even=True,
    )
    agg_exprs = alias_columns(
        avg_orders_waiting=demand / clamp_divisor(demand_count),
        avg_couriers_available=supply / clamp_divisor(supply_count),
        demand_supply_ratio=ratio,
    )
    zone_metrics = (
        union_by_name([demand_windows, supply_windows])
        .groupBy("zone_id")
        .agg(*agg_exprs)
    )
    return zone_metrics.withColumn("status", zone_health(F.col("demand_supply_ratio")))


def delivery_spikes(series: DataFrame, spike_factor: float = SPIKE_FACTOR) -> DataFrame:
    """Flag spikes in ``delivery_time_series`` relative to the zone's previous non-empty window."""
    # Partitions stay small: a zone has at most 288 windows a day, regardless of traffic.
    prev_avg = F.lag("avg_delivery_min").over(
        Window.partitionBy("zone_id").orderBy("window_start")
    )
    current = to_fixed_point("avg_delivery_min", 2)
    previous = to_fixed_point("earlier", 2)
    return series.withColumn("earlier", prev_avg).select(
        *series.columns,
        *alias_columns(
            prev_avg=F.zeroifnull("earlier"),
            pct_change=F.zeroifnull(
                rounded_ratio((current - previous) * 100, previous, 1)
            ),
            is_anomaly=F.coalesce(current > previous * spike_factor, F.lit(False)),
        ),
    )


def spike_report(spikes: DataFrame) -> DataFrame:
    """Summarise ``delivery_spikes`` per zone: spike count and the latest window's change."""
    zone_metrics = spikes.groupBy("zone_id").agg(
        *alias_columns(
            anomaly_count=F.count_if("is_anomaly"),
            latest=F.max(F.struct("window_start", "pct_change", "is_anomaly")),
        )
    )
    trend_band = label_by_threshold(F.col("latest.pct_change"), {0: "amber"}, "green")
    return zone_metrics.select(
        "zone_id",
        "anomaly_count",
        *alias_columns(
            total_anomalies=zone_metrics.agg(F.sum("anomaly_count")).scalar(),
            latest_window_start=F.col("latest.window_start"),
            latest_pct_change=F.col("latest.pct_change"),
            band=F.when(F.col("latest.is_anomaly"), "red").otherwise(trend_band),
        ),
    )
