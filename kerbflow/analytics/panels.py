"""Dashboard panel queries. Inputs are feeds already filtered by ``Scope.select``.

"Idle", "active" and "awaiting" describe activity during the look-back period, not the state at its
end. See ``kerbflow.analytics.state`` for current state.

Panels that count order events also accept ``order_totals`` in place of the events, and panels that
count couriers accept ``courier_presence``. Both courier presence and the speed histogram can be
derived from ``ping_totals``. These pre-aggregates let many panels share a single scan of a feed.
"""

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow import feeds
from kerbflow.functions.clock import (
    HOUR_S,
    MINUTE_S,
    timestamp_literal,
    seconds_between,
    slot_start,
)
from kerbflow.functions.events import (
    has_status,
    is_offline_mid_delivery,
    is_type,
    speed_class,
)
from kerbflow.functions.naming import alias_columns
from kerbflow.functions.ratios import clamp_divisor, label_by_threshold, percent
from kerbflow.operators.combine import union_labelled
from kerbflow.operators.ranking import top_rows

ALL_ZONES = "ALL"
STALE_AFTER_MIN = 60
FRAUD_SIGNAL_PCT = 10
NORMAL_BIN_KMH = 5
ANOMALOUS_BIN_KMH = 10

# Divisor for zones with no idle couriers. It is below 1 so that they outrank zones with one.
NO_SUPPLY_DIVISOR = 0.5


def order_totals(orders: DataFrame, *keys: str, **counts: Column) -> DataFrame:
    """Pre-aggregate order events by hour into a count (``weight``), sums and the latest event time.

    Events are also grouped by zone, type, cancellation reason and whether they have a delivery
    duration. ``keys`` adds grouping columns and ``counts`` adds aggregates.
    """
    reason = F.when(is_type(feeds.CANCELLED), F.col("cancellation_reason"))
    group_cols = alias_columns(
        cancellation_reason=reason,
        hour=slot_start("event_time", HOUR_S),
        is_timed=F.isnotnull("delivery_duration_seconds"),
    )
    sums = {
        name: F.sum(name) for name in ("order_value_cents", "delivery_duration_seconds")
    }
    agg_exprs = alias_columns(
        weight=F.count("*"), event_time=F.max("event_time"), **sums, **counts
    )
    totals = orders.groupBy(*keys, "zone_id", "event_type", *group_cols).agg(*agg_exprs)
    return totals.drop("hour", "is_timed")


def ping_totals(pings: DataFrame, *keys: str, **counts: Column) -> DataFrame:
    """Pre-aggregate pings like ``order_totals``, counting each ping in two grouping sets.

    Rows where ``by_speed`` is true are bins of the default histogram, each with its maximum speed.
    Other rows are grouped by courier, zone and status, plus a 15-minute bucket for deliveries and
    outages.
    """
    needs_time_bucket = has_status(feeds.DELIVERING) | is_offline_mid_delivery()
    quarter_hour = F.when(needs_time_bucket, slot_start("event_time", 15 * MINUTE_S))
    speed_keys = ["speed_class", "bin_start_kmh"]
    courier_keys = ["courier_id", "zone_id", "courier_status", "quarter"]
    by_speed = F.grouping("speed_class") == 0
    return (
        _with_speed_bin(pings, NORMAL_BIN_KMH, ANOMALOUS_BIN_KMH)
        .withColumn("quarter", quarter_hour)
        .groupingSets(
            [[*keys, *speed_keys], [*keys, *courier_keys]],
            *keys,
            *speed_keys,
            *courier_keys
        )
        .agg(
            *alias_columns(
                by_speed=by_speed,
                weight=F.count("*"),
                speed_kmh=F.max("speed_kmh"),
                **counts
            )
        )
        .drop(*speed_keys)
        .withColumnRenamed("quarter", "event_time")
    )


def courier_presence(pings: DataFrame) -> DataFrame:
    """Return distinct courier, zone and status rows, per 15-minute bucket for delivering pings."""
    quarter_hour = F.when(
        has_status(feeds.DELIVERING), slot_start("event_time", 15 * MINUTE_S)
    )
    presence = pings.select(
        "courier_id", "zone_id", "courier_status", quarter_hour.alias("event_time")
    )
    return presence.distinct()


def _event_count(orders: DataFrame, condition: Column | None = None) -> Column:
    """Build an aggregate counting events that match ``condition``, using ``weight`` if present."""
    weight = F.col("weight") if "weight" in orders.columns else F.lit(1)
    return F.zeroifnull(
        F.sum(weight if condition is None else F.when(condition, weight))
    )


def headline(orders: DataFrame, pings: DataFrame) -> DataFrame:
    """Return the headline KPIs as one row. The mean delivery time includes implausible values."""
    is_placed = is_type(feeds.PLACED)
    placed_count = _event_count(orders, is_placed)
    cancelled_count = _event_count(orders, is_type(feeds.CANCELLED))
    delivery_s = F.when(is_type(feeds.DELIVERED), F.col("delivery_duration_seconds"))
    delivery_count = _event_count(orders, delivery_s.isNotNull())
    active_couriers = pings.filter(has_status(feeds.DELIVERING)).agg(
        F.count_distinct("courier_id")
    )
    order_metrics = orders.agg(
        *alias_columns(
            orders_placed=placed_count,
            revenue_eur=F.zeroifnull(
                F.sum(F.when(is_placed, F.col("order_value_cents")))
            )
            / 100,
            cancellation_rate_pct=percent(cancelled_count, clamp_divisor(placed_count)),
            avg_delivery_min=F.try_divide(F.sum(delivery_s), delivery_count) / MINUTE_S,
        )
    )
    return order_metrics.select(
        "orders_placed",
        "revenue_eur",
        "cancellation_rate_pct",
        active_couriers.scalar().alias("active_couriers"),
        "avg_delivery_min",
    )


def hourly_orders_revenue(orders: DataFrame) -> DataFrame:
    """Return the count and revenue of placed orders per UTC hour."""
    return (
        orders.filter(is_type(feeds.PLACED))
        .groupBy(slot_start("event_time", HOUR_S).alias("hour_start"))
        .agg(
            *alias_columns(
                orders_placed=_event_count(orders),
                revenue_eur=F.sum("order_value_cents") / 100,
            )
        )
    )


def orders_by_zone(orders: DataFrame) -> DataFrame:
    """Count placed orders per zone."""
    placed_orders = orders.filter(is_type(feeds.PLACED))
    return placed_orders.groupBy("zone_id").agg(
        _event_count(orders).alias("orders_placed")
    )


def cancellation_reasons(orders: DataFrame) -> DataFrame:
    """Return the count and share of each non-null cancellation reason, without normalising it."""
    reasons = (
        orders.filter(
            is_type(feeds.CANCELLED) & F.col("cancellation_reason").isNotNull()
        )
        .groupBy(F.col("cancellation_reason").alias("reason"))
        .agg(_event_count(orders).alias("cancellations"))
    )
    total = reasons.agg(F.sum("cancellations")).scalar()
    return reasons.withColumn("share_pct", percent(F.col("cancellations"), total))


def zone_cancellation_signal(
    orders: DataFrame, threshold_pct: float = FRAUD_SIGNAL_PCT
) -> DataFrame:
    """Compute cancellation rates per zone and flag those suggesting fraud or a courier shortage."""
    placed_count = _event_count(orders, is_type(feeds.PLACED))
    cancelled_count = _event_count(orders, is_type(feeds.CANCELLED))
    agg_exprs = alias_columns(
        placed=placed_count,
        cancelled=cancelled_count,
        cancellation_pct=percent(cancelled_count, clamp_divisor(placed_count)),
        fraud_signal=cancelled_count * 100
        > clamp_divisor(placed_count) * threshold_pct,
    )
    return (
        orders.filter(is_type(feeds.PLACED, feeds.CANCELLED))
        .groupBy("zone_id")
        .agg(*agg_exprs)
    )


def _join_idle_courier_counts(
    events: DataFrame, count_col: str, pings: DataFrame
) -> DataFrame:
    """Full outer join per-zone event counts (as ``count_col``) with idle courier counts."""
    demand = events.groupBy("zone_id").agg(_event_count(events).alias(count_col))
    idle_pings = pings.filter(has_status(feeds.IDLE))
    supply = idle_pings.groupBy("zone_id").agg(
        F.count_distinct("courier_id").alias("idle_couriers")
    )
    return demand.join(supply, "zone_id", "full").fillna(
        0, [count_col, "idle_couriers"]
    )


def awaiting_vs_idle(orders: DataFrame, pings: DataFrame) -> DataFrame:
    """Count order assignments and idle couriers per zone."""
    return _join_idle_courier_counts(
        orders.filter(is_type(feeds.ASSIGNED)), "orders_awaiting", pings
    )


def zone_surge(
    orders: DataFrame,
    pings: DataFrame,
    recent_min: int = 30,
    totals: DataFrame | None = None,
) -> DataFrame:
    """Score zones by orders placed within ``recent_min`` of the latest event, per idle courier.

    Requires event-level rows. If their ``totals`` are also provided, only recent events are read.
    """
    cutoff = F.max("event_time") - timedelta(minutes=recent_min)
    is_recent = (
        F.col("event_time")
        >= (orders if totals is None else totals).agg(cutoff).scalar()
    )
    recent_orders = orders.filter(is_type(feeds.PLACED) & is_recent)
    score = F.col("recent_orders") / F.greatest(
        "idle_couriers", F.lit(NO_SUPPLY_DIVISOR)
    )
    status = label_by_threshold(score, {2: "Warning", 4: "Critical"}, "Normal")
    zone_counts = _join_idle_courier_counts(recent_orders, "recent_orders", pings)
    return zone_counts.withColumns({"surge_score": score, "status": status})


def worst_zones(
    prep_percentiles: DataFrame, cancellation_signal: DataFrame, surge: DataFrame
) -> DataFrame:
    """Return the top zone for each of prep time spread (p90 - p50), cancellation rate and surge."""

    def get_worst_zone(zone_metrics: DataFrame, metric: Column) -> DataFrame:
        metric_values = zone_metrics.select("zone_id", metric.alias("metric_value"))
        return metric_values.orderBy(F.desc("metric_value"), "zone_id").limit(1)

    return union_labelled(
        "metric",
        {
            "prep_gap": get_worst_zone(
                prep_percentiles, F.col("p90_min") - F.col("p50_min")
            ),
            "cancellation_pct": get_worst_zone(
                cancellation_signal, F.col("cancellation_pct")
            ),
            "surge_score": get_worst_zone(surge, F.col("surge_score")),
        },
    )


def fleet_status_by_zone(pings: DataFrame) -> DataFrame:
    """Count distinct couriers per zone and status. A courier can appear in several groups."""
    grouped = pings.groupBy("zone_id", "courier_status")
    return grouped.agg(F.count_distinct("courier_id").alias("couriers"))


def active_couriers_over_time(pings: DataFrame, interval_min: int = 15) -> DataFrame:
    """Count distinct delivering couriers per time bucket, across all zones."""
    return (
        pings.filter(has_status(feeds.DELIVERING))
        .groupBy(
            slot_start("event_time", interval_min * MINUTE_S).alias("window_start")
        )
        .agg(F.count_distinct("courier_id").alias("couriers_delivering"))
    )


def _with_speed_bin(
    pings: DataFrame, normal_width_kmh: int, anomalous_width_kmh: int
) -> DataFrame:
    is_normal = F.col("speed_class") == "normal"
    bin_width = F.when(is_normal, normal_width_kmh).otherwise(anomalous_width_kmh)
    bin_start = F.floor(F.col("speed_kmh") / bin_width) * bin_width
    classified = pings.withColumn("speed_class", speed_class())
    return classified.withColumns(
        {"bin_start_kmh": bin_start, "bin_end_kmh": bin_start + bin_width}
    )


def speed_histogram(
    pings: DataFrame,
    normal_width_kmh: int = NORMAL_BIN_KMH,
    anomalous_width_kmh: int = ANOMALOUS_BIN_KMH,
) -> DataFrame:
    """Count pings per speed bin, binning normal and anomalous speeds separately."""
    return (
        _with_speed_bin(pings, normal_width_kmh, anomalous_width_kmh)
        .groupBy("speed_class", "bin_start_kmh", "bin_end_kmh")
        .agg(_event_count(pings).alias("pings"))
    )


def speed_anomaly_rate(pings: DataFrame) -> DataFrame:
    """Return one row with the percentage of pings at anomalous speeds and its severity level."""
    return speed_anomaly_rate_from_histogram(
        pings.select(*alias_columns(speed_class=speed_class(), pings=F.lit(1)))
    )


def speed_anomaly_rate_from_histogram(histogram: DataFrame) -> DataFrame:
    """Compute ``speed_anomaly_rate`` from the output of ``speed_histogram``."""
    bins = histogram.withColumnRenamed("pings", "weight")
    total = _event_count(bins)
    anomalous = _event_count(bins, F.col("speed_class") == "anomalous")
    anomalous_pct = percent(anomalous, clamp_divisor(total))
    return bins.agg(
        *alias_columns(
            total_pings=total,
            anomalous_pings=anomalous,
            anomalous_pct=anomalous_pct,
            severity=label_by_threshold(
                anomalous_pct, {1: "raised", 3: "high"}, "normal"
            ),
        )
    )


def recent_offline_mid_delivery(
    pings: DataFrame, limit: int = 20, totals: DataFrame | None = None
) -> DataFrame:
    """Return the latest pings from couriers who are offline with an active order.

    Requires ping-level rows. If their ``totals`` are also provided, only recent pings are read.
    """
    if totals is not None:
        # Each timestamped offline row in totals implies a matching ping at or after that time.
        outages = (
            totals.filter(has_status(feeds.OFFLINE))
            .orderBy(F.desc("event_time"))
            .limit(limit)
        )
        pings = pings.filter(
            F.col("event_time") >= outages.agg(F.min("event_time")).scalar()
        )
    newest_first = [F.desc("event_time"), "event_id", "ingestion_time"]
    return top_rows(
        pings.filter(is_offline_mid_delivery()), newest_first, limit
    ).select(
        "position",
        "event_time",
        "courier_id",
        "order_id",
        "zone_id",
        "battery_pct",
        "network_type",
    )


def feed_freshness(orders: DataFrame, zones: DataFrame, as_of: datetime) -> DataFrame:
    """Return the age of the latest event for each row of ``zones``, plus an overall row."""
    latest_time = F.max("newest_event_time").alias("newest_event_time")
    events = orders.withColumnRenamed("event_time", "newest_event_time")
    per_zone = events.groupBy("zone_id").agg(latest_time)
    # A null-safe join pushes no filter down to the scan, so both uses of per_zone share one scan.
    join_condition = F.col("listed").eqNullSafe(F.col("zone_id"))
    listed_zones = zones.selectExpr("zone_id AS listed").join(
        per_zone, join_condition, "left"
    )
    listed_zones = listed_zones.selectExpr("listed AS zone_id", "newest_event_time")
    overall = per_zone.agg(F.lit(ALL_ZONES).alias("zone_id"), latest_time)

    age = (
        seconds_between("newest_event_time", timestamp_literal(as_of)) / MINUTE_S
    ).cast("bigint")
    status = (
        F.when(age.isNull(), "No data")
        .when(age < STALE_AFTER_MIN, "Live")
        .otherwise("Stale")
    )
    return listed_zones.unionByName(overall).withColumns(
        {"age_min": age, "status": status}
    )
