"""Jobs for the full dashboard and its individual panels. Panel jobs default to all zones."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import panels, prep_times, quality
from kerbflow.analytics.dashboard import (
    validate_interval,
    run_refresh_loop,
    read_panel,
    refresh_dashboard,
)
from kerbflow.analytics.scope import Scope
from kerbflow.operators.cleaning import drop_flagged_duplicates
from kerbflow.operators.combine import union_by_name
from kerbflow.plans import sql
from kerbflow.plans.common import AS_OF
from kerbflow.sources.storage import materialize, resolve_output_folder
from kerbflow.sources.tables import Tables

LAST_DAY = Scope(AS_OF, hours=24)


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    hours: int = 24,
    zones: Sequence[str] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Write every panel's table and return the headline metrics.

    ``zones`` defaults to all zones in the ``zones`` table.
    """
    tables = Tables(spark, data_dir)
    scope = Scope(as_of, hours, tables.zones if zones is None else zones)
    refresh_folder = resolve_output_folder(spark, out, "dashboard").next_numbered(
        "refresh"
    )
    refresh_dashboard(tables.orders, tables.pings, scope, refresh_folder)
    return read_panel(refresh_folder, "headline")


DASHBOARD_REFRESH_SQL = f"""
SELECT count(*) FILTER (event_type = 'ORDER_PLACED') AS orders_placed,
    coalesce(sum(order_value_cents) FILTER (event_type = 'ORDER_PLACED'), 0) / 100 AS revenue_eur,
    100 * count(*) FILTER (event_type = 'ORDER_CANCELLED') / greatest(orders_placed, 1)
        AS cancellation_rate_pct,
    (SELECT count(DISTINCT courier_id) FROM {sql.RECENT_PINGS} SEMI JOIN zones USING (zone_id)
        WHERE courier_status = 'ONLINE_DELIVERING') AS active_couriers,
    avg(delivery_duration_seconds) FILTER (event_type = 'ORDER_DELIVERED') / 60 AS avg_delivery_min,
    (SELECT count(*) FROM order_events) AS raw_order_events,
    (SELECT count(*) FROM courier_pings) AS raw_courier_events
FROM {sql.RECENT_ORDERS} SEMI JOIN zones USING (zone_id)
"""


def dashboard_auto_refresh(
    spark: SparkSession,
    data_dir: str,
    *,
    as_of: datetime = AS_OF,
    interval_s: int = 30,
    refreshes: int = 5,
    hours: int = 24,
    zones: Sequence[str] | None = None,
    out: str | None = None,
) -> DataFrame:
    """Replay the last dashboard refreshes up to ``as_of`` and return each one's headline metrics.

    ``kerbflow dashboard`` runs the same refresh loop in real time until it is stopped.
    """
    tables = Tables(spark, data_dir)
    interval = timedelta(seconds=validate_interval(interval_s))
    zones = tables.zones if zones is None else zones
    scopes = (
        Scope(as_of - interval * i, hours, zones) for i in reversed(range(refreshes))
    )
    output_folder = resolve_output_folder(spark, out, "dashboard")
    return union_by_name(
        run_refresh_loop(tables, scopes, output_folder, keep=refreshes)
    )


def _refresh_sql(as_of: str) -> str:
    def filter_ingested(relation: str) -> str:
        return f"(SELECT * FROM {relation} WHERE ingestion_time <= {as_of})"

    def filter_in_scope(relation: str) -> str:
        return f"""(SELECT * FROM {filter_ingested(relation)} SEMI JOIN zones USING (zone_id)
            WHERE NOT is_duplicate AND event_time >= {as_of} - INTERVAL 24 HOUR)"""

    return f"""
SELECT {as_of} AS as_of, count(*) FILTER (event_type = 'ORDER_PLACED') AS orders_placed,
    coalesce(sum(order_value_cents) FILTER (event_type = 'ORDER_PLACED'), 0) / 100 AS revenue_eur,
    100 * count(*) FILTER (event_type = 'ORDER_CANCELLED') / greatest(orders_placed, 1)
        AS cancellation_rate_pct,
    (SELECT count(DISTINCT courier_id) FROM {filter_in_scope(sql.PINGS)}
        WHERE courier_status = 'ONLINE_DELIVERING') AS active_couriers,
    avg(delivery_duration_seconds) FILTER (event_type = 'ORDER_DELIVERED') / 60 AS avg_delivery_min,
    (SELECT count(*) FROM {filter_ingested(sql.ORDERS)}) AS raw_order_events,
    (SELECT count(*) FROM {filter_ingested(sql.PINGS)}) AS raw_courier_events,
    CASE WHEN count(*) = 0 THEN 'No data'
        WHEN max(event_time) > {as_of} - INTERVAL 60 MINUTE THEN 'Live' ELSE 'Stale' END AS status
FROM {filter_in_scope(sql.ORDERS)}
"""


DASHBOARD_AUTO_REFRESH_SQL = "UNION ALL".join(
    _refresh_sql(f"({sql.AS_OF} - INTERVAL {30 * i} SECOND)") for i in range(5)
)


def hourly_orders_revenue(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_DAY
) -> DataFrame:
    """Aggregate placed orders and their revenue by hour."""
    return panels.hourly_orders_revenue(scope.select(Tables(spark, data_dir).orders))


HOURLY_ORDERS_REVENUE_SQL = f"""
SELECT date_trunc('hour', event_time) AS hour_start, count(*) AS orders_placed,
    sum(order_value_cents) / 100 AS revenue_eur
FROM {sql.RECENT_ORDERS} WHERE event_type = 'ORDER_PLACED' GROUP BY ALL
"""


def orders_by_zone(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_DAY
) -> DataFrame:
    """Count placed orders per zone."""
    return panels.orders_by_zone(scope.select(Tables(spark, data_dir).orders))


ORDERS_BY_ZONE_SQL = f"""
SELECT zone_id, count(*) AS orders_placed
FROM {sql.RECENT_ORDERS} WHERE event_type = 'ORDER_PLACED' GROUP BY ALL
"""


def cancellation_reasons(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_DAY
) -> DataFrame:
    """Return the count and percentage of cancellations by reason."""
    return panels.cancellation_reasons(scope.select(Tables(spark, data_dir).orders))


CANCELLATION_REASONS_SQL = f"""
SELECT cancellation_reason AS reason, count(*) AS cancellations,
    100 * count(*) / sum(count(*)) OVER () AS share_pct
FROM {sql.RECENT_ORDERS}
WHERE event_type = 'ORDER_CANCELLED' AND cancellation_reason IS NOT NULL GROUP BY 1
"""


def zone_cancellation_signal(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_DAY
) -> DataFrame:
    """Flag zones whose cancellation rate suggests fraud or a courier shortage."""
    return panels.zone_cancellation_signal(scope.select(Tables(spark, data_dir).orders))


ZONE_CANCELLATION_SIGNAL_SQL = f"""
SELECT zone_id, count(*) FILTER (event_type = 'ORDER_PLACED') AS placed,
    count(*) FILTER (event_type = 'ORDER_CANCELLED') AS cancelled,
    100 * cancelled / greatest(placed, 1) AS cancellation_pct,
    10 * cancelled > greatest(placed, 1) AS fraud_signal
FROM {sql.RECENT_ORDERS} WHERE event_type IN ('ORDER_PLACED', 'ORDER_CANCELLED') GROUP BY zone_id
"""

_IDLE_COURIERS = f"""(SELECT zone_id, count(DISTINCT courier_id) AS idle FROM {sql.RECENT_PINGS}
    WHERE courier_status = 'ONLINE_IDLE' GROUP BY ALL)"""


def awaiting_vs_idle(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_DAY
) -> DataFrame:
    """Count orders awaiting pickup and idle couriers per zone."""
    tables = Tables(spark, data_dir)
    return panels.awaiting_vs_idle(
        scope.select(tables.orders), scope.select(tables.pings)
    )


AWAITING_VS_IDLE_SQL = f"""
SELECT zone_id, coalesce(assigned, 0) AS orders_awaiting, coalesce(idle, 0) AS idle_couriers
FROM (SELECT zone_id, count(*) AS assigned FROM {sql.RECENT_ORDERS}
    WHERE event_type = 'COURIER_ASSIGNED' GROUP BY ALL)
FULL JOIN {_IDLE_COURIERS} USING (zone_id)
"""


def zone_surge(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_DAY
) -> DataFrame:
    """Compute each zone's surge score: orders in the last 30 minutes per idle courier."""
    tables = Tables(spark, data_dir)
    return panels.zone_surge(scope.select(tables.orders), scope.select(tables.pings))


ZONE_SURGE_SQL = f"""
SELECT zone_id, coalesce(placed, 0) AS recent_orders, coalesce(idle, 0) AS idle_couriers,
    recent_orders / coalesce(idle::DOUBLE, 0.5) AS surge_score,
    CASE WHEN surge_score <= 2 THEN 'Normal' WHEN surge_score <= 4 THEN 'Warning'
        ELSE 'Critical' END AS status
FROM (SELECT zone_id, count(*) AS placed FROM {sql.RECENT_ORDERS}
    WHERE event_type = 'ORDER_PLACED'
        AND event_time >= (SELECT max(event_time) FROM {sql.RECENT_ORDERS}) - INTERVAL 30 MINUTE
    GROUP BY ALL)
FULL JOIN {_IDLE_COURIERS} USING (zone_id)
"""


def _prep_times_sql(orders: str) -> str:
    return f"""
SELECT order_id, a.zone_id, a.restaurant_id, a.event_time AS preparing_at,
    b.event_time AS picked_up_at,
    (epoch_us(b.event_time) - epoch_us(a.event_time)) / 6e7 AS prep_min
FROM {orders} a JOIN {orders} b USING (order_id)
WHERE a.event_type = 'ORDER_PREPARING' AND b.event_type = 'COURIER_PICKED_UP'
    AND prep_min > 0 AND prep_min < 60
"""


def order_prep_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute minutes from preparation start to pickup for each order, over the full history."""
    return prep_times.compute_prep_times(
        drop_flagged_duplicates(Tables(spark, data_dir).orders)
    )


ORDER_PREP_TIMES_SQL = _prep_times_sql(sql.UNFLAGGED_ORDERS)


def prep_percentiles_by_zone(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_DAY
) -> DataFrame:
    """Compute the median and 90th percentile of prep time per zone."""
    return prep_times.prep_percentiles(scope.select(Tables(spark, data_dir).orders))


PREP_PERCENTILES_BY_ZONE_SQL = f"""
SELECT zone_id, count(*) AS pairs, quantile_cont(prep_min, 0.5) AS p50_min,
    quantile_cont(prep_min, 0.9) AS p90_min
FROM ({_prep_times_sql(sql.RECENT_ORDERS)}) GROUP BY ALL
"""


def worst_zones(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_DAY
) -> DataFrame:
    """Return the zones with the highest prep time spread, cancellation rate and surge score."""
    tables = Tables(spark, data_dir)
    orders = scope.select(tables.orders)
    pings = scope.select(tables.pings)
    totals = materialize(panels.order_totals(orders))
    return panels.worst_zones(
        prep_times.prep_percentiles(orders),
        panels.zone_cancellation_signal(totals),
        panels.zone_surge(orders, pings, totals=totals),
    )


WORST_ZONES_SQL = f"""
SELECT * FROM (
    SELECT 'prep_gap' AS metric, zone_id, p90_min - p50_min AS metric_value
    FROM ({PREP_PERCENTILES_BY_ZONE_SQL})
    UNION ALL SELECT 'cancellation_pct', zone_id, cancellation_pct
    FROM ({ZONE_CANCELLATION_SIGNAL_SQL})
    UNION ALL SELECT 'surge_score', zone_id, surge_score FROM ({ZONE_SURGE_SQL}))
QUALIFY row_number() OVER (PARTITION BY metric ORDER BY metric_value DESC, zone_id) = 1
"""


def fleet_status_by_zone(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_DAY
) -> DataFrame:
    """Count distinct couriers by zone and status."""
    return panels.fleet_status_by_zone(scope.select(Tables(spark, data_dir).pings))


FLEET_STATUS_BY_ZONE_SQL = f"""
SELECT zone_id, courier_status, count(DISTINCT courier_id) AS couriers
FROM {sql.RECENT_PINGS} GROUP BY ALL
"""


def active_couriers_over_time(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_DAY
) -> DataFrame:
    """Count distinct delivering couriers per 15-minute window."""
    return panels.active_couriers_over_time(scope.select(Tables(spark, data_dir).pings))


ACTIVE_COURIERS_OVER_TIME_SQL = f"""
SELECT {sql.window_start(15)} AS window_start, count(DISTINCT courier_id) AS couriers_delivering
FROM {sql.RECENT_PINGS} WHERE courier_status = 'ONLINE_DELIVERING' GROUP BY ALL
"""


def speed_histogram(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_DAY
) -> DataFrame:
    """Build a histogram of reported speeds, binning normal and anomalous pings separately."""
    return panels.speed_histogram(scope.select(Tables(spark, data_dir).pings))


SPEED_HISTOGRAM_SQL = f"""
SELECT speed_class, bin * width AS bin_start_kmh, (bin + 1) * width AS bin_end_kmh,
    count(*) AS pings
FROM (SELECT if(speed_kmh <= 150, 'normal', 'anomalous') AS speed_class,
    if(speed_kmh <= 150, 5, 10) AS width, floor(speed_kmh / width)::BIGINT AS bin
    FROM {sql.RECENT_PINGS})
GROUP BY ALL
"""


def speed_anomaly_rate(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_DAY
) -> DataFrame:
    """Compute the percentage of pings with an anomalous speed and classify its severity."""
    return panels.speed_anomaly_rate(scope.select(Tables(spark, data_dir).pings))


SPEED_ANOMALY_RATE_SQL = f"""
SELECT count(*) AS total_pings, count(*) FILTER (speed_kmh > 150) AS anomalous_pings,
    100 * anomalous_pings / greatest(total_pings, 1) AS anomalous_pct,
    CASE WHEN 100 * anomalous_pings > 3 * total_pings THEN 'high'
        WHEN 100 * anomalous_pings > total_pings THEN 'raised' ELSE 'normal' END AS severity
FROM {sql.RECENT_PINGS}
"""


def recent_offline_mid_delivery(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_DAY
) -> DataFrame:
    """Return the 20 latest pings from couriers who are offline with an assigned order."""
    return panels.recent_offline_mid_delivery(
        scope.select(Tables(spark, data_dir).pings)
    )


RECENT_OFFLINE_MID_DELIVERY_SQL = f"""
SELECT row_number() OVER (ORDER BY event_time DESC, event_id, ingestion_time)::INT AS position,
    event_time, courier_id, order_id, zone_id, battery_pct, network_type
FROM {sql.RECENT_PINGS} WHERE courier_status = 'OFFLINE' AND order_id <> '' QUALIFY position <= 20
"""


def feed_freshness(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_DAY
) -> DataFrame:
    """Classify the order feed as live, stale or empty, overall and for each known zone."""
    tables = Tables(spark, data_dir)
    return panels.feed_freshness(scope.select(tables.orders), tables.zones, scope.as_of)


FEED_FRESHNESS_SQL = f"""
SELECT *, trunc({sql.seconds_between("newest_event_time", sql.AS_OF)} / 60)::BIGINT AS age_min,
    CASE WHEN age_min < 60 THEN 'Live' WHEN age_min >= 60 THEN 'Stale' ELSE 'No data' END AS status
FROM (
    SELECT zone_id, max(event_time) AS newest_event_time
    FROM zones LEFT JOIN {sql.RECENT_ORDERS} USING (zone_id) GROUP BY ALL
    UNION ALL SELECT 'ALL', max(event_time) FROM {sql.RECENT_ORDERS})
"""


def data_quality_panel(
    spark: SparkSession, data_dir: str, *, scope: Scope = LAST_DAY
) -> DataFrame:
    """Check each feed's all-time duplicate rate and in-scope late-arrival rate against targets."""
    tables = Tables(spark, data_dir)
    return quality.data_quality(scope.mark(tables.orders), scope.mark(tables.pings))


def _quality_sql(feed: str, relation: str) -> str:
    return f"""
SELECT '{feed}' AS feed, count(*) AS raw_rows, count(*) FILTER (is_duplicate) AS flagged_rows,
    100 * flagged_rows / nullif(raw_rows, 0) AS duplicate_pct, duplicate_pct < 1 AS duplicate_ok,
    count(*) FILTER {sql.IN_LOOKBACK} AS scoped_rows,
    count(*) FILTER ({sql.IN_LOOKBACK} AND {sql.DELAY_S} > 60) AS late_rows,
    100 * late_rows / nullif(scoped_rows, 0) AS late_pct, late_pct < 5 AS late_ok
FROM {relation}
"""


DATA_QUALITY_PANEL_SQL = "UNION ALL".join(
    [_quality_sql("orders", sql.ORDERS), _quality_sql("couriers", sql.PINGS)]
)
