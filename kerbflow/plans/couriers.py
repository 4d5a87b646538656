"""Courier activity, device health and location analytics based on the position feed."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import geography, sessions, telemetry, trips
from kerbflow.operators.cleaning import deduplicate_events
from kerbflow.plans import sql
from kerbflow.sources.tables import Tables

_GPS_FIXES = f"(SELECT * FROM {sql.DISTINCT_PINGS} WHERE {sql.HAS_FIX})"
_HOP_KM = sql.haversine_km(
    "lag(latitude) OVER w", "lag(longitude) OVER w", "latitude", "longitude"
)
_HOP_S = sql.seconds_between("lag(event_time) OVER w", "event_time")


def courier_utilisation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each courier's ratio of delivering pings to idle pings."""
    return telemetry.compute_courier_utilisation(
        deduplicate_events(Tables(spark, data_dir).pings)
    )


COURIER_UTILISATION_SQL = f"""
SELECT courier_id, count(*) AS total_pings,
    count(*) FILTER (courier_status = 'ONLINE_DELIVERING') AS delivering_pings,
    count(*) FILTER (courier_status = 'ONLINE_PICKUP') AS pickup_pings,
    count(*) FILTER (courier_status = 'ONLINE_IDLE') AS idle_pings,
    count(*) FILTER (courier_status = 'OFFLINE') AS offline_pings,
    delivering_pings / nullif(idle_pings, 0) AS utilisation_ratio
FROM {sql.DISTINCT_PINGS} GROUP BY courier_id
"""


def courier_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each courier's historical pings into activity sessions."""
    return sessions.courier_sessions(deduplicate_events(Tables(spark, data_dir).pings))


COURIER_SESSIONS_SQL = f"""
WITH online AS (
    SELECT *, {_HOP_S} > 30 AS after_pause
    FROM {sql.DISTINCT_PINGS} WHERE courier_status <> 'OFFLINE' WINDOW w AS {sql.COURIER_WINDOW_SPEC})
SELECT courier_id, min(event_time) AS session_start, max(event_time) AS session_end,
    count(*) AS pings, count(*) FILTER (courier_status = 'ONLINE_DELIVERING') AS delivering_pings
FROM (SELECT *, count(*) FILTER (after_pause) OVER {sql.COURIER_WINDOW_SPEC} AS pauses FROM online)
GROUP BY courier_id, pauses
"""


def gps_jump_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect faulty or spoofed positions from implausible speeds between consecutive pings."""
    return telemetry.detect_gps_jumps(Tables(spark, data_dir).pings)


GPS_JUMP_DETECTION_SQL = f"""
SELECT *, 3600 * distance_km / elapsed_s AS implied_kmh
FROM (
    SELECT event_id, lag(event_id) OVER w AS previous_event_id, courier_id, event_time,
        {_HOP_KM} AS distance_km, {_HOP_S} AS elapsed_s
    FROM {_GPS_FIXES} WINDOW w AS {sql.COURIER_WINDOW_SPEC})
WHERE elapsed_s > 0 AND implied_kmh > 200
"""


def mid_delivery_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect outages that interrupt a delivery, even if the offline pings have no order ID."""
    return telemetry.mid_delivery_outages(Tables(spark, data_dir).pings)


MID_DELIVERY_OUTAGES_SQL = f"""
WITH track AS (
    SELECT *, count(*) FILTER (courier_status <> 'OFFLINE') OVER {sql.COURIER_WINDOW_SPEC} AS online_so_far
    FROM {sql.DISTINCT_PINGS}),
runs AS (
    SELECT courier_id, online_so_far, min(event_time) AS outage_start, count(*) AS offline_pings,
        first(event_id ORDER BY event_time, event_id) AS first_event_id
    FROM track WHERE courier_status = 'OFFLINE' GROUP BY ALL)
SELECT first_event_id, a.courier_id, a.order_id, a.zone_id, outage_start, b.event_time AS back_at,
    {sql.seconds_between("outage_start", "b.event_time")} AS outage_s, offline_pings, a.battery_pct,
    a.network_type
FROM runs r
JOIN track a ON a.courier_id = r.courier_id AND a.online_so_far = r.online_so_far
    AND a.courier_status = 'ONLINE_DELIVERING'
LEFT JOIN track b ON b.courier_id = r.courier_id AND b.online_so_far = r.online_so_far + 1
    AND b.courier_status <> 'OFFLINE'
"""


def device_health_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late pings, gaps and outages by network type and low-battery status."""
    return telemetry.compute_device_health(Tables(spark, data_dir).pings)


DEVICE_HEALTH_IMPACT_SQL = f"""
SELECT network_type, battery_pct < 15 AS low_battery, count(*) AS pings,
    count(*) FILTER ({sql.DELAY_S} > 60) AS late_pings,
    count(*) FILTER (next_time > event_time + INTERVAL 30 SECOND) AS gap_pings,
    count(*) FILTER (courier_status = 'ONLINE_DELIVERING' AND next_status = 'OFFLINE')
        AS went_offline_pings
FROM (
    SELECT *, lead(event_time) OVER w AS next_time, lead(courier_status) OVER w AS next_status
    FROM {sql.DISTINCT_PINGS} WINDOW w AS {sql.COURIER_WINDOW_SPEC})
GROUP BY ALL
"""


def order_ping_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join order assignments to historical pings in batch, avoiding the cost of streaming state."""
    tables = Tables(spark, data_dir)
    assignments = trips.trackable_assignments(deduplicate_events(tables.orders))
    return trips.join_assignments_to_pings(
        assignments, trips.trackable_pings(deduplicate_events(tables.pings))
    )


ORDER_PING_JOIN_SQL = f"""
SELECT a.event_id AS assignment_event_id, p.event_id AS ping_event_id, order_id, courier_id,
    restaurant_id, a.zone_id, a.event_time AS assigned_at, p.event_time AS ping_time,
    latitude, longitude, courier_status
FROM {sql.DISTINCT_ORDERS} a JOIN {sql.DISTINCT_PINGS} p USING (order_id, courier_id)
WHERE event_type = 'COURIER_ASSIGNED' AND order_id <> '' AND courier_id <> ''
    AND p.event_time BETWEEN a.event_time AND a.event_time + INTERVAL 2 HOUR
"""


def trip_travel_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute distance, average speed excluding outliers, and tracking gaps per delivered order."""
    tables = Tables(spark, data_dir)
    return trips.trip_travel_metrics(tables.orders, tables.pings)


TRIP_TRAVEL_METRICS_SQL = f"""
WITH last_of_type AS (
    SELECT * FROM {sql.DISTINCT_ORDERS} QUALIFY 1 = row_number()
        OVER (PARTITION BY order_id, event_type ORDER BY event_time DESC, event_id DESC)),
trips AS (
    SELECT order_id AS trip, a.courier_id, a.event_time AS since,
        d.event_time + INTERVAL 60 SECOND AS until
    FROM last_of_type a JOIN last_of_type d USING (order_id)
    WHERE a.event_type = 'COURIER_ASSIGNED' AND d.event_type = 'ORDER_DELIVERED'),
hops AS (
    SELECT *, {_HOP_KM} AS km, {_HOP_S} AS gap
    FROM trips JOIN {_GPS_FIXES} USING (courier_id) WHERE event_time BETWEEN since AND until
    WINDOW w AS (PARTITION BY trip ORDER BY event_time, event_id))
SELECT trip AS order_id, courier_id, count(*) AS pings,
    count(*) FILTER (courier_status = 'OFFLINE') AS offline_pings,
    avg(speed_kmh) FILTER (speed_kmh <= 120) AS avg_speed_kmh,
    coalesce(sum(km) FILTER (gap > 0 AND 3600 * km / gap <= 120), 0) AS distance_km,
    max(gap) AS longest_gap_s
FROM hops GROUP BY trip, courier_id
"""


def distinct_courier_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct courier counts by hour, day and overall, per zone and across zones."""
    return telemetry.distinct_courier_rollup(Tables(spark, data_dir).pings)


def nearest_zone_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ping's nearest zone by coordinates and compare it with the reported zone."""
    tables = Tables(spark, data_dir)
    return geography.find_nearest_zones(deduplicate_events(tables.pings), tables.zones)


NEAREST_ZONE_LOOKUP_SQL = f"""
SELECT event_id, courier_id, zone_id, nearest.zone AS nearest_zone_id, nearest.km AS distance_km,
    nearest.zone = zone_id AS zone_matches
FROM (
    SELECT *, (
        SELECT min({{'km': {sql.haversine_km("latitude", "longitude", "lat", "lon")},
            'zone': z.zone_id}})
        FROM zones z WHERE {sql.HAS_FIX}) AS nearest
    FROM {sql.DISTINCT_PINGS})
"""


def zone_centre_refit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit zone centres to observed courier positions."""
    tables = Tables(spark, data_dir)
    return geography.refit_zone_centres(deduplicate_events(tables.pings), tables.zones)


def pickup_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected regions with a high density of pickup pings, ignoring zone boundaries."""
    return geography.find_pickup_hotspots(
        deduplicate_events(Tables(spark, data_dir).pings)
    )


PICKUP_HOTSPOTS_SQL = f"""
WITH RECURSIVE visits AS (
    SELECT *, floor(latitude * 512)::BIGINT AS y, floor(longitude * 512)::BIGINT AS x
    FROM {_GPS_FIXES} WHERE courier_status = 'ONLINE_PICKUP'),
dense AS (
    SELECT y, x FROM visits GROUP BY y, x
    QUALIFY count(*) * count(*) OVER () >= 2 * sum(count(*)) OVER ()),
reachable AS (
    SELECT y AS anchor_y, x AS anchor_x, y, x FROM dense
    UNION
    SELECT anchor_y, anchor_x, d.y, d.x FROM reachable r
    JOIN dense d ON d.y BETWEEN r.y - 1 AND r.y + 1 AND d.x BETWEEN r.x - 1 AND r.x + 1),
anchored AS (
    SELECT * FROM reachable
    QUALIFY row_number() OVER (PARTITION BY y, x ORDER BY anchor_y, anchor_x) = 1)
SELECT anchor_y, anchor_x, count(DISTINCT (y, x)) AS cells, count(*) AS pings,
    count(DISTINCT courier_id) AS couriers,
    avg(latitude) AS centre_lat, avg(longitude) AS centre_lon
FROM anchored JOIN visits USING (y, x) GROUP BY ALL
"""
