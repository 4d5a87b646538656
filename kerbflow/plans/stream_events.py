"""Event-level streaming jobs: deduplication, enrichment, joins, alerts and state upserts."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics.enrichment import enrich_orders
from kerbflow.analytics.state import COURIER_STATE, ORDER_STATE, StateSpec
from kerbflow.feeds import COURIERS, ORDERS, Feed
from kerbflow.operators.combine import union_feeds
from kerbflow.plans import sql
from kerbflow.plans.common import replay_tables, stream_job
from kerbflow.plans.couriers import COURIER_SESSIONS_SQL, ORDER_PING_JOIN_SQL
from kerbflow.plans.stream_windows import STREAM_ORDER_DENSITY_SQL
from kerbflow.sources.tables import Tables
from kerbflow.streaming.alerts import start_anomaly_alerts, start_sla_alerts
from kerbflow.streaming.dedupe import FirstArrivalDeduplicator
from kerbflow.streaming.job import ALLOWED_LATENESS_MIN
from kerbflow.streaming.recent import RecentRows
from kerbflow.streaming.services import (
    MONITORING_SERVICES,
    ServiceInputs,
    ServiceManager,
    verify_monitoring,
)
from kerbflow.streaming.sessions import CourierSessions
from kerbflow.streaming.tracking import start_order_tracking
from kerbflow.streaming.upsert import start_upserts


def live_recent_events(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Keep each feed's latest 20 rows in the views ``live_recent_orders`` and ``..._couriers``."""
    tables = Tables(spark, data_dir)
    with stream_job(spark, "live", out) as job:
        recent_orders = RecentRows(job, ORDERS, tables.order_stream)
        recent_pings = RecentRows(job, COURIERS, tables.ping_stream)
        job.catch_up()
    return union_feeds(recent_orders.read(), recent_pings.read()).select(
        "feed",
        "position",
        "event_id",
        "order_id",
        "courier_id",
        "zone_id",
        "event_type",
        "courier_status",
        "speed_kmh",
        "event_time",
    )


LIVE_RECENT_EVENTS_SQL = f"""
SELECT feed,
    row_number() OVER (PARTITION BY feed ORDER BY event_time DESC, event_id, ingestion_time)::INT
        AS position,
    event_id, if(feed = 'orders', order_id, NULL) AS order_id,
    if(feed = 'couriers', courier_id, NULL) AS courier_id,
    zone_id, event_type, courier_status, speed_kmh, event_time
FROM {sql.BOTH_FEEDS} QUALIFY position <= 20
"""


def stream_dedupe_pings(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Deduplicate and write the ping stream, dropping columns that differ between duplicates."""
    tables = Tables(spark, data_dir)
    payload_cols = [
        c for c in COURIERS.columns if c not in ("ingestion_time", "is_duplicate")
    ]
    with stream_job(spark, "clean", out) as job:
        deduplicator = FirstArrivalDeduplicator(
            job, "pings", tables.ping_stream, lambda df: df.select(*payload_cols)
        )
        deduplicator.start()
        job.catch_up()
    return deduplicator.read()


STREAM_DEDUPE_PINGS_SQL = f"""
SELECT * EXCLUDE (ingestion_time, is_duplicate) FROM {sql.DISTINCT_PINGS}
"""


def stream_sla_breaches(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Append one SLA alert for each delivery completed more than 10 minutes after its ETA."""
    tables = Tables(spark, data_dir)
    with stream_job(spark, "alerts", out) as job:
        alerts = start_sla_alerts(job, tables.order_stream)
        job.catch_up()
    return alerts.read()


STREAM_SLA_BREACHES_SQL = f"""
SELECT event_id, order_id, restaurant_id, courier_id, zone_id,
    epoch_ms(e.estimated_delivery_time) AS estimated_delivery_time,
    epoch_ms(e.actual_delivery_time) AS actual_delivery_time,
    (e.actual_delivery_time - e.estimated_delivery_time) / 60000 AS minutes_late
FROM {sql.DISTINCT_ORDERS} e WHERE event_type = 'ORDER_DELIVERED' AND minutes_late > 10
"""


def stream_anomalies(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Append duration, speed and offline-mid-delivery anomalies from both feeds to one sink."""
    tables = Tables(spark, data_dir)
    with stream_job(spark, "alerts", out) as job:
        anomalies = start_anomaly_alerts(job, tables.order_stream, tables.ping_stream)
        job.catch_up()
    return anomalies.read()


STREAM_ANOMALIES_SQL = f"""
SELECT feed, event_id, anomaly, order_id, courier_id, zone_id, event_time, observed_value
FROM (
    SELECT 'orders' AS feed, 'prep_duration' AS anomaly,
        prep_duration_seconds::DOUBLE AS observed_value, *
    FROM {sql.DISTINCT_ORDERS} WHERE observed_value NOT BETWEEN 0 AND 7200
    UNION ALL BY NAME
    SELECT 'orders' AS feed, 'delivery_duration' AS anomaly,
        delivery_duration_seconds::DOUBLE AS observed_value, *
    FROM {sql.DISTINCT_ORDERS} WHERE observed_value NOT BETWEEN 0 AND 7200
    UNION ALL BY NAME
    SELECT 'couriers' AS feed, 'speed' AS anomaly, speed_kmh AS observed_value, *
    FROM {sql.DISTINCT_PINGS} WHERE speed_kmh > 200
    UNION ALL BY NAME
    SELECT 'couriers' AS feed, 'offline_mid_delivery' AS anomaly, *
    FROM {sql.DISTINCT_PINGS} WHERE courier_status = 'OFFLINE' AND order_id <> '')
"""


def stream_enrich_orders(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Enrich the order stream with the zone, restaurant and courier dimensions."""
    tables = Tables(spark, data_dir)
    dimension_dfs = (tables.zones, tables.restaurants, tables.couriers)
    enriched_stream = enrich_orders(
        tables.order_stream, *dimension_dfs, profile=tables.orders
    )
    with stream_job(spark, "enriched", out) as job:
        read_output = job.append(enriched_stream, "orders")
        job.catch_up()
    return read_output()


STREAM_ENRICH_ORDERS_SQL = f"""
SELECT event_id, order_id, event_type, event_time, e.zone_id, e.restaurant_id, e.courier_id,
    z.lat AS zone_lat, z.lon AS zone_lon, z.weight AS zone_weight,
    r.zone_id AS restaurant_zone_id, r.lat AS restaurant_lat, r.lon AS restaurant_lon,
    c.zone_id AS courier_zone_id, c.vehicle AS courier_vehicle
FROM {sql.ORDERS} e
LEFT JOIN zones z ON z.zone_id = e.zone_id
LEFT JOIN restaurants r ON r.restaurant_id = e.restaurant_id
LEFT JOIN couriers c ON c.courier_id = e.courier_id
"""


def run_monitoring_services(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Run the enrichment, order density and both alert streams together; aggregate by zone."""
    tables = Tables(spark, data_dir)
    inputs = ServiceInputs(
        tables.order_stream, tables.ping_stream, tables.orders, tables
    )
    with stream_job(spark, "monitoring", out) as job:
        services = ServiceManager(job, inputs).start(*MONITORING_SERVICES)
        job.catch_up()
    return verify_monitoring(services, tables.pings)


RUN_MONITORING_SERVICES_SQL = f"""
SELECT zone_id, count(matched) AS enriched_rows, count(*) FILTER (matched) AS matched_rows,
    count(orders_placed) AS density_windows, coalesce(max(orders_placed), 0) AS peak_density,
    count(minutes_late) AS sla_alerts, count(anomaly) AS anomalies
FROM (
    SELECT zone_id, coalesce(zone_id IN (SELECT zone_id FROM zones)
        AND restaurant_id IN (SELECT restaurant_id FROM restaurants)
        AND courier_id IN (SELECT courier_id FROM couriers), false) AS matched FROM order_events
    UNION ALL BY NAME SELECT zone_id FROM courier_pings
    UNION ALL BY NAME SELECT zone_id, orders_placed FROM ({STREAM_ORDER_DENSITY_SQL})
    UNION ALL BY NAME SELECT zone_id, minutes_late FROM ({STREAM_SLA_BREACHES_SQL})
    UNION ALL BY NAME SELECT zone_id, anomaly FROM ({STREAM_ANOMALIES_SQL}))
GROUP BY zone_id
"""


def stream_courier_sessions(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    lateness_min: int = ALLOWED_LATENESS_MIN,
) -> DataFrame:
    """Sessionise the ping stream by courier and return both closed and open sessions."""
    tables = Tables(spark, data_dir)
    with stream_job(spark, "activity", out, lateness_min=lateness_min) as job:
        sessions = CourierSessions(job, tables.ping_stream)
        job.catch_up()
    return sessions.all()


STREAM_COURIER_SESSIONS_SQL = COURIER_SESSIONS_SQL


def stream_order_ping_join(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    lateness_min: int = ALLOWED_LATENESS_MIN,
) -> DataFrame:
    """Track each assigned order with a stream-stream join to its courier's pings."""
    tables = Tables(spark, data_dir)
    with stream_job(spark, "tracking", out, lateness_min=lateness_min) as job:
        read_output = start_order_tracking(job, tables.order_stream, tables.ping_stream)
        job.catch_up()
    return read_output()


STREAM_ORDER_PING_JOIN_SQL = ORDER_PING_JOIN_SQL


def _replay_into_state(
    tables: Tables, feed: Feed, state_spec: StateSpec, out: str | None, batches: int
) -> DataFrame:
    job = stream_job(tables.spark, "state", out, live=True)
    (replay,) = replay_tables(job, tables, feed.table, batches=batches)
    with job:
        state_table = start_upserts(job, feed.name, replay.stream, state_spec)
        job.play(replay)
    return state_table.read()


def upsert_order_state(
    spark: SparkSession, data_dir: str, *, out: str | None = None, batches: int = 3
) -> DataFrame:
    """Replay order events in arrival order, upserting each micro-batch into the state table."""
    return _replay_into_state(
        Tables(spark, data_dir), ORDERS, ORDER_STATE, out, batches
    )


UPSERT_ORDER_STATE_SQL = f"""
SELECT order_id, event_type AS current_state, event_time AS state_time, event_id, zone_id,
    courier_id, order_value_cents, min(event_time) OVER (PARTITION BY order_id) AS first_event_time,
    max(step) OVER (PARTITION BY order_id) >= 6 AS is_closed
FROM (SELECT *, {sql.LIFECYCLE_STEP} AS step FROM {sql.ORDERS} WHERE step > 0)
QUALIFY 1 = row_number() OVER (
    PARTITION BY order_id ORDER BY event_time DESC, step DESC, event_id DESC, ingestion_time DESC)
"""


def upsert_courier_state(
    spark: SparkSession, data_dir: str, *, out: str | None = None, batches: int = 3
) -> DataFrame:
    """Replay courier pings in arrival order, upserting each micro-batch into the state table."""
    return _replay_into_state(
        Tables(spark, data_dir), COURIERS, COURIER_STATE, out, batches
    )


UPSERT_COURIER_STATE_SQL = f"""
SELECT courier_id, min(event_time) OVER (PARTITION BY courier_id) AS first_seen,
    event_time AS last_seen, event_id, order_id, zone_id, latitude, longitude, courier_status,
    vehicle_type, battery_pct, network_type
FROM {sql.PINGS} QUALIFY 1 = row_number() OVER (
    PARTITION BY courier_id ORDER BY event_time DESC, event_id DESC, ingestion_time DESC)
"""
