"""Streaming windowed aggregations. Results include open windows unless stated otherwise."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.feeds import COURIERS, ORDERS
from kerbflow.plans import sql
from kerbflow.plans import windows as on_tables
from kerbflow.plans.common import replay_tables, stream_job
from kerbflow.sources.tables import Tables
from kerbflow.streaming import analytics, monitors
from kerbflow.streaming.job import ALLOWED_LATENESS_MIN


def _run_window_stream(
    metric: analytics.Metric, tables: Tables, out: str | None
) -> DataFrame:
    with stream_job(tables.spark, "windows", out) as job:
        output = metric.output(
            job, tables.stream(metric.feed.table)
        ).store_and_publish()
        job.catch_up()
    return output.latest()


def stream_revenue_windows(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Stream revenue, fees and order volume per zone, platform and 5-minute window."""
    return _run_window_stream(analytics.REVENUE, Tables(spark, data_dir), out)


STREAM_REVENUE_WINDOWS_SQL = on_tables.REVENUE_WINDOWS_SQL


def stream_cancellation_windows(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Stream cancellation rate and reasons per zone over 10-minute sliding windows."""
    return _run_window_stream(analytics.CANCELLATION, Tables(spark, data_dir), out)


STREAM_CANCELLATION_WINDOWS_SQL = on_tables.CANCELLATION_WINDOWS_SQL


def stream_delivery_windows(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Stream delivery time, prep time, rating and late deliveries per zone and 15-minute window."""
    return _run_window_stream(analytics.DELIVERY, Tables(spark, data_dir), out)


STREAM_DELIVERY_WINDOWS_SQL = on_tables.DELIVERY_WINDOWS_SQL


def stream_fleet_windows(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Stream fleet size, status counts and device health per zone, vehicle and 15-minute window."""
    return _run_window_stream(analytics.FLEET, Tables(spark, data_dir), out)


def stream_demand_windows(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Stream the count of placed, confirmed and preparing events per zone and 5-minute window."""
    return _run_window_stream(analytics.DEMAND, Tables(spark, data_dir), out)


STREAM_DEMAND_WINDOWS_SQL = on_tables.DEMAND_WINDOWS_SQL


def stream_supply_windows(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Stream the approximate distinct count of idle couriers per zone and 5-minute window."""
    return _run_window_stream(analytics.SUPPLY, Tables(spark, data_dir), out)


def stream_delivery_time_series(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write mean delivery time for closed 5-minute windows, as input to spike detection."""
    tables = Tables(spark, data_dir)
    with stream_job(spark, "windows", out) as job:
        output = analytics.DELIVERY_SERIES.output(
            job, tables.order_stream
        ).store_closed()
        job.catch_up()
    return output.closed()


STREAM_DELIVERY_TIME_SERIES_SQL = f"""
SELECT * FROM ({on_tables.DELIVERY_TIME_SERIES_SQL})
WHERE window_end <= (SELECT max(event_time) FROM {on_tables.VALID_DELIVERIES}) - INTERVAL 5 MINUTE
"""


def stream_demand_supply_windows(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Combine the order and ping streams into a live health status per zone and 5-minute window."""
    tables = Tables(spark, data_dir)
    with stream_job(spark, "windows", out) as job:
        output = monitors.start_zone_health(
            job, tables.order_stream, tables.ping_stream
        )
        job.catch_up()
    return output.latest()


STREAM_DEMAND_SUPPLY_WINDOWS_SQL = f"""
SELECT *, orders_waiting / greatest(couriers_available, 1) AS demand_supply_ratio,
    CASE WHEN demand_supply_ratio > 2 THEN 'OVERLOADED' WHEN demand_supply_ratio > 1 THEN 'STRESSED'
        ELSE 'HEALTHY' END AS status
FROM (
    SELECT window_start, zone_id, coalesce(orders_waiting, 0) AS orders_waiting,
        coalesce(couriers_available, 0) AS couriers_available
    FROM ({on_tables.DEMAND_WINDOWS_SQL})
    FULL JOIN ({on_tables.SUPPLY_WINDOWS_SQL}) USING (window_start, zone_id))
"""


def stream_placed_revenue_windows(
    spark: SparkSession,
    data_dir: str,
    *,
    out: str | None = None,
    lateness_min: int = ALLOWED_LATENESS_MIN,
) -> DataFrame:
    """Stream order volume and revenue per zone from deduplicated ``ORDER_PLACED`` events."""
    tables = Tables(spark, data_dir)
    with stream_job(spark, "windows", out, lateness_min=lateness_min) as job:
        output = monitors.start_placed_revenue(job, tables.order_stream)
        job.catch_up()
    return output.latest()


STREAM_PLACED_REVENUE_WINDOWS_SQL = f"""
SELECT window_start, window_end, zone_id, count(*) AS orders_placed,
    sum(order_value_cents)::BIGINT AS revenue_cents,
    sum(delivery_fee_cents)::BIGINT AS delivery_fees_cents
FROM {sql.windowed(sql.DISTINCT_ORDERS, 5)} WHERE event_type = 'ORDER_PLACED' GROUP BY ALL
"""


def stream_order_density(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Stream 15-minute sliding counts of new orders per zone, with coordinates for a heat map."""
    tables = Tables(spark, data_dir)
    with stream_job(spark, "windows", out) as job:
        output = monitors.start_order_density(job, tables.order_stream, tables.zones)
        job.catch_up()
    return output.latest()


STREAM_ORDER_DENSITY_SQL = f"""
SELECT window_start, window_end, zone_id, count(*) AS orders_placed,
    lat AS zone_lat, lon AS zone_lon
FROM {sql.windowed(sql.UNFLAGGED_ORDERS, 15, slide=5)} LEFT JOIN zones USING (zone_id)
WHERE event_type = 'ORDER_PLACED' GROUP BY ALL
"""


def stream_utilisation_windows(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Stream courier utilisation (delivering-to-idle ping ratio) per zone and 15-minute window."""
    tables = Tables(spark, data_dir)
    with stream_job(spark, "windows", out) as job:
        output = monitors.start_utilisation(job, tables.ping_stream)
        job.catch_up()
    return output.latest()


STREAM_UTILISATION_WINDOWS_SQL = f"""
SELECT window_start, window_end, zone_id,
    count(*) FILTER (courier_status = 'ONLINE_DELIVERING') AS delivering_pings,
    count(*) FILTER (courier_status = 'ONLINE_IDLE') AS idle_pings,
    delivering_pings / nullif(idle_pings, 0) AS utilisation_ratio,
    avg(CASE courier_status WHEN 'ONLINE_IDLE' THEN 0 WHEN 'ONLINE_PICKUP' THEN 100
        WHEN 'ONLINE_DELIVERING' THEN 100 END) AS busy_pct
FROM {sql.windowed(sql.UNFLAGGED_PINGS, 15)} GROUP BY window_start, window_end, zone_id
"""


def stream_delay_percentiles(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Stream approximate ingestion delay percentiles for both feeds per 15-minute window."""
    tables = Tables(spark, data_dir)
    with stream_job(spark, "windows", out) as job:
        output = monitors.start_delays(job, tables.order_stream, tables.ping_stream)
        job.catch_up()
    return output.latest()


def replay_revenue_with_late_cutoff(
    spark: SparkSession, data_dir: str, *, out: str | None = None, batches: int = 3
) -> DataFrame:
    """Replay order events in arrival order and return the closed revenue windows.

    Late rows that arrive after their window has closed are dropped. The query is stopped halfway
    and resumed to simulate a deployment.
    """
    tables = Tables(spark, data_dir)
    job = stream_job(spark, "replay", out, live=True)
    (replay,) = replay_tables(job, tables, ORDERS.table, batches=batches)
    output = analytics.REVENUE.output(job, replay.stream)
    for batch_limit in (batches // 2, None):
        with job:
            output.store_closed()
            job.play(replay, batches=batch_limit)
    return output.closed().select(
        "window_start",
        "window_end",
        "zone_id",
        "platform",
        "order_count",
        "total_revenue_eur",
    )


def live_window_change_feed(
    spark: SparkSession, data_dir: str, *, out: str | None = None, batches: int = 2
) -> DataFrame:
    """Replay both feeds in arrival order and return every published window revision."""
    tables = Tables(spark, data_dir)
    with stream_job(spark, "changes", out, live=True) as job:
        order_replay, ping_replay = replay_tables(
            job, tables, ORDERS.table, COURIERS.table, batches=batches
        )
        streams = {ORDERS: order_replay.stream, COURIERS: ping_replay.stream}
        outputs = {
            metric: metric.output(job, streams[metric.feed]).publish_revisions()
            for metric in analytics.METRICS
            if metric is not analytics.DELIVERY_SERIES
        }
        job.play(order_replay, ping_replay)
    return analytics.build_change_feed(outputs)
