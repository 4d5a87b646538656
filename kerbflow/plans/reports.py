"""Zone-level reports and leaderboards built from the windowed metrics."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import leaderboards, reports
from kerbflow.feeds import COURIERS, ORDERS
from kerbflow.plans import sql, windows
from kerbflow.plans.common import resolve_snapshot_folder
from kerbflow.session import run_concurrently
from kerbflow.sources.tables import Tables


def revenue_by_zone_platform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the revenue windows by zone and platform."""
    return reports.revenue_by_zone_platform(windows.revenue_windows(spark, data_dir))


REVENUE_BY_ZONE_PLATFORM_SQL = f"""
SELECT zone_id, platform, sum(order_count)::BIGINT AS total_orders,
    sum(round(total_revenue_eur * 100)) / 100 AS total_revenue_eur,
    avg(round(avg_order_value_eur * 100)) / 100 AS avg_order_value_eur,
    avg(round(fee_to_revenue_pct * 100)) / 100 AS avg_fee_pct,
    sum(cash_orders)::BIGINT AS total_cash_orders
FROM ({windows.REVENUE_WINDOWS_SQL}) GROUP BY ALL
"""


def revenue_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return revenue per zone, pivoted by platform."""
    return reports.revenue_by_zone(revenue_by_zone_platform(spark, data_dir))


REVENUE_ZONE_REPORT_SQL = f"""
SELECT zone_id, sum(total_orders)::BIGINT AS total_orders, sum(cents) / 100 AS total_revenue_eur,
    avg(avg_order_value_eur) AS avg_order_value_eur, avg(avg_fee_pct) AS avg_fee_pct,
    sum(if(platform = 'IOS', cents, 0)) / 100 AS ios_eur,
    sum(if(platform = 'ANDROID', cents, 0)) / 100 AS android_eur,
    sum(if(platform = 'WEB', cents, 0)) / 100 AS web_eur,
    sum(if(platform IN ('IOS', 'ANDROID', 'WEB'), 0, cents)) / 100 AS other_eur
FROM (SELECT *, round(total_revenue_eur * 100) AS cents FROM ({REVENUE_BY_ZONE_PLATFORM_SQL}))
GROUP BY ALL
"""


def cancellation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the sliding windows into cancellation rate, reasons and colour band per zone."""
    return reports.cancellation_summary(windows.cancellation_windows(spark, data_dir))


CANCELLATION_SUMMARY_SQL = f"""
SELECT *, total_cancelled - by_customer - by_restaurant AS by_other,
    coalesce({sql.rounded_ratio("100 * total_cancelled", "total_placed", 2)}, 0) AS cancellation_rate_pct,
    CASE WHEN cancellation_rate_pct > 15 THEN 'red' WHEN cancellation_rate_pct > 8 THEN 'amber'
        ELSE 'green' END AS band
FROM (
    SELECT zone_id, sum(orders_placed)::BIGINT AS total_placed,
        sum(orders_cancelled)::BIGINT AS total_cancelled,
        sum(cancelled_by_customer)::BIGINT AS by_customer,
        sum(cancelled_restaurant)::BIGINT AS by_restaurant
    FROM ({windows.CANCELLATION_WINDOWS_SQL}) GROUP BY ALL)
"""


def delivery_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise delivery times, rating, late delivery rate and colour band per zone."""
    return reports.delivery_summary(windows.delivery_windows(spark, data_dir))


DELIVERY_SUMMARY_SQL = f"""
SELECT *, {sql.rounded_ratio_half_even("100 * total_late", "total_delivered", 1)} AS late_rate_pct,
    CASE WHEN late_rate_pct > 20 THEN 'red' WHEN late_rate_pct > 10 THEN 'amber'
        ELSE 'green' END AS band
FROM (
    SELECT zone_id, sum(delivered_orders)::BIGINT AS total_delivered,
        coalesce({sql.mean_of_rounded("avg_delivery_min", 2)}, 0) AS avg_delivery_min,
        coalesce({sql.mean_of_rounded("avg_prep_min", 2)}, 0) AS avg_prep_min,
        coalesce({sql.mean_of_rounded("avg_customer_rating", 2)}, 0) AS avg_rating,
        sum(late_deliveries)::BIGINT AS total_late
    FROM ({windows.DELIVERY_WINDOWS_SQL}) GROUP BY ALL)
"""


def fleet_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate status, alert, speed and battery metrics by zone and vehicle type."""
    return reports.fleet_summary(windows.fleet_windows(spark, data_dir))


FLEET_SUMMARY_SQL = f"""
SELECT zone_id, vehicle_type, sum(unique_couriers)::BIGINT AS unique_couriers,
    sum(pings_idle)::BIGINT AS idle, sum(pings_delivering)::BIGINT AS delivering,
    sum(pings_on_pickup)::BIGINT AS on_pickup, sum(pings_offline)::BIGINT AS offline,
    sum(low_battery_pings)::BIGINT AS low_battery, sum(no_signal_pings)::BIGINT AS no_signal,
    {sql.mean_of_rounded("avg_speed_kmh", 1)} AS avg_speed,
    {sql.mean_of_rounded("avg_battery_pct", 1)} AS avg_battery
FROM ({windows.FLEET_WINDOWS_SQL}) GROUP BY ALL
"""


def fleet_zone_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return ping totals per zone, with speed and battery pivoted by vehicle type for heat maps."""
    return reports.fleet_by_zone(fleet_summary(spark, data_dir))


FLEET_ZONE_REPORT_SQL = f"""
SELECT zone_id, sum(idle)::BIGINT AS idle, sum(delivering)::BIGINT AS delivering,
    sum(on_pickup)::BIGINT AS on_pickup, sum(offline)::BIGINT AS offline,
    sum(low_battery)::BIGINT AS low_battery, sum(no_signal)::BIGINT AS no_signal,
    max(avg_speed) FILTER (vehicle_type = 'BICYCLE') AS speed_bicycle,
    max(avg_speed) FILTER (vehicle_type = 'CAR') AS speed_car,
    max(avg_speed) FILTER (vehicle_type = 'MOTORCYCLE') AS speed_motorcycle,
    max(avg_speed) FILTER (vehicle_type = 'SCOOTER') AS speed_scooter,
    max(avg_battery) FILTER (vehicle_type = 'BICYCLE') AS battery_bicycle,
    max(avg_battery) FILTER (vehicle_type = 'CAR') AS battery_car,
    max(avg_battery) FILTER (vehicle_type = 'MOTORCYCLE') AS battery_motorcycle,
    max(avg_battery) FILTER (vehicle_type = 'SCOOTER') AS battery_scooter
FROM ({FLEET_SUMMARY_SQL}) GROUP BY ALL
"""


def demand_supply_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each zone as healthy, stressed or overloaded by its demand/supply ratio."""
    return reports.demand_supply_health(
        windows.demand_windows(spark, data_dir), windows.supply_windows(spark, data_dir)
    )


DEMAND_SUPPLY_HEALTH_SQL = f"""
WITH demand AS (
    SELECT zone_id, sum(orders_waiting) AS d, count(*) AS dn
    FROM ({windows.DEMAND_WINDOWS_SQL}) GROUP BY ALL),
supply AS (
    SELECT zone_id, sum(couriers_available) AS s, count(*) AS sn
    FROM ({windows.SUPPLY_WINDOWS_SQL}) GROUP BY ALL)
SELECT zone_id, coalesce(d / dn, 0) AS avg_orders_waiting,
    coalesce(s / sn, 0) AS avg_couriers_available,
    coalesce({sql.rounded_ratio_half_even("d * coalesce(sn, 1)", "dn * coalesce(s, 1)", 2)}, 0)
        AS demand_supply_ratio,
    CASE WHEN demand_supply_ratio > 2 THEN 'OVERLOADED' WHEN demand_supply_ratio > 1 THEN 'STRESSED'
        ELSE 'HEALTHY' END AS status
FROM demand FULL JOIN supply USING (zone_id)
"""


def delivery_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag 5-minute windows where a zone's mean delivery time rises by more than 50%."""
    return reports.delivery_spikes(windows.delivery_time_series(spark, data_dir))


DELIVERY_SPIKES_SQL = f"""
SELECT * EXCLUDE (latest, earlier), coalesce(earlier / 100, 0) AS prev_avg,
    coalesce({sql.rounded_ratio("100 * (latest - earlier)", "earlier", 1)}, 0) AS pct_change,
    coalesce(2 * latest > 3 * earlier, false) AS is_anomaly
FROM (
    SELECT *, round(avg_delivery_min * 100)::BIGINT AS latest,
        lag(latest) OVER (PARTITION BY zone_id ORDER BY window_start) AS earlier
    FROM ({windows.DELIVERY_TIME_SERIES_SQL}))
"""


def zone_spike_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each zone's delivery time spike count and its latest window's percentage change."""
    return reports.spike_report(delivery_spikes(spark, data_dir))


ZONE_SPIKE_REPORT_SQL = f"""
SELECT zone_id, count(*) FILTER (is_anomaly) OVER (PARTITION BY zone_id) AS anomaly_count,
    count(*) FILTER (is_anomaly) OVER () AS total_anomalies,
    window_start AS latest_window_start, pct_change AS latest_pct_change,
    CASE WHEN is_anomaly THEN 'red' WHEN pct_change > 0 THEN 'amber' ELSE 'green' END AS band
FROM ({DELIVERY_SPIKES_SQL})
QUALIFY row_number() OVER (PARTITION BY zone_id ORDER BY window_start DESC) = 1
"""

_LEADERBOARD_SOURCES = {
    "revenue": (windows.REVENUE_WINDOWS_SQL, "platform"),
    "cancellation": (windows.CANCELLATION_WINDOWS_SQL, "NULL"),
    "delivery": (windows.DELIVERY_WINDOWS_SQL, "NULL"),
    "fleet": (windows.FLEET_WINDOWS_SQL, "vehicle_type"),
}


def _leaderboard_sql(board: str, metric_col: str, order_by: str, size: int = 10) -> str:
    source_sql, segment_expr = _LEADERBOARD_SOURCES[board]
    return f"""
SELECT '{board}' AS board,
    row_number() OVER (ORDER BY {order_by}, zone_id, segment)::INT AS position, *
FROM (SELECT window_start, zone_id, {segment_expr}::VARCHAR AS segment, {metric_col}::DOUBLE AS metric
    FROM ({source_sql}))
QUALIFY position <= {size}
"""


def window_leaderboards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the latest revenue, cancellation, delivery and fleet windows for the live overview."""
    tables = Tables(spark, data_dir)
    window_dfs = leaderboards.build_board_windows(tables.orders, tables.pings)
    return leaderboards.rank_boards(window_dfs, leaderboards.LIVE_BOARDS)


WINDOW_LEADERBOARDS_SQL = "UNION ALL".join(
    [
        _leaderboard_sql(
            "revenue", "total_revenue_eur", "window_start DESC, metric DESC"
        ),
        _leaderboard_sql(
            "cancellation", "cancellation_rate_pct", "window_start DESC, metric DESC"
        ),
        _leaderboard_sql(
            "delivery", "avg_delivery_min", "window_start DESC, metric DESC"
        ),
        _leaderboard_sql("fleet", "pings_idle", "window_start DESC", size=20),
    ]
)


def top_landed_windows(
    spark: SparkSession, data_dir: str, *, out: str | None = None
) -> DataFrame:
    """Write the windowed metrics, then rank the latest and worst-performing stored windows."""
    tables = Tables(spark, data_dir)
    folder = resolve_snapshot_folder(
        tables, out, "windows", ORDERS.table, COURIERS.table
    )
    window_dfs = leaderboards.build_board_windows(tables.orders, tables.pings)
    write_actions = [
        partial((folder / board).store, df) for board, df in window_dfs.items()
    ]
    stored_dfs = dict(zip(window_dfs, run_concurrently(spark, write_actions)))
    return leaderboards.rank_boards(stored_dfs, leaderboards.HISTORY_BOARDS)


TOP_LANDED_WINDOWS_SQL = "UNION ALL".join(
    [
        _leaderboard_sql("revenue", "total_revenue_eur", "window_start DESC"),
        _leaderboard_sql(
            "cancellation", "cancellation_rate_pct", "metric DESC, window_start DESC"
        ),
        _leaderboard_sql(
            "delivery", "avg_delivery_min", "metric DESC, window_start DESC"
        ),
        _leaderboard_sql("fleet", "total_pings", "window_start DESC"),
    ]
)
