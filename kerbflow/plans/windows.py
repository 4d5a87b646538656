"""Batch windowed aggregations over the landed tables, for backfills without a stream."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import windows
from kerbflow.plans import sql
from kerbflow.sources.tables import Tables


def _revenue_sql(condition: str) -> str:
    return f"""
SELECT window_start, window_end, zone_id, platform,
    count(*) AS order_count,
    sum(order_value_cents) / 100 AS total_revenue_eur,
    {sql.rounded_mean("order_value_cents", 2, per=100)} AS avg_order_value_eur,
    sum(delivery_fee_cents) / 100 AS total_delivery_fees_eur,
    {sql.rounded_ratio("100 * sum(delivery_fee_cents)", "greatest(sum(order_value_cents), 1)", 2)}
        AS fee_to_revenue_pct,
    count(*) FILTER (payment_method = 'CASH') AS cash_orders
FROM {sql.windowed(sql.UNFLAGGED_ORDERS, 5)} WHERE {condition} GROUP BY ALL
"""


def revenue_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum revenue, fees and volume over all order events per zone, platform and 5-minute window."""
    return windows.revenue_windows(Tables(spark, data_dir).orders)


REVENUE_WINDOWS_SQL = _revenue_sql("true")


def revenue_windows_of_placements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute revenue windows from ``ORDER_PLACED`` events only, to avoid double counting."""
    return windows.revenue_windows(Tables(spark, data_dir).orders, basis="placed")


REVENUE_WINDOWS_OF_PLACEMENTS_SQL = _revenue_sql("event_type = 'ORDER_PLACED'")


def _cancellation_sql(customer_reasons: str, restaurant_reasons: str) -> str:
    return f"""
SELECT *, {sql.rounded_ratio("100 * orders_cancelled", "greatest(orders_placed, 1)", 2)}
    AS cancellation_rate_pct
FROM (
    SELECT window_start, window_end, zone_id,
        count(*) FILTER (event_type = 'ORDER_PLACED') AS orders_placed,
        count(*) FILTER (event_type = 'ORDER_CANCELLED') AS orders_cancelled,
        count(*) FILTER (event_type = 'ORDER_CANCELLED'
            AND cancellation_reason IN ({customer_reasons})) AS cancelled_by_customer,
        count(*) FILTER (event_type = 'ORDER_CANCELLED'
            AND cancellation_reason IN ({restaurant_reasons})) AS cancelled_restaurant
    FROM {sql.windowed(sql.UNFLAGGED_ORDERS, 10, slide=5)}
    WHERE event_type IN ('ORDER_PLACED', 'ORDER_CANCELLED') GROUP BY ALL)
"""


def cancellation_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation rate and reasons per zone over 10-minute sliding windows."""
    return windows.cancellation_windows(Tables(spark, data_dir).orders)


CANCELLATION_WINDOWS_SQL = _cancellation_sql(
    "'CUSTOMER_REQUEST'", "'RESTAURANT_CLOSED'"
)


def cancellation_windows_all_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cancellation windows using all upstream customer and restaurant reason codes."""
    return windows.cancellation_windows(
        Tables(spark, data_dir).orders,
        customer_reasons=windows.ALL_CUSTOMER_REASONS,
        restaurant_reasons=windows.ALL_RESTAURANT_REASONS,
    )


CANCELLATION_WINDOWS_ALL_CODES_SQL = _cancellation_sql(
    "'CUSTOMER_REQUEST', 'CUSTOMER_CHANGED_MIND', 'CUSTOMER_CANCELLED'",
    "'RESTAURANT_CLOSED', 'RESTAURANT_REJECTED'",
)

VALID_DELIVERIES = f"""(SELECT * FROM {sql.UNFLAGGED_ORDERS}
    WHERE event_type = 'ORDER_DELIVERED' AND delivery_duration_seconds BETWEEN 1 AND 3599)"""


def delivery_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute delivery and prep times, rating and late deliveries per zone and 15-minute window."""
    return windows.delivery_windows(Tables(spark, data_dir).orders)


DELIVERY_WINDOWS_SQL = f"""
SELECT window_start, window_end, zone_id,
    count(*) AS delivered_orders,
    {sql.rounded_mean("delivery_duration_seconds", 2, per=60)} AS avg_delivery_min,
    {sql.rounded_mean("prep_duration_seconds", 2, per=60)} AS avg_prep_min,
    {sql.rounded_mean("customer_rating", 2)} AS avg_customer_rating,
    count(*) FILTER (actual_delivery_time > estimated_delivery_time) AS late_deliveries
FROM {sql.windowed(VALID_DELIVERIES, 15)} GROUP BY ALL
"""


def delivery_time_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean delivery time per zone and 5-minute window."""
    return windows.delivery_time_series(Tables(spark, data_dir).orders)


DELIVERY_TIME_SERIES_SQL = f"""
SELECT window_start, window_end, zone_id, count(*) AS delivered_count,
    {sql.rounded_mean("delivery_duration_seconds", 2, per=60)} AS avg_delivery_min
FROM {sql.windowed(VALID_DELIVERIES, 5)} GROUP BY ALL
"""


def fleet_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact fleet size, status and device health per zone, vehicle and 15-minute window."""
    return windows.fleet_windows(Tables(spark, data_dir).pings, exact=True)


FLEET_WINDOWS_SQL = f"""
SELECT window_start, window_end, zone_id, vehicle_type,
    count(DISTINCT courier_id) AS unique_couriers,
    count(*) AS total_pings,
    count(*) FILTER (courier_status = 'ONLINE_IDLE') AS pings_idle,
    count(*) FILTER (courier_status = 'ONLINE_DELIVERING') AS pings_delivering,
    count(*) FILTER (courier_status = 'ONLINE_PICKUP') AS pings_on_pickup,
    count(*) FILTER (courier_status = 'OFFLINE') AS pings_offline,
    count(*) FILTER (battery_pct < 15) AS low_battery_pings,
    count(*) FILTER (network_type = 'NO_SIGNAL') AS no_signal_pings,
    {sql.rounded_mean("speed_kmh::DECIMAL(24, 6) * 1000000", 2, per=1_000_000)} AS avg_speed_kmh,
    {sql.rounded_mean("battery_pct", 1)} AS avg_battery_pct
FROM {sql.windowed(sql.UNFLAGGED_PINGS, 15)} GROUP BY ALL
"""


def demand_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count placed, confirmed and preparing order events per zone and 5-minute window."""
    return windows.demand_windows(Tables(spark, data_dir).orders)


DEMAND_WINDOWS_SQL = f"""
SELECT {sql.window_start(5)} AS window_start, zone_id, count(*) AS orders_waiting
FROM {sql.UNFLAGGED_ORDERS}
WHERE event_type IN ('ORDER_PLACED', 'ORDER_CONFIRMED', 'ORDER_PREPARING') GROUP BY ALL
"""


def supply_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact distinct count of idle couriers per zone and 5-minute window."""
    return windows.supply_windows(Tables(spark, data_dir).pings, exact=True)


SUPPLY_WINDOWS_SQL = f"""
SELECT {sql.window_start(5)} AS window_start, zone_id,
    count(DISTINCT courier_id) AS couriers_available
FROM {sql.UNFLAGGED_PINGS} WHERE courier_status = 'ONLINE_IDLE' GROUP BY ALL
"""
