"""Data quality audits of the ingested feeds: contract violations, duplicates and late data."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import join_keys, quality
from kerbflow.analytics.validation import validate_feeds
from kerbflow.feeds import COURIERS, ORDERS
from kerbflow.operators.cleaning import (
    deduplicate_events,
    deduplicate_events_with_counts,
)
from kerbflow.plans import sql
from kerbflow.sources.tables import Tables


def validate_feed_contract(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both feeds' schemas and count the rows that violate each data contract rule."""
    tables = Tables(spark, data_dir)
    orders = tables.read_as_stored(ORDERS.table)
    pings = tables.read_as_stored(COURIERS.table)
    return validate_feeds(orders, pings, tables.zones)


VALIDATE_FEED_CONTRACT_SQL = """
WITH order_counts AS (
    SELECT count(*) AS checked_rows,
        count(*) FILTER (payment_method NOT IN
            ('CREDIT_CARD', 'DEBIT_CARD', 'DIGITAL_WALLET', 'CASH')) AS payment_method,
        count(*) FILTER (platform NOT IN ('IOS', 'ANDROID', 'WEB')) AS platform,
        count(*) FILTER (customer_rating NOT BETWEEN 1 AND 5) AS customer_rating,
        count(*) FILTER (prep_duration_seconds NOT BETWEEN 0 AND 7200) AS prep_duration_seconds,
        count(*) FILTER (delivery_duration_seconds NOT BETWEEN 0 AND 7200)
            AS delivery_duration_seconds,
        count(courier_id) FILTER (event_type IN
            ('ORDER_PLACED', 'ORDER_CONFIRMED', 'ORDER_PREPARING')) AS early_courier,
        count(*) FILTER (event_type = 'ORDER_DELIVERED' AND actual_delivery_time IS NULL)
            AS missing_actual_time,
        count(*) FILTER (event_type = 'ORDER_CANCELLED' AND cancellation_reason IS NULL)
            AS missing_reason,
        count(*) FILTER (zone_id NOT IN (SELECT zone_id FROM zones)) AS unknown_zone
    FROM order_events),
ping_counts AS (
    SELECT count(*) AS checked_rows,
        count(*) FILTER (speed_kmh NOT BETWEEN 0 AND 200) AS speed_kmh,
        count(*) FILTER (heading_degrees NOT BETWEEN 0 AND 360) AS heading_degrees,
        count(*) FILTER (battery_pct NOT BETWEEN 5 AND 100) AS battery_pct,
        count(order_id) FILTER (courier_status IN ('ONLINE_IDLE', 'OFFLINE'))
            AS order_while_inactive,
        count(*) FILTER (zone_id NOT IN (SELECT zone_id FROM zones)) AS unknown_zone
    FROM courier_pings)
SELECT 'orders' AS feed, rule, checked_rows, failed_rows
FROM (UNPIVOT order_counts ON COLUMNS(* EXCLUDE checked_rows) INTO NAME rule VALUE failed_rows)
UNION ALL
SELECT 'couriers', rule, checked_rows, failed_rows
FROM (UNPIVOT ping_counts ON COLUMNS(* EXCLUDE checked_rows) INTO NAME rule VALUE failed_rows)
"""


def edge_case_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count flagged duplicates, late arrivals and cancellations in the raw order feed."""
    return quality.count_edge_cases(Tables(spark, data_dir).orders)


EDGE_CASE_COUNTS_SQL = f"""
SELECT count(*) AS total_events, count(*) FILTER (is_duplicate) AS duplicates,
    count(*) FILTER ({sql.DELAY_S} > 60) AS late_arrivals,
    count(*) FILTER (event_type = 'ORDER_CANCELLED') AS cancellations
FROM order_events
"""


def dedupe_order_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate order events and count the copies received of each."""
    return deduplicate_events_with_counts(
        Tables(spark, data_dir).orders.select(*ORDERS.columns)
    )


DEDUPE_ORDER_EVENTS_SQL = f"""
SELECT * FROM {sql.DISTINCT_ORDERS}
JOIN (SELECT event_id, count(*) AS copies FROM order_events GROUP BY ALL) USING (event_id)
"""


def duplicate_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the events lost and duplicates missed when filtering on ``is_duplicate``."""
    tables = Tables(spark, data_dir)
    return quality.audit_duplicate_flags(tables.orders, tables.pings)


DUPLICATE_FLAG_AUDIT_SQL = f"""
SELECT feed, zone_id, count(*) AS raw_rows, count(DISTINCT event_id) AS distinct_events,
    count(*) FILTER (NOT is_duplicate) AS unflagged_rows,
    distinct_events - count(DISTINCT event_id) FILTER (NOT is_duplicate) AS lost_events,
    unflagged_rows - count(DISTINCT event_id) FILTER (NOT is_duplicate) AS surplus_rows
FROM {sql.BOTH_FEEDS} GROUP BY feed, zone_id
"""


def ingestion_delay_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles and bucket counts of ingestion delay per feed and zone."""
    tables = Tables(spark, data_dir)
    return quality.compute_delay_distribution(tables.orders, tables.pings)


INGESTION_DELAY_DISTRIBUTION_SQL = f"""
SELECT feed, zone_id, count(*) AS total_rows, quantile_cont(delay, 0.5) AS p50_s,
    quantile_cont(delay, 0.9) AS p90_s, quantile_cont(delay, 0.99) AS p99_s, max(delay) AS max_s,
    count(*) FILTER (delay < 0) AS negative_rows,
    count(*) FILTER (delay BETWEEN 0 AND 60) AS within_1m,
    count(*) FILTER (delay > 60 AND delay <= 300) AS within_5m,
    count(*) FILTER (delay > 300 AND delay <= 900) AS within_15m,
    count(*) FILTER (delay > 900) AS over_15m
FROM (SELECT feed, zone_id, {sql.DELAY_S} AS delay FROM {sql.BOTH_FEEDS}) GROUP BY ALL
"""


def late_data_loss_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many rows each watermark delay would drop from five-minute windows."""
    tables = Tables(spark, data_dir)
    return quality.estimate_late_data_loss(tables.orders, tables.pings)


LATE_DATA_LOSS_AUDIT_SQL = f"""
WITH arrivals AS (
    SELECT feed, zone_id, {sql.window_start(5)} + INTERVAL 5 MINUTE AS window_end,
        max(event_time) OVER (PARTITION BY feed ORDER BY floor(epoch(ingestion_time) / 30)
            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS seen
    FROM {sql.BOTH_FEEDS} WHERE NOT is_duplicate),
trials AS (
    SELECT *, window_end <= seen - to_minutes(allowance_min) AS lost
    FROM (SELECT *, unnest([2, 3, 5, 15]) AS allowance_min FROM arrivals))
SELECT feed, allowance_min, zone_id, count(*) AS total_rows, count(*) FILTER (lost) AS lost_rows,
    100 * lost_rows / total_rows AS lost_pct,
    count(DISTINCT window_end) FILTER (lost) AS affected_windows
FROM trials GROUP BY feed, allowance_min, zone_id
"""


def plausible_zone_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean prep time and speed per zone, excluding out-of-range values."""
    tables = Tables(spark, data_dir)
    events = deduplicate_events(tables.orders)
    pings = deduplicate_events(tables.pings)
    return quality.compute_plausible_zone_averages(events, pings)


PLAUSIBLE_ZONE_AVERAGES_SQL = f"""
SELECT zone_id, count(*) FILTER (prep BETWEEN 0 AND 7200) AS prep_kept,
    count(prep) - prep_kept AS prep_dropped,
    avg(prep) FILTER (prep BETWEEN 0 AND 7200) / 60 AS avg_prep_min,
    count(*) FILTER (speed <= 120) AS speed_kept, count(speed) - speed_kept AS speed_dropped,
    avg(speed) FILTER (speed <= 120) AS avg_speed_kmh
FROM (
    SELECT zone_id, prep_duration_seconds AS prep FROM {sql.DISTINCT_ORDERS} WHERE prep IS NOT NULL
    UNION ALL BY NAME SELECT zone_id, speed_kmh AS speed FROM {sql.DISTINCT_PINGS})
GROUP BY zone_id
"""


def join_key_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count feed rows with an unmatched zone, restaurant, courier or order join key."""
    tables = Tables(spark, data_dir)
    return join_keys.compute_join_key_coverage(
        tables.orders, tables.pings, tables.zones, tables.restaurants, tables.couriers
    )


JOIN_KEY_COVERAGE_SQL = """
WITH uses(feed, join_key, id, known) AS (
    SELECT 'orders', 'zone_id', zone_id, zone_id IN (SELECT zone_id FROM zones) FROM order_events
    UNION ALL SELECT 'orders', 'restaurant_id', restaurant_id,
        restaurant_id IN (SELECT restaurant_id FROM restaurants) FROM order_events
    UNION ALL SELECT 'orders', 'courier_id', courier_id,
        courier_id IN (SELECT courier_id FROM couriers) FROM order_events
    UNION ALL SELECT 'couriers', 'zone_id', zone_id,
        zone_id IN (SELECT zone_id FROM zones) FROM courier_pings
    UNION ALL SELECT 'couriers', 'courier_id', courier_id,
        courier_id IN (SELECT courier_id FROM couriers) FROM courier_pings
    UNION ALL SELECT 'couriers', 'order_id', order_id,
        order_id IN (SELECT order_id FROM order_events) FROM courier_pings)
SELECT feed, join_key, count(*) AS total_rows,
    count(*) - count(nullif(id, '')) AS rows_without_id,
    count(*) FILTER (id <> '' AND NOT known) AS unmatched_rows,
    100 * unmatched_rows / nullif(total_rows - rows_without_id, 0) AS unmatched_pct,
    count(DISTINCT nullif(id, '')) AS ids,
    count(DISTINCT nullif(id, '')) FILTER (NOT known) AS unmatched_ids
FROM uses GROUP BY feed, join_key
"""
