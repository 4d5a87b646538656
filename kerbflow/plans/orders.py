"""Jobs that reconstruct and analyse order lifecycles from order events."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import lifecycle
from kerbflow.operators.cleaning import deduplicate_events
from kerbflow.plans import sql
from kerbflow.sources.tables import Tables

_STEPS = f"(SELECT *, {sql.LIFECYCLE_STEP} AS step FROM {sql.DISTINCT_ORDERS} WHERE step > 0)"
_ORDER_WINDOW_SPEC = "PARTITION BY order_id ORDER BY event_time, step, event_id"


def order_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per order with its lifecycle timestamps and latest known attributes."""
    return lifecycle.order_timeline(deduplicate_events(Tables(spark, data_dir).orders))


ORDER_TIMELINE_SQL = f"""
SELECT order_id, arg_max(zone_id, place) AS zone_id, arg_max(restaurant_id, place) AS restaurant_id,
    arg_max(courier_id, place) AS courier_id, arg_max(event_type, place) AS current_state,
    count(*) AS event_count,
    min(event_time) FILTER (step = 1) AS placed_at,
    min(event_time) FILTER (step = 2) AS confirmed_at,
    min(event_time) FILTER (step = 3) AS preparing_at,
    min(event_time) FILTER (step = 4) AS assigned_at,
    min(event_time) FILTER (step = 5) AS picked_up_at,
    min(event_time) FILTER (step = 6) AS delivered_at,
    min(event_time) FILTER (step = 7) AS cancelled_at,
    epoch_ms(arg_max(estimated_delivery_time, place)) AS estimated_delivery_time,
    arg_max(prep_duration_seconds, place) AS prep_duration_seconds,
    arg_max(customer_rating, place) AS customer_rating
FROM (SELECT *, row_number() OVER ({_ORDER_WINDOW_SPEC}) AS place FROM {_STEPS}) GROUP BY order_id
"""


def lifecycle_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find order events that skip, repeat or reverse a step, or follow a terminal state."""
    return lifecycle.lifecycle_violations(Tables(spark, data_dir).orders)


LIFECYCLE_VIOLATIONS_SQL = f"""
SELECT event_id, order_id, event_type, event_time, previous_type,
    CASE WHEN furthest >= 6 THEN 'after_terminal'
        WHEN step = previous_step THEN 'repeated'
        WHEN step < previous_step THEN 'backward'
        WHEN step > previous_step + 1 AND (step < 7 OR previous_step = 0) THEN 'skipped'
    END AS violation
FROM (
    SELECT *, lag(event_type) OVER ({_ORDER_WINDOW_SPEC}) AS previous_type,
        lag(step, 1, 0) OVER ({_ORDER_WINDOW_SPEC}) AS previous_step,
        max(step) OVER ({_ORDER_WINDOW_SPEC} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS furthest
    FROM {_STEPS})
WHERE violation IS NOT NULL
"""


def assignment_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the courier assignment interval for each assigned order."""
    return lifecycle.assignment_spans(Tables(spark, data_dir).orders)


ASSIGNMENT_SPANS_SQL = f"""
WITH last_of_type AS (
    SELECT * FROM {sql.ORDERS} QUALIFY 1 = row_number() OVER (PARTITION BY order_id, event_type
        ORDER BY event_time DESC, event_id DESC, ingestion_time DESC))
SELECT a.order_id, a.courier_id, a.zone_id, a.event_time AS span_start,
    coalesce(d.event_time, c.event_time, a.event_time) + INTERVAL 60 SECOND AS span_end,
    coalesce(d.event_type, c.event_type, a.event_type) AS end_type
FROM last_of_type a
LEFT JOIN last_of_type d ON d.order_id = a.order_id AND d.event_type = 'ORDER_DELIVERED'
LEFT JOIN last_of_type c ON c.order_id = a.order_id AND c.event_type = 'ORDER_CANCELLED'
WHERE a.event_type = 'COURIER_ASSIGNED' AND a.courier_id <> ''
"""


def restaurant_sla_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every restaurant on cancellations, delivery SLA breaches, prep time and rating."""
    tables = Tables(spark, data_dir)
    return lifecycle.build_restaurant_scorecard(tables.orders, tables.restaurants)


RESTAURANT_SLA_SCORECARD_SQL = """
SELECT restaurant_id, any_value(zone_id) AS home_zone_id, count(*) AS total_orders,
    count(*) FILTER (cancelled) AS cancelled_orders, count(late_ms) AS measured_orders,
    count(*) FILTER (late_ms > 600000) AS breaches,
    100 * breaches / nullif(measured_orders, 0) AS breach_pct,
    quantile_cont(prep, 0.9) / 60 AS p90_prep_min, avg(rating) AS avg_rating
FROM (
    SELECT restaurant_id, order_id, bool_or(event_type = 'ORDER_CANCELLED') AS cancelled,
        max(actual_delivery_time) - max(estimated_delivery_time) AS late_ms,
        max(prep_duration_seconds) FILTER (prep_duration_seconds BETWEEN 0 AND 7200) AS prep,
        max(customer_rating) AS rating
    FROM order_events GROUP BY ALL)
LEFT JOIN restaurants USING (restaurant_id) GROUP BY restaurant_id
"""


def open_order_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count orders waiting for a courier in each zone at five-minute intervals."""
    return lifecycle.open_order_backlog(
        deduplicate_events(Tables(spark, data_dir).orders)
    )


OPEN_ORDER_BACKLOG_SQL = f"""
WITH events AS {sql.DISTINCT_ORDERS},
placements AS (
    SELECT order_id, zone_id, event_time AS since FROM events WHERE event_type = 'ORDER_PLACED'
    QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY event_time, event_id) = 1),
served AS (
    SELECT order_id, min(event_time) AS served_at FROM events WHERE {sql.LIFECYCLE_STEP} >= 4 GROUP BY ALL),
candidates AS (
    SELECT *, {sql.window_start(5, "since")} + to_minutes(unnest(range(0, 125, 5))) AS mark_time
    FROM placements LEFT JOIN served USING (order_id))
SELECT mark_time, zone_id, count(*) AS orders_waiting,
    max({sql.seconds_between("since", "mark_time")}) AS longest_wait_s
FROM candidates
WHERE mark_time >= since AND mark_time < least(served_at, since + INTERVAL 2 HOUR)
    AND mark_time <= (SELECT max(event_time) FROM events)
GROUP BY ALL
"""


def order_stage_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the median and 90th percentile duration of each order stage per zone."""
    return lifecycle.compute_stage_percentiles(order_timeline(spark, data_dir))


ORDER_STAGE_TIMES_SQL = f"""
WITH stages AS (
    SELECT zone_id, {sql.seconds_between("placed_at", "confirmed_at")} AS confirmation,
        {sql.seconds_between("confirmed_at", "preparing_at")} AS kitchen_queue,
        {sql.seconds_between("preparing_at", "assigned_at")} AS dispatch,
        {sql.seconds_between("assigned_at", "picked_up_at")} AS pickup,
        {sql.seconds_between("picked_up_at", "delivered_at")} AS ride,
        {sql.seconds_between("placed_at", "delivered_at")} AS whole_order
    FROM ({ORDER_TIMELINE_SQL}))
SELECT zone_id, stage, count(*) AS timed_orders, quantile_cont(took, 0.5) AS p50_s,
    quantile_cont(took, 0.9) AS p90_s
FROM (UNPIVOT stages ON COLUMNS(* EXCLUDE zone_id) INTO NAME stage VALUE took)
WHERE took >= 0 GROUP BY ALL
"""
