"""Demand and broker load metrics for shift planning and topic sizing."""

from pyspark.sql import DataFrame, SparkSession

from kerbflow.analytics import demand, topics
from kerbflow.feeds import FEEDS
from kerbflow.operators.cleaning import deduplicate_events
from kerbflow.plans import sql
from kerbflow.sources.tables import Tables

_PLACEMENTS = f"(SELECT * FROM {sql.DISTINCT_ORDERS} WHERE event_type = 'ORDER_PLACED')"


def demand_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly order rates for weekdays and weekends, relative to the overall mean."""
    return demand.demand_profile(deduplicate_events(Tables(spark, data_dir).orders))


DEMAND_PROFILE_SQL = f"""
WITH span AS (
    SELECT min(ingestion_time) AS since, max(ingestion_time) AS until FROM {sql.DISTINCT_ORDERS}),
hours AS (
    SELECT *, unnest(generate_series(date_trunc('hour', since), until, INTERVAL 1 HOUR)) AS moment
    FROM span),
facts AS (
    SELECT moment, 0 AS placed,
        epoch_us(least(moment + INTERVAL 1 HOUR, until)) - epoch_us(greatest(moment, since)) AS us
    FROM hours
    UNION ALL SELECT event_time, 1, 0 FROM {_PLACEMENTS}),
periods AS (
    SELECT if(isodow(moment) > 5, 'weekend', 'weekday') AS day_type,
        hour(moment)::INT AS hour_of_day, sum(placed)::BIGINT AS orders_placed,
        sum(us) / 3600e6 AS hours_observed
    FROM facts WHERE placed + us > 0 GROUP BY ALL)
SELECT *, orders_placed / nullif(hours_observed, 0) AS orders_per_hour,
    orders_per_hour * sum(hours_observed) OVER () / nullif(sum(orders_placed) OVER (), 0)
        AS multiplier
FROM periods
"""


def zone_demand_vs_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each zone's actual share of orders with the planned share given by its weight."""
    tables = Tables(spark, data_dir)
    return demand.compare_demand_to_plan(
        deduplicate_events(tables.orders), tables.zones
    )


ZONE_DEMAND_VS_PLAN_SQL = f"""
SELECT *, actual_pct / nullif(planned_pct, 0) AS actual_to_plan
FROM (
    SELECT zone_id, coalesce(placed, 0) AS orders_placed,
        100 * orders_placed / sum(placed) OVER () AS actual_pct,
        100 * weight / nullif(sum(weight) OVER (), 0) AS planned_pct
    FROM (SELECT zone_id, count(*) AS placed FROM {_PLACEMENTS} GROUP BY ALL)
    FULL JOIN zones USING (zone_id))
"""


def topic_partition_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each topic partition's volume, peak throughput and headroom under broker limits."""
    tables = Tables(spark, data_dir)
    return topics.compute_partition_load(
        *(tables.read(feed.message_table) for feed in FEEDS)
    )


TOPIC_PARTITION_LOAD_SQL = """
WITH seconds AS (
    SELECT feed, msg_partition, epoch_us(enqueued_at) // 1000000 AS moment, count(*) AS sent,
        sum(coalesce(octet_length(msg_key), 0) + coalesce(octet_length(msg_value), 0)) AS size
    FROM (SELECT 'orders' AS feed, * FROM order_messages
        UNION ALL SELECT 'couriers', * FROM courier_messages)
    GROUP BY ALL)
SELECT *, 100 * messages / sum(messages) OVER (PARTITION BY feed) AS share_pct,
    least(1000 / peak_messages_per_s, 1e6 / nullif(peak_bytes_per_s, 0)) AS headroom
FROM (
    SELECT feed, msg_partition, sum(sent)::BIGINT AS messages, sum(size)::BIGINT AS total_bytes,
        max(sent) AS peak_messages_per_s, max(size)::BIGINT AS peak_bytes_per_s
    FROM seconds GROUP BY ALL)
"""
