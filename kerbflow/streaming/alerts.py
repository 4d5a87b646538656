"""Alert streams. A duplicate event never raises a second alert, no matter how late it arrives."""

from pyspark.sql import DataFrame

from kerbflow.analytics.anomalies import EVENT_KEY, detect_anomalies, list_anomalies
from kerbflow.analytics.lifecycle import sla_breaches
from kerbflow.streaming.dedupe import SparseEventDeduplicator
from kerbflow.streaming.job import StreamJob

_SLA_COLUMNS = (
    "event_id",
    "order_id",
    "restaurant_id",
    "courier_id",
    "zone_id",
    "event_type",
    "ingestion_time",
    "estimated_delivery_time",
    "actual_delivery_time",
)


def start_sla_alerts(job: StreamJob, raw_orders: DataFrame) -> SparseEventDeduplicator:
    """Start a stream that appends deliveries breaching the delivery time SLA to ``sla_breaches``."""
    return SparseEventDeduplicator(
        job, "sla_breaches", raw_orders.select(*_SLA_COLUMNS), sla_breaches
    ).start()


def start_anomaly_alerts(
    job: StreamJob, raw_orders: DataFrame, raw_pings: DataFrame
) -> SparseEventDeduplicator:
    """Start a stream that appends anomalies from both feeds to the ``anomalies`` side output."""
    flagged_df = detect_anomalies(raw_orders, raw_pings)
    return SparseEventDeduplicator(
        job, "anomalies", flagged_df, list_anomalies, EVENT_KEY
    ).start()
