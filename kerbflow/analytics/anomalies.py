"""Detect implausible durations, impossible speeds and couriers going offline mid-delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.feeds import IMPOSSIBLE_SPEED_KMH
from kerbflow.functions.events import is_offline_mid_delivery, is_plausible_duration
from kerbflow.functions.naming import alias_columns
from kerbflow.operators.combine import union_feeds

EVENT_KEY = ("feed", "event_id")

_CONTEXT_COLUMNS = ("order_id", "courier_id", "zone_id", "event_time")


def _anomaly_struct(anomaly: str, condition: Column, observed: Column) -> Column:
    return F.when(
        condition,
        F.struct(
            *alias_columns(
                anomaly=F.lit(anomaly), observed_value=observed.cast("double")
            )
        ),
    )


def _build_anomaly_report(df: DataFrame, checks: list[Column]) -> DataFrame:
    report = F.struct(*_CONTEXT_COLUMNS, F.array(*checks).alias("findings"))
    has_anomaly = F.coalesce(*checks).isNotNull()
    return df.select(
        "event_id", "ingestion_time", F.when(has_anomaly, report).alias("report")
    )


def detect_anomalies(orders: DataFrame, pings: DataFrame) -> DataFrame:
    """Return all rows of both feeds (batch or streaming), with a ``report`` on anomalous rows."""
    duration_checks = [
        _anomaly_struct(
            name, ~is_plausible_duration(f"{name}_seconds"), F.col(f"{name}_seconds")
        )
        for name in ("prep_duration", "delivery_duration")
    ]
    telemetry_checks = [
        _anomaly_struct(
            "speed", F.col("speed_kmh") > IMPOSSIBLE_SPEED_KMH, F.col("speed_kmh")
        ),
        _anomaly_struct("offline_mid_delivery", is_offline_mid_delivery(), F.lit(None)),
    ]
    return union_feeds(
        _build_anomaly_report(orders, duration_checks),
        _build_anomaly_report(pings, telemetry_checks),
    )


def list_anomalies(inspected: DataFrame) -> DataFrame:
    """Explode the reports from ``detect_anomalies`` into one row per anomaly."""
    findings = inspected.select(*EVENT_KEY, "report.*", F.inline("report.findings"))
    anomalies = findings.filter(F.col("anomaly").isNotNull())
    return anomalies.select(*EVENT_KEY, "anomaly", *_CONTEXT_COLUMNS, "observed_value")
