"""Streaming services that run on the landed feeds and are started and stopped by name."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.analytics.enrichment import enrich_orders
from kerbflow.analytics.state import COURIER_STATE, ORDER_STATE
from kerbflow.feeds import COURIERS, ORDERS, Feed
from kerbflow.functions.naming import alias_columns
from kerbflow.operators.combine import union_labelled
from kerbflow.sources.tables import Tables
from kerbflow.streaming import monitors
from kerbflow.streaming.alerts import start_anomaly_alerts, start_sla_alerts
from kerbflow.streaming.analytics import start_metrics
from kerbflow.streaming.ingestion import read_landed, start_ingestion, stream_landed
from kerbflow.streaming.job import StreamJob
from kerbflow.streaming.recent import RecentRows
from kerbflow.streaming.sessions import CourierSessions
from kerbflow.streaming.tracking import start_order_tracking
from kerbflow.streaming.upsert import start_upserts

MONITORING_SERVICES = ("enrichment", "density", "sla_alerts", "anomalies")

# Maps each output name to a function that reads its current contents, even while its query runs.
Readers = dict[str, Callable[[], DataFrame]]


@dataclass(frozen=True)
class ServiceInputs:
    """The order and ping streams, historical order events, and optional dimension tables."""

    orders: DataFrame
    pings: DataFrame
    past_orders: DataFrame
    tables: Tables | None = None

    @property
    def dimensions(self) -> Tables:
        if self.tables is None:
            raise ValueError(
                "this service needs a data folder with the dimension tables"
            )
        return self.tables


def _start_analytics_service(job: StreamJob, inputs: ServiceInputs) -> Readers:
    outputs = start_metrics(job, {ORDERS: inputs.orders, COURIERS: inputs.pings})
    return {metric.name: output.latest for metric, output in outputs.items()}


def _start_monitors_service(job: StreamJob, inputs: ServiceInputs) -> Readers:
    return {
        "recent_orders": RecentRows(job, ORDERS, inputs.orders).read,
        "recent_couriers": RecentRows(job, COURIERS, inputs.pings).read,
        "delays": monitors.start_delays(job, inputs.orders, inputs.pings).latest,
        "zone_health": monitors.start_zone_health(
            job, inputs.orders, inputs.pings
        ).latest,
        "placed_revenue": monitors.start_placed_revenue(job, inputs.orders).latest,
        "utilisation": monitors.start_utilisation(job, inputs.pings).latest,
    }


def _start_enrichment_service(job: StreamJob, inputs: ServiceInputs) -> Readers:
    tables = inputs.dimensions
    dimension_dfs = (tables.zones, tables.restaurants, tables.couriers)
    enriched = enrich_orders(inputs.orders, *dimension_dfs, profile=inputs.past_orders)
    return {"enriched_orders": job.append(enriched, "enriched_orders")}


def _start_density_service(job: StreamJob, inputs: ServiceInputs) -> Readers:
    density = monitors.start_order_density(job, inputs.orders, inputs.dimensions.zones)
    return {"order_density": density.latest}


def _start_sla_alerts_service(job: StreamJob, inputs: ServiceInputs) -> Readers:
    return {"sla_breaches": start_sla_alerts(job, inputs.orders).read}


def _start_anomalies_service(job: StreamJob, inputs: ServiceInputs) -> Readers:
    return {"anomalies": start_anomaly_alerts(job, inputs.orders, inputs.pings).read}


def _start_state_service(job: StreamJob, inputs: ServiceInputs) -> Readers:
    return {
        "order_state": start_upserts(
            job, "order_state", inputs.orders, ORDER_STATE
        ).read,
        "courier_state": start_upserts(
            job, "courier_state", inputs.pings, COURIER_STATE
        ).read,
    }


def _start_tracking_service(job: StreamJob, inputs: ServiceInputs) -> Readers:
    return {
        "sessions": CourierSessions(job, inputs.pings).all,
        "order_pings": start_order_tracking(job, inputs.orders, inputs.pings),
    }


SERVICES: dict[str, Callable[[StreamJob, ServiceInputs], Readers]] = {
    "analytics": _start_analytics_service,
    "monitors": _start_monitors_service,
    "enrichment": _start_enrichment_service,
    "density": _start_density_service,
    "sla_alerts": _start_sla_alerts_service,
    "anomalies": _start_anomalies_service,
    "state": _start_state_service,
    "tracking": _start_tracking_service,
}


class ServiceManager:
    """Starts, lists and stops any of the ``SERVICES`` within one job."""

    def __init__(self, job: StreamJob, inputs: ServiceInputs):
        self._job = job
        self._inputs = inputs
        self._streams: dict[str, set[str]] = {}
        self._readers: Readers = {}

    def start(self, *names: str) -> Self:
        """Start each service from its checkpoint, stopping it first if it is running."""
        for name in names:
            self.stop(name)
            with self._job.noting_starts() as started_queries:
                self._streams[name] = started_queries
                self._readers |= SERVICES[name](self._job, self._inputs)
        return self

    def running(self) -> list[str]:
        active = self._job.running()
        return [
            name
            for name, queries in self._streams.items()
            if not queries.isdisjoint(active)
        ]

    def stop(self, *names: str) -> None:
        for name in names:
            self._job.stop(self._streams.get(name, ()))

    def read(self, output: str) -> DataFrame:
        """Return the current contents of the named service output."""
        return self._readers[output]()


def start_services(
    job: StreamJob,
    topics: Mapping[Feed, DataFrame],
    names: Iterable[str],
    dimensions: Tables | None = None,
) -> ServiceManager:
    """Ingest both topics, quarantining bad messages, and run the named services on the result."""
    start_ingestion(job, topics, quarantine=True)
    job.finish_stage()
    feeds = (
        stream_landed(job, ORDERS),
        stream_landed(job, COURIERS),
        read_landed(job, ORDERS),
    )
    return ServiceManager(job, ServiceInputs(*feeds, dimensions)).start(*names)


def verify_monitoring(services: ServiceManager, pings: DataFrame) -> DataFrame:
    """Read the outputs of ``MONITORING_SERVICES`` and aggregate them by zone.

    A zone with only non-anomalous ``pings`` appears in no output and gets a row of zeros.
    """
    # These columns are never null in the dimension tables, so a null means an unmatched join key.
    is_unmatched = (
        F.isnull("zone_lat")
        | F.isnull("restaurant_zone_id")
        | F.isnull("courier_zone_id")
    )
    columns = {
        "enriched_orders": [(~is_unmatched).alias("matched")],
        "order_density": ["orders_placed"],
        "sla_breaches": [],
        "anomalies": [],
    }
    outputs = {
        name: services.read(name).select("zone_id", *columns[name]) for name in columns
    }
    row_counts = {name: F.count_if(F.col("output") == name) for name in outputs}
    aggregations = alias_columns(
        enriched_rows=row_counts["enriched_orders"],
        matched_rows=F.count_if("matched"),
        density_windows=row_counts["order_density"],
        peak_density=F.zeroifnull(F.max("orders_placed")),
        sla_alerts=row_counts["sla_breaches"],
        anomalies=row_counts["anomalies"],
    )
    outputs["pings"] = pings.select("zone_id")
    return union_labelled("output", outputs).groupBy("zone_id").agg(*aggregations)
