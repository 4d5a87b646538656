"""Windowed analytics job: seven metrics over the two feeds, each with a table and a live view."""

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbflow.analytics import windows
from kerbflow.feeds import COURIERS, ORDERS, Feed
from kerbflow.functions.naming import alias_columns
from kerbflow.operators.combine import union_labelled
from kerbflow.streaming.ingestion import start_ingestion, stream_landed
from kerbflow.streaming.job import StreamJob
from kerbflow.streaming.window_outputs import WindowOutput


@dataclass(frozen=True)
class Metric:
    """A windowed aggregation keyed by window, zone and an optional ``segment`` column.

    ``events`` is a SQL expression for the number of input rows aggregated into each output row.
    """

    name: str
    feed: Feed
    compute: Callable[[DataFrame], DataFrame]
    events: str
    segment: str | None = None

    @property
    def keys(self) -> list[str]:
        return ["zone_id", self.segment] if self.segment else ["zone_id"]

    def output(self, job: StreamJob, stream_df: DataFrame) -> WindowOutput:
        """Build the metric's sinks for a stream of its feed, without starting them."""
        return WindowOutput(job, self.name, self.compute(stream_df), self.keys)


REVENUE = Metric("revenue", ORDERS, windows.revenue_windows, "order_count", "platform")
CANCELLATION = Metric(
    "cancellation",
    ORDERS,
    windows.cancellation_windows,
    "orders_placed + orders_cancelled",
)
DELIVERY = Metric("delivery", ORDERS, windows.delivery_windows, "delivered_orders")
DELIVERY_SERIES = Metric(
    "delivery_series", ORDERS, windows.delivery_time_series, "delivered_count"
)
DEMAND = Metric("demand", ORDERS, windows.demand_windows, "orders_waiting")
FLEET = Metric("fleet", COURIERS, windows.fleet_windows, "total_pings", "vehicle_type")
SUPPLY = Metric("supply", COURIERS, windows.supply_windows, "CAST(NULL AS BIGINT)")

METRICS = (REVENUE, CANCELLATION, DELIVERY, DELIVERY_SERIES, DEMAND, FLEET, SUPPLY)


def start_metrics(
    job: StreamJob,
    streams: Mapping[Feed, DataFrame],
    metrics: Iterable[Metric] = METRICS,
) -> dict[Metric, WindowOutput]:
    """Start writing each metric's closed windows and publishing its latest values as a view."""
    return {
        metric: metric.output(job, streams[metric.feed]).store_and_publish()
        for metric in metrics
    }


def start_analytics(
    job: StreamJob, topics: Mapping[Feed, DataFrame], quarantine: bool = False
) -> dict[Metric, WindowOutput]:
    """Start ingestion and all metrics. Each topic is read and decoded once, not once per sink."""
    start_ingestion(job, topics, quarantine)
    job.finish_stage()
    return start_metrics(job, {feed: stream_landed(job, feed) for feed in topics})


def summarise_outputs(outputs: Mapping[Metric, WindowOutput]) -> DataFrame:
    """Return the window row count, event count and time range per output and zone."""
    counts_by_output = {
        metric.name: output.latest().selectExpr(
            "zone_id", "window_start", f"{metric.events} AS n"
        )
        for metric, output in outputs.items()
    }
    agg_exprs = alias_columns(
        window_rows=F.count("*"),
        counted_events=F.sum("n"),
        first_window_start=F.min("window_start"),
        last_window_start=F.max("window_start"),
    )
    return (
        union_labelled("output", counts_by_output)
        .groupBy("output", "zone_id")
        .agg(*agg_exprs)
    )


def build_change_feed(outputs: Mapping[Metric, WindowOutput]) -> DataFrame:
    """Union the revisions of several outputs into one schema, with their ``measures`` as JSON.

    A consumer polls each output for rows above the last ``revision`` it saw and upserts them by
    window key.
    """

    def to_change_records(metric: Metric, revisions_df: DataFrame) -> DataFrame:
        key_columns = ("revision", "window_start", "window_end", *metric.keys)
        measures = F.struct(
            *(name for name in revisions_df.columns if name not in key_columns)
        )
        segment = (
            F.col(metric.segment) if metric.segment else F.lit(None).cast("string")
        )
        payload = F.to_json(measures, {"ignoreNullFields": "false"})
        return revisions_df.select(
            "revision",
            "window_start",
            "zone_id",
            *alias_columns(segment=segment, measures=payload),
        )

    return union_labelled(
        "output",
        {
            metric.name: to_change_records(metric, out.revisions())
            for metric, out in outputs.items()
        },
    )
