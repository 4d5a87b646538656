"""Refresh all dashboard panel tables from a single snapshot of the feeds."""

import time
from collections import deque
from collections.abc import Callable, Iterable, Iterator, Mapping
from datetime import UTC, datetime
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbflow.analytics import panels
from kerbflow.analytics.prep_times import prep_percentiles, aggregate_prep_steps
from kerbflow.analytics.quality import data_quality, quality_counts
from kerbflow.analytics.scope import Scope
from kerbflow.feeds import COURIERS, ORDERS, Feed
from kerbflow.functions.clock import timestamp_literal
from kerbflow.operators.combine import union_by_name
from kerbflow.session import run_concurrently
from kerbflow.sources.storage import Folder, Store, scratch_tables
from kerbflow.sources.tables import Tables

REFRESH_INTERVALS_S = (30, 60, 120)
MAX_RETAINED_REFRESHES = 120

_PanelBuilders = Mapping[str, Callable[[], DataFrame]]


def refresh_dashboard(
    raw_orders: DataFrame, raw_pings: DataFrame, scope: Scope, target: Folder
) -> bool:
    """Write each panel to ``target/<panel>``, unless ``target`` already exists.

    A DataFrame's file listing is fixed at creation, so all panels read the same snapshot without
    copying it. Most panels are built from three temporary aggregates of the lookback window.
    ``target`` is published only once all panels are complete, so readers never mix two refreshes.
    """
    with scratch_tables(target.spark) as store:
        write = partial(_write_panels, raw_orders, raw_pings, scope, store)
        return target.publish(lambda path: write(Folder(target.spark, path)))


def read_panel(refresh_dir: Folder, panel: str) -> DataFrame:
    return refresh_dir.spark.read.parquet((refresh_dir / panel).path)


def validate_interval(interval_s: int) -> int:
    if interval_s not in REFRESH_INTERVALS_S:
        raise ValueError(f"the interval must be one of {REFRESH_INTERVALS_S} seconds")
    return interval_s


def generate_refresh_times(interval_s: int) -> Iterator[datetime]:
    """Yield the current time every ``interval_s``, forever. A slow consumer delays the next tick."""
    while True:
        next_tick = time.monotonic() + validate_interval(interval_s)
        yield datetime.now(UTC)
        time.sleep(max(next_tick - time.monotonic(), 0))


def run_refresh_loop(
    tables: Tables,
    scopes: Iterable[Scope],
    folder: Folder,
    keep: int = MAX_RETAINED_REFRESHES,
) -> Iterator[DataFrame]:
    """For each scope, write the next ``refresh=<n>`` directory and yield its headline and status.

    Each refresh re-lists the feed files and reads the rows ingested up to its ``as_of``. Of the
    refreshes written by this call, only the latest ``keep`` are retained.
    """
    written: deque[Folder] = deque()
    for scope in scopes:
        target = folder.next_numbered("refresh")
        as_of = timestamp_literal(scope.as_of)
        is_ingested = F.col("ingestion_time") <= as_of
        orders = tables.orders.filter(is_ingested)
        pings = tables.pings.filter(is_ingested)
        if refresh_dashboard(orders, pings, scope, target):
            written.append(target)
        if len(written) > keep:
            written.popleft().remove()
        latest_status = F.max(F.struct("newest_event_time", "status"))["status"]
        status = (
            read_panel(target, "feed_freshness")
            .agg(latest_status)
            .scalar()
            .alias("status")
        )
        yield read_panel(target, "headline").select(as_of.alias("as_of"), "*", status)


def _write_panels(
    raw_orders: DataFrame,
    raw_pings: DataFrame,
    scope: Scope,
    store: Store,
    folder: Folder,
) -> None:
    orders = scope.select(raw_orders)
    pings = scope.select(raw_pings)
    recent_orders, old_orders = scope.split(raw_orders)
    recent_pings, old_pings = scope.split(raw_pings)
    summary_tasks = [
        lambda: store(_build_summary(panels.order_totals, scope.mark(recent_orders))),
        lambda: store(_build_summary(panels.ping_totals, scope.mark(recent_pings))),
        lambda: store(aggregate_prep_steps(orders)),
    ]
    order_totals, ping_totals, prep_steps = run_concurrently(
        folder.spark, summary_tasks
    )
    totals = order_totals.filter("in_scope")
    by_speed = ping_totals.filter("by_speed")
    by_courier = ping_totals.filter("in_scope AND NOT by_speed")
    presence = panels.courier_presence(by_courier)
    zones = _get_freshness_zones(totals, scope)
    counts = _add_historical_quality_counts(
        order_totals, old_orders
    ), _add_historical_quality_counts(by_speed, old_pings)
    base_builders = {
        "prep_percentiles": lambda: prep_percentiles(prep_steps, store),
        "data_quality": lambda: data_quality(*counts, counted=True),
        "zone_surge": lambda: panels.zone_surge(orders, presence, totals=totals),
        "recent_offline_mid_delivery": lambda: panels.recent_offline_mid_delivery(
            pings, totals=by_courier
        ),
        "awaiting_vs_idle": lambda: panels.awaiting_vs_idle(totals, presence),
        "feed_freshness": lambda: panels.feed_freshness(totals, zones, scope.as_of),
        "hourly_orders_revenue": lambda: panels.hourly_orders_revenue(totals),
        "orders_by_zone": lambda: panels.orders_by_zone(totals),
        "cancellation_reasons": lambda: panels.cancellation_reasons(totals),
        "zone_cancellation_signal": lambda: panels.zone_cancellation_signal(totals),
        "fleet_status_by_zone": lambda: panels.fleet_status_by_zone(presence),
        "active_couriers_over_time": lambda: panels.active_couriers_over_time(presence),
        "speed_histogram": lambda: panels.speed_histogram(by_speed.filter("in_scope")),
    }
    base_panels = _write_concurrently(base_builders, folder)
    _write_concurrently(
        _get_derived_panel_builders(base_panels, totals, presence), folder
    )


def _build_summary(
    aggregate_fn: Callable[..., DataFrame], flagged: DataFrame
) -> DataFrame:
    """Aggregate ``in_scope`` rows with ``aggregate_fn`` and sum ``quality_counts`` for all rows."""
    # Null out the non-flag columns of out-of-scope rows so they collapse into a single group.
    data_columns = [
        name for name in flagged.columns if name not in ("in_scope", "is_duplicate")
    ]
    masked = flagged.withColumns(
        {name: F.when(F.col("in_scope"), F.col(name)) for name in data_columns}
    )
    counts = {name: F.sum(count) for name, count in quality_counts().items()}
    return aggregate_fn(masked, "in_scope", **counts)


def _add_historical_quality_counts(
    summary: DataFrame, old_rows: DataFrame
) -> DataFrame:
    """Append ``quality_counts`` for rows before the lookback window, which no other panel needs."""
    old_counts = old_rows.withColumn("in_scope", F.lit(False)).withColumns(
        quality_counts()
    )
    return union_by_name([summary, old_counts])


def _write_concurrently(
    builders: _PanelBuilders, folder: Folder
) -> dict[str, DataFrame]:
    def write_panel(panel: str) -> DataFrame:
        return (folder / panel).store(builders[panel]())

    results = run_concurrently(
        folder.spark, [partial(write_panel, panel) for panel in builders]
    )
    return dict(zip(builders, results))


def _get_derived_panel_builders(
    base_panels: Mapping[str, DataFrame], totals: DataFrame, presence: DataFrame
) -> _PanelBuilders:
    def raw_row_count(feed: Feed) -> Column:
        return (
            base_panels["data_quality"]
            .filter(F.col("feed") == feed.name)
            .select("raw_rows")
            .scalar()
        )

    row_counts = {
        "raw_order_events": raw_row_count(ORDERS),
        "raw_courier_events": raw_row_count(COURIERS),
    }
    signal = base_panels["zone_cancellation_signal"]
    surge = base_panels["zone_surge"]
    return {
        "worst_zones": lambda: panels.worst_zones(
            base_panels["prep_percentiles"], signal, surge
        ),
        "headline": lambda: panels.headline(totals, presence).withColumns(row_counts),
        "speed_anomaly_rate": lambda: panels.speed_anomaly_rate_from_histogram(
            base_panels["speed_histogram"]
        ),
    }


def _get_freshness_zones(orders: DataFrame, scope: Scope) -> DataFrame:
    """Return the zones to report freshness for: ``scope.zones`` if set, else those with events."""
    if isinstance(scope.zones, DataFrame):
        zones = scope.zones
    elif scope.zones is None:
        zones = orders
    else:
        zone_ids = F.lit(list(scope.zones)).cast("array<string>")
        zones = orders.sparkSession.tvf.explode(zone_ids).toDF("zone_id")
    return zones.select("zone_id").distinct()
