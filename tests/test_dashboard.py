"""Tests that a dashboard refresh matches the standalone panel jobs for the same scope."""

from functools import partial
from itertools import islice

import pytest

from kerbflow.analytics.dashboard import (
    generate_refresh_times,
    run_refresh_loop,
    read_panel,
    refresh_dashboard,
)
from kerbflow.analytics.scope import Scope
from kerbflow.feeds import CANCELLED, DELIVERING, OFFLINE, PICKED_UP, PREPARING
from kerbflow.plans import dashboard as plans
from kerbflow.sources.storage import SHARED_FOLDER_SETTING, Folder
from kerbflow.sources.tables import Tables
from tests.compare import assert_same_rows, count_rows_read
from tests.rows import HOUR, MINUTE, NOON, at, order, orders, make_ping, values

PANELS = {
    "hourly_orders_revenue": plans.hourly_orders_revenue,
    "orders_by_zone": plans.orders_by_zone,
    "cancellation_reasons": plans.cancellation_reasons,
    "awaiting_vs_idle": plans.awaiting_vs_idle,
    "fleet_status_by_zone": plans.fleet_status_by_zone,
    "prep_percentiles": plans.prep_percentiles_by_zone,
    "active_couriers_over_time": plans.active_couriers_over_time,
    "speed_histogram": plans.speed_histogram,
    "speed_anomaly_rate": plans.speed_anomaly_rate,
    "zone_cancellation_signal": plans.zone_cancellation_signal,
    "zone_surge": plans.zone_surge,
    "worst_zones": plans.worst_zones,
    "recent_offline_mid_delivery": plans.recent_offline_mid_delivery,
    "feed_freshness": plans.feed_freshness,
    "data_quality": plans.data_quality_panel,
}


def test_refresh_writes_all_panels_for_same_scope(spark, awkward_dir, folder):
    tables = Tables(spark, awkward_dir)
    scope = Scope(NOON, hours=13, zones=tables.zones)
    refresh_dashboard(tables.orders, tables.pings, scope, folder)
    assert {*folder.names()} == {"headline", *PANELS}
    for name, panel_job in PANELS.items():
        assert_same_rows(
            read_panel(folder, name), panel_job(spark, awkward_dir, scope=scope)
        )


@pytest.mark.parametrize("zones", [None, ["harbour"], []])
def test_refresh_matches_standalone_jobs_with_nulls_and_duplicates(
    spark, arriving, tables, folder, zones
):
    def add_nulls_and_duplicates(*rows):
        rows_with_nulls = [{**row, name: None} for row in rows for name in row]
        flagged_duplicates = [
            {**row, "is_duplicate": True} for row in (*rows, *rows_with_nulls)
        ]
        return [*rows, *rows, *rows_with_nulls, *flagged_duplicates]

    lifecycle_events = (
        order(PREPARING),
        order(PICKED_UP, MINUTE),
        order(PICKED_UP, 5 * MINUTE, zone_id="moor"),
    )
    outages = [
        make_ping(OFFLINE, order_id="ord_1"),
        make_ping(OFFLINE, 1, order_id="ord_1", courier_id=None),
    ]
    base_pings = (
        make_ping(),
        make_ping(DELIVERING, delay=90, speed_kmh=155.0),
        make_ping(OFFLINE),
        make_ping(time=-2 * HOUR),
    )
    arriving.add(
        order_events=add_nulls_and_duplicates(
            order(), order(CANCELLED), order(time=-2 * HOUR), *lifecycle_events
        ),
        courier_pings=add_nulls_and_duplicates(*base_pings) + outages * 2,
    )
    scope = Scope(NOON, hours=1, zones=zones)
    refresh_dashboard(tables.orders, tables.pings, scope, folder)
    # Skip feed_freshness: its standalone job lists the zones table rather than the selected zones.
    for name in PANELS.keys() - {"feed_freshness"}:
        assert_same_rows(
            read_panel(folder, name), PANELS[name](spark, arriving.path, scope=scope)
        )


@pytest.mark.parametrize("apart_s", [1, HOUR])
def test_refresh_lists_latest_outages_regardless_of_time_gap(
    arriving, tables, folder, apart_s
):
    outage_times = [-i * apart_s for i in range(23)]
    off_duty_pings = [
        make_ping(OFFLINE, HOUR, courier_id=f"courier_{i}") for i in range(30)
    ]
    arriving.add(
        courier_pings=off_duty_pings
        + [make_ping(OFFLINE, time, order_id="ord_1") for time in outage_times]
    )
    refresh_dashboard(tables.orders, tables.pings, Scope(NOON), folder)
    actual = values(
        read_panel(folder, "recent_offline_mid_delivery"), "position", "event_time"
    )
    assert actual == list(enumerate(map(at, outage_times[:20]), 1))


def test_refresh_scans_pings_once_and_order_lookback_window_twice(
    spark, arriving, tables, folder
):
    for time in (-30 * HOUR, -2 * HOUR):
        arriving.add(
            order_events=[order(time=time) for _ in range(1000)],
            courier_pings=[make_ping(time=time) for _ in range(1000)],
        )
    arriving.add(
        order_events=[order()], courier_pings=[make_ping(OFFLINE, order_id="ord_1")]
    )
    refresh = partial(
        refresh_dashboard, tables.orders, tables.pings, Scope(NOON), folder
    )
    assert 4000 < count_rows_read(spark, refresh) < 5500


def test_each_refresh_uses_its_own_scope_and_output_directory(spark, arriving, folder):
    arriving.add(order_events=[order(), order(time=-2 * HOUR), order(zone_id="hills")])
    zones = ["harbour", "moor"]
    for hours, expected_placed in [(1, 1), (3, 2)]:
        headline_df = plans.dashboard_refresh(
            spark, arriving.path, as_of=NOON, hours=hours, zones=zones, out=folder.path
        )
        assert values(headline_df, "orders_placed", "raw_order_events") == [
            (expected_placed, 3)
        ]
    freshness_df = read_panel(folder / "refresh=2", "feed_freshness")
    expected = [("ALL", "Live"), ("harbour", "Live"), ("moor", "No data")]
    assert values(freshness_df, "zone_id", "status") == expected


def test_refresh_loop_reads_new_rows_and_cleans_up_temporary_data(
    spark, arriving, tables, folder
):
    shared_folder = Folder(spark, spark.conf.get(SHARED_FOLDER_SETTING))
    initial_entries = {*shared_folder.names()}
    scopes = (Scope(at(hours * HOUR), hours=2) for hours in (0, 1, 3))
    refreshes = run_refresh_loop(tables, scopes, folder, keep=2)
    for expected in [(1, 1, "Live"), (2, 2, "Stale"), (0, 3, "No data")]:
        arriving.add(order_events=[order(), order(time=4 * HOUR)])
        assert values(
            next(refreshes), "orders_placed", "raw_order_events", "status"
        ) == [expected]
    assert list(folder.numbered("refresh")) == [2, 3]
    assert {*shared_folder.names()} == initial_entries


def test_refresh_schedule_follows_and_validates_interval(monkeypatch):
    sleep_durations = []
    monkeypatch.setattr("time.sleep", sleep_durations.append)
    assert all(
        refresh_time.tzinfo for refresh_time in islice(generate_refresh_times(60), 3)
    )
    assert sleep_durations == pytest.approx([60, 60], abs=1)
    with pytest.raises(ValueError, match="interval"):
        next(generate_refresh_times(45))
