"""Boundary tests for each metric, with hand-computed expected values."""

import math
from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbflow.analytics import (
    lifecycle,
    panels,
    quality,
    reports,
    sessions,
    telemetry,
    windows,
)
from kerbflow.analytics.join_keys import compute_join_key_coverage
from kerbflow.analytics.prep_times import prep_percentiles, compute_prep_times
from kerbflow.analytics.scope import Scope
from kerbflow.analytics.trips import trip_travel_metrics
from kerbflow.analytics.validation import SchemaMismatchError, check_schema
from kerbflow.feeds import (
    ASSIGNED,
    CANCELLED,
    CONFIRMED,
    DELIVERED,
    DELIVERING,
    IDLE,
    LIFECYCLE,
    OFFLINE,
    ORDERS,
    PICKED_UP,
    PLACED,
    PREPARING,
)
from kerbflow.operators.cleaning import (
    drop_flagged_duplicates,
    deduplicate_events,
    valid_deliveries,
)
from kerbflow.operators.gaps import MAX_ENUMERATED_PAIRS
from kerbflow.sources.tables import Tables
from tests.brute_force import haversine_km
from tests.compare import assert_same_rows
from tests.rows import (
    HOUR,
    MINUTE,
    NOON,
    at,
    to_dataframe,
    order,
    orders,
    make_ping,
    pings,
    collect_records,
    make_duplicate,
    values,
)


def test_event_with_all_rows_flagged_is_kept_by_deduplication_but_dropped_by_flag_filter():
    event = order(is_duplicate=True)
    feed = orders(make_duplicate(event, 5, courier_id="changed"), event)
    assert drop_flagged_duplicates(feed).count() == 0
    assert collect_records(deduplicate_events(feed)) == [event]


def test_null_duplicate_flag_is_treated_as_false():
    assert drop_flagged_duplicates(orders(order(is_duplicate=None))).count() == 1


def test_deduplication_is_idempotent_and_order_independent(spark, awkward_dir):
    feed = Tables(spark, awkward_dir).orders
    assert_same_rows(
        deduplicate_events(deduplicate_events(feed.repartition(7))),
        deduplicate_events(feed),
    )


def test_valid_deliveries_exclude_both_bounds():
    durations = (None, 0, 1, 3599, 3600)
    feed = orders(*(order(DELIVERED, delivery_duration_seconds=s) for s in durations))
    assert values(valid_deliveries(feed), "delivery_duration_seconds") == [1, 3599]


def test_revenue_counts_every_lifecycle_event_unless_basis_is_placed():
    feed = orders(*map(order, LIFECYCLE[:6]))
    assert values(windows.revenue_windows(feed), "total_revenue_eur") == [60]
    assert values(
        windows.revenue_windows(feed, basis="placed"), "total_revenue_eur"
    ) == [10]
    with pytest.raises(ValueError, match="basis"):
        windows.revenue_windows(feed, basis="delivered")


def test_single_cancellation_gives_100_percent_rate_in_two_sliding_windows():
    result = windows.cancellation_windows(orders(order(CANCELLED, 5 * MINUTE)))
    assert values(result, "window_start", "cancellation_rate_pct") == [
        (NOON, 100),
        (at(300), 100),
    ]


def test_any_delay_is_late_but_sla_breach_requires_over_ten_minutes():
    feed = orders(
        *(
            order(
                DELIVERED,
                delivery_duration_seconds=600,
                estimated_delivery_time=0,
                actual_delivery_time=delay_s * 1000,
            )
            for delay_s in (0, 1, 600, 630)
        )
    )
    assert values(
        windows.delivery_windows(feed), "late_deliveries", "avg_prep_min"
    ) == [(3, None)]
    assert values(lifecycle.sla_breaches(feed), "minutes_late") == [10.5]


def test_fleet_averages_round_exactly_and_low_battery_threshold_is_exclusive():
    feed = pings(
        make_ping(battery_pct=14, speed_kmh=1.0),
        make_ping(battery_pct=15, speed_kmh=1.01),
    )
    actual = values(windows.fleet_windows(feed), "low_battery_pings", "avg_speed_kmh")
    assert actual == [(1, 1.01)]


def test_spike_requires_over_50_percent_increase_on_previous_mean():
    durations = {0: 600, 5 * MINUTE: 900, 3 * HOUR: 1351}
    feed = orders(
        *(
            order(DELIVERED, t, delivery_duration_seconds=s)
            for t, s in durations.items()
        )
    )
    spikes = reports.delivery_spikes(windows.delivery_time_series(feed))
    expected = [(0, 0, False), (10, 50, False), (15, 50.1, True)]
    assert values(spikes, "prev_avg", "pct_change", "is_anomaly") == expected
    assert values(reports.spike_report(spikes), "anomaly_count", "band") == [(1, "red")]


def test_zone_health_status_uses_rounded_ratio(spark):
    demand_rows = [("a", 201), ("b", 401), ("c", 402)]
    demand = spark.createDataFrame(demand_rows, "zone_id string, orders_waiting bigint")
    supply = demand.select("zone_id", F.lit(200).alias("couriers_available"))
    actual = values(
        reports.demand_supply_health(demand, supply), "demand_supply_ratio", "status"
    )
    assert actual == [(1, "HEALTHY"), (2, "STRESSED"), (2.01, "OVERLOADED")]


def test_surge_score_uses_denominator_of_one_half_for_zone_without_couriers():
    feed = orders(
        *(order(zone_id=zone) for zone in "abbccc"), order(time=-1800.001, zone_id="a")
    )
    actual = values(panels.zone_surge(feed, pings()), "surge_score", "status")
    assert actual == [(2, "Normal"), (4, "Warning"), (6, "Critical")]


def test_feed_becomes_stale_at_one_hour():
    ages = {"early": -30, "live": HOUR - 1, "stale": HOUR}
    feed = orders(*(order(time=-age, zone_id=zone) for zone, age in ages.items()))
    zones = to_dataframe(
        "zones", [{"zone_id": zone} for zone in ("live", "silent", "stale")]
    )
    assert values(
        panels.feed_freshness(feed, zones, NOON), "zone_id", "age_min", "status"
    ) == [
        ("ALL", 0, "Live"),
        ("live", 59, "Live"),
        ("silent", None, "No data"),
        ("stale", 60, "Stale"),
    ]


def test_scope_has_inclusive_lower_bound_and_no_upper_bound():
    feed = orders(
        *(order(time=t) for t in (-HOUR - 0.001, -HOUR, HOUR)), order(zone_id="other")
    )
    assert values(Scope(NOON, 1, ["harbour"]).select(feed), "event_time") == [
        at(-HOUR),
        at(HOUR),
    ]
    assert Scope(NOON, 1, []).select(feed).count() == 0


@pytest.mark.parametrize("hours", [0, 73])
def test_scope_rejects_out_of_range_lookback(hours):
    with pytest.raises(ValueError, match="look-back"):
        Scope(NOON, hours)


def test_prep_percentiles_interpolate():
    minutes = [1, 2, 4, 10, 0, 60]
    feed = orders(
        order(PREPARING, -1), *(order(PICKED_UP, m * MINUTE - 1) for m in minutes)
    )
    assert values(compute_prep_times(feed), "prep_min") == [1, 2, 4, 10]
    (actual,) = values(prep_percentiles(feed), "pairs", "p50_min", "p90_min")
    assert actual == pytest.approx((4, 3, 8.2))


def test_prep_percentiles_weight_duplicates_without_enumerating_pairs():
    events = orders(order(PREPARING), order(PICKED_UP, 2 * MINUTE))
    feed = events.withColumn("copy", F.explode(F.sequence(F.lit(1), F.lit(200_000))))
    assert values(prep_percentiles(feed), "pairs", "p90_min") == [(200_000**2, 2)]


def test_prep_percentiles_for_order_exceeding_max_enumerated_pairs():
    repeats = math.isqrt(MAX_ENUMERATED_PAIRS) + 1
    events = orders(order(PREPARING), order(PICKED_UP, 2 * MINUTE))
    feed = events.withColumn(
        "ms", F.explode(F.sequence(F.lit(1), F.lit(repeats)))
    ).withColumn("event_time", F.timestamp_add("MILLISECOND", "ms", "event_time"))
    offsets_ms = np.arange(1 - repeats, repeats, dtype=np.int16)
    pair_offsets_ms = np.repeat(offsets_ms, repeats - abs(offsets_ms))
    expected_minutes = 2 + np.quantile(pair_offsets_ms, [0.5, 0.9]) / 60_000
    (actual,) = values(prep_percentiles(feed), "pairs", "p50_min", "p90_min")
    assert actual == pytest.approx((repeats**2, *expected_minutes), rel=1e-12)


def test_late_arrival_requires_delay_over_one_minute():
    feed = orders(order(delay=60), order(delay=60.001))
    assert values(quality.count_edge_cases(feed), "late_arrivals") == [1]


def test_late_row_counts_as_lost_when_earlier_batch_closed_its_window():
    feed = orders(
        order(time=8 * MINUTE), order(time=0, delay=8 * MINUTE + 29), order(delay=510)
    )
    audit = quality.estimate_late_data_loss(feed, pings())
    assert values(audit, "allowance_min", "lost_rows") == [
        (2, 1),
        (3, 1),
        (5, 0),
        (15, 0),
    ]


def test_schema_check_reports_every_mismatch():
    drifted = (
        orders()
        .drop("platform")
        .withColumns({"item_count": F.lit("1"), "tip": F.lit(1)})
    )
    with pytest.raises(
        SchemaMismatchError, match="item_count: declared int.*platform.*tip"
    ):
        check_schema(drifted, ORDERS)


def test_detects_each_lifecycle_violation_type():
    steps = [PLACED, PREPARING, PREPARING, CONFIRMED, CANCELLED, ASSIGNED]
    result = lifecycle.lifecycle_violations(
        orders(*(order(s, t) for t, s in enumerate(steps)))
    )
    violations = [
        violation for _, violation in values(result, "event_time", "violation")
    ]
    assert violations == ["skipped", "repeated", "backward", "after_terminal"]


def test_backlog_interval_is_half_open_and_capped_at_two_hours():
    assigned = [order(PLACED, 0), order(ASSIGNED, 10 * MINUTE)]
    unassigned = order(PLACED, 1, order_id="ord_2", zone_id="hills")
    backlog = lifecycle.open_order_backlog(
        orders(*assigned, unassigned, order(CONFIRMED, 5 * HOUR))
    )
    assert values(backlog.filter("zone_id = 'harbour'"), "longest_wait_s") == [0, 300]
    assert values(backlog.filter("zone_id = 'hills'"), "longest_wait_s") == [
        *range(299, 7200, 300)
    ]


def test_gap_of_exactly_thirty_seconds_does_not_split_session():
    feed = pings(
        make_ping(time=0),
        make_ping(time=30),
        make_ping(OFFLINE, 45),
        make_ping(time=60.001),
    )
    actual = values(
        sessions.courier_sessions(feed), "session_start", "session_end", "pings"
    )
    assert actual == [(at(0), at(30), 2), (at(60.001), at(60.001), 1)]


def test_outage_uses_order_id_of_preceding_ping():
    statuses = [IDLE, OFFLINE, DELIVERING, OFFLINE, OFFLINE, DELIVERING, OFFLINE]
    ping_rows = [
        make_ping(status, 15 * n, order_id=f"ord_{n}" if status == DELIVERING else None)
        for n, status in enumerate(statuses)
    ]
    outages = telemetry.mid_delivery_outages(pings(*ping_rows))
    expected = [("ord_2", 2, 30), ("ord_5", 1, None)]
    assert values(outages, "order_id", "offline_pings", "outage_s") == expected


def test_trip_metrics_include_both_bounds_and_skip_gps_jumps():
    events = orders(order(ASSIGNED, 0, courier_id="courier_1"), order(DELIVERED, 40))
    pings_df = pings(
        make_ping(time=-500, latitude=44.0),
        make_ping(time=0, latitude=44.300, speed_kmh=10.0),
        make_ping(OFFLINE, 70, latitude=44.301, speed_kmh=300.0),
        make_ping(time=80, latitude=0.0, longitude=0.0),
        make_ping(time=100, latitude=45.0, speed_kmh=20.0),
        make_ping(time=100.001),
    )
    (trip,) = trip_travel_metrics(events, pings_df).collect()
    distance = haversine_km((44.300, -28.6), (44.301, -28.6))
    assert trip[2:] == pytest.approx((3, 1, 15, distance, 70))


def test_assignment_interval_ends_on_delivery_despite_later_cancellation():
    feed = orders(
        order(ASSIGNED, 0, courier_id="c"), order(DELIVERED, 10), order(CANCELLED, 20)
    )
    actual = values(lifecycle.assignment_spans(feed), "end_type", "span_end")
    assert actual == [(DELIVERED, at(10) + timedelta(seconds=60))]


def test_stage_duration_requires_start_and_end_events_in_order():
    events = orders(
        order(PLACED, 0),
        order(CONFIRMED, 10),
        order(PREPARING, 5),
        order(DELIVERED, 900),
        order(PLACED, 0, order_id="ord_2"),
        order(CONFIRMED, 0, order_id="ord_2"),
    )
    percentiles = lifecycle.compute_stage_percentiles(lifecycle.order_timeline(events))
    assert values(percentiles, "stage", "timed_orders", "p50_s", "p90_s") == [
        ("confirmation", 2, 5, 9),
        ("whole_order", 1, 900, 900),
    ]


def test_utilisation_ignores_offline_and_flagged_pings():
    rows = [
        make_ping(IDLE),
        make_ping(OFFLINE),
        make_ping(IDLE, is_duplicate=True),
        make_ping(OFFLINE, 900),
    ]
    result = windows.utilisation_windows(
        pings(*rows, *(make_ping(DELIVERING) for _ in range(3)))
    )
    assert values(result, "utilisation_ratio", "busy_pct") == [(None, None), (3, 75)]


def test_missing_join_key_is_not_counted_as_unmatched(tables):
    pings_df = pings(
        *(make_ping(order_id=key) for key in ("ord_1", "ORD_1", "ORD_1", "", None))
    )
    dimensions = tables.zones, tables.restaurants, tables.couriers
    coverage = compute_join_key_coverage(
        orders(order(), order()), pings_df, *dimensions
    )
    metric_columns = (
        "total_rows",
        "rows_without_id",
        "unmatched_rows",
        "ids",
        "unmatched_ids",
    )
    assert values(coverage.filter("join_key = 'order_id'"), *metric_columns) == [
        (5, 2, 2, 2, 1)
    ]
