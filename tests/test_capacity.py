"""Tests for demand and broker load metrics against hand-calculated values."""

import pytest

from kerbflow.analytics.demand import compare_demand_to_plan, demand_profile
from kerbflow.analytics.topics import compute_partition_load
from kerbflow.feeds import CONFIRMED
from tests.rows import HOUR, at, to_dataframe, order, orders, values


def test_demand_profile_includes_empty_hours_and_prorates_partial_hours():
    profile_df = demand_profile(orders(order(), order(time=60), order(time=2.5 * HOUR)))
    assert values(
        profile_df, "day_type", "hour_of_day", "hours_observed", "orders_per_hour"
    ) == [
        ("weekend", 12, 1, 2),
        ("weekend", 13, 1, 0),
        ("weekend", 14, 0.5, 2),
    ]
    assert values(profile_df, "multiplier") == pytest.approx([0, 2 / 1.2, 2 / 1.2])


def test_demand_profile_splits_observed_hours_by_day_type():
    profile_df = demand_profile(
        orders(order(time=600), order(time=600 + 14 * 24 * HOUR))
    )
    expected = [("weekday", 10)] * 24 + [("weekend", 4)] * 24
    assert values(profile_df, "day_type", "hours_observed") == expected


def test_order_before_feed_start_is_counted_with_null_rate():
    events_df = orders(order(time=-HOUR, delay=HOUR), order(CONFIRMED, HOUR))
    actual = values(
        demand_profile(events_df), "hour_of_day", "orders_placed", "orders_per_hour"
    )
    assert actual == [(11, 1, None), (12, 0, 0)]


def test_plan_comparison_includes_idle_and_unplanned_zones():
    zones_df = to_dataframe(
        "zones",
        [{"zone_id": "harbour", "weight": 1}, {"zone_id": "hills", "weight": 3}],
    )
    events_df = orders(order(), order(CONFIRMED), order(zone_id="nowhere"))
    result_df = compare_demand_to_plan(events_df, zones_df)
    assert values(result_df, *result_df.columns) == [
        ("harbour", 1, 50, 25, 2),
        ("hills", 0, 0, 75, 0),
        ("nowhere", 1, 50, None, None),
    ]


def test_headroom_uses_tighter_of_message_and_byte_limits():
    # The payloads are synthetic; only their sizes matter.
    records = [
        (0, 0, b"x"),
        (0, 0.999, b"x"),
        (0, 1, b"x"),
        (1, 0, b"x" * 50),
        (2, 0, None),
    ]
    messages_df = to_dataframe(
        "order_messages",
        [
            {"msg_partition": p, "enqueued_at": at(time), "msg_value": v}
            for p, time, v in records
        ],
    )
    load_df = compute_partition_load(
        messages_df, messages_df.limit(0), max_messages_per_s=10, max_bytes_per_s=100
    )
    assert values(
        load_df, "msg_partition", "peak_messages_per_s", "share_pct", "headroom"
    ) == [
        (0, 2, 60, 5),
        (1, 1, 20, 2),
        (2, 1, 20, 10),
    ]
